"""Numbering rows within groups of any size without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn(order: Column, name: str, buckets: int = 1024) -> Column:
    """What :func:`number_rows` sorts by within a group: the bucket, then the hash."""
    draw = F.xxhash64(order, F.lit(name))
    return F.struct(F.pmod(draw, F.lit(buckets)).alias("bucket"), draw.alias("draw"))


def number_rows(rows: DataFrame, groups: list[str], order: Column, name: str,
                buckets: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, in an order drawn from the hash of ``order``.

    Rows are dealt into buckets by the hash, numbered within their bucket, and moved up by the
    number of rows in the group's earlier buckets. NULL is a group like any other. The rows must
    not change between two readings (a table, not a sample).
    """
    dealt = rows.withColumn("_draw", F.xxhash64(order, F.lit(name)))
    dealt = dealt.withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*[F.col(g).alias(f"_{g}") for g in groups],
                            F.col("_bucket").alias("_b"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    same = F.col("_bucket") == F.col("_b")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    place = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy("_draw", order))
    return (dealt.withColumn("_place", place).join(offsets, same)
            .select(*rows.columns, (F.col("_before") + F.col("_place") - 1).alias(name)))
