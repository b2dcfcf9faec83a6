"""The source checks at many moments, from counts of keys instead of the rows themselves.

How often each value of a checked column was staged, and from when on, is all that the source checks
need. An order without its parent fails from its own arrival until the parent's, so one pass gives the
failures at every moment. The counts of a load depend on its own rows only and can be kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oficina.operators.timeline import FOREVER
from oficina.plans.build import SOURCE_CHECKS

KEY_COUNTS = "table_name string, column_name string, key string, since long, n long"
COLUMNS = sorted({(c.table, c.column) for c in SOURCE_CHECKS} | {(c.parent, "id") for c in SOURCE_CHECKS if c.parent})


def key_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``n`` rows per checked column, value (``key``) and time; rows tell ``since`` when they are staged."""
    # only where values are compared with those of another table do they matter
    compared = {x for c in SOURCE_CHECKS if c.parent for x in ((c.table, c.column), (c.parent, "id"))}
    counted = None
    for table, rows in tables.items():
        columns = [c for t, c in COLUMNS if t == table]
        values = [F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("string") if (table, c) in compared else
                                                           F.when(F.col(c).isNotNull(), "")).alias("key")) for c in columns]
        some = (rows.select("since", F.inline(F.array(*values))).groupBy("column_name", "key", "since")
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(table).alias("table_name"), "column_name", "key", "since", "n"))
        counted = some if counted is None else counted.unionByName(some)
    return counted


def source_checks_at(counts: DataFrame, times: Sequence[int]) -> DataFrame:
    """Every source check at each of ``times``: ``time``, ``table_name``, ``column_name``,
    ``check_name``, ``failures`` among all rows staged by then, ``new_failures`` among those staged
    exactly then, and ``status``."""
    spark, failing = counts.sparkSession, None
    for check in SOURCE_CHECKS:
        own = counts.where((F.col("table_name") == check.table) & (F.col("column_name") == check.column))
        if check.parent:
            known = (counts.where((F.col("table_name") == check.parent) & (F.col("column_name") == "id"))
                     .groupBy(F.col("key").alias("_key")).agg(F.min("since").alias("until")))
            own = own.where("key IS NOT NULL").join(known, F.col("key") == F.col("_key"), "left")
        else:
            own = own.where("key IS NULL").withColumn("until", F.lit(None).cast("long"))
        some = (own.withColumn("until", F.coalesce("until", F.lit(FOREVER))).where("since < until")
                .groupBy("since", "until").agg(F.sum("n").alias("n"))
                .select(F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
                        F.lit(check.kind).alias("check_name"), "since", "until", "n"))
        failing = some if failing is None else failing.unionByName(some)
    # every check at every time, also without failures
    checks = F.array(*[F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                F.lit(c.kind).alias("check_name")) for c in SOURCE_CHECKS])
    every = spark.createDataFrame([(t,) for t in times], "time long").select("time", F.inline(checks))
    zero = F.lit(0).cast("long")
    # a running sum of what begins and ends to fail, so that no failure is repeated for later times
    changes = failing.select(*every.columns[1:], F.inline(F.array(
        F.struct(F.col("since").alias("time"), F.col("n").alias("change"), F.col("n").alias("new")),
        F.struct(F.col("until").alias("time"), (-F.col("n")).alias("change"), zero.alias("new")))))
    both = changes.withColumn("asked", F.lit(False)).unionByName(
        every.select("*", zero.alias("change"), zero.alias("new"), F.lit(True).alias("asked")))
    check = Window.partitionBy(*every.columns[1:])
    return (both.withColumn("failures", F.sum("change").over(check.orderBy("time")))
            .withColumn("new_failures", F.sum("new").over(Window.partitionBy(*every.columns))).where("asked")
            .select(*every.columns, "failures", "new_failures",
                    F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status")))
