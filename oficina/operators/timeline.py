"""Which version of a record was the latest at which time.

Rows carry the time (a whole number, ``since``) from which they are known. A version stays the latest
until a better one is known, so a key's history is a few intervals, however many times are asked
about. What changed between two times can then be counted without going through all rows for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oficina.operators.dedup import latest_per_key

FOREVER = 1 << 62


def latest_over_time(rows: DataFrame, key: str, order: Sequence[str] = (), last: Sequence[str] = ()) -> DataFrame:
    """The rows that are the latest of their key at some time, from ``since`` up to before ``until``.

    At every time they are the rows that :func:`latest_per_key` keeps of those known by then. Rows known
    from the same time are reduced first, so a key costs at most one row per time.
    """
    found = latest_per_key(rows, [key, "since"], order, last=last)
    rest = sorted((c for c in rows.columns if c not in (key, "since", *order)), key=lambda c: c in last)
    rank = F.struct(*order, *rest)
    by_time = Window.partitionBy(key).orderBy("since")
    best_before = F.max(rank).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    better = (found.withColumn("_before", best_before).where(F.col("_before").isNull() | (rank > F.col("_before")))
              .drop("_before"))
    return better.withColumn("until", F.coalesce(F.lead("since").over(by_time), F.lit(FOREVER)))


def join_over_time(facts: DataFrame, dimension: DataFrame, on: str, key: str, attributes: Sequence[str]) -> DataFrame:
    """``facts`` with the ``attributes`` that ``dimension`` had at the time, split where those change.

    Both have ``since`` and ``until``. Attributes are NULL for a key that isn't known yet, or never.
    """
    first = dimension.groupBy(key).agg(F.min("since").alias("until")).where("until > 0")
    unknown = first.select(key, F.lit(0).cast("long").alias("since"), "until",
                           *[F.lit(None).cast(dimension.schema[a].dataType).alias(a) for a in attributes])
    known = dimension.select(key, "since", "until", *attributes).unionByName(unknown).select(
        F.col(key).alias("_key"), F.col("since").alias("_since"), F.col("until").alias("_until"), *attributes)
    meets = (F.col(on) == F.col("_key")) & (F.col("_since") < F.col("until")) & (F.col("since") < F.col("_until"))
    return (facts.join(known, meets, "left")
            .withColumn("since", F.greatest("since", "_since")).withColumn("until", F.least("until", "_until"))
            .drop("_key", "_since", "_until"))


def at_times(rows: DataFrame, times: Sequence[int], name: str) -> DataFrame:
    """One row per row and time at which it holds."""
    every = F.array(*[F.lit(t).cast("long") for t in times]).cast("array<bigint>")
    held = F.filter(every, lambda t: (F.col("since") <= t) & (t < F.col("until")))
    return rows.withColumn(name, F.explode(held)).drop("since", "until")
