"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are put in a fixed order and cut into contiguous shards so that the largest
shard is as small as that order allows. The smallest feasible capacity is found by search: for each
trial capacity a greedy pass fills shard after shard. All trials of one round share their passes,
and a pass asks the table of running totals only for the groups around the trial cuts. Only
DataFrame functions are used, and no task holds a whole group.

A group larger than an even share sets the capacity for its own shard alone: what lies before and after
it is cut into the other shards in the same way, each side with a capacity of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.llm.numbering import number_rows
from oficina.session import materialize
from oficina.sources.tables import read_table

GROUP = ("digest", "crc", "size")
TRIALS = 48


def _running_totals(groups: DataFrame, buckets: int = 4096) -> DataFrame:
    """``upto``: bytes of each group and of all before it, in the order of GROUP.

    Totals run within ranges of the digest; the few range totals are added up on top.
    """
    groups = groups.withColumn("range", F.shiftright("digest", 64 - buckets.bit_length() + 1))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = groups.groupBy("range").agg(F.sum("bytes").alias("bytes")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy(*GROUP).rowsBetween(Window.unboundedPreceding, 0)
    return (groups.withColumn("within", F.sum("bytes").over(within)).join(F.broadcast(ranges), "range")
            .select(*GROUP, "bytes", (F.col("before") + F.col("within")).alias("upto")))


def _fill(totals: DataFrame, capacities: list[int], shards: int, begin: int, end: int,
          largest: int) -> list[list[int]]:
    """The cuts of a greedy pass from ``begin`` to ``end`` for every capacity: bytes up to each one."""
    cuts = [[begin] for _ in capacities]
    for _ in range(shards):
        ends = [min(c[-1] + capacity, end) for c, capacity in zip(cuts, capacities)]
        upto = F.col("upto")
        # a cut lies at most one group below the end it must not pass
        near = totals.where((upto > min(ends) - largest) & (upto <= max(ends)))
        got = near.agg(*[F.max(F.when(upto <= end, upto)) for end in ends]).first()
        for c, reached in zip(cuts, got):
            c.append(max(c[-1], reached or 0))
    return cuts


def _smallest(totals: DataFrame, shards: int, begin: int, end: int, largest: int) -> tuple[int, list[int]]:
    """The smallest capacity with which ``shards`` hold all groups, and its cuts."""
    even = -(-(end - begin) // shards)
    low, high = max(even, largest), even + largest
    cuts = _fill(totals, [high], shards, begin, end, largest)[0]
    while low < high:
        trials = sorted({low + (high - low) * k // TRIALS for k in range(TRIALS)})
        filled = _fill(totals, trials, shards, begin, end, largest)
        done = next((k for k, c in enumerate(filled) if c[-1] == end), None)
        if done is None:
            low = trials[-1] + 1
        else:
            high, cuts = trials[done], filled[done]
            low = trials[done - 1] + 1 if done else high
    return high, cuts


def _shard_ends(totals: DataFrame, shards: int, begin: int, end: int) -> list[int]:
    """Where each of ``shards`` ends that share the groups from ``begin`` to ``end``."""
    if shards < 2 or begin == end:
        return [end] * shards
    largest, stop = totals.where((F.col("upto") > begin) & (F.col("upto") <= end)).agg(
        F.max(F.struct("bytes", "upto")).alias("g")).select("g.*").first()
    capacity, cuts = _smallest(totals, shards, begin, end, largest)
    if largest * shards <= end - begin:
        return cuts[1:]

    def needed(a: int, b: int) -> int:
        return len(set(_fill(totals, [capacity], shards, a, b, largest)[0])) - 1 if a < b else 0

    start = stop - largest
    before, after = needed(begin, start), needed(stop, end)
    if before + 1 + after > shards:  # the group needs company, or another shard would be larger
        before = next(k for k in range(shards) if cuts[k + 1] >= stop)
        start, stop = cuts[before:before + 2]
        after = len(set(cuts[before + 1:])) - 1
    first = min(range(before, shards - after), key=lambda n: max(
        (start - begin) / max(n, 1), (end - stop) / max(shards - 1 - n, 1)))
    return [*_shard_ends(totals, first, begin, start), stop,
            *_shard_ends(totals, shards - 1 - first, stop, end)]


def shard_documents(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Give every document its shard, and its slot in the shard (from 0, without gaps).

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``. Equal
    texts share a shard; NULL counts as empty. A group larger than an even share makes its own shard
    that large, not the others, and with fewer groups than shards some shards stay empty.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = materialize(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(body).alias("digest"),
        F.crc32(F.encode(body, "UTF-8")).alias("crc"),
        (F.octet_length(body) + 1).cast("bigint").alias("size")), "shard-rows")
    groups = rows.groupBy(*GROUP).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes"))
    totals = materialize(_running_totals(groups), "shard-totals")
    total = totals.agg(F.max("upto")).first()[0]
    shard = F.lit(0)
    if total:
        cuts = _shard_ends(totals, shards, 0, total)
        ends = totals.where(F.col("upto").isin(cuts[:-1])).select(*GROUP).collect()
        here = F.struct(*GROUP)
        for end in ends:
            past = F.struct(*[F.lit(end[c]).cast("bigint").alias(c) for c in GROUP])
            shard = shard + (here > past).cast("int")
    placed = rows.select("doc_id", "size", F.col("crc").alias("text_crc32"), shard.alias("shard"))
    return number_rows(placed, ["shard"], F.col("doc_id"), "slot", buckets=4096)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, each text in one of them."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
