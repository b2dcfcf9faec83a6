"""Keeping a one-version-per-key table current, batch by batch.

The table is stored as Parquet partitioned by a hash bucket of the key,
``bucket = pmod(xxhash64(key), buckets)``. Merging a batch:

1. deduplicate the batch (:func:`latest_per_key`);
2. read only the buckets the batch touches (partition pruning) and deduplicate them together
   with the batch, so a late older version never replaces a newer one;
3. materialize the merged buckets in the checkpoint folder, which cuts the lineage to the table
   being replaced, and overwrite just those buckets (dynamic partition overwrite), clustered by
   bucket so each bucket is rewritten as one file.

A batch rewrites every bucket it touches. Hash buckets spread any key evenly; size ``buckets``
so that one bucket is a comfortable task (about a gigabyte). For keys that grow over time, such
as work-order ids, range buckets (``range_width``) keep a batch of mostly new or recent keys
inside a few buckets, so a batch costs about its own size instead of a rewrite of the table.

Merging the same batch twice gives the same table, so a streaming ``foreachBatch`` that is
retried after a failure does no harm. The list of touched buckets is at most ``buckets`` long,
which is the only thing brought to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina.session import checkpoint_root, materialize

BUCKET = "bucket"


def bucket_of(keys: Sequence[str], buckets: int, range_width: int | None = None):
    """Hash bucket of the keys, or with ``range_width`` the range ``key // range_width`` of a
    single numeric key (NULL keys in bucket -1)."""
    if range_width:
        return F.coalesce(F.floor(F.col(keys[0]) / F.lit(range_width)), F.lit(-1)).cast("long")
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("long")


def semi_join_null_safe(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` equal a row of ``keys``, NULL matching NULL."""
    right = keys.select(*[F.col(c).alias(f"__k_{c}") for c in columns])
    cond = None
    for c in columns:
        test = df[c].eqNullSafe(right[f"__k_{c}"])
        cond = test if cond is None else cond & test
    return df.join(right, cond, "left_semi")


def anti_join_null_safe(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    right = keys.select(*[F.col(c).alias(f"__k_{c}") for c in columns])
    cond = None
    for c in columns:
        test = df[c].eqNullSafe(right[f"__k_{c}"])
        cond = test if cond is None else cond & test
    return df.join(right, cond, "left_anti")


@dataclass(frozen=True)
class LatestTable:
    """A latest-version table at ``path``, deduplicated by ``dedup`` over ``keys``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    dedup: Callable[[DataFrame], DataFrame]
    buckets: int = 64
    range_width: int | None = None

    def ensure(self) -> None:
        empty = self.spark.createDataFrame([], self.schema).withColumn(
            BUCKET, F.lit(None).cast("long"))
        empty.write.mode("append").partitionBy(BUCKET).parquet(self.path)

    def _stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BUCKET, T.LongType())])

    def read(self) -> DataFrame:
        return self.read_with_bucket().select(*[f.name for f in self.schema.fields])

    def read_with_bucket(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(self.path)

    def merge(self, batch: DataFrame, changes: bool = True
              ) -> tuple[DataFrame, DataFrame] | None:
        """Merge ``batch``; with ``changes``, return (previous rows of the touched keys, their
        new rows), both materialized so they stay valid after the table is rewritten."""
        checkpoint_root(self.spark)
        self.ensure()
        cols = [f.name for f in self.schema.fields]
        incoming = self.dedup(batch.select(*cols)).withColumn(
            BUCKET, bucket_of(self.keys, self.buckets, self.range_width))
        incoming = materialize(incoming, "incoming")
        touched = [r[BUCKET] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            empty = self.spark.createDataFrame([], self.schema)
            return (empty, empty) if changes else None
        current = self.read_with_bucket().filter(F.col(BUCKET).isin(touched))
        key_set = incoming.select(*self.keys).distinct()
        previous = None
        if changes:
            previous = materialize(
                semi_join_null_safe(current, key_set, self.keys).select(*cols), "previous")
        merged = self.dedup(current.select(*cols).unionByName(incoming.select(*cols)))
        # Clustering by bucket makes each task write whole buckets: one file per bucket.
        tasks = min(len(touched), self.spark.sparkContext.defaultParallelism)
        merged = materialize(merged.withColumn(BUCKET, bucket_of(self.keys, self.buckets,
                                                                 self.range_width))
                             .repartition(tasks, BUCKET), "merged")
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))
        if not changes:
            return None
        now = semi_join_null_safe(merged, key_set, self.keys).select(*cols)
        return previous, now
