"""Loading landing files straight from an object folder.

One load (:func:`load_folder`) lists the files of a domain, judges and types their records, publishes
the good ones with the audit rows and the intended moves, and then moves the loaded files to
``processed/``. The publication is the turning point: a load that stops before it has done nothing,
and the moves of one that stops later are finished first thing by the next. So a file is never lost,
loaded twice or left behind, and a load meets only new files and those that failed before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oficina import schemas
from oficina.functions.paths import has_loadable_extension, table_of_path, utc
from oficina.plans.ingest import ARCHIVE_LEDGER, LoadResult, archive_rows, audit_rows, good_records
from oficina.session import materialize
from oficina.sources.folder import first_characters, list_files, move_files, read_items
from oficina.sources.landing import check_records
from oficina.warehouse import STAGED, Warehouse

LEDGER = ("audit", "archive_ledger")


def judge_files(files: DataFrame, root: str, domain: str = schemas.DOMAIN,
                tables: Sequence[str] = tuple(schemas.STAGING), date_patterns: Sequence[str] = ()
                ) -> tuple[DataFrame, DataFrame]:
    """(status of every file under a table's folder, typed records of their files).

    The rules are those of :mod:`oficina.sources.landing`; files of any size are read in ranges.
    """
    attempted = files.withColumn("table_name", table_of_path(F.col("path"), domain, tables)).where("table_name <> ''")
    attempted = attempted.withColumn("extension_ok", has_loadable_extension(F.col("path")))
    readable = materialize(first_characters(attempted.where("extension_ok"), root), "readable-files")
    items = (read_items(readable.where("first IS NOT NULL"), root)
             .withColumn("table_name", table_of_path(F.col("path"), domain, tables))
             .withColumn("layout", F.lit("document")).withColumn("is_record", F.lit(True)))
    records = materialize(
        check_records(items, {t: schemas.STAGING[t] for t in tables}, date_patterns, unit="byte")
        .select("path", "table_name", "is_record", "pos", "error", "typed"), "parsed-records")

    verdicts = records.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("pos", "error"))).alias("wrong"))
    error = (F.when(~F.col("extension_ok"), F.concat(F.lit("unsupported format: "), "path", F.lit("; expected .json or .ndjson")))
             .when(F.col("first").isNull(), F.lit("empty file")).otherwise(F.col("wrong.error")))
    status = (attempted.join(readable.select("path", "first"), "path", "left").join(verdicts, "path", "left")
              .withColumn("error_message", error).select(
                  "path", "table_name", "size", "modified_at",
                  F.when(F.col("error_message").isNull(), F.coalesce("records", F.lit(0))).cast("long").alias("rows_ingested"),
                  F.when(F.col("error_message").isNull(), "SUCCESS").otherwise("ERROR").alias("status"),
                  "error_message"))
    return materialize(status, "file-status"), records


def finish_moves(warehouse: Warehouse, root: str) -> None:
    """Move the files of the last load that are still in place."""
    last = warehouse.parts(*LEDGER)[-1:]
    if last:
        move_files(warehouse.spark.read.schema(ARCHIVE_LEDGER).parquet(*last), root)


def load_folder(warehouse: Warehouse, root: str, run_ts: dt.datetime, domain: str = schemas.DOMAIN,
                source_prefix: str = "", date_patterns: Sequence[str] = ()) -> LoadResult:
    """Load the files under ``root/raw/<domain>/``; see the module documentation."""
    finish_moves(warehouse, root)
    files = list_files(warehouse.spark, root, f"raw/{domain}")
    status, records = judge_files(files, root, domain, date_patterns=date_patterns)
    audit = materialize(audit_rows(status, run_ts, domain, source_prefix), "audit-rows")
    warehouse.publish(appends={STAGED: good_records(status, records, date_patterns),
                               ("audit", "ingestion_logs"): audit, LEDGER: archive_rows(status, run_ts)})
    finish_moves(warehouse, root)
    return LoadResult(audit, audit.where("status = 'ERROR'").count())


def places_after_load(before: DataFrame, after: DataFrame, warehouse: Warehouse, run_ts: dt.datetime,
                      source_prefix: str = "") -> DataFrame:
    """What the load at ``run_ts`` did with each file, and where the file is now.

    ``before`` and ``after`` list the folder. A file that is found nowhere has a NULL ``path_after``.
    """
    at = F.lit(utc(run_ts)).cast("timestamp")
    log = (warehouse.read("audit", "ingestion_logs", schemas.INGESTION_LOGS).where(F.col("run_ts") == at)
           .select(F.substring("source_file", len(source_prefix) + 1, 1 << 30).alias("path"),
                   "table_name", "status", "rows_ingested"))
    moved = warehouse.read(*LEDGER, ARCHIVE_LEDGER).where(F.col("archived_at") == at).select("path", "destination")
    return (before.select("path").join(log, "path", "left").join(moved, "path", "left")
            .withColumn("path_after", F.coalesce("destination", "path"))
            .join(after.select(F.col("path").alias("path_after"), F.lit(True).alias("found")), "path_after", "left")
            .select("path", "table_name", "status", "rows_ingested", F.when(F.col("found"), F.col("path_after")).alias("path_after")))
