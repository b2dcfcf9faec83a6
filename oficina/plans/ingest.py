"""Loading landing files into the staging tables.

One load visits every attempted landing object once:

1. parse and validate every record once, keep the typed records in the checkpoint folder, and
   derive one verdict per file from them (:func:`oficina.sources.landing.file_status`);
2. write the typed records of the good files of all four tables, one audit row per attempt and the
   archive destination of every good file;
3. publish the three together;
4. report failure to the caller if any file failed.

A bad file adds no rows and does not stop the others. A load that stops before it publishes leaves
nothing behind, and one that stops later is complete: every record reaches staging exactly once,
however often a load is stopped and run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina import schemas
from oficina.functions.paths import archive_destination, utc
from oficina.operators.dedup import dedup_work_orders
from oficina.operators.upsert import anti_join_null_safe, semi_join_null_safe
from oficina.session import materialize
from oficina.sources.landing import (FILE_FLAGS, file_status, landing_manifest,
                                     parse_records, typed_records, typed_union_records)
from oficina.warehouse import STAGED, Warehouse

ARCHIVE_LEDGER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("destination", T.StringType()),
    T.StructField("archived_at", T.TimestampType()),
])


@dataclass(frozen=True)
class LoadResult:
    audit: DataFrame
    files_failed: int

    @property
    def ok(self) -> bool:
        return self.files_failed == 0


def validated_files(objects: DataFrame, date_patterns: Sequence[str] = (),
                    domain: str = schemas.DOMAIN, relax: bool = True, keep_records: bool = False,
                    tables: Sequence[str] = tuple(schemas.STAGING)) -> tuple[DataFrame, DataFrame]:
    """(file status per attempted object, parsed records of admitted files).

    With ``relax`` (the default) a NULL or absent REQUIRED column loads as NULL and is left to
    the not-null checks; without it such a record fails its file.

    With ``keep_records`` the parsed records are written once (typed, columnar, without their
    JSON text) to the checkpoint folder, and both the verdicts and the rows to append are read
    from there: the JSON is parsed and shuffled once instead of once per use.
    """
    manifest = landing_manifest(objects, domain=domain, tables=tables, keep_content=True)
    records = parse_records(manifest, {t: schemas.STAGING[t] for t in tables}, date_patterns,
                            required=None if relax else schemas.REQUIRED)
    if keep_records:
        records = materialize(records.select("path", "table_name", "pos", "error", "typed",
                                             *FILE_FLAGS), "parsed-records")
    return file_status(records), records


def staged_rows(objects: DataFrame, table: str, date_patterns: Sequence[str] = ()) -> DataFrame:
    """Typed records of the SUCCESS files of one table, as the loader appends them."""
    status, records = validated_files(objects, date_patterns, keep_records=True, tables=[table])
    good = status.filter(F.col("status") == "SUCCESS").select("path")
    rows = records.filter("is_record").join(good, "path", "left_semi")
    return typed_records(rows, schemas.STAGING[table], date_patterns)


def _instant(run_ts: dt.datetime | Column) -> Column:
    return F.lit(utc(run_ts)).cast("timestamp") if isinstance(run_ts, dt.datetime) else run_ts


def audit_rows(status: DataFrame, run_ts: dt.datetime | Column, domain: str = schemas.DOMAIN,
               source_prefix: str = "") -> DataFrame:
    """Audit log rows of one load: one per attempted object."""
    return status.select(
        _instant(run_ts).alias("run_ts"), F.lit(domain).alias("domain"),
        "table_name", F.concat(F.lit(source_prefix), F.col("path")).alias("source_file"),
        "rows_ingested", "status", "error_message")


def archive_rows(status: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Archive destinations of the SUCCESS files of a load run at ``run_ts``."""
    return (status.filter(F.col("status") == "SUCCESS")
            .select("path", "size", "modified_at",
                    archive_destination(F.col("path"), run_ts).alias("destination"),
                    _instant(run_ts).alias("archived_at")))


OBJECT_KEY = ["path", "size", "modified_at"]


def pending_objects(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Objects not yet archived: the same (path, size, modified_at) is not in the ledger.

    A file uploaded again under an archived name has a new modification time, so it loads
    again. The ledger is compared with the objects' keys only; the objects themselves, with
    their content, are then kept by a semi-join against the pending keys, which are small and
    broadcast once measured.
    """
    keys = anti_join_null_safe(objects.select(*OBJECT_KEY), ledger.select(*OBJECT_KEY),
                               OBJECT_KEY)
    return semi_join_null_safe(objects, keys, OBJECT_KEY)


def current_landing(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """The landing store after the moves recorded in the ledger (paths only, no content)."""
    remaining = pending_objects(objects, ledger).select("path", "size", "modified_at")
    moved = ledger.select(F.col("destination").alias("path"), "size",
                          F.col("archived_at").alias("modified_at"))
    return remaining.unionByName(moved)


def ingest_landing_files(objects: DataFrame, warehouse: Warehouse, run_ts: dt.datetime,
                         date_patterns: Sequence[str] = (), domain: str = schemas.DOMAIN,
                         source_prefix: str = "", tables: Sequence[str] | None = None,
                         relax: bool = True) -> LoadResult:
    """Load the pending landing objects into staging; see the module documentation."""
    ledger = warehouse.read("audit", "archive_ledger", ARCHIVE_LEDGER)
    pending = pending_objects(objects, ledger)
    status, records = validated_files(pending, date_patterns, domain, relax, keep_records=True)
    # The per-file status is small (one row per file); keeping it avoids validating twice.
    status = materialize(status, "file-status")
    warehouse.publish(appends={
        STAGED: good_records(status, records, date_patterns, tables),
        ("audit", "ingestion_logs"): audit_rows(status, run_ts, domain, source_prefix),
        ("audit", "archive_ledger"): archive_rows(status, run_ts)})
    failed = status.filter(F.col("status") == "ERROR").count()
    written = (warehouse.read("audit", "ingestion_logs", schemas.INGESTION_LOGS)
               .filter(F.col("run_ts") == F.lit(utc(run_ts)).cast("timestamp")))
    return LoadResult(written, failed)


def good_records(status: DataFrame, records: DataFrame, date_patterns: Sequence[str] = (),
                 tables: Sequence[str] | None = None) -> DataFrame:
    """The typed records of the SUCCESS files in ``status``, as staging takes them."""
    good = status.filter(F.col("status") == "SUCCESS")
    if tables is not None:
        good = good.filter(F.col("table_name").isin(list(tables)))
    rows = records.filter(F.col("is_record")).join(good.select("path"), "path", "left_semi")
    return typed_union_records(rows, date_patterns)


def merge_latest_work_orders(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest version per work order over base and batch together (origin plays no part)."""
    cols = schemas.column_names(schemas.ORDENS_SERVICO)
    return dedup_work_orders(base.select(*cols).unionByName(batch.select(*cols)))


def rows_by_key(warehouse: Warehouse) -> DataFrame:
    """Per staging table and key (``chave``, as text): ``linhas_antes``, the rows that staging was
    seeded with, and ``linhas_carregadas``, those that loads have appended since."""
    counted = None
    for table, schema in schemas.STAGING.items():
        key = F.col(schema.fieldNames()[0]).cast("string").alias("chave")
        for rows, loaded in ((warehouse.seeded(table), 0), (warehouse.loaded(table), 1)):
            some = rows.select(F.lit(table).alias("table_name"), key, F.lit(loaded).alias("loaded"))
            counted = some if counted is None else counted.unionByName(some)
    return counted.groupBy("table_name", "chave").agg(
        F.count_if(F.col("loaded") == 0).alias("linhas_antes"),
        F.count_if(F.col("loaded") == 1).alias("linhas_carregadas"))
