"""The daily refresh: load all landing files, then check sources and rebuild the marts.

The build runs only when the load had no failed file, and then with the source-check gate on.
Audit rows are written even when the load fails, and the caller learns of any failure from
``RefreshResult.ok`` (or an exception with ``raise_on_failure``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina import schemas
from oficina.plans import build, ingest
from oficina.plans.checks_over_time import key_counts, source_checks_at
from oficina.session import checkpoint_root, materialize
from oficina.warehouse import STAGED, Warehouse

STEPS = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("files_failed", T.LongType()),
    T.StructField("models_skipped", T.LongType()),
])


class RefreshFailed(RuntimeError):
    """Raised when a refresh step did not succeed."""


@dataclass(frozen=True)
class RefreshResult:
    steps: DataFrame
    ok: bool
    load: ingest.LoadResult
    build: build.BuildResult | None


def ingest_and_build(objects: DataFrame, warehouse: Warehouse, run_ts: dt.datetime,
                     raise_on_failure: bool = False, source_prefix: str = "") -> RefreshResult:
    load = ingest.ingest_landing_files(objects, warehouse, run_ts, source_prefix=source_prefix)
    rows = [("ingest", "ok" if load.ok else "failed", load.files_failed, None)]
    built = None
    if not load.ok:
        rows.append(("build", "skipped", None, 0))
    else:
        built = build.build_marts(warehouse, gate=True)
        skipped = built.skipped
        rows.append(("build", "failed" if skipped else "ok", None, skipped))
    ok = all(r[1] == "ok" for r in rows)
    steps = warehouse.spark.createDataFrame(rows, STEPS)
    if raise_on_failure and not ok:
        raise RefreshFailed(f"refresh failed: {rows}")
    return RefreshResult(steps, ok, load, built)


# --- Refresh on arrival ----------------------------------------------------------------------
#
# At each trigger time t, a load runs over the landing objects modified at or before t that no
# earlier trigger archived; an error-free load is followed by a build. Because a file's verdict
# depends only on its content, many triggers can be worked off set-wise:
#
# - a file is first attempted at the first trigger at or after its modification time;
# - a SUCCESS file is loaded and archived then, and never attempted again;
# - an ERROR file stays and is attempted again at every later trigger;
# - a trigger's load is error-free exactly when it comes before the first attempt of any ERROR file;
# - of the builds after such triggers, each model keeps the last one whose source checks passed.
#
# The first trigger at or after a time is found per hour: a window over the hour's files and
# triggers, sorted by time, then for files with no later trigger in their hour the first trigger
# of the next hour that has one (a table with one row per hour). No pairs of files and triggers
# are formed except the audit rows of ERROR files, which are the output itself.

RUNS = ("audit", "refresh_runs")
REFRESH_RUNS = T.StructType([
    T.StructField("window_id", T.StringType()),
    T.StructField("scheduled_at", T.TimestampType()),
    T.StructField("files_loaded", T.LongType()),
    T.StructField("files_failed", T.LongType()),
    T.StructField("rows_ingested", T.LongType()),
    T.StructField("build_ran", T.BooleanType()),
])
MICROS_PER_HOUR = 3_600_000_000
#: Audit rows of failed files that one task writes.
ATTEMPTS_PER_TASK = 1 << 20


def _hour(ts_col):
    return F.floor(F.unix_micros(ts_col) / F.lit(MICROS_PER_HOUR)).cast("long")


def first_trigger_at_or_after(files: DataFrame, triggers: DataFrame) -> DataFrame:
    """``files`` (with ``modified_at``) plus ``first_trigger``: the earliest ``scheduled_at``
    that is not before ``modified_at``; NULL when no trigger comes after the file."""
    f = files.select("path", F.col("modified_at").alias("__t"), F.lit(0).alias("__kind"))
    t = triggers.select(F.lit(None).cast("string").alias("path"),
                        F.col("scheduled_at").alias("__t"), F.lit(1).alias("__kind"))
    both = f.unionByName(t).withColumn("__hour", _hour(F.col("__t")))
    # Latest first, so that the next trigger is the last one seen so far: such a frame grows row by
    # row, while one that runs to the end of its partition is computed anew for every row.
    following = (Window.partitionBy("__hour").orderBy(F.desc("__t"), F.desc("__kind"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_hour = (both.withColumn("__next", F.last(F.when(F.col("__kind") == 1, F.col("__t")),
                                                   ignorenulls=True).over(following))
                 .filter(F.col("__kind") == 0).select("path", "__hour", "__next"))
    # One row per hour that has files or triggers: small, bounded by the time span covered.
    hours = (both.groupBy("__hour")
             .agg(F.min(F.when(F.col("__kind") == 1, F.col("__t"))).alias("__hour_first")))
    later = Window.orderBy(F.desc("__hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("__hour", F.last("__hour_first", ignorenulls=True).over(later)
                         .alias("__later_first"))
    found = same_hour.join(hours, "__hour", "left").select(
        "path", F.coalesce("__next", "__later_first").alias("first_trigger"))
    return files.join(found, "path", "left")


def _build_as_of(warehouse: Warehouse, records: DataFrame, loaded: DataFrame, triggers: DataFrame,
                 first_error: int | None) -> None:
    """Leave every model as the builds after the error-free ``triggers`` would, with one build each.

    ``loaded`` has the good files with the trigger (``since``, in microseconds) that loads them.
    """
    clean = triggers.select(F.unix_micros("scheduled_at").alias("since"))
    if first_error is not None:
        clean = clean.where(F.col("since") < first_error)
        loaded = loaded.where(F.col("since") < first_error)
    start = clean.agg(F.min("since")).first()[0]
    if start is None:
        return
    # staging changes only at triggers that load something: at most one moment per file
    times = sorted({start, *(r["since"] for r in loaded.select("since").distinct().collect())})
    new = ingest.typed_union_records(records.where("is_record").join(loaded.select("path", "since"), "path"), keep=["since"])
    staged = {}
    for table, schema in schemas.STAGING.items():
        old = warehouse.staging(table).withColumn("since", F.lit(0).cast("long"))
        staged[table] = old.unionByName(new.where(F.col("table_name") == table).select(*schema.fieldNames(), "since"))
    counts = materialize(key_counts(staged), "key-counts")
    failed = {(r["time"], r["table_name"]) for r in source_checks_at(counts, times).where("status = 'fail'")
              .select("time", "table_name").distinct().collect()}
    models: dict[int, list[str]] = {}
    for name, _, needs in build.MODELS:
        passing = [t for t in times if not any((t, table) in failed for table in needs)]
        if passing:
            models.setdefault(passing[-1], []).append(name)
    for time, names in models.items():
        then = {t: rows.where(F.col("since") <= time).drop("since") for t, rows in staged.items()}
        build.build_marts(warehouse, gate=True, staging=then, only=names)


def run_triggers(objects: DataFrame, triggers: DataFrame, warehouse: Warehouse, date_patterns=(),
                 domain: str = "manutencao", source_prefix: str = "") -> None:
    """Run the refresh of every trigger (``window_id``, ``scheduled_at``) that has not run yet.

    No later trigger may have run before. Staging rows, audit rows, the archive ledger and one row per
    trigger in ``refresh_runs`` are published together, after the models; so a stopped call can simply
    be repeated.
    """
    checkpoint_root(warehouse.spark)
    ran = warehouse.read(*RUNS, REFRESH_RUNS).select("window_id")
    # The triggers (one row per 30-second window) are read several times below: computed once.
    triggers = materialize(triggers.select("window_id", "scheduled_at").join(ran, "window_id", "left_anti"), "triggers")
    last = triggers.agg(F.max("scheduled_at").alias("t")).first()["t"]
    if last is None:
        return
    ledger = warehouse.read("audit", "archive_ledger", ingest.ARCHIVE_LEDGER)
    pending = ingest.pending_objects(objects.where(F.col("modified_at") <= F.lit(last)), ledger)
    status, records = ingest.validated_files(pending, date_patterns, domain, keep_records=True)
    timed = materialize(first_trigger_at_or_after(status, triggers).where(F.col("first_trigger").isNotNull())
                        .withColumn("since", F.unix_micros("first_trigger")), "file-triggers")
    ok, failed = timed.where("status = 'SUCCESS'"), timed.where("status = 'ERROR'")
    _build_as_of(warehouse, records, ok, triggers, failed.agg(F.min("since")).first()[0])

    # an ERROR file is attempted at its first trigger and all later ones
    hours = triggers.select("scheduled_at", _hour(F.col("scheduled_at")).alias("__hour"))
    end, count = hours.agg(F.max("__hour"), F.count(F.lit(1))).first()
    # the few failed files are spread by hour, as each has a row for every later trigger
    tasks = failed.count() * count // ATTEMPTS_PER_TASK + 1
    attempts = (failed.withColumn("__hour", F.explode(F.sequence(_hour(F.col("first_trigger")), F.lit(end).cast("long"))))
                .repartition(tasks, "path", "__hour")
                .join(hours, "__hour").where(F.col("scheduled_at") >= F.col("first_trigger")))
    audit = ingest.audit_rows(ok, F.col("first_trigger"), domain, source_prefix).unionByName(
        ingest.audit_rows(attempts, F.col("scheduled_at"), domain, source_prefix))

    sums = timed.groupBy(F.col("first_trigger").alias("scheduled_at")).agg(
        F.count_if(F.col("status") == "SUCCESS").alias("files_loaded"), F.count_if(F.col("status") == "ERROR").alias("failing"),
        F.sum("rows_ingested").alias("rows_ingested"))
    so_far = Window.orderBy("scheduled_at")  # over one row per trigger
    zero = F.lit(0).cast("long")
    runs = (triggers.join(sums, "scheduled_at", "left")
            .withColumn("files_failed", F.coalesce(F.sum("failing").over(so_far), zero))
            .select("window_id", "scheduled_at", F.coalesce("files_loaded", zero).alias("files_loaded"), "files_failed",
                    F.coalesce("rows_ingested", zero).alias("rows_ingested"), (F.col("files_failed") == 0).alias("build_ran")))
    warehouse.publish(appends={
        STAGED: ingest.good_records(ok, records, date_patterns), ("audit", "ingestion_logs"): audit,
        ("audit", "archive_ledger"): ingest.archive_rows(ok, F.col("first_trigger")), RUNS: runs})
