"""Reports over the load audit log and the landing store.

``ingestion_logs`` has one row per file attempt. A failed file stays in the landing folder and
fails again at every later run, and a loaded file that was not archived would be loaded again;
these reports find both situations. Log rows name objects by URI (``objstore://<bucket>/<path>``);
the bucket prefix is removed to match landing paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET = "manut-landing-01"
URI_SCHEME = "objstore://"


def utc_date(ts_col):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / micros_per_day).cast("int"))


def object_path(source_file, bucket: str = DEFAULT_BUCKET):
    """The landing path a log row refers to: the URI without its bucket prefix."""
    prefix = f"{URI_SCHEME}{bucket}/"
    return F.when(source_file.startswith(prefix),
                  F.substring(source_file, len(prefix) + 1, 1 << 30)).otherwise(source_file)


def ingestion_health(logs: DataFrame) -> DataFrame:
    """Per table and UTC day: attempts, files ok and failed, distinct failed files, rows."""
    ok = F.col("status") == "SUCCESS"
    err = F.col("status") == "ERROR"
    return (logs.dropDuplicates()
            .groupBy("table_name", utc_date(F.col("run_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(ok).alias("files_ok"),
                 F.count_if(err).alias("files_failed"),
                 F.count_distinct(F.when(err, F.col("source_file"))).alias("distinct_failed_files"),
                 F.coalesce(F.sum(F.when(ok, F.col("rows_ingested"))), F.lit(0)).cast("long")
                 .alias("rows_ingested")))


def stuck_landing_files(logs: DataFrame, landing: DataFrame,
                        bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Landing objects that failed at least once and are still present."""
    failed = (logs.filter(F.col("status") == "ERROR")
              .select(object_path(F.col("source_file"), bucket).alias("path"), "run_ts",
                      "error_message")
              .groupBy("path")
              .agg(F.min("run_ts").alias("first_failed_at"),
                   F.max("run_ts").alias("last_failed_at"),
                   F.count_distinct("run_ts").alias("failed_runs"),
                   F.max_by("error_message", F.struct("run_ts", "error_message"))
                   .alias("last_error")))
    present = landing.select("path")
    return failed.join(present, "path", "left_semi").select(
        "path", "first_failed_at", "last_failed_at", F.col("failed_runs").cast("long"),
        "last_error")


def unarchived_loaded_files(logs: DataFrame, landing: DataFrame,
                            bucket: str = DEFAULT_BUCKET, raw_prefix: str = "raw/"
                            ) -> DataFrame:
    """Objects still under ``raw/`` that the log records as loaded: a rerun would reload them."""
    loads = (logs.filter(F.col("status") == "SUCCESS")
             .select(object_path(F.col("source_file"), bucket).alias("path"), "run_ts",
                     "rows_ingested")
             .groupBy("path", "run_ts").agg(F.max("rows_ingested").alias("rows_ingested"))
             .groupBy("path")
             .agg(F.count(F.lit(1)).alias("loads"),
                  F.sum("rows_ingested").alias("rows_loaded"),
                  F.max("run_ts").alias("last_loaded_at")))
    objects = landing.filter(F.col("path").startswith(raw_prefix)).select("path", "size",
                                                                          "modified_at")
    return loads.join(objects, "path").select(
        "path", F.col("loads").cast("long"), F.col("rows_loaded").cast("long"), "last_loaded_at",
        "size", "modified_at")


# --- Reference SQL (DuckDB) ----------------------------------------------------------------

INGESTION_HEALTH_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ingestion_logs)
SELECT table_name, CAST(timezone('UTC', run_ts) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCESS') AS files_ok,
       count(*) FILTER (WHERE status = 'ERROR') AS files_failed,
       count(DISTINCT CASE WHEN status = 'ERROR' THEN source_file END) AS distinct_failed_files,
       CAST(coalesce(sum(CASE WHEN status = 'SUCCESS' THEN rows_ingested END), 0) AS BIGINT)
         AS rows_ingested
FROM d GROUP BY 1, 2
"""

STUCK_LANDING_FILES_SQL = """
WITH e AS (
  SELECT CASE WHEN starts_with(source_file, 'objstore://manut-landing-01/')
              THEN substr(source_file, 29) ELSE source_file END AS path,
         run_ts, error_message
  FROM ingestion_logs WHERE status = 'ERROR'),
g AS (SELECT path, min(run_ts) AS first_failed_at, max(run_ts) AS last_failed_at,
             count(DISTINCT run_ts) AS failed_runs, max(run_ts) AS t
      FROM e GROUP BY path)
SELECT g.path, first_failed_at, last_failed_at, failed_runs,
       (SELECT max(error_message) FROM e WHERE e.path = g.path AND e.run_ts = g.t) AS last_error
FROM g WHERE g.path IN (SELECT path FROM landing_files)
"""

UNARCHIVED_LOADED_FILES_SQL = """
WITH s AS (
  SELECT CASE WHEN starts_with(source_file, 'objstore://manut-landing-01/')
              THEN substr(source_file, 29) ELSE source_file END AS path,
         run_ts, max(rows_ingested) AS rows_ingested
  FROM ingestion_logs WHERE status = 'SUCCESS' GROUP BY 1, 2),
g AS (SELECT path, count(*) AS loads, CAST(sum(rows_ingested) AS BIGINT) AS rows_loaded,
             max(run_ts) AS last_loaded_at FROM s GROUP BY path)
SELECT g.path, loads, rows_loaded, last_loaded_at, l.size, l.modified_at
FROM g JOIN landing_files l ON l.path = g.path
WHERE starts_with(g.path, 'raw/')
"""
