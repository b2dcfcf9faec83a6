"""Runnable jobs: each reads the tables in a folder and returns its result as a DataFrame.

``tables_dir`` holds one Parquet table per name (``<tables_dir>/<name>.parquet``). Jobs that write
(staging loads, model builds, streams) work in a fresh folder under the session's checkpoint
directory, so repeated runs never see each other's output; their return value is read back from
what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina import schemas
from oficina.operators import dedup, quality
from oficina.plans import audit, build, ingest, kpis, models, reliability, reports
from oficina.session import fresh_work_dir, materialize
from oficina.sources import landing, tables
from oficina.warehouse import Warehouse

LOG = logging.getLogger(__name__)
DEFAULT_BUCKET = audit.DEFAULT_BUCKET
SOURCE_PREFIX = f"{audit.URI_SCHEME}{DEFAULT_BUCKET}/"
# Run time used by jobs that load landing files when no time is given.
DEFAULT_RUN_TS = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _latest_orders(spark: SparkSession, d: str,
                   inputs: models.Inputs = models.ALL_INPUTS) -> DataFrame:
    return models.latest_orders(tables.read_orders(spark, d), inputs)


def _enriched(spark: SparkSession, d: str) -> DataFrame:
    return models.int_ordens_servico_enriched(tables.read_orders(spark, d),
                                              tables.read_equipment(spark, d),
                                              tables.read_technicians(spark, d))


def _enriched_with(spark: SparkSession, d: str, inputs: models.Inputs) -> DataFrame:
    """Deduplicated orders with only the columns and attributes a job reads."""
    return models.enriched_from(tables.read_orders(spark, d), tables.read_equipment(spark, d),
                                tables.read_technicians(spark, d), inputs)


def _equipment_downtime(spark: SparkSession, d: str) -> DataFrame:
    return models.equipment_downtime(_latest_orders(spark, d, models.DOWNTIME_INPUTS),
                                     models.latest_equipment(tables.read_equipment(spark, d)))


def _materialized_enriched(spark: SparkSession, d: str,
                           inputs: models.Inputs = models.MART_INPUTS) -> DataFrame:
    """Enriched orders with the columns of all three marts, written once to the checkpoint
    folder, for jobs that build several marts from them."""
    return materialize(_enriched_with(spark, d, inputs), "enriched")


# --- Deduplication and models --------------------------------------------------------------

def dedup_work_orders(spark: SparkSession, d: str) -> DataFrame:
    return _latest_orders(spark, d)


def dedup_equipment(spark: SparkSession, d: str) -> DataFrame:
    return dedup.dedup_equipment(tables.read_equipment(spark, d))


def dedup_technicians(spark: SparkSession, d: str) -> DataFrame:
    return dedup.dedup_technicians(tables.read_technicians(spark, d))


def int_ordens_servico_enriched(spark: SparkSession, d: str) -> DataFrame:
    return _enriched(spark, d)


def int_tipo_manutencao(spark: SparkSession, d: str) -> DataFrame:
    return models.int_tipo_manutencao(tables.read_maintenance_types(spark, d))


def int_equipamentos_parada(spark: SparkSession, d: str) -> DataFrame:
    return models.int_equipamentos_parada(_latest_orders(spark, d, models.DOWNTIME_INPUTS))


def fct_equipamentos_parada(spark: SparkSession, d: str) -> DataFrame:
    return models.most_downtime_first(_equipment_downtime(spark, d))


def fct_facilities_custos(spark: SparkSession, d: str) -> DataFrame:
    return models.fct_facilities_custos(_enriched_with(spark, d, models.COST_MART_INPUTS))


def fct_tecnicos_performance(spark: SparkSession, d: str) -> DataFrame:
    return models.technician_performance(
        _latest_orders(spark, d, models.TECHNICIAN_MART_INPUTS),
        models.latest_technicians(tables.read_technicians(spark, d)))


# --- KPIs ------------------------------------------------------------------------------------

def kpi_cost_by_sector_month(spark: SparkSession, d: str) -> DataFrame:
    return kpis.cost_by_sector_month(_enriched_with(spark, d, kpis.COST_INPUTS))


def kpi_cost_by_sector_year(spark: SparkSession, d: str) -> DataFrame:
    return kpis.cost_by_sector_year(_enriched_with(spark, d, kpis.COST_INPUTS))


def kpi_mean_cost_per_order_by_sector(spark: SparkSession, d: str) -> DataFrame:
    return kpis.mean_cost_per_order_by_sector(_enriched_with(spark, d, kpis.COST_INPUTS))


def kpi_share_by_maintenance_type(spark: SparkSession, d: str) -> DataFrame:
    return kpis.share_by_maintenance_type(_latest_orders(spark, d, kpis.SHARE_INPUTS))


def kpi_orders_by_status(spark: SparkSession, d: str) -> DataFrame:
    return kpis.orders_by_status(_latest_orders(spark, d, kpis.STATUS_INPUTS))


def kpi_mttr_per_equipment(spark: SparkSession, d: str) -> DataFrame:
    return kpis.mttr_per_equipment(_latest_orders(spark, d, kpis.MTTR_INPUTS))


def kpi_downtime_by_equipment(spark: SparkSession, d: str) -> DataFrame:
    return kpis.downtime_by_equipment(
        _latest_orders(spark, d, kpis.DOWNTIME_EQUIPMENT_INPUTS))


def kpi_downtime_by_sector(spark: SparkSession, d: str) -> DataFrame:
    return kpis.downtime_by_sector(_enriched_with(spark, d, kpis.DOWNTIME_SECTOR_INPUTS))


def kpi_corrective_orders_per_equipment(spark: SparkSession, d: str) -> DataFrame:
    return kpis.corrective_orders_per_equipment(
        _latest_orders(spark, d, kpis.CORRECTIVE_INPUTS))


def kpi_critical_equipment_top_mttr(spark: SparkSession, d: str) -> DataFrame:
    return kpis.critical_equipment_top_mttr(_equipment_downtime(spark, d),
                                            k=10)


def kpi_mtbf_per_equipment(spark: SparkSession, d: str) -> DataFrame:
    return kpis.mtbf_per_equipment(_latest_orders(spark, d, kpis.MTBF_INPUTS))


def kpi_finished_orders_per_technician(spark: SparkSession, d: str) -> DataFrame:
    return kpis.finished_orders_per_technician(
        _latest_orders(spark, d, kpis.FINISHED_INPUTS))


def kpi_labour_cost_by_speciality(spark: SparkSession, d: str) -> DataFrame:
    return kpis.labour_cost_by_speciality(_enriched_with(spark, d, kpis.LABOUR_INPUTS))


def kpi_downtime_by_experience_level(spark: SparkSession, d: str) -> DataFrame:
    return kpis.downtime_by_experience_level(_enriched_with(spark, d, kpis.LEVEL_INPUTS))


# --- Checks ----------------------------------------------------------------------------------

def _staging(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return tables.Staging.load(spark, d).as_dict()


def check_not_null(spark: SparkSession, d: str) -> DataFrame:
    checks = [c for c in build.SOURCE_CHECKS if c.kind == "not_null"]
    return (quality.run_checks(_staging(spark, d), checks)
            .select("table_name", "column_name", "failures", "status"))


def check_relationships(spark: SparkSession, d: str) -> DataFrame:
    checks = [c for c in build.SOURCE_CHECKS if c.kind == "relationships"]
    report = quality.run_checks(_staging(spark, d), checks)
    parents = F.create_map(*[x for c in checks for x in (F.lit(c.column),
                                                         F.lit(f"{c.parent}.{c.parent_column}"))])
    return report.select("table_name", "column_name", parents[F.col("column_name")].alias("parent"),
                         "failures", "status")


def _marts(enriched: DataFrame, names: tuple[str, ...] = ("fct_facilities_custos",
                                                         "fct_equipamentos_parada",
                                                         "fct_tecnicos_performance")
           ) -> dict[str, DataFrame]:
    """The marts over ``enriched``, built lazily: only the named ones are planned."""
    builders = {
        "fct_facilities_custos": lambda: models.fct_facilities_custos(enriched),
        "fct_equipamentos_parada": lambda: models.fct_equipamentos_parada(enriched,
                                                                          ordered=False),
        "fct_tecnicos_performance": lambda: models.fct_tecnicos_performance(enriched),
    }
    return {n: builders[n]() for n in names}


def check_unique(spark: SparkSession, d: str) -> DataFrame:
    enriched = _enriched_with(spark, d, build.UNIQUE_INPUTS)
    checks = [c for c in build.MART_CHECKS if c.kind == "unique"]
    marts = _marts(enriched, ("fct_equipamentos_parada", "fct_tecnicos_performance"))
    return (quality.run_checks(marts, checks)
            .select("table_name", "column_name", "failures", "status"))


def check_accepted_values(spark: SparkSession, d: str) -> DataFrame:
    marts = _marts(_enriched_with(spark, d, build.ACCEPTED_INPUTS),
                   ("fct_facilities_custos", "fct_equipamentos_parada"))
    parts = []
    for c in build.MART_CHECKS:
        if c.kind != "accepted_values":
            continue
        parts.append(quality.failing_values(marts[c.table], c.column, c.accepted).select(
            F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
            "value", F.col("rows").cast("long")))
    return parts[0].unionByName(parts[1])


def check_suite(spark: SparkSession, d: str) -> DataFrame:
    staging = _staging(spark, d)
    # Marts are small (aggregates); materializing each once serves all of its checks.
    marts = {name: materialize(mart, name)
             for name, mart in _marts(_materialized_enriched(spark, d,
                                                              build.SUITE_INPUTS)).items()}
    return quality.run_checks({**staging, **marts}, build.SOURCE_CHECKS + build.MART_CHECKS)


# --- Reports ---------------------------------------------------------------------------------

def profile_staging_nulls(spark: SparkSession, d: str) -> DataFrame:
    return reports.profile_nulls(_staging(spark, d))


def enum_value_inventory(spark: SparkSession, d: str) -> DataFrame:
    return reports.enum_inventory(_staging(spark, d))


def duplicate_delivery_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.duplicate_deliveries(tables.read_orders(spark, d))


def conflicting_versions(spark: SparkSession, d: str) -> DataFrame:
    return reports.conflicting_versions(tables.read_equipment(spark, d),
                                        tables.read_technicians(spark, d))


def orphan_work_orders(spark: SparkSession, d: str) -> DataFrame:
    return reports.orphan_work_orders(tables.read_orders(spark, d),
                                      tables.read_equipment(spark, d),
                                      tables.read_technicians(spark, d))


def quarantine_work_orders(spark: SparkSession, d: str) -> DataFrame:
    """Write clean and quarantined orders to their own tables; return the quarantined rows."""
    return quarantine(spark, tables.read_orders(spark, d), tables.read_equipment(spark, d),
                      tables.read_technicians(spark, d))


def quarantine(spark: SparkSession, orders: DataFrame, equipment: DataFrame,
               technicians: DataFrame) -> DataFrame:
    checked = reports.split_quarantine(orders, equipment, technicians)
    wh = Warehouse(spark, fresh_work_dir(spark, "quarantine"))
    path = wh.path("staging", "ordens_servico_checked")
    # One pass writes both tables: the quarantine flag partitions a single write.
    flagged = checked.withColumn("quarantined", F.size("reasons") > 0)
    flagged.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    stored = spark.read.schema(flagged.schema).parquet(path)
    return stored.filter(F.col("quarantined")).select(
        *schemas.column_names(schemas.ORDENS_SERVICO), "reasons")


def reconcile_mart_totals(spark: SparkSession, d: str) -> DataFrame:
    return reports.reconcile_totals(_materialized_enriched(spark, d))


def idle_equipment(spark: SparkSession, d: str) -> DataFrame:
    return reports.idle_equipment(tables.read_equipment(spark, d), tables.read_orders(spark, d))


def sector_month_downtime(spark: SparkSession, d: str) -> DataFrame:
    return reports.sector_month_downtime(
        _enriched_with(spark, d, reports.SECTOR_MONTH_INPUTS))


def top_downtime_equipment_per_sector(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_downtime_equipment_per_sector(_equipment_downtime(spark, d), k=5)


def approx_downtime_quantiles_by_sector(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_downtime_quantiles_by_sector(
        _enriched_with(spark, d, reports.QUANTILE_INPUTS))


def approx_distinct_orders_by_month(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_distinct_orders_by_month(tables.read_orders(spark, d))


def availability_by_sector_month(spark: SparkSession, d: str) -> DataFrame:
    return reliability.availability_by_sector_month(
        _latest_orders(spark, d, reliability.STOP_INPUTS),
        models.latest_equipment(tables.read_equipment(spark, d)))


def backlog_by_month_end(spark: SparkSession, d: str) -> DataFrame:
    return reliability.backlog_by_month_end(_enriched_with(spark, d, reliability.BACKLOG_INPUTS))


def repeat_failures_by_technician(spark: SparkSession, d: str) -> DataFrame:
    return reliability.repeat_failures_by_technician(
        _latest_orders(spark, d, reliability.REPEAT_INPUTS))


def survival_after_service(spark: SparkSession, d: str) -> DataFrame:
    return reliability.survival_after_service(_latest_orders(spark, d, reliability.SURVIVAL_INPUTS))


def ingestion_health_report(spark: SparkSession, d: str) -> DataFrame:
    return audit.ingestion_health(tables.read_ingestion_logs(spark, d))


def stuck_landing_files(spark: SparkSession, d: str) -> DataFrame:
    return audit.stuck_landing_files(tables.read_ingestion_logs(spark, d),
                                     tables.read_landing_objects(spark, d), DEFAULT_BUCKET)


def unarchived_loaded_files(spark: SparkSession, d: str) -> DataFrame:
    return audit.unarchived_loaded_files(tables.read_ingestion_logs(spark, d),
                                         tables.read_landing_objects(spark, d), DEFAULT_BUCKET)


# --- Landing files and loads -----------------------------------------------------------------

def landing_file_manifest(spark: SparkSession, d: str) -> DataFrame:
    return landing.manifest_report(tables.read_landing_objects(spark, d))


def archive_manifest(spark: SparkSession, d: str, run_ts: dt.datetime = DEFAULT_RUN_TS
                     ) -> DataFrame:
    status, _ = ingest.validated_files(tables.read_landing_objects(spark, d))
    return ingest.archive_rows(status, run_ts).select("path", "destination")


def schema_drift_report(spark: SparkSession, d: str) -> DataFrame:
    from oficina.plans.drift import undeclared_keys
    return undeclared_keys(tables.read_landing_objects(spark, d))


def _stage(spark: SparkSession, d: str, table: str) -> DataFrame:
    return ingest.staged_rows(tables.read_landing_objects(spark, d), table)


def stage_work_orders_from_files(spark: SparkSession, d: str) -> DataFrame:
    return _stage(spark, d, "ordens_servico")


def stage_equipment_from_files(spark: SparkSession, d: str) -> DataFrame:
    return _stage(spark, d, "equipamentos")


def stage_technicians_from_files(spark: SparkSession, d: str) -> DataFrame:
    return _stage(spark, d, "tecnicos")


def stage_maintenance_types_from_files(spark: SparkSession, d: str) -> DataFrame:
    return _stage(spark, d, "tipo_manutencao")


def ingest_landing_files(spark: SparkSession, d: str, run_ts: dt.datetime = DEFAULT_RUN_TS
                         ) -> DataFrame:
    """Load all landing files into an empty warehouse; return this run's audit rows."""
    wh = Warehouse(spark, fresh_work_dir(spark, "ingest"))
    result = ingest.ingest_landing_files(tables.read_landing_objects(spark, d), wh, run_ts,
                                         source_prefix=SOURCE_PREFIX)
    if not result.ok:
        LOG.error("%d landing files failed to load", result.files_failed)
    return result.audit


def ingest_declared_domains(spark: SparkSession, d: str, run_ts: dt.datetime = DEFAULT_RUN_TS
                            ) -> DataFrame:
    """Load the files of every domain that a spec declares; return what each column got."""
    from oficina.plans.declared import ingest_declared_domains as run
    wh = Warehouse(spark, fresh_work_dir(spark, "declared-domains"))
    objects = tables.read_table(spark, d, "domain_files", schemas.LANDING_OBJECTS)
    return run(objects, wh, run_ts, source_prefix=SOURCE_PREFIX)


def upsert_work_orders_from_files(spark: SparkSession, d: str) -> DataFrame:
    """Merge the good files' work orders into the latest-version table; return the new table."""
    wh = Warehouse(spark, fresh_work_dir(spark, "upsert"))
    batch = _stage(spark, d, "ordens_servico")
    merged = ingest.merge_latest_work_orders(tables.read_orders(spark, d), batch)
    wh.replace({("intermediate", "ordens_servico_latest"): merged})
    return wh.read("intermediate", "ordens_servico_latest")


def build_marts(spark: SparkSession, d: str, gate: bool = True) -> DataFrame:
    wh = Warehouse(spark, fresh_work_dir(spark, "build"))
    wh.seed_staging(_staging(spark, d))
    return build.build_marts(wh, gate=gate).models


def _daily_runs(spark: SparkSession, d: str) -> Warehouse:
    from oficina.plans.history import add_daily_runs
    wh = Warehouse(spark, fresh_work_dir(spark, "history"))
    wh.seed_staging(_staging(spark, d))
    add_daily_runs(tables.read_landing_objects(spark, d), wh, SOURCE_PREFIX)
    return wh


def mart_history_by_run(spark: SparkSession, d: str) -> DataFrame:
    """The cost mart as each daily refresh left it."""
    from oficina.plans.history import history_name
    return _daily_runs(spark, d).read("marts", history_name("fct_facilities_custos"))


def source_checks_by_run(spark: SparkSession, d: str) -> DataFrame:
    """The source checks after each daily refresh."""
    from oficina.plans.history import SOURCE_CHECKS_HISTORY
    return _daily_runs(spark, d).read(*SOURCE_CHECKS_HISTORY)


def ingest_and_build(spark: SparkSession, d: str, run_ts: dt.datetime = DEFAULT_RUN_TS
                     ) -> DataFrame:
    from oficina.plans.refresh import ingest_and_build as run
    wh = Warehouse(spark, fresh_work_dir(spark, "refresh"))
    wh.seed_staging(_staging(spark, d))
    return run(tables.read_landing_objects(spark, d), wh, run_ts, source_prefix=SOURCE_PREFIX).steps


def publish_marts(spark: SparkSession, d: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Release the marts before and after a load of the landing files; return what each release holds."""
    from oficina.plans import releases
    wh = Warehouse(spark, fresh_work_dir(spark, "releases"))
    wh.seed_staging(_staging(spark, d))
    releases.publish_release(wh)
    ingest.ingest_landing_files(tables.read_landing_objects(spark, d), wh, run_ts, source_prefix=SOURCE_PREFIX)
    releases.publish_release(wh)
    return releases.release_totals(wh)


def restore_staging_from_archive(spark: SparkSession, d: str, until: dt.datetime | None = None) -> DataFrame:
    """Rebuild staging from the archived files, up to a moment if given; return a row per file."""
    from oficina.plans.restore import restore_staging
    wh = Warehouse(spark, fresh_work_dir(spark, "restore"))
    return restore_staging(tables.read_landing_objects(spark, d), wh, until)


def clean_staging_labels(spark: SparkSession, d: str) -> DataFrame:
    """Clean the labels of staging and rebuild the marts; return the work orders as stored then."""
    from oficina.plans.labels import clean_staging, with_undocumented
    wh = Warehouse(spark, fresh_work_dir(spark, "clean-labels"))
    clean_staging({"ordens_servico": tables.read_orders(spark, d), "equipamentos": tables.read_equipment(spark, d),
                   "tecnicos": tables.read_technicians(spark, d)}, wh)
    return with_undocumented(wh.staging("ordens_servico"), "ordens_servico")


# --- Arrivals and streams --------------------------------------------------------------------

def arrival_windows(spark: SparkSession, d: str) -> DataFrame:
    from oficina.streaming import arrivals
    return arrivals.arrival_windows(tables.read_arrivals(spark, d))


def arrival_burst_stats(spark: SparkSession, d: str) -> DataFrame:
    from oficina.streaming import arrivals
    return arrivals.burst_stats(tables.read_arrivals(spark, d))


def late_arrival_events(spark: SparkSession, d: str) -> DataFrame:
    from oficina.streaming import arrivals
    return arrivals.late_events(tables.read_arrivals(spark, d))


def _stream_to_parquet(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    from oficina.streaming.runner import run_available
    work = fresh_work_dir(spark, purpose)
    run_available(df, f"{work}/checkpoint", "append", sink_path=f"{work}/output")
    return spark.read.parquet(f"{work}/output")


def arrival_windows_stream(spark: SparkSession, d: str) -> DataFrame:
    from oficina.streaming import arrivals
    from oficina.streaming.runner import read_table_stream
    stream = read_table_stream(spark, d, "arrivals", schemas.ARRIVALS)
    return _stream_to_parquet(spark, arrivals.arrival_windows(stream), "arrival-windows")


def arrival_event_dedup(spark: SparkSession, d: str) -> DataFrame:
    from oficina.streaming import arrivals
    from oficina.streaming.runner import read_table_stream
    stream = read_table_stream(spark, d, "arrivals", schemas.ARRIVALS)
    return _stream_to_parquet(spark, arrivals.dedup_events(stream), "arrival-dedup")


def stream_ingest_landing_files(spark: SparkSession, d: str) -> DataFrame:
    from oficina.streaming.loads import ingest_stream
    from oficina.streaming.runner import read_table_stream
    wh = Warehouse(spark, fresh_work_dir(spark, "stream-ingest"))
    stream = read_table_stream(spark, d, "landing_files", schemas.LANDING_OBJECTS)
    ingest_stream(stream, wh, f"{wh.root}/checkpoint", source_prefix=SOURCE_PREFIX)
    return wh.read("audit", "ingestion_logs", schemas.INGESTION_LOGS)


def stream_dedup_work_orders(spark: SparkSession, d: str) -> DataFrame:
    from oficina.plans.incremental import latest_orders_table
    from oficina.streaming.runner import read_table_stream, run_available
    work = fresh_work_dir(spark, "stream-dedup")
    table = latest_orders_table(spark, f"{work}/ordens_servico_latest")
    stream = read_table_stream(spark, d, "ordens_servico", schemas.ORDENS_SERVICO)
    run_available(stream, f"{work}/checkpoint", "append",
                  for_each_batch=lambda batch, _id: table.merge(batch, changes=False))
    return table.read()


def stream_fct_facilities_custos(spark: SparkSession, d: str) -> DataFrame:
    from oficina.plans.incremental import CostMart, latest_orders_table
    from oficina.streaming.runner import read_table_stream, run_available
    work = fresh_work_dir(spark, "stream-costs")
    equipment = materialize(dedup.dedup_equipment(tables.read_equipment(spark, d)), "equipment")
    mart = CostMart(spark, f"{work}/fct_facilities_custos",
                    latest_orders_table(spark, f"{work}/ordens_servico_latest"), equipment)
    mart.orders.ensure()
    mart.rebuild()
    stream = read_table_stream(spark, d, "ordens_servico", schemas.ORDENS_SERVICO)
    run_available(stream, f"{work}/checkpoint", "append",
                  for_each_batch=lambda batch, _id: mart.apply(batch))
    return mart.read()


def upsert_facilities_costs(spark: SparkSession, d: str) -> DataFrame:
    """Start from the mart over staging, then apply the good files' work orders as a batch."""
    from oficina.plans.incremental import CostMart, latest_orders_table
    work = fresh_work_dir(spark, "upsert-costs")
    equipment = materialize(dedup.dedup_equipment(tables.read_equipment(spark, d)), "equipment")
    mart = CostMart(spark, f"{work}/fct_facilities_custos",
                    latest_orders_table(spark, f"{work}/ordens_servico_latest"), equipment)
    mart.orders.merge(tables.read_orders(spark, d), changes=False)
    mart.rebuild()
    mart.apply(_stage(spark, d, "ordens_servico"))
    return mart.read()


def refresh_on_arrival(spark: SparkSession, d: str) -> DataFrame:
    from oficina.plans.refresh import run_triggers
    from oficina.streaming import arrivals
    wh = Warehouse(spark, fresh_work_dir(spark, "refresh-on-arrival"))
    wh.seed_staging(_staging(spark, d))
    triggers = arrivals.arrival_windows(tables.read_arrivals(spark, d))
    run_triggers(tables.read_landing_objects(spark, d), triggers, wh, source_prefix=SOURCE_PREFIX)
    return wh.read("audit", "ingestion_logs", schemas.INGESTION_LOGS)


def refresh_on_arrival_stream(spark: SparkSession, d: str) -> DataFrame:
    """Run the refreshes of the arrival stream; return one row per trigger window that ran."""
    from oficina.plans.refresh import REFRESH_RUNS, RUNS
    from oficina.streaming.refresh import refresh_on_arrival_stream as run
    from oficina.streaming.runner import read_table_stream
    wh = Warehouse(spark, fresh_work_dir(spark, "refresh-stream"))
    wh.seed_staging(_staging(spark, d))
    run(read_table_stream(spark, d, "arrivals", schemas.ARRIVALS), lambda: tables.read_landing_objects(spark, d),
        wh, f"{wh.root}/checkpoint", source_prefix=SOURCE_PREFIX)
    return wh.read(*RUNS, REFRESH_RUNS)
