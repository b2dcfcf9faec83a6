"""All jobs see the same version of a record, and tables may be stored as several files."""

import tempfile

import pytest
from pyspark.sql import functions as F

from oficina import jobs


def _sums(df, keys, value):
    return {tuple(r)[:-1]: r[-1] for r in
            df.groupBy(*keys).agg(F.round(F.sum(value), 4)).collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_kpis_equal_sums_over_the_marts(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert (_sums(jobs.kpi_downtime_by_sector(spark, folder), ["setor"], "horas_parada_total")
            == _sums(jobs.fct_equipamentos_parada(spark, folder), ["setor"], "horas_parada_total"))
    month = ["setor", "ano_mes"]
    assert (_sums(jobs.kpi_cost_by_sector_month(spark, folder), month, "custo_total")
            == _sums(jobs.fct_facilities_custos(spark, folder), month, "custo_total"))


@pytest.mark.parametrize("job", ["stream_fct_facilities_custos", "stream_dedup_work_orders",
                                 "arrival_windows_stream", "arrival_event_dedup",
                                 "stream_ingest_landing_files"])
def test_streams_read_tables_of_several_files(spark, data_dir, job):
    whole, parts = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="oficina-parts-")
    for name in ("ordens_servico", "equipamentos", "tecnicos", "arrivals", "landing_files"):
        spark.read.parquet(f"{whole}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    run = getattr(jobs, job)
    got = [run(spark, folder) for folder in (whole, parts)]
    assert got[0].count() == got[1].count() > 0
