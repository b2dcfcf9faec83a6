import datetime as dt

import pytest
from pyspark.sql import functions as F

from oficina import schemas
from oficina.operators.dedup import dedup_equipment, dedup_work_orders
from oficina.plans import models
from oficina.plans.incremental import CostMart, latest_orders_table
from tests.fixtures import ORDENS, frames

D = dt.date


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("range_width", [None, 2])
def test_batches_in_any_order_give_the_deduplicated_table(spark, workdir, range_width):
    table = latest_orders_table(spark, f"{workdir}/latest", buckets=4, range_width=range_width)
    rows = ORDENS + [(None, 1, 10, "Preventiva", "Baixa", None, None, 1.0, 1.0, 1.0, None, "x"),
                     (None, 2, 10, "Preventiva", "Baixa", D(2025, 1, 1), None, 1.0, 1.0, 1.0,
                      None, "y")]
    for chunk in (rows[5:], rows[:2], rows[2:5], rows[:2]):
        table.merge(spark.createDataFrame(chunk, schemas.ORDENS_SERVICO))
    want = dedup_work_orders(spark.createDataFrame(rows, schemas.ORDENS_SERVICO))
    assert _sorted(table.read()) == _sorted(want)


def test_cost_mart_corrections_equal_a_rebuild(spark, workdir):
    f = frames(spark)
    eq = dedup_equipment(f["equipamentos"])
    mart = CostMart(spark, f"{workdir}/mart", latest_orders_table(spark, f"{workdir}/l", 4), eq)
    mart.orders.merge(spark.createDataFrame(ORDENS[:4], schemas.ORDENS_SERVICO))
    mart.rebuild()
    # A newer version moves order 101 to another month and type; order 103 arrives late.
    update = [(101, 2, 20, "Corretiva", "Baixa", D(2025, 3, 2), None, 8.0, 5.0, 100.0, None,
               "Finalizada")] + ORDENS[4:]
    mart.apply(spark.createDataFrame(update, schemas.ORDENS_SERVICO))
    mart.apply(spark.createDataFrame(update, schemas.ORDENS_SERVICO))
    everything = spark.createDataFrame(ORDENS + update, schemas.ORDENS_SERVICO)
    full = models.fct_facilities_custos(models.enrich_orders(
        dedup_work_orders(everything), eq, equipment_attributes=["setor"]))
    assert _sorted(mart.read()) == _sorted(full)
    gone = mart.read().filter((F.col("setor") == "Produção")
                              & (F.col("tipo_manutencao") == "Preventiva"))
    assert gone.count() == 0


def test_cost_mart_catches_up_after_a_stop_between_orders_and_mart(spark, workdir, monkeypatch):
    f = frames(spark)
    eq = dedup_equipment(f["equipamentos"])
    mart = CostMart(spark, f"{workdir}/mart", latest_orders_table(spark, f"{workdir}/l", 4), eq)
    mart.orders.merge(spark.createDataFrame(ORDENS[:2], schemas.ORDENS_SERVICO))
    mart.rebuild()

    def stop(*_):
        raise RuntimeError("stopped")
    batch = spark.createDataFrame(ORDENS[2:], schemas.ORDENS_SERVICO)
    with monkeypatch.context() as patched:
        patched.setattr("oficina.plans.incremental.combine", stop)
        with pytest.raises(RuntimeError):
            mart.apply(batch)
    mart.apply(batch)
    full = models.fct_facilities_custos(models.enrich_orders(
        dedup_work_orders(f["ordens_servico"]), eq, equipment_attributes=["setor"]))
    assert _sorted(mart.read()) == _sorted(full)
    assert mart._behind() == 0
