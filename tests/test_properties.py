"""Laws of the models on generated staging rows (small rows, odd values included)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oficina import schemas
from oficina.operators.dedup import dedup_work_orders
from oficina.plans import models
from tests.fixtures import frames

DATES = st.one_of(st.none(), st.dates(dt.date(2024, 12, 1), dt.date(2025, 3, 1)))
TEXT = st.sampled_from([None, "Corretiva", "corretiva", "Corretiva ", "Preventiva", "Preditiva"])
STATUS = st.sampled_from([None, "Finalizada", "Cancelada", "Em Andamento"])
HOURS = st.one_of(st.none(), st.integers(0, 40).map(lambda q: q / 4))

ROW = st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from([None, 1, 2, 9]),
                st.sampled_from([None, 10, 20, 99]), TEXT, st.just("Alta"), DATES, DATES,
                HOURS, HOURS, HOURS, st.sampled_from([None, "x", "y"]), STATUS)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=25), seed=st.randoms())
def test_replay_and_order_do_not_change_the_latest_versions(spark, rows, seed):
    shuffled = list(rows) + list(rows[: len(rows) // 2])
    seed.shuffle(shuffled)
    a = dedup_work_orders(spark.createDataFrame(rows, schemas.ORDENS_SERVICO)).collect()
    b = dedup_work_orders(spark.createDataFrame(shuffled, schemas.ORDENS_SERVICO)).collect()
    assert _sorted(a) == _sorted(b)
    assert len(a) == len({r[0] for r in rows})


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_order_counts_add_up_between_layers(spark, rows):
    f = frames(spark)
    orders = spark.createDataFrame(rows, schemas.ORDENS_SERVICO)
    e = models.int_ordens_servico_enriched(orders, f["equipamentos"], f["tecnicos"])
    n = e.count()
    assert n == len({r[0] for r in rows})
    for mart in (models.fct_equipamentos_parada(e), models.fct_facilities_custos(e)):
        assert mart.agg(F.sum("total_os")).first()[0] == n
