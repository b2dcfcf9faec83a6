"""The models stay inside the JVM and never form a cartesian product."""

from oficina.plans import kpis, models, reports
from tests.fixtures import frames

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_plans(spark):
    f = frames(spark)
    e = models.int_ordens_servico_enriched(f["ordens_servico"], f["equipamentos"], f["tecnicos"])
    plans = [e, models.fct_equipamentos_parada(e), models.fct_facilities_custos(e),
             models.fct_tecnicos_performance(e), kpis.share_by_maintenance_type(e),
             reports.top_downtime_equipment_per_sector(models.fct_equipamentos_parada(e))]
    for df in plans:
        text = _plan(df)
        assert not any(word in text for word in FORBIDDEN), text


def test_orders_are_aggregated_before_they_meet_a_large_dimension(spark):
    f = frames(spark)
    orders = models.latest_orders(f["ordens_servico"])
    marts = [models.equipment_downtime(orders, models.latest_equipment(f["equipamentos"])),
             models.technician_performance(orders, models.latest_technicians(f["tecnicos"]))]
    for mart in marts:
        above, _, below = mart._jdf.queryExecution().optimizedPlan().toString().partition("Join LeftOuter")
        assert below.count("Aggregate [") == 1 and "Aggregate [" not in above


def test_dedup_limits_rows_before_the_shuffle(spark):
    f = frames(spark)
    e = models.int_ordens_servico_enriched(f["ordens_servico"], f["equipamentos"], f["tecnicos"])
    text = e._jdf.queryExecution().sparkPlan().toString()
    # Three deduplications, each with a partial limit before its shuffle and a final one after.
    assert text.count("WindowGroupLimit") == 6
    assert "Partial" in text and "Final" in text
