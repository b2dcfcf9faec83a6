import datetime as dt

from oficina import schemas
from oficina.plans import models, reports
from tests.fixtures import ORDENS, frames

D = dt.date


def test_duplicate_report_counts_replays_and_ambiguity(spark):
    tied = (105, 1, 10, "Corretiva", "Alta", D(2025, 1, 5), None, 1.0, 1.0, 1.0, None, "x")
    tied2 = (105, 1, 10, "Corretiva", "Alta", D(2025, 1, 5), None, 2.0, 1.0, 1.0, None, "x")
    rows = ORDENS + [ORDENS[0], tied, tied2, tied]
    out = {r["id"]: r for r in reports.duplicate_deliveries(
        spark.createDataFrame(rows, schemas.ORDENS_SERVICO)).collect()}
    assert sorted(out) == [100, 103, 105]
    assert (out[100]["versions"], out[100]["distinct_versions"], out[100]["replays"],
            out[100]["ambiguous"]) == (3, 2, 1, False)
    assert (out[105]["versions"], out[105]["replays"], out[105]["ambiguous"]) == (3, 1, True)


def test_conflicting_versions(spark):
    f = frames(spark)
    out = {(r["table_name"], r["id"]): r for r in
           reports.conflicting_versions(f["equipamentos"], f["tecnicos"]).collect()}
    assert list(out) == [("equipamentos", 1)]
    assert (out[("equipamentos", 1)]["versions"], out[("equipamentos", 1)]["tied_latest"]) == (
        2, False)


def test_quarantine_reasons_in_rule_order(spark):
    f = frames(spark)
    extra = [(None, None, 99, "Corretiva", "Alta", None, None, 1.0, 1.0, 1.0, None, "x")]
    orders = f["ordens_servico"].unionByName(spark.createDataFrame(extra, schemas.ORDENS_SERVICO))
    out = [r for r in reports.split_quarantine(orders, f["equipamentos"], f["tecnicos"]).collect()
           if r["reasons"]]
    reasons = sorted(tuple(r["reasons"]) for r in out)
    assert reasons == [("null_id", "null_equipamento_id", "orphan_tecnico_id"),
                       ("orphan_equipamento_id", "orphan_tecnico_id")]


def test_reconciliation_agrees(spark):
    f = frames(spark)
    e = models.int_ordens_servico_enriched(f["ordens_servico"], f["equipamentos"], f["tecnicos"])
    assert all(r["ok"] for r in reports.reconcile_totals(e).collect())


def test_idle_equipment(spark):
    f = frames(spark)
    out = [r["id"] for r in reports.idle_equipment(f["equipamentos"], f["ordens_servico"]).collect()]
    assert out == [3]


def test_quantiles_stay_within_the_rank_bound(spark):
    rows = [(i, 1, 1, "Corretiva", "Alta", D(2025, 1, 1), None, float(i % 97) / 4, 1.0, 1.0,
             None, "Finalizada") for i in range(5000)]
    e = models.enrich_orders(spark.createDataFrame(rows, schemas.ORDENS_SERVICO),
                             spark.createDataFrame([(1, "t", "n", "S", "f", None, "A")],
                                                   schemas.EQUIPAMENTOS),
                             equipment_attributes=["setor"])
    r = reports.approx_downtime_quantiles_by_sector(e).collect()[0]
    values = sorted(x[7] for x in rows)
    n = len(values)
    for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_quarantine_of_clean_orders_is_empty(spark):
    from oficina.jobs import quarantine
    f = frames(spark)
    clean = f["ordens_servico"].filter("id <> 104")
    assert quarantine(spark, clean, f["equipamentos"], f["tecnicos"]).count() == 0
    assert quarantine(spark, f["ordens_servico"], f["equipamentos"], f["tecnicos"]).count() == 1
