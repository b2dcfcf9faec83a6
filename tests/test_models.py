import datetime as dt

from pyspark.sql import functions as F

from oficina.operators.dedup import dedup_work_orders
from oficina.plans import kpis, models
from tests.fixtures import frames


def _enriched(spark):
    f = frames(spark)
    return models.int_ordens_servico_enriched(f["ordens_servico"], f["equipamentos"],
                                              f["tecnicos"])


def test_enriched_has_one_row_per_order_and_the_declared_columns(spark):
    e = _enriched(spark)
    assert e.columns == models.ENRICHED_COLUMNS
    rows = {r["id"]: r for r in e.collect()}
    assert sorted(rows) == [100, 101, 102, 103, 104]
    assert rows[100]["status"] == "Finalizada"
    assert rows[103]["data_abertura"] == dt.date(2025, 2, 1)
    assert rows[101]["setor"] == "Produção" and rows[101]["criticidade"] == "A"
    assert rows[104]["setor"] is None and rows[104]["nome_completo"] is None


def test_equipment_mart_values_and_order(spark):
    out = models.fct_equipamentos_parada(_enriched(spark)).collect()
    assert [r["equipamento_id"] for r in out] == [1, 9, 2]
    one, nine, two = out
    assert (one["total_os"], one["total_os_corretivas"], one["horas_parada_total"],
            one["mttr"]) == (3, 2, 24.0, 6.0)
    assert abs(one["taxa_recorrencia"] - 2 / 3) < 1e-15
    assert (nine["tag_ativo"], nine["mttr"], nine["taxa_recorrencia"]) == (None, 10.0, 1.0)
    assert (two["mttr"], two["taxa_recorrencia"], two["criticidade"]) == (None, 0.0, "C")


def test_cost_mart_values(spark):
    out = {(r["setor"], r["ano_mes"], r["tipo_manutencao"]): r
           for r in models.fct_facilities_custos(_enriched(spark)).collect()}
    assert len(out) == 4
    r = out[("Produção", dt.date(2025, 1, 1), "Corretiva")]
    assert (r["total_os"], r["custo_pecas_total"], r["custo_mao_obra_total"], r["custo_total"],
            r["custo_medio_por_os"]) == (2, 400.0, 600.0, 1000.0, 500.0)
    assert out[(None, dt.date(2024, 12, 1), "Corretiva")]["custo_total"] == 300.0


def test_technician_mart_values(spark):
    out = {r["tecnico_id"]: r for r in models.fct_tecnicos_performance(_enriched(spark)).collect()}
    assert sorted(out) == [10, 20, 99]
    assert (out[10]["total_os_concluidas"], out[10]["custo_mao_obra_total"],
            out[10]["custo_mao_obra_medio"], out[10]["tempo_medio_atendimento"]) == (
        1, 600.0, 300.0, 8.0)
    assert out[99]["nome_completo"] is None and out[99]["custo_mao_obra_total"] == 100.0


def test_cost_with_a_missing_part_adds_nothing(spark):
    f = frames(spark)
    orders = f["ordens_servico"].withColumn(
        "custo_pecas", F.when(F.col("id") == 102, F.lit(None)).otherwise(F.col("custo_pecas")))
    e = models.int_ordens_servico_enriched(orders, f["equipamentos"], f["tecnicos"])
    r = [x for x in models.fct_facilities_custos(e).collect()
         if x["setor"] == "Produção" and x["tipo_manutencao"] == "Corretiva"][0]
    assert (r["custo_pecas_total"], r["custo_total"], r["custo_medio_por_os"]) == (
        100.0, 300.0, 300.0)


def test_kpis_weight_by_orders(spark):
    e = _enriched(spark)
    prod = [r for r in kpis.mean_cost_per_order_by_sector(e).collect() if r["setor"] == "Produção"]
    assert abs(prod[0]["custo_medio_por_os"] - 1100 / 3) < 1e-9
    share = {r["tipo_manutencao"]: r["pct"]
             for r in kpis.share_by_maintenance_type(e).collect()}
    assert share == {"Corretiva": 60.0, "Preventiva": 20.0, "Preditiva": 20.0}
    mttr = {r["equipamento_id"]: r for r in kpis.mttr_per_equipment(e).collect()}
    assert (mttr[1]["mttr_todas"], mttr[1]["mttr_finalizadas"]) == (8.0, 6.0)


def test_period_applies_after_deduplication(spark):
    f = frames(spark)
    latest = dedup_work_orders(f["ordens_servico"])
    # Order 103 was re-dated to February; its January version must not count in January.
    jan = kpis.orders_by_status(latest, "2025-01-01", "2025-02-01").collect()
    assert sum(r["total_os"] for r in jan) == 3


def test_top_mttr_of_critical_equipment(spark):
    out = kpis.critical_equipment_top_mttr(models.fct_equipamentos_parada(_enriched(spark)), k=10).collect()
    assert [(r["rank"], r["equipamento_id"], r["mttr"]) for r in out] == [(1, 1, 6.0)]


def test_mtbf_is_the_mean_gap_between_corrective_orders(spark):
    e = _enriched(spark)
    out = {r["equipamento_id"]: r for r in kpis.mtbf_per_equipment(e).collect()}
    # Equipment 1: corrective orders opened on January 5 and January 20.
    assert list(out) == [1]
    assert (out[1]["failures"], out[1]["mtbf_days"]) == (2, 15.0)
