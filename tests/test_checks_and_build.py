from oficina.operators import quality
from oficina.plans import build, models
from oficina.warehouse import Warehouse
from tests.fixtures import frames


def _suite(spark):
    f = frames(spark)
    e = models.int_ordens_servico_enriched(f["ordens_servico"], f["equipamentos"], f["tecnicos"])
    marts = {"fct_facilities_custos": models.fct_facilities_custos(e),
             "fct_equipamentos_parada": models.fct_equipamentos_parada(e, ordered=False),
             "fct_tecnicos_performance": models.fct_tecnicos_performance(e)}
    return quality.run_checks({**f, **marts}, build.SOURCE_CHECKS + build.MART_CHECKS).collect()


def test_exactly_three_of_eighteen_checks_fail(spark):
    rows = _suite(spark)
    assert len(rows) == 18
    failing = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
               for r in rows if r["status"] == "fail"}
    assert failing == {
        ("ordens_servico", "equipamento_id", "relationships"): 1,
        ("ordens_servico", "tecnico_id", "relationships"): 1,
        ("fct_facilities_custos", "setor", "not_null"): 1,
    }


def test_accepted_values_compare_exactly(spark):
    df = spark.createDataFrame([("Corretiva",), ("corretiva",), ("Corretiva ",), (None,),
                                ("corretiva",)], "t string")
    out = {r["value"]: r["rows"] for r in
           quality.failing_values(df, "t", ["Corretiva", "Preventiva"]).collect()}
    assert out == {"corretiva": 2, "Corretiva ": 1}


def test_unique_counts_repeated_values_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k long")
    assert quality.unique(df, "t", "k").collect()[0]["failures"] == 1


def test_gate_skips_models_of_failing_sources_and_keeps_old_versions(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.seed_staging(frames(spark))
    result = build.build_marts(wh, gate=True)
    status = {r["model"]: (r["status"], r["rows"]) for r in result.models.collect()}
    assert status["int_tipo_manutencao"] == ("built", 4)
    for m in ("int_ordens_servico_enriched", "int_equipamentos_parada", "fct_facilities_custos",
              "fct_tecnicos_performance", "fct_equipamentos_parada"):
        assert status[m] == ("skipped", None)


def test_ungated_build_writes_every_model_with_descriptions(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.seed_staging(frames(spark))
    result = build.build_marts(wh, gate=False)
    rows = {r["model"]: r["rows"] for r in result.models.collect()}
    assert rows == {"int_ordens_servico_enriched": 5, "int_tipo_manutencao": 4,
                    "int_equipamentos_parada": 3, "fct_facilities_custos": 4,
                    "fct_tecnicos_performance": 3, "fct_equipamentos_parada": 3}
    mart = wh.read("marts", "fct_equipamentos_parada")
    assert mart.schema["mttr"].metadata.get("comment")
    failing = [r for r in result.mart_checks.collect() if r["status"] == "fail"]
    assert [(r["table_name"], r["column_name"]) for r in failing] == [
        ("fct_facilities_custos", "setor")]


def test_written_models_are_registered_with_descriptions(spark, workdir):
    wh = Warehouse(spark, workdir, database_prefix="maintenance_test")
    wh.seed_staging(frames(spark))
    build.build_marts(wh, gate=False)
    table = spark.catalog.getTable("maintenance_test_marts.fct_equipamentos_parada")
    assert "downtime" in (table.description or "").lower()
    cols = {c.name: c.description for c in
            spark.catalog.listColumns("maintenance_test_marts.fct_equipamentos_parada")}
    assert cols["mttr"] and "repair" in cols["mttr"].lower()
    assert spark.table("maintenance_test_marts.fct_equipamentos_parada").count() == 3


def test_build_over_an_empty_warehouse(spark, workdir):
    result = build.build_marts(Warehouse(spark, workdir), gate=True)
    rows = {r["model"]: (r["status"], r["rows"]) for r in result.models.collect()}
    assert rows["fct_facilities_custos"] == ("built", 0)
    assert rows["int_tipo_manutencao"] == ("built", 0)
