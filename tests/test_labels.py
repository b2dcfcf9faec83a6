import unicodedata

from tests.fixtures import EQUIPAMENTOS, ORDENS, TECNICOS
from pyspark.sql import functions as F

from oficina import schemas
from oficina.functions.labels import cleaned
from oficina.plans.labels import clean_staging, with_undocumented
from oficina.warehouse import Warehouse


def matches(value, label):
    def plain(x):
        letters = "".join(c for c in unicodedata.normalize("NFD", x) if not unicodedata.category(c).startswith("M"))
        return letters.strip().casefold()
    return plain(value) == plain(label)


def test_spelling_variants_equal_a_comparison_by_unicode_rules(spark):
    labels = schemas.ORDER_STATUSES + schemas.SECTORS + schemas.PRIORITIES
    values = [None, "", " ", "Em  Andamento", "Em Andamento", "Medias", "Mêdia", "médiạ", "ALTA\n"]
    for label in labels:
        apart = unicodedata.normalize("NFD", label)
        values += [label, apart, apart.upper(), label.swapcase(), f" {label}　", f" {label}\t", f"x{label}",
                   label.replace("a", "ạ"), label.replace("i", "ı"), label.replace("I", "İ")]
    got = (spark.createDataFrame([(v,) for v in values], "v string")
           .select("v", cleaned(F.col("v"), labels)).collect())
    for value, label in got:
        assert label == next((x for x in labels if value is not None and matches(value, x)), value), value


def test_clean_tables_are_stored_and_feed_the_marts(spark, workdir):
    orders = [ORDENS[2], ORDENS[2], ORDENS[6][:3] + ("CORRETIVA ", "?", *ORDENS[6][5:11], "finalizada"),
              (None,) * 12]
    equipment = [r[:3] + ("logistica",) + r[4:6] + (" a",) for r in EQUIPAMENTOS]
    technicians = [r[:2] + ("MECANICA",) + r[3:5] + ("senior",) for r in TECNICOS]
    wh = Warehouse(spark, workdir)
    clean_staging({"ordens_servico": spark.createDataFrame(orders, schemas.ORDENS_SERVICO),
                   "equipamentos": spark.createDataFrame(equipment, schemas.EQUIPAMENTOS),
                   "tecnicos": spark.createDataFrame(technicians, schemas.TECNICOS)}, wh)
    stored = with_undocumented(wh.staging("ordens_servico"), "ordens_servico").collect()
    assert len(stored) == 4
    odd = next(r for r in stored if r["id"] == 104)
    assert (odd["tipo_manutencao"], odd["prioridade"], odd["status"]) == ("Corretiva", "?", "Finalizada")
    assert sorted(r["nao_documentados"] for r in stored) == [[], [], [], ["prioridade"]]
    assert {(r["setor"], r["criticidade"]) for r in wh.staging("equipamentos").collect()} == {("Logística", "A")}
    assert {(r["especialidade"], r["nivel_experiencia"]) for r in wh.staging("tecnicos").collect()} == {
        ("Mecânica", "Senior")}
    assert {r["setor"] for r in wh.read("marts", "fct_facilities_custos").collect()} == {"Logística", None}
