"""The checked build: source checks, the six models, then the mart checks.

Source checks run on the raw staging tables. With the gate on, a model is skipped when a check on
a source it needs (directly or through another model) fails, and a skipped model keeps its
previous version. The enriched orders are written once and read back by every later model, so the
deduplication runs once per build. Mart checks run after the marts are written: they report,
they do not undo the write.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina import schemas
from oficina.operators.quality import Check, run_checks
from oficina.plans import models
from oficina.warehouse import Warehouse

SOURCE_CHECKS = (
    Check("equipamentos", "id", "not_null"),
    Check("tecnicos", "id", "not_null"),
    Check("ordens_servico", "id", "not_null"),
    Check("ordens_servico", "equipamento_id", "not_null"),
    Check("ordens_servico", "equipamento_id", "relationships", parent="equipamentos"),
    Check("ordens_servico", "tecnico_id", "not_null"),
    Check("ordens_servico", "tecnico_id", "relationships", parent="tecnicos"),
    Check("tipo_manutencao", "id_tipo", "not_null"),
    Check("tipo_manutencao", "tipo_manutencao", "not_null"),
)

MART_CHECKS = (
    Check("fct_facilities_custos", "setor", "not_null"),
    Check("fct_facilities_custos", "ano_mes", "not_null"),
    Check("fct_facilities_custos", "tipo_manutencao", "not_null"),
    Check("fct_facilities_custos", "tipo_manutencao", "accepted_values",
          accepted=schemas.MAINTENANCE_TYPES),
    Check("fct_equipamentos_parada", "equipamento_id", "unique"),
    Check("fct_equipamentos_parada", "equipamento_id", "not_null"),
    Check("fct_equipamentos_parada", "criticidade", "accepted_values",
          accepted=schemas.CRITICALITIES),
    Check("fct_tecnicos_performance", "tecnico_id", "unique"),
    Check("fct_tecnicos_performance", "tecnico_id", "not_null"),
)

# Models in build order, with their layer and the staging sources they need (transitively).
MODELS: tuple[tuple[str, str, frozenset[str]], ...] = (
    ("int_ordens_servico_enriched", "intermediate",
     frozenset({"ordens_servico", "equipamentos", "tecnicos"})),
    ("int_tipo_manutencao", "intermediate", frozenset({"tipo_manutencao"})),
    ("int_equipamentos_parada", "intermediate",
     frozenset({"ordens_servico", "equipamentos", "tecnicos"})),
    ("fct_facilities_custos", "marts", frozenset({"ordens_servico", "equipamentos", "tecnicos"})),
    ("fct_tecnicos_performance", "marts",
     frozenset({"ordens_servico", "equipamentos", "tecnicos"})),
    ("fct_equipamentos_parada", "marts",
     frozenset({"ordens_servico", "equipamentos", "tecnicos"})),
)

ENRICHED = "int_ordens_servico_enriched"
MARTS = ("fct_facilities_custos", "fct_equipamentos_parada", "fct_tecnicos_performance")

BUILD_REPORT = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])


@dataclass(frozen=True)
class BuildResult:
    models: DataFrame
    source_checks: DataFrame
    mart_checks: DataFrame | None

    @property
    def skipped(self) -> int:
        return self.models.filter(F.col("status") == "skipped").count()


def failed_sources(summary_rows: list) -> set[str]:
    return {r["table_name"] for r in summary_rows if r["status"] == "fail"}


def build_marts(warehouse: Warehouse, gate: bool = True, staging: Mapping[str, DataFrame] | None = None,
                only: Collection[str] | None = None) -> BuildResult:
    """Build all models, or those in ``only``, from the staging tables or those given.

    The three marts and the models beside them are published together.
    """
    spark: SparkSession = warehouse.spark
    staging = staging or {name: warehouse.staging(name) for name in schemas.STAGING}
    source_report = run_checks(staging, SOURCE_CHECKS)
    # Nine summary rows: small and bounded by the number of declared checks.
    failing = failed_sources(source_report.collect()) if gate else set()
    wanted = [m for m in MODELS if only is None or m[0] in only]
    due = {name: layer for name, layer, needs in wanted if not needs & failing}

    if ENRICHED in due:
        orders = models.int_ordens_servico_enriched(
            staging["ordens_servico"], staging["equipamentos"], staging["tecnicos"])
        warehouse.replace({("intermediate", ENRICHED): orders})
    enriched = warehouse.read("intermediate", ENRICHED) if set(due) - {ENRICHED, "int_tipo_manutencao"} else None
    rest = {(layer, name): models.int_tipo_manutencao(staging["tipo_manutencao"]) if name == "int_tipo_manutencao"
            else getattr(models, name)(enriched) for name, layer in due.items() if name != ENRICHED}
    if rest:
        warehouse.replace(rest)

    report = [(name, "built", warehouse.read(layer, name).count()) if name in due else (name, "skipped", None)
              for name, layer, _ in wanted]
    mart_report = None
    if set(MARTS) <= set(due):
        mart_report = run_checks({m: warehouse.read("marts", m) for m in MARTS}, MART_CHECKS)
    return BuildResult(spark.createDataFrame(report, BUILD_REPORT), source_report, mart_report)


# --- Inputs of the check jobs, and reference SQL (DuckDB) ------------------------------------

SUITE_INPUTS = models.MART_INPUTS
UNIQUE_INPUTS = models.EQUIPMENT_MART_INPUTS.union(models.TECHNICIAN_MART_INPUTS)
ACCEPTED_INPUTS = models.EQUIPMENT_MART_INPUTS.union(models.COST_MART_INPUTS)


def _mart_ctes(inputs: models.Inputs) -> str:
    """CTEs with the rows (keys and attributes) of the marts the checks read."""
    ctes = [f"e AS ({models.enriched_sql(inputs)})"]
    if "setor" in inputs.equipment:
        ctes.append("fct_facilities_custos AS (SELECT setor, CAST(date_trunc('month', "
                    "data_abertura) AS DATE) AS ano_mes, tipo_manutencao FROM e "
                    "GROUP BY 1, 2, 3)")
        ctes.append("fct_equipamentos_parada AS (SELECT equipamento_id, tag_ativo, "
                    "nome_equipamento, setor, criticidade FROM e GROUP BY 1, 2, 3, 4, 5)")
    if inputs.technicians:
        ctes.append("fct_tecnicos_performance AS (SELECT tecnico_id, nome_completo, "
                    "especialidade, nivel_experiencia FROM e GROUP BY 1, 2, 3, 4)")
    return "WITH " + ",\n".join(ctes) + "\n"


def _failures_sql(chk: Check) -> str:
    t, c = chk.table, chk.column
    if chk.kind == "not_null":
        return f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"
    if chk.kind == "unique":
        return (f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
                f"GROUP BY {c} HAVING count(*) > 1))")
    if chk.kind == "accepted_values":
        values = ", ".join(f"'{v}'" for v in chk.accepted)
        return (f"(SELECT count(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL "
                f"AND {c} NOT IN ({values}))")
    return (f"(SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
            f"(SELECT {chk.parent_column} FROM {chk.parent} WHERE {chk.parent_column} "
            f"IS NOT NULL))")


def checks_sql(checks, columns=("table_name", "column_name", "check_name", "failures",
                                "status"), inputs: models.Inputs | None = None) -> str:
    parts = []
    for chk in checks:
        failures = _failures_sql(chk)
        values = {"table_name": f"'{chk.table}'", "column_name": f"'{chk.column}'",
                  "check_name": f"'{chk.kind}'", "failures": f"{failures}",
                  "parent": f"'{chk.parent}.{chk.parent_column}'",
                  "status": f"CASE WHEN {failures} = 0 THEN 'pass' ELSE 'fail' END"}
        parts.append("SELECT " + ", ".join(f"{values[c]} AS {c}" for c in columns))
    prefix = _mart_ctes(inputs) if inputs is not None else ""
    return prefix + "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = checks_sql([c for c in SOURCE_CHECKS if c.kind == "not_null"],
                                ("table_name", "column_name", "failures", "status"))
CHECK_RELATIONSHIPS_SQL = checks_sql(
    [c for c in SOURCE_CHECKS if c.kind == "relationships"],
    ("table_name", "column_name", "parent", "failures", "status"))
CHECK_UNIQUE_SQL = checks_sql([c for c in MART_CHECKS if c.kind == "unique"],
                              ("table_name", "column_name", "failures", "status"), UNIQUE_INPUTS)
CHECK_SUITE_SQL = checks_sql(list(SOURCE_CHECKS) + list(MART_CHECKS), inputs=SUITE_INPUTS)
CHECK_ACCEPTED_VALUES_SQL = _mart_ctes(ACCEPTED_INPUTS) + "\nUNION ALL\n".join(
    f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, {c.column} AS value, "
    f"count(*) AS rows FROM {c.table} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
    f"({', '.join(repr(v) for v in c.accepted)}) GROUP BY {c.column}"
    for c in MART_CHECKS if c.kind == "accepted_values")
