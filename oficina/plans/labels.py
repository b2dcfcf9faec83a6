"""Cleaning the categorical columns of staging, and the marts that follow from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oficina import schemas
from oficina.functions.labels import cleaned
from oficina.plans.releases import publish_release
from oficina.warehouse import Warehouse


def clean_labels(rows: DataFrame, table: str) -> DataFrame:
    """Rows of a staging table with every spelling variant replaced by its documented value."""
    values = {column: labels for (owner, column), labels in schemas.DOCUMENTED_VALUES.items() if owner == table}
    return rows.withColumns({c: cleaned(F.col(c), labels) for c, labels in values.items()})


def with_undocumented(rows: DataFrame, table: str) -> DataFrame:
    """Add ``nao_documentados``: the columns whose value is not a documented one, in declared order."""
    names = [F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(labels)), F.lit(column))
             for (owner, column), labels in schemas.DOCUMENTED_VALUES.items() if owner == table]
    return rows.withColumn("nao_documentados", F.array_compact(F.array(*names)))


def clean_staging(staging: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Store the staging tables with clean labels, all at once, and release the marts built from them."""
    warehouse.seed_staging({table: clean_labels(rows, table) for table, rows in staging.items()})
    publish_release(warehouse)


# Reference SQL (DuckDB), which removes accents and white space by functions of its own.
_SPACES = " || ".join(f"chr({c})" for c in (9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233,
                                            8239, 8287, 12288))


def _clean_sql(column: str) -> str:
    labels = schemas.DOCUMENTED_VALUES["ordens_servico", column]
    plain = f"lower(strip_accents(trim({column}, {_SPACES})))"
    cases = " ".join(f"WHEN lower(strip_accents('{v}')) THEN '{v}'" for v in labels)
    return f"CASE {plain} {cases} ELSE {column} END"


_LABELS = [column for table, column in schemas.DOCUMENTED_VALUES if table == "ordens_servico"]
CLEAN_WORK_ORDERS_SQL = f"""
SELECT *, list_filter([{", ".join(
    f"CASE WHEN {c} NOT IN {schemas.DOCUMENTED_VALUES['ordens_servico', c]} THEN '{c}' END" for c in _LABELS)}],
    lambda x: x IS NOT NULL) AS nao_documentados
FROM (SELECT * REPLACE ({", ".join(f"{_clean_sql(c)} AS {c}" for c in _LABELS)}) FROM ordens_servico)"""
