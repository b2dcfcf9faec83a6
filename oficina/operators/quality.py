"""Declarative data-quality checks.

A check counts failing rows (or values) and passes when the count is 0. Each function returns a
one-row-per-check summary ``(table_name, column_name, check_name, failures, status)``, computed
with aggregations only, so no failing row ever travels to the driver:

- ``not_null``: rows where the column is NULL; all columns of a table in one scan.
- ``unique``: distinct non-NULL values that occur in more than one row.
- ``accepted_values``: distinct non-NULL values outside the accepted set (exact comparison).
- ``relationships``: non-NULL child rows whose key matches no parent row (left anti join).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ["table_name", "column_name", "check_name", "failures", "status"]


def _status(failures):
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _summary(df: DataFrame, table: str, column: str, check: str, failures) -> DataFrame:
    return df.agg(failures.alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), F.col("failures").cast("long").alias("failures"),
        _status(F.col("failures")).alias("status"))


def not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL counts of several columns of one table, from a single aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures"))
                     for i, c in enumerate(columns)])
    return (counts.select(F.inline(rows))
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.lit("not_null").alias("check_name"),
                    F.col("failures").cast("long").alias("failures"),
                    _status(F.col("failures")).alias("status")))


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    repeated = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
                .filter(F.col("count") > 1))
    return _summary(repeated, table, column, "unique", F.count(F.lit(1)))


def failing_values(df: DataFrame, column: str, accepted: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` and the rows holding each."""
    values = list(accepted)
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def accepted_values(df: DataFrame, table: str, column: str, accepted: Iterable[str]) -> DataFrame:
    return _summary(failing_values(df, column, accepted), table, column, "accepted_values",
                    F.count(F.lit(1)))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id"
            ) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent_column`` of ``parent``."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).distinct()
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def relationships(child: DataFrame, table: str, column: str, parent: DataFrame,
                  parent_column: str = "id") -> DataFrame:
    return _summary(orphans(child, column, parent, parent_column), table, column,
                    "relationships", F.count(F.lit(1)))


@dataclass(frozen=True)
class Check:
    """A declared check on a named table."""

    table: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str = "id"


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks and union their summaries, in declaration order.

    Not-null checks on one table share one scan. The result is small (one row per check).
    """
    parts: list[tuple[int, DataFrame]] = []
    by_table: dict[str, list[tuple[int, str]]] = {}
    for i, chk in enumerate(checks):
        if chk.kind == "not_null":
            by_table.setdefault(chk.table, []).append((i, chk.column))
    for table, cols in by_table.items():
        order = F.create_map(*[x for i, c in cols for x in (F.lit(c), F.lit(i))])
        summary = not_null(tables[table], table, [c for _, c in cols])
        parts.append((cols[0][0], summary.withColumn("__order", order[F.col("column_name")])))
    for i, chk in enumerate(checks):
        if chk.kind == "not_null":
            continue
        df = tables[chk.table]
        if chk.kind == "unique":
            summary = unique(df, chk.table, chk.column)
        elif chk.kind == "accepted_values":
            summary = accepted_values(df, chk.table, chk.column, chk.accepted)
        elif chk.kind == "relationships":
            summary = relationships(df, chk.table, chk.column, tables[chk.parent],
                                    chk.parent_column)
        else:
            raise ValueError(f"unknown check kind: {chk.kind}")
        parts.append((i, summary.withColumn("__order", F.lit(i))))
    result = parts[0][1]
    for _, p in parts[1:]:
        result = result.unionByName(p)
    return result.orderBy("__order").drop("__order")
