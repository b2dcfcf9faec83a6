"""Keep one version of each record: the top row per key under a declared order.

Staging tables are append-only, so a record may be stored many times (replays, later versions,
re-dated versions). ``latest_per_key`` keeps, per key, the row that sorts first under the given
order. Rows still tied after that order are broken by every remaining column, descending with
NULLs last, so the kept row never depends on file or partition order.

Plan: ``row_number() = 1`` over a window partitioned by the key. Spark plans this as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map task forwards at
most one row per key; a key holding a large share of the rows (the NULL key, say) costs one row
per map task in the shuffle, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Only jobs that return the long description read it, so it must not decide between versions
#: that other columns tell apart.
LONG_TEXT = "descricao_servico"


def _as_order(c: str | Column) -> Column:
    return F.col(c).desc_nulls_last() if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = (),
                   tie_break: bool = True, last: Sequence[str] = ()) -> DataFrame:
    """One row per distinct key (NULL keys form one group).

    ``order`` lists the columns that pick the survivor; a plain name means "latest first"
    (descending, NULLs last). With ``tie_break`` the remaining columns, in schema order, break
    ties the same way, which makes the result deterministic; those in ``last`` come after all
    others, so jobs that do not read them keep the same rows unless only they differ.
    """
    ordering = [_as_order(c) for c in order]
    if tie_break:
        named = {c for c in order if isinstance(c, str)} | set(keys)
        ordering += [F.col(c).desc_nulls_last() 
                     for c in sorted(df.columns, key=lambda c: c in last) if c not in named]
    if not ordering:
        ordering = [F.lit(1)]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    rank_col = "__version_rank"
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def dedup_work_orders(orders: DataFrame) -> DataFrame:
    """Latest version of each work order: latest opening date, then latest closing date."""
    return latest_per_key(orders, ["id"], ["data_abertura", "data_conclusao"],
                          last=[LONG_TEXT])


def dedup_equipment(equipment: DataFrame) -> DataFrame:
    """Latest version of each equipment record by installation date."""
    return latest_per_key(equipment, ["id"], ["data_instalacao"])


def dedup_technicians(technicians: DataFrame) -> DataFrame:
    """One row per technician id; no column orders the versions, so only the tie-break decides."""
    return latest_per_key(technicians, ["id"], [])
