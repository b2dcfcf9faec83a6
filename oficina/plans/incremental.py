"""Incremental upkeep of the latest work orders and the cost mart.

New work-order versions arrive in batches (from landing files or a stream). The latest-version
table absorbs each batch with a bucketed upsert (:class:`oficina.operators.upsert.LatestTable`),
and the cost mart is then corrected for exactly the groups the batch touched: the groups of the
replaced versions (which lose an order) and of the new versions (which gain one). Those groups
are corrected by the contributions of the new versions minus those of the versions they
replace, kept as exact decimal sums and counts, so the mart equals a full rebuild, a group left
without orders disappears, and the work per batch follows the size of the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina import schemas
from oficina.operators.dedup import dedup_work_orders
from oficina.operators.upsert import LatestTable
from oficina.plans import models
from oficina.session import materialize

GROUP = ["setor", "ano_mes", "tipo_manutencao"]

# The maintained tables keep whole rows, so versions tied on their order columns are decided by
# every column; this is the cost mart they give, as DuckDB SQL over the staging tables.
MAINTAINED_COST_MART_SQL = models.facilities_costs_sql(
    models.Inputs(tuple(models.ORDER_COLUMNS), tuple(models.EQUIPMENT_COLUMNS)))
MART_COLUMNS = GROUP + ["total_os", "custo_pecas_total", "custo_mao_obra_total", "custo_total",
                        "custo_medio_por_os"]


# Work-order ids grow with time, and new versions mostly concern recent orders.
ORDER_ID_RANGE = 1_000_000


def latest_orders_table(spark: SparkSession, path: str, buckets: int = 64,
                        range_width: int | None = ORDER_ID_RANGE) -> LatestTable:
    return LatestTable(spark, path, schemas.ORDENS_SERVICO, ("id",), dedup_work_orders, buckets,
                       range_width)


# Money is summed as exact decimals in the mart state, so adding a version's contribution and
# later subtracting it leaves no rounding residue.
MONEY = T.DecimalType(38, 10)
STATE_MEASURES = ["total_os", "pecas_sum", "pecas_n", "mao_sum", "mao_n", "total_sum", "total_n"]


def contributions(orders: DataFrame, equipment_latest: DataFrame, sign: int) -> DataFrame:
    """Per cost group, what ``orders`` add (``sign`` 1) to the mart state or take away (-1)."""
    enriched = models.enrich_orders(orders, equipment_latest, equipment_attributes=["setor"])
    pecas = F.col("custo_pecas").cast(MONEY)
    mao = F.col("custo_mao_obra").cast(MONEY)
    total = pecas + mao
    s = F.lit(sign)
    return (enriched.withColumn("ano_mes", F.trunc("data_abertura", "month"))
            .groupBy(*GROUP)
            .agg((F.count(F.lit(1)) * s).alias("total_os"),
                 (F.coalesce(F.sum(pecas), F.lit(0).cast(MONEY)) * s).alias("pecas_sum"),
                 (F.count(pecas) * s).alias("pecas_n"),
                 (F.coalesce(F.sum(mao), F.lit(0).cast(MONEY)) * s).alias("mao_sum"),
                 (F.count(mao) * s).alias("mao_n"),
                 (F.coalesce(F.sum(total), F.lit(0).cast(MONEY)) * s).alias("total_sum"),
                 (F.count(total) * s).alias("total_n")))


def combine(parts: list[DataFrame]) -> DataFrame:
    """Add up state rows per group (NULL is a group); groups left without orders disappear."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.groupBy(*GROUP)
            .agg(*[F.sum(m).alias(m) for m in STATE_MEASURES])
            .filter(F.col("total_os") > 0)
            .select(*GROUP, *[F.col(m).cast(MONEY if m.endswith("_sum") else "long").alias(m)
                              for m in STATE_MEASURES]))


def mart_from_state(state: DataFrame) -> DataFrame:
    def total(sum_col: str, n_col: str):
        return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double"))
    return state.select(
        *GROUP, "total_os",
        total("pecas_sum", "pecas_n").alias("custo_pecas_total"),
        total("mao_sum", "mao_n").alias("custo_mao_obra_total"),
        total("total_sum", "total_n").alias("custo_total"),
        F.when(F.col("total_n") > 0, (F.col("total_sum") / F.col("total_n")).cast("double"))
        .alias("custo_medio_por_os"))


@dataclass(frozen=True)
class CostMart:
    """``fct_facilities_custos`` kept current from a latest-version order table.

    The mart is stored as its state: per group the order count and, per cost, an exact sum and
    the number of orders it covers (so a sum of nothing is NULL and a mean is sum / count). A
    batch changes the state by the contributions of the new versions minus those of the
    versions they replace, so the work per batch follows the batch, not the table.
    """

    spark: SparkSession
    path: str
    orders: LatestTable
    equipment_latest: DataFrame

    @property
    def _log(self) -> str:
        return f"{self.path.rstrip('/')}_batches"

    def _note(self, started: int) -> None:
        """Log that a batch started (1) or that the mart holds all that the orders hold (-1)."""
        self.spark.createDataFrame([(started,)], "started int").write.mode("append").parquet(self._log)

    def _behind(self) -> int:
        """How many batches started without reaching the mart."""
        return self.spark.read.schema("started int").parquet(self._log).agg(
            F.coalesce(F.sum("started"), F.lit(0))).first()[0]

    def rebuild(self) -> None:
        state = combine([contributions(self.orders.read(), self.equipment_latest, 1)])
        state.write.mode("overwrite").parquet(self.path)

    def state(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        return mart_from_state(self.state()).select(*MART_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of order versions and move their contributions in the mart.

        The orders are written before the mart. If an earlier batch stopped in between, its
        contributions can no longer be told from the orders, so the mart is rebuilt once.
        """
        self._note(1)
        behind = self._behind()
        if behind > 1:
            self.orders.merge(batch, changes=False)
            self.rebuild()
            self._note(-behind)
            return
        previous, now = self.orders.merge(batch)
        # The state is small (one row per group); the new version is materialized before it
        # replaces the old one it was computed from.
        new = materialize(combine([self.state(),
                                   contributions(now, self.equipment_latest, 1),
                                   contributions(previous, self.equipment_latest, -1)]),
                          "cost-mart-state")
        new.write.mode("overwrite").parquet(self.path)
        self._note(-1)
