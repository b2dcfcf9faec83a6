"""Maintenance KPIs over deduplicated work orders.

Every KPI takes the latest version of each order (``orders_latest``, or the enriched orders when
it needs equipment or technician attributes) and an optional half-open period ``[start, end)``
on ``data_abertura``. The period is applied after deduplication on purpose: filtering staged
rows first would let an older version inside the period stand in for a newer one outside it.
Without a period every order counts, including those with a NULL opening date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oficina.plans.models import Inputs, _is, enriched_sql, latest_orders_sql, order_total
from oficina.schemas import CORRECTIVE, FINISHED

DateLike = dt.date | str | None


def in_period(df: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Orders opened in ``[start, end)``; no bound means no filter on that side."""
    if start is not None:
        df = df.filter(F.col("data_abertura") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("data_abertura") < F.lit(end).cast("date"))
    return df


def cost_by_sector_month(enriched: DataFrame, start: DateLike = None,
                         end: DateLike = None) -> DataFrame:
    return (in_period(enriched, start, end)
            .groupBy("setor", F.trunc("data_abertura", "month").alias("ano_mes"))
            .agg(F.count(F.lit(1)).alias("total_os"), F.sum(order_total()).alias("custo_total")))


def cost_by_sector_year(enriched: DataFrame, start: DateLike = None,
                        end: DateLike = None) -> DataFrame:
    return (in_period(enriched, start, end)
            .groupBy("setor", F.year("data_abertura").alias("ano"))
            .agg(F.count(F.lit(1)).alias("total_os"), F.sum(order_total()).alias("custo_total")))


def mean_cost_per_order_by_sector(enriched: DataFrame, start: DateLike = None,
                                  end: DateLike = None) -> DataFrame:
    """Mean of parts plus labour per order, weighted by orders (not by mart rows)."""
    return (in_period(enriched, start, end)
            .groupBy("setor")
            .agg(F.count(F.lit(1)).alias("total_os"),
                 F.avg(order_total()).alias("custo_medio_por_os")))


def share_by_maintenance_type(orders_latest: DataFrame, start: DateLike = None,
                              end: DateLike = None) -> DataFrame:
    """Percentage of orders per maintenance type.

    The total is a window over the aggregated rows, one row per stored type value: only those
    few rows meet in one partition, and the orders are read and deduplicated once (a scalar
    subquery for the total would run the deduplication a second time).
    """
    counts = (in_period(orders_latest, start, end)
              .groupBy("tipo_manutencao").agg(F.count(F.lit(1)).alias("total_os")))
    everything = Window.partitionBy()
    return counts.select("tipo_manutencao", "total_os",
                         (F.col("total_os") * 100.0 / F.sum("total_os").over(everything))
                         .alias("pct"))


def orders_by_status(orders_latest: DataFrame, start: DateLike = None,
                     end: DateLike = None) -> DataFrame:
    return (in_period(orders_latest, start, end)
            .groupBy("status").agg(F.count(F.lit(1)).alias("total_os")))


def mttr_per_equipment(orders_latest: DataFrame, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    """MTTR over finished orders and over all orders, per equipment."""
    return (in_period(orders_latest, start, end)
            .groupBy("equipamento_id")
            .agg(F.avg(F.when(_is("status", FINISHED), F.col("horas_parada")))
                 .alias("mttr_finalizadas"),
                 F.avg("horas_parada").alias("mttr_todas")))


def downtime_by_equipment(orders_latest: DataFrame, start: DateLike = None,
                          end: DateLike = None) -> DataFrame:
    return (in_period(orders_latest, start, end)
            .groupBy("equipamento_id")
            .agg(F.count(F.lit(1)).alias("total_os"),
                 F.sum("horas_parada").alias("horas_parada_total")))


def downtime_by_sector(enriched: DataFrame, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    return (in_period(enriched, start, end)
            .groupBy("setor")
            .agg(F.count(F.lit(1)).alias("total_os"),
                 F.sum("horas_parada").alias("horas_parada_total")))


def corrective_orders_per_equipment(orders_latest: DataFrame, start: DateLike = None,
                                    end: DateLike = None) -> DataFrame:
    """Failure-recurrence count: corrective orders per equipment, any status."""
    return (in_period(orders_latest, start, end)
            .groupBy("equipamento_id")
            .agg(F.count(F.lit(1)).alias("total_os"),
                 F.count_if(_is("tipo_manutencao", CORRECTIVE)).alias("total_os_corretivas")))


def critical_equipment_top_mttr(equipment_mart: DataFrame, k: int = 10,
                                criticality: str = "A") -> DataFrame:
    """The ``k`` equipment of the given criticality with the highest MTTR, ranked from 1.

    ``orderBy(...).limit(k)`` is a distributed top-k (each task keeps its best ``k``), so only
    ``k`` rows per task reach the final merge.
    """
    top = (equipment_mart.filter(_is("criticidade", criticality) & F.col("mttr").isNotNull())
           .orderBy(F.col("mttr").desc(), F.col("equipamento_id").asc_nulls_last())
           .limit(k))
    ranking = Window.orderBy(F.col("mttr").desc(), F.col("equipamento_id").asc_nulls_last())
    return top.select(F.row_number().over(ranking).alias("rank"), "equipamento_id",
                      "tag_ativo", "nome_equipamento", "setor", "mttr")


def mtbf_per_equipment(orders_latest: DataFrame, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    """Mean time between failures: mean days between consecutive corrective orders.

    The mean of the gaps between consecutive opening dates telescopes to
    ``(last - first) / (n - 1)``, so one aggregation per equipment gives it, without ordering
    the orders of a heavily maintained machine in one task. Equipment with fewer than two
    dated corrective orders has no MTBF, and neither have orders that name no equipment.
    """
    failures = in_period(orders_latest, start, end).filter(
        _is("tipo_manutencao", CORRECTIVE) & F.col("data_abertura").isNotNull()
        & F.col("equipamento_id").isNotNull())
    return (failures.groupBy("equipamento_id")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.min("data_abertura").alias("first_failure"),
                 F.max("data_abertura").alias("last_failure"))
            .filter(F.col("failures") >= 2)
            .select("equipamento_id", "failures", "first_failure", "last_failure",
                    (F.datediff("last_failure", "first_failure") / (F.col("failures") - 1))
                    .alias("mtbf_days")))


def finished_orders_per_technician(orders_latest: DataFrame, start: DateLike = None,
                                   end: DateLike = None) -> DataFrame:
    return (in_period(orders_latest, start, end)
            .groupBy("tecnico_id")
            .agg(F.count(F.lit(1)).alias("total_os"),
                 F.count_if(_is("status", FINISHED)).alias("total_os_concluidas")))


def labour_cost_by_speciality(enriched: DataFrame, start: DateLike = None,
                              end: DateLike = None) -> DataFrame:
    return (in_period(enriched, start, end)
            .groupBy("especialidade")
            .agg(F.count(F.lit(1)).alias("total_os"),
                 F.avg("custo_mao_obra").alias("custo_mao_obra_medio")))


def downtime_by_experience_level(enriched: DataFrame, start: DateLike = None,
                                 end: DateLike = None) -> DataFrame:
    return (in_period(enriched, start, end)
            .groupBy("nivel_experiencia")
            .agg(F.count(F.lit(1)).alias("total_os"),
                 F.avg("horas_parada").alias("tempo_medio_atendimento")))


# --- Inputs of each KPI, and reference SQL (DuckDB) for the whole period --------------------

COST_INPUTS = Inputs(("equipamento_id", "custo_pecas", "custo_mao_obra"), ("setor",))
SHARE_INPUTS = Inputs(("tipo_manutencao",))
STATUS_INPUTS = Inputs(("status",))
MTTR_INPUTS = Inputs(("equipamento_id", "horas_parada", "status"))
DOWNTIME_EQUIPMENT_INPUTS = Inputs(("equipamento_id", "horas_parada"))
DOWNTIME_SECTOR_INPUTS = Inputs(("equipamento_id", "horas_parada"), ("setor",))
CORRECTIVE_INPUTS = Inputs(("equipamento_id", "tipo_manutencao"))
TOP_MTTR_INPUTS = Inputs(("equipamento_id", "horas_parada", "status"),
                         ("tag_ativo", "nome_equipamento", "setor", "criticidade"))
FINISHED_INPUTS = Inputs(("tecnico_id", "status"))
MTBF_INPUTS = Inputs(("equipamento_id", "tipo_manutencao"))
LABOUR_INPUTS = Inputs(("tecnico_id", "custo_mao_obra"), (), ("especialidade",))
LEVEL_INPUTS = Inputs(("tecnico_id", "horas_parada"), (), ("nivel_experiencia",))


def _e(inputs: Inputs) -> str:
    return f"WITH e AS ({enriched_sql(inputs)})\n"


def _o(inputs: Inputs) -> str:
    return f"WITH os AS ({latest_orders_sql(inputs)})\n"


COST_BY_SECTOR_MONTH_SQL = _e(COST_INPUTS) + """
SELECT setor, CAST(date_trunc('month', data_abertura) AS DATE) AS ano_mes, count(*) AS total_os,
       sum(custo_pecas + custo_mao_obra) AS custo_total
FROM e GROUP BY 1, 2"""

COST_BY_SECTOR_YEAR_SQL = _e(COST_INPUTS) + """
SELECT setor, CAST(year(data_abertura) AS INTEGER) AS ano, count(*) AS total_os,
       sum(custo_pecas + custo_mao_obra) AS custo_total
FROM e GROUP BY 1, 2"""

MEAN_COST_PER_ORDER_BY_SECTOR_SQL = _e(COST_INPUTS) + """
SELECT setor, count(*) AS total_os, avg(custo_pecas + custo_mao_obra) AS custo_medio_por_os
FROM e GROUP BY 1"""

SHARE_BY_MAINTENANCE_TYPE_SQL = _o(SHARE_INPUTS) + """
SELECT tipo_manutencao, count(*) AS total_os,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM os GROUP BY 1"""

ORDERS_BY_STATUS_SQL = _o(STATUS_INPUTS) + "SELECT status, count(*) AS total_os FROM os GROUP BY 1"

MTTR_PER_EQUIPMENT_SQL = _o(MTTR_INPUTS) + """
SELECT equipamento_id,
       avg(CASE WHEN status = 'Finalizada' THEN horas_parada END) AS mttr_finalizadas,
       avg(horas_parada) AS mttr_todas
FROM os GROUP BY 1"""

DOWNTIME_BY_EQUIPMENT_SQL = _o(DOWNTIME_EQUIPMENT_INPUTS) + """
SELECT equipamento_id, count(*) AS total_os, sum(horas_parada) AS horas_parada_total
FROM os GROUP BY 1"""

DOWNTIME_BY_SECTOR_SQL = _e(DOWNTIME_SECTOR_INPUTS) + """
SELECT setor, count(*) AS total_os, sum(horas_parada) AS horas_parada_total
FROM e GROUP BY 1"""

CORRECTIVE_ORDERS_PER_EQUIPMENT_SQL = _o(CORRECTIVE_INPUTS) + """
SELECT equipamento_id, count(*) AS total_os,
       count(*) FILTER (WHERE tipo_manutencao = 'Corretiva') AS total_os_corretivas
FROM os GROUP BY 1"""

CRITICAL_EQUIPMENT_TOP_MTTR_SQL = _e(TOP_MTTR_INPUTS) + """,
m AS (SELECT equipamento_id, tag_ativo, nome_equipamento, setor, criticidade,
             avg(CASE WHEN status = 'Finalizada' THEN horas_parada END) AS mttr
      FROM e GROUP BY 1, 2, 3, 4, 5)
SELECT CAST(row_number() OVER (ORDER BY mttr DESC, equipamento_id NULLS LAST) AS INTEGER)
         AS rank,
       equipamento_id, tag_ativo, nome_equipamento, setor, mttr
FROM m WHERE criticidade = 'A' AND mttr IS NOT NULL
ORDER BY mttr DESC, equipamento_id NULLS LAST LIMIT 10"""

FINISHED_ORDERS_PER_TECHNICIAN_SQL = _o(FINISHED_INPUTS) + """
SELECT tecnico_id, count(*) AS total_os,
       count(*) FILTER (WHERE status = 'Finalizada') AS total_os_concluidas
FROM os GROUP BY 1"""

LABOUR_COST_BY_SPECIALITY_SQL = _e(LABOUR_INPUTS) + """
SELECT especialidade, count(*) AS total_os, avg(custo_mao_obra) AS custo_mao_obra_medio
FROM e GROUP BY 1"""

DOWNTIME_BY_EXPERIENCE_LEVEL_SQL = _e(LEVEL_INPUTS) + """
SELECT nivel_experiencia, count(*) AS total_os, avg(horas_parada) AS tempo_medio_atendimento
FROM e GROUP BY 1"""

MTBF_PER_EQUIPMENT_SQL = _o(MTBF_INPUTS) + """
SELECT equipamento_id, count(*) AS failures, min(data_abertura) AS first_failure,
       max(data_abertura) AS last_failure,
       CAST(date_diff('day', min(data_abertura), max(data_abertura)) AS DOUBLE) / (count(*) - 1)
         AS mtbf_days
FROM os
WHERE tipo_manutencao = 'Corretiva' AND data_abertura IS NOT NULL AND equipamento_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""
