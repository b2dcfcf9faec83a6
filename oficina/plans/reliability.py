"""Reports on how well maintenance keeps machines running: availability, backlog, failures after repairs.

Each report first reduces the orders to one row per machine and day, or per group and month, and
only then looks along time. A machine with a tenth of all orders therefore costs one row a day in
its window, and an order that stays open for years costs two rows, not one for every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oficina.plans.models import (Inputs, _is, enriched_sql, latest_equipment_sql,
                                  latest_orders_sql)
from oficina.schemas import CORRECTIVE, FINISHED

#: Orders in these states are closed, even if their closing day was not recorded.
CLOSED = (FINISHED, "Cancelada")


def _months(start, end) -> "F.Column":
    """The first days of the months from ``start`` to ``end``, both first days themselves."""
    return F.explode(F.sequence(start, end, F.make_interval(months=F.lit(1))))


def availability_by_sector_month(orders_latest: DataFrame, equipment_latest: DataFrame) -> DataFrame:
    """Share of the machine-hours of each sector and month that was not lost to downtime.

    An order stops its machine from the start of its opening day for ``horas_parada`` hours, and
    hours covered by several orders count once. Stops of one day start together, so the longest
    stands for all; each then adds only what reaches beyond the stops before it. Machines are in
    service from their installation on, always if that day is unknown.
    """
    period = orders_latest.agg(F.trunc(F.min("data_abertura"), "month").alias("first"),
                               F.last_day(F.max("data_abertura")).alias("last"))
    first, last = period.select("first").scalar(), period.select("last").scalar()
    machines = (equipment_latest.where("id IS NOT NULL")
                .select(F.col("id").alias("equipamento_id"), "setor", "data_instalacao"))

    def by_month(df: DataFrame, start: str, end: str) -> DataFrame:
        """A row for each month that the days from ``start`` to ``end`` touch, and those days."""
        return df.where(F.col(start) <= F.col(end)).withColumn(
            "ano_mes", _months(F.trunc(start, "month"), F.trunc(end, "month")))

    service = by_month(
        machines.groupBy("setor", "data_instalacao").agg(F.count(F.lit(1)).alias("n"))
        .select("setor", "n", F.greatest("data_instalacao", first).alias("start"),
                last.alias("end")), "start", "end")
    days = F.datediff(F.last_day("ano_mes"), F.greatest("start", "ano_mes")) + 1
    service = service.select("setor", "ano_mes", F.col("n").alias("maquinas"),
                             (24.0 * F.col("n") * days).alias("horas_servico"),
                             F.lit(0.0).alias("horas_paradas"))

    def hour(day) -> "F.Column":
        return F.unix_date(day) * F.lit(24.0)

    stops = (orders_latest
             .where("equipamento_id IS NOT NULL AND data_abertura IS NOT NULL "
                    "AND horas_parada > 0 AND NOT isnan(horas_parada)")
             .groupBy("equipamento_id", "data_abertura").agg(F.max("horas_parada").alias("hours"))
             .withColumn("until", hour("data_abertura") + F.col("hours")))
    earlier = (Window.partitionBy("equipamento_id").orderBy("data_abertura")
               .rowsBetween(Window.unboundedPreceding, -1))
    lost = (stops.withColumn("before", F.max("until").over(earlier))
            .join(machines, "equipamento_id")
            .withColumn("from", F.greatest(hour("data_abertura"), "before",
                                           hour("data_instalacao")))
            .withColumn("until", F.least("until", hour(F.date_add(last, 1))))
            .where("from < until")
            .withColumn("start", F.date_from_unix_date((F.floor(F.col("from") / 24)).cast("int")))
            .withColumn("end", F.date_from_unix_date((F.ceil(F.col("until") / 24) - 1).cast("int"))))
    lost = by_month(lost, "start", "end").select(
        "setor", "ano_mes", F.lit(0).cast("bigint").alias("maquinas"),
        F.lit(0.0).alias("horas_servico"),
        (F.least("until", hour(F.add_months("ano_mes", 1)))
         - F.greatest("from", hour("ano_mes"))).alias("horas_paradas"))
    return (service.unionByName(lost).groupBy("setor", "ano_mes")
            .agg(*[F.sum(c).alias(c) for c in ("maquinas", "horas_servico", "horas_paradas")])
            .withColumn("disponibilidade", 1 - F.col("horas_paradas") / F.col("horas_servico")))


def backlog_by_month_end(enriched: DataFrame) -> DataFrame:
    """Orders open at the end of each month by sector and priority, with their mean age in days.

    An order joins the backlog in the month it is opened and leaves it in the month it is
    concluded, so running sums over the months of a group give its open orders and the sum of
    their opening days. Orders without an opening day are left out, and so are closed orders whose
    closing day is unknown.
    """
    group = ["setor", "prioridade"]
    known = enriched.where(F.col("data_abertura").isNotNull() & (
        F.col("data_conclusao").isNotNull() | F.coalesce(~F.col("status").isin(*CLOSED), F.lit(True))))
    opened, day = F.trunc("data_abertura", "month"), F.unix_date("data_abertura").cast("bigint")
    closed = F.greatest(F.trunc("data_conclusao", "month"), opened)
    change = F.explode(F.array(
        F.struct(opened.alias("month"), F.lit(1).alias("orders"), day.alias("days")),
        F.struct(F.when(F.col("data_conclusao").isNotNull(), closed).alias("month"),
                 F.lit(-1).alias("orders"), (-day).alias("days"))))
    changes = (known.select(*group, change.alias("c")).where("c.month IS NOT NULL")
               .groupBy(*group, "c.month")
               .agg(F.sum("c.orders").alias("orders"), F.sum("c.days").alias("days"),
                    F.max(F.when(F.col("c.orders") > 0, F.col("c.month"))).alias("opened")))
    # Only the summed changes meet in one window: a row per sector, priority and month.
    along = Window.partitionBy(*group).orderBy("month")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select(
        *group, "month", F.max("opened").over(Window.partitionBy()).alias("last"),
        F.sum("orders").over(so_far).alias("os_abertas"), F.sum("days").over(so_far).alias("days"),
        F.add_months(F.lead("month").over(along), -1).alias("until"))
    month_end = F.unix_date(F.last_day("ano_mes"))
    return (levels.where("os_abertas > 0 AND month <= last")
            .withColumn("ano_mes", _months("month", F.least("until", "last")))
            .select("ano_mes", *group, "os_abertas",
                    (month_end - F.col("days") / F.col("os_abertas")).alias("idade_media_dias")))


def repeat_failures_by_technician(orders_latest: DataFrame, days: int = 30) -> DataFrame:
    """How often a finished corrective repair is followed by another failure of the same machine.

    A repair is repeated if another corrective order of its machine is opened 1 to ``days`` days
    after the repair's conclusion. Failures are counted per machine and day first, so a repair
    meets at most ``days`` of them; its own opening, should it lie after its conclusion, does not
    count.
    """
    failures = orders_latest.where(_is("tipo_manutencao", CORRECTIVE)
                                   & F.col("equipamento_id").isNotNull())
    repairs = (failures.where(_is("status", FINISHED) & F.col("data_conclusao").isNotNull())
               .groupBy("tecnico_id", "equipamento_id", F.unix_date("data_conclusao").alias("day"),
                        F.unix_date("data_abertura").alias("opened"))
               .agg(F.count(F.lit(1)).alias("repairs")))
    opened = failures.where("data_abertura IS NOT NULL").select(
        "equipamento_id", F.unix_date("data_abertura").alias("day"), F.lit(1).alias("failed"))
    closed = repairs.select("equipamento_id", "day", F.lit(0).alias("failed"))
    following = Window.partitionBy("equipamento_id").orderBy("day").rangeBetween(1, days)
    later = (opened.unionByName(closed).groupBy("equipamento_id", "day")
             .agg(F.sum("failed").alias("failed"))
             .select("equipamento_id", "day", F.collect_list(
                 F.when(F.col("failed") > 0, F.struct("day", "failed"))).over(following)
                 .alias("failures")))
    others = F.filter("failures", lambda f: ~(f.day.eqNullSafe(F.col("opened")) & (f.failed == 1)))
    wait = F.array_min(others).day - F.col("day")
    measured = repairs.join(later, ["equipamento_id", "day"]).withColumn("wait", wait)
    repeated = F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("repairs"))), F.lit(0))
    return (measured.groupBy("tecnico_id")
            .agg(F.sum("repairs").alias("reparos"), repeated.alias("reparos_repetidos"),
                 F.sum(F.col("wait") * F.col("repairs")).alias("waited"))
            .select("tecnico_id", "reparos", "reparos_repetidos",
                    (F.col("reparos_repetidos") / F.col("reparos")).alias("taxa_repeticao"),
                    F.expr("waited / nullif(reparos_repetidos, 0)").alias("dias_ate_falha")))


def survival_after_service(orders_latest: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long machines run on after each type of service.

    A finished service starts an interval on its closing day. It ends on the first later day on which
    an order for the machine was opened: by a failure if one of them is corrective, else unobserved.
    Without such a day it is unobserved from the last opening day of all orders on.

    Openings and services are counted per machine and day before they meet in the window of a machine,
    and intervals per type and length before those of a type meet.
    """
    known = orders_latest.where("equipamento_id IS NOT NULL")
    day = F.unix_date("data_abertura").cast("bigint")
    last = known.agg(F.max(day)).scalar()
    opened = (known.where("data_abertura IS NOT NULL").groupBy("equipamento_id", day.alias("day"))
              .agg(F.max(_is("tipo_manutencao", CORRECTIVE)).alias("failed"))
              .select("equipamento_id", "day", F.struct("day", "failed").alias("opening")))
    services = (known.where(_is("status", FINISHED) & (F.col("data_conclusao") >= F.col("data_abertura")))
                .groupBy("equipamento_id", F.unix_date("data_conclusao").cast("bigint").alias("day"),
                         "tipo_manutencao")
                .agg(F.count(F.lit(1)).alias("services")))
    later = (Window.partitionBy("equipamento_id").orderBy(F.desc("day"))
             .rangeBetween(Window.unboundedPreceding, -1))
    intervals = (opened.unionByName(services, allowMissingColumns=True)
                 .withColumn("next", F.last("opening", ignorenulls=True).over(later))
                 .where("services IS NOT NULL")
                 .withColumn("dias", F.coalesce("next.day", last) - F.col("day")).where("dias > 0")
                 .groupBy("tipo_manutencao", "dias")
                 .agg(F.sum("services").alias("ended"),
                      F.sum(F.when(F.col("next.failed"), F.col("services")).otherwise(0)).alias("falhas")))
    at_least = Window.partitionBy("tipo_manutencao").orderBy(F.desc("dias")).rowsBetween(
        Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("tipo_manutencao").orderBy("dias").rowsBetween(Window.unboundedPreceding, 0)
    return (intervals.withColumn("em_risco", F.sum("ended").over(at_least)).where("falhas > 0")
            .select("tipo_manutencao", "dias", "em_risco", "falhas",
                    F.product(1 - F.col("falhas") / F.col("em_risco")).over(so_far).alias("sobrevivencia")))


# --- Inputs, and reference SQL (DuckDB) that goes through every day or month ------------------

STOP_INPUTS = Inputs(("equipamento_id", "horas_parada"))
BACKLOG_INPUTS = Inputs(("equipamento_id", "prioridade", "status"), ("setor",))
REPEAT_INPUTS = Inputs(("equipamento_id", "tecnico_id", "tipo_manutencao", "status"))
SURVIVAL_INPUTS = Inputs(("equipamento_id", "tipo_manutencao", "status"))

AVAILABILITY_BY_SECTOR_MONTH_SQL = f"""
WITH os AS ({latest_orders_sql(STOP_INPUTS)}),
eq AS (SELECT * FROM ({latest_equipment_sql()}) WHERE id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(data_abertura)),
                                            last_day(max(data_abertura)), INTERVAL 1 DAY)) AS DATE) AS d
         FROM os),
service AS (SELECT id, setor, d FROM eq JOIN days ON data_instalacao IS NULL OR data_instalacao <= d),
stopped AS (SELECT s.id, d, max(least(24, horas_parada - 24 * (d - data_abertura))) AS hours
            FROM service s JOIN os ON os.equipamento_id = s.id AND data_abertura <= d
                 AND horas_parada > 24 * (d - data_abertura) AND NOT isnan(horas_parada)
            GROUP BY 1, 2)
SELECT setor, CAST(date_trunc('month', d) AS DATE) AS ano_mes, count(DISTINCT id) AS maquinas,
       24.0::DOUBLE * count(*) AS horas_servico, coalesce(sum(hours), 0) AS horas_paradas,
       1 - coalesce(sum(hours), 0) / (24.0::DOUBLE * count(*)) AS disponibilidade
FROM service LEFT JOIN stopped USING (id, d) GROUP BY 1, 2"""

BACKLOG_BY_MONTH_END_SQL = f"""
WITH e AS (SELECT * FROM ({enriched_sql(BACKLOG_INPUTS)}) WHERE data_abertura IS NOT NULL
           AND (data_conclusao IS NOT NULL OR coalesce(status NOT IN ('Finalizada', 'Cancelada'), true))),
ends AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(data_abertura)),
                                                     date_trunc('month', max(data_abertura)),
                                                     INTERVAL 1 MONTH)) AS DATE)) AS d FROM e)
SELECT CAST(date_trunc('month', d) AS DATE) AS ano_mes, setor, prioridade, count(*) AS os_abertas,
       avg(d - data_abertura) AS idade_media_dias
FROM ends JOIN e ON data_abertura <= d AND (data_conclusao > d OR data_conclusao IS NULL)
GROUP BY 1, 2, 3"""

REPEAT_FAILURES_BY_TECHNICIAN_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS n, *
           FROM ({latest_orders_sql(REPEAT_INPUTS)})
           WHERE tipo_manutencao = 'Corretiva' AND equipamento_id IS NOT NULL),
r AS (SELECT a.n, a.tecnico_id, min(b.data_abertura - a.data_conclusao) AS wait
      FROM f a LEFT JOIN f b ON a.equipamento_id = b.equipamento_id AND a.n <> b.n
           AND b.data_abertura - a.data_conclusao BETWEEN 1 AND 30
      WHERE a.status = 'Finalizada' AND a.data_conclusao IS NOT NULL
      GROUP BY 1, 2)
SELECT tecnico_id, count(*) AS reparos, count(wait) AS reparos_repetidos,
       count(wait) / count(*) AS taxa_repeticao, avg(wait) AS dias_ate_falha
FROM r GROUP BY 1"""

SURVIVAL_AFTER_SERVICE_SQL = f"""
WITH os AS (SELECT * FROM ({latest_orders_sql(SURVIVAL_INPUTS)}) WHERE equipamento_id IS NOT NULL),
days AS (SELECT equipamento_id, data_abertura AS d, bool_or(coalesce(tipo_manutencao = 'Corretiva', false)) AS failed
         FROM os WHERE data_abertura IS NOT NULL GROUP BY 1, 2),
ended AS (SELECT s.tipo_manutencao, coalesce(d, (SELECT max(data_abertura) FROM os)) - data_conclusao AS dias,
                 coalesce(failed, false) AS failed
          FROM os s ASOF LEFT JOIN days ON s.equipamento_id = days.equipamento_id AND s.data_conclusao < days.d
          WHERE status = 'Finalizada' AND data_conclusao >= data_abertura),
steps AS (SELECT f.tipo_manutencao, f.dias,
                 (SELECT count(*) FROM ended e
                  WHERE e.tipo_manutencao IS NOT DISTINCT FROM f.tipo_manutencao AND e.dias >= f.dias) AS em_risco,
                 count(*) AS falhas
          FROM ended f WHERE failed AND dias > 0 GROUP BY 1, 2)
SELECT *, product(1 - falhas / em_risco) OVER (PARTITION BY tipo_manutencao ORDER BY dias) AS sobrevivencia
FROM steps"""
