"""The transformation models: deduplicate and enrich work orders, then the three marts.

Each model is a function from DataFrames to a DataFrame, so Catalyst sees the whole plan. All
aggregations are plain ``groupBy`` with partial (map-side) aggregation, which keeps hot keys such
as a heavily maintained machine or the NULL group cheap. Joins to the equipment and technician
dimensions are left-outer equi-joins without hints: adaptive execution broadcasts a dimension
only after measuring it, and splits skewed partitions of the order side otherwise.

The SQL constants state the same results for DuckDB over the staging tables; they use the same
deterministic tie-break as :func:`oficina.operators.dedup.latest_per_key`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oficina.operators.dedup import (LONG_TEXT, dedup_equipment, dedup_technicians,
                                     dedup_work_orders)
from oficina.schemas import (CORRECTIVE, EQUIPAMENTOS, FINISHED, ORDENS_SERVICO, TECNICOS,
                             column_names)

ORDER_COLUMNS = column_names(ORDENS_SERVICO)
EQUIPMENT_ATTRIBUTES = ["nome_equipamento", "setor", "criticidade", "tag_ativo"]
TECHNICIAN_ATTRIBUTES = ["nome_completo", "especialidade", "nivel_experiencia"]
ENRICHED_COLUMNS = ORDER_COLUMNS + EQUIPMENT_ATTRIBUTES + TECHNICIAN_ATTRIBUTES
EQUIPMENT_COLUMNS = column_names(EQUIPAMENTOS)
TECHNICIAN_COLUMNS = column_names(TECNICOS)


@dataclass(frozen=True)
class Inputs:
    """The columns a job uses from the staging tables.

    Every job breaks ties between versions on the same columns, so that all marts and KPIs are
    about the same version of a record. Deduplication therefore reads all columns but the long
    description, which decides last and is read only where it is returned.
    """

    orders: tuple[str, ...] = tuple(ORDER_COLUMNS)
    equipment: tuple[str, ...] = ()
    technicians: tuple[str, ...] = ()

    def order_columns(self) -> list[str]:
        return [c for c in ORDER_COLUMNS if c != LONG_TEXT or c in self.orders]

    def union(self, *others: "Inputs") -> "Inputs":
        def merged(attr: str) -> tuple[str, ...]:
            out: list[str] = []
            for item in (self, *others):
                out += [c for c in getattr(item, attr) if c not in out]
            return tuple(out)
        return Inputs(merged("orders"), merged("equipment"), merged("technicians"))


ALL_INPUTS = Inputs(tuple(ORDER_COLUMNS), tuple(EQUIPMENT_ATTRIBUTES),
                    tuple(TECHNICIAN_ATTRIBUTES))


def latest_orders(orders: DataFrame, inputs: Inputs = ALL_INPUTS) -> DataFrame:
    return dedup_work_orders(orders.select(*inputs.order_columns()))


def latest_equipment(equipment: DataFrame, inputs: Inputs = ALL_INPUTS) -> DataFrame:
    return dedup_equipment(equipment.select(*EQUIPMENT_COLUMNS))


def latest_technicians(technicians: DataFrame, inputs: Inputs = ALL_INPUTS) -> DataFrame:
    return dedup_technicians(technicians.select(*TECHNICIAN_COLUMNS))


def enriched_from(orders: DataFrame, equipment: DataFrame | None, technicians: DataFrame | None,
                  inputs: Inputs) -> DataFrame:
    """Deduplicated orders with the dimension attributes ``inputs`` asks for."""
    eq_attrs = [c for c in EQUIPMENT_COLUMNS if c in inputs.equipment]
    tc_attrs = [c for c in TECHNICIAN_COLUMNS if c in inputs.technicians]
    return enrich_orders(
        latest_orders(orders, inputs),
        latest_equipment(equipment, inputs) if eq_attrs and equipment is not None else None,
        latest_technicians(technicians, inputs) if tc_attrs and technicians is not None
        else None,
        equipment_attributes=eq_attrs or None, technician_attributes=tc_attrs or None)


def _attach(orders: DataFrame, dim: DataFrame, fk: str, attributes: list[str]) -> DataFrame:
    right = dim.select(F.col("id").alias(f"__{fk}"), *attributes)
    return orders.join(right, orders[fk] == right[f"__{fk}"], "left").drop(f"__{fk}")


def enrich_orders(orders_latest: DataFrame, equipment_latest: DataFrame | None = None,
                  technicians_latest: DataFrame | None = None,
                  equipment_attributes: list[str] | None = None,
                  technician_attributes: list[str] | None = None) -> DataFrame:
    """Add equipment and technician attributes to deduplicated orders (left joins)."""
    df = orders_latest
    if equipment_latest is not None:
        df = _attach(df, equipment_latest, "equipamento_id",
                     equipment_attributes or EQUIPMENT_ATTRIBUTES)
    if technicians_latest is not None:
        df = _attach(df, technicians_latest, "tecnico_id",
                     technician_attributes or TECHNICIAN_ATTRIBUTES)
    return df


def int_ordens_servico_enriched(orders: DataFrame, equipment: DataFrame,
                                technicians: DataFrame) -> DataFrame:
    """One row per work order (latest version) with its equipment and technician attributes."""
    return enriched_from(orders, equipment, technicians, ALL_INPUTS).select(*ENRICHED_COLUMNS)


def int_tipo_manutencao(types: DataFrame) -> DataFrame:
    """The maintenance-type lookup as staged, duplicates included."""
    return types.select("id_tipo", "tipo_manutencao")


def _is(column: str, value: str):
    return F.col(column).eqNullSafe(F.lit(value))


def downtime_measures() -> list:
    """Downtime aggregates shared by the equipment models and the sector trend."""
    corrective = F.count_if(_is("tipo_manutencao", CORRECTIVE))
    return [
        F.count(F.lit(1)).alias("total_os"),
        corrective.alias("total_os_corretivas"),
        F.sum("horas_parada").alias("horas_parada_total"),
        F.avg(F.when(_is("status", FINISHED), F.col("horas_parada"))).alias("mttr"),
        F.try_divide(corrective, F.count(F.lit(1))).cast("double").alias("taxa_recorrencia"),
    ]


def int_equipamentos_parada(orders_latest: DataFrame) -> DataFrame:
    """Order counts, downtime, MTTR of finished orders and corrective share per equipment id."""
    return orders_latest.groupBy("equipamento_id").agg(*downtime_measures())


def equipment_downtime(orders_latest: DataFrame, equipment_latest: DataFrame) -> DataFrame:
    """The rows of ``fct_equipamentos_parada``, in any order, from orders without attributes.

    Orders are aggregated before the join: one row per equipment meets the dimension, so a machine
    with a large share of all orders never fills one join task.
    """
    attributes = ["tag_ativo", "nome_equipamento", "setor", "criticidade"]
    measured = int_equipamentos_parada(orders_latest)
    return _attach(measured, equipment_latest, "equipamento_id", attributes).select(
        "equipamento_id", *attributes, *measured.columns[1:])


def most_downtime_first(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.col("horas_parada_total").desc_nulls_last(),
                        F.col("equipamento_id").asc_nulls_last())


def fct_equipamentos_parada(enriched: DataFrame, ordered: bool = True) -> DataFrame:
    """Equipment downtime mart, highest total downtime first.

    The attributes depend only on ``equipamento_id`` in the enriched orders, so one grouping on
    the key and its attributes gives the measures and the attributes without a second join.
    """
    df = (enriched.groupBy("equipamento_id", "tag_ativo", "nome_equipamento", "setor",
                           "criticidade")
          .agg(*downtime_measures()))
    return most_downtime_first(df) if ordered else df


def order_total() -> "F.Column":
    """Parts plus labour of one order; NULL when either is missing."""
    return F.col("custo_pecas") + F.col("custo_mao_obra")


def cost_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_os"),
        F.sum("custo_pecas").alias("custo_pecas_total"),
        F.sum("custo_mao_obra").alias("custo_mao_obra_total"),
        F.sum(order_total()).alias("custo_total"),
        F.avg(order_total()).alias("custo_medio_por_os"),
    ]


def fct_facilities_custos(enriched: DataFrame) -> DataFrame:
    """Cost mart per (setor, first day of the opening month, maintenance type)."""
    return (enriched
            .withColumn("ano_mes", F.trunc("data_abertura", "month"))
            .groupBy("setor", "ano_mes", "tipo_manutencao")
            .agg(*cost_measures()))


def technician_measures() -> list:
    return [
        F.count_if(_is("status", FINISHED)).alias("total_os_concluidas"),
        F.sum("custo_mao_obra").alias("custo_mao_obra_total"),
        F.avg("custo_mao_obra").alias("custo_mao_obra_medio"),
        F.avg("horas_parada").alias("tempo_medio_atendimento"),
    ]


def technician_performance(orders_latest: DataFrame, technicians_latest: DataFrame) -> DataFrame:
    """The rows of ``fct_tecnicos_performance``, with orders aggregated before the join."""
    attributes = ["nome_completo", "especialidade", "nivel_experiencia"]
    measured = orders_latest.groupBy("tecnico_id").agg(*technician_measures())
    return _attach(measured, technicians_latest, "tecnico_id", attributes).select(
        "tecnico_id", *attributes, *measured.columns[1:])


def fct_tecnicos_performance(enriched: DataFrame) -> DataFrame:
    """Finished orders, labour cost and mean downtime per technician."""
    return (enriched
            .groupBy("tecnico_id", "nome_completo", "especialidade", "nivel_experiencia")
            .agg(*technician_measures()))


# --- Reference SQL (DuckDB) ----------------------------------------------------------------

def _latest_sql(table: str, columns: list[str], key: str, order: list[str]) -> str:
    rest = sorted((c for c in columns if c != key and c not in order), key=lambda c: c == LONG_TEXT)
    ordering = ", ".join(f"{c} DESC NULLS LAST" for c in order + rest)
    return (f"SELECT {', '.join(columns)} FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {ordering}) = 1")


def latest_orders_sql(inputs: Inputs = ALL_INPUTS) -> str:
    return _latest_sql("ordens_servico", inputs.order_columns(), "id",
                       ["data_abertura", "data_conclusao"])


def latest_equipment_sql(inputs: Inputs = ALL_INPUTS) -> str:
    return _latest_sql("equipamentos", EQUIPMENT_COLUMNS, "id", ["data_instalacao"])


def latest_technicians_sql(inputs: Inputs = ALL_INPUTS) -> str:
    return _latest_sql("tecnicos", TECHNICIAN_COLUMNS, "id", [])


def enriched_sql(inputs: Inputs = ALL_INPUTS) -> str:
    """The enriched orders for ``inputs``, as DuckDB SQL over the staging tables."""
    eq_attrs = [c for c in EQUIPMENT_ATTRIBUTES if c in inputs.equipment]
    tc_attrs = [c for c in TECHNICIAN_ATTRIBUTES if c in inputs.technicians]
    ctes = [f"os AS ({latest_orders_sql(inputs)})"]
    select = ["os.*"]
    joins = []
    if eq_attrs:
        ctes.append(f"eq AS ({latest_equipment_sql(inputs)})")
        select += [f"eq.{c}" for c in eq_attrs]
        joins.append("LEFT JOIN eq ON os.equipamento_id = eq.id")
    if tc_attrs:
        ctes.append(f"tc AS ({latest_technicians_sql(inputs)})")
        select += [f"tc.{c}" for c in tc_attrs]
        joins.append("LEFT JOIN tc ON os.tecnico_id = tc.id")
    return (f"WITH {', '.join(ctes)}\nSELECT {', '.join(select)}\nFROM os\n"
            + "\n".join(joins))


LATEST_WORK_ORDERS_SQL = latest_orders_sql()
LATEST_EQUIPMENT_SQL = _latest_sql("equipamentos", EQUIPMENT_COLUMNS, "id", ["data_instalacao"])
LATEST_TECHNICIANS_SQL = _latest_sql("tecnicos", TECHNICIAN_COLUMNS, "id", [])
ENRICHED_ORDERS_SQL = enriched_sql()

# Inputs of each mart.
DOWNTIME_INPUTS = Inputs(("equipamento_id", "tipo_manutencao", "horas_parada", "status"))
EQUIPMENT_MART_INPUTS = Inputs(DOWNTIME_INPUTS.orders,
                               ("tag_ativo", "nome_equipamento", "setor", "criticidade"))
COST_MART_INPUTS = Inputs(("equipamento_id", "tipo_manutencao", "custo_pecas", "custo_mao_obra"),
                          ("setor",))
TECHNICIAN_MART_INPUTS = Inputs(("tecnico_id", "horas_parada", "custo_mao_obra", "status"), (),
                                ("nome_completo", "especialidade", "nivel_experiencia"))
MART_INPUTS = EQUIPMENT_MART_INPUTS.union(COST_MART_INPUTS, TECHNICIAN_MART_INPUTS)

INT_TIPO_MANUTENCAO_SQL = "SELECT id_tipo, tipo_manutencao FROM tipo_manutencao"

_DOWNTIME_SQL = """
       count(*) AS total_os,
       count(*) FILTER (WHERE tipo_manutencao = 'Corretiva') AS total_os_corretivas,
       sum(horas_parada) AS horas_parada_total,
       avg(CASE WHEN status = 'Finalizada' THEN horas_parada END) AS mttr,
       CAST(count(*) FILTER (WHERE tipo_manutencao = 'Corretiva') AS DOUBLE) / count(*)
         AS taxa_recorrencia"""

INT_EQUIPAMENTOS_PARADA_SQL = f"""
WITH os AS ({latest_orders_sql(DOWNTIME_INPUTS)})
SELECT equipamento_id,{_DOWNTIME_SQL}
FROM os GROUP BY equipamento_id
"""

FCT_EQUIPAMENTOS_PARADA_SQL = f"""
WITH e AS ({enriched_sql(EQUIPMENT_MART_INPUTS)})
SELECT equipamento_id, tag_ativo, nome_equipamento, setor, criticidade,{_DOWNTIME_SQL}
FROM e GROUP BY equipamento_id, tag_ativo, nome_equipamento, setor, criticidade
ORDER BY horas_parada_total DESC NULLS LAST, equipamento_id
"""

def facilities_costs_sql(inputs: Inputs) -> str:
    return f"""
WITH e AS ({enriched_sql(inputs)})
SELECT setor, CAST(date_trunc('month', data_abertura) AS DATE) AS ano_mes, tipo_manutencao,
       count(*) AS total_os,
       sum(custo_pecas) AS custo_pecas_total,
       sum(custo_mao_obra) AS custo_mao_obra_total,
       sum(custo_pecas + custo_mao_obra) AS custo_total,
       avg(custo_pecas + custo_mao_obra) AS custo_medio_por_os
FROM e GROUP BY 1, 2, 3
"""


FCT_FACILITIES_CUSTOS_SQL = facilities_costs_sql(COST_MART_INPUTS)

FCT_TECNICOS_PERFORMANCE_SQL = f"""
WITH e AS ({enriched_sql(TECHNICIAN_MART_INPUTS)})
SELECT tecnico_id, nome_completo, especialidade, nivel_experiencia,
       count(*) FILTER (WHERE status = 'Finalizada') AS total_os_concluidas,
       sum(custo_mao_obra) AS custo_mao_obra_total,
       avg(custo_mao_obra) AS custo_mao_obra_medio,
       avg(horas_parada) AS tempo_medio_atendimento
FROM e GROUP BY 1, 2, 3, 4
"""
