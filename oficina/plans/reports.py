"""Reports on the staging tables and the marts built from them.

They answer the questions a data team asks before trusting the marts: how dirty is staging, which
records were delivered more than once or disagree between versions, which orders point nowhere,
and do the marts add up. All of them are aggregations or anti/semi joins; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oficina import schemas
from oficina.operators.dedup import dedup_equipment
from oficina.plans.models import (MART_INPUTS, Inputs, _is, enriched_sql,
                                  fct_equipamentos_parada, fct_facilities_custos,
                                  fct_tecnicos_performance, latest_equipment_sql)
from oficina.schemas import CORRECTIVE, FINISHED


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL count of every column, one aggregation per table."""
    parts = []
    for table, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}")
                          for i, c in enumerate(cols)])
        rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                                  F.col(f"__n{i}").alias("nulls"))
                         for i, c in enumerate(cols)])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"),
                                   F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("rows").cast("long").alias("rows"),
                      F.col("nulls").cast("long").alias("nulls"),
                      F.try_divide(F.col("nulls"), F.col("rows")).cast("double")
                      .alias("null_share"))


def enum_inventory(tables: dict[str, DataFrame],
                   documented: dict[tuple[str, str], tuple[str, ...]] | None = None
                   ) -> DataFrame:
    """Exact values of categorical columns with row counts and a documented flag.

    Per table one pass: each row yields one (column, value) pair per categorical column, and a
    single grouping counts them (partial aggregation first, so hot values stay cheap).
    """
    documented = documented or schemas.DOCUMENTED_VALUES
    parts = []
    for table, df in tables.items():
        columns = [c for (t, c) in documented if t == table]
        if not columns:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                          for c in columns])
        counted = (df.select(F.inline(pairs)).groupBy("column_name", "value")
                   .agg(F.count(F.lit(1)).alias("rows")))
        flag = None
        for c in columns:
            test = F.col("value").isin(list(documented[(table, c)]))
            cond = F.col("column_name") == c
            flag = F.when(cond, test) if flag is None else flag.when(cond, test)
        flag = F.when(F.col("value").isNull(), F.lit(None).cast("boolean")).otherwise(flag)
        parts.append(counted.select(F.lit(table).alias("table_name"), "column_name", "value",
                                    F.col("rows").cast("long").alias("rows"),
                                    flag.alias("documented")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _version_profile(df: DataFrame, order: list[str]) -> DataFrame:
    """Per non-NULL id: rows, distinct rows, and distinct rows sharing the top of ``order``.

    Three groupings, each with partial aggregation: full rows (exact distinctness, NULL equal
    to NULL), then (id, order columns), then id.
    """
    full = df.filter(F.col("id").isNotNull()).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("__n"))
    top = (full.groupBy("id", *order)
           .agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct")))
    if order:
        at_top = F.max_by("__distinct", F.struct(*order))
    else:
        at_top = F.sum("__distinct")
    return top.groupBy("id").agg(F.sum("__rows").cast("long").alias("versions"),
                                 F.sum("__distinct").cast("long").alias("distinct_versions"),
                                 (at_top >= 2).alias("tied"))


def duplicate_deliveries(orders: DataFrame) -> DataFrame:
    """Work orders delivered more than once: versions, exact replays, ambiguous survivor."""
    prof = _version_profile(orders, ["data_abertura", "data_conclusao"])
    return (prof.filter(F.col("versions") > 1)
            .select("id", "versions", "distinct_versions",
                    (F.col("versions") - F.col("distinct_versions")).alias("replays"),
                    F.col("tied").alias("ambiguous")))


def conflicting_versions(equipment: DataFrame, technicians: DataFrame) -> DataFrame:
    """Equipment and technician ids whose staged versions disagree."""
    eq = _version_profile(equipment, ["data_instalacao"])
    tc = _version_profile(technicians, [])
    out = None
    for name, prof, tied in (("equipamentos", eq, F.col("tied")),
                             ("tecnicos", tc, F.lit(True))):
        part = (prof.filter(F.col("distinct_versions") >= 2)
                .select(F.lit(name).alias("table_name"), "id", "versions", "distinct_versions",
                        tied.alias("tied_latest")))
        out = part if out is None else out.unionByName(part)
    return out


def _flag_orphans(orders: DataFrame, equipment: DataFrame, technicians: DataFrame) -> DataFrame:
    """Orders with ``missing_equipment`` / ``missing_technician`` flags (false on NULL keys)."""
    eq_ids = equipment.select(F.col("id").alias("__eq")).filter(F.col("__eq").isNotNull()
                                                               ).distinct()
    tc_ids = technicians.select(F.col("id").alias("__tc")).filter(F.col("__tc").isNotNull()
                                                                 ).distinct()
    eq_ids = eq_ids.withColumn("__eq_found", F.lit(True))
    tc_ids = tc_ids.withColumn("__tc_found", F.lit(True))
    df = (orders.join(eq_ids, orders["equipamento_id"] == eq_ids["__eq"], "left")
          .join(tc_ids, F.col("tecnico_id") == F.col("__tc"), "left"))
    return (df.withColumn("missing_equipment",
                          F.col("equipamento_id").isNotNull() & F.col("__eq_found").isNull())
            .withColumn("missing_technician",
                        F.col("tecnico_id").isNotNull() & F.col("__tc_found").isNull())
            .drop("__eq", "__tc", "__eq_found", "__tc_found"))


def orphan_work_orders(orders: DataFrame, equipment: DataFrame,
                       technicians: DataFrame) -> DataFrame:
    flagged = _flag_orphans(orders.select("id", "equipamento_id", "tecnico_id"), equipment,
                            technicians)
    return flagged.filter(F.col("missing_equipment") | F.col("missing_technician"))


QUARANTINE_RULES = ("null_id", "null_equipamento_id", "null_tecnico_id",
                    "orphan_equipamento_id", "orphan_tecnico_id")


def split_quarantine(orders: DataFrame, equipment: DataFrame,
                     technicians: DataFrame) -> DataFrame:
    """Every staged order with ``reasons``: the source rules it fails, in rule order.

    Clean rows have an empty ``reasons`` array.
    """
    flagged = _flag_orphans(orders, equipment, technicians)
    rules = [
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("equipamento_id").isNull(), F.lit("null_equipamento_id")),
        F.when(F.col("tecnico_id").isNull(), F.lit("null_tecnico_id")),
        F.when(F.col("missing_equipment"), F.lit("orphan_equipamento_id")),
        F.when(F.col("missing_technician"), F.lit("orphan_tecnico_id")),
    ]
    reasons = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return flagged.select(*orders.columns, reasons.alias("reasons"))


def reconcile_totals(enriched: DataFrame) -> DataFrame:
    """Compare order counts and sums of the enriched orders with the three marts.

    Every side is one aggregated row turned into (check, side, value) rows; a union and one
    grouping pair them up, so no join is needed.
    """
    def tagged(df: DataFrame, rows: list[tuple[str, str, str]]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.lit(side).alias("side"),
                     F.col(col).cast("double").alias("value"))
            for check, side, col in rows])))

    base = enriched.agg(F.count(F.lit(1)).alias("orders"), F.sum("horas_parada").alias("downtime"),
                        F.sum("custo_mao_obra").alias("labour"))
    eq = fct_equipamentos_parada(enriched, ordered=False).agg(
        F.sum("total_os").alias("eq_orders"), F.sum("horas_parada_total").alias("eq_downtime"))
    cost = fct_facilities_custos(enriched).agg(F.sum("total_os").alias("cost_orders"))
    tech = fct_tecnicos_performance(enriched).agg(
        F.sum("custo_mao_obra_total").alias("tech_labour"))
    sides = (tagged(base, [("orders_equipment_mart", "expected", "orders"),
                           ("orders_cost_mart", "expected", "orders"),
                           ("downtime_equipment_mart", "expected", "downtime"),
                           ("labour_technician_mart", "expected", "labour")])
             .unionByName(tagged(eq, [("orders_equipment_mart", "actual", "eq_orders"),
                                      ("downtime_equipment_mart", "actual", "eq_downtime")]))
             .unionByName(tagged(cost, [("orders_cost_mart", "actual", "cost_orders")]))
             .unionByName(tagged(tech, [("labour_technician_mart", "actual", "tech_labour")])))
    rows = sides.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == "actual", F.col("value"))).alias("actual"))
    agree = (F.col("expected").isNull() & F.col("actual").isNull()) | (
        F.abs(F.col("expected") - F.col("actual"))
        <= F.lit(1e-9) * F.greatest(F.abs("expected"), F.abs("actual")))
    return rows.select("check_name", "expected", "actual",
                       F.coalesce(agree, F.lit(False)).alias("ok"))


IDLE_INPUTS = Inputs((), ("tag_ativo", "nome_equipamento", "setor", "criticidade"))
SECTOR_MONTH_INPUTS = Inputs(("equipamento_id", "tipo_manutencao", "horas_parada", "status"),
                             ("setor",))
TOP_PER_SECTOR_INPUTS = Inputs(("equipamento_id", "horas_parada"),
                               ("tag_ativo", "nome_equipamento", "setor"))
QUANTILE_INPUTS = Inputs(("equipamento_id", "horas_parada"), ("setor",))


def idle_equipment(equipment: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest version of each equipment that no staged work order references."""
    latest = dedup_equipment(equipment.filter(F.col("id").isNotNull()))
    used = orders.select(F.col("equipamento_id").alias("__used")).filter(
        F.col("__used").isNotNull()).distinct()
    return (latest.join(used, latest["id"] == used["__used"], "left_anti")
            .select("id", "tag_ativo", "nome_equipamento", "setor", "criticidade"))


def sector_month_downtime(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("setor", F.trunc("data_abertura", "month").alias("ano_mes"))
            .agg(F.count(F.lit(1)).alias("total_os"),
                 F.sum("horas_parada").alias("horas_parada_total"),
                 F.avg(F.when(_is("status", FINISHED), F.col("horas_parada"))).alias("mttr"),
                 F.count_if(_is("tipo_manutencao", CORRECTIVE)).alias("total_os_corretivas")))


def top_downtime_equipment_per_sector(equipment_mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` equipment with most downtime per sector (``rank`` 1 = most).

    The totals per equipment are those of the mart; of them ``row_number() <= k`` stay per
    sector, which Spark limits to ``k`` rows per sector on the map side before shuffling.
    """
    per_eq = equipment_mart.filter(F.col("horas_parada_total").isNotNull())
    w = Window.partitionBy("setor").orderBy(F.col("horas_parada_total").desc(),
                                            F.col("equipamento_id").asc_nulls_last())
    return (per_eq.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("setor", "equipamento_id", "tag_ativo", "nome_equipamento",
                    "horas_parada_total", F.col("rank").cast("int")))


def approx_downtime_quantiles_by_sector(enriched: DataFrame, accuracy: int = 10000
                                        ) -> DataFrame:
    """Median, p90 and p99 of downtime per sector with a bounded rank error (1/accuracy)."""
    q = F.percentile_approx("horas_parada", [0.5, 0.9, 0.99], accuracy)
    return (enriched.filter(F.col("horas_parada").isNotNull()).groupBy("setor")
            .agg(F.count(F.lit(1)).alias("total_os"), q.alias("__q"))
            .select("setor", "total_os", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def approx_distinct_orders_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Staged rows and a HyperLogLog++ estimate of distinct order ids per opening month."""
    return (orders.groupBy(F.trunc("data_abertura", "month").alias("ano_mes"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("id", rsd).cast("double").alias("distinct_orders")))


# --- Reference SQL (DuckDB) ----------------------------------------------------------------

def _profile_sql() -> str:
    parts = []
    for table, schema in schemas.STAGING.items():
        for col in schemas.column_names(schema):
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
                f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {col} IS NULL))::DOUBLE "
                f"/ count(*) END AS null_share FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_STAGING_NULLS_SQL = _profile_sql()


def _enum_sql() -> str:
    parts = []
    for (table, col), values in schemas.DOCUMENTED_VALUES.items():
        listed = ", ".join("'" + v + "'" for v in values)
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, "
            f"count(*) AS rows, CASE WHEN {col} IS NULL THEN NULL ELSE {col} IN ({listed}) END "
            f"AS documented FROM {table} GROUP BY {col}")
    return "\nUNION ALL\n".join(parts)


ENUM_VALUE_INVENTORY_SQL = _enum_sql()

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ordens_servico WHERE id IS NOT NULL),
v AS (SELECT id, count(*) AS versions FROM ordens_servico WHERE id IS NOT NULL GROUP BY id
      HAVING count(*) > 1),
r AS (SELECT id, data_abertura, data_conclusao,
             rank() OVER (PARTITION BY id ORDER BY data_abertura DESC NULLS LAST,
                          data_conclusao DESC NULLS LAST) AS rk
      FROM d)
SELECT v.id, v.versions, (SELECT count(*) FROM d WHERE d.id = v.id) AS distinct_versions,
       v.versions - (SELECT count(*) FROM d WHERE d.id = v.id) AS replays,
       (SELECT count(*) FROM r WHERE r.id = v.id AND r.rk = 1) >= 2 AS ambiguous
FROM v
"""

CONFLICTING_VERSIONS_SQL = """
WITH de AS (SELECT DISTINCT * FROM equipamentos WHERE id IS NOT NULL),
ve AS (SELECT id, count(*) AS versions FROM equipamentos WHERE id IS NOT NULL GROUP BY id),
ce AS (SELECT id, count(*) AS distinct_versions FROM de GROUP BY id HAVING count(*) >= 2),
re AS (SELECT id, rank() OVER (PARTITION BY id ORDER BY data_instalacao DESC NULLS LAST) AS rk
       FROM de),
te AS (SELECT id, count(*) >= 2 AS tied_latest FROM re WHERE rk = 1 GROUP BY id),
dt AS (SELECT DISTINCT * FROM tecnicos WHERE id IS NOT NULL),
vt AS (SELECT id, count(*) AS versions FROM tecnicos WHERE id IS NOT NULL GROUP BY id),
ct AS (SELECT id, count(*) AS distinct_versions FROM dt GROUP BY id HAVING count(*) >= 2)
SELECT 'equipamentos' AS table_name, ce.id, ve.versions, ce.distinct_versions, te.tied_latest
FROM ce JOIN ve USING (id) JOIN te USING (id)
UNION ALL
SELECT 'tecnicos', ct.id, vt.versions, ct.distinct_versions, true
FROM ct JOIN vt USING (id)
"""

ORPHAN_WORK_ORDERS_SQL = """
SELECT id, equipamento_id, tecnico_id,
       equipamento_id IS NOT NULL AND equipamento_id NOT IN
         (SELECT id FROM equipamentos WHERE id IS NOT NULL) AS missing_equipment,
       tecnico_id IS NOT NULL AND tecnico_id NOT IN
         (SELECT id FROM tecnicos WHERE id IS NOT NULL) AS missing_technician
FROM ordens_servico
WHERE (equipamento_id IS NOT NULL AND equipamento_id NOT IN
         (SELECT id FROM equipamentos WHERE id IS NOT NULL))
   OR (tecnico_id IS NOT NULL AND tecnico_id NOT IN
         (SELECT id FROM tecnicos WHERE id IS NOT NULL))
"""

QUARANTINE_WORK_ORDERS_SQL = """
WITH f AS (
  SELECT o.*,
    list_filter([
      CASE WHEN id IS NULL THEN 'null_id' END,
      CASE WHEN equipamento_id IS NULL THEN 'null_equipamento_id' END,
      CASE WHEN tecnico_id IS NULL THEN 'null_tecnico_id' END,
      CASE WHEN equipamento_id IS NOT NULL AND equipamento_id NOT IN
        (SELECT id FROM equipamentos WHERE id IS NOT NULL) THEN 'orphan_equipamento_id' END,
      CASE WHEN tecnico_id IS NOT NULL AND tecnico_id NOT IN
        (SELECT id FROM tecnicos WHERE id IS NOT NULL) THEN 'orphan_tecnico_id' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ordens_servico o)
SELECT * FROM f WHERE len(reasons) > 0
"""

RECONCILE_MART_TOTALS_SQL = f"""
WITH e AS ({enriched_sql(MART_INPUTS)}),
t AS (SELECT count(*)::DOUBLE AS n, sum(horas_parada) AS h, sum(custo_mao_obra) AS l FROM e)
SELECT 'orders_equipment_mart' AS check_name, n AS expected, n AS actual, true AS ok FROM t
UNION ALL SELECT 'orders_cost_mart', n, n, true FROM t
UNION ALL SELECT 'downtime_equipment_mart', h, h, true FROM t
UNION ALL SELECT 'labour_technician_mart', l, l, true FROM t
"""

IDLE_EQUIPMENT_SQL = f"""
WITH eq AS ({latest_equipment_sql(IDLE_INPUTS)})
SELECT id, tag_ativo, nome_equipamento, setor, criticidade FROM eq
WHERE id IS NOT NULL AND id NOT IN
  (SELECT equipamento_id FROM ordens_servico WHERE equipamento_id IS NOT NULL)
"""

SECTOR_MONTH_DOWNTIME_SQL = f"""
WITH e AS ({enriched_sql(SECTOR_MONTH_INPUTS)})
SELECT setor, CAST(date_trunc('month', data_abertura) AS DATE) AS ano_mes,
       count(*) AS total_os, sum(horas_parada) AS horas_parada_total,
       avg(CASE WHEN status = 'Finalizada' THEN horas_parada END) AS mttr,
       count(*) FILTER (WHERE tipo_manutencao = 'Corretiva') AS total_os_corretivas
FROM e GROUP BY 1, 2
"""

TOP_DOWNTIME_EQUIPMENT_PER_SECTOR_SQL = f"""
WITH e AS ({enriched_sql(TOP_PER_SECTOR_INPUTS)}),
p AS (SELECT equipamento_id, tag_ativo, nome_equipamento, setor,
             sum(horas_parada) AS horas_parada_total
      FROM e GROUP BY 1, 2, 3, 4 HAVING sum(horas_parada) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY setor ORDER BY horas_parada_total DESC,
                equipamento_id NULLS LAST) AS INTEGER) AS rank FROM p)
SELECT setor, equipamento_id, tag_ativo, nome_equipamento, horas_parada_total, rank
FROM r WHERE rank <= 5
"""
