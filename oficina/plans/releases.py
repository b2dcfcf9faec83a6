"""Releases: the three marts, built from the same rows and shown to readers together.

A release is one publication of the warehouse, so readers see all of its marts or none. A job that
stops before it publishes leaves the earlier release in place, and running it again completes the
new one. The marts of earlier releases stay stored, so readers can be taken back to any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina.plans import models
from oficina.plans.build import MARTS
from oficina.session import materialize
from oficina.warehouse import STAGED, Warehouse

RELEASED = tuple(("marts", name) for name in MARTS)


def releases(warehouse: Warehouse) -> list[int]:
    """The publications that hold all three marts, oldest first."""
    tables: dict[int, set[tuple[str, str]]] = {}
    for r in warehouse.publications():
        tables.setdefault(r["publication"], set()).add((r["layer"], r["name"]))
    return [number for number, names in tables.items() if names >= set(RELEASED)]


def publish_release(warehouse: Warehouse) -> int:
    """Build the marts from staging as it is now and switch readers to them; return the release.

    If staging has not changed since the last release, that one stays. Orders, equipment and
    technicians are reduced to their latest versions once, so that every mart is about the same rows.
    """
    staged = max((r["publication"] for r in warehouse.publications()
                  if (r["layer"], r["name"]) == STAGED), default=0)
    done = releases(warehouse)
    if done and done[-1] > staged:
        return done[-1]
    orders = materialize(models.latest_orders(warehouse.staging("ordens_servico"), models.MART_INPUTS),
                         "release-orders")
    equipment = materialize(models.latest_equipment(warehouse.staging("equipamentos")), "release-equipment")
    technicians = models.latest_technicians(warehouse.staging("tecnicos"))
    costs = models.enrich_orders(orders, equipment, equipment_attributes=["setor"])
    return warehouse.replace({
        ("marts", "fct_equipamentos_parada"):
            models.most_downtime_first(models.equipment_downtime(orders, equipment)),
        ("marts", "fct_facilities_custos"): models.fct_facilities_custos(costs),
        ("marts", "fct_tecnicos_performance"): models.technician_performance(orders, technicians)})


def return_to_release(warehouse: Warehouse, release: int) -> int:
    """Switch readers back to the marts of an earlier release, without writing them again.

    This is a release of its own; the next one follows when staging has changed.
    """
    if release not in releases(warehouse):
        raise ValueError(f"there is no release {release}")
    return warehouse.show_again(release, RELEASED)


def release_totals(warehouse: Warehouse) -> DataFrame:
    """Orders and labour cost in the stored marts of every release, which must agree within one.

    ``release`` counts from 1, and ``current`` tells which release readers get.
    """
    found = releases(warehouse)
    shown = [warehouse.parts(*table) for table in RELEASED]
    parts = []
    for number, publication in enumerate(found, 1):
        def total(mart: str, column: str, at: int = publication) -> DataFrame:
            return warehouse.read("marts", mart, publication=at).agg(F.sum(column).alias("n"))

        row = warehouse.spark.range(1).select(
            F.lit(number).cast("bigint").alias("release"),
            F.lit(shown == [warehouse.parts(*t, publication) for t in RELEASED]).alias("current"),
            F.coalesce(total("fct_equipamentos_parada", "total_os").scalar(), F.lit(0)).alias("os_equipamentos"),
            F.coalesce(total("fct_facilities_custos", "total_os").scalar(), F.lit(0)).alias("os_custos"),
            total("fct_facilities_custos", "custo_mao_obra_total").scalar().alias("mao_obra_custos"),
            total("fct_tecnicos_performance", "custo_mao_obra_total").scalar().alias("mao_obra_tecnicos"))
        parts.append(row)
    if not parts:
        return warehouse.spark.createDataFrame([], RELEASE_TOTALS)
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every


RELEASE_TOTALS = T.StructType([
    T.StructField("release", T.LongType()),
    T.StructField("current", T.BooleanType()),
    T.StructField("os_equipamentos", T.LongType()),
    T.StructField("os_custos", T.LongType()),
    T.StructField("mao_obra_custos", T.DoubleType()),
    T.StructField("mao_obra_tecnicos", T.DoubleType()),
])
