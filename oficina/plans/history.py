"""The marts and source checks as each daily refresh left them.

A refresh takes place at the midnight (UTC) that ends each day on which a landing file was modified: it
loads the files modified before it and rebuilds the marts, whatever fails. :func:`add_daily_runs` makes up
for all refreshes that are due at once. It doesn't rebuild the marts for each: orders and dimensions
become timelines of their latest versions, orders with the same lifetime are summed up, and only these
sums are laid out over the runs. Nothing is ever subtracted, so the figures are those of a full rebuild.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oficina import schemas
from oficina.operators.dedup import LONG_TEXT
from oficina.operators.timeline import at_times, join_over_time, latest_over_time
from oficina.plans import ingest
from oficina.plans.checks_over_time import key_counts, source_checks_at
from oficina.plans.models import order_total
from oficina.session import materialize
from oficina.warehouse import STAGED, Warehouse

MICROS_PER_DAY = 86_400_000_000
COUNTS, SOURCE_CHECKS_HISTORY = ("audit", "key_counts"), ("audit", "source_checks_history")


def _midnight(day: str) -> Column:
    return F.timestamp_micros(F.col(day) * F.lit(MICROS_PER_DAY))


def _short(table: str) -> list[str]:
    return [c for c in schemas.STAGING[table].fieldNames() if c != LONG_TEXT]


def _finished(column: str) -> Column:
    return F.when(F.col("status") == schemas.FINISHED, F.col(column))


@dataclass(frozen=True)
class Mart:
    """A mart as sums that can be added up, and the measures they give."""

    dimension: str
    key: str
    attributes: tuple[str, ...]
    groups: tuple[str, ...]
    sums: Mapping[str, Column]
    measures: Mapping[str, Column]


def mart_sums() -> dict[str, Mart]:
    n, mean = F.count(F.lit(1)), F.try_divide
    return {
        "fct_facilities_custos": Mart(
            "equipamentos", "equipamento_id", ("setor",), ("setor", "ano_mes", "tipo_manutencao"),
            {"n": n, "parts": F.sum("custo_pecas"), "labour": F.sum("custo_mao_obra"),
             "total": F.sum(order_total()), "totals": F.count(order_total())},
            {"total_os": F.col("n"), "custo_pecas_total": F.col("parts"), "custo_mao_obra_total": F.col("labour"),
             "custo_total": F.col("total"), "custo_medio_por_os": mean("total", "totals")}),
        "fct_equipamentos_parada": Mart(
            "equipamentos", "equipamento_id", ("tag_ativo", "nome_equipamento", "setor", "criticidade"),
            ("equipamento_id", "tag_ativo", "nome_equipamento", "setor", "criticidade"),
            {"n": n, "corrective": F.count_if(F.col("tipo_manutencao") == schemas.CORRECTIVE), "hours": F.sum("horas_parada"),
             "repair": F.sum(_finished("horas_parada")), "repairs": F.count(_finished("horas_parada"))},
            {"total_os": F.col("n"), "total_os_corretivas": F.col("corrective"), "horas_parada_total": F.col("hours"),
             "mttr": mean("repair", "repairs"), "taxa_recorrencia": mean("corrective", "n")}),
        "fct_tecnicos_performance": Mart(
            "tecnicos", "tecnico_id", ("nome_completo", "especialidade", "nivel_experiencia"),
            ("tecnico_id", "nome_completo", "especialidade", "nivel_experiencia"),
            {"finished": F.count_if(F.col("status") == schemas.FINISHED), "labour": F.sum("custo_mao_obra"),
             "labours": F.count("custo_mao_obra"), "hours": F.sum("horas_parada"), "stops": F.count("horas_parada")},
            {"total_os_concluidas": F.col("finished"), "custo_mao_obra_total": F.col("labour"),
             "custo_mao_obra_medio": mean("labour", "labours"), "tempo_medio_atendimento": mean("hours", "stops")}),
    }


def mart_over_time(mart: Mart, orders: DataFrame, dimension: DataFrame, runs: Sequence[int]) -> DataFrame:
    """The rows of a mart at each of ``runs``, from timelines of orders and dimension."""
    own = [g for g in mart.groups if g not in mart.attributes]
    summed = (orders.withColumn("ano_mes", F.trunc("data_abertura", "month"))
              .groupBy(*{mart.key, *own}, "since", "until").agg(*[x.alias(c) for c, x in mart.sums.items()]))
    again = [F.sum(c).alias(c) for c in mart.sums]
    # summed up before the join, so a busy machine brings it a few rows, and again before the runs
    attached = join_over_time(summed, dimension, mart.key, "id", mart.attributes)
    held = attached.groupBy(*mart.groups, "since", "until").agg(*again)
    return (at_times(held, runs, "run").groupBy("run", *mart.groups).agg(*again)
            .select(_midnight("run").alias("run_ts"), *mart.groups,
                    *[x.alias(c) for c, x in mart.measures.items()]))


def history_name(mart: str) -> str:
    return f"{mart}_history"


def add_daily_runs(objects: DataFrame, warehouse: Warehouse, source_prefix: str = "",
                   date_patterns: Sequence[str] = ()) -> None:
    """Add every refresh that is due to the stored history of the three marts and the source checks.

    A refresh is due if it comes after the last one stored and a pending landing file was modified on
    its day. New staging, audit and history rows are published together; stored runs never change.
    """
    ledger = warehouse.read("audit", "archive_ledger", ingest.ARCHIVE_LEDGER)
    status, records = ingest.validated_files(ingest.pending_objects(objects, ledger), date_patterns, keep_records=True)
    day = (F.floor(F.unix_micros("modified_at") / F.lit(MICROS_PER_DAY)) + 1).cast("long")
    status = materialize(status.withColumn("since", day), "file-status")
    marts, costs = mart_sums(), ("marts", history_name("fct_facilities_custos"))
    last = -1
    if warehouse.parts(*costs):
        stored = warehouse.read(*costs).agg(F.max(F.unix_micros("run_ts"))).first()[0]
        last = -1 if stored is None else stored // MICROS_PER_DAY
    runs = sorted(r["since"] for r in status.select("since").where(F.col("since") > last).distinct().collect())  # one a day

    good = materialize(records.where("is_record").join(
        status.where("status = 'SUCCESS'").select("path", "since"), "path"), "loaded-records")

    typed = ingest.typed_union_records(good, date_patterns, keep=["since"])
    new = {t: typed.where(F.col("table_name") == t).select(*_short(t), "since") for t in schemas.STAGING}
    staged = {t: warehouse.staging(t).select(*_short(t), F.lit(0).cast("long").alias("since")) for t in schemas.STAGING}

    def timeline(table: str, order: Sequence[str]) -> DataFrame:
        return materialize(latest_over_time(staged[table].unionByName(new[table]), "id", order), f"{table}-timeline")

    # key counts of what was staged before are kept, so only the first time reads those rows
    counts = key_counts(new)
    if not warehouse.parts(*COUNTS):
        counts = counts.unionByName(key_counts(staged))
    counts = materialize(counts, "key-counts")
    checks = source_checks_at(counts.unionByName(warehouse.read(*COUNTS, counts.schema)), runs)

    orders = timeline("ordens_servico", ["data_abertura", "data_conclusao"])
    dimensions = {"equipamentos": timeline("equipamentos", ["data_instalacao"]), "tecnicos": timeline("tecnicos", [])}
    run_ts = _midnight("since")
    warehouse.publish(appends={
        STAGED: ingest.typed_union_records(good, date_patterns),
        ("audit", "ingestion_logs"): ingest.audit_rows(status, run_ts, source_prefix=source_prefix),
        ("audit", "archive_ledger"): ingest.archive_rows(status, run_ts),
        COUNTS: counts,
        SOURCE_CHECKS_HISTORY: checks.select(_midnight("time").alias("run_ts"), *checks.columns[1:]),
        **{("marts", history_name(name)): mart_over_time(mart, orders, dimensions[mart.dimension], runs)
           for name, mart in marts.items()}})
