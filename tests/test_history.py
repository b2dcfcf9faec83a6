import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from oficina import schemas
from oficina.plans import build, history, ingest, models
from oficina.sources import tables
from oficina.warehouse import Warehouse

DAY0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
MARTS = ["fct_facilities_custos", "fct_equipamentos_parada", "fct_tecnicos_performance"]


def rebuilt(staging):
    enriched = models.int_ordens_servico_enriched(*(staging[t] for t in ("ordens_servico", "equipamentos", "tecnicos")))
    return {name: sorted(map(rounded, getattr(models, name)(enriched).select(*columns(name)).collect()), key=repr) for name in MARTS}


def columns(name):
    mart = history.mart_sums()[name]
    return [*mart.groups, *mart.measures]


def rounded(row):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


def made_up_records(rng, n):
    """Invented versions of a few orders, machines and technicians, with NULLs, ties and replays."""
    def pick(*values):
        return rng.choice(values)

    def date():
        return pick(None, *[f"2025-0{m}-{d}" for m in (1, 2) for d in (10, 20)])
    orders = [{"id": pick(None, *range(9)), "equipamento_id": pick(None, 1, 1, 2, 3, 9), "tecnico_id": pick(None, 1, 2, 7),
               "tipo_manutencao": pick("Corretiva", "Preventiva", None), "data_abertura": date(), "data_conclusao": date(),
               "horas_parada": pick(None, 1.5, 8.0), "custo_pecas": pick(None, 10.25, 3.0), "custo_mao_obra": pick(None, 7.5),
               "status": pick("Finalizada", "Em Andamento", None)} for _ in range(n)]
    machines = [{"id": pick(None, 1, 2, 3, 4), "setor": pick("A", "B", None), "criticidade": pick("A", "C"),
                 "data_instalacao": date()} for _ in range(n // 4)]
    people = [{"id": pick(1, 2, 3), "nome_completo": pick("Ana", "Rui"), "nivel_experiencia": pick("Senior", None)} for _ in range(n // 8)]
    return {"ordens_servico": orders, "equipamentos": machines, "tecnicos": people}


@pytest.mark.parametrize("seed", [1])
def test_every_run_equals_a_rebuild(spark, workdir, seed):
    rng = random.Random(seed)
    objects, first = [], made_up_records(rng, 30)
    for k, day in enumerate([0, 0, 1, 4, 4, 9]):
        for table, rows in made_up_records(rng, 16).items():
            text = "\n".join(map(json.dumps, rows)) if rng.random() < 0.8 else "{"
            at = DAY0 + dt.timedelta(days=day, seconds=pick_second(rng))
            objects.append((f"raw/manutencao/{table}/{k}.json", len(text), at, bytearray(text.encode())))
    objects = spark.createDataFrame(objects, schemas.LANDING_OBJECTS)

    def seeds():
        return {t: tables.conform(spark.createDataFrame(rows, schema_of(t)), s).cache() if (rows := first.get(t)) else
                spark.createDataFrame([], s) for t, s in schemas.STAGING.items()}
    wh, staging = Warehouse(spark, workdir), seeds()
    wh.seed_staging(staging)
    early = DAY0 + dt.timedelta(days=4)
    history.add_daily_runs(objects.where(objects.modified_at < early), wh)  # the rest comes later
    for _ in range(2):  # the second time adds nothing
        history.add_daily_runs(objects, wh)

    runs = [DAY0 + dt.timedelta(days=d + 1) for d in (0, 1, 4, 9)]
    stored = {name: wh.read("marts", history.history_name(name)).collect() for name in MARTS}
    for run in runs:
        plain = Warehouse(spark, f"{workdir}/{run:%d}")
        plain.seed_staging(staging)
        ingest.ingest_landing_files(objects.where(objects.modified_at < run), plain, run)
        want = rebuilt({t: plain.staging(t) for t in schemas.STAGING})
        for name in MARTS:
            got = [rounded([r[c] for c in columns(name)]) for r in stored[name] if r["run_ts"] == run.replace(tzinfo=None)]
            assert sorted(got, key=repr) == want[name], (name, run)
        full = build.run_checks({t: plain.staging(t) for t in schemas.STAGING}, build.SOURCE_CHECKS).collect()
        kept = wh.read(*history.SOURCE_CHECKS_HISTORY).where(F.col("run_ts") == F.lit(run)).collect()
        names = ("table_name", "column_name", "check_name", "failures", "status")
        assert sorted([r[c] for c in names] for r in kept) == sorted([r[c] for c in names] for r in full)
        assert run != runs[0] or sum(r["failures"] - r["new_failures"] for r in kept) > 0
    assert {r["run_ts"] for rows in stored.values() for r in rows} == {r.replace(tzinfo=None) for r in runs}
    assert rebuilt({t: wh.staging(t) for t in schemas.STAGING}) == want


def pick_second(rng):
    return rng.choice([0, 5, 86_399])


def schema_of(table):
    """The table's columns with dates as text, as they are in the files."""
    fields = [f"{f.name} {'string' if f.dataType.simpleString() == 'date' else f.dataType.simpleString()}" for f in schemas.STAGING[table]]
    return ", ".join(fields)
