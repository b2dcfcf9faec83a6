"""Jobs without reference SQL against brute-force versions on the test tables."""

import datetime as dt
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from oficina import jobs
from oficina.plans.models import enriched_sql
from oficina.plans.reports import QUANTILE_INPUTS
from tests.test_landing_bruteforce import python_load

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _naive(ts):
    return _utc(ts).astimezone(dt.timezone.utc).replace(tzinfo=None)


def python_triggers(arrivals):
    first = {}
    for ev in arrivals:
        name = ev["name"]
        if not name or not name.startswith("raw/manutencao/"):
            continue
        ts = _utc(ev["ts"])
        micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
        n = micros // 30_000_000
        first[n] = min(first.get(n, ts), ts)
    return sorted(t + dt.timedelta(seconds=30) for t in first.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_on_arrival_matches_trigger_by_trigger_replay(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    arrivals = pq.read_table(os.path.join(d, "arrivals.parquet"), columns=["name", "ts"]
                             ).to_pylist()
    objects = pq.read_table(os.path.join(d, "landing_files.parquet"),
                            columns=["path", "modified_at", "content"]).to_pylist()
    verdicts = {}
    for obj in objects:
        got = python_load(obj["path"], obj["content"])
        if got is not None:
            verdicts[obj["path"]] = (got[1], None if got[2] is None else len(got[2]),
                                     _utc(obj["modified_at"]))
    expected = []
    archived = set()
    for t in python_triggers(arrivals):
        for path, (status, rows, modified) in verdicts.items():
            if path in archived or modified > t:
                continue
            expected.append((f"objstore://manut-landing-01/{path}", _naive(t), status, rows))
            if status == "SUCCESS":
                archived.add(path)
    got = [(r["source_file"], _naive(r["run_ts"]), r["status"], r["rows_ingested"])
           for r in jobs.refresh_on_arrival(spark, d).collect()]
    assert sorted(got) == sorted(expected)


def test_approx_distinct_orders_within_five_percent(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    exact = dict(duckdb.sql(
        f"SELECT CAST(date_trunc('month', data_abertura) AS DATE), count(DISTINCT id) "
        f"FROM '{d}/ordens_servico.parquet' GROUP BY 1").fetchall())
    rows = jobs.approx_distinct_orders_by_month(spark, d).collect()
    assert {r["ano_mes"] for r in rows} == set(exact)
    for r in rows:
        want = exact[r["ano_mes"]]
        assert abs(r["distinct_orders"] - want) <= 0.05 * want, (r, want)


def test_approx_quantiles_within_rank_bounds(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for name in ("ordens_servico", "equipamentos"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{d}/{name}.parquet'")
    values = {}
    for setor, hours in con.execute(f"WITH e AS ({enriched_sql(QUANTILE_INPUTS)}) "
                                    "SELECT setor, horas_parada FROM e "
                                    "WHERE horas_parada IS NOT NULL").fetchall():
        values.setdefault(setor, []).append(hours)
    rows = jobs.approx_downtime_quantiles_by_sector(spark, d).collect()
    assert {r["setor"] for r in rows} == set(values)
    for r in rows:
        xs = values[r["setor"]]
        n = len(xs)
        assert r["total_os"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_archive_destination_round_trips(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    for r in jobs.archive_manifest(spark, d).collect():
        m = re.match(r"^processed/(.*)_(\d{8}T\d{6})\.([^./]*)$", r["destination"])
        assert m, r
        assert m.group(2) == "20250701T000000"
        assert "raw/" + m.group(1) + "." + m.group(3) == r["path"]


def _latest_python(rows):
    """Latest version per id: latest open date, then close date, NULL lowest, then the other
    columns in schema order and the long description last, descending with NULL lowest."""
    def rank(row):
        order = (row[5], row[6]) + row[1:5] + row[7:10] + row[11:] + row[10:11]
        return tuple((v is not None, v if v is not None else 0) for v in order)
    best = {}
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    return sorted(best.values(), key=lambda r: (r[0] is None, r[0] or 0))


def test_upsert_work_orders_matches_python_merge(spark, data_dir):
    from tests.test_landing_bruteforce import python_load
    d = os.path.join(data_dir, "sf0.01")
    base = [tuple(r.values()) for r in pq.read_table(
        os.path.join(d, "ordens_servico.parquet")).to_pylist()]
    batch = []
    for obj in pq.read_table(os.path.join(d, "landing_files.parquet"),
                             columns=["path", "content"]).to_pylist():
        got = python_load(obj["path"], obj["content"])
        if got and got[0] == "ordens_servico" and got[1] == "SUCCESS":
            batch += got[2]
    want = _latest_python(base + batch)
    got = sorted((tuple(r) for r in jobs.upsert_work_orders_from_files(spark, d).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == want


def test_incremental_cost_mart_equals_full_rebuild(spark, data_dir):
    from oficina.operators.dedup import dedup_equipment, dedup_work_orders
    from oficina.plans import ingest, models
    from oficina.sources import tables
    d = os.path.join(data_dir, "sf0.01")
    batch = ingest.staged_rows(tables.read_landing_objects(spark, d), "ordens_servico")
    orders = tables.read_orders(spark, d).unionByName(batch.drop("source_file"))
    full = models.fct_facilities_custos(models.enrich_orders(
        dedup_work_orders(orders), dedup_equipment(tables.read_equipment(spark, d)),
        equipment_attributes=["setor"]))
    got = jobs.upsert_facilities_costs(spark, d)

    def key(r):
        return tuple((v is None, str(v)) for v in r[:3])
    a, b = sorted(got.collect(), key=key), sorted(full.collect(), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert tuple(x[:4]) == tuple(y[:4])
        for u, v in zip(x[4:], y[4:]):
            assert (u is None and v is None) or abs(u - v) <= 1e-6 * max(1.0, abs(v))


def test_schema_drift_matches_python_key_count(spark, data_dir):
    import json

    from oficina import schemas
    from tests.test_landing_bruteforce import Bad, WS, _loads
    d = os.path.join(data_dir, "sf0.01")
    expected = {}
    for obj in pq.read_table(os.path.join(d, "landing_files.parquet"),
                             columns=["path", "content"]).to_pylist():
        got = python_load(obj["path"], obj["content"])
        if got is None or not obj["path"].lower().endswith((".json", ".ndjson")):
            continue
        try:
            text = obj["content"].decode("utf-8")
            if not text.strip(WS):
                continue
            if text.lstrip(WS)[0] == "{":
                items = [_loads(line) for line in text.split("\n") if line.strip(WS)]
            else:
                items = _loads(text)
                if not isinstance(items, list):
                    continue
            if not all(isinstance(i, dict) for i in items):
                continue
        except (UnicodeDecodeError, Bad, json.JSONDecodeError):
            continue
        declared = set(schemas.STAGING[got[0]].fieldNames())
        for item in items:
            for k in set(item) - declared:
                expected[(obj["path"], k)] = expected.get((obj["path"], k), 0) + 1
    got = {(r["path"], r["column_name"]): r["records"]
           for r in jobs.schema_drift_report(spark, d).collect()}
    assert got == expected
