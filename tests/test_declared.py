import datetime as dt
import re

import pytest

from oficina import jobs, schemas
from oficina.plans.declared import ingest_declared_domains
from oficina.sources import tables
from oficina.spec import parse_spec
from oficina.warehouse import Warehouse
from tests.test_landing_bruteforce import read_file

RUN = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)


def brute(objects):
    """What every declared column gets, file by file in plain Python."""
    specs = {m.group(1): parse_spec(content) for path, content in objects
             if (m := re.match(r"specs/([^/]+)\.yaml$", path))}
    report = {(d, t, f.name): [k, f.dataType.simpleString(), not f.nullable, 0, 0, 0]
              for d, declared in specs.items() for t, s in declared.items() for k, f in enumerate(s.fields, 1)}
    for path, content in objects:
        m = re.match(r"raw/([^/]+)/([^/]+)/.*[^/]$", path)
        schema = m and specs.get(m.group(1), {}).get(m.group(2))
        if schema:
            status, rows = read_file(path, content, schema)
            for k, f in enumerate(schema.fields):
                counts = report[m.group(1), m.group(2), f.name]
                counts[3] += status == "ERROR"
                counts[4] += len(rows or [])
                counts[5] += sum(row[k] is not None for row in rows or [])
    return sorted((*key, *values) for key, values in report.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_declared_domains_match_python_reading(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    objects = [(r["path"], bytes(r["content"])) for r in
               tables.read_table(spark, d, "domain_files").select("path", "content").collect()]
    assert sorted(map(tuple, jobs.ingest_declared_domains(spark, d).collect())) == brute(objects)


SPEC = """
tables:
  itens:
    columns:
      id: {dtype: int_seq, primary_key: true, nullable: true}
      peso: {dtype: float, nullable: 0.1}
      ativo: {dtype: bool, nullable: 0}
      visto: {dtype: datetime, choices: [2025-02-30]}
      dia: {dtype: date, nullable: false}
      nota: {dtype: INT, nullable: true}
      'x.y': {}
  vazia: {columns: {a: {dtype: int, foreign_key: {table: itens}}}}
"""
GOOD = [('{"id": "7", "peso": 1.5, "ativo": true, "visto": "2025-01-02T03:04:05", "dia": "2025-02-30", "nota": 5, "x.y": "a"}\n'
         '{"id": 8.0, "visto": "?", "dia": "2025-01-02"}', 2), ("[]", 0), ('[{"nota": null}]', 1)]
BAD = ['{"id": "abc"}', '{"id": true}', '{"peso": "1.5"}', '{"peso": 1e999}', '{"ativo": "true"}', '{"ativo": 1}', '{"nota": {}}',
       '{"outro": 1}', '{"id": 1} {"id": 2}', '{"id": 1}\n{"id"', '["{}"]', "", "﻿[]", '{"id": 1.5}', "{'id': 1}"]


def test_types_tables_and_broken_specs(spark, workdir):
    cases = {"specs/a.yaml": SPEC, "specs/cut.yaml": 'tables: {t: {columns: {id: {dtype: "int', "specs/list.yaml": "- 1",
             "specs/sub/b.yaml": SPEC, "raw/cut/t/x.json": '{"id": 1}', "raw/a/outra/x.json": '{"id": 1}',
             "raw/a/itens/x.csv": "id\n1", "raw/a/itens/dir/": ""}
    cases |= {f"raw/a/itens/good{k}.json": text for k, (text, _) in enumerate(GOOD)}
    cases |= {f"raw/a/itens/2025/bad{k}.ndjson": text for k, text in enumerate(BAD)}
    rows = [(p, len(c.encode()), RUN, bytearray(c.encode())) for p, c in cases.items()]
    wh = Warehouse(spark, workdir)
    got = ingest_declared_domains(spark.createDataFrame(rows, schemas.LANDING_OBJECTS), wh, RUN, "store://").collect()
    itens = sorted((r for r in got if r["table_name"] == "itens"), key=lambda r: r["position"])
    assert len(got) == 8 and [(r["type"], r["required"], r["values_loaded"]) for r in itens] == [
        ("bigint", True, 2), ("double", False, 1), ("boolean", True, 1), ("timestamp_ntz", True, 1), ("date", True, 1),
        ("string", False, 1), ("string", True, 1)]
    assert {(r["files_failed"], r["rows_loaded"]) for r in itens} == {(len(BAD) + 1, 3)}
    staged = wh.read("staging_a", "itens")
    assert [f.dataType.simpleString() for f in staged.schema] == ["bigint", "double", "boolean", "timestamp_ntz", "date", "string", "string"]
    assert (7, 1.5, True, dt.datetime(2025, 1, 2, 3, 4, 5), None, "5", "a") in [tuple(r) for r in staged.collect()]
    assert wh.read("staging_a", "vazia").schema.simpleString() == "struct<a:bigint>"
    log = wh.read("audit", "ingestion_logs", schemas.INGESTION_LOGS).collect()
    assert len(log) == len(GOOD) + len(BAD) + 1 and {(r["domain"], r["table_name"]) for r in log} == {("a", "itens")}
    assert all((r["error_message"] is None) == (r["status"] == "SUCCESS") for r in log)


def test_any_number_of_tables_is_written_at_once(spark, workdir):
    spec = "tables:\n" + "".join(f"  t{k}: {{columns: {{a{k}: {{dtype: int}}, b: {{dtype: {'date' if k % 2 else 'str'}}}}}}}\n" for k in range(40))
    cases = {"specs/a.yaml": spec} | {f"raw/a/t{k}/x.json": f'{{"a{k}": {k}, "b": "2025-01-02"}}' for k in range(30)}
    rows = [(p, len(c), RUN, bytearray(c.encode())) for p, c in cases.items()]
    wh = Warehouse(spark, workdir)
    got = ingest_declared_domains(spark.createDataFrame(rows, schemas.LANDING_OBJECTS), wh, RUN).collect()
    assert len(got) == 80 and sum(r["values_loaded"] for r in got) == 60
    assert len(wh.publications()) == 3
    assert wh.read("staging_a", "t7").collect() == [(7, dt.date(2025, 1, 2))]
    assert wh.read("staging_a", "t8").collect() == [(8, "2025-01-02")]
    assert wh.read("staging_a", "t35").dtypes == [("a35", "bigint"), ("b", "date")] and wh.read("staging_a", "t35").count() == 0
