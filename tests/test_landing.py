"""Landing-file admission, parsing and loading.

The file contents below are made up for the tests, including the deliberately broken ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oficina import schemas
from oficina.plans import ingest
from oficina.sources import landing
from oficina.sources.landing import manifest_report
from oficina.warehouse import Warehouse

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)
RUN = dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)

OS = "raw/manutencao/ordens_servico/"
TC = "raw/manutencao/tecnicos/"

ORDER = ('{"id": %d, "equipamento_id": 1, "tecnico_id": 2, "tipo_manutencao": "Corretiva", '
         '"prioridade": "Alta", "data_abertura": "2025-01-05", "data_conclusao": %s, '
         '"horas_parada": 1.5, "custo_pecas": 10, "custo_mao_obra": 20.25, '
         '"descricao_servico": null, "status": "Finalizada"}')


def order(i, close='"2025-01-07"'):
    return ORDER % (i, close)


CASES = {
    OS + "a.json": ("\n".join([order(1), order(2)]), "SUCCESS", 2),
    OS + "b.ndjson": (order(3) + "\r\n" + order(4) + "\r\n", "SUCCESS", 2),
    OS + "c.JSON": ("\n\n" + order(5) + "\n", "SUCCESS", 1),
    OS + "d.json": ("[" + order(6) + ",\n" + order(7) + "]", "SUCCESS", 2),
    OS + "sub/e.ndjson": ("[\n" + order(8) + "\n]\n", "SUCCESS", 1),
    OS + "f.csv": ("id,equipamento_id\n1,2\n", "ERROR", None),
    OS + "g.json": ("", "ERROR", None),
    OS + "h.json": ("  \n\t\n", "ERROR", None),
    OS + "i.json": (order(9) + "\n{\"id\": 10, \"equipamento_id\"\n", "ERROR", None),
    OS + "j.json": ('{\n  "id": 11\n}\n{\n  "id": 12\n}\n', "ERROR", None),
    OS + "k.json": (order(13, '"2025-02-30"') + "\n" + order(14, '"junk"'), "SUCCESS", 2),
    OS + "l.json": ('{"id": 15, "status": "Finalizada"}', "SUCCESS", 1),
    OS + "m.json": ('{"id": 16, "observacao": "x"}', "ERROR", None),
    OS + "n.json": ('{"id": "abc"}', "ERROR", None),
    OS + "o.json": ('{"id": 7.0, "equipamento_id": 3}', "SUCCESS", 1),
    OS + "p.json": ("[]", "SUCCESS", 0),
    OS + "q.json": ("﻿" + order(17), "ERROR", None),
    OS + "r.json": (order(18) + " " + order(19), "ERROR", None),
    OS + "s.json": ("{'id': 20}", "ERROR", None),
    OS + "t.json": ('{"id": 21, "data_abertura": "2025-01-05T10:30:00Z"}', "SUCCESS", 1),
    OS + "u.json": ('{"id": 7.5}', "ERROR", None),
    OS + "array-of-text.json": ('["{\\"id\\": 1}"]', "ERROR", None),
    OS + "separators.json": ('{"id": "1,234"}', "ERROR", None),
    OS + "nested.json": ('{"id": 1, "status": {"a": 1}}', "ERROR", None),
    OS + "nested-array.json": ('{"id": 1, "status": ["a"]}', "ERROR", None),
    OS + "infinite.json": ('{"id": 1, "custo_pecas": 1e400}', "ERROR", None),
    TC + "v.json": ('{"id": 1, "telefone": "0012345", "nome_completo": " Ana "}', "SUCCESS", 1),
    "raw/manutencao/equipamentos/": ("", None, None),
    "raw/outro/ordens_servico/w.json": (order(22), None, None),
    "processed/manutencao/ordens_servico/x.json": (order(23), None, None),
}


def objects(spark, cases=CASES, invalid_utf8=True):
    rows = [(p, len(c.encode()), T0, bytearray(c.encode())) for p, (c, _, _) in cases.items()]
    if invalid_utf8:
        rows.append((OS + "y.json", 3, T0, bytearray(b'{"\xc3(')))
    return spark.createDataFrame(rows, schemas.LANDING_OBJECTS)


def test_file_verdicts(spark):
    status, _ = ingest.validated_files(objects(spark))
    got = {r["path"]: (r["status"], r["rows_ingested"]) for r in status.collect()}
    want = {p: (s, n) for p, (_, s, n) in CASES.items() if s is not None}
    want[OS + "y.json"] = ("ERROR", None)
    assert got == want
    errors = [r for r in status.collect() if r["status"] == "ERROR"]
    assert all(r["error_message"] for r in errors)


def test_manifest_layouts(spark):
    m = {r["path"]: r for r in manifest_report(objects(spark)).collect()}
    assert m[OS + "d.json"]["layout"] == "document"
    assert m[OS + "a.json"]["layout"] == "ndjson"
    assert m[OS + "q.json"]["layout"] == "document"
    assert m[OS + "f.csv"]["extension_ok"] is False and m[OS + "f.csv"]["layout"] is None
    assert m[OS + "h.json"]["admitted"] is False
    assert m[OS + "y.json"]["admitted"] is False
    assert "raw/manutencao/equipamentos/" not in m
    assert "raw/outro/ordens_servico/w.json" not in m


def test_typed_rows_keep_text_and_null_bad_dates(spark):
    rows = ingest.staged_rows(objects(spark), "ordens_servico").collect()
    by_id = {r["id"]: r for r in rows}
    assert by_id[13]["data_conclusao"] is None and by_id[14]["data_conclusao"] is None
    assert by_id[21]["data_abertura"] == dt.date(2025, 1, 5)
    assert by_id[7]["equipamento_id"] == 3
    assert by_id[1]["custo_pecas"] == 10.0 and by_id[1]["custo_mao_obra"] == 20.25
    assert by_id[15]["equipamento_id"] is None and by_id[15]["status"] == "Finalizada"
    assert all(r["source_file"].startswith(OS) for r in rows)
    tec = ingest.staged_rows(objects(spark), "tecnicos").collect()
    assert (tec[0]["telefone"], tec[0]["nome_completo"]) == ("0012345", " Ana ")


def test_archive_destination_keeps_folders_and_extension_case(spark):
    cases = {TC + "x/a.b.json": ('{"id": 1}', "SUCCESS", 1),
             OS + "Z.JSON": ('{"id": 2}', "SUCCESS", 1)}
    status, _ = ingest.validated_files(objects(spark, cases, invalid_utf8=False))
    out = {r["path"]: r["destination"] for r in ingest.archive_rows(status, RUN).collect()}
    assert out == {
        TC + "x/a.b.json": "processed/manutencao/tecnicos/x/a.b_20250304T050607.json",
        OS + "Z.JSON": "processed/manutencao/ordens_servico/Z_20250304T050607.JSON",
    }


def test_load_appends_good_files_audits_all_and_skips_archived_files(spark, workdir):
    wh = Warehouse(spark, workdir)
    objs = objects(spark)
    first = ingest.ingest_landing_files(objs, wh, RUN)
    audit = first.audit.collect()
    assert len(audit) == len([c for c in CASES.values() if c[1] is not None]) + 1
    assert first.files_failed == sum(1 for c in CASES.values() if c[1] == "ERROR") + 1
    staged = wh.staging("ordens_servico").count()
    assert staged == sum(n for p, (_, s, n) in CASES.items() if s == "SUCCESS" and p.startswith(OS))
    # A second run attempts only the files that failed; nothing is appended twice.
    second = ingest.ingest_landing_files(objs, wh, RUN + dt.timedelta(hours=1))
    assert {r["status"] for r in second.audit.collect()} == {"ERROR"}
    assert wh.staging("ordens_servico").count() == staged
    ledger = wh.read("audit", "archive_ledger")
    assert ledger.filter(F.col("destination").startswith("processed/")).count() == sum(
        1 for c in CASES.values() if c[1] == "SUCCESS")


def test_strict_mode_rejects_null_required_columns(spark):
    cases = {OS + "ok.json": (order(30), "SUCCESS", 1),
             OS + "nulls.json": ('{"id": 31, "status": "Finalizada"}', "ERROR", None)}
    status, _ = ingest.validated_files(objects(spark, cases, invalid_utf8=False), relax=False)
    got = {r["path"]: r["status"] for r in status.collect()}
    assert got == {OS + "ok.json": "SUCCESS", OS + "nulls.json": "ERROR"}


def test_schemas_from_a_generator_spec():
    from pyspark.sql import types as T

    from oficina.spec import schemas_from_spec
    spec = {"tables": {"tecnicos": {"columns": [
        {"name": "id", "dtype": "int_seq", "primary_key": True, "nullable": 0.1},
        {"name": "telefone", "dtype": "phone", "nullable": 0.05},
        {"name": "desde", "dtype": "date"},
        {"name": "nota", "dtype": "float"},
        {"name": "extra", "dtype": "something_new"}]}}}
    schema = schemas_from_spec(spec)["tecnicos"]
    assert [(f.name, f.dataType, f.nullable) for f in schema.fields] == [
        ("id", T.LongType(), False), ("telefone", T.StringType(), True),
        ("desde", T.DateType(), False), ("nota", T.DoubleType(), False),
        ("extra", T.StringType(), False)]


def test_spec_columns_as_a_mapping():
    from pyspark.sql import types as T

    from oficina.spec import schemas_from_spec

    spec = {"tables": {"tecnicos": {"columns": {"id": {"dtype": "int_seq", "primary_key": True},
                                                "telefone": {"dtype": "phone", "nullable": True}}}}}
    assert [(f.name, f.dataType, f.nullable) for f in schemas_from_spec(spec)["tecnicos"]] == [
        ("id", T.LongType(), False), ("telefone", T.StringType(), True)]


def test_landing_folder_keeps_zero_byte_files(spark, workdir):
    import os

    from oficina.sources.landing import read_landing_folder
    base = os.path.join(workdir, "landing", "raw", "manutencao", "tecnicos")
    os.makedirs(os.path.join(base, "sub"))
    with open(os.path.join(base, "a.json"), "w") as f:
        f.write('{"id": 1}')
    with open(os.path.join(base, "sub", "b.ndjson"), "w") as f:
        f.write('{"id": 2}\n{"id": 3}\n')
    open(os.path.join(base, "empty.json"), "w").close()
    objs = read_landing_folder(spark, os.path.join(workdir, "landing"), "raw/manutencao/")
    status, _ = ingest.validated_files(objs)
    got = {r["path"]: (r["status"], r["rows_ingested"]) for r in status.collect()}
    assert got == {TC + "a.json": ("SUCCESS", 1), TC + "sub/b.ndjson": ("SUCCESS", 2),
                   TC + "empty.json": ("ERROR", None)}


def test_load_without_files_creates_tables_and_succeeds(spark, workdir):
    wh = Warehouse(spark, workdir)
    empty = spark.createDataFrame([], schemas.LANDING_OBJECTS)
    result = ingest.ingest_landing_files(empty, wh, RUN)
    assert result.ok and result.audit.count() == 0
    for table in schemas.STAGING:
        assert wh.staging(table).count() == 0
    assert wh.read("audit", "ingestion_logs", schemas.INGESTION_LOGS).count() == 0


def test_reupload_under_an_archived_name_loads_again(spark, workdir):
    wh = Warehouse(spark, workdir)
    first = {OS + "same.json": (order(40), "SUCCESS", 1)}
    ingest.ingest_landing_files(objects(spark, first, invalid_utf8=False), wh, RUN)
    again = spark.createDataFrame(
        [(OS + "same.json", len(order(41)), T0 + dt.timedelta(days=1),
          bytearray(order(41).encode()))], schemas.LANDING_OBJECTS)
    both = objects(spark, first, invalid_utf8=False).unionByName(again)
    second = ingest.ingest_landing_files(both, wh, RUN + dt.timedelta(days=2))
    assert [(r["source_file"], r["status"]) for r in second.audit.collect()] == [
        (OS + "same.json", "SUCCESS")]
    assert sorted(r["id"] for r in wh.staging("ordens_servico").collect()) == [40, 41]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("written", [0, 1, 2, 3])
def test_a_load_stopped_at_any_write_leaves_every_record_once(spark, workdir, monkeypatch, written):
    wh, objs = Warehouse(spark, workdir), objects(spark)
    wh.seed_staging({t: spark.createDataFrame([], s) for t, s in schemas.STAGING.items()}
                    | {"ordens_servico": spark.createDataFrame([(1,), (1,), (None,)], "id long")})
    publish = Warehouse.publish

    def stopping(self, appends=None, replaces=None):
        with monkeypatch.context() as m:
            m.setattr(Warehouse, "_show", lambda *_: (_ for _ in ()).throw(Stopped))
            publish(self, dict(list(appends.items())[:written]), replaces)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "publish", stopping)
        with pytest.raises(Stopped):
            ingest.ingest_landing_files(objs, wh, RUN)
    assert wh.loaded("ordens_servico").count() == 0
    for _ in range(2):
        ingest.ingest_landing_files(objs, wh, RUN)
    got = {r["chave"]: (r["linhas_antes"], r["linhas_carregadas"]) for r in ingest.rows_by_key(wh)
           .where("table_name = 'ordens_servico'").collect()}
    loaded = [1, 2, 3, 4, 5, 6, 7, 8, 13, 14, 15, 7, 21]
    assert got == {str(i): (2 * (i == 1), loaded.count(i)) for i in loaded} | {None: (1, 0)}
    logs = wh.read("audit", "ingestion_logs", schemas.INGESTION_LOGS).where("status = 'SUCCESS'")
    assert logs.count() == logs.select("source_file").distinct().count()


def test_records_are_parsed_once_to_be_judged(spark):
    objects = spark.createDataFrame([], schemas.LANDING_OBJECTS)
    items = landing.split_records(landing.landing_manifest(objects, keep_content=True))
    plan = landing.check_records(items)._jdf.queryExecution().analyzed().toString()
    before = items._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json(") - before.count("parse_json(") == 1
