import datetime as dt
import io
import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oficina.plans import folder_load
from oficina.sources import folder
from oficina.warehouse import Warehouse
from tests.test_landing import CASES, OS, TC, order

RUN = dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
HIDDEN = {OS + ".hidden.json": (order(90), "SUCCESS", 1), OS + "_SUCCESS": ("", "ERROR", None),
          OS + "_deep/.er/x.ndjson": (order(91) + "\n\n" + order(92), "SUCCESS", 2),
          OS + "after.json": ("[" + order(93) + "] 1", "ERROR", None), OS + "cut.json": ("[" + order(94), "ERROR", None)}


def fill(root, cases):
    for path, (text, *_) in cases.items():
        if not path.endswith("/"):
            os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
            with open(f"{root}/{path}", "wb") as f:
                f.write(text.encode() if isinstance(text, str) else text)


def content(root):
    return {os.path.relpath(f"{d}/{n}", root): open(f"{d}/{n}", "rb").read() for d, _, names in os.walk(root) for n in names}


@settings(max_examples=300, deadline=None)
@given(st.text("ab\n", max_size=60), st.lists(st.integers(0, 60), max_size=4), st.integers(1, 9))
def test_ranges_share_no_line_and_miss_none(text, cuts, chunk):
    data, folder_chunk = text.encode(), folder.CHUNK
    folder.CHUNK = chunk
    try:
        cuts = sorted({0, len(data), *(c for c in cuts if c < len(data))})
        got = [x for a, b in zip(cuts, cuts[1:]) for x in folder.lines_from(io.BytesIO(data), a, b)]
    finally:
        folder.CHUNK = folder_chunk
    lines, place = [], 0
    for line in data.split(b"\n"):
        lines.append((place, line))
        place += len(line) + 1
    assert got == [x for x in lines if x[0] < len(data)]


VALUES = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=30),
                      lambda x: st.lists(x, max_size=3) | st.dictionaries(st.text(max_size=4), x, max_size=3), max_leaves=6)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.dictionaries(st.text(max_size=4), VALUES, max_size=3), max_size=5), st.integers(1, 40), st.booleans(),
       st.integers(0, 200), st.sampled_from(["", "x", "]", ",", "[]", "'"]))
def test_array_elements(values, chunk, ascii_only, at, extra):
    text = json.dumps(values, ensure_ascii=ascii_only, indent=1 if chunk % 2 else None)
    text = text[:at] + extra + text[at:]
    text = text.encode("utf-8", "surrogatepass")
    try:
        want = json.loads(text)
        ok = isinstance(want, list)
    except ValueError:
        ok = False
    folder_chunk, folder.CHUNK = folder.CHUNK, chunk
    try:
        if ok:
            assert [json.loads(e) for _, e in folder.elements_of(io.BytesIO(text))] == want
        else:
            with pytest.raises(ValueError):
                list(folder.elements_of(io.BytesIO(text)))
    finally:
        folder.CHUNK = folder_chunk


def test_folder_load_judges_moves_and_loads_only_what_is_new(spark, workdir, monkeypatch):
    monkeypatch.setattr(folder, "RANGE", 300)  # several tasks for one file
    root, wh, cases = f"{workdir}/objects", Warehouse(spark, f"{workdir}/wh"), CASES | HIDDEN
    fill(root, cases | {OS + "y.json": (b'{"id": 1}\n{"\xc3(', "ERROR", None)})
    stored, before = content(root), folder.list_files(spark, root)
    before = spark.createDataFrame(before.collect(), before.schema)
    result = folder_load.load_folder(wh, root, RUN, source_prefix="store://b/")
    got = {r["path"]: r for r in folder_load.places_after_load(
        before, folder.list_files(spark, root), wh, RUN, "store://b/").collect()}
    want = {p: (s, n) for p, (_, s, n) in cases.items() if not p.endswith("/")} | {OS + "y.json": ("ERROR", None)}
    assert {p: (r["status"], r["rows_ingested"]) for p, r in got.items()} == want
    assert all(r["source_file"].startswith("store://b/raw/") for r in result.audit.collect())
    assert got[TC + "v.json"]["path_after"] == "processed/manutencao/tecnicos/v_20250304T050607.json"
    assert content(root) == {r["path_after"]: stored[p] for p, r in got.items()}
    assert wh.staging("ordens_servico").count() == sum(n or 0 for p, (_, n) in want.items() if p.startswith(OS))

    fill(root, {OS + "a.json": (order(200), None, None)})
    second = folder_load.load_folder(wh, root, RUN + dt.timedelta(hours=1))
    assert {r["source_file"] for r in second.audit.collect()} == {p for p, (s, _) in want.items() if s == "ERROR"} | {OS + "a.json"}
    assert wh.staging("ordens_servico").where("id = 200").count() == 1


class Stopped(Exception):
    pass


def test_a_stopped_load_neither_loses_nor_doubles_a_file(spark, workdir, monkeypatch):
    root, wh = f"{workdir}/objects", Warehouse(spark, f"{workdir}/wh")
    cases = {OS + "a.json": (order(1), "SUCCESS", 1), OS + "b.json": (order(2), "SUCCESS", 1), OS + "bad.json": ("{", "ERROR", None)}
    fill(root, cases)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as m:  # after all rows are written, before they are published
        m.setattr(Warehouse, "_show", stop)
        with pytest.raises(Stopped):
            folder_load.load_folder(wh, root, RUN)
    assert wh.staging("ordens_servico").count() == 0 and len(content(root)) == 3
    move = folder.move_files
    with monkeypatch.context() as m:  # published, and only one of two files moved
        m.setattr(folder_load, "move_files", lambda moves, r: (move(moves.where("path LIKE '%a.json'"), r), stop()))
        with pytest.raises(Stopped):
            folder_load.load_folder(wh, root, RUN)
    fill(root, {OS + "b.json": (order(3) + "\n", "SUCCESS", 1)})  # a new upload under the old name
    last = folder_load.load_folder(wh, root, RUN + dt.timedelta(days=1))
    assert sorted(r["source_file"] for r in last.audit.collect()) == [OS + "b.json", OS + "bad.json"]
    assert sorted(r["id"] for r in wh.staging("ordens_servico").collect()) == [1, 2, 3]
    assert sorted(p for p in content(root) if p.startswith("raw/")) == [OS + "bad.json"]


def test_missing_folder(spark, workdir):
    assert folder_load.load_folder(Warehouse(spark, f"{workdir}/wh"), f"{workdir}/none", RUN).ok
