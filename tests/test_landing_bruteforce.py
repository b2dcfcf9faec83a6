"""The Spark load against a plain-Python reading of the same landing files.

The Python side applies the admission and parsing rules file by file with the standard ``json``
module (strict: no NaN, no duplicate keys, nothing after the value), on the small landing
tables of the test data.
"""

import datetime as dt
import decimal
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from oficina import schemas
from oficina.functions.dates import ISO_DATE_WITH_OPTIONAL_TIME
from oficina.plans import ingest
from oficina.sources import tables

WS = " \t\n\x0b\x0c\r"
TABLES = tuple(schemas.STAGING)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


class Bad(Exception):
    pass


def _no_constants(name):
    raise Bad(f"non-numeric constant {name}")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def _loads(text):
    try:
        return json.loads(text, parse_constant=_no_constants, object_pairs_hook=_no_duplicates,
                          parse_float=decimal.Decimal)
    except (ValueError, Bad) as exc:
        raise Bad(str(exc)) from exc


def _typed(value, data_type):
    """(value, fits) under the loader's typing rules."""
    if value is None:
        return None, True
    type_name = data_type.typeName()
    if type_name == "long":
        if isinstance(value, bool) or isinstance(value, (dict, list)):
            return None, False
        try:
            number = decimal.Decimal(value) if isinstance(value, str) else decimal.Decimal(value)
        except decimal.InvalidOperation:
            return None, False
        if not number.is_finite() or number != number.to_integral_value():
            return None, False
        if not INT64[0] <= int(number) <= INT64[1]:
            return None, False
        return int(number), True
    if type_name == "double":
        if isinstance(value, bool) or not isinstance(value, (int, decimal.Decimal)):
            return None, False
        return float(value), True
    if type_name == "boolean":
        return value, isinstance(value, bool)
    if type_name == "timestamp_ntz":
        try:
            return dt.datetime.fromisoformat(value), True
        except (TypeError, ValueError):
            return None, True
    if type_name == "date":
        if isinstance(value, str):
            text = value.strip(" ")
            m = re.match(ISO_DATE_WITH_OPTIONAL_TIME, text)
            if m:
                try:
                    return dt.date.fromisoformat(m.group(1)), True
                except ValueError:
                    return None, True
        return None, True
    if isinstance(value, str):
        return value, True
    return json.dumps(value, separators=(",", ":")) if isinstance(value, (dict, list)) else (
        str(value).lower() if isinstance(value, bool) else str(value)), True


def python_load(path, content):
    """(status, records) of one attempted landing object, or None when it is not attempted."""
    m = re.match(r"^raw/manutencao/(" + "|".join(TABLES) + r")/", path)
    if not m or path.endswith("/"):
        return None
    return m.group(1), *read_file(path, content, schemas.STAGING[m.group(1)])


def read_file(path, content, schema):
    """(status, records) of a landing object of a table with this schema."""
    if not path.lower().endswith((".json", ".ndjson")):
        return "ERROR", None
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "ERROR", None
    stripped = text.lstrip(WS)
    if not stripped:
        return "ERROR", None
    try:
        if stripped[0] == "{":
            items = [_loads(line) for line in text.split("\n") if line.strip(WS)]
        else:
            doc = _loads(text)
            if not isinstance(doc, list):
                raise Bad("not an array")
            items = doc
        declared = set(schema.fieldNames())
        rows = []
        for item in items:
            if not isinstance(item, dict):
                raise Bad("not an object")
            if set(item) - declared:
                raise Bad("undeclared key")
            row = []
            for f in schema.fields:
                value, fits = _typed(item.get(f.name), f.dataType)
                if not fits:
                    raise Bad(f"{f.name} does not fit")
                row.append(value)
            rows.append(tuple(row))
    except Bad:
        return "ERROR", None
    return "SUCCESS", rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spark_load_matches_python_reading(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    objects = pq.read_table(os.path.join(d, "landing_files.parquet"),
                            columns=["path", "content"]).to_pylist()
    expected = {}
    expected_rows = {t: [] for t in TABLES}
    for obj in objects:
        got = python_load(obj["path"], obj["content"])
        if got is None:
            continue
        table, status, rows = got
        expected[obj["path"]] = (status, len(rows) if rows is not None else None)
        if status == "SUCCESS":
            expected_rows[table] += rows

    status, _ = ingest.validated_files(tables.read_landing_objects(spark, d))
    actual = {r["path"]: (r["status"], r["rows_ingested"]) for r in status.collect()}
    assert actual == expected

    for table in TABLES:
        spark_rows = [tuple(r)[:-1] for r in ingest.staged_rows(
            tables.read_landing_objects(spark, d), table).collect()]

        def key(row):
            return tuple((v is None, str(v)) for v in row)
        assert sorted(spark_rows, key=key) == sorted(expected_rows[table], key=key), table
