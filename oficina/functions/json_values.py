"""Strict typing of JSON record fields.

A landing record is checked in two ways, both JVM-side:

- ``try_parse_json`` gives a VARIANT only for standard JSON (no single quotes, no duplicate
  keys); it decides whether the record is well formed and which keys hold a non-null value;
- one ``from_json`` pass with the declared types (strict options) gives the typed values.

A present, non-null value whose typed value is NULL does not fit its column. Integers are read
as decimals first, so ``7`` and ``7.0`` fit BIGINT while ``7.5``, ``"abc"`` and values beyond the
BIGINT range do not. Dates are read as text and parsed leniently: an unreadable date is NULL,
never an error. JSON ``null`` and absent keys give NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina.functions.dates import parse_date

INTEGER_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
WIDE_DECIMAL = T.DecimalType(38, 18)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                       "mode": "PERMISSIVE"}


def _read_type(data_type: T.DataType) -> T.DataType:
    if isinstance(data_type, INTEGER_TYPES):
        return WIDE_DECIMAL
    if isinstance(data_type, (T.DateType, T.TimestampType)):
        return T.StringType()
    return data_type


def read_schema(table_schemas: Mapping[str, T.StructType]) -> T.StructType:
    """One schema covering every declared column of every table, in the types read from JSON."""
    fields: dict[str, T.DataType] = {}
    for schema in table_schemas.values():
        for f in schema.fields:
            t = _read_type(f.dataType)
            if fields.setdefault(f.name, t) != t:
                raise ValueError(f"column {f.name} is declared with two types")
    return T.StructType([T.StructField(n, t) for n, t in fields.items()])


def parse_typed(item: Column, table_schemas: Mapping[str, T.StructType]) -> Column:
    return F.from_json(item, read_schema(table_schemas), STRICT_JSON_OPTIONS)


def present(variant: Column, key: str) -> Column:
    """True when ``key`` holds a non-null value in the record."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    value = F.variant_get(variant, f"$['{escaped}']", "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def misfit(variant: Column, key: str, data_type: T.DataType, raw: Column) -> Column:
    """True when the JSON value of ``key`` has a shape that ``from_json`` reads too kindly (as ``raw``):
    an object or array as text, or text with thousands separators as a whole number."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    path = f"$['{escaped}']"
    if isinstance(data_type, T.StringType):
        nested = raw.startswith("{") | raw.startswith("[")
        return nested & F.schema_of_variant(F.variant_get(variant, path, "variant")).rlike("^(OBJECT|ARRAY)")
    if isinstance(data_type, INTEGER_TYPES):
        return raw.isNotNull() & F.contains(F.try_variant_get(variant, path, "string"), F.lit(","))
    return F.lit(False)


def typed_value(raw: Column, data_type: T.DataType,
                date_patterns: Sequence[str] = ()) -> tuple[Column, Column]:
    """(typed value, parsed) from the ``from_json`` field ``raw``; ``parsed`` is false when the
    JSON value could not be read as the declared type."""
    if isinstance(data_type, INTEGER_TYPES):
        whole = raw.isNotNull() & (raw == F.floor(raw))
        value = F.when(whole, raw.try_cast(data_type))
        return value, value.isNotNull()
    if isinstance(data_type, T.DateType):
        return parse_date(raw, date_patterns), F.lit(True)
    if isinstance(data_type, T.TimestampType):
        return F.try_to_timestamp(raw), F.lit(True)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return raw, raw.isNotNull() & (F.abs(raw) < F.lit(float("inf")))
    return raw, raw.isNotNull()
