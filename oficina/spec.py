"""Declared schemas from a data-generator spec.

A spec describes each table as a list of columns with a ``dtype`` and optional ``nullable``,
``primary_key`` and ``foreign_key`` entries, for example (as parsed from YAML)::

    {"tables": {"tecnicos": {"columns": [
        {"name": "id", "dtype": "int_seq", "primary_key": True},
        {"name": "telefone", "dtype": "phone"}]}}}

``columns`` may also be a mapping from each column's name to its definition. Generator types map onto Spark types; anything unknown is text. A column is nullable when its
``nullable`` entry is truthy (it may hold a probability such as 0.05), unless it is a key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import types as T

# Generator data types and the Spark type each maps to; all others are text.
DTYPES: dict[str, T.DataType] = {
    "int_seq": T.LongType(),
    "int": T.LongType(),
    "float": T.DoubleType(),
    "date": T.DateType(),
    "datetime": T.TimestampNTZType(),
    "bool": T.BooleanType(),
}


def spark_type(dtype: object) -> T.DataType:
    return DTYPES.get(dtype, T.StringType()) if isinstance(dtype, str) else T.StringType()


def table_schema(columns: Mapping[str, Mapping] | list[Mapping]) -> T.StructType:
    if isinstance(columns, Mapping):
        columns = [{**(body if isinstance(body, Mapping) else {}), "name": name}
                   for name, body in columns.items()]
    fields = []
    for col in columns:
        is_key = bool(col.get("primary_key")) or bool(col.get("foreign_key"))
        nullable = bool(col.get("nullable")) and not is_key
        fields.append(T.StructField(str(col["name"]), spark_type(col.get("dtype")), nullable))
    return T.StructType(fields)


def schemas_from_spec(spec: Mapping) -> dict[str, T.StructType]:
    """One StructType per table of a parsed spec (``{"tables": {name: {"columns": [...]}}}``)."""
    tables = spec.get("tables", spec)
    return {name: table_schema(body.get("columns", [])) for name, body in tables.items()}


def parse_spec(content: str | bytes) -> dict[str, T.StructType]:
    """The tables of a spec given as YAML text, which needs PyYAML; text that isn't YAML has none."""
    try:
        import yaml
    except ImportError as exc:
        raise RuntimeError("reading a YAML spec needs the PyYAML package") from exc

    class Loader(yaml.SafeLoader):
        """Dates stay text, so an impossible one among the listed choices does no harm."""

    Loader.add_constructor("tag:yaml.org,2002:timestamp", yaml.SafeLoader.construct_yaml_str)
    try:
        spec = yaml.load(content, Loader)
    except (yaml.YAMLError, ValueError):
        return {}
    tables = spec.get("tables") if isinstance(spec, Mapping) else None
    if not isinstance(tables, Mapping):
        return {}
    return {str(name): table_schema(body.get("columns") or {}) for name, body in tables.items()
            if isinstance(body, Mapping)}


def load_spec(path: str) -> dict[str, T.StructType]:
    """Read a YAML spec file; needs PyYAML."""
    with open(path, encoding="utf-8") as handle:
        return parse_spec(handle.read())
