"""Loading domains whose tables are declared only in a spec file.

``specs/<domain>.yaml`` declares a domain's tables (:mod:`oficina.spec`); their files lie under
``raw/<domain>/<table>/``. The declarations are a table of columns like any other data, so one pass
types the records of all tables, however many there are: each record meets the columns of its table
and its values are judged by the types named there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oficina.functions.dates import parse_date
from oficina.functions.json_values import STRICT_JSON_OPTIONS, WIDE_DECIMAL
from oficina.functions.paths import utc
from oficina.session import materialize
from oficina.sources.landing import FILE_FLAGS, admission, file_status, is_one_object, split_records
from oficina.spec import parse_spec
from oficina.warehouse import DECLARATIONS, DECLARED, TYPES, Warehouse

SPEC_PATH = r"^specs/([^/]+)\.yaml$"
FILE_PATH = r"^raw/([^/]+)/([^/]+)/.*[^/]$"
COLUMNS = "domain string, table_name string, column_name string, position long, type string, required boolean"


def declared_columns(objects: DataFrame) -> DataFrame:
    """One row per column that a spec declares; a spec that can't be read declares nothing."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(domain, table, f.name, k, f.dataType.simpleString(), not f.nullable)
                    for domain, content in zip(batch["domain"], batch["content"])
                    for table, schema in parse_spec(content).items()
                    for k, f in enumerate(schema.fields, 1)]
            yield pd.DataFrame(rows, columns=["domain", "table_name", "column_name", "position", "type", "required"])

    specs = objects.select(F.regexp_extract("path", SPEC_PATH, 1).alias("domain"), "content").where("domain <> ''")
    return materialize(specs.mapInPandas(read, COLUMNS), "declared-columns")


def typed_text(text: Column, type_name: str, date_patterns: Sequence[str] = ()) -> Column:
    """The value that a JSON value's text stands for in a column; NULL where it stands for none."""
    if type_name == "bigint":
        number = text.try_cast(WIDE_DECIMAL)
        return F.when((number == F.floor(number)) & ~text.rlike(r"[\s,]"), number.try_cast("bigint"))
    if type_name == "date":
        return parse_date(text, date_patterns)
    return text if type_name == "string" else text.try_cast(type_name)


def _judged(text: Column, kind: Column, type_name: Column, date_patterns: Sequence[str]) -> Column:
    """Whether a value has its column's type, and whether it is a value there. ``kind`` is its JSON type."""
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    fits = {"bigint": kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT|STRING)"),
            "double": number & (F.abs(text.try_cast("double")) < float("inf")),
            "boolean": kind == "BOOLEAN", "string": ~kind.rlike("^(OBJECT|ARRAY)")}
    has_value, right = F.lit(False), F.lit(True)
    for name in TYPES:
        value = typed_text(text, name, date_patterns).isNotNull()
        has_value = F.when(type_name == name, value).otherwise(has_value)
        if name in fits:  # an unreadable date is NULL, not an error
            right = F.when(type_name == name, fits[name] & value).otherwise(right)
    given = F.coalesce(kind != "VOID", F.lit(False))
    return F.struct((~given | F.coalesce(right, F.lit(False))).alias("fits"), (given & has_value).alias("loaded"))


def judge_records(records: DataFrame, columns: DataFrame, date_patterns: Sequence[str] = ()) -> DataFrame:
    """``records`` (``table_name``, ``item`` and flags) with ``texts`` by key, ``loaded`` and ``error``.

    ``columns`` has one row per ``table_name`` with the array ``columns`` of names and types; ``loaded``
    tells for each of them whether the record holds a value.
    """
    item = F.col("item")
    df = (records.join(columns, "table_name")
          .withColumn("one", F.col("doc_ok") | (F.col("layout") == "ndjson")).withColumn("one", F.col("one") & is_one_object(item))
          .withColumn("texts", F.when(F.col("one"), F.from_json(item, "map<string,string>", STRICT_JSON_OPTIONS)))
          .withColumn("values", F.when(F.col("one"), F.try_variant_get(F.try_parse_json(item), "$", "map<string,variant>")))
          .withColumn("judged", F.transform("columns", lambda c: _judged(
              F.try_element_at("texts", c["name"]), F.schema_of_variant(F.try_element_at("values", c["name"])),
              c["type"], date_patterns))))
    undeclared = F.array_except(F.map_keys("texts"), F.transform("columns", lambda c: c["name"]))
    wrong = F.get(F.filter(F.zip_with("columns", "judged", lambda c, j: F.when(~j["fits"], c["name"])), lambda x: x.isNotNull()), 0)
    error = (F.when(~F.col("is_record"), F.lit(None).cast("string"))
             .when(~F.coalesce("one", F.lit(False)), "not one JSON object in one array or on a line")
             .when(F.size(undeclared) > 0, F.concat(F.lit("undeclared column(s): "), F.array_join(undeclared, ", ")))
             .when(wrong.isNotNull(), F.concat(F.lit("value does not fit its type: "), wrong)))
    return df.withColumn("loaded", F.transform("judged", lambda j: j["loaded"])).withColumn("error", error)


def typed_values(texts: Column, columns: Column, type_name: str, date_patterns: Sequence[str] = ()) -> Column:
    """A map of a record's values by column, for those of ``columns`` that have the type."""
    return F.map_from_entries(F.transform(F.filter(columns, lambda c: c["type"] == type_name), lambda c: F.struct(
        c["name"], typed_text(F.try_element_at(texts, c["name"]), type_name, date_patterns))))


def ingest_declared_domains(objects: DataFrame, warehouse: Warehouse, run_ts: dt.datetime,
                            source_prefix: str = "", date_patterns: Sequence[str] = ()) -> DataFrame:
    """Load the files of all declared tables and report what each declared column got.

    Every table gets a staging table of its own (layer ``staging_<domain>``), with the declared types,
    also without files; they and the audit rows are published together. Files follow the rules of :mod:`oficina.sources.landing`.
    The report has ``files_failed`` and ``rows_loaded`` of the table and ``values_loaded`` per column.
    """
    columns = declared_columns(objects)
    # a table goes by <domain>/<table> among the records of all domains
    key = F.concat_ws("/", "domain", "table_name")
    by_table = columns.groupBy(key.alias("table_name")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("position", F.col("column_name").alias("name"), "type"))),
        lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"))).alias("columns"))
    files = (objects.withColumn("table_name", F.concat_ws("/", F.regexp_extract("path", FILE_PATH, 1),
                                                          F.regexp_extract("path", FILE_PATH, 2)))
             .join(by_table.select("table_name"), "table_name", "left_semi"))
    records = split_records(admission(files)).repartition("path", "pos")
    records = materialize(judge_records(records, by_table, date_patterns).select(
        "path", "table_name", "pos", "error", "texts", "loaded", *FILE_FLAGS), "declared-records")
    status = materialize(file_status(records), "file-status")
    good = records.where("is_record").join(status.where("status = 'SUCCESS'").select("path"), "path", "left_semi")

    appends = {("audit", "ingestion_logs"): status.select(
        F.lit(utc(run_ts)).cast("timestamp").alias("run_ts"), F.substring_index("table_name", "/", 1).alias("domain"),
        F.substring_index("table_name", "/", -1).alias("table_name"),
        F.concat(F.lit(source_prefix), "path").alias("source_file"), "rows_ingested", "status", "error_message")}
    layer = F.concat(F.lit("staging_"), F.substring_index("table_name", "/", 1)).alias("layer")
    name = F.substring_index("table_name", "/", -1).alias("name")
    # side by side, so that a reader of one table skips the others
    appends[DECLARED] = (good.join(by_table, "table_name").repartitionByRange("table_name", "path", "pos")
                         .sortWithinPartitions("table_name").select(layer, name, *[
                             typed_values(F.col("texts"), F.col("columns"), t, date_patterns).alias(t) for t in TYPES]))
    appends[DECLARATIONS] = columns.select(
        F.concat(F.lit("staging_"), "domain").alias("layer"), F.col("table_name").alias("name"),
        F.lit(utc(run_ts)).cast("timestamp").alias("declared_at"), "position", "column_name", "type")
    warehouse.publish(appends=appends)

    per_table = status.groupBy(F.col("table_name").alias("key")).agg(
        F.count_if(F.col("status") == "ERROR").alias("files_failed"), F.sum("rows_ingested").alias("rows_loaded"))
    values = (good.select(F.col("table_name").alias("key"), F.posexplode("loaded").alias("k", "loaded"))
              .groupBy("key", (F.col("k") + 1).cast("long").alias("position")).agg(F.count_if("loaded").alias("values_loaded")))
    none = F.lit(0).cast("long")
    return (columns.withColumn("key", key).join(per_table, "key", "left").join(values, ["key", "position"], "left")
            .select("domain", "table_name", "column_name", "position", "type", "required",
                    *[F.coalesce(c, none).alias(c) for c in ("files_failed", "rows_loaded", "values_loaded")]))
