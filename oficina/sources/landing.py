"""Landing objects: what a load would attempt, and their records.

The landing store is a DataFrame of objects ``(path, size, modified_at, content)``: a Parquet
table of objects, or a folder read with :func:`read_landing_folder` (Spark's ``binaryFile``
source). A file is the unit of success: it loads whole or not at all.

Admission and layout follow these rules:

- attempted: every path under ``raw/<domain>/<table>/`` for a known table, at any depth, except
  folder placeholders (paths ending in ``/``);
- admitted: the name ends in ``.json`` or ``.ndjson`` (any case), the content is valid UTF-8 and
  holds a character other than white space;
- layout: ``ndjson`` when the first non-white-space character is ``{`` (a byte-order mark is a
  character), else ``document``, which must be exactly one JSON array of objects.

Records are validated with Spark's strict JSON parser; see :mod:`oficina.functions.json_values`.
Everything is an expression over the object rows, so validation runs in parallel over files and
over the records of a file after ``posexplode``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina import schemas
from oficina.functions.json_values import misfit, parse_typed, present, typed_value
from oficina.functions.paths import has_loadable_extension, table_of_path

NON_BLANK = r"\S"
FILE_FLAGS = ["size", "modified_at", "extension_ok", "valid_utf8", "admitted", "is_record"]
FIRST_CHARACTER = r"^\s*(\S)"


def read_landing_folder(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Objects of a landing folder as ``(path, size, modified_at, content)``.

    Only objects under ``root/prefix`` are listed and read (pass ``raw/<domain>/`` to leave the
    archive alone); ``path`` is relative to ``root``. Spark's file listing skips names starting with ``_`` or
    ``.``, unlike a landing table, which lists every object. The ``binaryFile`` scan leaves out
    zero-byte files, so they are added back from the file listing Spark already holds for
    planning (with a NULL modification time), and a load reports them as empty.
    """
    base = root.rstrip("/") + "/"
    scan = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(base + prefix.lstrip("/")))
    pattern = r"^.*?" + re.escape(base.split("://")[-1])
    files = scan.select(F.regexp_replace(F.col("path"), pattern, "").alias("path"),
                        F.col("length").alias("size"),
                        F.col("modificationTime").alias("modified_at"), "content")
    listed = spark.createDataFrame([(p,) for p in scan.inputFiles()], "path string").select(
        F.regexp_replace(F.col("path"), pattern, "").alias("path"))
    empty = (listed.join(files.select("path"), "path", "left_anti")
             .select("path", F.lit(0).cast("long").alias("size"),
                     F.lit(None).cast("timestamp").alias("modified_at"),
                     F.lit(b"").cast("binary").alias("content")))
    return files.unionByName(empty)


def landing_manifest(objects: DataFrame, domain: str = schemas.DOMAIN,
                     tables: Sequence[str] = tuple(schemas.STAGING),
                     raw_prefix: str = "raw/", keep_content: bool = False) -> DataFrame:
    """Attempted objects with ``table_name``, ``extension_ok``, ``admitted`` and ``layout``."""
    table = table_of_path(F.col("path"), domain, tables, raw_prefix)
    # The plain prefix test reaches the Parquet scan (row groups outside the prefix are
    # skipped); the table test is the exact rule.
    df = admission(objects.filter(F.col("path").startswith(f"{raw_prefix}{domain}/"))
                   .withColumn("table_name", table)
                   .filter((F.col("table_name") != "") & ~F.col("path").endswith("/")))
    return df if keep_content else df.drop("text", "valid_utf8")


def admission(objects: DataFrame) -> DataFrame:
    """Objects with a ``table_name`` as a load sees them: their flags, layout and ``text``."""
    utf8 = F.is_valid_utf8(F.col("content"))
    text = F.when(utf8, F.col("content").cast("string"))
    df = objects.select("path", "table_name", "size", "modified_at",
                        has_loadable_extension(F.col("path")).alias("extension_ok"),
                        utf8.alias("valid_utf8"), text.alias("text"))
    non_blank = F.coalesce(F.col("text").rlike(NON_BLANK), F.lit(False))
    first = F.regexp_extract(F.col("text"), FIRST_CHARACTER, 1)
    return (df.withColumn("admitted", F.col("extension_ok") & F.col("valid_utf8") & non_blank)
            .withColumn("layout", F.when(F.col("admitted"), F.when(first == "{", F.lit("ndjson"))
                                         .otherwise(F.lit("document")))))


def manifest_report(objects: DataFrame, **kwargs) -> DataFrame:
    """The manifest in report form: one row per attempted object."""
    return landing_manifest(objects, **kwargs).select(
        "path", "table_name", "size", "modified_at", "extension_ok", "admitted", "layout")


def parse_records(manifest: DataFrame,
                  table_schemas: Mapping[str, T.StructType] = schemas.STAGING,
                  date_patterns: Sequence[str] = (), partitions: int | None = None,
                  required: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Records of admitted files: ``(path, table_name, pos, item, v, typed, error, ...)``.

    ``error`` is NULL for a good record. A document that is not exactly one JSON array yields a
    single row with an error; ``[]`` yields no row at all.

    Records are spread over tasks (``partitions``, or as many as their size asks for) by a hash
    of (path, position) before they are validated, so the records of one large file are checked
    by many tasks; only the record text moves.

    ``required`` maps a table to columns that must hold a value: a record where one is absent or
    NULL fails its file. By default NULLs load and are left to the data-quality checks.
    """
    items = split_records(manifest)
    spread = ([partitions] if partitions else []) + ["path", "pos"]
    return check_records(items.repartition(*spread), table_schemas, date_patterns, required)


def split_records(manifest: DataFrame) -> DataFrame:
    """The text of each record (``item``, at ``pos``) of the files in a manifest with their texts."""
    text = F.col("text")
    is_doc = F.col("layout") == "document"
    # Per-file work happens in projections below the explode, once per file: parsing a whole
    # document per exploded record would make the cost quadratic in the document size.
    admitted = F.col("admitted")
    files = manifest.select(
        "path", "table_name", "layout", "text", *FILE_FLAGS[:-1],
        F.when(admitted & is_doc, F.from_json(text, T.ArrayType(T.StringType()),
                                              {"allowSingleQuotes": "false"})).alias("elements"),
        F.when(admitted & is_doc,
               F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        .alias("one_value"),
        # as an array of text, an element that is text itself would lose its quotes and could then
        # pass for an object
        F.when(admitted & is_doc, F.exists(
            F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"),
            lambda e: F.schema_of_variant(e) == "STRING")).alias("has_text"))
    parsed_doc = (F.col("one_value") & F.col("elements").isNotNull()
                  & ~F.coalesce("has_text", F.lit(False)))
    no_item = F.array(F.lit(None).cast("string"))
    # A file that is not admitted keeps one row with its flags and no item, so the verdicts of
    # all files come from this one pass over the content.
    files = files.select(
        "path", "table_name", "layout", *FILE_FLAGS[:-1],
        F.coalesce(parsed_doc, F.lit(False)).alias("doc_ok"),
        F.when(~admitted, no_item).when(F.col("layout") == "ndjson", F.split(text, "\n"))
        .when(parsed_doc, F.col("elements")).otherwise(no_item).alias("items"))
    df = (files.select("path", "table_name", "layout", *FILE_FLAGS[:-1], "doc_ok",
                       F.posexplode_outer("items").alias("pos", "item"))
          .withColumn("is_record", admitted & F.col("pos").isNotNull()))
    blank_line = (admitted & (F.col("layout") == "ndjson")
                  & ~F.coalesce(F.col("item").rlike(NON_BLANK), F.lit(False)))
    return df.filter(~blank_line)


def is_one_object(item: Column, variant: Column | None = None) -> Column:
    """Whether a record's text is exactly one JSON object; ``variant`` is the text if already parsed."""
    variant = F.try_parse_json(item) if variant is None else variant
    one = F.json_array_length(F.concat(F.lit("["), item, F.lit("]"))) == 1
    return F.coalesce(variant.isNotNull() & F.json_object_keys(item).isNotNull() & one, F.lit(False))


def check_records(items: DataFrame, table_schemas: Mapping[str, T.StructType] = schemas.STAGING,
                  date_patterns: Sequence[str] = (),
                  required: Mapping[str, Sequence[str]] | None = None,
                  unit: str = "record") -> DataFrame:
    """Judge and type the texts of records (``item``) found in files.

    ``pos`` counts ``unit`` from the start of the file; messages name the place by it.
    """
    df, item = items, F.col("item")
    df = (df.withColumn("v", F.try_parse_json(item))
          .withColumn("typed", parse_typed(item, table_schemas)))
    v = F.col("v")
    keys = F.json_object_keys(item)
    undeclared_by_table: Column | None = None
    table_errors: Column | None = None
    for table, schema in table_schemas.items():
        declared = F.array(*[F.lit(f.name) for f in schema.fields])
        cond = F.col("table_name") == table
        undeclared = F.array_except(keys, declared)
        undeclared_by_table = (F.when(cond, undeclared) if undeclared_by_table is None
                               else undeclared_by_table.when(cond, undeclared))
        checks = []
        for f in schema.fields:
            raw = F.col("typed")[f.name]
            _, parsed = typed_value(raw, f.dataType, date_patterns)
            # a value that was read is present, so the record is searched again only in case of doubt
            wrong = (~parsed & present(v, f.name)) | F.coalesce(misfit(v, f.name, f.dataType, raw), F.lit(False))
            checks.append(F.when(wrong,
                                 F.lit(f"value of {f.name} does not fit "
                                       f"{f.dataType.simpleString()}")))
        for name in (required or {}).get(table, ()):
            checks.append(F.when(~present(v, name), F.lit(f"required column {name} is NULL")))
        err = F.coalesce(*checks)
        table_errors = F.when(cond, err) if table_errors is None else table_errors.when(cond, err)
    df = (df.withColumn("structure_ok", F.col("doc_ok") | (F.col("layout") == "ndjson"))
          .withColumn("structure_ok", F.col("structure_ok") & is_one_object(item, v))
          .withColumn("undeclared", F.when(F.col("structure_ok"), undeclared_by_table)))
    where = F.concat(F.lit(f"{unit} "), (F.col("pos") + 1).cast("string"), F.lit(": "))
    undeclared_error = F.when(F.size("undeclared") > 0,
                              F.concat(F.lit("undeclared column(s): "),
                                       F.array_join("undeclared", ", ")))
    error = (F.when(~F.col("is_record"), F.lit(None).cast("string"))
             .when(~F.col("doc_ok") & (F.col("layout") == "document"),
                    F.lit("content is not exactly one JSON array"))
             .when(~F.col("structure_ok"), F.concat(where, F.lit("not exactly one JSON object")))
             .otherwise(F.concat(where, F.coalesce(undeclared_error, table_errors))))
    return df.withColumn("error", error)


def file_status(records: DataFrame) -> DataFrame:
    """One row per attempted object: ``status``, ``rows_ingested`` and ``error_message``.

    Every attempted object has at least one row in ``records`` (with its file flags), so one
    grouping per file gives the verdicts; it aggregates map-side first, so a large file costs
    one partial row per task.
    """
    df = (records.groupBy("path")
          .agg(F.first("table_name").alias("table_name"), F.first("size").alias("size"),
               F.first("modified_at").alias("modified_at"),
               F.first("extension_ok").alias("extension_ok"),
               F.first("valid_utf8").alias("valid_utf8"), F.first("admitted").alias("admitted"),
               F.count_if(F.col("is_record")).alias("__records"),
               F.min_by("error", F.when(F.col("error").isNotNull(), F.col("pos"))
                        .otherwise(F.lit(1 << 40))).alias("__first_error"),
               F.count_if(F.col("error").isNotNull()).alias("__errors")))
    message = (F.when(~F.col("extension_ok"),
                      F.concat(F.lit("unsupported format: "), F.col("path"),
                               F.lit("; expected .json or .ndjson")))
               .when(~F.col("valid_utf8"), F.lit("content is not valid UTF-8"))
               .when(~F.col("admitted"), F.lit("empty file"))
               .when(F.col("__errors") > 0, F.col("__first_error")))
    return df.select(
        "path", "table_name", "size", "modified_at",
        F.when(message.isNull(), F.col("__records")).cast("long").alias("rows_ingested"),
        F.when(message.isNull(), F.lit("SUCCESS")).otherwise(F.lit("ERROR")).alias("status"),
        message.alias("error_message"))


def typed_records(records: DataFrame, schema: T.StructType,
                  date_patterns: Sequence[str] = ()) -> DataFrame:
    """Declared columns of each record, typed, plus ``source_file``."""
    cols = [typed_value(F.col("typed")[f.name], f.dataType, date_patterns)[0].alias(f.name)
            for f in schema.fields]
    return records.select(*cols, F.col("path").alias("source_file"))


def staging_columns(table_schemas: Mapping[str, T.StructType] = schemas.STAGING
                    ) -> list[T.StructField]:
    """The union of the staging columns, each once, in first-declared order."""
    seen: dict[str, T.StructField] = {}
    for schema in table_schemas.values():
        for f in schema.fields:
            seen.setdefault(f.name, f)
    return list(seen.values())


def typed_union_records(records: DataFrame, date_patterns: Sequence[str] = (),
                        table_schemas: Mapping[str, T.StructType] = schemas.STAGING,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Typed records of every staging table in one frame: union columns plus ``table_name`` and
    the columns in ``keep``.

    A column is NULL in the rows of tables that do not declare it.
    """
    cols = []
    for f in staging_columns(table_schemas):
        value, _ = typed_value(F.col("typed")[f.name], f.dataType, date_patterns)
        owners = [t for t, s in table_schemas.items() if f.name in s.fieldNames()]
        cols.append(F.when(F.col("table_name").isin(owners), value).alias(f.name))
    return records.select(*cols, "table_name", *keep)


# --- Reference SQL (DuckDB) ----------------------------------------------------------------

# White space is the ASCII set Spark's regular expressions use for \s.
LANDING_FILE_MANIFEST_SQL = r"""
WITH o AS (
  SELECT path, size, modified_at,
         regexp_extract(path, '^raw/manutencao/(ordens_servico|equipamentos|tecnicos|tipo_manutencao)/', 1)
           AS table_name,
         suffix(lower(path), '.json') OR suffix(lower(path), '.ndjson') AS extension_ok,
         try(decode(content)) AS text
  FROM landing_files)
SELECT path, table_name, size, modified_at, extension_ok,
       extension_ok AND text IS NOT NULL AND regexp_matches(text, '[^ \t\n\r\f\x0B]') AS admitted,
       CASE WHEN extension_ok AND text IS NOT NULL AND regexp_matches(text, '[^ \t\n\r\f\x0B]')
            THEN CASE WHEN regexp_extract(text, '^[ \t\n\r\f\x0B]*([^ \t\n\r\f\x0B])', 1) = '{'
                      THEN 'ndjson' ELSE 'document' END END AS layout
FROM o
WHERE table_name <> '' AND NOT suffix(path, '/')
"""
