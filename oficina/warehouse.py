"""Tables of the maintenance warehouse, stored as Parquet folders under one root.

Layout: ``<root>/<layer>/<table>/part=<id>`` with layers ``staging`` (all staged records, partitioned
by table), ``audit`` (``ingestion_logs`` and the archive ledger), ``intermediate`` and ``marts``.

A part is written first and published last: one row per part in ``<root>/publications``, all rows of
a publication in one file. Readers take a table from that list, so several tables change together,
and a job that stops while it writes leaves every table as it was. What it wrote is never read. The
parts of earlier publications stay, so a table can be read as of any of them. One job writes at a time.

Tables whose columns are only known from declarations in the data share the folders of
``staging/declared_records`` and are read by layer and name like all others. So however many there are,
one write fills them all.

Column descriptions travel in the Parquet schema (field metadata ``comment``); when a catalog
database is given, each replaced table is also registered there as an external table with its
description, so ``DESCRIBE TABLE`` shows both.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina import schemas
from oficina.sources.landing import staging_columns
from oficina.sources.tables import conform

PUBLICATIONS = T.StructType([
    T.StructField("publication", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("replaces", T.BooleanType()),
])
STAGED = ("staging", "records")
#: Rows of declared tables: ``layer``, ``name`` and for each of TYPES a map of the values by column.
DECLARED = ("staging", "declared_records")
#: Columns of declared tables: ``layer``, ``name``, ``declared_at``, ``position``, ``column_name``, ``type``.
DECLARATIONS = ("staging", "declarations")
TYPES = ("bigint", "double", "boolean", "string", "date", "timestamp_ntz")
#: Tables of one publication that are written at a time.
WRITERS = 4


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    database_prefix: str | None = None

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def exists(self, path: str) -> bool:
        try:
            self.spark.read.schema("x int").parquet(path)
            return True
        except AnalysisException:
            return False

    # --- Publications ---

    def publications(self) -> list[T.Row]:
        """Every published part, in order: a row per table and load or build."""
        path = f"{self.root.rstrip('/')}/publications"
        if not self.exists(path):
            return []
        return sorted(self.spark.read.schema(PUBLICATIONS).parquet(path).collect(),
                      key=lambda r: r["publication"])

    def publish(self, appends: Mapping[tuple[str, str], DataFrame] | None = None,
                replaces: Mapping[tuple[str, str], DataFrame] | None = None) -> int:
        """Write rows to several tables, named by layer and name, and show them all at once.

        Returns the number of the publication.
        """
        part = uuid.uuid4().hex

        def write(table: tuple[str, str], df: DataFrame) -> None:
            writer = df.write.partitionBy("table_name") if table == STAGED else df.write
            writer.parquet(f"{self.path(*table)}/part={part}")

        changes = {**(appends or {}), **(replaces or {})}
        with ThreadPoolExecutor(WRITERS) as pool:  # small tables side by side
            list(pool.map(write, changes.keys(), changes.values()))
        return self._show([(*table, part, table in (replaces or {})) for table in changes])

    def _show(self, parts: list[tuple[str, str, str, bool]]) -> int:
        number = max((r["publication"] for r in self.publications()), default=0) + 1
        (self.spark.createDataFrame([(number, *p) for p in parts], PUBLICATIONS).coalesce(1)
         .write.mode("append").parquet(f"{self.root.rstrip('/')}/publications"))
        return number

    def show_again(self, publication: int, tables: Iterable[tuple[str, str]]) -> int:
        """Show tables that a publication replaced as they were then; their files are not copied."""
        wanted = set(tables)
        return self._show([(r["layer"], r["name"], r["part"], True) for r in self.publications()
                           if r["publication"] == publication and (r["layer"], r["name"]) in wanted])

    def parts(self, layer: str, name: str, publication: int | None = None) -> list[str]:
        """Folders that make up a table now, or as of an earlier publication."""
        found: list[str] = []
        for r in self.publications():
            if (r["layer"], r["name"]) == (layer, name) and r["publication"] <= (publication or 1 << 62):
                found = ([] if r["replaces"] else found) + [f"{self.path(layer, name)}/part={r['part']}"]
        return found

    def read(self, layer: str, name: str, schema: T.StructType | None = None,
             publication: int | None = None) -> DataFrame:
        """A table now or as of a publication. With a schema, one without parts is empty."""
        folders = self.parts(layer, name, publication)
        if schema is None:
            declared = [] if folders else self._declared_columns(layer, name, publication)
            if declared:
                rows = self.read(*DECLARED, publication=publication).where((F.col("layer") == layer) & (F.col("name") == name))
                return rows.select(*[F.try_element_at(F.col(r["type"]), F.lit(r["column_name"])).alias(r["column_name"])
                                     for r in declared])
            return self.spark.read.parquet(*folders)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _declared_columns(self, layer: str, name: str, publication: int | None) -> list[T.Row]:
        """The columns of a declared table in order, as last declared."""
        folders = self.parts(*DECLARATIONS, publication)
        if not folders:
            return []
        found = (self.spark.read.parquet(*folders).where((F.col("layer") == layer) & (F.col("name") == name))
                 .distinct().collect())
        last = max((r["declared_at"] for r in found), default=None)
        return sorted((r for r in found if r["declared_at"] == last), key=lambda r: r["position"])

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        self.publish(appends={(layer, name): df})

    # --- Models ---

    def replace(self, models: Mapping[tuple[str, str], DataFrame]) -> int:
        """Write models, by layer and name, in place of their previous versions, all at once."""
        columns = schemas.COLUMN_DESCRIPTIONS
        number = self.publish(replaces={table: described(df, columns) for table, df in models.items()})
        if self.database_prefix:
            for layer, name in models:
                self._register(layer, name, schemas.TABLE_DESCRIPTIONS.get(name))
        return number

    def _register(self, layer: str, name: str, description: str | None) -> None:
        database = f"{self.database_prefix}_{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        qualified = f"`{database}`.`{name}`"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.catalog.createTable(f"{database}.{name}", path=self.parts(layer, name)[-1],
                                       source="parquet", description=description or "")

    # --- Staging ---

    def staging(self, name: str, publication: int | None = None) -> DataFrame:
        """The staged rows of one table, in its declared columns."""
        return self._staged(self.parts(*STAGED, publication), name)

    def seeded(self, name: str) -> DataFrame:
        """The rows that a staging table was started with."""
        return self._staged(self._parts_of_staging(replaces=True)[-1:], name)

    def loaded(self, name: str) -> DataFrame:
        """The rows that loads have appended to a staging table."""
        return self._staged(self._parts_of_staging(replaces=False), name)

    def _parts_of_staging(self, replaces: bool) -> list[str]:
        return [f"{self.path(*STAGED)}/part={r['part']}" for r in self.publications()
                if (r["layer"], r["name"]) == STAGED and r["replaces"] == replaces]

    def _staged(self, folders: list[str], name: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schemas.STAGING[name])
        every = T.StructType([*staging_columns(), T.StructField("table_name", T.StringType())])
        return (self.spark.read.schema(every).option("basePath", self.path(*STAGED)).parquet(*folders)
                .where(F.col("table_name") == name).select(*schemas.column_names(schemas.STAGING[name])))

    def append_staging(self, rows: DataFrame) -> None:
        """Append rows of any staging tables: the union columns plus ``table_name``."""
        self.publish(appends={STAGED: rows})

    def seed_staging(self, tables: dict[str, DataFrame]) -> None:
        """Start the staging layer from existing staging data (for example a migrated copy)."""
        part = uuid.uuid4().hex
        for name, df in tables.items():
            conform(df, schemas.STAGING[name]).write.parquet(
                f"{self.path(*STAGED)}/part={part}/table_name={name}")
        self._show([(*STAGED, part, True)])


def described(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """``df`` with the descriptions of those of its columns that have one."""
    for col in df.columns:
        if col in comments:
            df = df.withMetadata(col, {"comment": comments[col]})
    return df
