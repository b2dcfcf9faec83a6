"""Reading the staging and log tables from a folder of Parquet tables.

A table named ``t`` is stored as ``<folder>/t.parquet`` (a file or a folder of part files).
Reads go through the declared schema, so column order and types are the declared ones and a
projection of a few columns reads only those columns from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order and types; missing columns become NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a table; with a declared schema, Spark skips schema inference and reads only the
    declared columns."""
    if schema is not None:
        return spark.read.schema(schema).parquet(table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Staging:
    """The four staging tables of the maintenance domain."""

    ordens_servico: DataFrame
    equipamentos: DataFrame
    tecnicos: DataFrame
    tipo_manutencao: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Staging":
        return cls(**{name: read_table(spark, folder, name, schema)
                      for name, schema in schemas.STAGING.items()})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.STAGING}


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ordens_servico", schemas.ORDENS_SERVICO)


def read_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "equipamentos", schemas.EQUIPAMENTOS)


def read_technicians(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tecnicos", schemas.TECNICOS)


def read_maintenance_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tipo_manutencao", schemas.TIPO_MANUTENCAO)


def read_ingestion_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingestion_logs", schemas.INGESTION_LOGS)


def read_landing_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files", schemas.LANDING_OBJECTS)


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arrivals", schemas.ARRIVALS)
