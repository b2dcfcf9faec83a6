"""Schema drift in landing files: keys that the declared schema of the table does not have.

An undeclared key makes a load reject the whole file, so this report lists, per structurally
valid file (NDJSON of objects or one JSON array of objects) and undeclared key, how many records
carry the key. Key names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oficina import schemas
from oficina.sources.landing import landing_manifest, parse_records


def undeclared_keys(objects: DataFrame, domain: str = schemas.DOMAIN) -> DataFrame:
    records = parse_records(landing_manifest(objects, domain=domain, keep_content=True))
    broken = (records.filter(~F.col("structure_ok")).select("path").distinct())
    keyed = (records.filter(F.col("structure_ok") & (F.size("undeclared") > 0))
             .select("path", "table_name", F.explode("undeclared").alias("column_name"))
             .groupBy("path", "table_name", "column_name")
             .agg(F.count(F.lit(1)).alias("records")))
    return keyed.join(broken, "path", "left_anti").select(
        "path", "table_name", "column_name", F.col("records").cast("long"))
