"""Spark session settings and the shared working folder.

Jobs that write tables or keep streaming progress need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; a local session without one gets a
fresh temporary folder, which is only suitable for tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "oficina",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only where none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="oficina-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only once (an eager
    reliable checkpoint computes it for its count and again for its files), and later plans
    start from a columnar scan with file statistics that adaptive execution can use.
    """
    spark = df.sparkSession
    path = f"{fresh_work_dir(spark, purpose)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
