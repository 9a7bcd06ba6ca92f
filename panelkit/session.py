"""Session settings and the shared folder that jobs write their tables under."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every panelkit job relies on: adaptive execution for runtime re-planning
# (partition coalescing, skew splits, broadcast of sides measured small at run time). The
# session time zone is left alone; code that needs a UTC calendar field converts explicitly.
#
# Landed records repeat most of their text, so their rows take many times the size of their files.
# Small splits and small merged shuffle partitions bound what one task sorts or aggregates.
JOB_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Landed records can repeat a key inside a nested object; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Shuffle partitions, at least, that adaptive execution has to merge by size.
LEAST_PARTITIONS = 1000


def configure(spark: SparkSession) -> SparkSession:
    """Apply JOB_CONF to a running session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    partitions = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as ``spark.checkpoint.dir`` names it.

    A session in a single process may leave it unset and then gets a temporary folder. On a
    cluster, where machines share no local folder, an unset folder is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="panelkit-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name, unique to this call, under the shared root for a job's tables."""
    return f"{shared_root(spark)}/panelkit/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder, and read from there."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
