"""Read the feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.model import LANDED_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a feed folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed records (``raw_observations``) of a feed folder."""
    return read_table(spark, folder, "raw_observations").select(*LANDED_COLUMNS)


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")


def read_fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_runs")
