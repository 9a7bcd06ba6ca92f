"""Keep silver current by upserting landed rows read as a stream.

Each micro-batch's candidates are merged into silver with the silver selection rule, rewriting only
the groups of series that the batch touches. A late row older than the current winner never replaces
it and a repeated row changes nothing: the result is the same whatever the batch split, and a batch
that Spark replays after a failure changes nothing either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelkit.model import LANDED_SCHEMA
from panelkit.plans.refresh import merge_loads
from panelkit.sources.layers import Layers


def start_silver_stream(
    spark: SparkSession,
    landed_dir: str,
    layers: Layers,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream over Parquet files of landed rows in ``landed_dir``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_loads(layers, batch)

    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landed_dir).writeStream.foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
