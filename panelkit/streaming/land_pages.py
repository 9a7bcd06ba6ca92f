"""Land fetch runs continuously as their saved response pages arrive.

``feed_pages`` rows arrive as a stream (any batch size). Each micro-batch, in ``foreachBatch``:

1. its pages go to the table ``arrived_pages``, in a partition of its own for each run;
2. only the runs that received a page in this batch can have become complete, so only they are judged,
   over all their pages so far;
3. those that are complete now, and have not landed before, land as one load.

So the work of a batch depends on its own size and on the pages of its runs, not on what has landed.

A batch's load time is written down before its first run, and the load and the pages are partitions
that a second attempt overwrites. So a batch that Spark replays after a failure lands nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelkit.model import FEED_PAGES_COLUMNS
from panelkit.session import stored
from panelkit.sources.layers import Layers
from panelkit.sources.pages import prepare_landing

FEED_PAGES_DDL = (
    "page_fetch_id bigint, run_id bigint, request_no int, indicator_id string, page int, per_page int, "
    "attempt int, fetched_at timestamp, http_status int, body string"
)


class PageLander:
    """The ``foreachBatch`` function of the landing stream. ``times`` is a folder that lives as long as
    the stream's checkpoint and keeps the load time of each batch."""

    def __init__(self, layers: Layers, runs: DataFrame, times: str):
        self.layers, self.runs, self.times = layers, runs, times
        columns = ", ".join(c for c in FEED_PAGES_DDL.split(", ") if not c.startswith("run_id"))
        schema = StructType.fromDDL(f"{columns}, batch_id bigint, run_id bigint")
        layers.create("arrived_pages", schema, "batch_id, run_id")

    def load_time(self, spark: SparkSession, batch_id: int) -> dt.datetime:
        path = f"{self.times}/{batch_id}"
        try:
            us = spark.read.schema("us bigint").parquet(path).first()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            us = None
        if us is None:
            now = F.unix_micros(F.current_timestamp()).alias("us")
            spark.range(1).select(now).coalesce(1).write.mode("overwrite").parquet(path)
            us = spark.read.schema("us bigint").parquet(path).first()
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us[0])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        layers = self.layers
        now = self.load_time(batch.sparkSession, batch_id)
        if layers.has_load(now):
            return
        arrived = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        pages = layers.read("arrived_pages")
        layers.replace_partitions("arrived_pages", arrived.select(*pages.columns))
        landed = layers.read("landed_runs").where(F.col("ingestion_ts") != F.lit(now))
        touched = batch.select("run_id").distinct().join(landed, "run_id", "left_anti")
        touched = stored(touched, "touched-runs")
        theirs = pages.join(touched, "run_id", "left_semi").dropDuplicates(["page_fetch_id"]).select(*FEED_PAGES_COLUMNS)
        rows, complete = prepare_landing(theirs, self.runs.join(touched, "run_id", "left_semi"), F.lit(now))
        if not complete.isEmpty():
            layers.land(rows, now, complete)


def start_landing_stream(
    spark: SparkSession,
    pages_dir: str,
    runs: DataFrame,
    layers: Layers,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the landing stream over Parquet files of ``feed_pages`` rows in ``pages_dir``."""
    reader = spark.readStream.schema(FEED_PAGES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lander = PageLander(layers, runs, f"{checkpoint}-load-times")
    writer = reader.parquet(pages_dir).writeStream.foreachBatch(lander).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
