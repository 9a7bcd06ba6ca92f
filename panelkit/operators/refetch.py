"""Which indicators and years must be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import stored
from panelkit.sources.pages import page_facts, run_requests, run_verdicts


def refetch_requests(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per indicator, the unbroken ranges of years whose newest request belongs to a run that did not
    complete, even if an earlier run delivered them.

    Years between two bounds of any request of an indicator share their newest request. So requests are
    split at those bounds, however long the years they ask for, and neighbours are joined again."""
    verdicts = run_verdicts(runs, stored(page_facts(pages), "page-facts")).select("run_id", "lands")
    asked = (
        run_requests(runs).where("start_year <= end_year")
        .select("run_id", "indicator_id", F.col("start_year").cast("long").alias("first"), (F.col("end_year").cast("long") + 1).alias("after"))
        .distinct().join(runs.select("run_id", "started_at"), "run_id").join(verdicts, "run_id")
    )
    bounds = asked.groupBy("indicator_id").agg(
        F.array_sort(F.array_union(F.collect_set("first"), F.collect_set("after"))).alias("bounds")
    )
    inside = F.filter("bounds", lambda b: (b >= F.col("first")) & (b < F.col("after")))
    pieces = asked.join(bounds, "indicator_id").select(
        "indicator_id", "run_id", "started_at", "lands", "bounds", F.explode(inside).alias("first")
    )
    following = F.get(F.filter("bounds", lambda b: b > F.col("first")), F.lit(0))
    newest = pieces.withColumn("after", following).groupBy("indicator_id", "first", "after").agg(
        F.max_by("lands", F.struct("started_at", "run_id")).alias("lands")
    )
    by_indicator = Window.partitionBy("indicator_id").orderBy("first")
    starts = F.coalesce(F.lag("after").over(by_indicator) != F.col("first"), F.lit(True)).cast("int")
    ranges = newest.where("NOT lands").withColumn("starts", starts)
    ranges = ranges.withColumn("range", F.sum("starts").over(by_indicator)).groupBy("indicator_id", "range").agg(
        F.min("first").cast("int").alias("start_year"), (F.max("after") - 1).cast("int").alias("end_year")
    )
    return ranges.drop("range")
