"""Short projections of every series, with a backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.values import is_finite

AHEAD = 3
FEWEST_YEARS = 5
SLOPES = 5  # recent yearly changes whose median is the trend
TRIALS = 8  # recent years over which the trend must have beaten the carried value


def series_forecast(silver: DataFrame) -> DataFrame:
    """Each series of five or more reported years, projected three years past the last one.

    The estimate is the last value plus the median of the latest yearly changes, or the last value
    alone where that would have been nearer over the latest years. The row of kind 'backtest' estimates
    the last reported year from the years before it."""
    series = ["indicator_id", "country_iso3"]
    order = Window.partitionBy(*series).orderBy("year")
    before = lambda c: F.lag(c).over(order)
    known = silver.where(is_finite(F.col("value"))).select(*series, "year", "value")
    gap = F.col("year").cast("double") - before("year")
    points = known.select("*", gap.alias("gap"), before("value").alias("carried")).withColumn(
        "slope", (F.col("value") - F.col("carried")) / F.col("gap")
    )
    points = points.withColumn("slopes", F.array_sort(F.collect_list("slope").over(order.rowsBetween(1 - SLOPES, 0))))
    middle = lambda half: F.get("slopes", F.floor(half).cast("int"))
    points = points.withColumn("trend", (middle((F.size("slopes") - 1) / 2) + middle(F.size("slopes") / 2)) / 2)
    projected = F.col("carried") + before("trend") * F.col("gap")
    points = points.withColumn("gain", F.abs(F.col("carried") - F.col("value")) - F.abs(projected - F.col("value")))
    better = F.coalesce(F.sum("gain").over(order.rowsBetween(1 - TRIALS, 0)) > 0, F.lit(False))
    points = points.withColumn("step", F.when(better, F.col("trend")).otherwise(0.0))
    points = points.select("*", before("step").alias("step_before"), F.row_number().over(order).alias("nth"))
    columns = ("year", "value", "carried", "gap", "step", "step_before", "nth")
    last = points.groupBy(*series).agg(F.max(F.struct(*columns)).alias("l")).select(*series, "l.*").where(F.col("nth") >= FEWEST_YEARS)

    def row(kind: str, year: Column, value: Column, carried: Column, change: Column) -> Column:
        predicted = F.when(is_finite(carried + change), carried + change).otherwise(carried)
        return F.struct(
            F.lit(kind).alias("kind"), year.alias("at"), value.alias("actual"), carried.alias("base"), predicted.alias("predicted")
        )

    year = F.col("year").cast("long")
    none = F.lit(None).cast("double")
    rows = [row("backtest", year, F.col("value"), F.col("carried"), F.col("step_before") * F.col("gap"))]
    rows += [row("forecast", year + h, none, F.col("value"), F.col("step") * h) for h in range(1, AHEAD + 1)]
    return last.select(*series, F.inline(F.array(*rows))).where(F.col("at") < 2**31).select(
        *series, F.col("at").cast("int").alias("year"), "kind", F.col("actual").alias("value"), F.col("base").alias("carried"), "predicted"
    )
