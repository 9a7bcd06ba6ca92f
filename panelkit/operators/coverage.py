"""Coverage, statistics and dimension tables over silver observations.

All are grouped aggregates; Spark combines them map-side before the shuffle, so a dominant
indicator or economy costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.values import is_reported
from panelkit.functions.years import each_year
from panelkit.model import DEFAULT_INDICATORS

def _reported() -> F.Column:
    return is_reported(F.col("value"))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def obs_status_breakdown(silver: DataFrame) -> DataFrame:
    """Per (indicator_id, obs_status): rows and rows with a reported value."""
    return silver.groupBy("indicator_id", "obs_status").agg(
        F.count(F.lit(1)).alias("row_count"), _count_if(_reported()).alias("non_null_values")
    )


def indicator_coverage(silver: DataFrame) -> DataFrame:
    """Per indicator: rows, reported rows, economies and year span of reported rows, share."""
    rep_year = F.when(_reported(), F.col("year"))
    out = silver.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(_reported()).alias("non_null_rows"),
        F.count_distinct(F.when(_reported(), F.col("country_iso3"))).alias("economies"),
        F.min(rep_year).alias("first_year"),
        F.max(rep_year).alias("last_year"),
    )
    return out.withColumn("non_null_share", F.col("non_null_rows") / F.col("row_count"))


def coverage_by_year(silver: DataFrame) -> DataFrame:
    """Per (indicator_id, year): economies with a row, those reporting a value, and the share."""
    out = silver.groupBy("indicator_id", "year").agg(
        F.count(F.lit(1)).alias("economies"), _count_if(_reported()).alias("reporting")
    )
    return out.withColumn("share", F.col("reporting") / F.col("economies"))


def indicator_year_stats(silver: DataFrame) -> DataFrame:
    """Per (indicator_id, year): rows, reported values, and their min, max and mean."""
    v = F.when(_reported(), F.col("value"))
    return silver.groupBy("indicator_id", "year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(v).alias("value_count"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
    )


def approx_value_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (indicator_id, year): n reported values and approximate p10, p50, p90.

    ``percentile_approx`` returns group values whose rank is within n / accuracy of the exact
    rank; its sketch merges map-side, so no group is gathered into one task.
    """
    q = F.percentile_approx(F.col("value"), [0.1, 0.5, 0.9], accuracy)
    out = silver.where(_reported()).groupBy("indicator_id", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "indicator_id", "year", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def approx_distinct_economies(cands: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per indicator_id: HyperLogLog++ estimate of distinct economy codes among candidates."""
    return cands.groupBy("indicator_id").agg(
        F.approx_count_distinct("country_iso3", rsd).cast("double").alias("approx_economies")
    )


def most_recent_values(silver: DataFrame) -> DataFrame:
    """Per (indicator_id, country_iso3): the greatest year with a reported value, that value
    and the country name of that row."""
    rep = silver.where(_reported())
    return rep.groupBy("indicator_id", "country_iso3").agg(
        F.max("year").alias("year"),
        F.max_by("value", "year").alias("value"),
        F.max_by("country_name", "year").alias("country_name"),
    )


def stale_series(silver: DataFrame, cutoff_year: int = 2020) -> DataFrame:
    """Series whose last reported year is before ``cutoff_year``, or that never report."""
    rep_year = F.when(_reported(), F.col("year"))
    out = silver.groupBy("indicator_id", "country_iso3").agg(
        F.max(rep_year).alias("last_year"),
        F.max_by(F.when(_reported(), F.col("value")), rep_year).alias("last_value"),
    )
    return out.where(F.col("last_year").isNull() | (F.col("last_year") < cutoff_year))


def series_gaps(silver: DataFrame) -> DataFrame:
    """Missing years strictly inside each series' reported span."""
    series = Window.partitionBy("indicator_id", "country_iso3").orderBy("year")
    rep = silver.where(_reported()).select("indicator_id", "country_iso3", "year", F.lead("year").over(series).alias("following"))
    gaps = rep.where(F.col("following") - F.col("year") >= 2)
    return each_year(gaps, F.col("year") + 1, F.col("following") - 1).select("indicator_id", "country_iso3", "year")


def economy_completeness(silver: DataFrame, indicators: list[str] | None = None) -> DataFrame:
    """Per economy: years with any default indicator, years where all of them report, and
    the latest complete year."""
    ids = indicators or list(DEFAULT_INDICATORS)
    per_year = (
        silver.where(F.col("indicator_id").isin(ids))
        .groupBy("country_iso3", "year")
        .agg(F.count_distinct(F.when(_reported(), F.col("indicator_id"))).alias("reported"))
    )
    complete = F.col("reported") == len(ids)
    return per_year.groupBy("country_iso3").agg(
        F.count(F.lit(1)).alias("years_any"),
        _count_if(complete).alias("years_complete"),
        F.max(F.when(complete, F.col("year"))).alias("latest_complete_year"),
    )


def _newest_first(*tiebreak: str) -> F.Column:
    """Ordering struct whose minimum is the newest row (NULL time oldest), ties going to the
    byte-smallest ``tiebreak`` columns in order, NULL last."""
    ts = F.col("ingestion_ts")
    parts = [ts.isNull().alias("a"), (-F.unix_micros(ts)).alias("b")]
    for i, c in enumerate(tiebreak):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(c)]
    return F.struct(*parts)


def country_dimension(silver: DataFrame) -> DataFrame:
    """One row per economy code: current name and short code, year span, indicator count."""
    out = silver.groupBy("country_iso3").agg(
        F.min(_newest_first("country_name", "country_code2")).alias("w"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("indicator_id").alias("indicators"),
    )
    return out.select(
        "country_iso3",
        F.col("w.country_code2").alias("country_code2"),
        F.col("w.country_name").alias("country_name"),
        "first_year",
        "last_year",
        "indicators",
    )


def indicator_dimension(silver: DataFrame) -> DataFrame:
    """One row per requested indicator: current name and code, economies and year span."""
    out = silver.groupBy("indicator_id").agg(
        F.min(_newest_first("indicator_name", "indicator_code")).alias("w"),
        F.count_distinct("country_iso3").alias("economies"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return out.select(
        "indicator_id",
        F.col("w.indicator_code").alias("indicator_code"),
        F.col("w.indicator_name").alias("indicator_name"),
        "economies",
        "first_year",
        "last_year",
    )
