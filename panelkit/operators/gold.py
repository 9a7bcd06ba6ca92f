"""Silver observations -> gold country-year metrics and each country's latest KPIs.

``pivot_indicators`` is a conditional aggregation over declared ids rather than
``groupBy().pivot()``: no job runs to discover the ids, every declared indicator gets a column
even when absent, and the aggregate keeps fixed-width buffers so Spark uses a hash aggregate
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.values import safe_growth
from panelkit.model import DEFAULT_INDICATORS, GOLD_COLUMNS, GOLD_KEY


def pivot_indicators(
    silver: DataFrame, indicators: dict[str, str] | None = None, keys: list[str] | None = None
) -> DataFrame:
    """Long -> wide: one row per ``keys`` found in silver (any indicator); one column per
    declared indicator holding its value for that group, NULL when it has none."""
    indicators = indicators or DEFAULT_INDICATORS
    keys = keys or GOLD_KEY
    ind = F.col("indicator_id")
    aggs = [F.max(F.when(ind == i, F.col("value"))).alias(name) for i, name in indicators.items()]
    return silver.groupBy(*keys).agg(*aggs)


def per_capita_with_fallback(reported: Column, gdp: Column, population: Column) -> Column:
    """The reported figure; else GDP / population when GDP is present and population > 0."""
    computed = F.when(gdp.isNotNull() & (population > 0), F.try_divide(gdp, population))
    return F.coalesce(reported, computed)


def growth_with_fallback(reported_pct: Column, computed: Column) -> Column:
    """Reported percent / 100 (a reported 0 included); else the computed growth."""
    return F.when(reported_pct.isNotNull(), reported_pct / F.lit(100.0)).otherwise(computed)


def country_order(entity: str = "country_iso3") -> Window:
    """Rows of one country by year, then name with NULL first."""
    return Window.partitionBy(entity).orderBy(F.col("year").asc(), F.col("country_name").asc_nulls_first())


def discover_extra_indicators(silver: DataFrame) -> dict[str, str]:
    """Ids in silver beyond the declared defaults, each mapped to a column of the same name.

    Runs one distinct-ids job and brings the ids (one row per series, not per observation)
    to the driver; use it when gold should carry every series, not only the defaults."""
    ids = [r[0] for r in silver.select("indicator_id").distinct().collect()]
    return {i: i for i in sorted(i for i in ids if i is not None and i not in DEFAULT_INDICATORS)}


def gold_metrics(silver: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Gold country-year metrics with per-capita and growth fallbacks, in gold column order.

    ``extra`` maps further indicator ids to column names; those columns follow the gold
    columns, NULL where the series has no value (a dotted id needs backticks in SQL)."""
    extra = {i: c for i, c in (extra or {}).items() if i not in DEFAULT_INDICATORS}
    wide = pivot_indicators(silver, {**DEFAULT_INDICATORS, **extra})
    w = country_order()
    pop, gdp = F.col("population_total"), F.col("gdp_current_usd")
    out = wide.select(
        *[F.col(f"`{c}`") for c in wide.columns],
        per_capita_with_fallback(F.col("gdp_per_capita_ind"), gdp, pop).alias("gdp_per_capita"),
        safe_growth(pop, F.lag(pop).over(w)).alias("population_yoy_growth_calc"),
        safe_growth(gdp, F.lag(gdp).over(w)).alias("gdp_yoy_growth_calc"),
    )
    out = out.select(
        *[F.col(f"`{c}`") for c in out.columns],
        growth_with_fallback(F.col("population_growth_pct_ind"), F.col("population_yoy_growth_calc")).alias(
            "population_yoy_growth"
        ),
        growth_with_fallback(F.col("gdp_growth_pct_ind"), F.col("gdp_yoy_growth_calc")).alias("gdp_yoy_growth"),
    )
    return out.select(*GOLD_COLUMNS, *[F.col(f"`{c}`") for c in extra.values()])


def latest_rows(metrics: DataFrame, entity: str = "country_iso3") -> DataFrame:
    """Rows at each entity's greatest year, ties (two names in that year) all kept.

    Equal to a semi-join with ``groupBy(entity).max(year)`` but reads the input once; Spark
    plans the rank filter with a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(entity).orderBy(F.col("year").desc())
    ranked = metrics.where(F.col(entity).isNotNull() & F.col("year").isNotNull())
    return ranked.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def gold_kpis_latest(metrics: DataFrame) -> DataFrame:
    """Each country's gold rows at its greatest year."""
    return latest_rows(metrics).select(*GOLD_COLUMNS)
