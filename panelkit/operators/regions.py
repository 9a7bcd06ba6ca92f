"""Latest KPIs rolled up by region and income group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.values import is_finite

KPIS = ["gdp_per_capita", "population_yoy_growth", "gdp_yoy_growth"]
AGGREGATE = "Aggregates"


def economy_classes(listings: DataFrame) -> DataFrame:
    """Per economy code: region and income group in its newest listing, trimmed, blank as NULL."""
    newest = listings.groupBy("country_iso3").agg(
        F.max_by(F.struct("region", "income_group"), F.struct("listed_at", "listing_row_id")).alias("c")
    )
    return newest.select(
        "country_iso3",
        F.nullif(F.trim("c.region"), F.lit("")).alias("region"),
        F.nullif(F.trim("c.income_group"), F.lit("")).alias("income_group"),
    )


def _first_by_name(column: str) -> Column:
    """The first non-NULL value in order of country name, rows without a name first."""
    name = F.col("country_name")
    named = F.struct(name.isNotNull().alias("named"), name.alias("name"), F.col(column).alias("v"))
    return F.min(F.when(F.col(column).isNotNull(), named))["v"].alias(column)


def regional_kpis(latest: DataFrame, listings: DataFrame) -> DataFrame:
    """Per region, income group and pair of both: economies, population, and each KPI's mean
    weighted by population. Aggregates such as "World" are left out; economies without a listing
    form a group of their own."""
    economies = latest.groupBy("country_iso3").agg(*[_first_by_name(c) for c in ["population_total", *KPIS]])
    classed = economies.join(economy_classes(listings), "country_iso3", "left").where(
        ~F.col("region").eqNullSafe(AGGREGATE) & ~F.col("income_group").eqNullSafe(AGGREGATE)
    )
    population = F.when(is_finite(F.col("population_total")) & (F.col("population_total") > 0), F.col("population_total"))

    def weighted_mean(kpi: str) -> Column:
        weight = F.when(is_finite(F.col(kpi)), population)
        return (F.sum(F.col(kpi) * weight) / F.sum(weight)).alias(kpi)

    region, group = F.col("region"), F.col("income_group")
    rolled = classed.groupingSets([[region], [group], [region, group]], region, group).agg(
        F.grouping_id().alias("g"),
        F.count(F.lit(1)).alias("economies"),
        F.sum(population).alias("population"),
        *[weighted_mean(k) for k in KPIS],
    )
    level = F.when(F.col("g") == 1, "region").when(F.col("g") == 2, "income_group").otherwise("both")
    return rolled.select(level.alias("level"), "region", "income_group", "economies", "population", *KPIS)
