"""What each published KPI rests on: observations, loads and source labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.model import GDP_ID, GOLD_KEY, POPULATION_ID, SERIES_KEY, SILVER_COLUMNS
from panelkit.operators.gold import country_order, gold_metrics
from panelkit.operators.silver import candidates, selection_order
from panelkit.session import stored

# Per KPI: the column and indicator of its reported figure, and the indicators it is computed from.
PER_CAPITA = ("gdp_per_capita", "gdp_per_capita_ind", "NY.GDP.PCAP.CD", [GDP_ID, POPULATION_ID])
GROWTHS = [
    ("population_yoy_growth", "population_growth_pct_ind", "SP.POP.GROW", [POPULATION_ID]),
    ("gdp_yoy_growth", "gdp_growth_pct_ind", "NY.GDP.MKTP.KD.ZG", [GDP_ID]),
]


def sourced_silver(landed: DataFrame) -> DataFrame:
    """Silver with ``sources``: the labels of all landed rows that say exactly what the silver row says."""
    found = candidates(landed, keep=["indicator_id", "ingestion_ts", "source"])
    same = found.groupBy(*SILVER_COLUMNS).agg(F.array_sort(F.collect_set("source")).alias("sources"))
    won = same.groupBy(*SERIES_KEY).agg(F.min(F.struct(selection_order(same).alias("row"), "sources")).alias("w"))
    return won.select(*[F.col("w.row")[c].alias(c) for c in SILVER_COLUMNS], "w.sources")


def kpi_lineage(landed: DataFrame) -> DataFrame:
    """Per gold row and KPI that is not NULL, one row per observation it rests on: the reported figure
    alone where there is one, else the levels it was computed from, for growth also those of the
    previous gold row's year."""
    silver = stored(sourced_silver(landed), "sourced-silver")
    rows = gold_metrics(silver.drop("sources")).withColumn("previous", F.lag("year").over(country_order()))

    def inputs(kpi: str, reported: str, reported_id: str, levels: list[str], years: list[str]) -> F.Column:
        one = lambda i, y: F.struct(F.lit(kpi).alias("kpi"), F.lit(i).alias("indicator_id"), F.col(y).alias("input_year"))
        computed = F.array(*[one(i, y) for i in levels for y in years])
        basis = F.when(F.col(reported).isNotNull(), F.array(one(reported_id, "year"))).otherwise(computed)
        return F.when(F.col(kpi).isNotNull(), basis).otherwise(F.slice(basis, 1, 0))

    every = [inputs(*PER_CAPITA, ["year"]), *(inputs(*g, ["year", "previous"]) for g in GROWTHS)]
    used = rows.select(*GOLD_KEY, F.inline(F.concat(*every)))
    observed = silver.select(
        "indicator_id", "country_iso3", F.col("year").alias("input_year"), F.col("value").alias("input_value"), "ingestion_ts", "sources"
    )
    return used.join(observed, ["indicator_id", "country_iso3", "input_year"]).select(
        *GOLD_KEY, "kpi", "indicator_id", "input_year", "input_value", "ingestion_ts", "sources"
    )
