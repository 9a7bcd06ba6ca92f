"""Silver as text files for spreadsheets: one line per series, one column per year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.coverage import country_dimension, indicator_dimension

FIRST_YEAR, LAST_YEAR = 1995, 2024

# Quotes are doubled inside quoted text, white space is kept, and an empty text differs from a NULL.
CSV = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def wide_years(silver: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per indicator and economy with a silver row in these years, under their current names."""
    years = [F.max(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}") for y in range(first, last + 1)]
    wide = silver.where(F.col("year").between(first, last)).groupBy("indicator_id", "country_iso3").agg(*years)
    indicators = indicator_dimension(silver).select("indicator_id", "indicator_name")
    countries = country_dimension(silver).select("country_iso3", "country_name")
    named = wide.join(indicators, "indicator_id", "left").join(countries, "country_iso3", "left")
    return named.select("indicator_id", "indicator_name", "country_iso3", "country_name", *wide.columns[2:])


def written_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as comma-separated text files that start with the column names; return them read back."""
    df.write.options(**CSV).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV).csv(path)
