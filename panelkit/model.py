"""Schemas, the default indicator preset and shared column lists."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five default series and the gold column each one fills, in gold column order.
DEFAULT_INDICATORS: dict[str, str] = {
    "NY.GDP.MKTP.CD": "gdp_current_usd",
    "NY.GDP.MKTP.KD.ZG": "gdp_growth_pct_ind",
    "NY.GDP.PCAP.CD": "gdp_per_capita_ind",
    "SP.POP.GROW": "population_growth_pct_ind",
    "SP.POP.TOTL": "population_total",
}
POPULATION_ID = "SP.POP.TOTL"
GDP_ID = "NY.GDP.MKTP.CD"

# Page size a fetch run uses when it leaves it unset, and its default year window.
DEFAULT_PER_PAGE = 20000
DEFAULT_YEARS_BACK = 30

# Label of rows landed by the fetch jobs when a run names none.
DEFAULT_SOURCE_LABEL = "indicator-feed"

LANDED_SCHEMA = StructType(
    [
        StructField("payload", StringType()),
        StructField("indicator_id", StringType()),
        StructField("source", StringType()),
        StructField("ingestion_ts", TimestampType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]

SILVER_SCHEMA = StructType(
    [
        StructField("indicator_id", StringType()),
        StructField("indicator_code", StringType()),
        StructField("indicator_name", StringType()),
        StructField("country_code2", StringType()),
        StructField("country_name", StringType()),
        StructField("country_iso3", StringType()),
        StructField("year", IntegerType()),
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
        StructField("obs_status", StringType()),
        StructField("decimal", IntegerType()),
        StructField("ingestion_ts", TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SERIES_KEY = ["indicator_id", "country_iso3", "year"]

GOLD_KEY = ["country_iso3", "country_name", "year"]
GOLD_DERIVED = [
    "gdp_per_capita",
    "population_yoy_growth_calc",
    "gdp_yoy_growth_calc",
    "population_yoy_growth",
    "gdp_yoy_growth",
]
GOLD_COLUMNS = GOLD_KEY + list(DEFAULT_INDICATORS.values()) + GOLD_DERIVED
GOLD_SCHEMA = StructType(
    [
        StructField("country_iso3", StringType()),
        StructField("country_name", StringType()),
        StructField("year", IntegerType()),
    ]
    + [StructField(c, DoubleType()) for c in GOLD_COLUMNS[3:]]
)

# The eight fields of an observation record, in record order.
OBSERVATION_FIELDS = [
    "indicator",
    "country",
    "countryiso3code",
    "date",
    "value",
    "unit",
    "obs_status",
    "decimal",
]

FEED_PAGES_COLUMNS = [
    "page_fetch_id",
    "run_id",
    "request_no",
    "indicator_id",
    "page",
    "per_page",
    "attempt",
    "fetched_at",
    "http_status",
    "body",
]
