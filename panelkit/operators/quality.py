"""Audits of the landed records: raw JSON types, rule checks, rejects and load anomalies.

These read the raw payloads. Rules that depend on the JSON *type* of a field (a string
"12.5" versus the number 12.5) parse that field as ``variant``; a payload that is not a JSON
object is recognised through Spark's corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.json import (
    INDICATOR_ONLY_DDL,
    RAW_TYPES_DDL,
    is_json_object,
    json_field_text,
    json_type,
    json_value_text,
    one_json_value,
    parse_json_record,
    value_type_ok,
)
from panelkit.functions.values import ANY_DIGITS, ISO3_PATTERN, is_reported, text_to_double
from panelkit.model import LANDED_COLUMNS, OBSERVATION_FIELDS
from panelkit.operators.silver import flatten_records, rejection_reason


def _parsed(landed: DataFrame, ddl: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the payload parsed once against ``ddl`` as column ``r``."""
    return landed.select(*keep, F.inline(F.array(F.struct(parse_json_record(F.col("payload"), ddl).alias("r")))))


def flag_numeric_value(landed: DataFrame) -> DataFrame:
    """Per landed row: whether its raw value is a number, null, a boolean or absent."""
    p = _parsed(landed, RAW_TYPES_DDL, ["payload", "indicator_id", "ingestion_ts"])
    ok = is_json_object(F.col("r")) & value_type_ok(F.col("r.value"))
    return p.select("payload", "indicator_id", "ingestion_ts", F.coalesce(ok, F.lit(False)).alias("value_ok"))


def validate_observations(landed: DataFrame) -> DataFrame:
    """Per landed row: the code, year and value rules on its raw JSON, and their AND."""
    p = _parsed(landed, RAW_TYPES_DDL, ["payload", "indicator_id", "ingestion_ts"])
    obj = is_json_object(F.col("r"))
    code, date = F.col("r.countryiso3code"), F.col("r.date")
    code_ok = (json_type(code) == "STRING") & F.try_variant_get(code, "$", "string").rlike(ISO3_PATTERN)
    year_ok = (json_type(date) == "STRING") & F.try_variant_get(date, "$", "string").rlike(ANY_DIGITS)
    value_ok = value_type_ok(F.col("r.value"))
    out = p.select(
        "payload",
        "indicator_id",
        "ingestion_ts",
        F.coalesce(obj & code_ok, F.lit(False)).alias("code_ok"),
        F.coalesce(obj & year_ok, F.lit(False)).alias("year_ok"),
        F.coalesce(obj & value_ok, F.lit(False)).alias("value_ok"),
    )
    return out.withColumn("is_valid", F.col("code_ok") & F.col("year_ok") & F.col("value_ok"))


def coerce_numeric(landed: DataFrame) -> DataFrame:
    """Per landed object row: the raw value as text and that text read as a number."""
    p = _parsed(landed, "value variant", ["payload", "indicator_id", "ingestion_ts"])
    out = p.where(is_json_object(F.col("r"))).select(
        "payload", "indicator_id", "ingestion_ts", json_value_text(F.col("payload"), F.col("r.value")).alias("value_raw")
    )
    return out.withColumn("value_num", text_to_double(F.col("value_raw")))


def rejected_observations(landed: DataFrame) -> DataFrame:
    """Landed rows that give no silver candidate, each with the first rule it breaks."""
    flat = flatten_records(landed, keep=LANDED_COLUMNS)
    return flat.select(*LANDED_COLUMNS, rejection_reason(flat).alias("reason")).where(F.col("reason").isNotNull())


def validation_summary(landed: DataFrame, silver: DataFrame) -> DataFrame:
    """Per requested indicator: landed rows kept and rejected by each silver rule."""
    flat = flatten_records(landed, keep=["indicator_id"])
    reason = rejection_reason(flat)
    counts = flat.select("indicator_id", reason.alias("reason")).groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("reason") == "not_object", 1)).alias("not_object"),
        F.count(F.when(F.col("reason") == "bad_country_code", 1)).alias("bad_country_code"),
        F.count(F.when(F.col("reason") == "bad_year", 1)).alias("bad_year"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("passed"),
    )
    per_silver = silver.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    out = counts.join(per_silver, "indicator_id", "left")
    return out.select(*counts.columns, F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint").alias("silver_rows"))


def payload_shape_drift(landed: DataFrame) -> DataFrame:
    """Top-level keys found in landed object payloads, plus the eight expected ones, with
    how many object rows carry each.

    Each object row contributes its distinct keys and one NULL marker, so a single aggregate
    counts rows per key and, under the marker, all object rows.
    """
    keys = F.map_keys(one_json_value(F.col("payload"), "map<string, string>"))
    objs = landed.select(keys.alias("keys")).where(F.col("keys").isNotNull())
    marked = F.concat(F.array_distinct("keys"), F.array(F.lit(None).cast("string")))
    counts = objs.select(F.explode(marked).alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("n"))
    objects = F.coalesce(counts.where(F.col("field").isNull()).agg(F.max("n")).scalar(), F.lit(0))
    expected = landed.sparkSession.createDataFrame([(k, True) for k in OBSERVATION_FIELDS], "field string, expected boolean")
    named = counts.where(F.col("field").isNotNull()).join(expected, "field", "full")
    rows_with = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return named.select(
        "field",
        F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        rows_with.alias("rows_with"),
        (objects - rows_with).alias("rows_without"),
    )


def indicator_id_mismatches(landed: DataFrame) -> DataFrame:
    """(requested id, payload id) pairs that differ, with row counts and load time span."""
    p = _parsed(landed, INDICATOR_ONLY_DDL, ["indicator_id", "ingestion_ts"])
    rows = p.where(is_json_object(F.col("r"))).select(
        "indicator_id", json_field_text(F.col("r.indicator"), "id").alias("indicator_code"), "ingestion_ts"
    )
    diff = rows.where(F.col("indicator_code").isNull() | (F.col("indicator_code") != F.col("indicator_id")))
    return diff.groupBy("indicator_id", "indicator_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
    )


def country_name_variants(cands: DataFrame) -> DataFrame:
    """Country codes seen under two or more names, with the newest load's name."""
    named = cands.where(F.col("country_name").isNotNull()).select("country_iso3", "country_name", "ingestion_ts")
    ts = F.col("ingestion_ts")
    per_name = named.groupBy("country_iso3", "country_name").agg(
        F.min(F.struct(ts.isNull().alias("a"), (-F.unix_micros(ts)).alias("b"))).alias("newest")
    )
    order = F.struct(F.col("newest.a"), F.col("newest.b"), F.col("country_name"))
    out = per_name.groupBy("country_iso3").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("country_name")).alias("names"),
        F.min(order).alias("latest"),
    )
    return out.where(F.col("name_count") >= 2).select(
        "country_iso3", "name_count", "names", F.col("latest.country_name").alias("latest_name")
    )


def same_load_conflicts(cands: DataFrame) -> DataFrame:
    """Series keys that one load delivered more than once with different values."""
    v = F.col("value")
    rows = cands.where(F.col("ingestion_ts").isNotNull())
    out = rows.groupBy("indicator_id", "country_iso3", "year", "ingestion_ts").agg(
        F.count(F.lit(1)).alias("candidates"),
        (F.count_distinct(v) + F.max(v.isNull().cast("int"))).alias("distinct_values"),
        F.min(F.when(is_reported(v), v)).alias("min_value"),
        F.max(F.when(is_reported(v), v)).alias("max_value"),
    )
    return out.where((F.col("candidates") >= 2) & (F.col("distinct_values") >= 2))


# Exact duplicates stated as SQL over a ``raw_observations`` view, used to check
# ``exact_duplicate_rows``. GROUP BY treats NULLs as equal, as the query requires.
EXACT_DUPLICATE_ROWS_SQL = """
SELECT payload, indicator_id, source, ingestion_ts, count(*) AS copies
FROM raw_observations
GROUP BY payload, indicator_id, source, ingestion_ts
HAVING count(*) >= 2
"""


def exact_duplicate_rows(landed: DataFrame) -> DataFrame:
    """Landed rows written more than once, with their number of copies.

    One aggregate over whole rows: each row is shuffled once at most, however many are repeated.
    """
    out = landed.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return out.where(F.col("copies") >= 2)


def load_summary(landed: DataFrame) -> DataFrame:
    """Per (ingestion_ts, source): rows, distinct requested ids, and JSON object rows."""
    p = _parsed(landed, INDICATOR_ONLY_DDL, ["indicator_id", "source", "ingestion_ts"])
    return p.groupBy("ingestion_ts", "source").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("indicator_id").alias("indicators"),
        F.count(F.when(is_json_object(F.col("r")), 1)).alias("object_rows"),
    )
