"""Landed JSON records -> typed, validated, deduplicated silver observations.

The pipeline is: parse each payload once (``from_json``), flatten it to typed columns, keep
rows with a three-letter code and an integer year (the *candidates*), then keep one candidate
per series key under a total order (the *selection rule*).

The selection is an aggregate (``min`` over an ordering struct), not a window: Spark reduces
each key map-side before the shuffle, so a key delivered by every load, or a load appended
many times, never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.json import is_json_object, json_field_text, json_int, json_number, parse_json_record
from panelkit.functions.values import ASCII_DIGITS, ISO3_PATTERN
from panelkit.model import SERIES_KEY, SILVER_COLUMNS

# Columns that break ties after load time and value, in silver column order.
TIEBREAK_COLUMNS = [
    "indicator_code",
    "indicator_name",
    "country_code2",
    "country_name",
    "unit",
    "obs_status",
    "decimal",
]


def flatten_records(landed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each payload once and lift its fields to typed columns.

    Adds ``is_object`` (the payload is a JSON object), ``date_text`` (the raw period) and the
    silver columns except ``year``. ``keep`` names landed columns carried through unchanged
    (default: ``indicator_id`` and ``ingestion_ts``).
    """
    keep = keep if keep is not None else ["indicator_id", "ingestion_ts"]
    # inline(array(struct)) makes the parsed struct one column that filters above cannot
    # re-inline, so each payload is parsed exactly once.
    parsed = landed.select(
        *keep,
        F.inline(F.array(F.struct(parse_json_record(F.col("payload")).alias("rec")))),
    )
    r = F.col("rec")
    return parsed.select(
        *keep,
        is_json_object(r).alias("is_object"),
        json_field_text(r["indicator"], "id").alias("indicator_code"),
        json_field_text(r["indicator"], "value").alias("indicator_name"),
        json_field_text(r["country"], "id").alias("country_code2"),
        json_field_text(r["country"], "value").alias("country_name"),
        r["countryiso3code"].alias("country_iso3"),
        r["date"].alias("date_text"),
        json_number(r["value"]).alias("value"),
        r["unit"].alias("unit"),
        r["obs_status"].alias("obs_status"),
        json_int(r["decimal"]).alias("decimal"),
    )


def code_ok(code: Column) -> Column:
    """Exactly three Unicode letters, any case, nothing trimmed."""
    return F.coalesce(code.rlike(ISO3_PATTERN), F.lit(False))


def year_of(date_text: Column) -> Column:
    """The period as an int when it is ASCII digits that fit a 32-bit integer, else NULL."""
    return F.when(date_text.rlike(ASCII_DIGITS), date_text.try_cast("int"))


def rejection_reason(flat: DataFrame) -> Column:
    """First rule a flattened row breaks ('not_object', 'bad_country_code', 'bad_year'), or NULL."""
    return (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(~code_ok(F.col("country_iso3")), F.lit("bad_country_code"))
        .when(year_of(F.col("date_text")).isNull(), F.lit("bad_year"))
    )


def candidates(landed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Silver candidates: rows whose payload is an object with a valid code and year.

    Output columns are the silver columns (plus any extra ``keep`` columns), before
    deduplication.
    """
    keep = keep if keep is not None else ["indicator_id", "ingestion_ts"]
    flat = flatten_records(landed, keep)
    out = flat.where(F.col("is_object") & code_ok(F.col("country_iso3"))).withColumn(
        "year", year_of(F.col("date_text"))
    )
    out = out.where(F.col("year").isNotNull())
    extra = [c for c in keep if c not in SILVER_COLUMNS]
    return out.select(*SILVER_COLUMNS, *extra)


def selection_order(df: DataFrame, carry: list[str] = SILVER_COLUMNS) -> Column:
    """Ordering struct whose minimum is the winning candidate of a key.

    Latest ingestion_ts first (NULL oldest), then larger value (NaN highest, NULL lowest),
    then the smallest remaining columns in column order, byte order, NULL last. The columns that
    break ties, and those of ``carry``, are fields under their own names, each held once: this struct
    is what an aggregate keeps and shuffles for every key.
    """
    ts = F.col("ingestion_ts")
    v = F.col("value")
    fields = [
        ts.isNull().alias("k_ts_null"),
        (-F.unix_micros(ts)).alias("k_ts"),
        v.isNull().alias("k_v_null"),
        (~F.isnan(v)).alias("k_v_num"),
        (-v).alias("k_v"),
    ]
    for i, c in enumerate(TIEBREAK_COLUMNS):
        fields.append(F.col(c).isNull().alias(f"k{i}_null"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields, *[F.col(c).alias(c) for c in carry if c not in TIEBREAK_COLUMNS])


def pick_winners(cands: DataFrame, keys: list[str]) -> DataFrame:
    """One candidate per ``keys`` under the selection rule, as silver columns (plus keys)."""
    order = selection_order(cands, [c for c in SILVER_COLUMNS if c not in keys])
    won = cands.groupBy(*keys).agg(F.min(order).alias("w"))
    extra = [k for k in keys if k not in SILVER_COLUMNS]
    return won.select(*[F.col(c) if c in keys else F.col("w")[c].alias(c) for c in SILVER_COLUMNS], *extra)


def silver_observations(landed: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate landed rows: one row per (indicator_id, country_iso3,
    year), the newest load winning. Columns in silver order."""
    return pick_winners(candidates(landed), SERIES_KEY).select(*SILVER_COLUMNS)
