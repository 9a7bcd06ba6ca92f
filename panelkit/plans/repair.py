"""Repair landed rows that were filed under an indicator id typed in the wrong case."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.json import INDICATOR_ONLY_DDL, json_field_text, parse_json_record
from panelkit.functions.values import same_value
from panelkit.model import LANDED_COLUMNS, SERIES_KEY
from panelkit.operators.gold import gold_kpis_latest, gold_metrics
from panelkit.operators.silver import pick_winners
from panelkit.plans.refresh import replace_series, update_silver
from panelkit.session import stored
from panelkit.sources.layers import Layers


def folded(indicator_id: Column) -> Column:
    """The id with a-z in upper case; other letters stay."""
    return F.translate(indicator_id, string.ascii_lowercase, string.ascii_uppercase)


def landed_ids(landed: DataFrame) -> DataFrame:
    """(indicator_id, ingestion_ts, payload_id, row_count): the landed rows of each id and load, by the
    indicator id that their payloads carry."""
    code = json_field_text(parse_json_record(F.col("payload"), INDICATOR_ONLY_DDL)["indicator"], "id")
    return landed.groupBy("indicator_id", "ingestion_ts", code.alias("payload_id")).agg(F.count(F.lit(1)).alias("row_count"))


def right_spellings(ids: DataFrame) -> DataFrame:
    """(folded, spelling): for ids equal but for the case of A-Z, the one that most of their payloads
    carry, ties to the smallest. Ids whose payloads carry no such id are left out. For ``ids`` see
    ``landed_ids``."""
    found = ids.select(folded(F.col("indicator_id")).alias("folded"), F.col("payload_id").alias("spelling"), "row_count")
    same = found.where(folded(F.col("spelling")) == F.col("folded"))
    counts = same.groupBy("folded", "spelling").agg(F.sum("row_count").alias("count"))
    return counts.groupBy("folded").agg(F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias("spelling"))


def repair_indicator_ids(layers: Layers) -> DataFrame:
    """Give every landed row the right spelling of its indicator id, and bring all layers to that state.

    Only loads that hold a wrong id are read again and written anew. ``id_repairs`` keeps each replaced
    spelling with its number of rows. One row per silver key that was added, removed or changed."""
    update_silver(layers)
    landed = layers.read("landed")
    ids = stored(landed_ids(landed), "ids")
    spellings = right_spellings(ids).withColumnRenamed("folded", "key")
    wrong = stored(
        ids.join(spellings, folded(F.col("indicator_id")) == F.col("key")).where("indicator_id != spelling").drop("key"),
        "wrong-ids",
    )
    repairs = wrong.groupBy("indicator_id", "spelling").agg(F.sum("row_count").alias("row_count"))
    repairs = stored(repairs, "id-repairs")
    layers.create("id_repairs", repairs.schema)
    layers.append("id_repairs", repairs)

    # Series that gain or lose rows: one row each.
    series = stored(repairs.select(F.explode(F.array("indicator_id", "spelling")).alias("indicator_id")).distinct(), "series")
    before = stored(layers.silver().join(series, "indicator_id", "left_semi"), "before")
    if not series.isEmpty():
        layers.replace_partitions("landed", respelled(landed.where(in_loads_of(wrong)), repairs).select(*LANDED_COLUMNS))
        # Each silver row is the best of its old series, so the best of these are the new series.
        replace_series(layers, series, pick_winners(respelled(before, repairs), SERIES_KEY))
        metrics = layers.replace("gold_metrics", gold_metrics(layers.silver()))
        layers.replace("gold_latest", gold_kpis_latest(metrics))
    return silver_differences(before, layers.silver().join(series, "indicator_id", "left_semi"))


def in_loads_of(rows: DataFrame) -> Column:
    """Whether a landed row belongs to a load of ``rows``. As a condition on the load time alone, it
    spares Spark from opening the other loads."""
    times = [r[0] for r in rows.select(F.unix_micros("ingestion_ts")).distinct().collect()]  # one for each load
    known = F.coalesce(F.unix_micros("ingestion_ts").isin([us for us in times if us is not None]), F.lit(False))
    return known | F.col("ingestion_ts").isNull() if None in times else known


def respelled(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``rows`` with the right spelling of their indicator ids."""
    return rows.join(repairs.select("indicator_id", "spelling"), "indicator_id", "left").withColumn(
        "indicator_id", F.coalesce("spelling", "indicator_id")
    )


def silver_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys that only one side has, or whose value or load time differs, with both sides."""
    old = before.select(*SERIES_KEY, F.struct("value", "ingestion_ts").alias("b"))
    new = after.select(*SERIES_KEY, F.struct("value", "ingestion_ts").alias("a"))
    b, a = F.col("b"), F.col("a")
    same = same_value(b["value"], a["value"]) & b["ingestion_ts"].eqNullSafe(a["ingestion_ts"])
    outcome = F.when(b.isNull(), "added").when(a.isNull(), "removed").when(~same, "changed")
    out = old.join(new, SERIES_KEY, "full").select(
        *SERIES_KEY,
        outcome.alias("outcome"),
        b["value"].alias("value_before"),
        a["value"].alias("value_after"),
        b["ingestion_ts"].alias("ingestion_ts_before"),
        a["ingestion_ts"].alias("ingestion_ts_after"),
    )
    return out.where("outcome IS NOT NULL")
