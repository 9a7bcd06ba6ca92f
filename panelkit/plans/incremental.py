"""Incremental maintenance: merge one new load into silver, refresh gold only for the
countries it touched, summarise a load before landing it, and compact the landed history.

Each step touches the new load plus the current silver (one row per key), never the whole
landed history, which is what keeps a daily refresh cheap once the history is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.values import same_value
from panelkit.model import LANDED_COLUMNS, SERIES_KEY, SILVER_COLUMNS
from panelkit.operators.gold import gold_kpis_latest, gold_metrics
from panelkit.operators.silver import candidates, pick_winners, selection_order, silver_observations


def merge_into_silver(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Silver after upserting the candidates of ``new_rows`` under the selection rule.

    A silver row is the winner of its key so far, so the winner of (existing row, new
    candidates) is the winner over all history plus the new load."""
    cands = candidates(new_rows).select(*SILVER_COLUMNS)
    return pick_winners(existing.select(*SILVER_COLUMNS).unionByName(cands), SERIES_KEY).select(*SILVER_COLUMNS)


def touched_by_load(old_silver: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Touched countries, comparing only the keys the new load delivers."""
    cands = candidates(new_rows)
    keys = cands.select(*SERIES_KEY).distinct()
    incoming = pick_winners(
        old_silver.join(keys, SERIES_KEY, "left_semi").select(*SILVER_COLUMNS).unionByName(cands.select(*SILVER_COLUMNS)),
        SERIES_KEY,
    )
    old_keys = old_silver.join(keys, SERIES_KEY, "left_semi")
    o = old_keys.select(*SERIES_KEY, F.col("value").alias("ov"), F.col("country_name").alias("on"), F.lit(True).alias("had"))
    j = incoming.select(*SERIES_KEY, "value", "country_name").join(o, SERIES_KEY, "left")
    touched = F.col("had").isNull() | ~same_value(F.col("value"), F.col("ov")) | ~same_value(F.col("country_name"), F.col("on"))
    return j.where(touched).select("country_iso3").distinct()


def refresh_gold_for(old_gold: DataFrame, new_silver: DataFrame, touched: DataFrame) -> DataFrame:
    """Gold with the touched countries' rows rebuilt from ``new_silver`` and every other row
    kept as it was. Gold rows of a country depend only on that country's silver rows."""
    rebuilt = gold_metrics(new_silver.join(touched, "country_iso3", "left_semi"))
    kept = old_gold.join(touched, "country_iso3", "left_anti")
    return kept.unionByName(rebuilt)


def refresh_latest_for(old_latest: DataFrame, new_gold: DataFrame, touched: DataFrame) -> DataFrame:
    """Latest KPIs with the touched countries recomputed."""
    rebuilt = gold_kpis_latest(new_gold.join(touched, "country_iso3", "left_semi"))
    return old_latest.join(touched, "country_iso3", "left_anti").unionByName(rebuilt)


def incoming_change_summary(current_silver: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per indicator: keys of the new load that are new, revised or unchanged against the
    current silver."""
    incoming = silver_observations(new_rows).select(*SERIES_KEY, F.col("value").alias("nv"))
    cur = current_silver.select(*SERIES_KEY, F.col("value").alias("cv"), F.lit(True).alias("has"))
    j = incoming.join(cur, SERIES_KEY, "left")
    new = F.col("has").isNull()
    revised = ~new & ~same_value(F.col("nv"), F.col("cv"))
    return j.groupBy("indicator_id").agg(
        F.count(F.when(new, 1)).alias("new_keys"),
        F.count(F.when(revised, 1)).alias("revised_keys"),
        F.count(F.when(~new & ~revised, 1)).alias("unchanged_keys"),
    )


def compact_landed(landed: DataFrame) -> DataFrame:
    """The landed rows silver still needs: for each key, one row yielding its winning
    candidate. Silver over the result equals silver over ``landed``."""
    cands = candidates(landed, keep=LANDED_COLUMNS)
    carried = selection_order(cands, ["payload", "source", "ingestion_ts"])
    won = cands.groupBy(*SERIES_KEY).agg(F.min(carried).alias("w"))
    return won.select(
        F.col("w.payload").alias("payload"),
        "indicator_id",
        F.col("w.source").alias("source"),
        F.col("w.ingestion_ts").alias("ingestion_ts"),
    ).select(*LANDED_COLUMNS)
