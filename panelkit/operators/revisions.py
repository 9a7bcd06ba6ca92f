"""Vintage history of series values across loads.

A *load* is one ``ingestion_ts``; rows with a NULL time form one load, the oldest. The *load
value* of a key is the value the silver selection rule picks among that load's candidates.
Per-load winners are chosen with a map-side-combined aggregate; the windows that follow
see at most one row per key and load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.values import is_finite, is_reported, same_value
from panelkit.model import SERIES_KEY, SILVER_COLUMNS
from panelkit.operators.gold import gold_kpis_latest, gold_metrics
from panelkit.operators.silver import candidates, pick_winners, selection_order, silver_observations
from panelkit.session import stored

def _load_order() -> list:
    """Loads in time order, the NULL-time load first."""
    return [F.col("ingestion_ts").asc_nulls_first()]


def load_values(cands: DataFrame) -> DataFrame:
    """One row per (key, load) with its load value and whether it is the key's first load
    or differs from the previous load having the key."""
    per_load = pick_winners(cands, SERIES_KEY + ["ingestion_ts"]).select(*SERIES_KEY, "ingestion_ts", "value")
    w = Window.partitionBy(*SERIES_KEY).orderBy(*_load_order())
    prev = F.lag("value").over(w)
    first = F.row_number().over(w) == 1
    return per_load.select(
        *SERIES_KEY,
        "ingestion_ts",
        "value",
        prev.alias("previous_value"),
        first.alias("is_first"),
    ).withColumn("is_change", F.col("is_first") | ~same_value(F.col("value"), F.col("previous_value")))


def revision_history(cands: DataFrame) -> DataFrame:
    """Per key, each load that first delivered or changed its value, numbered from 1."""
    changes = load_values(cands).where(F.col("is_change"))
    w = Window.partitionBy(*SERIES_KEY).orderBy(*_load_order())
    return changes.select(
        *SERIES_KEY,
        F.row_number().over(w).cast("int").alias("revision_no"),
        "ingestion_ts",
        "value",
        F.when(~F.col("is_first"), F.col("previous_value")).alias("previous_value"),
    )


def silver_scd2(history: DataFrame) -> DataFrame:
    """Validity intervals of each key's values: [valid_from, valid_to), current when open."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("revision_no")
    nxt = F.lead("ingestion_ts").over(w)
    last = F.lead("revision_no").over(w).isNull()
    return history.select(
        *SERIES_KEY,
        "revision_no",
        "value",
        F.col("ingestion_ts").alias("valid_from"),
        F.when(~last, nxt).alias("valid_to"),
        last.alias("is_current"),
    )


def load_change_log(cands: DataFrame) -> DataFrame:
    """Per (load, indicator): keys delivered, first seen, revised, and unchanged."""
    lv = load_values(cands)
    revised = ~F.col("is_first") & F.col("is_change")
    return lv.groupBy("ingestion_ts", "indicator_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("is_first"), 1)).alias("new_keys"),
        F.count(F.when(revised, 1)).alias("revised_keys"),
        F.count(F.when(~F.col("is_change"), 1)).alias("unchanged_keys"),
    )


def revision_magnitude(history: DataFrame) -> DataFrame:
    """Per (indicator, year): revisions after the first release, keys revised, and the mean
    absolute relative revision."""
    rev = history.where(F.col("revision_no") >= 2)
    v, p = F.col("value"), F.col("previous_value")
    rel = F.when(is_reported(v) & is_reported(p) & (p != 0), F.abs(v - p) / F.abs(p))
    return rev.groupBy("indicator_id", "year").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("country_iso3").alias("revised_keys"),
        F.avg(rel).alias("mean_abs_rel_revision"),
    )


def first_release_vs_latest(history: DataFrame) -> DataFrame:
    """Per key: the first delivered value against the current one."""
    n = F.col("revision_no")
    out = history.groupBy(*SERIES_KEY).agg(
        F.min_by(F.struct(F.col("ingestion_ts").alias("ts"), F.col("value").alias("v")), n).alias("first"),
        F.max_by("value", n).alias("latest_value"),
        F.count(F.lit(1)).alias("n"),
    )
    fv, lv = F.col("first.v"), F.col("latest_value")
    rel = F.when(is_reported(fv) & is_reported(lv) & (fv != 0), (lv - fv) / F.abs(fv))
    return out.select(
        *SERIES_KEY,
        F.col("first.ts").alias("first_ingestion_ts"),
        fv.alias("first_value"),
        "latest_value",
        (F.col("n") - 1).cast("int").alias("revisions"),
        rel.alias("rel_change"),
    )


def landed_as_of(landed: DataFrame, cutoff) -> DataFrame:
    """Landed rows loaded at or before ``cutoff``, and rows with no load time."""
    ts = F.col("ingestion_ts")
    return landed.where(ts.isNull() | (ts <= F.lit(cutoff).cast("timestamp")))


def silver_as_of(landed: DataFrame, cutoff) -> DataFrame:
    """Silver as it stood at ``cutoff``."""
    return silver_observations(landed_as_of(landed, cutoff))


KPI_COMPARED = ["year", "gdp_per_capita", "population_yoy_growth", "gdp_yoy_growth"]


def silver_now_and_as_of(landed: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Silver today and as of ``cutoff`` from one parse and one shuffle.

    A single aggregate picks, per key, the winner of the loads by the cutoff and that of the later ones,
    which prevails where there is one. The winners are written once: two queries over the aggregate
    would each need other columns of it, and so parse and shuffle all landed rows again."""
    cands = candidates(landed)
    rest = [c for c in SILVER_COLUMNS if c not in SERIES_KEY]
    order = selection_order(cands, rest)
    ts = F.col("ingestion_ts")
    early = ts.isNull() | (ts <= F.lit(cutoff).cast("timestamp"))
    won = cands.groupBy(*SERIES_KEY).agg(
        F.min(F.when(early, order)).alias("then"), F.min(F.when(early, None).otherwise(order)).alias("later")
    )
    row = lambda w: F.when(w.isNotNull(), F.struct(*[w[c].alias(c) for c in rest]))
    sides = won.select(*SERIES_KEY, row(F.coalesce("later", "then")).alias("now"), row(F.col("then")).alias("then"))
    sides = stored(sides, "silver-now-and-as-of")
    side = lambda w: [F.col(c) if c in SERIES_KEY else F.col(w)[c].alias(c) for c in SILVER_COLUMNS]
    return sides.select(*side("now")), sides.where(F.col("then").isNotNull()).select(*side("then"))


def kpi_changes_since_cutoff(landed: DataFrame, cutoff) -> DataFrame:
    """Latest KPIs as of ``cutoff`` against today's, per (country, name); changed pairs only."""
    keys = ["country_iso3", "country_name"]
    now, then = silver_now_and_as_of(landed, cutoff)
    before = gold_kpis_latest(gold_metrics(then)).select(*keys, *KPI_COMPARED)
    after = gold_kpis_latest(gold_metrics(now)).select(*keys, *KPI_COMPARED)
    b, a = before.alias("b"), after.alias("a")
    cond = (F.col("b.country_iso3") == F.col("a.country_iso3")) & F.col("b.country_name").eqNullSafe(F.col("a.country_name"))
    j = b.join(a, cond, "full")
    changed = None
    for c in KPI_COMPARED:
        d = ~same_value(F.col(f"b.{c}"), F.col(f"a.{c}"))
        changed = d if changed is None else changed | d
    one_sided = F.col("b.country_iso3").isNull() | F.col("a.country_iso3").isNull()
    return j.where(changed | one_sided).select(
        F.coalesce(F.col("b.country_iso3"), F.col("a.country_iso3")).alias("country_iso3"),
        F.when(F.col("b.country_iso3").isNotNull(), F.col("b.country_name")).otherwise(F.col("a.country_name")).alias(
            "country_name"
        ),
        F.col("b.year").alias("year_before"),
        F.col("a.year").alias("year_after"),
        F.col("b.gdp_per_capita").alias("gdp_per_capita_before"),
        F.col("a.gdp_per_capita").alias("gdp_per_capita_after"),
        F.col("b.population_yoy_growth").alias("population_yoy_growth_before"),
        F.col("a.population_yoy_growth").alias("population_yoy_growth_after"),
        F.col("b.gdp_yoy_growth").alias("gdp_yoy_growth_before"),
        F.col("a.gdp_yoy_growth").alias("gdp_yoy_growth_after"),
    )


def revision_alerts(cands: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Keys whose newest load moved the value by more than ``threshold``, relative to the load
    before it. Every move away from 0 counts; its relative change is NULL."""
    per_load = pick_winners(cands, SERIES_KEY + ["ingestion_ts"])
    w = Window.partitionBy(*SERIES_KEY).orderBy(*_load_order())
    steps = per_load.select(
        *SERIES_KEY,
        "ingestion_ts",
        F.lag("value").over(w).alias("previous_value"),
        "value",
        F.lead(F.lit(True)).over(w).isNull().alias("is_newest"),
    )
    value, previous = F.col("value"), F.col("previous_value")
    moved = F.abs(value - previous) > threshold * F.abs(previous)
    alerts = steps.where(F.col("is_newest") & is_finite(value) & is_finite(previous) & moved)
    return alerts.select(
        *SERIES_KEY,
        "ingestion_ts",
        "previous_value",
        "value",
        F.try_divide(value - previous, F.abs(previous)).alias("relative_change"),
    )
