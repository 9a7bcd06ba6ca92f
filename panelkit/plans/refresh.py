"""The scheduled refresh: land complete fetch runs, bring silver and gold up to date, publish KPIs.

Stages run in order inside one Spark application, and each reads the table that the one before wrote:

1. land      append the records of complete fetch runs as one load at time T (skipped when that load
             is there, so a restart lands nothing twice)
2. silver    merge the loads that silver lacks, whoever landed them; rebuild it from the whole landed
             table when it has none, or when rows were taken out
3. gold      pivot, fallbacks and growth from silver
4. latest    each country's rows at its greatest year
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.model import SERIES_KEY, SILVER_COLUMNS
from panelkit.operators.gold import gold_kpis_latest, gold_metrics
from panelkit.operators.silver import candidates, pick_winners, silver_observations
from panelkit.plans.incremental import merge_into_silver, refresh_gold_for, refresh_latest_for
from panelkit.session import stored
from panelkit.sources.layers import LOADS_SCHEMA, Layers, at_load, series_group
from panelkit.sources.pages import prepare_landing

STAGES = ("land", "silver", "gold_metrics", "gold_latest")


def land_load(layers: Layers, pages: DataFrame, runs: DataFrame, load_ts: dt.datetime) -> None:
    """Land every complete fetch run as one load at ``load_ts``, at most once per load time."""
    if not layers.has_load(load_ts):
        rows, landed = prepare_landing(pages, runs, F.lit(load_ts))
        layers.land(rows, load_ts, landed)


def layer_row_counts(landed: DataFrame, silver: DataFrame, metrics: DataFrame, latest: DataFrame) -> DataFrame:
    """(layer, row_count) for bronze, silver, gold_metrics and gold_latest."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        for name, df in (("bronze", landed), ("silver", silver), ("gold_metrics", metrics), ("gold_latest", latest))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_loads(layers: Layers, new_rows: DataFrame) -> None:
    """Upsert landed rows into silver, rewriting only the groups of series that they touch.

    Other series of these groups are written back as they are, without a search for their best rows."""
    series = stored(new_rows.select("indicator_id").distinct(), "series")
    groups = [r[0] for r in series.select(series_group()).distinct().collect()]
    if groups:
        touched = layers.read("silver").where(F.col("series_group").isin(groups)).select(*SILVER_COLUMNS)
        series = series.withColumnRenamed("indicator_id", "delivered")
        delivered = F.col("indicator_id").eqNullSafe(F.col("delivered"))
        merged = merge_into_silver(touched.join(series, delivered, "left_semi"), new_rows)
        layers.replace_partitions("silver", merged.unionByName(touched.join(series, delivered, "left_anti")))


def update_silver(layers: Layers) -> DataFrame:
    """Bring silver to the state of the whole landed table, and return it.

    ``silver_loads`` tells which loads silver holds, and how many rows of each. Loads with more rows
    now are merged, also when another program inserted them. The table is empty while silver is being
    written, so an update that was stopped ends in a rebuild."""
    landed = layers.read("landed")
    loads = stored(landed.groupBy("ingestion_ts").agg(F.count(F.lit(1)).alias("row_count")), "loads")
    held = layers.read("silver_loads").withColumnRenamed("row_count", "held")
    both = loads.join(held.withColumnRenamed("ingestion_ts", "at"), F.col("ingestion_ts").eqNullSafe(F.col("at")), "full")
    now, then = F.coalesce("row_count", F.lit(0)), F.coalesce("held", F.lit(0))
    changed = both.where(now != then).select(
        F.unix_micros(F.coalesce("ingestion_ts", "at")).alias("us"), (now < then).alias("fewer")
    )
    changes = changed.collect()  # one row per changed load
    rebuild = held.isEmpty() or any(r["fewer"] for r in changes)
    if changes or rebuild:
        layers.replace("silver_loads", layers.spark.createDataFrame([], LOADS_SCHEMA))
        if rebuild:
            layers.replace("silver", silver_observations(landed))
        else:
            times = [r["us"] for r in changes]
            lacking = F.unix_micros("ingestion_ts").isin([us for us in times if us is not None])
            merge_loads(layers, landed.where(lacking | F.col("ingestion_ts").isNull() if None in times else lacking))
        layers.replace("silver_loads", loads)
    return layers.silver()


def publish(layers: Layers, hook: Callable[[str], None] = lambda stage: None) -> DataFrame:
    """Bring silver, gold metrics and latest KPIs to the state of the landed table; return the last."""
    hook("silver")
    silver = update_silver(layers)
    hook("gold_metrics")
    metrics = layers.replace("gold_metrics", gold_metrics(silver))
    hook("gold_latest")
    return layers.replace("gold_latest", gold_kpis_latest(metrics))


def daily_refresh(
    layers: Layers,
    pages: DataFrame,
    runs: DataFrame,
    load_ts: dt.datetime,
    stop_before: Callable[[str], None] | None = None,
    take_over: bool = False,
) -> DataFrame:
    """Run the refresh; return the latest KPI table. ``stop_before(stage)`` is called before
    each stage (a hook for tests that interrupt the refresh). A second refresh of the same tables
    is refused while one runs; for ``take_over`` see ``Layers.exclusive``."""
    hook = stop_before or (lambda stage: None)
    with layers.exclusive(take_over):
        hook("land")
        land_load(layers, pages, runs, load_ts)
        return publish(layers, hook)


HOUR_US = 3_600_000_000


def refresh_day(runs: DataFrame) -> DataFrame:
    """``runs`` with ``refresh_ts``: the first 07:00 UTC after each run started."""
    day, seven = 24 * HOUR_US, 7 * HOUR_US
    days = F.floor((F.unix_micros("started_at") - seven) / day)
    return runs.withColumn("refresh_ts", F.timestamp_micros((days + 1) * day + seven))


def refresh_each_day(layers: Layers, pages: DataFrame, runs: DataFrame, take_over: bool = False) -> DataFrame:
    """One refresh for every day with fetch runs, in order. Finished ones are not repeated, so a stopped
    series is simply called again. One row per refresh: the rows it landed and the rows of the four
    tables after it."""
    dated = refresh_day(runs)
    done = layers.read("refreshes").select("refresh_ts")
    days = dated.select("refresh_ts").distinct().join(done, "refresh_ts", "left_anti")
    for us in sorted(r[0] for r in days.select(F.unix_micros("refresh_ts")).collect()):
        load_ts = dt.datetime.fromtimestamp(us // 1_000_000, dt.timezone.utc)
        due = dated.where(F.unix_micros("refresh_ts") == us).drop("refresh_ts")
        daily_refresh(layers, pages.join(due.select("run_id"), "run_id", "left_semi"), due, load_ts, take_over=take_over)
        rows = {r["layer"]: r["row_count"] for r in refresh_counts(layers).collect()}
        counts = [rows[k] for k in ("bronze", "silver", "gold_metrics", "gold_latest")]
        finished = layers.spark.createDataFrame([(load_ts, layers.load(load_ts).count(), *counts)], layers.read("refreshes").schema)
        layers.append("refreshes", finished.coalesce(1))
    return layers.read("refreshes")


def other_loads_of(layers: Layers, observations: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Landed rows of the indicators in ``observations``, from every load but the one at ``load_ts``."""
    indicators = stored(observations.select("indicator_id").distinct(), "indicators")
    return layers.read("landed").where(~at_load(load_ts)).join(indicators, "indicator_id", "left_semi")


def undo_load(layers: Layers, load_ts: dt.datetime) -> DataFrame:
    """Take back the load at ``load_ts``: its rows leave the landed table for one of their own, and
    silver, gold metrics and latest KPIs become what they were without it.

    Only keys whose silver row came from that load are looked up again in the landed table, and only
    records of their indicators are parsed for it. One row per such key: 'restored' to an older load's
    value, or 'removed'."""
    lost = stored(layers.silver().where(at_load(load_ts)), "lost")
    older = candidates(other_loads_of(layers, lost, load_ts)).join(lost.select(*SERIES_KEY), SERIES_KEY, "left_semi")
    regained = stored(pick_winners(older, SERIES_KEY).select(*SILVER_COLUMNS), "regained")

    loads = stored(layers.read("silver_loads").where(~at_load(load_ts)), "loads")
    layers.replace("silver_loads", layers.spark.createDataFrame([], LOADS_SCHEMA))
    layers.take_out(load_ts)
    groups = [r[0] for r in lost.select(series_group()).distinct().collect()]
    if groups:
        kept = layers.read("silver").where(F.col("series_group").isin(groups) & ~at_load(load_ts)).select(*SILVER_COLUMNS)
        _replace_groups(layers, stored(kept.unionByName(regained), "silver-groups"), groups)
        touched = lost.select("country_iso3").distinct()
        metrics = refresh_gold_for(layers.read("gold_metrics"), layers.silver(), touched)
        metrics = layers.replace("gold_metrics", stored(metrics, "gold-metrics"))
        latest = refresh_latest_for(layers.read("gold_latest"), metrics, touched)
        layers.replace("gold_latest", stored(latest, "gold-latest"))
    layers.replace("silver_loads", loads)

    after = regained.select(
        *SERIES_KEY, F.col("value").alias("value_after"), F.col("ingestion_ts").alias("ingestion_ts_after"), F.lit(True).alias("kept")
    )
    return lost.join(after, SERIES_KEY, "left").select(
        *SERIES_KEY,
        F.when(F.col("kept"), "restored").otherwise("removed").alias("outcome"),
        F.col("value").alias("value_before"),
        "value_after",
        "ingestion_ts_after",
    )


def _replace_groups(layers: Layers, rows: DataFrame, groups: list[int]) -> None:
    """Make ``rows`` the whole content of these groups of silver, also where a group has none left."""
    filled = {r[0] for r in rows.select(series_group()).distinct().collect()}
    if filled.issuperset(groups):
        layers.replace_partitions("silver", rows)
    else:
        others = layers.read("silver").where(~F.col("series_group").isin(groups)).select(*SILVER_COLUMNS)
        layers.replace("silver", stored(others.unionByName(rows), "silver"))


def replace_series(layers: Layers, series: DataFrame, rows: DataFrame) -> None:
    """Make ``rows`` all that silver has of the indicators in ``series`` (indicator_id)."""
    groups = [r[0] for r in series.select(series_group()).distinct().collect()]
    others = layers.read("silver").where(F.col("series_group").isin(groups)).select(*SILVER_COLUMNS)
    others = others.join(series, "indicator_id", "left_anti").select(*SILVER_COLUMNS)
    _replace_groups(layers, stored(others.unionByName(rows), "silver-groups"), groups)


def changes_after_insert(layers: Layers, rows: DataFrame) -> DataFrame:
    """Publish, let ``rows`` arrive as any program would insert them, and publish again.

    One row per layer: its rows before and after, and how many it gained and lost, repeats counted. A
    changed row counts as both."""
    publish(layers)
    derived = ("silver", "gold_metrics", "gold_latest")
    before = {t: stored(layers.read(t), f"{t}-before") for t in derived}
    loads = stored(layers.read("silver_loads"), "loads-before")
    rows.createOrReplaceTempView("arriving_rows")
    layers.spark.sql(f"INSERT INTO {layers.name('landed')} SELECT * FROM arriving_rows")
    layers.spark.catalog.dropTempView("arriving_rows")
    publish(layers)
    # The landed table only gains rows, so the row counts of its loads tell the difference.
    parts = [_row_changes("bronze", loads, layers.read("silver_loads"), ["ingestion_ts"], F.col("row_count"))]
    parts += [_row_changes(t, before[t], layers.read(t), layers.read(t).columns, F.lit(1)) for t in derived]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _row_changes(layer: str, before: DataFrame, after: DataFrame, key: list[str], rows: Column) -> DataFrame:
    sides = before.select(*key, rows.alias("b"), F.lit(0).alias("a")).unionByName(after.select(*key, F.lit(0).alias("b"), rows.alias("a")))
    counts = sides.groupBy(*key).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return counts.agg(
        total(F.col("b")).alias("rows_before"),
        total(F.col("a")).alias("rows_after"),
        total(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("rows_added"),
        total(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("rows_removed"),
    ).select(F.lit(layer).alias("layer"), "*")


def refresh_counts(layers: Layers) -> DataFrame:
    """Row counts of the four layers."""
    return layer_row_counts(*(layers.read(t) for t in ("landed", "silver", "gold_metrics", "gold_latest")))
