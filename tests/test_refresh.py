"""Laws of the refresh, its restart and the incremental paths, over a small feed folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelkit.model import GOLD_COLUMNS, LANDED_SCHEMA, SILVER_COLUMNS
from panelkit.operators import gold, silver
from panelkit.plans import incremental, refresh
from panelkit.sources.layers import SERIES_GROUPS, Layers, series_group
from panelkit.sources.tables import read_feed_pages, read_fetch_runs, read_landed

T1 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 7, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _layers(spark, folder):
    layers = Layers(spark)
    layers.begin_with(read_landed(spark, folder))
    return layers


def _rows(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_second_refresh_appends_again_and_keeps_gold(spark, folder):
    layers = _layers(spark, folder)
    pages, runs = read_feed_pages(spark, folder), read_fetch_runs(spark, folder)
    base = layers.read("landed").count()
    refresh.daily_refresh(layers, pages, runs, T1)
    once = layers.read("landed").count()
    gold1 = _rows(layers.read("gold_metrics"), GOLD_COLUMNS)
    latest1 = _rows(layers.read("gold_latest"), GOLD_COLUMNS)
    refresh.daily_refresh(layers, pages, runs, T2)
    assert layers.read("landed").count() - once == once - base
    assert _rows(layers.read("gold_metrics"), GOLD_COLUMNS) == gold1
    assert _rows(layers.read("gold_latest"), GOLD_COLUMNS) == latest1
    counts = {r["layer"]: r["row_count"] for r in refresh.refresh_counts(layers).collect()}
    assert counts["bronze"] == layers.read("landed").count() and counts["gold_latest"] == len(latest1)


@pytest.mark.parametrize("stage", refresh.STAGES)
def test_restart_after_stop_matches_one_run(spark, folder, stage):
    pages, runs = read_feed_pages(spark, folder), read_fetch_runs(spark, folder)
    clean = _layers(spark, folder)
    refresh.daily_refresh(clean, pages, runs, T1)

    stopped = _layers(spark, folder)

    class Stop(Exception):
        pass

    def hook(current):
        if current == stage:
            raise Stop

    # Stop before the stage, then (for later stages) also once after landing already happened.
    with pytest.raises(Stop):
        refresh.daily_refresh(stopped, pages, runs, T1, stop_before=hook)
    refresh.daily_refresh(stopped, pages, runs, T1)
    refresh.daily_refresh(stopped, pages, runs, T1)
    assert stopped.read("landed").count() == clean.read("landed").count()
    for layer, cols in (("silver", SILVER_COLUMNS), ("gold_metrics", GOLD_COLUMNS), ("gold_latest", GOLD_COLUMNS)):
        assert _rows(stopped.read(layer), cols) == _rows(clean.read(layer), cols)


def test_merge_and_incremental_gold_match_rebuild(spark, folder):
    pages, runs = read_feed_pages(spark, folder), read_fetch_runs(spark, folder)
    layers = _layers(spark, folder)
    old_silver = layers.replace("silver", silver.silver_observations(layers.read("landed")))
    old_gold = layers.replace("gold_metrics", gold.gold_metrics(old_silver))
    refresh.land_load(layers, pages, runs, T1)
    new_rows = layers.read("landed").where(F.col("ingestion_ts") == F.lit(T1))
    merged = incremental.merge_into_silver(old_silver, new_rows)
    rebuilt = silver.silver_observations(layers.read("landed"))
    assert _rows(merged, SILVER_COLUMNS) == _rows(rebuilt, SILVER_COLUMNS)

    touched = incremental.touched_by_load(old_silver, new_rows)
    new_gold = incremental.refresh_gold_for(old_gold, merged, touched)
    assert _rows(new_gold, GOLD_COLUMNS) == _rows(gold.gold_metrics(rebuilt), GOLD_COLUMNS)


def test_compaction_keeps_silver(spark, folder):
    landed = read_landed(spark, folder)
    full = silver.silver_observations(landed)
    compacted = Layers(spark).replace("landed", incremental.compact_landed(landed))
    assert compacted.count() == full.count()
    assert _rows(silver.silver_observations(compacted), SILVER_COLUMNS) == _rows(full, SILVER_COLUMNS)


def test_empty_load_still_creates_landed_table(spark, layers):
    empty_pages = spark.createDataFrame(
        [],
        "page_fetch_id bigint, run_id bigint, request_no int, indicator_id string, page int, per_page int, "
        "attempt int, fetched_at timestamp, http_status int, body string",
    )
    empty_runs = spark.createDataFrame(
        [],
        "run_id bigint, run_kind string, scheduled_for timestamp, started_at timestamp, finished_at timestamp, "
        "indicators string, start_year int, end_year int, per_page int, source_label string",
    )
    refresh.land_load(layers, empty_pages, empty_runs, T1)
    assert layers.read("landed").count() == 0


def test_merge_looks_for_the_best_rows_of_delivered_series_only(spark, layers, monkeypatch):
    ids = spark.createDataFrame([(f"X.{i}",) for i in range(SERIES_GROUPS + 1)], "indicator_id string")
    shared = ids.groupBy(series_group()).agg(F.sort_array(F.collect_list("indicator_id")).alias("ids")).where("size(ids) > 1")
    delivered, neighbour = shared.first()["ids"][:2]
    record = '{"countryiso3code": "ABC", "date": "%d", "value": %s}'
    early, late = (dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2))
    # Made-up rows: repeated ones, some without an id, a value or a load time.
    old = [(record % (year, 1), i, "s", ts) for i in (delivered, neighbour, None) for year in (2001, 2002) for ts in (early, None)]
    new = [(record % (year, value), i, "s", late) for i in (delivered, None) for year in (2002, 2003) for value in ("null", "2", "2")]
    history, load = (spark.createDataFrame(r, LANDED_SCHEMA) for r in (old, new))
    layers.replace("silver", silver.silver_observations(history))

    searched = set()

    def merge(existing, rows):
        searched.update(r[0] for r in existing.select("indicator_id").distinct().collect())
        return incremental.merge_into_silver(existing, rows)

    monkeypatch.setattr(refresh, "merge_into_silver", merge)
    refresh.merge_loads(layers, load)
    assert searched == {delivered, None}
    assert _rows(layers.silver(), SILVER_COLUMNS) == _rows(silver.silver_observations(history.unionByName(load)), SILVER_COLUMNS)
