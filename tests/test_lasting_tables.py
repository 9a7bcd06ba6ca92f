"""Refreshes day by day over lasting tables, undone loads, and one refresh at a time."""

import datetime as dt
import os

import pytest

from panelkit.model import GOLD_COLUMNS, LANDED_COLUMNS, LANDED_SCHEMA, SILVER_COLUMNS
from panelkit.operators import gold, silver
from panelkit.plans import jobs, refresh
from panelkit.session import new_work_dir
from panelkit.sources.layers import Layers, RefreshRunning
from panelkit.sources.tables import read_feed_pages, read_fetch_runs, read_landed, table_path


def rows(df, columns):
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_daily_refreshes_build_on_each_other(spark, folder):
    root = new_work_dir(spark, "named-test")
    done = jobs.refresh_named_tables(spark, folder, "named_test", root).orderBy("refresh_ts").collect()
    assert len(done) > 1
    bronze = spark.read.parquet(table_path(folder, "raw_observations")).count()
    for r in done:
        bronze += r["landed_rows"]
        assert r["bronze_rows"] == bronze
    whole = silver.silver_observations(spark.table("named_test.landed"))
    assert rows(spark.table("named_test.silver"), SILVER_COLUMNS) == rows(whole, SILVER_COLUMNS)
    assert spark.table("named_test.gold_latest").count() == done[-1]["gold_latest_rows"]
    # A later session whose catalog has forgotten the tables needs only the folder.
    spark.sql("DROP DATABASE named_test CASCADE")
    again = jobs.refresh_named_tables(spark, folder, "named_test", root).orderBy("refresh_ts").collect()
    assert again == done and spark.table("named_test.landed").count() == bronze


def test_second_refresh_is_refused_while_one_runs(spark, folder):
    pages, runs = read_feed_pages(spark, folder), read_fetch_runs(spark, folder)
    layers = Layers(spark)
    other = Layers(spark, layers.database, layers.root)
    with layers.exclusive():
        with pytest.raises(RefreshRunning):
            refresh.daily_refresh(other, pages, runs, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))


def test_undone_load_leaves_no_trace_and_can_land_again(spark, folder):
    layers = Layers(spark)
    layers.begin_with(read_landed(spark, folder))
    refresh.publish(layers)
    landed = rows(layers.read("landed"), LANDED_COLUMNS)
    before = rows(layers.silver(), SILVER_COLUMNS)
    us = layers.read("landed").selectExpr("unix_micros(max(ingestion_ts))").first()[0]
    newest = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)

    found = refresh.undo_load(layers, newest)
    assert {r["outcome"] for r in found.collect()} <= {"restored", "removed"} and found.count() > 0
    without = read_landed(spark, folder).where(f"ingestion_ts IS NULL OR unix_micros(ingestion_ts) != {us}")
    assert rows(layers.read("landed"), LANDED_COLUMNS) == rows(without, LANDED_COLUMNS)
    expected = silver.silver_observations(without)
    assert rows(layers.silver(), SILVER_COLUMNS) == rows(expected, SILVER_COLUMNS)
    assert rows(layers.read("gold_metrics"), GOLD_COLUMNS) == rows(gold.gold_metrics(expected), GOLD_COLUMNS)
    latest = gold.gold_kpis_latest(gold.gold_metrics(expected))
    assert rows(layers.read("gold_latest"), GOLD_COLUMNS) == rows(latest, GOLD_COLUMNS)
    assert refresh.undo_load(layers, newest).count() == 0

    # Another program inserts the removed rows again; the next refresh takes them up.
    layers.append("landed", layers.read("undone"))
    refresh.publish(layers)
    assert rows(layers.read("landed"), LANDED_COLUMNS) == landed
    assert rows(layers.silver(), SILVER_COLUMNS) == before


def test_undoing_a_load_parses_only_records_of_its_indicators(spark, layers):
    first, second = (dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc) for day in (6, 7))
    rows = [("a", "X.A", "s", first), ("b", "X.B", "s", first), ("c", "X.A", "s", None), ("d", "X.A", "s", second)]
    layers.append("landed", spark.createDataFrame(rows, LANDED_SCHEMA))
    lost = spark.createDataFrame([("X.A",), ("X.A",)], "indicator_id string")
    found = refresh.other_loads_of(layers, lost, second).collect()
    assert sorted(r["payload"] for r in found) == ["a", "c"]
