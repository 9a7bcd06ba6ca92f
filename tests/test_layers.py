"""The layer tables: opening again, replacing, loads by partition, foreign inserts, one refresh at a time."""

import datetime as dt

import pytest

from panelkit.model import LANDED_SCHEMA, SILVER_SCHEMA
from panelkit.session import new_work_dir
from panelkit.sources.layers import Layers, RefreshRunning

T1 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 7, 2, 3, 4, 5, 60, tzinfo=dt.timezone.utc)


def _rows(spark, payloads, ts):
    return spark.createDataFrame([(p, "X", "s", ts) for p in payloads], LANDED_SCHEMA)


def payloads(df):
    return sorted(r["payload"] for r in df.collect())


def test_loads_land_once_and_can_be_taken_out(spark):
    root = new_work_dir(spark, "layers-test")
    layers = Layers(spark, "layers_test_loads", root)
    layers.begin_with(_rows(spark, ["a", "b"], None))
    layers.begin_with(_rows(spark, ["never"], None))
    runs = spark.range(1, 3).toDF("run_id")
    layers.land(_rows(spark, ["c"], T1), T1, runs)
    layers.land(_rows(spark, ["again"], T1), T1, runs)
    layers.land(_rows(spark, ["d", "e"], T2), T2, runs)
    spark.sql(f"INSERT INTO layers_test_loads.landed SELECT 'f', 'X', 'other', timestamp'{T2:%Y-%m-%d %H:%M:%S.%f}'")
    assert payloads(layers.read("landed")) == list("abcdef") and payloads(layers.load(T2)) == list("def")
    assert layers.has_load(T1) and layers.has_load(T2)

    layers.take_out(T2)
    assert payloads(layers.read("landed")) == list("abc") and payloads(layers.read("undone")) == list("def")
    assert layers.has_load(T1) and not layers.has_load(T2)
    # The tables outlive the catalog: the same folder opens them again, in any time zone.
    spark.sql("DROP DATABASE layers_test_loads CASCADE")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        assert payloads(Layers(spark, "layers_test_loads", root).load(T1)) == ["c"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_stopped_landing_is_written_anew_and_foreign_rows_are_safe(spark, layers):
    runs = spark.range(1).toDF("run_id")
    layers.replace_partitions("landed_runs", runs.selectExpr("run_id", "timestamp_micros(1751328000000000) AS ingestion_ts"))
    assert not layers.has_load(T1)
    layers.land(_rows(spark, ["c"], T1), T1, runs)
    assert payloads(layers.read("landed")) == ["c"]
    layers.append("landed", _rows(spark, ["other"], T2))
    with pytest.raises(ValueError):
        layers.land(_rows(spark, ["d"], T2), T2, runs)
    assert payloads(layers.read("landed")) == ["c", "other"]


def test_only_touched_groups_of_silver_are_rewritten(spark, layers):
    row = (None, None, None, None, "AAA", 2000, 1.0, None, None, None, None)
    ids = [f"S{i}" for i in range(20)]
    layers.replace("silver", spark.createDataFrame([(i, *row) for i in ids], SILVER_SCHEMA))
    files = {r[0] for r in layers.read("silver").selectExpr("input_file_name()").collect()}
    layers.replace_partitions("silver", layers.silver().where("indicator_id = 'S3'").withColumn("value", -layers.silver()["value"]))
    kept = {r[0] for r in layers.read("silver").selectExpr("input_file_name()").collect()} & files
    assert len(kept) == len(files) - 1
    assert [r["value"] for r in layers.silver().where("indicator_id = 'S3'").collect()] == [-1.0]


def test_one_refresh_at_a_time(spark, layers):
    other = Layers(spark, layers.database, layers.root)
    with layers.exclusive():
        with pytest.raises(RefreshRunning):
            with other.exclusive():
                pass
        with other.exclusive(take_over=True):
            pass
    with other.exclusive():
        pass


def test_each_load_is_written_by_one_task(spark):
    layers = Layers(spark)
    rows = spark.range(240).selectExpr(
        "string(id) AS payload", "'X' AS indicator_id", "'s' AS source", "timestamp_seconds(id % 3) AS ingestion_ts"
    )
    landed = layers.replace("landed", rows.repartition(8))
    assert landed.count() == 240 and len(landed.inputFiles()) == 3


def test_rows_of_another_session_replace_only_their_partitions(spark):
    """A stream hands its batches over in a session of its own."""
    layers = Layers(spark)
    layers.replace_partitions("landed", _rows(spark, ["a"], T1))
    layers.replace_partitions("landed", _rows(spark.newSession(), ["b"], T2))
    assert payloads(layers.read("landed")) == ["a", "b"]
