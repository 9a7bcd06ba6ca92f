"""Streaming landing and silver upsert: batch splits and restarts change nothing."""

import os
import time

from pyspark.sql import functions as F

from panelkit.model import LANDED_COLUMNS, SILVER_COLUMNS
from panelkit.operators.silver import silver_observations
from panelkit.session import new_work_dir
from panelkit.sources import pages as feed
from panelkit.sources.layers import Layers
from panelkit.sources.tables import read_feed_pages, read_fetch_runs, read_landed
from panelkit.streaming.land_pages import start_landing_stream
from panelkit.streaming.silver_upsert import start_silver_stream


def _write_parts(df, order, folder, parts):
    """Write ``df`` as ``parts`` files cut at fixed quantiles of ``order``, oldest first."""
    keyed = df.withColumn("_k", order)
    bounds = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_k") > lo)
        if hi is not None:
            cond = cond & (F.col("_k") <= hi)
        keyed.where(cond).drop("_k").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.2)


def test_silver_stream_restart_matches_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = new_work_dir(spark, "silver-stream-test")
    raw = read_landed(spark, folder)
    # Reverse table order, so late (older) rows arrive after newer ones.
    ordered = raw.withColumn("_o", -F.monotonically_increasing_id())
    first = second = f"{work}/in"
    layers = Layers(spark)
    _write_parts(ordered, F.col("_o"), first, 3)
    q = start_silver_stream(spark, first, layers, f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    done = layers.silver().count()
    # More files arrive (the same rows again: repeats must change nothing); restart.
    _write_parts(ordered, F.col("_o"), second, 2)
    q = start_silver_stream(spark, second, layers, f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = layers.silver().select(*SILVER_COLUMNS)
    want = silver_observations(raw).select(*SILVER_COLUMNS)
    assert got.count() == done == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_landing_stream_lands_each_run_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    work = new_work_dir(spark, "landing-stream-test")
    pages, runs = read_feed_pages(spark, folder), read_fetch_runs(spark, folder)
    layers = Layers(spark)
    src = f"{work}/in"
    _write_parts(pages, F.unix_micros("fetched_at"), src, 3)
    q = start_landing_stream(spark, src, runs, layers, f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    # The same pages arrive again after a restart: no run may land a second time.
    _write_parts(pages, F.unix_micros("fetched_at"), src, 2)
    q = start_landing_stream(spark, src, runs, layers, f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    rows, ids = feed.prepare_landing(pages, runs, F.lit("2025-07-01 00:00:00"))
    cols = LANDED_COLUMNS[:3]
    assert sorted(layers.read("landed").select(*cols).collect()) == sorted(rows.select(*cols).collect())
    assert sorted(layers.read("landed_runs").select("run_id").collect()) == sorted(ids.collect())
