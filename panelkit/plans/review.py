"""A refresh that holds back fetch runs which move too many known values, until someone releases them.

Three more tables of the database serve this: ``reviews`` (each judged run and its load time), ``held``
(the rows of the runs held back) and ``landed_runs``, which a released run joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.values import is_finite
from panelkit.model import LANDED_COLUMNS, SERIES_KEY, SILVER_COLUMNS
from panelkit.operators.silver import candidates, pick_winners
from panelkit.plans.refresh import publish, update_silver
from panelkit.session import stored
from panelkit.sources.layers import Layers, at_load
from panelkit.sources.pages import complete_runs


def judged_runs(silver: DataFrame, rows: DataFrame, runs: DataFrame, move: float, share: float) -> DataFrame:
    """Per run: its records, the keys whose value is finite both in ``rows`` and in current silver, how
    many of them move by more than ``move`` relative to the current value, and whether the run is held,
    which it is when those are more than ``share`` of the keys. Each run is judged alone."""
    found = candidates(rows, keep=["indicator_id", "ingestion_ts", "run_id"])
    incoming = pick_winners_by_run(found).where(is_finite(F.col("incoming")))
    known = silver.where(is_finite(F.col("value"))).select(*SERIES_KEY, "value")
    moved = F.abs(F.col("incoming") - F.col("value")) > move * F.abs("value")
    shared = incoming.join(known, SERIES_KEY).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("shared_keys"), F.count(F.when(moved, 1)).alias("large_moves")
    )
    records = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    out = runs.select("run_id").join(records, "run_id", "left").join(shared, "run_id", "left")
    return out.na.fill(0).withColumn(
        "held", F.coalesce(F.try_divide("large_moves", "shared_keys") > share, F.lit(False))
    ).select("run_id", "records", "shared_keys", "large_moves", "held")


def pick_winners_by_run(found: DataFrame) -> DataFrame:
    """Each run's own silver values: (run_id, indicator_id, country_iso3, year, incoming)."""
    won = pick_winners(found, ["run_id", *SERIES_KEY])
    return won.select("run_id", *SERIES_KEY, F.col("value").alias("incoming"))


def reviewed_refresh(
    layers: Layers, pages: DataFrame, runs: DataFrame, load_ts: dt.datetime, move: float = 0.02, share: float = 0.01
) -> DataFrame:
    """Refresh from the complete runs that pass the review, and keep the rows of the others in ``held``.
    One row per complete run (see ``judged_runs``). Run again at the same time, it keeps its verdicts."""
    spark = layers.spark
    layers.create("reviews", spark.createDataFrame([], "run_id long, records long, shared_keys long, large_moves long, held boolean, ingestion_ts timestamp").schema, "ingestion_ts")
    layers.create("held", spark.createDataFrame([], "payload string, indicator_id string, source string, ingestion_ts timestamp, run_id long").schema, "run_id")
    reviews = layers.read("reviews").where(at_load(load_ts)).drop("ingestion_ts")
    with layers.exclusive():
        if not layers.has_load(load_ts):
            records, complete = complete_runs(pages, runs)
            rows = stored(records.withColumn("ingestion_ts", F.lit(load_ts)), "reviewed-rows")
            if reviews.isEmpty():
                judged = judged_runs(update_silver(layers), rows, complete, move, share)
                layers.replace_partitions("reviews", judged.withColumn("ingestion_ts", F.lit(load_ts)))
            held = reviews.where("held").select("run_id")
            layers.replace_partitions("held", rows.join(held, "run_id", "left_semi").select(*LANDED_COLUMNS, "run_id"))
            passed = reviews.where("NOT held").select("run_id")
            layers.land(rows.join(passed, "run_id", "left_semi").select(*LANDED_COLUMNS), load_ts, passed)
        publish(layers)
    return layers.read("reviews").where(at_load(load_ts)).drop("ingestion_ts")


def release_run(layers: Layers, run_id: int, load_ts: dt.datetime) -> DataFrame:
    """Land a run that the review at ``load_ts`` held, under that time, and publish; return latest KPIs.

    The run is noted as landed first. The load then lacks rows against the reviews of its runs exactly
    when this run's are missing, so a release that was stopped, or is asked for twice, lands them once."""
    held = layers.read("held").where(F.col("run_id") == run_id).select(*LANDED_COLUMNS)
    with layers.exclusive():
        landed = stored(layers.read("landed_runs").where(at_load(load_ts)), "landed-runs")
        this = layers.spark.createDataFrame([(run_id, load_ts)], landed.schema)
        layers.replace_partitions("landed_runs", landed.unionByName(this).distinct())
        due = layers.read("reviews").where(at_load(load_ts)).join(layers.read("landed_runs").where(at_load(load_ts)).select("run_id"), "run_id", "left_semi")
        if layers.load(load_ts).count() < (due.agg(F.sum("records")).first()[0] or 0):
            layers.replace_partitions("landed", layers.load(load_ts).unionByName(held))
        return publish(layers)
