"""Physical plan properties: pushdown, pruning, no Python UDFs, per-partition limits."""

import os
import re

from pyspark.sql import functions as F

from panelkit.operators import gold, revisions, silver
from panelkit.operators.quality import exact_duplicate_rows
from panelkit.session import configure, new_work_dir
from panelkit.sources import pages as feed
from panelkit.sources.tables import read_feed_pages, read_fetch_runs, read_landed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_has_no_python_and_pivot_runs_no_job(spark, data_dir):
    landed = read_landed(spark, os.path.join(data_dir, "sf0.001"))
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    metrics = gold.gold_metrics(silver.silver_observations(landed))
    assert set(tracker.getJobIdsForGroup()) == before
    plan = _plan(gold.gold_kpis_latest(metrics))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_silver_scan_reads_only_needed_columns(spark, data_dir):
    landed = read_landed(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(silver.silver_observations(landed))
    assert "ReadSchema: struct<payload:string,indicator_id:string,ingestion_ts:timestamp>" in plan


def test_landed_records_are_never_shuffled(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows, _ = feed.prepare_landing(read_feed_pages(spark, folder), read_fetch_runs(spark, folder), F.lit("2025-07-01"))
    plan = _plan(rows)
    assert "Generate explode" in plan and "Exchange hashpartitioning" not in plan.replace("BroadcastExchange", "")


def test_hot_key_is_reduced_before_the_shuffle(spark):
    import datetime as dt
    import json

    from panelkit.model import LANDED_SCHEMA

    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Invented records: one key delivered by 3000 loads, beside 6000 distinct keys.
    hot = [
        (json.dumps({"countryiso3code": "HOT", "date": "2020", "value": i % 97}), "SP.POP.TOTL", "s",
         base + dt.timedelta(minutes=i % 500))
        for i in range(3000)
    ]
    cold = [
        (json.dumps({"countryiso3code": "COL", "date": str(1000 + i), "value": i}), "SP.POP.TOTL", "s", base)
        for i in range(6000)
    ]
    landed = spark.createDataFrame(hot + cold, LANDED_SCHEMA).repartition(8)
    s = silver.silver_observations(landed)
    assert "partial_min" in _plan(s)
    winner = s.where("country_iso3 = 'HOT'").collect()
    assert len(winner) == 1
    latest = max(i % 500 for i in range(3000))
    best = max(i % 97 for i in range(3000) if i % 500 == latest)
    assert winner[0]["value"] == best
    assert s.count() == 6001


def test_many_files_are_read_in_small_splits(spark):
    path = new_work_dir(spark, "splits-test")
    files = 64 * spark.sparkContext.defaultParallelism
    spark.range(0, files, 1, files).write.parquet(path)
    # A file counts as 4 MB at least, so a split of 16 MB has four files at most.
    assert spark.read.parquet(path).rdd.getNumPartitions() >= files // 4


def test_shuffles_have_enough_partitions_whatever_the_session_sets(spark):
    configure(spark)
    plan = _plan(spark.range(10).groupBy("id").count().repartition("count"))
    assert "hashpartitioning(count" in plan and ", 1000)" in plan


def test_selection_keeps_each_text_once(spark, data_dir):
    cands = silver.candidates(read_landed(spark, os.path.join(data_dir, "sf0.001")))
    fields = cands.select(silver.selection_order(cands).alias("o")).schema["o"].dataType.fields
    assert sorted(f.name for f in fields if f.dataType.simpleString() == "string") == sorted(
        c for c, kind in cands.dtypes if kind == "string"
    )


def test_pages_of_one_file_are_dealt_out_before_they_are_parsed(spark, data_dir):
    plan = _plan(feed.page_facts(read_feed_pages(spark, os.path.join(data_dir, "sf0.001"))))
    above, dealt, below = plan.partition("Exchange hashpartitioning(page_fetch_id")
    assert dealt and "from_json" in above and "from_json" not in below
    # With at most 200 partitions, the task that reads the file does not hold its pages in memory.
    assert int(re.match(r"#\d+L?, (\d+)\)", below)[1]) <= 200


def test_repeated_rows_are_found_in_one_shuffle(spark, data_dir):
    plan = _plan(exact_duplicate_rows(read_landed(spark, os.path.join(data_dir, "sf0.001"))))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_silver_of_two_moments_comes_from_one_parse(spark):
    import datetime as dt

    from panelkit.model import LANDED_SCHEMA, SILVER_COLUMNS

    record = '{"country": {"value": %s}, "countryiso3code": "%s", "date": "2020", "value": %s}'
    cutoff, later = (dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2))
    # Made-up rows: repeated ones, some without a load time, a value or a name, some keys of one side only.
    given = [
        (record % (name, code, value), "SP.POP.TOTL", "s", load)
        for code, loads in (("AAA", [None, cutoff, later]), ("BBB", [None]), ("CCC", [later]), ("DDD", [None, cutoff]))
        for load in loads for name, value in (("null", "NaN"), ("null", "NaN"), ('"a"', "1"), ('"b"', "null"))
    ]
    landed = spark.createDataFrame([*given, ("[]", "SP.POP.TOTL", None, later)], LANDED_SCHEMA)
    now, then = revisions.silver_now_and_as_of(landed, cutoff)
    assert "from_json" not in _plan(now.unionByName(then))
    rows = lambda df: sorted(str(r) for r in df.select(*SILVER_COLUMNS).collect())
    assert rows(now) == rows(silver.silver_observations(landed))
    assert rows(then) == rows(revisions.silver_as_of(landed, cutoff))
