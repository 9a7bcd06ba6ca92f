"""Landing and fetch audits over the shipped feed pages against a plain-Python version."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import python_versions as ref
from panelkit.operators import fetch_audit
from panelkit.sources import pages as feed
from panelkit.sources.tables import read_feed_pages, read_fetch_runs


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_landing_matches_python(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    pages = pq.read_table(os.path.join(folder, "feed_pages.parquet")).to_pylist()
    runs = pq.read_table(os.path.join(folder, "fetch_runs.parquet")).to_pylist()
    expected = ref.landing(pages, runs)

    sp, sr = read_feed_pages(spark, folder), read_fetch_runs(spark, folder)
    verdicts = {r["run_id"]: r["lands"] for r in feed.run_verdicts(sr, feed.page_facts(sp)).collect()}
    assert verdicts == {rid: v[0] for rid, v in expected.items()}

    rows, ids = feed.prepare_landing(sp, sr, F.lit("2025-07-01 00:00:00"))
    labels = sorted(run["source_label"] for run in runs for _ in expected[run["run_id"]][1] if expected[run["run_id"]][0])
    assert sorted(r["source"] for r in rows.collect()) == labels
    assert rows.where("ingestion_ts = timestamp'2025-07-01 00:00:00'").count() == len(labels)
    got = sorted((json.loads(r["payload"]) is None, r["payload"] if r["payload"] == "null" else json.dumps(json.loads(r["payload"]), sort_keys=True), r["indicator_id"]) for r in rows.collect())
    want = sorted(
        (rec is None, "null" if rec is None else json.dumps(rec, sort_keys=True), ind)
        for rid, (lands, recs) in expected.items() if lands for rec, ind in recs
    )
    assert got == want
    assert sorted(r["run_id"] for r in ids.collect()) == sorted(rid for rid, (lands, _) in expected.items() if lands)

    outcomes = {r["run_id"]: r for r in fetch_audit.run_fetch_outcomes(sr, sp).collect()}
    for run in runs:
        rid = run["run_id"]
        o = outcomes[rid]
        mine = [p for p in pages if p["run_id"] == rid]
        assert o["attempts"] == len(mine)
        assert o["failed_attempts"] == sum(1 for p in mine if p["http_status"] != 200)
        assert o["pages_ok"] == len({(p["request_no"], p["page"]) for p in mine if p["http_status"] == 200})
        assert o["records"] == len(expected[rid][1])
        assert (o["outcome"] == "complete") == expected[rid][0]

    audit = fetch_audit.page_audit(sr, sp).collect()
    assert len(audit) == len({(p["run_id"], p["request_no"]) for p in pages})
    assert sum(r["records_received"] for r in audit) == sum(len(v[1]) for v in expected.values())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_quarantine_and_incoming_match_python(spark, data_dir, name):
    import datetime as dt

    from panelkit.operators.silver import silver_observations
    from panelkit.plans.incremental import incoming_change_summary
    from panelkit.sources.tables import read_landed

    folder = os.path.join(data_dir, name)
    pages = pq.read_table(os.path.join(folder, "feed_pages.parquet")).to_pylist()
    runs = pq.read_table(os.path.join(folder, "fetch_runs.parquet")).to_pylist()
    got = {r["page_fetch_id"]: tuple(r)[1:] for r in fetch_audit.quarantine_bad_pages(read_feed_pages(spark, folder)).collect()}
    assert got == ref.quarantine(pages)

    t = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    t_us = (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    landing = ref.landing(pages, runs)
    new_rows = [(json.dumps(rec), ind, t_us) for _, (lands, recs) in landing.items() if lands for rec, ind in recs]
    raw = pq.read_table(os.path.join(folder, "raw_observations.parquet")).to_pylist()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    old_rows = [(r["payload"], r["indicator_id"], None if r["ingestion_ts"] is None else (r["ingestion_ts"] - epoch) // dt.timedelta(microseconds=1)) for r in raw]
    want = ref.incoming_change_summary(ref.silver(old_rows), ref.silver(new_rows))
    rows, _ = feed.prepare_landing(read_feed_pages(spark, folder), read_fetch_runs(spark, folder), F.lit(t))
    current = silver_observations(read_landed(spark, folder))
    got = {r["indicator_id"]: tuple(r)[1:] for r in incoming_change_summary(current, rows).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_page_audit_matches_python(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    pages = pq.read_table(os.path.join(folder, "feed_pages.parquet")).to_pylist()
    runs = pq.read_table(os.path.join(folder, "fetch_runs.parquet")).to_pylist()
    got = {
        (r["run_id"], r["request_no"]): tuple(r)[2:]
        for r in fetch_audit.page_audit(read_fetch_runs(spark, folder), read_feed_pages(spark, folder)).collect()
    }
    assert got == ref.page_audit(pages, runs)
