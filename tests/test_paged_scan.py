"""The paged scan over pages saved as files (``file://`` URLs; no server involved)."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from panelkit.sources import pages as feed
from panelkit.sources.paged_scan import fetch_run_pages


def _save(root, indicator, page, doc):
    os.makedirs(os.path.join(root, indicator), exist_ok=True)
    with open(os.path.join(root, indicator, f"{page}.json"), "w") as fh:
        fh.write(doc if isinstance(doc, str) else json.dumps(doc))


def test_pages_are_fetched_and_land(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    # Invented observation records for the test.
    r1 = {"countryiso3code": "AAA", "date": "2020", "value": 1.5}
    r2 = {"countryiso3code": "BBB", "date": "2020", "value": None}
    _save(root, "SP.POP.TOTL", 1, [{"page": 1, "pages": 2}, [r1]])
    _save(root, "SP.POP.TOTL", 2, [{"page": 2, "pages": 2}, [r2]])
    _save(root, "XX.NONE", 1, [{"message": [{"id": "120"}]}])
    url = "file://" + root + "/{indicator}/{page}.json"
    opts = {"url": url, "indicators": " SP.POP.TOTL, ,XX.NONE", "start_year": 2020, "end_year": 2021,
            "retries": 2, "backoff": 0.01}
    pages = fetch_run_pages(spark, 7, opts).cache()
    got = sorted((r["request_no"], r["indicator_id"], r["page"], r["attempt"], r["http_status"]) for r in pages.collect())
    assert got == [(1, "SP.POP.TOTL", 1, 1, 200), (1, "SP.POP.TOTL", 2, 1, 200), (2, "XX.NONE", 1, 1, 200)]

    runs = spark.createDataFrame(
        [(7, "manual", None, dt.datetime(2025, 7, 1), None, "SP.POP.TOTL,XX.NONE", 2020, 2021, None, "indicator-feed")],
        "run_id bigint, run_kind string, scheduled_for timestamp, started_at timestamp, finished_at timestamp, "
        "indicators string, start_year int, end_year int, per_page int, source_label string",
    )
    landed, ids = feed.prepare_landing(pages, runs, F.lit("2025-07-01 00:00:00"))
    assert [r["run_id"] for r in ids.collect()] == [7]
    assert sorted(json.loads(r["payload"])["countryiso3code"] for r in landed.collect()) == ["AAA", "BBB"]


def test_missing_page_is_retried_then_given_up(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    _save(root, "A", 1, [{"pages": 3}, []])
    _save(root, "A", 2, [{"pages": 3}, []])
    url = "file://" + root + "/{indicator}/{page}.json"
    pages = fetch_run_pages(spark, 1, {"url": url, "indicators": "A", "retries": 3, "backoff": 0.01})
    got = sorted((r["page"], r["attempt"], r["http_status"]) for r in pages.collect())
    assert got == [(1, 1, 200), (2, 1, 200), (3, 1, None), (3, 2, None), (3, 3, None)]
