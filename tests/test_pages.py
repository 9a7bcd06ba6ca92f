"""Saved response pages: record extraction, run completeness and page audits."""

import datetime as dt

from pyspark.sql import functions as F

from panelkit.operators import fetch_audit
from panelkit.sources import pages as feed

PAGES_DDL = (
    "page_fetch_id bigint, run_id bigint, request_no int, indicator_id string, page int, per_page int, "
    "attempt int, fetched_at timestamp, http_status int, body string"
)
RUNS_DDL = (
    "run_id bigint, run_kind string, scheduled_for timestamp, started_at timestamp, finished_at timestamp, "
    "indicators string, start_year int, end_year int, per_page int, source_label string"
)
T0 = dt.datetime(2025, 6, 23, 7, tzinfo=dt.timezone.utc)
R1, R2, R3 = '{"countryiso3code":"AAA","date":"2020","value":1}', '{"countryiso3code":"BBB","date":"2020","value":2}', "null"


def _runs(spark, specs):
    return spark.createDataFrame(
        [(rid, "manual", None, T0, T0, ind, 2020, 2024, None, "indicator-feed") for rid, ind in specs], RUNS_DDL
    )


def _pages(spark, rows):
    """rows: (run_id, request_no, page, attempt, status, body)."""
    return spark.createDataFrame(
        [(i + 1, r, q, "X.Y", p, 20000, a, T0, s, b) for i, (r, q, p, a, s, b) in enumerate(rows)], PAGES_DDL
    )


def _land(spark, runs, pages):
    out, _ = feed.prepare_landing(pages, runs, F.lit(T0))
    return sorted((r["payload"], r["indicator_id"]) for r in out.collect())


def test_multi_page_and_null_records(spark):
    runs = _runs(spark, [(1, " SP.POP.TOTL ,, ")])
    pages = _pages(
        spark,
        [(1, 1, 1, 1, 200, f'[{{"pages":2}},[{R1},{R2}]]'), (1, 1, 2, 1, 200, f'[{{"pages":2}},[{R3}]]')],
    )
    landed = _land(spark, runs, pages)
    assert [p for p, _ in landed] == sorted([R1, R2, "null"])
    assert {i for _, i in landed} == {"SP.POP.TOTL"}


def test_empty_and_error_first_pages(spark):
    runs = _runs(spark, [(1, "A"), (2, "B"), (3, "C"), (4, "D")])
    pages = _pages(
        spark,
        [
            (1, 1, 1, 1, 200, '[{"pages":0},null]'),
            (2, 1, 1, 1, 200, '[{"pages":1},[]]'),
            (3, 1, 1, 1, 200, '[{"message":"x"}]'),
            (4, 1, 1, 1, 200, '{"a":1}'),
        ],
    )
    assert _land(spark, runs, pages) == []
    lands = {r["run_id"]: r["lands"] for r in feed.run_verdicts(runs, feed.page_facts(pages)).collect()}
    assert lands == {1: True, 2: True, 3: True, 4: True}


def test_meta_without_pages_means_one_page(spark):
    runs = _runs(spark, [(1, "A"), (2, "B")])
    pages = _pages(spark, [(1, 1, 1, 1, 200, f"[7,[{R1}]]"), (2, 1, 1, 1, 200, f"[{{}},[{R2}]]")])
    assert len(_land(spark, runs, pages)) == 2


def test_missing_and_failed_pages(spark):
    runs = _runs(spark, [(1, "A"), (2, "B"), (3, "C"), (4, "D")])
    pages = _pages(
        spark,
        [
            # run 1: page 2 of 3 is an error message, pages 1 and 3 carry records
            (1, 1, 1, 1, 200, f'[{{"pages":3}},[{R1}]]'),
            (1, 1, 2, 1, 200, '[{"message":"x"}]'),
            (1, 1, 3, 1, 200, f'[{{"pages":3}},[{R2}]]'),
            # run 2: two transport errors then a good page
            (2, 1, 1, 1, None, None),
            (2, 1, 1, 2, 502, "<html>bad gateway</html>"),
            (2, 1, 1, 3, 200, f'[{{"pages":1}},[{R1}]]'),
            # run 3: three transport errors
            (3, 1, 1, 1, 429, "<html/>"),
            (3, 1, 1, 2, 429, "<html/>"),
            (3, 1, 1, 3, 503, "<html/>"),
            # run 4: a cut-off body
            (4, 1, 1, 1, 200, '[{"pages":1},[{"countryiso3'),
        ],
    )
    verdicts = {r["run_id"]: r["lands"] for r in feed.run_verdicts(runs, feed.page_facts(pages)).collect()}
    assert verdicts == {1: True, 2: True, 3: False, 4: False}
    assert len(_land(spark, runs, pages)) == 3
    outcomes = {r["run_id"]: r["outcome"] for r in fetch_audit.run_fetch_outcomes(runs, pages).collect()}
    assert outcomes == {1: "complete", 2: "complete", 3: "failed", 4: "failed"}
    reasons = {r["page_fetch_id"]: r["reason"] for r in fetch_audit.quarantine_bad_pages(pages).collect()}
    assert reasons == {2: "error_message", 4: "no_response", 5: "http_error", 7: "http_error", 8: "http_error",
                       9: "http_error", 10: "not_json"}


def test_pages_beyond_the_announced_last_one_do_not_count(spark):
    runs = _runs(spark, [(1, "A"), (2, "B")])
    pages = _pages(
        spark,
        [
            (1, 1, 1, 1, 200, f'[{{"pages":1}},[{R1}]]'),
            (1, 1, 2, 1, 200, f'[{{"pages":1}},[{R2}]]'),
            (1, 1, 3, 1, 200, "not JSON"),
            # Without a valid page 1 nothing is announced, so every received page counts.
            (2, 1, 1, 1, 200, "not JSON"),
            (2, 1, 2, 1, 200, f'[{{"pages":9}},[{R1},{R2}]]'),
        ],
    )
    assert _land(spark, runs, pages) == [(R1, "A")]
    found = {r["run_id"]: (r["outcome"], r["records"]) for r in fetch_audit.run_fetch_outcomes(runs, pages).collect()}
    assert found == {1: ("complete", 1), 2: ("failed", 2)}


def test_stopped_run_lands_nothing(spark):
    runs = _runs(spark, [(1, "A,B")])
    pages = _pages(spark, [(1, 1, 1, 1, 200, f'[{{"pages":1}},[{R1}]]')])
    assert _land(spark, runs, pages) == []
    assert fetch_audit.run_fetch_outcomes(runs, pages).collect()[0]["outcome"] == "stopped"


def test_run_requests_defaults(spark):
    runs = spark.createDataFrame(
        [(1, "schedule", None, T0, None, " a, ,b,a ,", None, None, None, "x"), (2, "manual", None, T0, None, " , ", 1, 2, 3, "x")],
        RUNS_DDL,
    )
    got = [tuple(r) for r in feed.run_requests(runs).orderBy("run_id", "request_no").collect()]
    assert got == [(1, 1, "a", 1995, 2024, 20000), (1, 2, "b", 1995, 2024, 20000), (1, 3, "a", 1995, 2024, 20000)]


def test_run_year_is_the_utc_year_in_any_session_time_zone(spark):
    # 02:00 UTC on New Year's day is still the previous year in Bogota.
    started = dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(1, "manual", None, started, None, "A", None, None, None, "x")], RUNS_DDL)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        row = feed.run_requests(runs).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row["start_year"], row["end_year"]) == (1995, 2024)


def test_string_and_nan_records_round_trip_exactly(spark):
    runs = _runs(spark, [(1, "A"), (2, "B")])
    # Invented pages: a record that is a bare string, and one holding a bare NaN token.
    pages = _pages(
        spark,
        [
            (1, 1, 1, 1, 200, '[{"pages":1},["just text",{"countryiso3code":"AAA","value":2}]]'),
            (2, 1, 1, 1, 200, '[{"pages":1},[{"countryiso3code":"BBB","value":NaN}]]'),
        ],
    )
    landed = _land(spark, runs, pages)
    assert [p for p, _ in landed] == sorted(
        ['"just text"', '{"countryiso3code":"AAA","value":2}', '{"countryiso3code":"BBB","value":NaN}']
    )
