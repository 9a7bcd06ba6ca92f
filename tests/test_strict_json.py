"""Invented records that are nearly JSON, or unusual JSON."""

import json

from pyspark.sql import functions as F

from panelkit.operators.quality import coerce_numeric
from panelkit.operators.silver import flatten_records
from panelkit.sources.pages import page_records, parsed_pages, prepare_landing, run_verdicts

GOOD = '{"country": {"id": "ZZ", "value": "Zed", "value": "Zedland"}, "countryiso3code": "ZZZ", "date": "2001", "value": NaN}'


def landed(spark, payloads):
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    return rows.withColumn("indicator_id", F.lit("X")).withColumn("ingestion_ts", F.lit(None).cast("timestamp"))


def test_only_one_whole_object_counts(spark):
    bad = [GOOD + " junk", GOOD + GOOD, GOOD + "," + GOOD, "{'value': 3}", "", "null", "[]", "3", GOOD[:-1], "{}]", "[{}"]
    bad += [GOOD + end for end in (",{}]", ",{}] junk", ',{"_end": ""}] junk', ",null]", "]", "],{}")]
    found = flatten_records(landed(spark, [GOOD, "{}", *bad]), ["payload"]).collect()
    assert sorted(r["payload"] for r in found if r["is_object"]) == sorted([GOOD, "{}"])
    assert {r["country_name"] for r in found if r["payload"] == GOOD} == {"Zedland"}


def test_value_text_keeps_its_spelling(spark):
    texts = {'{"value": 1e3, "x": {"value": 5}}': "1e3", '{"value": {"a": [1, 2]}, "x": NaN}': '{"a":[1,2]}', '{"value": "b"}': "b"}
    found = {r["payload"]: r["value_raw"] for r in coerce_numeric(landed(spark, texts)).collect()}
    assert {k: v.replace(" ", "") for k, v in found.items()} == texts


def test_long_strings_and_bad_pages_do_not_stop_landing(spark):
    page = json.dumps([{"pages": 1}, [{"notes": ["x" * 200_000]}, "bare"]])
    bodies = [page, page + " x", "[{'pages': 1}, []]", '[{"pages": 1}, [{"value": NaN}]] tail']
    bodies += [page + end for end in (",[]]", ",[]] tail", ',[""]] tail', ",{}]")]
    rows = [(i, 1, 1, "X", i, 1, 200, b) for i, b in enumerate(bodies)]
    names = "page_fetch_id long, run_id long, request_no int, indicator_id string, page int, attempt int, http_status int, body string"
    pages = spark.createDataFrame(rows, names)
    facts = parsed_pages(pages)
    assert [r["is_json"] for r in facts.orderBy("page_fetch_id").collect()] == [True] + 7 * [False]
    assert page_records(facts, facts.where("is_array2").selectExpr("page_fetch_id", "'X' requested_id", "'s' source_label", "run_id")).count() == 2


def test_run_with_a_page_that_closes_early_does_not_land(spark):
    good = json.dumps([{"pages": 1}, [{"date": "2001"}]])
    rows = [(i, i, 1, "X", 1, 1, 200, body) for i, body in enumerate([good, good + ",[]] tail"], 1)]
    names = "page_fetch_id long, run_id long, request_no int, indicator_id string, page int, attempt int, http_status int, body string"
    runs = spark.createDataFrame(
        [(1, "X", None, None, None, "s"), (2, "X", None, None, None, "s")],
        "run_id long, indicators string, start_year int, end_year int, per_page int, source_label string",
    ).withColumn("started_at", F.lit("2025-07-01").cast("timestamp"))
    pages = spark.createDataFrame(rows, names)
    verdicts = {r["run_id"]: (r["lands"], r["has_invalid"]) for r in run_verdicts(runs, parsed_pages(pages)).collect()}
    assert verdicts == {1: (True, False), 2: (False, True)}
    landed, ids = prepare_landing(pages, runs, F.lit("2025-07-02"))
    assert [r["run_id"] for r in ids.collect()] == [1]
    assert [json.loads(r["payload"]) for r in landed.collect()] == [{"date": "2001"}]
