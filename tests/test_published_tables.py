"""Reviews, repairs and foreign inserts over the lasting tables; what KPIs rest on; requests to fetch again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelkit.model import GOLD_COLUMNS, LANDED_COLUMNS, SILVER_COLUMNS
from panelkit.operators.gold import gold_metrics
from panelkit.operators.lineage import kpi_lineage
from panelkit.operators.refetch import refetch_requests
from panelkit.operators.silver import silver_observations
from panelkit.plans import jobs, refresh, repair, review
from panelkit.sources import pages as feed
from panelkit.sources.layers import Layers
from panelkit.sources.tables import read_feed_pages, read_fetch_runs, read_landed

T = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df, columns):
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


def state(layers):
    return [rows(layers.read(t), c) for t, c in (("landed", LANDED_COLUMNS), ("silver", SILVER_COLUMNS), ("gold_latest", GOLD_COLUMNS))]


def test_released_runs_complete_the_refresh(spark, folder):
    pages, runs = read_feed_pages(spark, folder), read_fetch_runs(spark, folder)
    whole, careful = Layers(spark), Layers(spark)
    for layers in (whole, careful):
        layers.begin_with(read_landed(spark, folder))
    refresh.daily_refresh(whole, pages, runs, T)
    found = review.reviewed_refresh(careful, pages, runs, T, move=0.0, share=0.0).collect()
    held = [r for r in found if r["held"]]
    assert held and all(r["large_moves"] > 0 for r in held)
    assert careful.load(T).count() == sum(r["records"] for r in found if not r["held"])
    for r in held + held[:1]:
        review.release_run(careful, r["run_id"], T)
    assert state(careful) == state(whole)


def test_repair_moves_figures_to_the_right_series(spark, layers):
    record = '{"indicator": {"id": "%s"}, "countryiso3code": "ABC", "date": "%d", "value": %d}'
    early, late = (dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2))
    given = [
        (record % ("AB.c", 2001, 1), "AB.c", "s", early), (record % ("AB.c", 2002, 2), "AB.c", "s", early),
        (record % ("AB.c", 2001, 3), "ab.C", "s", late), (record % ("ab.c", 2003, 4), "ab.c", None, None),
        ("[]", "ab.c", "s", late), (record % ("other", 2001, 5), "x.y", "s", late),
    ]
    layers.begin_with(spark.createDataFrame(given, layers.read("landed").schema))
    found = {(r["indicator_id"], r["year"]): (r["outcome"], r["value_before"], r["value_after"]) for r in repair.repair_indicator_ids(layers).collect()}
    assert found == {
        ("AB.c", 2001): ("changed", 1.0, 3.0), ("AB.c", 2003): ("added", None, 4.0),
        ("ab.C", 2001): ("removed", 3.0, None), ("ab.c", 2003): ("removed", 4.0, None),
    }
    fixed = [(p, i if i == "x.y" else "AB.c", s, t) for p, i, s, t in given]
    assert rows(layers.read("landed"), ["payload", "indicator_id", "source"]) == sorted(str(r[:3]) for r in fixed)
    assert rows(layers.read("id_repairs"), ["indicator_id", "spelling", "row_count"]) == ["('ab.C', 'AB.c', 1)", "('ab.c', 'AB.c', 2)"]
    assert rows(layers.silver(), SILVER_COLUMNS) == rows(silver_observations(layers.read("landed")), SILVER_COLUMNS)
    assert repair.repair_indicator_ids(layers).count() == 0


def test_repair_reads_again_only_loads_that_hold_a_wrong_id(spark, layers):
    record = '{"indicator": {"id": "A.b"}, "country": {"value": %s}, "countryiso3code": "ABC", "date": "%d", "value": %s}'
    loads = [None, *(dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3))]
    # Made-up rows: repeated ones, some without a load time, a value or a name, under two ids that are one.
    given = [
        (record % (name, 2000 + year, value), indicator_id, "s", load)
        for indicator_id, of in (("A.b", loads), ("A.B", [None, loads[2]])) for load in of
        for year, name, value in ((1, "null", "NaN"), (1, "null", "NaN"), (1, '"b"', "2"), (2, '"a"', "null"), (2, '"b"', "null"))
    ]
    layers.begin_with(spark.createDataFrame(given, layers.read("landed").schema))
    landed = layers.read("landed")
    wrong = landed.where("indicator_id = 'A.B'")
    again = landed.where(repair.in_loads_of(wrong))
    assert again.count() == 20 and len(again.inputFiles()) < len(landed.inputFiles())

    repair.repair_indicator_ids(layers)
    assert wrong.isEmpty() and layers.read("landed").count() == len(given)
    assert rows(layers.silver(), SILVER_COLUMNS) == rows(silver_observations(layers.read("landed")), SILVER_COLUMNS)


def test_rows_inserted_by_name_reach_every_layer(spark, folder):
    found = {r["layer"]: r for r in jobs.shared_tables_refresh(spark, folder).collect()}
    landed = read_landed(spark, folder)
    newest = landed.agg(F.max("ingestion_ts")).first()[0]
    before = silver_observations(landed.where(F.col("ingestion_ts").isNull() | (F.col("ingestion_ts") != F.lit(newest))))
    after = silver_observations(landed)
    assert found["bronze"]["rows_added"] == landed.where(F.col("ingestion_ts") == F.lit(newest)).count()
    assert found["silver"]["rows_added"] == after.exceptAll(before).count() > 0
    assert found["silver"]["rows_removed"] == before.exceptAll(after).count()
    assert found["bronze"]["rows_removed"] == 0 and found["gold_metrics"]["rows_after"] == gold_metrics(after).count()


def test_kpis_can_be_worked_out_from_their_inputs(spark, folder):
    landed = read_landed(spark, folder)
    inputs = {}
    for r in kpi_lineage(landed).collect():
        assert r["sources"] == sorted(set(r["sources"]))
        inputs.setdefault((r["country_iso3"], r["country_name"], r["year"], r["kpi"]), {})[r["indicator_id"], r["input_year"]] = r["input_value"]
    seen = 0
    for g in gold_metrics(silver_observations(landed)).collect():
        key = (g["country_iso3"], g["country_name"], g["year"])
        for kpi, level in (("population_yoy_growth", "SP.POP.TOTL"), ("gdp_yoy_growth", "NY.GDP.MKTP.CD"), ("gdp_per_capita", None)):
            used = inputs.pop((*key, kpi), None)
            assert (used is None) == (g[kpi] is None)
            if used is None:
                continue
            seen += 1
            if len(used) == 1:
                value = next(iter(used.values())) / (1 if level is None else 100)
            elif level is None:
                value = used["NY.GDP.MKTP.CD", key[2]] / used["SP.POP.TOTL", key[2]]
            else:
                old, new = (used[k] for k in sorted(used, key=lambda k: k[1]))
                value = (new - old) / old
            assert value == pytest.approx(g[kpi], nan_ok=True)
    assert seen and not inputs


def test_ranges_to_fetch_again_hold_exactly_the_open_years(spark):
    def run(run_id, day, indicators, first, last):
        return run_id, dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), indicators, first, last, 100, "s"

    runs = [
        run(1, 1, "A,B", 2000, 2009), run(2, 2, "A", 2003, 2004), run(3, 3, "A", 2008, 2_147_483_647),
        run(4, 3, "B,b", 2005, 2001), run(5, 4, "B", 1990, 2020), run(6, 5, "C", 2001, 2002), run(7, 5, "C", 2003, 2004),
    ]
    complete = {2, 5}
    names = "run_id long, started_at timestamp, indicators string, start_year int, end_year int, per_page int, source_label string"
    body = '[{"pages": 1}, []]'
    pages = [(i, i, 1, "A", 1, 1, 200, body) for i in complete]
    page_names = "page_fetch_id long, run_id long, request_no int, indicator_id string, page int, attempt int, http_status int, body string"
    found = refetch_requests(spark.createDataFrame(runs, names), spark.createDataFrame(pages, page_names)).collect()
    assert sorted(tuple(r) for r in found) == [("A", 2000, 2002), ("A", 2005, 2_147_483_647), ("C", 2001, 2004)]


def test_open_years_match_a_plain_count(spark, folder):
    runs, pages = read_fetch_runs(spark, folder), read_feed_pages(spark, folder)
    lands = {r["run_id"]: r["lands"] for r in feed.run_verdicts(runs, feed.page_facts(pages)).collect()}
    started = {r["run_id"]: r["started_at"] for r in runs.collect()}
    newest = {}
    for r in feed.run_requests(runs).collect():
        for year in range(r["start_year"], r["end_year"] + 1):
            key, order = (r["indicator_id"], year), (started[r["run_id"]], r["run_id"])
            newest[key] = max(newest.get(key, order), order)
    expected = {key for key, (_, run_id) in newest.items() if not lands[run_id]}
    found = refetch_requests(runs, pages).collect()
    assert {(r["indicator_id"], y) for r in found for y in range(r["start_year"], r["end_year"] + 1)} == expected
