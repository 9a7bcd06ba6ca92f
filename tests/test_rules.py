"""Record rules, growth, coercion and the selection rule on hand-built rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from panelkit.functions.values import safe_growth, text_to_double
from panelkit.model import LANDED_SCHEMA
from panelkit.operators import quality, silver


def _landed(spark, payloads, ts=None, ind="SP.POP.TOTL"):
    return spark.createDataFrame([(p, ind, "indicator-feed", ts) for p in payloads], LANDED_SCHEMA)


def _record(**over):
    """An invented record of the island of Zed, in an order no feed uses."""
    names = {"indicator": ("SP.POP.TOTL", "People living there"), "country": ("ZD", "Zed")}
    rec = {k: dict(zip(("id", "value"), v)) for k, v in names.items()}
    return rec | dict(date="1998", countryiso3code="ZED", value=731, decimal=1, unit="heads", obs_status="E") | over


def _json(rec):
    import json

    return json.dumps(rec, ensure_ascii=False)


def test_code_and_year_rules(spark):
    cases = {
        "COL": True, "col": True, "ÑÁÉ": True,
        "CO": False, "123": False, "": False, "C1L": False, "COL\n": False,
    }
    payloads = [_json(_record(countryiso3code=c)) for c in cases]
    got = {r["country_iso3"] for r in silver.candidates(_landed(spark, payloads)).collect()}
    assert got == {c for c, ok in cases.items() if ok}

    years = {"2022": 2022, "0007": 7, "20A2": None, "2020Q1": None, "-5": None, " 2020": None, "": None,
             "99999999999": None, "٢٠٢٠": None}
    payloads = [_json(_record(date=d)) for d in years] + [_json(_record(date=2020)), _json(_record(date=None))]
    got = sorted(r["year"] for r in silver.candidates(_landed(spark, payloads)).collect())
    assert got == sorted([y for y in years.values() if y is not None] + [2020])


def test_value_typing_in_silver_and_audit(spark):
    values = [10.0, None, "foo", "12.5", True]
    payloads = [_json(_record(value=v, date=str(2000 + i))) for i, v in enumerate(values)]
    payloads.append(_json({k: v for k, v in _record(date="2010").items() if k != "value"}))
    # A bare NaN token, as some feeds write it.
    payloads.append(_json(_record(date="2011")).replace("731", "NaN"))
    landed = _landed(spark, payloads)
    by_year = {r["year"]: r["value"] for r in silver.candidates(landed).collect()}
    assert by_year[2000] == 10.0
    assert by_year[2001] is None and by_year[2002] is None and by_year[2003] is None and by_year[2004] is None
    assert by_year[2010] is None
    assert math.isnan(by_year[2011])
    flags = [r["value_ok"] for r in quality.flag_numeric_value(landed).collect()]
    assert flags == [True, True, False, False, True, True, True]


def test_a_record_is_valid_when_all_three_rules_hold(spark):
    """Every mix of fields that keep or break their rule."""
    codes = {"ZED": True, "ñáé": True, "Z3D": False, None: False}
    dates = {"1998": True, "١٩٩٨": True, "98Q4": False, 1998: False}
    values = {-0.25: True, None: True, False: True, "731": False}
    mixes = [(c, d, v) for c in codes for d in dates for v in values]
    payloads = [_json(_record(countryiso3code=c, date=d, value=v)) for c, d, v in mixes]
    found = {r["payload"]: r for r in quality.validate_observations(_landed(spark, payloads)).collect()}
    for payload, (c, d, v) in zip(payloads, mixes):
        r = found[payload]
        assert (r["code_ok"], r["year_ok"], r["value_ok"]) == (codes[c], dates[d], values[v])
        assert r["is_valid"] == (codes[c] and dates[d] and values[v])
    broken = quality.validate_observations(_landed(spark, ['["ZED"]', payloads[0][:-1]])).collect()
    assert not any(r["is_valid"] or r["value_ok"] for r in broken)


def test_unreadable_payloads_are_rejected(spark):
    payloads = ['{"countryiso3code": "COL", "date": "2020"', "not json", "null", "[]", _json(_record())]
    rej = quality.rejected_observations(_landed(spark, payloads)).collect()
    assert [r["reason"] for r in rej] == ["not_object"] * 4


def test_growth_gives_back_the_rate_a_level_grew_by(spark):
    """The rate is relative to the level before; without either level, or from zero, there is none."""
    rates = [-1.0, -0.375, 0.0, 0.0625, 7.5]
    pairs = [(before * (1 + rate), before, rate) for before in (0.5, 64.0, 2.0**40) for rate in rates]
    pairs += [(None, 64.0, None), (64.0, None, None), (None, None, None), (3.25, 0.0, None), (0.0, 0.0, None)]
    df = spark.createDataFrame(pairs, "value double, prev double, rate double")
    for r in df.withColumn("found", safe_growth(F.col("value"), F.col("prev"))).collect():
        assert r["found"] == r["rate"]


def test_numeric_text(spark):
    cases = {"1.5": 1.5, " 2 ": 2.0, "1e3": 1000.0, "": None, "foo": None, "1,5": None, None: None,
             "1_000": None, "٢": None, "true": None, "-0.5": -0.5}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = [r[0] for r in df.select(text_to_double(F.col("t"))).collect()]
    assert got == list(cases.values())
    nan = spark.createDataFrame([("NaN",), ("-Infinity",)], "t string").select(text_to_double(F.col("t"))).collect()
    assert math.isnan(nan[0][0]) and nan[1][0] == float("-inf")


def test_selection_rule(spark):
    t1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)

    def pick(rows):
        landed = spark.createDataFrame(
            [(_json(_record(value=v)), "SP.POP.TOTL", "s", ts) for ts, v in rows], LANDED_SCHEMA
        )
        out = silver.silver_observations(landed).collect()
        assert len(out) == 1
        return out[0]["value"]

    assert pick([(t1, 10), (t2, 11)]) == 11
    assert pick([(t1, 10), (t2, None)]) is None
    assert pick([(t1, 10), (t1, 12)]) == 12
    assert pick([(None, 99), (t1, 1)]) == 1


def test_no_python_udf_and_single_parse(spark):
    landed = _landed(spark, [_json(_record())])
    plan = silver.silver_observations(landed)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1


def test_coerce_numeric_keeps_number_spelling(spark):
    payloads = ['{"value": 1e3}', '{"value": 68639195513.807}', '{"value": " 2 "}', '{"value": "1,5"}',
                '{"value": true}', '{"value": null}', '{"indicator": {"value": "x"}, "value": 1.0}', "[]"]
    rows = quality.coerce_numeric(_landed(spark, payloads)).collect()
    assert [r["value_raw"] for r in rows] == ["1e3", "68639195513.807", " 2 ", "1,5", "true", None, "1.0"]
    assert [r["value_num"] for r in rows] == [1000.0, 68639195513.807, 2.0, None, None, None, 1.0]


def test_field_of_unexpected_type_keeps_the_record(spark):
    payloads = [
        _json(_record(date="2001", decimal="2")),
        _json(_record(date="2002", decimal=1.5)),
        _json(_record(date="2003", decimal=99999999999)),
        _json(_record(date="2004", decimal=7)),
        _json(_record(date="2005", indicator="not an object")),
        _json(_record(date="2006", country=[1, 2])),
        _json(_record(date="2007", indicator={"id": 5, "value": "n"})),
    ]
    got = {r["year"]: r for r in silver.candidates(_landed(spark, payloads)).collect()}
    assert sorted(got) == [2001, 2002, 2003, 2004, 2005, 2006, 2007]
    assert [got[y]["decimal"] for y in (2001, 2002, 2003, 2004)] == [None, None, None, 7]
    assert got[2005]["indicator_code"] is None and got[2006]["country_name"] is None
    assert got[2007]["indicator_code"] == "5"
    assert quality.rejected_observations(_landed(spark, payloads)).count() == 0
