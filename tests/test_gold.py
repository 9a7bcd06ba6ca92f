"""Gold metrics on a hand-built panel with missing years, zero bases, NULL rows and a
country whose name changes within a year."""

import datetime as dt

from panelkit.model import SILVER_SCHEMA
from panelkit.operators.gold import gold_kpis_latest, gold_metrics

POP, GDP, PCAP, PGROW, GGROW = "SP.POP.TOTL", "NY.GDP.MKTP.CD", "NY.GDP.PCAP.CD", "SP.POP.GROW", "NY.GDP.MKTP.KD.ZG"

# (code, name, year, {indicator: value}); a missing indicator has no silver row.
PANEL = [
    ("AAA", "Alpha", 2019, {POP: 100.0, GDP: 1000.0}),
    ("AAA", "Alpha", 2020, {POP: 110.0, GDP: 1210.0, PCAP: 12.0, PGROW: 2.5}),
    ("AAA", "Alpha", 2022, {POP: 121.0, GDP: 605.0, GGROW: 0.0}),
    ("BBB", "Beta", 2020, {POP: 0.0, GDP: -100.0}),
    ("BBB", "Beta", 2021, {POP: 50.0, GDP: -50.0}),
    ("BBB", "Beta", 2022, {POP: None}),
    ("CCC", "Gamma", 2020, {POP: 10.0}),
    ("CCC", "Gamma", 2021, {GDP: 40.0}),
    ("CCC", "Gamma", 2022, {POP: 20.0, GDP: 60.0}),
    ("DDD", "New name", 2021, {GDP: 20.0}),
    ("DDD", "Old name", 2021, {POP: 5.0}),
]

# (code, name, year) -> (gdp_per_capita, population_yoy_growth, gdp_yoy_growth)
EXPECTED = {
    ("AAA", "Alpha", 2019): (10.0, None, None),
    ("AAA", "Alpha", 2020): (12.0, 0.025, 0.21),
    ("AAA", "Alpha", 2022): (5.0, 0.1, 0.0),
    ("BBB", "Beta", 2020): (None, None, None),
    ("BBB", "Beta", 2021): (-1.0, None, -0.5),
    ("BBB", "Beta", 2022): (None, None, None),
    ("CCC", "Gamma", 2020): (None, None, None),
    ("CCC", "Gamma", 2021): (None, None, None),
    ("CCC", "Gamma", 2022): (3.0, None, 0.5),
    ("DDD", "New name", 2021): (None, None, None),
    ("DDD", "Old name", 2021): (None, None, None),
}


def _silver(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (ind, ind, ind, code[:2], name, code, year, value, "", "", 0, ts)
        for code, name, year, vals in PANEL
        for ind, value in vals.items()
    ]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_golden_panel(spark):
    got = {
        (r.country_iso3, r.country_name, r.year): (r.gdp_per_capita, r.population_yoy_growth, r.gdp_yoy_growth)
        for r in gold_metrics(_silver(spark)).collect()
    }
    assert got.keys() == EXPECTED.keys()
    for k, exp in EXPECTED.items():
        for g, e in zip(got[k], exp):
            assert (g is None and e is None) or abs(g - e) < 1e-12, (k, got[k], exp)


def test_latest_keeps_ties_and_null_rows(spark):
    latest = gold_kpis_latest(gold_metrics(_silver(spark))).collect()
    assert sorted((r.country_iso3, r.country_name, r.year) for r in latest) == [
        ("AAA", "Alpha", 2022),
        ("BBB", "Beta", 2022),
        ("CCC", "Gamma", 2022),
        ("DDD", "New name", 2021),
        ("DDD", "Old name", 2021),
    ]


def test_absent_indicator_still_has_column(spark):
    only_pop = _silver(spark).where("indicator_id = 'SP.POP.TOTL'")
    g = gold_metrics(only_pop)
    assert "gdp_growth_pct_ind" in g.columns
    assert g.where("gdp_current_usd is not null").count() == 0


def test_extra_indicators_get_their_own_columns(spark):
    from panelkit.operators.gold import discover_extra_indicators

    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    extra_rows = [("SE.XYZ.AAAB", "SE.XYZ.AAAB", "x", "AA", "Alpha", "AAA", 2019, 7.5, "", "", 0, ts)]
    silver = _silver(spark).unionByName(spark.createDataFrame(extra_rows, SILVER_SCHEMA))
    extra = discover_extra_indicators(silver)
    assert extra == {"SE.XYZ.AAAB": "SE.XYZ.AAAB"}
    g = gold_metrics(silver, extra)
    assert g.columns[-1] == "SE.XYZ.AAAB" and len(g.columns) == 14
    row = g.where("country_iso3 = 'AAA' and year = 2019").collect()[0]
    assert row["SE.XYZ.AAAB"] == 7.5 and row["gdp_per_capita"] == 10.0
    assert gold_metrics(silver).columns == gold_metrics(_silver(spark)).columns
