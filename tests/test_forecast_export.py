"""Projections of invented series, and text files with awkward names."""

import csv
import glob

from panelkit.model import SILVER_SCHEMA
from panelkit.operators.export import wide_years, written_csv
from panelkit.operators.forecast import series_forecast
from panelkit.session import new_work_dir


def silver(spark, values, names=("Name", "Land")):
    rows = [(i, i, names[0], None, names[1], c, y, v, None, None, None, None) for (i, c, y), v in values.items()]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_steady_series_go_on_and_the_backtest_ignores_its_own_year(spark):
    line = {("A", "AAA", y): 100.0 + 2 * (y - 2000) for y in range(2000, 2010)}
    flat = {("B", "AAA", y): 5.0 + (-1) ** y for y in range(2000, 2010)}
    short = {("C", "AAA", y): 1.0 for y in range(2000, 2004)} | {("C", "AAA", 2005): None, ("C", "AAA", 2006): float("nan")}
    late = {("D", "AAA", 2_147_483_640 + y): 1e308 * (-1) ** y for y in range(7)}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in series_forecast(silver(spark, line | flat | short | late)).collect()}
    assert found["A", "AAA", 2009, "backtest"] == (118.0, 116.0, 118.0)
    assert [found["A", "AAA", 2009 + h, "forecast"] for h in (1, 2, 3)] == [(None, 118.0, 118.0 + 2 * h) for h in (1, 2, 3)]
    assert {k[0] for k in found} == {"A", "B", "D"} and {k[2] for k in found if k[0] == "D"} == {2_147_483_646, 2_147_483_647}
    assert all(abs(v[2]) < float("inf") for v in found.values())
    line["A", "AAA", 2009] = -1e6
    again = {tuple(r)[3]: r["predicted"] for r in series_forecast(silver(spark, line)).collect()}
    assert again["backtest"] == 118.0


def test_written_files_read_back_the_same(spark):
    names = ('say "hi", \\ twice\\', " two\nlines, Çédille ")
    values = {("A,1", "ÅBC", 1995): 0.1 + 0.2, ("A,1", "ÅBC", 2024): float("nan"), ("A,1", "ÅBC", 2025): 1.0, ("B", "abc", 1994): 1.0, ("B", "AbC", 2000): None}
    wide = wide_years(silver(spark, values, names))
    assert len(wide.columns) == 34 and wide.count() == 2
    path = new_work_dir(spark, "export-test")
    back = written_csv(wide, path)
    assert sorted(str(r) for r in back.collect()) == sorted(str(r) for r in wide.collect())
    assert {r["indicator_name"] for r in back.collect()} == {names[0]}
    for name in glob.glob(f"{path.removeprefix('file:').replace('//', '/')}/*.csv"):
        with open(name, newline="", encoding="utf-8") as lines:
            assert next(csv.reader(lines))[:4] == ["indicator_id", "indicator_name", "country_iso3", "country_name"]
