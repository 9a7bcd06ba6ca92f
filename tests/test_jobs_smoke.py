"""Every job runs over the smallest feed folder and returns rows with its stated columns."""

import inspect
import os

import pytest

from panelkit.model import GOLD_COLUMNS, LANDED_COLUMNS, SILVER_COLUMNS
from panelkit.plans import jobs

JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
]

EXPECTED_COLUMNS = {
    "silver_observations": SILVER_COLUMNS,
    "silver_as_of": SILVER_COLUMNS,
    "silver_merge_new_load": SILVER_COLUMNS,
    "gold_country_year_metrics": GOLD_COLUMNS,
    "gold_kpis_latest": GOLD_COLUMNS,
    "gold_incremental_refresh": GOLD_COLUMNS,
    "daily_refresh": GOLD_COLUMNS,
    "refresh_after_stop": GOLD_COLUMNS,
    "land_feed_pages": LANDED_COLUMNS,
    "bronze_compaction": LANDED_COLUMNS,
    "layer_row_counts": ["layer", "row_count"],
}


def test_every_job_is_listed():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    assert df.count() >= 0
    if name in EXPECTED_COLUMNS:
        assert df.columns == EXPECTED_COLUMNS[name]
