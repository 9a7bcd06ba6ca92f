"""Queries that SQL can state exactly, checked against that SQL run in DuckDB."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from panelkit.operators.quality import EXACT_DUPLICATE_ROWS_SQL, exact_duplicate_rows
from panelkit.sources.pages import RUN_REQUESTS_SQL, run_requests
from panelkit.sources.tables import read_fetch_runs, read_landed, table_path

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _duck(folder, sql, *tables):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con.sql(sql)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_run_requests_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    want = sorted(_duck(folder, RUN_REQUESTS_SQL, "fetch_runs").fetchall(), key=repr)
    got = sorted((tuple(r) for r in run_requests(read_fetch_runs(spark, folder)).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_exact_duplicates_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rel = _duck(folder, EXACT_DUPLICATE_ROWS_SQL, "raw_observations")
    want = sorted(
        ((p, i, s, None if t is None else (t - EPOCH) // dt.timedelta(microseconds=1), n) for p, i, s, t, n in rel.fetchall()),
        key=repr,
    )
    df = exact_duplicate_rows(read_landed(spark, folder)).withColumn("ingestion_ts", F.unix_micros("ingestion_ts"))
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == want
