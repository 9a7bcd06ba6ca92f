"""Invariants: input order and partitioning change nothing; empty input gives typed, empty
tables; silver keys are unique."""

import os

from pyspark.sql import functions as F

from panelkit.model import GOLD_SCHEMA, LANDED_SCHEMA, SILVER_SCHEMA
from panelkit.operators import gold, silver
from panelkit.sources.tables import read_landed


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_order_and_partitioning_do_not_matter(spark, data_dir):
    landed = read_landed(spark, os.path.join(data_dir, "odd"))
    shuffled = landed.orderBy(F.rand(7)).repartition(13)
    single = landed.coalesce(1)
    base = _rows(silver.silver_observations(landed))
    assert _rows(silver.silver_observations(shuffled)) == base
    assert _rows(silver.silver_observations(single)) == base
    g = _rows(gold.gold_kpis_latest(gold.gold_metrics(silver.silver_observations(shuffled))))
    assert g == _rows(gold.gold_kpis_latest(gold.gold_metrics(silver.silver_observations(landed))))


def test_silver_keys_are_unique(spark, data_dir):
    s = silver.silver_observations(read_landed(spark, os.path.join(data_dir, "odd")))
    assert s.groupBy("indicator_id", "country_iso3", "year").count().where("count > 1").count() == 0


def test_empty_input_gives_typed_empty_tables(spark):
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    s = silver.silver_observations(empty)
    m = gold.gold_metrics(s)
    k = gold.gold_kpis_latest(m)
    assert s.schema == SILVER_SCHEMA or [f.dataType for f in s.schema] == [f.dataType for f in SILVER_SCHEMA]
    assert [f.name for f in m.schema] == [f.name for f in GOLD_SCHEMA]
    assert [f.dataType for f in m.schema] == [f.dataType for f in GOLD_SCHEMA]
    assert s.count() == m.count() == k.count() == 0
