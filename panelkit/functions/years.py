"""Rows for each year of a span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Years that one array holds at most.
BLOCK = 4096


def each_year(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """rows once for every ``year`` from ``first`` to ``last``, which must not come before it.

    Years are read from feeds, so a span can be as wide as integers go. Blocks of years are made
    first and then the years of each, so that no row holds a whole span."""
    # Generated code would gather what both steps make of a row; `transform` keeps the first step out of it.
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((last - first) / BLOCK))
    starts = F.transform(numbers, lambda i: first + i * BLOCK)
    blocks = rows.select("*", last.alias("_last"), F.explode(starts).alias("_from"))
    end = F.least(F.col("_from") + (BLOCK - 1), F.col("_last"))
    years = F.explode(F.sequence(F.col("_from").cast("int"), end.cast("int")))
    return blocks.withColumn("year", years).drop("_last", "_from")
