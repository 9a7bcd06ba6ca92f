"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize


def components(links: DataFrame) -> DataFrame:
    """One row (node, label) for each end of a link (a, b); label: the component's least node.

    Each pass ties the larger neighbours of every node to its least neighbour, then the
    smaller ones; the number of passes grows with the logarithm of the longest chain. Only
    aggregates with map-side combine and joins are used, so no component has to fit in a task.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    )
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        new = materialize(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
            .union(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
        same = new.count() == edges.count() and new.join(edges, ["u", "v"], "left_anti").isEmpty()
        edges = new
        if same:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    )
