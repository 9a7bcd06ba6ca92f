"""Exact nearest vectors by inner product, with a vector-approximation file.

Vectors lie in blocks that hold each component twice: as the number of the cell it falls in, and
as it is. The cells alone give bounds for every score. A query reads exact vectors only where the
upper bound reaches the k-th greatest lower bound, so what it leaves out cannot belong to the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import stored

#: Cells of a component.
CELLS = 64
#: Queries and vectors of a block.
QUERIES, VECTORS = 1024, 4096
LONG = np.iinfo(np.int64)


def _blocks(vectors: DataFrame, scale: int, size: int) -> DataFrame:
    """Blocks of up to `size` vectors of one width: width, ids, low and step of each component's cells, cells, exact."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            whole = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            width = np.array([len(x) if x.is_valid else -1 for x in lists])
            first = np.cumsum(np.maximum(width, 0)) - np.maximum(width, 0)
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for own in np.unique(width[width >= 0]):
                rows = np.flatnonzero(width == own)
                exact = whole[first[rows, None] + np.arange(own)]
                fine = np.isfinite(exact).all(1)
                with np.errstate(over="ignore"):
                    # Rounded components are whole numbers that a double holds exactly, however large.
                    rows, exact = rows[fine], np.nan_to_num(np.floor(scale * exact[fine]))
                for at in range(0, len(rows), size):
                    part = exact[at : at + size]
                    low = part.min(0)
                    step = part.max(0) / CELLS - low / CELLS
                    cells = np.minimum((part - low) // np.where(step > 0, step, 1), CELLS - 1).astype(np.uint8)
                    held = (ids[rows[at : at + size]].astype(np.int64), low, step, cells, part)
                    yield pa.record_batch({"width": [int(own)]} | {k: [v.tobytes()] for k, v in zip(("ids", "low", "step", "cells", "exact"), held, strict=True)})

    vectors = vectors.where("vec_id is not null and embedding is not null and not exists(embedding, x -> x is null)")
    return vectors.select("vec_id", "embedding").mapInArrow(work, "width long, ids binary, low binary, step binary, cells binary, exact binary")


def _scores(exact: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers; those beyond 64 bits become the greatest or least such number."""
    if np.abs(query).max(initial=0) * np.abs(exact).max(initial=0) * (len(query) + 1) < 2.0**62:
        return exact.astype(np.int64) @ query.astype(np.int64)
    query = [int(x) for x in query]
    return np.array([min(max(sum(int(x) * y for x, y in zip(v, query, strict=True)), LONG.min), LONG.max) for v in exact], np.int64)


def _search(k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                get = lambda c, kind: np.frombuffer(batch.column(c)[row].as_buffer(), kind)
                ids, width = get("ids", np.int64), batch.column("width")[row].as_py()
                low, step = get("low", np.float64), get("step", np.float64)
                exact = get("exact", np.float64).reshape(len(ids), width)
                cells = get("cells", np.uint8).reshape(len(ids), width).astype(np.float64)
                asked = get("asked", np.int64)
                queries = get("query", np.float64).reshape(len(asked), width)
                middle = low + (cells + 0.5) * step
                most = np.abs(middle).max(0)
                found: list[tuple[np.ndarray, ...]] = []
                for at in range(0, len(queries), 256):
                    part = queries[at : at + 256]
                    with np.errstate(over="ignore", invalid="ignore"):
                        near = part @ middle.T
                        # Half a cell, and what sums of doubles can be off by.
                        slack = np.abs(part) @ (step / 2 + 1e-9 * most) + 1e-6
                    for own, query, about, wide in zip(asked[at : at + 256], part, near, slack, strict=True):
                        other = ids != own
                        if np.isfinite(wide) and np.isfinite(about).all():
                            about[~other] = -np.inf
                            last = np.partition(about, -k)[-k] if len(about) > k else -np.inf
                            other &= about >= last - 2 * wide
                        some = np.flatnonzero(other)
                        score = _scores(exact[some], query)
                        best = np.lexsort((ids[some], -score.astype(object) if (score == LONG.min).any() else -score))[:k]
                        found.append((np.full(len(best), own), ids[some][best], score[best]))
                if found:
                    query, vec, score = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.record_batch({"query_id": query, "vec_id": vec, "score": score})

    return work


def nearest(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Per query its k vectors of the greatest score: query_id, rank, vec_id, score.

    vectors: vec_id, embedding. Components count as floor(scale * x). queries says which rows are
    queries; no query finds its own vec_id. Equal scores go by the smaller vec_id, and scores beyond a long
    count as its greatest or least value. Rows take no part whose vector is null or has a component that is null
    or not finite; others meet vectors of their own width. A row that is repeated is found once.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").distinct()
    asked = _blocks(vectors.where(queries), scale, QUERIES)

    asked = stored(asked.selectExpr("width", "ids asked", "exact query"), "query-blocks")
    blocks = stored(_blocks(vectors, scale, VECTORS), "vector-blocks")
    # Every block of queries meets every block of vectors of its width, spread over all tasks.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = max(1, int(parts**0.5))
    asked = asked.withColumn("x", F.pmod(F.xxhash64("asked"), F.lit(side))).withColumn("y", F.explode(F.sequence(F.lit(0), F.lit(side - 1))))
    blocks = blocks.withColumn("y", F.pmod(F.xxhash64("ids"), F.lit(side))).withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(side - 1))))
    found = blocks.join(asked, ["width", "x", "y"]).drop("x", "y").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = "row_number() over (partition by query_id order by score desc, vec_id) as rank"
    return found.distinct().selectExpr("query_id", order, "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vec_id, among all."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
