"""Text quality, learnt from trusted good texts and unlabelled ones.

The classifier is linear in the logarithmic odds and minimises the non-negative risk of learning
from positive and unlabelled examples: the unlabelled texts stand for the whole corpus, the share
of good texts among them is the class prior, and the part of the risk that estimates bad texts may
not fall below zero. Bad labels serve the estimate of the prior only.

Features are the character kinds of a text, alone and in pairs, and how it repeats its words. They
hold for any language and do not look at what a text says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import slices, span_hashes, utf8, word_bounds
from panelkit.session import stored

#: Good texts that a training takes at most. As many unlabelled ones give a first guess.
SAMPLE = 4000
#: Steps from that guess, each over all unlabelled texts.
PASSES = 5
_KINDS = ("0123456789", " \t", "\n\r", ".", ",", "!", "?", ";:", "\"'`", "-_", "|", "#", "$", "%", "&", "*", "@", "/\\", "()[]{}<>", "+=^~")
_KIND = np.zeros(256, np.int64)
_KIND[65:91] = 1
_KIND[128:] = 2
for _i, _chars in enumerate(_KINDS):
    _KIND[[ord(c) for c in _chars]] = 3 + _i
N_KINDS = 3 + len(_KINDS)
#: Numbers for each text.
WIDTH = N_KINDS * N_KINDS + 4


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of numbers for each text."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    kind = _KIND[data]
    pair = kind * N_KINDS + np.append(kind[1:], 0)
    pair[offsets[1:][size > 0] - 1] = 0
    width = N_KINDS * N_KINDS
    pairs = np.bincount(row * width + pair, minlength=n * width).reshape(n, width)
    starts, ends = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    of = np.searchsorted(offsets, starts, "right") - 1
    count = np.bincount(of, minlength=n)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((words, of))
    new = np.ones(len(words))
    new[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
    some = np.maximum(count, 1)
    more = [
        np.bincount(of, again, n) / some, np.bincount(of[order], new, n) / np.sqrt(some), np.log1p(count),
        np.bincount(of, ends - starts, n) / some / 10,
    ]
    return np.column_stack([np.sqrt(pairs / np.maximum(size, 1)[:, None]), *more]).astype(np.float32)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and constant that minimise the non-negative risk, by Adam over all examples at once."""
    both = np.concatenate([good, unlabelled]).astype(np.float64)
    mean, spread = both.mean(0), both.std(0) + 1e-2
    good, unlabelled = (np.column_stack([(x - mean) / spread, np.ones(len(x))]) for x in (good, unlabelled))
    weights, first, second = (np.zeros(good.shape[1]) for _ in range(3))
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    for step in range(1, steps + 1):
        p, u = chance(good), chance(unlabelled)
        bad = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        on_bad = unlabelled.T @ u / len(u) - prior * (good.T @ p) / len(p)
        slope = prior * (good.T @ (p - 1)) / len(p) + on_bad if bad >= 0 else -on_bad
        slope[:-1] += 1e-3 * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - 0.03 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1] / spread, float(weights[-1] - (weights[:-1] * mean / spread).sum())


def _feature_rows(docs: DataFrame) -> DataFrame:
    """Features of each row's text, as bytes x."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in slices(offsets):
                rows = features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]).astype(np.float16)
                yield pa.record_batch({"x": pa.array([r.tobytes() for r in rows], pa.binary())})

    return docs.select("text").mapInArrow(work, "x binary")


def _table(rows: pa.Array | list[bytes]) -> np.ndarray:
    held = b"".join(x if isinstance(x, bytes) else x.as_py() for x in rows)
    return np.frombuffer(held, np.float16).reshape(-1, WIDTH).astype(np.float64)


def _over_all(rows: DataFrame, weights: np.ndarray, constant: float) -> np.ndarray:
    """Over all rows: the sums of the chance times each feature, of the chance, and of the loss as a bad text,
    and their number. Each task gives one row of sums."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(WIDTH + 3)
        for batch in batches:
            if len(batch):
                x = _table(batch.column("x"))
                odds = np.clip(x @ weights + constant, -30, 30)
                chance = 1 / (1 + np.exp(-odds))
                sums += [*(chance @ x), chance.sum(), np.log1p(np.exp(odds)).sum(), len(x)]
        yield pa.record_batch({"sums": pa.array([sums.tobytes()], pa.binary())})

    found = rows.mapInArrow(work, "sums binary").collect()
    return sum((np.frombuffer(r["sums"]) for r in found), np.zeros(WIDTH + 3))


def refine(model: tuple[np.ndarray, float], good: np.ndarray, some: np.ndarray, every: DataFrame, prior: float) -> tuple[np.ndarray, float]:
    """The model after PASSES Newton steps on the risk over all unlabelled rows. The slope is exact;
    only the curvature comes from `some` of them."""
    weights, constant = model
    mean, spread = some.mean(0), some.std(0) + 1e-2
    good, some = (np.column_stack([(x - mean) / spread, np.ones(len(x))]) for x in (good, some))
    at = np.append(weights * spread, constant + weights @ mean)
    for _ in range(PASSES):
        weights = at[:-1] / spread
        sums = _over_all(every, weights, float(at[-1] - weights @ mean))
        n = sums[-1]
        p = 1 / (1 + np.exp(-np.clip(good @ at, -30, 30)))
        u = 1 / (1 + np.exp(-np.clip(some @ at, -30, 30)))
        on_bad = np.append((sums[:WIDTH] - sums[WIDTH] * mean) / spread, sums[WIDTH]) / n - prior * (good.T @ p) / len(p)
        bad = sums[-2] / n + prior * np.log1p(-p + 1e-12).mean()
        if bad < 0:  # the risk of bad texts may not fall below zero
            break
        ridge = np.append(np.full(WIDTH, 1e-3), 1e-6)
        slope = prior * (good.T @ (p - 1)) / len(p) + on_bad + np.append(ridge[:-1] * at[:-1], 0)
        curve = (some.T * (u * (1 - u))) @ some / len(some) + np.diag(ridge + 1e-3)
        step = np.linalg.solve(curve, slope)
        at = at - step * min(1, 2 / np.abs(some @ step).max())
    weights = at[:-1] / spread
    return weights, float(at[-1] - weights @ mean)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Weights and constant, learnt from up to `sample` texts labelled 1 and from all texts as unlabelled.

    labels: doc_id, quality. Without any good text every score is 0.5.
    """
    marks = labels.where("quality in (0, 1)").select("doc_id", "quality")
    prior = marks.agg(F.avg("quality")).first()[0]
    if not prior:
        return np.zeros(WIDTH), 0.0
    prior = min(float(prior), 0.99)
    good = marks.where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(sample).select("doc_id")
    good = _table([r["x"] for r in _feature_rows(docs.join(F.broadcast(good), "doc_id", "left_semi")).collect()])
    every = stored(_feature_rows(docs), "text-features")
    # About twice as many as needed by their hash, so that no task sends more than its share.
    part = min(1.0, 2 * sample / max(every.count(), 1))
    some = every.where(F.pmod(F.xxhash64("x"), F.lit(1 << 30)) < int(part * (1 << 30)))
    some = _table([r["x"] for r in some.orderBy(F.xxhash64("x")).limit(sample).collect()])
    if not len(good) or not len(some):
        return np.zeros(WIDTH), 0.0
    return refine(fit(good, some, prior), good, some, every, prior)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """docs with `score`, the chance from 0 to 1 that the text is good. A null text counts as empty."""
    weights, constant = model

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in slices(offsets):
                odds = features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) @ weights + constant
                part = batch.slice(a, b - a)
                columns = {c: part.column(c) for c in part.schema.names if c != "score"}
                yield pa.record_batch(columns | {"score": 1 / (1 + np.exp(-np.clip(odds, -500, 500)))})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "score"]
    return docs.mapInArrow(work, ", ".join([*fields, "score double"]))


def held_out() -> Column:
    """Whether a doc_id is kept from training: one in three, by its CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def classified(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs with held_out, score and predicted (1 for a score of 0.5 or more)."""
    known = docs.select("doc_id", "text").where(~held_out())
    model = train(known, labels.where(~held_out()))
    return score(docs, model).withColumn("held_out", held_out()).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = classified(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", "held_out", "score", "predicted")
