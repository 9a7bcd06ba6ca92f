"""Texts scored by the weight of all ways to write them.

A text's probability is the total weight of its lattice. Each word can be written in the pieces of an
existing vocabulary, in every way there is, or as a whole if the training texts have it. Pieces start with the
weights their vocabulary gives them and take those of their share in the best cuts of the training words.
The part left for writing words in pieces follows from how many different words the training texts have, as
that tells how often a new one comes. No piece crosses the space before a word, so the lattice of a text is
that of its words one after another, and each different word is worked out once for the whole corpus.

A text also tells about itself: its language, its subject, its names. So each word's weight mixes in the
share it has of the words before it, as if the general one had been seen in PRIOR words already.

Words that make up more than 1/FREQUENT of the training tokens are few, however large the corpus, so
each task holds them; all others are joined by word. Both ways give the same score.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.lattice import Pieces, cut
from panelkit.llm.subwords import vocabulary
from panelkit.llm.text import LOWER, U64, slices, span_hashes, utf8, word_bounds
from panelkit.session import stored

FREQUENT = 1 << 18
#: Stands for the end of a text among the hashes of words.
END = 0
#: Training pieces that the vocabulary's own weights count as.
OWN_WEIGHT = 1000.0
#: Words of a text itself that weigh as much as all training texts.
PRIOR = 300
#: Columns of a trained model: words by hash for kind 0, pieces by number for kind 1.
FIELDS = ["kind", "h", "n", "spelled"]


@cache
def _own_pieces(path: str) -> Pieces:
    names, _, weights = vocabulary(path)
    return Pieces(names, np.arange(len(names)), weights)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, tuple]]:
    """Per slice: its rows, the row of each word, the different words' hashes, which of them each word is, and
    the different words' bytes after a space, as (data, starts, ends)."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for a, b in slices(offsets, 1 << 21):
            own, at = LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
            starts, ends = word_bounds(own, at)
            found, first, which = np.unique(span_hashes(own, starts, ends), return_index=True, return_inverse=True)
            size = ends[first] - starts[first] + 1
            last = np.cumsum(size)
            place = np.arange(last[-1] if len(last) else 0) - np.repeat(last - size, size)
            spaced = np.where(place, own[np.repeat(starts[first], size) + place - 1], 32).astype(np.uint8) if len(place) else own[:0]
            row = np.searchsorted(at, starts, "right") - 1
            yield batch.slice(a, b - a), row, found, which, (spaced, last - size, last)


def word_counts(docs: DataFrame, learned: Column) -> DataFrame:
    """(h, word, n): every different word of the texts after a space, and how often the learned ones have it.
    The end of a text counts as a word without bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, found, which, (data, starts, ends) in _words(batches):
            counts = part.column("learned").to_numpy(zero_copy_only=False)
            times = np.bincount(which, counts[row], len(found)).astype(np.int64)
            offsets = np.append(starts, ends[-1:] if len(ends) else [0]).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            words = pa.concat_arrays([words.cast(pa.binary()), pa.array([b""], pa.binary())])
            h, n = np.append(found.view(np.int64), END), np.append(times, int(counts.sum()))
            yield pa.record_batch({"h": h, "word": words, "n": n})

    rows = docs.select("text", learned.alias("learned")).mapInArrow(count, "h long, word binary, n long")
    return stored(rows.groupBy("h", "word").agg(F.sum("n").alias("n")), "word-counts")


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(column.cast(pa.string()))
    return data, offsets[:-1], offsets[1:]


def _piece_counts(words: DataFrame, model: str) -> DataFrame:
    """(h, n): how often the best cuts of all learned words have each piece."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary(model)[0]))
        for batch in batches:
            _, size, ids = cut(_own_pieces(model), *_spans(batch.column("word")))
            total += np.bincount(ids, np.repeat(batch.column("n").to_numpy(), size), len(total))
        some = np.flatnonzero(total)
        yield pa.record_batch({"h": some, "n": total[some].astype(np.int64)})

    found = words.where("n > 0").select("word", "n").mapInArrow(work, "h long, n long")
    return stored(found.groupBy("h").agg(F.sum("n").alias("n")), "piece-counts")


def _spelled(words: DataFrame, pieces: DataFrame, model: str) -> DataFrame:
    """words with `spelled`, the logarithmic weight of all ways to write each in pieces."""
    names, _, weights = vocabulary(model)
    share = OWN_WEIGHT * np.exp(weights)
    used = pieces.toPandas()  # as many as the vocabulary has, at most
    share[used["h"].to_numpy(np.int64)] += used["n"].to_numpy(np.int64)
    weights = np.log(share / share.sum())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Pieces(names, np.arange(len(names)), weights)
        for batch in batches:
            spelled = cut(known, *_spans(batch.column("word")), np.logaddexp)[0]
            yield pa.record_batch({"h": batch.column("h"), "n": batch.column("n"), "spelled": spelled})

    rows = words.select("h", "word", "n").mapInArrow(work, "h long, n long, spelled double")
    return rows.groupBy("h").agg(F.sum("n").alias("n"), F.max("spelled").alias("spelled"))


def train(docs: DataFrame, model: str, learned: Column | None = None) -> DataFrame:
    """The model (see FIELDS) of the texts in docs, or of the `learned` ones among them. The words of the others
    get their weight too, so that `score` need not look for them."""
    words = word_counts(docs, F.lit(True) if learned is None else learned)
    pieces = _piece_counts(words, model)
    both = _spelled(words, pieces, model).withColumn("kind", F.lit(0)).select(FIELDS)
    return stored(both.union(pieces.select(F.lit(1), "h", "n", F.lit(0.0))), "word-model")


def _log_gamma(x: Column) -> Column:
    """ln Γ(x) for x > 0, by Stirling's series at x + 8."""
    y = x + 8
    factors = x
    for k in range(1, 8):
        factors = factors * (x + k)
    series = (y - 0.5) * F.log(y) - y + float(np.log(2 * np.pi) / 2) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - F.log(factors)


def score(docs: DataFrame, counts: DataFrame, model: str, complete: bool = False) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities. base_score knows whole words only and adds one to every count. A null
    text is an end alone. Repeated rows are kept; other columns are ignored. `complete` says that the model has
    a weight for every word of docs (see `train`).
    """
    words = counts.where("kind = 0").select("h", "n", "spelled")
    if not complete:
        new = word_counts(docs, F.lit(False)).join(words.select("h"), "h", "left_anti")
        words = stored(words.union(_spelled(new, counts.where("kind = 1"), model)), "known-and-new-words")
    total = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, kinds = total["n"], total["v"]
    often = words.where(F.col("n") > tokens // FREQUENT).toPandas()
    keys = often["h"].to_numpy(np.int64).view(U64)
    order = np.argsort(keys)
    keys, often_n = np.append(keys[order], U64(2**64 - 1)), np.append(often["n"].to_numpy(np.int64)[order], 0)
    new = max(kinds, 1)
    general = (often_n + new * np.exp(np.append(often["spelled"].to_numpy(np.float64)[order], 0))) / (tokens + new)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers that no other row has.
        next_row = TaskContext.get().partitionId() << 40
        for part, row, found, which, _ in _words(batches):
            n, many = len(part), max(len(found), 1)
            at = np.searchsorted(keys, found)
            known = keys[at] == found
            count = np.where(known, often_n[at], 0)
            own = row * many + which
            order = np.argsort(own, kind="stable")
            same = np.empty(len(row), np.int64)
            same[order] = np.arange(len(row)) - np.searchsorted(own[order], own[order])
            weight = np.where(known[which], same + PRIOR * general[at][which], 1)
            before = np.arange(len(row)) - np.searchsorted(row, row)
            sums = {
                "known": np.bincount(row, known[which], n),
                "base": np.bincount(row, np.where(known, np.log10((count + 1) / (tokens + kinds + 1)), 0)[which], n),
                "full": np.bincount(row, np.log10(weight / (before + PRIOR)), n),
            }
            sums = {k: v.astype(np.float64) for k, v in sums.items()}
            pair, times = np.unique(own[~known[which]], return_counts=True)
            of, word = np.divmod(pair, many)
            first = pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32())
            lists = {"h": found[word].view(np.int64), "times": times.astype(np.int32)}
            yield pa.record_batch(
                {"row": next_row + np.arange(n), "doc_id": part.column("doc_id"), "n": np.bincount(row, minlength=n)}
                | sums | {k: pa.ListArray.from_arrays(first, pa.array(v)) for k, v in lists.items()}
            )
            next_row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"row long, doc_id {kind}, n long, known double, base double, full double, h array<long>, times array<int>"
    rows = stored(docs.select("doc_id", "text").mapInArrow(work, fields), "word-scores")

    rare = rows.select("row", F.inline(F.arrays_zip("h", "times"))).join(words.withColumnRenamed("n", "count"), "h")
    n, spelled, times = F.col("count"), F.col("spelled"), F.col("times")
    # A word never seen can weigh less than a double holds, so its logarithm is taken by itself.
    first = F.when(n > 0, F.log(n + new * F.exp(spelled))).otherwise(spelled + float(np.log(new))) + float(np.log(PRIOR / (tokens + new)))
    prior = (n + new * F.exp(spelled)) * (PRIOR / (tokens + new))
    full = first + F.when(times > 1, _log_gamma(prior + times) - _log_gamma(prior + 1)).otherwise(0.0)
    rare = rare.groupBy("row").agg(
        F.sum(F.when(n > 0, times)).alias("rare_known"),
        F.sum(times * F.log10((n + 1) / (tokens + kinds + 1))).alias("rare_base"),
        (F.sum(full) / float(np.log(10))).alias("rare_full"),
    )
    ends = int(words.where(F.col("h") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    end_base = float(np.log10((ends + 1) / (tokens + kinds + 1)))
    end_full = float(np.log10(max(ends, 1) / (tokens + new)))
    both = lambda a, b, end: F.col(a) + F.coalesce(b, F.lit(0)) + end
    return rows.drop("h", "times").join(rare, "row", "left").select(
        "doc_id", (F.col("n") + 1).alias("n_tokens"), both("known", "rare_known", int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), both("base", "rare_base", end_base).alias("base_score"),
        both("full", "rare_full", end_full + F.log10(PRIOR / (F.col("n") + PRIOR))).alias("score"),
    )


def held_out() -> Column:
    """Whether a doc_id is kept from training: one in seven, by its CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Probabilities of all documents by a model of six in seven of them. tokenizers: the vocabulary files' folder."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = score(docs, train(docs, path, ~held_out()), path, complete=True)
    return found.select("doc_id", held_out().alias("held_out"), *found.columns[1:])
