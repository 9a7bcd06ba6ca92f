"""How the sources of a corpus differ in their words, language by language.

Each task folds whole documents into stripes: for every language and term, a hash from source to the
term's occurrences and documents there. Full stripes are passed on, and stripes of one term are merged by key.
A merged stripe has all that a term adds to the divergence of any two sources, so it gives them directly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.text import pieces
from panelkit.session import stored

#: A-Z, a-z and every byte of a character outside ASCII.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
BREAK = re.compile(rb"[^A-Za-z\x80-\xff]")
#: Entries of stripes that a task holds before it passes them on.
HELD = 1_000_000
#: Shares are counted in parts of this.
WHOLE = 10**9
#: Cells of the tables in which stripes are compared.
CELLS = 1 << 20


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in counts.items():
            terms = list(times)
            for a in range(0, len(terms), 50_000):
                part = terms[a : a + 50_000]
                yield pa.record_batch(
                    {
                        "lang": pa.array([lang] * len(part), pa.string()),
                        "source": pa.array([source] * len(part), pa.string()),
                        "term": pa.array(part, pa.binary()).cast(pa.string()),
                        "times": pa.array([times[t] for t in part], pa.int64()),
                        "docs": pa.array([docs[t] for t in part], pa.int64()),
                    }
                )
        counts.clear()

    for batch in batches:
        columns = (batch.column(c) for c in ("lang", "source", "text"))
        for lang, source, text in zip(*columns, strict=True):
            times, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            seen: set[bytes] = set()
            for piece in pieces(text.as_py().encode(), BREAK):
                terms = TERM.findall(piece.lower())
                times.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(times) for times, _ in counts.values()) > HELD:
            yield from passed_on()
    yield from passed_on()


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * count / total) in whole numbers, for totals up to 9 * 10**13."""
    high, rest = np.divmod(count * 10**5, total)
    return 1 + high * 10**4 + rest * 10**4 // total


def _divergences(groups: dict[str, tuple[list[str], np.ndarray, int, int]]):
    """What merged stripes add to the pairs of sources, and each source's own terms."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs.tolist()):
                sources, totals, _, _ = groups[lang]
                rows = np.flatnonzero(langs == lang)
                step = max(1, CELLS // len(sources))
                for a in range(0, len(rows), step):
                    yield from compared(lang, batch.take(pa.array(rows[a : a + step])), sums)
        for lang, table in sums.items():
            sources = groups[lang][0]
            for i, source in enumerate(sources):
                yield result(lang, [source] * len(sources), "pair", sources, table[i])

    def compared(lang: str, stripes: pa.RecordBatch, sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        sources, totals, all_terms, kept = groups[lang]
        place = {s: i for i, s in enumerate(sources)}
        counts = np.zeros((len(stripes), len(sources)), np.int64)
        column = stripes.column("stripe")
        row = np.repeat(np.arange(len(stripes)), np.diff(column.offsets.to_numpy()))
        entries = column.flatten()
        counts[row, [place[s] for s in entries.field("source").to_pylist()]] = entries.field("times").to_numpy()
        own = share(counts + 1, totals + kept)
        table = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
        for i in range(len(sources)):
            table[i] += ((own[:, i, None] - own) ** 2 // own).sum(0)
        usual = share(counts.sum(1) + 1, np.int64(all_terms + kept))[:, None]
        row, at = np.nonzero((counts > 0) & (own > usual))
        value = (own - usual)[row, at] ** 2 // usual[row, 0]
        terms = stripes.column("term").take(pa.array(row))
        yield result(lang, [sources[i] for i in at], "term", terms, value)

    def result(lang: str, source: list[str], part: str, item: list[str] | pa.Array, value: np.ndarray) -> pa.RecordBatch:
        same = [pa.array([x] * len(source), pa.string()) for x in (lang, part)]
        item = item if isinstance(item, pa.Array) else pa.array(item, pa.string())
        columns = [same[0], pa.array(source, pa.string()), same[1], item, pa.array(value, pa.int64())]
        return pa.record_batch(columns, ["lang", "source", "part", "item", "value"])

    return work


def source_divergences(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Per language and source: its divergence from every other source of the language (part 'pair'), and
    the `top` terms it uses more than the language does (part 'term'), ranked.

    Terms are runs of letters A-Z and characters outside ASCII, A-Z in lower case; those in fewer than
    `least_docs` documents of the language are left out. Every share gets one more occurrence of each term, and
    with p and q in parts of a thousand million, a term adds (p - q)² / q, rounded down. A null text, language or
    source counts as empty; doc_id and other columns are ignored, and repeated rows count again.

    The list of all sources by language goes to every task: the result has a row for each two of them anyway.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    flat = docs.mapInArrow(_stripes, "lang string, source string, term string, times long, docs long")
    # Both aggregates use this one shuffle. A term has at most a few rows from each task.
    merged = (
        flat.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "times")).alias("stripe"))
    )
    merged = stored(merged.where(F.col("docs") >= least_docs).drop("docs"), "merged-stripes")
    kept = merged.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = merged.select("lang", F.inline("stripe")).groupBy("lang", "source").agg(F.sum("times").alias("total"))
    every = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    every = stored(every.na.fill(0), "sources")
    groups = {
        lang: (rows["source"].tolist(), rows["total"].to_numpy(np.int64), int(rows["total"].sum()), int(rows["kept"].iloc[0]))
        for lang, rows in every.toPandas().groupby("lang")
    }
    fields = "lang string, source string, part string, item string, value long"
    found = stored(merged.mapInArrow(_divergences(groups), fields), "divergences")
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = every.select("lang", "source").join(every.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    terms = found.where("part = 'term'").select("*", rank).where(F.col("rank") <= top)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank).unionByName(terms)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of all documents."""
    return source_divergences(spark.read.parquet(f"{folder}/documents.parquet"))
