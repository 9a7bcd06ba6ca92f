"""SimHash fingerprints of texts, and groups of texts whose fingerprints are near each other.

Each pair of neighbouring words votes on every bit, as often as it occurs. Fingerprints within
a Hamming radius agree on at least one of radius + 1 blocks, so a table for each block finds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.text import U64, mix, runs, slices, utf8, words

#: Bits of a fingerprint.
BITS = 256
_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def simhash(column: pa.Array) -> np.ndarray:
    """A row of BITS / 8 bytes for each text; zeros for a text without words."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), BITS // 8), np.uint8)
    for a, b in slices(offsets):
        at = offsets[a : b + 1] - offsets[a]
        terms, first = runs(*words(data[offsets[a] : offsets[b]], at, lower=True), 2)
        row = np.repeat(np.arange(b - a), np.diff(first)) * 256
        for part in range(BITS // 64):
            hashes = mix(terms + U64(part)).view(np.uint8).reshape(-1, 8)
            for k in range(8):
                count = np.bincount(row + hashes[:, k], minlength=(b - a) * 256).reshape(-1, 256)
                out[a:b, part * 8 + k] = np.packbits(count @ _SIGNS > 0, axis=1)[:, 0]
    return out


def likeness(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The cosine that the share of unlike bits stands for, 0 at least."""
    return np.maximum(0, np.cos(np.pi * np.bitwise_count(x ^ y).sum(1) / BITS))


def _with_next(docs: DataFrame) -> DataFrame:
    """docs in buckets of ascending doc_id. The row after a bucket's last comes along, marked `tail`."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(parts)])
    found = docs.agg(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", shares, 10 * parts).alias("more")).first()
    heads = np.unique([found["least"], *(found["more"] or [])]) if found["least"] is not None else np.zeros(1, np.int64)

    @F.pandas_udf("array<int>")
    def buckets(ids: pd.Series) -> pd.Series:
        own = ids.fillna(heads[0] - 1).to_numpy(np.int64)
        at = np.maximum(np.searchsorted(heads, own, "right") - 1, 0)
        return pd.Series([[i, -1 - (i - 1) % len(heads)] if heads[i] == x else [i] for i, x in zip(at.tolist(), own.tolist(), strict=True)])

    docs = docs.withColumn("bucket", F.explode(buckets("doc_id"))).withColumn("tail", F.col("bucket") < 0)
    docs = docs.withColumn("bucket", F.when(F.col("tail"), -1 - F.col("bucket")).otherwise(F.col("bucket")))
    return docs.repartition(parts, "bucket").sortWithinPartitions("bucket", "tail", "doc_id")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: fingerprints of its text and of that text edited, and how alike they are.

    The edit puts the beginning of the next document, by ascending doc_id, in place of the last quarter; after
    the last document comes the first. Null texts count as empty. A row without doc_id comes before the others.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for piece in range(0, len(batch), 1000):
                part = batch.slice(piece, 1000)
                held += zip(*(part.column(c).to_pylist() for c in ("bucket", "tail", "doc_id", "text")), strict=True)
                if len(held) > 1:
                    yield done(held)
                    held = held[-1:]

    def done(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[3] or "" for r in rows]
        own = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
        edited = []
        for i in own:
            size = len(texts[i]) // 4
            edited.append(texts[i][: len(texts[i]) - size] + texts[i + 1][:size])
        prints, new = simhash(pa.array(texts, pa.string())), simhash(pa.array(edited, pa.string()))
        at = np.array(own, np.int64)
        return pa.record_batch(
            {
                "doc_id": pa.array([rows[i][2] for i in own], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                "fingerprint": pa.array([prints[i].tobytes().hex() for i in own], pa.string()),
                "edited_fingerprint": pa.array([x.tobytes().hex() for x in new], pa.string()),
                "near_edited": likeness(prints[at], new),
                "near_next": likeness(prints[at], prints[at + 1]),
            }
        )

    fields = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    rows = _with_next(docs.select(F.col("doc_id").cast("long"), "text"))
    return rows.select("bucket", "tail", "doc_id", "text").mapInArrow(work, f"{fields}, near_edited double, near_next double")


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """prints (with a column `fingerprint`) and `label`, the least fingerprint that steps within the radius lead to."""
    size = BITS // 4 // (radius + 1)
    if not size:
        raise ValueError(f"a radius of {radius} leaves no block of {BITS} bits")
    one = prints.select("fingerprint").where("fingerprint is not null").distinct()
    blocks = F.array(*[F.struct(F.lit(i).alias("i"), F.substring("fingerprint", i * size + 1, size).alias("b")) for i in range(radius + 1)])
    tables = one.select("fingerprint", F.explode(blocks).alias("block"))
    other = tables.withColumnRenamed("fingerprint", "other")
    words = [(F.conv(F.substring("fingerprint", k, 8), 16, 10).cast("long"), F.conv(F.substring("other", k, 8), 16, 10).cast("long")) for k in range(1, BITS // 4, 8)]
    apart = sum(F.bit_count(x.bitwiseXOR(y)) for x, y in words)
    links = tables.join(other, "block").where("fingerprint < other").where(apart <= radius)
    found = components(links.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")))
    found = found.withColumnRenamed("node", "fingerprint")
    return prints.drop("label").join(found, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
