"""Near copies by 64-bit SimHash fingerprints, found by multi-index hashing.

A fingerprint has two segments of 32 bits. For each, the Hamming ball of radius 1 around it is
enumerated, and each member is looked up together with the other segment as it is. Two fingerprints at most
two bits apart meet in such an entry: if one segment is equal, half-way between the others; if each
differs in one bit, with a segment from either. All that meet in an entry are at most one bit from it, so an
entry has at most 65 fingerprints, however many near copies there are, and tying them to the least of them
loses no group. Complete distances are verified all the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.text import pieces
from panelkit.session import stored

SHINGLE = 3
SEED = 42
RADIUS = 2
SEGMENTS = ((0, 32), (32, 64))
SPACE = re.compile(rb"[ \t-\r]")


def fingerprint(text: bytes) -> int:
    """A bit is set if more than half of the hashes of all runs of three words have it, repeats counted.
    A text with fewer words is one run, one without words has fingerprint 0."""
    ones, n, carried = np.zeros(64, np.int64), 0, []
    for piece in pieces(text, SPACE):
        words = carried + piece.lower().split()
        runs = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        n += len(hashes)
        carried = words[1 - SHINGLE :]
    if not n and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and fingerprint, as a signed number. A null text counts as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((text.as_py() or "").encode()) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(np.array(found, np.uint64).view(np.int64))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, print long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that tie together all distinct fingerprints `print` at most RADIUS bits apart."""
    one = F.col("print")
    balls = [F.array(*[one.bitwiseXOR(F.lit(1).cast("long") if k == 0 else F.shiftleft(F.lit(1).cast("long"), k)) for k in range(a, b)]) for a, b in SEGMENTS]
    entries = prints.select("print", F.explode(F.concat(F.array(one), *balls)).alias("entry"))
    met = entries.selectExpr("print a", "min(print) over (partition by entry) b")
    return met.where("a != b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, fingerprint (hex) and component_id, the least doc_id that links lead to.

    Documents are linked when their fingerprints differ in at most two bits. A null text counts as empty,
    and texts without words are linked with each other. A row without doc_id links others but names no
    component; repeated rows are kept and other columns ignored.
    """
    found = stored(fingerprints(docs), "fingerprints")
    # Copies are one node, so a large group of them costs no more than one text.
    nodes = stored(found.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprint-nodes")
    groups = components(near_links(nodes)).withColumnRenamed("node", "print")
    labelled = stored(nodes.join(groups, "print", "left").withColumn("label", F.coalesce("label", "print")), "labelled-fingerprints")
    least = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    named = labelled.join(least, "label").select("print", "component_id")
    return found.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def fingerprint_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
