"""Repeated passages of words, found by recompression and deleted wherever they come again."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.repeats import read_words, without_repeats

#: Words of a window: every repeated passage of so many or more is found.
WORDS = 20


def _kept(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray) -> bytes:
    """The words that stay, joined by single spaces."""
    starts, ends = starts[~removed], ends[~removed]
    spaced = np.append(data, np.uint8(32))
    spaced[ends] = 32
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts] += 1
    edge[ends + 1] -= 1
    return spaced[np.cumsum(edge)[:-1] > 0][:-1].tobytes()


def _digest(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray) -> tuple[int, int, str]:
    return len(starts), int(removed.sum()), hashlib.sha256(_kept(data, starts, ends, removed)).hexdigest()


def _text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray) -> tuple[str]:
    return (_kept(data, starts, ends, removed).decode() if removed.any() else data.tobytes().decode(),)


def dedup_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """docs with repeated passages deleted from `text`.

    A word goes when a window of `words` words covers it and starts earlier too, in a smaller doc_id or
    further up. Texts that lose words have single spaces between the others. A null text becomes empty.
    """
    return without_repeats(docs, read_words(words), words, _text, "text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the SHA-256 of the words that stay, over all whole texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = without_repeats(docs, read_words(WORDS), WORDS, _digest, "n_words long, n_removed long, kept_sha256 string")
    return found
