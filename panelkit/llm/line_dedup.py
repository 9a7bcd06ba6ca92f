"""Repeated lines and runs of lines, found by winnowing and deleted wherever they come again."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.repeats import read_lines, without_repeats

#: Lines of a window: every repeated run of so many or more is found.
LINES = 2
#: Words that a window must have, so that short common lines stay. A line with so many is a window by itself.
WORDS = 10


def _without_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray) -> tuple[str, int, int]:
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, starts[removed], 1)
    np.add.at(edge, ends[removed], -1)
    return data[np.cumsum(edge)[:-1] == 0].tobytes().decode(), len(starts), int(removed.sum())


def dedup_lines(docs: DataFrame, lines: int = LINES, words: int = WORDS) -> DataFrame:
    """docs with repeated lines deleted from `text`, and the columns n_lines and n_removed.

    A line that is not blank goes when a window of one or of `lines` such lines with `words` words or more
    covers it and starts earlier too, in a smaller doc_id or further up. So a long line goes whatever stands
    around it, and a short one only with its neighbour. Blank lines stay and do not break a run.
    A null text becomes empty. Columns named n_lines or n_removed are replaced.
    """
    return without_repeats(docs, read_lines(lines, words), lines, _without_lines, "text string, n_lines long, n_removed long")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines: doc_id, text, n_lines, n_removed."""
    return dedup_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
