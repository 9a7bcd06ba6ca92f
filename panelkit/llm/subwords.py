"""Texts encoded into the pieces of a SentencePiece vocabulary, and decoded again.

The vocabulary's own scores say how frequent a piece is among the others; by Zipf's law a piece's
weight is inverse to that rank. A text's encoding is its cut of the greatest weight. Every byte is a
piece too, so any text can be encoded, and decoding gives it back unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.lattice import Pieces, cut
from panelkit.llm.text import slices, utf8
from panelkit.llm.units import UnitStore, unit_bounds


@cache
def vocabulary(path: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A model file's pieces as bytes, with spaces for its marks, their ids, and their logarithmic weights."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces, ids, scores = {}, [], []
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            continue
        name = model.id_to_piece(i)
        held = bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        score = -1e9 if model.is_byte(i) else model.get_score(i)
        if held not in pieces:
            pieces[held] = len(ids)
            ids.append(i)
            scores.append(score)
        elif score > scores[pieces[held]]:
            ids[pieces[held]], scores[pieces[held]] = i, score
    rank = np.empty(len(ids))
    rank[np.argsort(-np.array(scores), kind="stable")] = np.arange(len(ids)) + 3.0
    return list(pieces), np.array(ids), -np.log(rank) - np.log((1 / rank).sum())


@cache
def _store(path: str) -> UnitStore:
    pieces = Pieces(*vocabulary(path))
    return UnitStore(lambda data, starts, ends: cut(pieces, data, starts, ends)[1:], np.int32)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Per row: doc_id and ids, the numbers of its pieces. A null text counts as empty and has none."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _store(model)
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in slices(offsets, 1 << 21):
                own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                ids, first = np.zeros(0, np.int32), np.zeros(b - a + 1, np.int64)
                if len(own):
                    starts = unit_bounds(own, at)
                    count, ids = store.find(own, starts, np.append(starts[1:], len(own)))
                    first = np.append(0, np.cumsum(count))[np.searchsorted(starts, at)]
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(a, b - a), "ids": lists})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Per row of (doc_id, ids): doc_id, ids and text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, numbers, _ = vocabulary(model)
        size, first = np.zeros((2, numbers.max() + 1), np.int64)
        size[numbers] = [len(x) for x in pieces]
        first[numbers] = np.cumsum(size[numbers]) - size[numbers]
        held = np.frombuffer(b"".join(pieces), np.uint8)
        for batch in batches:
            lists = batch.column("ids")
            offsets, ids = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
            for a, b in slices(offsets, 1 << 18):
                own, at = ids[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                last = np.append(0, np.cumsum(size[own]))
                data = held[np.arange(last[-1]) + np.repeat(first[own] - last[:-1], size[own])]
                text = pa.Array.from_buffers(pa.large_string(), b - a, [None, pa.py_buffer(last[at]), pa.py_buffer(data)])
                part = batch.slice(a, b - a)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": text.cast(pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(work, f"doc_id {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents encoded, and decoded again: doc_id, ids, text. tokenizers: the vocabulary files' folder."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
