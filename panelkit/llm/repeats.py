"""Repeated runs of words or lines across documents.

An item (a word or a line) is removed when a window of consecutive items covers it whose
sequence also starts earlier: in a document with a smaller doc_id, or further up in its own.
Runs of any length are chains of such windows, so they go from end to end. An item can also be a
window by itself, and then goes whatever its neighbours are.

Few windows repeat, so the work narrows in three steps. Every window holds an anchor, a position
that its own items alone decide, so equal windows have equal anchors. Anchors found only once
end there. Windows whose anchor repeats are then compared as a whole: the first of equal ones stays, all
others are removed.

* Lines: winnowing. The anchor is the window's line with the least hash.
* Words: recompression. In rounds, pairs of neighbours get a common name and become one symbol;
  a name depends on what it stands for, so it is the same everywhere. After `rounds` rounds, what is
  left between symbols depends on the 2 ** (rounds - 1) words on either side, and at most
  2 ** rounds words lie between two such points. The anchor is the point in the window's inner part
  with the least name for the words around it.

Equal texts are judged once: all but the first are copies and lose every item that a window covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import _powers, mix, slices, span_hashes, utf8, word_bounds
from panelkit.session import stored

U64 = np.uint64
NONE = U64(2**64 - 1)


class Items(NamedTuple):
    """The items of some rows: first bytes, ends, offset of each row's first, hashes, and anchor values and
    names by position. A window at s has its anchor between s + low and s + high; an item that is a window
    by itself (alone) is its own anchor."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    value: np.ndarray
    name: np.ndarray
    open: np.ndarray
    low: int
    high: int
    alone: np.ndarray


Reader = Callable[[np.ndarray, np.ndarray], Items]
#: Gets a text's bytes, first bytes and ends of its items, and which of them are removed.
Finish = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` neighbours, by first position; 0 where fewer follow."""
    out = np.zeros(len(hashes), U64)
    n = len(hashes) - size + 1
    if n > 0:
        steps = _powers(size)[0]
        for k in range(size):
            out[:n] += hashes[k : k + n] * steps[k]
        out[:n] = mix(out[:n])
    return out


def _windows(first: np.ndarray, size: int) -> np.ndarray:
    """Whether a window starts at each position and ends in the same row."""
    last = np.repeat(first[1:], np.diff(first))
    return np.arange(len(last)) + size <= last


def read_words(size: int, rounds: int = 3) -> Reader:
    """Words as items, windows of `size` of them."""

    def read(data: np.ndarray, offsets: np.ndarray) -> Items:
        starts, ends = word_bounds(data, offsets)
        hashes = span_hashes(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        symbols, at = hashes, np.arange(len(hashes))
        for k in range(rounds):
            side = (mix(symbols + U64(k + 1)) & U64(1)).astype(bool)
            pair = np.zeros(len(symbols), bool)
            pair[:-1] = ~side[:-1] & side[1:]
            named = symbols.copy()
            named[pair] = mix(symbols[pair] * U64(3) + mix(symbols[np.flatnonzero(pair) + 1]))
            keep = np.ones(len(symbols), bool)
            keep[1:] = ~pair[:-1]
            symbols, at = named[keep], at[keep]
        value = np.full(len(hashes), NONE)
        reach = 2 ** (rounds - 1)
        around = np.zeros(len(hashes), U64)
        if len(hashes) > 2 * reach:
            around[reach:] = _rolled(hashes, 2 * reach)[:-reach]
        value[at] = around[at] >> U64(1)
        return Items(starts, ends, first, hashes, value, around, _windows(first, size), reach, size - reach, np.zeros(len(hashes), bool))

    if size - 2 * 2 ** (rounds - 1) + 1 < 2**rounds:
        raise ValueError(f"{rounds} rounds leave windows of {size} words without an anchor")
    return read


def read_lines(size: int, least_words: int) -> Reader:
    """Lines that are not blank as items, windows of one or `size` of them with `least_words` words or more."""

    def read(data: np.ndarray, offsets: np.ndarray) -> Items:
        head = np.zeros(len(data) + 1, bool)
        head[1:] = data == 10
        head[offsets] = True
        starts = np.flatnonzero(head[:-1])
        ends = np.append(starts[1:], len(data))[: len(starts)]
        words = np.searchsorted(word_bounds(data, offsets)[0], np.append(starts, len(data)))
        full = np.diff(words) > 0
        starts, ends, words = starts[full], ends[full], np.diff(words)[full]
        shown = ends - (data[ends - 1] == 10)
        hashes = span_hashes(data, starts, shown)
        first = np.searchsorted(starts, offsets)
        total = np.append(0, np.cumsum(words))
        open_ = _windows(first, size)
        at = np.flatnonzero(open_)
        alone = words >= least_words
        # Where every line is a window by itself, the window of them all adds nothing.
        single = np.append(0, np.cumsum(alone))
        open_[at] = (total[at + size] - total[at] >= least_words) & (single[at + size] - single[at] < size)
        return Items(starts, ends, first, hashes, hashes >> U64(1), hashes, open_, 0, size - 1, alone)

    return read


def _slide(values: np.ndarray, low: int, high: int, best: np.ufunc, none: np.uint64) -> np.ndarray:
    """best of values[i + low] to values[i + high] for each i."""
    n = len(values)
    wide = np.concatenate([np.full(max(0, -low), none), values, np.full(max(0, high) + 1, none)])
    wide = wide[max(0, low) :]
    out, step, size = wide, 1, high - low + 1
    while step * 2 <= size:
        out = best(out[: len(out) - step], out[step:])
        step *= 2
    rest = size - step
    out = best(out[: len(out) - rest], out[rest:]) if rest else out
    return np.append(out, np.full(n, none))[:n]


def _anchors(items: Items) -> tuple[np.ndarray, np.ndarray]:
    """The anchor value of each open window (0 for others), and which positions are anchors."""
    least = np.where(items.open, _slide(items.value, items.low, items.high, np.minimum, NONE), U64(0))
    most = _slide(least, -items.high, -items.low, np.maximum, U64(0))
    return least, (items.value == most) & (most > 0) | items.alone


def _parts(batches: Iterator[pa.RecordBatch], read: Reader) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Items]]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for a, b in slices(offsets):
            own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            yield batch.slice(a, b - a), own, at, read(own, at)


def _repeating(items: Items, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The positions where windows start that hold one of their row's anchors `keys`, and the items by themselves that do."""
    least, chosen = _anchors(items)
    again = np.zeros(len(items.hashes), bool)
    for own, a, b in zip(keys, items.first[:-1], items.first[1:], strict=True):
        if own.is_valid:
            again[a:b] = np.isin(items.name[a:b], own.values.to_numpy().view(U64))
    value = np.where(again & chosen, items.value, NONE)
    return items.open & (_slide(value, items.low, items.high, np.minimum, NONE) == least), items.alone & again


def repeated_anchors(docs: DataFrame, read: Reader) -> DataFrame:
    """Per distinct text that has any: copy_of (its hash), keys (its anchors that come again, there or elsewhere).

    docs: text, copy_of.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch, _, _, items in _parts(batches, read):
            _, chosen = _anchors(items)
            keys, twice = [], []
            for copy, a, b in zip(batch.column("copy_of").to_pylist(), items.first[:-1], items.first[1:], strict=True):
                if copy in given:
                    keys.append(None)
                    twice.append(None)
                    continue
                if len(given) < 1 << 20:
                    given.add(copy)
                found, times = np.unique(items.name[a:b][chosen[a:b]], return_counts=True)
                keys.append(found.view(np.int64))
                twice.append(times > 1)
            lists = {"key": pa.array(keys, pa.list_(pa.int64())), "twice": pa.array(twice, pa.list_(pa.bool_()))}
            yield pa.record_batch({"copy_of": batch.column("copy_of")} | lists)

    keys = docs.select("text", "copy_of").mapInArrow(anchors, "copy_of long, key array<long>, twice array<boolean>")
    keys = keys.select("copy_of", F.inline(F.arrays_zip("key", "twice")))
    group = "over (partition by key)"  # several tasks can bring the anchors of equal texts, which alone repeat nothing
    again = f"min(copy_of) {group} < max(copy_of) {group} or max(twice) {group} again"
    keys = keys.selectExpr("copy_of", "key", again)
    return keys.where("again").groupBy("copy_of").agg(F.collect_set("key").alias("keys"))


def first_windows(texts: DataFrame, read: Reader, size: int) -> DataFrame:
    """Per distinct text that has any: copy_of, firsts (its windows that start nowhere earlier).

    texts: doc_id, text, copy_of, keys. Only windows that hold one of the anchors `keys` are looked at; all
    others are first anyway. A window is given as twice the position of its first item, plus 1 for an item by
    itself. A window found in very many texts shrinks to its first place before the shuffle.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, items in _parts(batches, read):
            rows = np.repeat(np.arange(len(batch)), np.diff(items.first))
            at, single = (np.flatnonzero(x) for x in _repeating(items, batch.column("keys")))
            hashes = np.append(_rolled(items.hashes, size)[at], _rolled(items.hashes, 1)[single])
            kind = np.repeat([0, 1], [len(at), len(single)])
            at = np.append(at, single)
            yield pa.record_batch(
                {
                    "h": hashes.view(np.int64),
                    "doc_id": batch.column("doc_id").take(pa.array(rows[at])),
                    "at": (2 * (at - items.first[rows[at]]) + kind).astype(np.int32),
                    "copy_of": batch.column("copy_of").take(pa.array(rows[at])),
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(windows, f"h long, doc_id {id_type}, at int, copy_of long")
    found = found.groupBy("h").agg(F.min(F.struct("doc_id", "at", "copy_of")).alias("first"))
    return found.groupBy("first.copy_of").agg(F.collect_list("first.at").alias("firsts"))


def without_repeats(
    docs: DataFrame, read: Reader, size: int, finish: Finish, fields: str
) -> DataFrame:
    """docs with new columns `fields`, which finish gives for each row.

    A null text has no items. Repeated rows are judged alike. A row without doc_id counts as later than
    an equal text that has one, and is left as it is otherwise. Where different texts have the same doc_id
    and the same window at the same place, it stays in one of them.
    """
    names = [f.split()[0] for f in fields.split(", ")]
    # The input's row travels as one column, so its names cannot clash with those used here.
    columns = [c for c in docs.columns if c not in names and c != "text"]
    row = F.struct(*[F.col(f"`{c}`") for c in columns]) if columns else F.lit(None).cast("int")
    docs = docs.select("doc_id", "text", row.alias("row"), F.xxhash64("text").alias("copy_of"))
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema["row"].dataType} if columns else {}
    own = docs.select("doc_id", "text", "copy_of").where("text is not null and doc_id is not null")
    first = own.groupBy("copy_of").agg(F.min("doc_id").alias("first_id"))
    known = stored(first.join(repeated_anchors(own, read), "copy_of", "left"), "repeated-anchors")
    # The texts are dealt by copy_of once and read twice: for that, both joins take the same columns and rows of docs.
    # So the row comes along here, and the least id is found by a condition that Spark cannot push down.
    texts = docs.join(known.where("keys is not null"), "copy_of").where("coalesce(doc_id <= first_id, false)")
    found = known.join(first_windows(texts.select("doc_id", "text", "copy_of", "keys", "row"), read, size), "copy_of", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, items in _parts(batches, read):
            copy, firsts = batch.column("copied").to_pylist(), batch.column("firsts")
            open_, alone = _repeating(items, batch.column("keys"))
            rows = []
            for row, (a, b) in enumerate(zip(items.first[:-1], items.first[1:], strict=True)):
                edge = np.zeros(b - a + size + 1, np.int64)
                if copy[row]:
                    at, single = np.flatnonzero(items.open[a:b]), np.flatnonzero(items.alone[a:b])
                else:
                    stay = np.asarray(firsts[row].values if firsts[row].is_valid else [], np.int64)
                    open_[a + stay[stay % 2 == 0] // 2] = False
                    alone[a + stay[stay % 2 == 1] // 2] = False
                    at, single = np.flatnonzero(open_[a:b]), np.flatnonzero(alone[a:b])
                edge[at] += 1
                edge[at + size] -= 1
                removed = np.cumsum(edge)[: b - a] > 0
                removed[single] = True
                low, high = offsets[row], offsets[row + 1]
                rows.append(finish(data[low:high], items.starts[a:b] - low, items.ends[a:b] - low, removed))
            kept = dict(zip(kinds, batch.column("row").flatten(), strict=True)) if kinds else {}
            new = dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {n: [] for n in names}
            yield pa.record_batch([*kept.values(), *(pa.array(v) for v in new.values())], [*kept, *new])

    copied = F.col("first_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    joined = docs.join(found, "copy_of", "left").select("row", "text", copied.alias("copied"), "keys", "firsts")
    return joined.mapInArrow(cut, ", ".join([*(f"`{name}` {kind}" for name, kind in kinds.items()), fields]))
