"""Words, units and their hashes for whole Arrow columns at once.

Texts stay UTF-8 bytes in one buffer. A word is a run of bytes other than space and
\\x09-\\x0D; none of those bytes occurs inside a multi-byte character, so no text is decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of text handled at a time; the temporary arrays take some 40 times as much.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (splitmix64's last steps)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each row in them; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about `size` bytes each; a longer row is a range of its own."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def pieces(text: bytes, gap: re.Pattern, size: int = CHUNK) -> Iterator[bytes]:
    """The text in parts of about `size` bytes, each of which ends where `gap` matches."""
    start = 0
    while len(text) - start > size:
        cut = gap.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word ends with its row."""
    solid = ~IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    edges = offsets[1:-1]
    before[edges] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    after[edges] = False
    return starts, np.flatnonzero(solid & ~after[1:]) + 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        n = max(n, CHUNK + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            step = np.full(n, base, U64)
            step[0] = 1
            _POWERS[name] = np.multiply.accumulate(step)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the same bytes stand.

    Spans are ascending. Long buffers are taken in pieces; a span longer than a piece is hashed
    as the sum of its parts, so the result does not depend on where pieces begin.
    """
    out = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        end = max(at + 1, int(np.searchsorted(ends, low + CHUNK, "right")))
        high = int(ends[end - 1])
        if high - low > CHUNK:
            total, shift = 0, 1
            for part in range(low, high, CHUNK):
                piece = data[part : min(part + CHUNK, high)]
                up, _ = _powers(CHUNK + 1)
                total = (total + shift * int((_BYTE[piece] * up[: len(piece)]).sum(dtype=U64))) % 2**64
                shift = shift * int(up[CHUNK]) % 2**64
            out[at] = total
        else:
            up, down = _powers(high - low + 1)
            sums = np.zeros(high - low + 1, U64)
            np.cumsum(_BYTE[data[low:high]] * up[: high - low], out=sums[1:])
            a, b = starts[at:end] - low, ends[at:end] - low
            out[at:end] = (sums[b] - sums[a]) * down[a]
        at = end
    return mix(out)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, row after row, and the offset of each row's first word in them."""
    starts, ends = word_bounds(data, offsets)
    hashes = span_hashes(LOWER[data] if lower else data, starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words of a row, and the offset of each row's first one.

    A row with fewer words, but one at least, gives the hash of its whole sequence.
    """
    n = np.diff(first)
    total = max(0, len(hashes) - size + 1)
    steps = _powers(size + 1)[0]
    rolled = np.zeros(total, U64)
    for k in range(size):
        rolled += hashes[k : k + total] * steps[k]
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    offsets = np.concatenate([[0], np.cumsum(count)])
    out = np.zeros(offsets[-1], U64)
    whole = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first[:-1], count)
    long = np.repeat(n >= size, count)
    out[long] = rolled[whole[long]]
    for row in np.flatnonzero((n > 0) & (n < size)):
        own = hashes[first[row] : first[row + 1]]
        out[offsets[row]] = (own * steps[: len(own)]).sum(dtype=U64) + U64(len(own))
    return mix(out), offsets
