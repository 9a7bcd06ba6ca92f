"""All ways to cut text into the pieces of a vocabulary: the best one, or the weight of all together.

Texts come in chunks of at most CHUNK bytes. A piece can reach past the end of its chunk; how far it
does is the state at the boundary. A chunk alone gives the weight from each state at its start to each
state at its end. Those matrices combine associatively into the states between chunks, and every chunk
is then traced back by itself. Most chunks are whole words, with a single state at either end.
"""

from __future__ import annotations

import numpy as np

from panelkit.llm.text import _BYTE, U64, mix

CHUNK = 32
_STEP = U64(0x9E3779B97F4A7C15)


class Pieces:
    """Pieces as bytes, with their ids and logarithmic weights."""

    def __init__(self, pieces: list[bytes], ids: np.ndarray, weights: np.ndarray) -> None:
        self.longest = max(map(len, pieces))
        keys = np.zeros(len(pieces), U64)
        for i, piece in enumerate(pieces):
            key = 0
            for b in piece:
                key = (key * int(_STEP) + int(_BYTE[b])) & (2**64 - 1)
            keys[i] = key
        keys = mix(keys)
        order = np.argsort(keys)
        self.keys, self.ids, self.weights = keys[order], ids[order], np.append(weights[order], -np.inf)

    def solve(self, rows: np.ndarray, size: np.ndarray, known: np.ndarray, entry: np.ndarray, plus: np.ufunc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For chunks (rows of bytes; `known` of them given, `size` belonging to the chunk), from byte `entry` on:
        the weight up to each byte, and the length and number of the last piece there."""
        n, width = rows.shape
        total = np.full((n, width + 1), -np.inf)
        total[np.arange(n), entry] = 0
        length = np.zeros((n, width + 1), np.int8)
        last = np.zeros((n, width + 1), np.int32)
        deep = min(self.longest, width)
        found = np.full((deep, n, width), len(self.keys), np.int32)
        key = np.zeros((n, width), U64)
        place = np.arange(width)
        for k in range(deep):
            key[:, : width - k] = key[:, : width - k] * _STEP + _BYTE[rows[:, k:]]
            fits = (place[None, :] < size[:, None]) & (place[None, :] + k < known[:, None])
            own = mix(key[fits])
            at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
            found[k][fits] = np.where(self.keys[at] == own, at, len(self.keys))
        for start in range(width):
            here = total[:, start]
            for k in range(min(deep, width - start)):
                piece = found[k, :, start]
                new = here + self.weights[piece]
                end = start + k + 1
                if plus is np.maximum:
                    better = new > total[:, end]
                    length[better, end] = k + 1
                    last[better, end] = piece[better]
                total[:, end] = plus(total[:, end], new)
        return total, length, last


def _rows(data: np.ndarray, at: np.ndarray, known: np.ndarray, width: int) -> np.ndarray:
    place = at[:, None] + np.arange(width)
    return np.where(np.arange(width) < known[:, None], data[np.minimum(place, len(data) - 1)], 0).astype(np.uint8)


def cut(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plus: np.ufunc = np.maximum) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weight of each byte span, the number of pieces of its best cut, and those pieces.

    With plus=np.logaddexp the weight is that of all cuts together, and there are no pieces.
    """
    reach = pieces.longest - 1
    weight, counts = np.zeros(len(starts)), np.zeros(len(starts), np.int64)
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # of pieces: span, chunk and place, piece

    def trace(span: np.ndarray, chunk: np.ndarray, entry: np.ndarray, end: np.ndarray, length: np.ndarray, last: np.ndarray) -> None:
        row, end = np.arange(len(span)), end.copy()
        while len(row):
            row = row[end[row] > entry[row]]
            parts.append((span[row], chunk[row] * 256 + end[row], last[row, end[row]]))
            end[row] -= length[row, end[row]]

    size = ends - starts
    for low, high in ((0, 8), (8, 16), (16, CHUNK)):
        some = np.flatnonzero((size > low) & (size <= high))
        for some in np.array_split(some, max(1, len(some) // 8192)):
            own, zero = size[some], np.zeros(len(some), np.int64)
            total, length, last = pieces.solve(_rows(data, starts[some], own, high), own, own, zero, plus)
            weight[some] = total[np.arange(len(some)), own]
            if plus is np.maximum:
                trace(some, zero, zero, own, length, last)
    for span in np.flatnonzero(size > CHUNK):
        at = np.arange(starts[span], ends[span], CHUNK)
        own, known = np.minimum(CHUNK, ends[span] - at), np.minimum(CHUNK + reach, ends[span] - at)
        rows = _rows(data, at, known, CHUNK + reach)
        state, states = np.full(reach + 1, -np.inf), []
        state[0] = 0
        for block in np.array_split(np.arange(len(at)), -(-len(at) // 256)):
            n = len(block)
            of, entry = np.repeat(block, reach + 1), np.tile(np.arange(reach + 1), n)
            total = pieces.solve(rows[of], own[of], known[of], entry, plus)[0].reshape(n, reach + 1, -1)
            for i, chunk in enumerate(block):
                through = np.full((reach + 1, reach + 1), -np.inf)
                ended = total[i][:, own[chunk] : own[chunk] + reach + 1]
                through[:, : ended.shape[1]] = ended
                states.append(state[:, None] + through)
                state = plus.reduce(states[-1], axis=0)
        weight[span] = state[0]
        if plus is np.maximum:
            entry, leave = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for chunk in range(len(at) - 1, -1, -1):
                entry[chunk] = states[chunk][:, leave[chunk]].argmax()
                if chunk:
                    leave[chunk - 1] = entry[chunk]
            for block in np.array_split(np.arange(len(at)), -(-len(at) // 4096)):
                _, length, last = pieces.solve(rows[block], own[block], known[block], entry[block], plus)
                trace(np.full(len(block), span), block, entry[block], own[block] + leave[block], length, last)
    if not parts:
        return weight, counts, np.zeros(0, np.int64)
    span, place, piece = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((place, span))
    return weight, np.bincount(span, minlength=len(starts)), pieces.ids[piece[order]]
