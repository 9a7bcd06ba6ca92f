"""Values of recurring text units, worked out once in each Python worker.

A unit runs from a space before a visible character up to the next such space. Tokenizers that
split texts before they merge never join characters across that point, so a text's tokens are
those of its units, and most units of a text have been seen before.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from panelkit.llm.text import span_hashes

#: Units kept before the store starts anew.
KEPT = 2_000_000
#: A byte before which a text can be cut together with the space before it. The bytes left out can begin
#: wide white space.
_OPENS = np.arange(256) > 32
_OPENS[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def unit_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending first bytes of all units; every row that has bytes starts one."""
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 32) & _OPENS[data[1:]]
    ends = offsets[1:-1]
    cut[ends[(ends > 0) & (ends < len(data) + 1)] - 1] = False  # a row's last space
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class UnitStore:
    """Lists of numbers by unit. `work` gets new units as (data, starts, ends) and returns the
    number of values of each, and all values."""

    def __init__(self, work: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], dtype: type) -> None:
        self.work, self.dtype = work, dtype
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = self.count = np.zeros(0, np.int64)
        self.values = np.zeros(0, self.dtype)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of values of each unit, and the values of all of them in order."""
        hashes = span_hashes(data, starts, ends)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT:
            self.clear()
        place = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[place] != keys
        new |= place == len(self.keys)
        if new.any():
            count, values = self.work(data, starts[first[new]], ends[first[new]])
            at = len(self.values) + np.cumsum(count) - count
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.at = np.insert(self.at, place[new], at)
            self.count = np.insert(self.count, place[new], count)
            self.values = np.concatenate([self.values, values.astype(self.dtype)])
            place = np.searchsorted(self.keys, keys)
        place = place[inverse]
        count = self.count[place]
        before = np.cumsum(count) - count
        return count, self.values[np.arange(count.sum()) + np.repeat(self.at[place] - before, count)]
