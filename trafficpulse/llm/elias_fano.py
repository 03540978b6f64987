"""Ascending whole numbers in little more than their information takes.

The low bits of each number are packed side by side. The high bits are written
in unary: a one for each number, and a zero whenever the high part grows. A trie
level holds its pointers and its children in this form."""

from __future__ import annotations

import numpy as np


class EliasFano:
    """Ascending numbers below ``limit``, read by place or by value."""

    def __init__(self, values: np.ndarray, limit: int):
        self.size = len(values)
        self.width = max(0, (int(limit) // max(1, self.size)).bit_length() - 1)
        values = values.astype(np.uint64)
        self.low = self._packed(values & np.uint64((1 << self.width) - 1))
        high = (values >> np.uint64(self.width)).astype(np.int64)
        unary = np.zeros(self.size + (int(limit) >> self.width) + 2, bool)
        unary[high + np.arange(self.size)] = True
        self.high = np.packbits(unary, bitorder="little")
        self.length = len(unary)
        self._ones = self._zeros = None

    def _packed(self, parts: np.ndarray) -> np.ndarray:
        """Numbers of ``width`` bits side by side in 64-bit words."""
        bit = np.arange(self.size) * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        packed = np.zeros(self.size * self.width // 64 + 2, np.uint64)
        if self.size and self.width:
            first = np.flatnonzero(np.diff(word, prepend=-1))
            packed[word[first]] = np.add.reduceat(parts << shift, first)
            # The last number in a word may go on in the next one.
            over = np.flatnonzero(shift + np.uint64(self.width) > 64)
            packed[word[over] + 1] += parts[over] >> (np.uint64(64) - shift[over])
        return packed

    def _select(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the ones and of the zeros, found when the numbers are first read."""
        if self._ones is None:
            unary = np.unpackbits(self.high, count=self.length, bitorder="little").view(bool)
            self._ones, self._zeros = np.flatnonzero(unary).astype(np.int32), np.flatnonzero(~unary).astype(np.int32)
        return self._ones, self._zeros

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), np.int64)
        bit = at * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        above = np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return ((self.low[word] >> shift | above) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers that stand at ``places``."""
        ones, _ = self._select()
        return (ones[places] - places).astype(np.int64) << self.width | self._low(places)

    def successors(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number that isn't below each value, or ``size``."""
        _, zeros = self._select()
        high, low = values >> self.width, values & ((1 << self.width) - 1)
        high = np.minimum(high, len(zeros) - 1)
        place = np.where(high > 0, zeros[high - 1] - high + 1, 0).astype(np.int64)
        end = (zeros[high] - high).astype(np.int64)
        # Numbers with the same high part are halved until one is left.
        open_ = np.flatnonzero(place < end)
        while len(open_):
            middle = (place[open_] + end[open_]) >> 1
            below = self._low(middle) < low[open_]
            place[open_[below]], end[open_[~below]] = middle[below] + 1, middle[~below]
            open_ = open_[place[open_] < end[open_]]
        return place
