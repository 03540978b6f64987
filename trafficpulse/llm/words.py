"""Words of many texts at once, as ranges of bytes with a fingerprint each.

A fingerprint is the value of a polynomial whose coefficients are the parts:
bytes for a word, words for a phrase. Sums over all parts before each place give
that of any stretch with one subtraction."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd number and its inverse among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes or words over which sums run at a time.
STRETCH = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; no two values meet."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """base to the power of 0, 1, 2 and so on."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))


def fingerprints(parts: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """A fingerprint for each stretch of ``parts``; starts and ends ascend.

    ``values`` holds the coefficient of each part, by default the part itself."""
    found = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        first = int(start[at])
        stop = max(at + 1, int(np.searchsorted(end, first + STRETCH, side="right")))
        piece = parts[first : int(end[stop - 1])]
        piece = piece if values is None else values[piece]
        size = max(STRETCH, 1 << (len(piece) - 1).bit_length()) if len(piece) else STRETCH
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * powers(BASE, size)[: len(piece)])])
        low = start[at:stop] - first
        found[at:stop] = (sums[end[at:stop] - first] - sums[low]) * powers(INVERSE, size)[low]
        at = stop
    return mixed(found)


class Words(NamedTuple):
    """Lower-case bytes of some texts, and for each word its range of bytes,
    its text, the number of breaks before it, and its fingerprint."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    breaks: np.ndarray
    code: np.ndarray


def find_words(texts: pa.Array, between: bytes, breaks: bytes = b"") -> Words:
    """The words of ``texts``, with A-Z in lower case. Bytes of ``between`` and
    ``breaks`` separate them; a null text holds none."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]]
    edges -= edges[0]
    separates = np.zeros(256, bool)
    separates[list(between + breaks)] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separates[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    text = np.searchsorted(edges, start, side="right") - 1
    marks = np.zeros(256, bool)
    marks[list(breaks)] = True
    before = np.searchsorted(np.flatnonzero(marks[data]), start) if breaks else np.zeros(len(start), np.int64)
    return Words(data, start, end, text, before, fingerprints(data, start, end, LETTERS))
