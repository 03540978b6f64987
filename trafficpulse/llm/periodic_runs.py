"""Stretches of words that repeat themselves with a fixed period.

Suffixes of a text that begin alike form classes. Classes are united by
decreasing common prefix, as Kruskal's algorithm takes edges, and the positions
of a class stand in text order. Two positions that become neighbours at a
distance well within their common prefix are the start of a run: the text goes
on there as it did one period before."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Periods that a run holds at least, and its least number of words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Bytes of text whose suffixes are sorted together; a longer text stands alone.
SLICE_BYTES = 2_000_000
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def text_slices(batches, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``size`` bytes of their last column."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For lengths 1, 2, 4 and so on, the rank of the stretch of so many words
    that begins at each position, until no two are alike.

    The last word of each text must stand nowhere else, so that no stretch that
    occurs twice reaches into the next text."""
    order = np.argsort(words, kind="stable")
    index = np.arange(len(words), dtype=np.int64)
    changed = np.append(True, np.diff(words[order]) != 0)
    rank = np.empty(len(words), np.int64)
    rank[order] = np.maximum.accumulate(np.where(changed, index, 0))
    alike = ~(changed & np.append(changed[1:], True))
    levels, open_, length = [rank.astype(np.int32)], order[alike], 1
    while len(open_):
        pair = rank[open_] * len(words) + rank[open_ + length]
        by_pair = np.argsort(pair, kind="stable")
        open_, pair = open_[by_pair], pair[by_pair]
        changed = np.append(True, np.diff(pair) != 0)
        group = rank[open_]
        start = np.maximum.accumulate(np.where(changed, index[: len(open_)], 0))
        old = np.maximum.accumulate(np.where(np.append(True, np.diff(group) != 0), index[: len(open_)], 0))
        rank[open_] = group + start - old
        levels.append(rank.astype(np.int32))
        open_ = open_[~(changed & np.append(changed[1:], True))]
        length *= 2
    return levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes at ``a`` and at ``b`` begin with alike."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        total += np.where(levels[level][a + total] == levels[level][b + total], 1 << level, 0)
    return total


def neighbours(position: np.ndarray, prefix: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(earlier, later, common prefix) of positions that become neighbours as classes unite.

    ``position`` holds the suffixes in sorted order and ``prefix`` what each
    shares with the one before it. A class is a range of them, so each union is
    known by its two borders. The unions are gone through backwards: a class in
    text order loses its smaller part, which takes a step for each member of
    that part, where joining them would search for each one's place."""
    first, last = list(range(len(position))), list(range(len(position)))
    unions = []
    edges = np.flatnonzero(prefix > 0)
    for at in edges[np.argsort(-prefix[edges], kind="stable")].tolist():
        low, high = first[at - 1], last[at]
        unions.append((low, at, high + 1))
        first[high], last[low] = low, high
    of_class = np.cumsum(prefix == 0)
    order = np.lexsort((position, of_class))
    same = np.diff(of_class[order]) == 0
    before, after = np.full(len(position), -1), np.full(len(position), -1)
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    before, after, place, shared = before.tolist(), after.tolist(), position.tolist(), prefix.tolist()
    for low, at, high in reversed(unions):
        start, end = (low, at) if at - low <= high - at else (at, high)
        common = shared[at]
        part = range(start, end) if end - start == 1 else sorted(range(start, end), key=place.__getitem__)
        left = -1
        for one in part:
            a, b = before[one], after[one]
            if a >= 0 and a != left:
                yield place[a], place[one], common
            if b >= 0 and not start <= b < end:
                yield place[one], place[b], common
            left = one
        left = -1
        for one in part:
            a, b = before[one], after[one]
            if a >= 0:
                after[a] = b
            if b >= 0:
                before[b] = a
        for one in part:
            before[one], after[one] = left, -1
            if left >= 0:
                after[left] = one
            left = one


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run in each list of words, by start and period."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    # The empty word closes each text; a word has another number in every text.
    flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(chain(words, (b"",)) for words in texts)), np.int64, int(sizes.sum()))
    flat += np.repeat(np.arange(len(texts)), sizes) * len(numbers)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    levels = suffix_ranks(flat)
    # A run's start shares LEAST_WORDS - 1 words or more with the place one period on.
    least = min((LEAST_PERIODS - 1) * q if LEAST_PERIODS * q > LEAST_WORDS else LEAST_WORDS - q for q in range(1, LEAST_WORDS + 1))
    usable = levels[min(len(levels) - 1, least.bit_length() - 1)]
    by_rank = np.argsort(levels[-1])
    repeated = np.append(False, np.diff(usable[by_rank]) == 0)
    by_rank, repeated = by_rank[keep := repeated | np.append(repeated[1:], False)], repeated[keep]
    prefix = np.zeros(len(by_rank), np.int64)
    at = np.flatnonzero(repeated)
    prefix[at] = common_prefixes(levels, by_rank[at - 1], by_rank[at])
    prefix[prefix < least] = 0
    text_of = np.repeat(np.arange(len(texts)), sizes)
    for a, b, common in neighbours(by_rank, prefix):
        period = b - a
        if common >= (LEAST_PERIODS - 1) * period and common + period >= LEAST_WORDS:
            text = int(text_of[a])
            start = a - int(starts[text])
            if not start or flat[a - 1] != flat[b - 1]:
                found[text].append((start, common + period, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that repeat a run's first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``columns`` of every document, its ``runs`` and its text without their
    repetitions, ``collapsed``.

    A run holds at least four periods and six words, and no word beside it
    continues the period; its period is the smallest that fits. Words are what
    ASCII white space separates. A null or empty text has no runs and collapses
    to the empty text; repeated rows and rows without an id are each kept; an
    empty table gives no rows. Runs never reach from one text to the next."""
    added = StructType.fromDDL(FOUND)
    picked = docs.select(*columns, F.col(text).alias("__text"))
    out = StructType(picked.schema.fields[:-1] + added.fields)
    types = to_arrow_schema(added).types

    def search(batches):
        for batch in text_slices(batches):
            texts = [(t or "").encode().split() for t in batch.column(batch.num_columns - 1).to_pylist()]
            runs = runs_of(texts)
            listed = pa.array([[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs], types[0])
            plain = pa.array(map(collapse, texts, runs), types[1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], listed, plain], names=out.names)

    return picked.mapInArrow(search, out)
