"""Benchmark passages in training texts, copied, edited or paraphrased.

Runs of a few words lead from a text to the test items that hold them. Every run
of an item serves as a seed, since an edit may leave only common phrases whole.
Where the words round a seed hold too few of the item's for any copy, the search
ends there; else a local alignment tells a copy from a chance match."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trafficpulse.llm.common import doc_key

#: Words in a seed.
SEED_WORDS = 4
#: Characters of test items that one pass over the corpus looks for.
BLOCK_CHARS = 4_000_000
#: Share of an item, and number of words, of which either makes a copy.
LEAST_SHARE, LEAST_WORDS = 0.6, 20
MATCH, MISMATCH, GAP = 2, -1, -1
MARKS = b".,;:!?\"'()[]{}"
FOUND = "doc_id {id}, item_id {item}, score double, first_word int, end_word int"


def plain_words(text: str) -> list[bytes]:
    """Lower-case words without punctuation."""
    return text.lower().encode().translate(None, MARKS).split()


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: the best local alignment's score, and where it starts
    and ends among ``words``. Word 0 matches nothing."""
    n = len(words)
    steps = np.arange(n + 1) * -GAP
    row, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best = (0, 0, 0)
    for word in item:
        moved = np.where((words == word) & (words > 0), MATCH, MISMATCH) + row[:-1]
        skipped = row[1:] + GAP
        above = np.concatenate([[0], np.maximum(np.maximum(moved, skipped), 0)])
        origin = np.concatenate([[0], np.where(moved >= skipped, start[:-1], start[1:])])
        origin = np.where(above > 0, origin, np.arange(n + 1))
        # A gap along the row: the highest earlier cell, less one for each step.
        level = above + steps
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, np.arange(n + 1), 0))
        row, start = top - steps, origin[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (int(row[at]), int(start[at]), at)
    return best


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class TestItems:
    """A block of test items: their words as numbers and their seeds."""

    __test__ = False

    def __init__(self, items: list[tuple[object, str]]):
        self.numbers: dict[bytes, int] = {}
        self.ids, self.items, grams = [], [], []
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)], np.int64)
            self.ids.append(item_id)
            self.items.append(words)
            grams.append(self.grams(words))
        self.sizes = np.array([len(words) for words in self.items], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([*self.items, np.zeros(0, np.int64)])
        self.least = MATCH * np.minimum(LEAST_SHARE * self.sizes, LEAST_WORDS)
        places = np.array([(i, at) for i, own in enumerate(grams) for at in range(len(own))], np.int64).reshape(-1, 2)
        self.codes, code, self.seeds = np.unique(np.concatenate([*grams, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
        self.places = places[np.argsort(code, kind="stable")]
        self.first_place = np.cumsum(self.seeds) - self.seeds

    @staticmethod
    def grams(words: np.ndarray) -> np.ndarray:
        """A code for each run of SEED_WORDS words."""
        n = max(0, len(words) - SEED_WORDS + 1)
        code = np.zeros(n, np.uint64)
        for i in range(SEED_WORDS):
            code = (code ^ words[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        return code

    def words_of(self, text: str) -> np.ndarray:
        words = plain_words(text)
        return np.fromiter(map(self.numbers.get, words, [0] * len(words)), np.int64, len(words))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of runs that stand in an item, and their index in ``codes``."""
        known = words > 0
        n = len(words) - SEED_WORDS + 1
        if n < 1 or not len(self.codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(np.logical_and.reduce([known[i : i + n] for i in range(SEED_WORDS)]))
        code = np.zeros(len(at), np.uint64)
        for i in range(SEED_WORDS):
            code = (code ^ words[at + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        index = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        same = self.codes[index] == code
        return at[same], index[same]

    def windows(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, start, end) of the parts of a text round the seeds of an item;
        those of one item don't overlap."""
        at, run = self.hits(words)
        if not len(at):
            return
        runs = np.unique(run)
        items = np.unique(self.places[spread(self.first_place[runs], self.seeds[runs]), 0])
        present = np.zeros(len(self.numbers) + 1, np.int64)
        present[words] = 1
        sizes = self.sizes[items]
        shared = np.add.reduceat(present[self.words[spread(self.starts[items], sizes)]], np.cumsum(sizes) - sizes)
        likely = np.zeros(len(self.items), bool)
        likely[items[MATCH * shared >= self.least[items]]] = True
        if not likely.any():
            return
        found = []
        for i in range(0, len(at), 1024):
            some = run[i : i + 1024]
            item, offset = self.places[spread(self.first_place[some], self.seeds[some])].T
            begin = np.repeat(at[i : i + 1024], self.seeds[some]) - offset
            found.append(np.unique(np.stack([item, begin], 1)[likely[item]], axis=0))
        item, begin = np.unique(np.concatenate(found), axis=0).T
        size = self.sizes[item]
        slack = size // 4 + 4
        apart = (np.diff(item, prepend=-1) != 0) | (np.diff(begin, prepend=0) > size + 2 * slack)
        first = np.flatnonzero(apart)
        last = np.append(first[1:], len(item)) - 1
        start, end = np.maximum(0, begin - slack)[first], np.minimum(len(words), begin + size + slack)[last]
        yield from zip(item[first].tolist(), start.tolist(), end.tolist())

    def copies(self, words: np.ndarray) -> Iterator[tuple[object, float, int, int]]:
        """(item id, share of the full score, first word, end word) of each copy."""
        present = np.zeros(len(self.numbers) + 1, bool)
        open_ = list(self.windows(words))
        while open_:
            item, start, end = open_.pop()
            # A copy spans ``most`` words at most. Long windows are aligned a few copies' lengths at a time.
            slack = int(self.sizes[item]) // 4 + 4
            most = int(self.sizes[item]) + slack
            stop = min(end, start + 4 * most)
            inside = words[start:stop]
            present[inside] = True
            shared = int(present[self.items[item]].sum())
            present[inside] = False
            score, first, last = align(self.items[item], inside) if MATCH * shared >= self.least[item] else (0, 0, 0)
            if score < self.least[item]:
                if stop < end:
                    open_.append((item, stop - most, end))
            elif stop < end and first > slack and first + most > len(inside):
                # The copy may go on beyond this part, so the next one begins just before it.
                open_ += [(item, start, start + first), (item, start + first - slack, end)]
            else:
                yield self.ids[item], score / (MATCH * len(self.items[item])), start + first, start + last
                open_ += [(item, start, start + first), (item, start + last, end)]


def blocks_of(benchmark: DataFrame) -> Iterator[TestItems]:
    """The test items in blocks of bounded size; a null text holds no words."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text or ""))
        size += len(block[-1][1])
        if size >= BLOCK_CHARS:
            yield TestItems(block)
            block, size = [], 0
    if block:
        yield TestItems(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each copy of a test item in a text: doc_id, item_id, score (1:
    word for word), first_word and end_word (exclusive) in the text's words.

    A copy aligns with 60 percent of the item or with 20 of its words, and has
    four unchanged words in a row somewhere. Items with fewer than four words
    can't be told from chance and match nothing.
    Null and empty texts hold no copy; repeated rows are reported alike; an
    empty table on either side gives no rows. The corpus is read once for each
    block of test items."""
    ids = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = FOUND.format(id=ids[0], item=ids[1])
    texts = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    names, arrow = found.columns, to_arrow_schema(found.schema)
    for items in blocks_of(benchmark):

        def search(batches, items=items):
            for batch in batches:
                rows = [
                    (doc_id, *copy)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for copy in items.copies(items.words_of(text or ""))
                ]
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), schema=arrow)

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a copy of a test item, with all their columns.

    Only rows whose own text holds a copy go, whatever ids they share."""
    leaked = find_leaks(docs.select(doc_key().alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), doc_key().alias("key"))
    return rows.join(leaked, "key", "left_anti").select("row.*")
