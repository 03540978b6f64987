"""Token ids of a corpus as wavelet matrices, one compressed file per shard.

A shard keeps its ids as one bit-plane per bit, highest first. On each plane
the ids stand in the order that the planes above give: those with a 0 bit
first, those with a 1 bit after them, each in their old order. With the number
of ones before any position (rank) and the position of the n-th one (select),
a shard answers which id stands at a position, how often an id occurs before
it, and where its n-th occurrence stands, without unpacking the ids.

Spark's Parquet writer stores the shards, so they land on any shared store and
survive lost executors; its codec compresses the planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficpulse.llm.bpe import STOPS, byte_letters

SHARD_SCHEMA = (
    "part int, shard int, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, planes array<binary>"
)
#: Ids after which a shard is closed, at the next end of a document.
SHARD_TOKENS = 4_000_000
#: Bytes of a plane between two stored counts of ones.
BLOCK = 64
#: Bytes of text that are encoded at once, and ids after which a worker's table of words starts anew.
BLOCK_BYTES, KNOWN_IDS = 24_000_000, 4_000_000
#: Latin letters, all of them one piece to the tokenizer, and a mark that is the next piece.
PLAIN_WORD = "^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<mark>[.,;:!?]?)$"


class WaveletMatrix:
    """Ids as bit-planes with rank and select."""

    def __init__(self, planes: list[bytes], n: int):
        self.planes, self.n = planes, n
        self._ones = [None] * len(planes)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, order = [], ids
        for bit in range(max(1, int(ids.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (order & order.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones).tobytes())
            order = np.concatenate([order.take(np.flatnonzero(~ones)), order.take(np.flatnonzero(ones))])
        return cls(planes, len(ids))

    def unpack(self) -> np.ndarray:
        """All ids in their first order."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n).view(bool)
            zeros, ones = np.flatnonzero(~ones), np.flatnonzero(ones)
            above = np.empty_like(ids)
            above[zeros] = ids[: len(zeros)]
            above[ones] = ids[len(zeros) :] | ids.dtype.type(1 << bit)
            ids = above
        return ids

    def _counts(self, level: int) -> np.ndarray:
        """Ones before each block of a plane."""
        if self._ones[level] is None:
            each = np.bitwise_count(np.frombuffer(self.planes[level], np.uint8))
            blocks = np.add.reduceat(each, np.arange(0, len(each), BLOCK), dtype=np.int64) if len(each) else np.zeros(0, np.int64)
            self._ones[level] = np.concatenate([[0], np.cumsum(blocks)])
        return self._ones[level]

    def rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block, rest = divmod(at, 8 * BLOCK)
        bits = np.frombuffer(self.planes[level], np.uint8)[block * BLOCK : (block + 1) * BLOCK]
        return int(self._counts(level)[block]) + int(np.unpackbits(bits)[:rest].sum())

    def select(self, level: int, n: int, bit: int) -> int:
        """Position of the n-th (from 0) bit of this value on a plane."""
        counts = self._counts(level)
        before = counts if bit else np.minimum(np.arange(len(counts)) * 8 * BLOCK, self.n) - counts
        block = int(np.searchsorted(before, n, side="right")) - 1
        bits = np.unpackbits(np.frombuffer(self.planes[level], np.uint8)[block * BLOCK : (block + 1) * BLOCK])
        return block * 8 * BLOCK + int(np.flatnonzero(bits == bit)[n - int(before[block])])

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            ones = self.rank(level, at)
            bit = self.rank(level, at + 1) - ones
            at = self.n - self.rank(level, self.n) + ones if bit else at - ones
            value = value * 2 + bit
        return value

    def _descend(self, value: int, at: int) -> tuple[int, int]:
        """Where the id's own ids start on the last order, and where position ``at`` falls."""
        start = 0
        for level in range(len(self.planes)):
            low, high = self.rank(level, start), self.rank(level, at)
            if value >> (len(self.planes) - 1 - level) & 1:
                zeros = self.n - self.rank(level, self.n)
                start, at = zeros + low, zeros + high
            else:
                start, at = start - low, at - high
        return start, at

    def count(self, value: int, at: int | None = None) -> int:
        """Occurrences of an id among the first ``at`` ids, by default all."""
        if value >> len(self.planes):
            return 0
        start, end = self._descend(value, self.n if at is None else at)
        return end - start

    def locate(self, value: int, n: int) -> int:
        """Position of the n-th occurrence, from 0, of an id."""
        if not 0 <= n < self.count(value):
            raise IndexError(n)
        at = self._descend(value, 0)[0] + n
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self.select(level, at - bit * (self.n - self.rank(level, self.n)), bit)
        return at


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after another."""
    before = np.cumsum(sizes, dtype=np.int32) - sizes
    at = np.repeat(starts - before, sizes)
    at += np.arange(len(at), dtype=np.int32)
    return values[at]


class WordTable:
    """Encodes many texts at a time with the tokenizers library, which is asked
    once for each word that a worker meets.

    Words and their ids stay in flat arrays: as Python objects they would take
    several times the memory, and most of the time would go into reaching them."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, list(byte_letters().values())
        self.marks = np.array([self._ids(mark)[0] for mark in STOPS], np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int32)

    def _ids(self, letters: str) -> list[int]:
        """Ids of lower-case letters, or of one mark."""
        spelled = letters if letters.isascii() else "".join(map(self.letters.__getitem__, letters.encode()))
        return [token.id for token in self.model.tokenize(spelled)]

    def _learn(self, words: pa.Array) -> None:
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_pylist()
        found = [self._ids(w) if p else self.tokenizer.encode(w, add_special_tokens=False).ids for w, p in zip(words.to_pylist(), plain)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids end."""
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        forms = split.flatten().dictionary_encode()
        # Capitals and a trailing mark don't make another word of plain letters.
        parts = pc.extract_regex(forms.dictionary, PLAIN_WORD)
        words = pc.if_else(parts.is_valid(), pc.utf8_lower(pc.struct_field(parts, "word")), forms.dictionary)
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        unmet = words.filter(pa.array(places < 0))
        new = unmet.unique()
        places[places < 0] = pc.index_in(unmet, value_set=new).to_numpy() + len(self.words)
        self._learn(new)
        mark = pc.index_in(pc.struct_field(parts, "mark"), value_set=pa.array(STOPS)).fill_null(-1).to_numpy()
        # Each form takes one id more than its word if a mark follows.
        sizes = self.sizes[places] + (mark >= 0)
        ids = take_runs(np.append(self.ids, np.uint32(0)), self.starts[places], sizes)
        ends = np.cumsum(sizes, dtype=np.int32)
        ids[ends[mark >= 0] - 1] = self.marks[mark[mark >= 0]]
        codes = forms.indices.to_numpy()
        counts = np.concatenate([[0], np.cumsum(sizes[codes])])
        return take_runs(ids, (ends - sizes)[codes], sizes[codes]), counts[split.offsets.to_numpy()[1:]]


def in_blocks(batches: Iterable[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of the batches in blocks of about ``most`` bytes; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(1).cast(pa.string()).fill_null("")
        block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // most
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]):
            yield batch.column(0)[a:b], texts[a:b]


@lru_cache(maxsize=2)
def word_table(source: str) -> WordTable:
    """One table for each tokenizer file and Python worker."""
    return WordTable(source)


def write_token_shards(
    docs: DataFrame, source: str, end_id: int, path: str, shard_tokens: int = SHARD_TOKENS, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write the ids to ``path``, one file per shard.

    Documents stand in ascending order of ``doc_id``, nulls first, each
    followed by ``end_id``. A null text counts as empty. Rows that repeat an id
    follow each other in order of their text, so repeated rows need no further
    order. A shard holds whole documents."""
    ordered = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def shards(batches):
        encode, part, shard = word_table(source).encode, TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def close():
            tokens = np.concatenate(texts)
            tokens = tokens.astype(np.uint16) if tokens.max() < 1 << 16 else tokens
            matrix = WaveletMatrix.build(tokens)
            row = [part, shard, len(tokens), ids, np.cumsum([len(t) for t in texts]), matrix.planes]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, TYPES)], names=NAMES)

        for block, block_texts in in_blocks(batches):
            tokens, ends = encode(block_texts)
            tokens = np.insert(tokens, ends, end_id)
            for one, (a, b) in zip(block.to_pylist(), pairwise([0, *(ends + np.arange(1, len(ends) + 1)).tolist()])):
                ids.append(one)
                texts.append(tokens[a:b])
                size += b - a
                if size >= shard_tokens:
                    yield close()
                    ids, texts, size, shard = [], [], 0, shard + 1
        if texts:
            yield close()

    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


NAMES = [field.split()[0] for field in SHARD_SCHEMA.split(", ")]
TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The stored shards with ``start``, the number of ids before each.

    Running totals are taken in two steps, within each part of the doc_id range
    and over one row per part, so no task sees a row for every shard."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    placed = sizes.withColumn("within", within).join(starts, "part").select("part", "shard", (F.col("base") + F.col("within")).alias("start"))
    return shards.join(placed, ["part", "shard"])


def read_documents(shards: DataFrame) -> DataFrame:
    """One row per document from ``read_token_shards``: doc_id, start (ids of
    all documents before it) and ids, little-endian unsigned 32-bit integers."""
    names = ["doc_id", "start", "ids"]

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["planes"], row["n_tokens"]).unpack()
                for at in range(0, len(row["ends"]), 1000):
                    edges = [row["ends"][at - 1] if at else 0, *row["ends"][at : at + 1000]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_ids"][at : at + 1000], pa.int64()),
                            pa.array([row["start"] + e for e in edges[:-1]], pa.int64()),
                            pa.array([ids[a:b].astype("<u4").tobytes() for a, b in pairwise(edges)], pa.binary()),
                        ],
                        names=names,
                    )

    return shards.select("start", "n_tokens", "doc_ids", "ends", "planes").mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")
