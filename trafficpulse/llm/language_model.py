"""Scores texts by how likely a model of the corpus finds them.

The model's probabilities rest on counts of one to three words over all texts
to learn from. As those counts outgrow any one machine, texts are dealt into
blocks of bounded size, and each block asks for the counts of the n-grams that
it holds: hashed n-grams are summed in buckets, and the sums go back to the
blocks. There they form a trie, which gives the probability of every word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trafficpulse.llm.elias_fano import EliasFano
from trafficpulse.llm.words import find_words, mixed

#: Bytes of text in a block, and bytes of text whose n-grams share a bucket.
BLOCK_BYTES, BUCKET_BYTES = 3_000_000, 8_000_000
#: Imagined occurrences that are dealt out as the shorter context has it, for one and for two words of context.
PRIORS = (300.0, 2.0)
#: Steps of a stored log10 probability.
STEPS = 2000
SPACES = b" \t\n\x0b\x0c\r"
#: Stands for the end of a text, and so also before its first word.
END = np.uint64(1)
#: What blocks ask of buckets and what they are told. Steps between ascending hashes, and counts, of all n-grams in a
#: row follow each other; bytes that are mostly zero stand apart, where they compress to nothing.
ASKED = "bucket int, block int, near binary, far binary, low binary, high binary"
ANSWERED = "block int, bucket int, low binary, high binary, total bigint, known bigint"
SCORED = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def in_rows(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Lines of bytes, cut into one binary value for each stretch between two edges."""
    offsets = (edges * values.shape[1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def from_rows(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column made by ``in_rows``, and the number of them before each row."""
    rows = pa.concat_arrays(column.chunks)
    edges = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset : rows.offset + len(rows) + 1]
    return np.frombuffer(rows.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def step_rows(codes: np.ndarray, edges: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Ascending hashes as steps from one to the next, anew in each row."""
    steps = np.diff(codes, prepend=codes.dtype.type(0))
    first = edges[:-1][np.diff(edges) > 0]
    steps[first] = codes[first]
    wide = steps.view(np.uint8).reshape(-1, codes.itemsize)
    return in_rows(wide[:, :-1], edges), in_rows(wide[:, -1:], edges)


def codes_from(table: pa.Table, width: int) -> np.ndarray:
    far, edges = from_rows(table["far"])
    steps = np.column_stack([from_rows(table["near"])[0].reshape(-1, width - 1), far]).view(f"<u{width}").ravel()
    sums = np.cumsum(steps, dtype=steps.dtype)
    first = edges[:-1][np.diff(edges) > 0]
    return sums - np.repeat(sums[first] - steps[first], np.diff(edges)[np.diff(edges) > 0])


def count_rows(counts: np.ndarray, edges: np.ndarray) -> tuple[pa.Array, pa.Array]:
    wide = counts.astype("<u8").view(np.uint8).reshape(-1, 8)
    return in_rows(wide[:, :1], edges), in_rows(wide[:, 1:], edges)


def counts_from(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The counts of all rows, and the number of them before each row."""
    low, edges = from_rows(table["low"])
    wide = np.column_stack([low, from_rows(table["high"])[0].reshape(-1, 7)])
    return wide.view("<u8").ravel().astype(np.int64), edges


class NGrams:
    """The n-grams of a block of texts. Words have numbers in the order of their
    hashes; pairs and triples are sorted by the numbers of their parts, so the
    same texts give the same lists in whatever order they come."""

    def __init__(self, texts: pa.Array):
        found = find_words(texts, SPACES)
        sizes = np.bincount(found.text, minlength=len(texts)) + 1
        codes = np.full(int(sizes.sum()) + 1, END, np.uint64)
        codes[np.arange(len(found.text)) + found.text + 1] = found.code
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.words, number = np.unique(codes, return_inverse=True)
        # The word before each token; a text's first one follows an end.
        self.before, self.word = number[:-1], number[1:]
        pairs, self.pair = np.unique(self.before * len(self.words) + self.word, return_inverse=True)
        self.pair_before, self.pair_word = np.divmod(pairs, len(self.words))
        self.later = np.flatnonzero(np.diff(self.text, prepend=-1) == 0)
        triples, self.triple = np.unique(self.pair[self.later - 1] * len(pairs) + self.pair[self.later], return_inverse=True)
        self.triple_before, self.triple_pair = np.divmod(triples, max(1, len(pairs)))
        pair_codes = mixed(self.words[self.pair_before] * np.uint64(3) + mixed(self.words[self.pair_word]))
        triple_codes = mixed(pair_codes[self.triple_before] * np.uint64(5) + mixed(self.words[self.pair_word[self.triple_pair]]))
        self.phrases = np.concatenate([pair_codes, triple_codes])
        self.by_code = np.argsort(self.phrases)

    def counts(self, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of words and of longer n-grams in the texts to learn from."""
        learn = learn[self.text]
        pairs = np.bincount(self.pair[learn], minlength=len(self.pair_word))
        triples = np.bincount(self.triple[learn[self.later]], minlength=len(self.triple_pair))
        return np.bincount(self.word[learn], minlength=len(self.words)), np.concatenate([pairs, triples])


def bucket_edges(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of ascending hashes starts, and the end of the last."""
    width = (1 << 64) // buckets + 1
    return np.append(np.searchsorted(codes, np.array([b * width for b in range(buckets)], np.uint64)), len(codes))


class Trie:
    """Probabilities of the n-grams that were learned, for one block of texts.

    A level has, for every context, a pointer to its first child. Children are
    numbered relative to their context: a word by its number, and a word after a
    pair by its place among all that follow the pair's second word. Each context's
    numbers go on from those of the one before, so the whole level ascends."""

    def __init__(self, grams: NGrams, words: np.ndarray, phrases: np.ndarray, tokens: int, known: int):
        # No n-gram occurs more often than its parts; counts that hold another's are cut to that.
        pairs = np.minimum(phrases[: len(grams.pair_word)], np.minimum(words[grams.pair_before], words[grams.pair_word]))
        triples = np.minimum(phrases[len(grams.pair_word) :], np.minimum(pairs[grams.triple_before], pairs[grams.triple_pair]))
        single = (words + 1.0) / (tokens + known + 1)
        double = (pairs + PRIORS[0] * single[grams.pair_word]) / (words[grams.pair_before] + PRIORS[0])
        triple = (triples + PRIORS[1] * double[grams.triple_pair]) / (pairs[grams.triple_before] + PRIORS[1])
        self.single = self.quantised(single)
        self.wait = self.quantised(PRIORS[0] / (words + PRIORS[0]))
        seen = np.flatnonzero(pairs)
        place = np.cumsum(pairs > 0) - 1
        self.pairs = Level(grams.pair_before[seen], grams.pair_word[seen], len(words))
        self.double, self.pair_wait = self.quantised(double[seen]), self.quantised(PRIORS[1] / (pairs[seen] + PRIORS[1]))
        seen = np.flatnonzero(triples)
        after = place[grams.triple_pair[seen]]
        self.triples = Level(place[grams.triple_before[seen]], after - self.pairs.first.at(grams.pair_before[grams.triple_pair[seen]]), len(self.double))
        self.triple = self.quantised(triple[seen])

    @staticmethod
    def quantised(chance: np.ndarray) -> np.ndarray:
        return np.rint(-STEPS * np.log10(chance)).astype(np.uint16)

    def log_chances(self, grams: NGrams) -> np.ndarray:
        """log10 of each token's probability after the two words before it.

        An n-gram that was never learned has the probability that the shorter
        context gives, times the weight that the longer one leaves to it."""
        pair, known = self.pairs.find(grams.before, grams.word)
        steps = self.single[grams.word].astype(np.int64) + self.wait[grams.before]
        steps[known] = self.double[pair[known]]
        at = grams.later[known[grams.later - 1]]
        steps[at] += self.pair_wait[pair[at - 1]]
        at = at[known[at]]
        triple, known = self.triples.find(pair[at - 1], pair[at] - self.pairs.first.at(grams.before[at]))
        steps[at[known]] = self.triple[triple[known]]
        return steps / -STEPS


class Level:
    """The children of all contexts, sorted by context and number."""

    def __init__(self, context: np.ndarray, child: np.ndarray, contexts: int):
        first = np.searchsorted(context, np.arange(contexts + 1))
        self.first = EliasFano(first, len(context) + 1)
        last = np.flatnonzero(np.diff(context, append=-1))
        room = np.zeros(contexts + 1, np.int64)
        room[context[last] + 1] = child[last] + 1
        numbers = np.cumsum(room)[context] + child
        self.children = EliasFano(numbers, int(numbers[-1]) + 1 if len(numbers) else 1)

    def find(self, context: np.ndarray, child: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each child of a context, and whether the context has it."""
        if not self.children.size:
            return np.zeros(len(context), np.int64), np.zeros(len(context), bool)
        start, end = self.first.at(context), self.first.at(context + 1)
        value = np.where(start > 0, self.children.at(np.maximum(start - 1, 0)) + 1, 0) + child
        place = self.children.successors(value)
        inside = place < end
        inside[inside] = self.children.at(place[inside]) == value[inside]
        return place, inside


def score_texts(docs: DataFrame, learn: Column, columns: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``columns`` of every document with its number of tokens, how many of
    them were learned, the tokens learned from in all, and two log10
    probabilities of the text: ``base_score`` by single words with one added to
    each count, and ``score`` by the model.

    The model learns from the rows where ``learn`` is true and scores all.
    Tokens are words between ASCII white space, A-Z in lower case, and the end
    of each text. A null or empty text has only its end. Repeated rows are
    learned and scored each time; without rows to learn from every word is
    unknown; an empty table gives no rows. Probabilities are kept in steps of a
    two-thousandth of a power of ten. Rows alike in id and text share a block."""
    added = StructType.fromDDL(SCORED)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, buckets = 1 + size // BLOCK_BYTES, 1 + size // BUCKET_BYTES
    picked = docs.select(*columns, F.coalesce(learn, F.lit(False)).alias("__learn"), F.col(text).alias("__text"))
    dealt = picked.withColumn("__block", F.pmod(F.xxhash64(*columns, "__text"), F.lit(blocks)).cast("int"))
    out = StructType(picked.schema.fields[:-2] + added.fields)
    asked, answered, scored = (to_arrow_schema(StructType.fromDDL(d)) for d in (ASKED, ANSWERED, SCORED))

    # Of longer n-grams, 32 bits are sent: a bucket's share of hashes stays as
    # small however large the corpus, so about one in a thousand counts is too high.
    dropped = np.uint64(32 - (buckets - 1).bit_length())

    def ask(rows: pa.Table) -> pa.Table:
        grams = NGrams(rows["__text"].combine_chunks())
        words, phrases = grams.counts(rows["__learn"].to_numpy())
        codes = grams.phrases[grams.by_code]
        sent = []
        for first, hashes, counts, sorted_codes in ((0, grams.words, words, grams.words), (buckets, (codes >> dropped).astype("<u4"), phrases[grams.by_code], codes)):
            edges = bucket_edges(sorted_codes, buckets)
            columns = [np.arange(first, first + buckets, dtype=np.int32), np.repeat(rows["__block"][0].as_py(), buckets), *step_rows(hashes, edges), *count_rows(counts, edges)]
            part = pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(columns, asked.types)], schema=asked)
            # Buckets of words also tell how many words they have, so every block asks all of them.
            sent.append(part.filter(pa.array(np.diff(edges) > 0)) if first else part)
        return pa.concat_tables(sent)

    def answer(rows: pa.Table) -> pa.Table:
        of_words = rows["bucket"][0].as_py() < buckets
        counts, edges = counts_from(rows)
        _, group = np.unique(codes_from(rows, 8 if of_words else 4), return_inverse=True)
        sums = np.bincount(group, counts).astype(np.int64)
        own = (int(sums.sum()), int(np.count_nonzero(sums))) if of_words else (0, 0)
        columns = [rows["block"], rows["bucket"], *count_rows(sums[group], edges), *(pa.array(np.full(rows.num_rows, n)) for n in own)]
        return pa.Table.from_arrays(columns, schema=answered)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        grams = NGrams(rows["__text"].combine_chunks())
        counts, _ = counts_from(answers.sort_by("bucket"))
        words, by_code = np.split(counts, [len(grams.words)])
        phrases = np.empty(len(grams.phrases), np.int64)
        phrases[grams.by_code] = by_code
        tokens, known = (pc.sum(answers[name]).as_py() for name in ("total", "known"))
        n = rows.num_rows
        base = np.log10((words + 1.0) / (tokens + known + 1))
        found = [
            np.bincount(grams.text, minlength=n), np.bincount(grams.text, words[grams.word] > 0, n).astype(np.int64), np.full(n, tokens),
            np.bincount(grams.text, base[grams.word], n), np.bincount(grams.text, Trie(grams, words, phrases, tokens, known).log_chances(grams), n),
        ]
        kept = [rows.column(i) for i in range(len(columns))]
        return pa.Table.from_arrays([*kept, *(pa.array(v, kind) for v, kind in zip(found, scored.types))], names=out.names)

    answers = dealt.groupBy("__block").applyInArrow(ask, ASKED).groupBy("bucket").applyInArrow(answer, ANSWERED)
    return dealt.groupBy("__block").cogroup(answers.groupBy("block")).applyInArrow(score, out)
