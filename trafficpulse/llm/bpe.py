"""Byte-pair encoding of texts with a public tokenizer's vocabulary, and back.

Every word starts as one symbol per byte. A priority queue holds the merge
rank of each neighbouring pair of a doubly linked symbol list; the best merge
is taken first, and entries whose pair has changed meanwhile are skipped.
Decoding looks every id up in the vocabulary and joins the strings."""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from trafficpulse.llm.common import in_slices, map_texts

#: Words, and pieces of words, that one Python worker remembers encoded, and the longest.
CACHED_WORDS, CACHED_PIECES, CACHED_LENGTH = 340_000, 50_000, 40
#: Every Unicode version agrees on the characters below this one.
SETTLED = "\u0250"
#: Marks that are a piece of their own after a word.
STOPS = (".", ",", ";", ":", "!", "?")
#: str.split() cuts at these, the tokenizer's white space doesn't hold them.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte: printable Latin-1 characters
    for themselves, the others by the characters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(spare)) for b in range(256)}


class WordCache(dict):
    """Remembers what ``make`` gives for a word; starts anew when full."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        made = self.make(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= self.limit:
                self.clear()
            self[word] = made
        return made


class WordBpe:
    """Encoder and decoder for a tokenizers file that holds byte-level BPE with
    a suffix at word ends. Words with letters beyond the Latin blocks are
    normalized and cut into pieces by the tokenizers library, whose Unicode
    tables decide where; all merges are done here."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, tokenizer = spec["model"], Tokenizer.from_str(source)
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.vocab = vocab
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = list(byte_letters().values())
        self.words, self.pieces = WordCache(self._word, CACHED_WORDS), WordCache(self.merge, CACHED_PIECES)

    def merge(self, piece: str) -> bytes:
        """Ids of one piece: its characters, one for each byte, merged in order of rank."""
        n = len(piece)
        symbols = [self.vocab[c] for c in piece[:-1]]
        symbols.append(self.vocab[piece[-1] + self.end])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of, merged = self.ranks.get, self.merged
        queue = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if j >= n or rank_of((symbols[i], symbols[j])) != rank:
                continue  # one of the two symbols has merged elsewhere
            symbols[i], symbols[j] = merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := rank_of((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(queue, (new, i))
            h = before[i]
            if h >= 0 and (new := rank_of((symbols[h], symbols[i]))) is not None:
                heapq.heappush(queue, (new, h))
        return array("I", [s for s in symbols if s >= 0]).tobytes()

    def _spell(self, piece: str) -> str:
        """One character for each byte of a piece."""
        return piece if piece.isascii() and piece.isprintable() else "".join(map(self.letters.__getitem__, piece.encode()))

    def _word(self, word: str) -> bytes:
        stem, mark = (word[:-1], word[-1]) if word[-1:] in STOPS else (word, "")
        if stem.isascii():
            stem = stem.lower()
        elif max(stem) < SETTLED:
            stem = unicodedata.normalize("NFC", stem).lower()
        else:
            return b"".join(map(self.pieces.__getitem__, (p for p, _ in self.cut(self.normalize(word)))))
        if not stem.isalpha():
            return b"".join([self.pieces[self._spell(p)] for p in self.find_pieces(stem + mark)])
        if stem == word:
            return self.merge(self._spell(stem))
        # All forms of a word share the ids of the plain one.
        return self.words[stem] + (self.words[mark] if mark else b"")

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.added):
            parts = self.cut_added.split(text)
            return b"".join(array("I", [self.added[p]]).tobytes() if p in self.added else self._plain(p) for p in parts)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if any(c in text for c in SEPARATORS):
            return b"".join(map(self._word, regex.split(r"\p{White_Space}+", text)))
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_bpe(source: str) -> WordBpe:
    """One encoder for each tokenizer file and Python worker."""
    return WordBpe(source)


@lru_cache(maxsize=2)
def vocabulary_strings(source: str) -> dict[int, str]:
    """The string of each id, all that decoding needs."""
    spec = json.loads(source)
    return {i: s for s, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def encode_texts(docs: DataFrame, source: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids``, each text's token ids as little-endian
    unsigned 32-bit integers.

    ``source`` is the text of the tokenizer file. A null text counts as empty
    and gets no ids; repeated rows stay repeated; special tokens written out in
    a text become their ids."""
    return map_texts(docs, list(keep), lambda texts: [(word_bpe(source).encode(t),) for t in texts], "ids binary", text)


def decode_ids(encoded: DataFrame, source: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``, the text that the ids stand for
    (empty for null ids): their vocabulary strings, joined by spaces as the file
    names no decoder of its own. A column of that name is replaced."""
    kept = encoded.drop("decoded")
    out = StructType([*kept.schema.fields, StructField("decoded", StringType())])
    at = kept.columns.index(ids)

    def run(batches):
        string = vocabulary_strings(source).__getitem__
        for batch in in_slices(batches):
            texts = [" ".join(map(string, np.frombuffer(i or b"", "<u4").tolist())) for i in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=out.names)

    return kept.mapInArrow(run, out)
