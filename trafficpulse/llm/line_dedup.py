"""Repeated runs of lines: the first copy in the corpus stays, later ones go.

The lines that occur more than once are the letters of one long sequence, in
order of document and line. Prefix doubling ranks its suffixes: rank k orders
them by their first 2^k lines and is made from two ranks k-1, so each round
needs one grouping of pairs. Suffixes that share a prefix form an interval of
this order. Every line belongs to the shortest runs round it that hold enough
words; where such a run's interval has an earlier member, the run is a later
copy. Longer repeated runs are made of these, so all their lines are found."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from trafficpulse.llm.common import doc_key, stored

#: Words that a run of lines must hold to count as a copy.
RUN_WORDS = 5
LINES = "doc long, line int, hash long, hash2 long, ahead int, back int"


def run_lengths(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines in the shortest run of ``least`` words that starts, and that ends,
    at each line; 0 where the text has none."""
    total = np.concatenate([[0], np.cumsum(words)])
    n = len(words)
    at = np.arange(n)
    end = np.searchsorted(total, total[:-1] + least)
    start = np.searchsorted(total, total[1:] - least, side="right") - 1
    return np.where(end <= n, end - at, 0), np.where(start >= 0, at + 1 - start, 0)


def _lines(docs: DataFrame, run_words: int) -> DataFrame:
    """One row per line: its document, number, hashes and run lengths."""

    def split(batches):
        for batch in batches:
            for doc_id, doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                lines = (text or "").encode().split(b"\n")
                ahead, back = run_lengths(np.array([len(line.split()) for line in lines]), run_words)
                hashes = np.frombuffer(b"".join(hashlib.blake2b(line, digest_size=16).digest() for line in lines), np.int64)
                columns = [
                    pa.array([doc_id] * len(lines), batch.schema.field(0).type),
                    pa.array(np.full(len(lines), doc)),
                    pa.array(np.arange(len(lines), dtype=np.int32)),
                    pa.array(hashes[::2]),
                    pa.array(hashes[1::2]),
                    pa.array(ahead.astype(np.int32)),
                    pa.array(back.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *(f.split()[0] for f in LINES.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", doc_key().alias("doc"), "text").mapInArrow(split, f"doc_id {kind}, {LINES}")


def _ranked(pairs: DataFrame, *key: str) -> DataFrame:
    """The pairs that occur more than once, with a rank in order of ``key``.

    Stored, so that a join with it can split a pair that very many rows share."""
    repeated = pairs.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    return stored(repeated.orderBy(*key).select(*key, F.monotonically_increasing_id().alias("rank")), "line-ranks")


def later_copies(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Runs of lines that stand earlier in the corpus too: doc, line (the first
    of the run, from 0) and n (lines). ``doc`` is a key of doc_id and text, so
    rows that repeat both are one document."""
    lines = stored(_lines(docs, run_words), "lines").dropDuplicates(["doc", "line"])
    letters = _ranked(lines, "hash", "hash2")
    placed = (
        lines.join(letters, ["hash", "hash2"])
        .select("doc_id", "doc", "line", "rank", "ahead", "back")
        .repartitionByRange("doc_id", "doc")
        .sortWithinPartitions("doc_id", "doc", "line")
    )
    suffixes = stored(placed.withColumn("at", F.monotonically_increasing_id()).drop("doc_id"), "suffixes")
    runs = stored(
        suffixes.select("doc", "line", F.col("ahead").alias("n"))
        .union(suffixes.select("doc", F.col("line") - F.col("back") + 1, "back"))
        .where("n > 0")
        .distinct(),
        "line-runs",
    )
    longest = runs.agg(F.max("n")).first()[0] or 0
    ranks, size, copies = suffixes.select("doc", "line", "rank", "at"), 1, []
    while size <= longest:
        # Two runs of this size, overlapping, cover each run of up to twice the size.
        tails = ranks.select("doc", F.col("line").alias("tail"), F.col("rank").alias("tail_rank"))
        named = (
            runs.where((F.col("n") >= size) & (F.col("n") < 2 * size))
            .join(ranks, ["doc", "line"])
            .withColumn("tail", F.col("line") + F.col("n") - size)
            .join(tails, ["doc", "tail"])
        )
        intervals = named.groupBy("n", "rank", "tail_rank").agg(F.min("at").alias("first"), F.count("*").alias("members"))
        first = stored(intervals.where("members > 1"), "line-intervals")
        copies.append(stored(named.join(first, ["n", "rank", "tail_rank"]).where("at > first").select("doc", "line", "n"), "line-copies"))
        if 2 * size > longest:
            break
        following = ranks.select("doc", (F.col("line") - size).alias("line"), F.col("rank").alias("next"))
        pairs = stored(ranks.withColumnRenamed("rank", "own").join(following, ["doc", "line"]), "rank-pairs")
        ranks = stored(pairs.join(_ranked(pairs, "own", "next"), ["own", "next"]).select("doc", "line", "rank", "at"), "run-ranks")
        size *= 2
        if ranks.isEmpty():
            break
    found = suffixes.select("doc", "line", F.col("ahead").alias("n")).limit(0)
    for part in copies:
        found = found.union(part)
    return found


def drop_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated lines, and with
    ``lines_dropped``.

    A line goes if it stands in a run of lines that holds ``run_words`` words
    and also stands, line for line, earlier: in a document with a smaller
    doc_id (null first) or further up in the same one. A lone short line
    therefore stays. All other columns keep their values, whatever their names
    (one called lines_dropped is replaced). Null texts stay null; rows that
    repeat doc_id and text are one document and come out alike; an empty table
    gives no rows."""
    copies = later_copies(docs, run_words)
    gone = copies.groupBy("doc").agg(F.collect_set(F.struct("line", "n")).alias("runs"))  # bounded by the lines of one text
    names = [n for n in docs.columns if n != "lines_dropped"]

    rows = docs.select(F.struct(*(n for n in names if n != "text")).alias("row"), "text", doc_key().alias("doc"))
    joined = rows.join(gone, "doc", "left").select("row", "text", "runs")

    def cut(batches):
        for batch in batches:
            texts, dropped = [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                out = {at for run in runs or () for at in range(run["line"], run["line"] + run["n"])}
                texts.append("\n".join(line for at, line in enumerate(text.split("\n")) if at not in out) if out else text)
                dropped.append(len(out))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(dropped, pa.int32())], names=["row", "text", "lines_dropped"])

    out = StructType([*joined.schema.fields[:2], StructField("lines_dropped", IntegerType())])
    return joined.mapInArrow(cut, out).select(*("text" if n == "text" else F.col("row")[n].alias(n) for n in names), "lines_dropped")
