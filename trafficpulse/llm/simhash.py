"""Near-duplicate texts by the bit distance of their fingerprints.

A fingerprint sums up the hashes of a text's word shingles, so texts that share
most shingles differ in few bits. Distinct fingerprints are compared once,
whatever the number of texts that have them.

Two fingerprints within the distance agree on at least some of the blocks that
the 64 bits are cut into, so each choice of agreeing blocks makes shards
between which no pair is lost. Inside a shard, vantage-point trees part the
fingerprints by their distance from one of them; a pair can lie across the
boundary only if both sides are near it, so only those strips are compared."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.common import doc_key, map_texts, stored
from trafficpulse.llm.components import connected_components

UPPER = bytes(range(65, 91))
LOWER = bytes.maketrans(UPPER, UPPER.lower())
#: Blocks of bits, and how many must agree; 6 and 2 serve distances up to 4.
BLOCKS, AGREEING = 6, 2
#: Fingerprints that are compared pair by pair, without a further vantage point.
LEAF = 64


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half of the hashes of the word shingles."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends, digest = ends.tolist(), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` (as a signed long) of every whole
    text. Texts with fewer words than a shingle hash as one; texts without a
    word, null ones included, get 0."""

    def mark(texts):
        return [(f - (1 << 64) if f >> 63 else f,) for f in (fingerprint(t, shingle) for t in texts)]

    return map_texts(docs, list(keep), mark, "fingerprint long")


def across(near: np.ndarray, far: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that join the same members of ``near`` and ``far`` as all close
    pairs with one side in each: a spanning forest, so fewer links than members."""
    found = []
    root = np.arange(len(near) + len(far))
    for at in range(0, len(near), 1024):
        for to in range(0, len(far), 1024):
            a, b = np.nonzero(np.bitwise_count(near[at : at + 1024, None] ^ far[to : to + 1024]) <= distance)
            a, b = a + at, b + to
            while True:
                low, high = np.minimum(root[a], root[len(near) + b]), np.maximum(root[a], root[len(near) + b])
                apart = np.flatnonzero(low < high)
                if not len(apart):
                    break
                a, b, low, high = a[apart], b[apart], low[apart], high[apart]
                # Each tree hangs on the lowest one that it touches, so no circle can close.
                order = np.lexsort((low, high))
                order = order[np.diff(high[order], prepend=-1) > 0]
                found.append(np.stack([near[a[order]], far[b[order]]], 1))
                root[high[order]] = low[order]
                while (root != root[root]).any():
                    root = root[root]
    return found


def tree_links(marks: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links between distinct fingerprints that join the same ones as all pairs
    within ``distance``.

    Those within half the distance of the vantage point are close to each other
    as well, so they hang on it and need no comparison among themselves."""
    found, open_ = [], [marks]
    while open_:
        marks = open_.pop()
        if len(marks) < 2:
            continue
        if len(marks) <= LEAF:
            a, b = np.triu_indices(len(marks), 1)
            close = np.bitwise_count(marks[a] ^ marks[b]) <= distance
            found.append(np.stack([marks[a[close]], marks[b[close]]], 1))
            continue
        away = np.bitwise_count(marks ^ marks[len(marks) // 2]).astype(np.int16)
        inner = away <= distance // 2
        if inner.all():
            found.append(np.stack([np.full(len(marks), marks[len(marks) // 2]), marks], 1))
            continue
        edge = max(distance // 2, int(np.median(away)))
        if (away <= edge).all():
            edge = int(away.max()) - 1
        near, far = marks[away <= edge], marks[away > edge]
        strip = marks[(away <= edge) & (away >= edge + 1 - distance)], marks[(away > edge) & (away <= edge + distance)]
        found += across(*strip, distance)
        if edge <= distance // 2:
            found.append(np.stack([np.full(len(near), marks[len(marks) // 2]), near], 1))
        else:
            open_.append(near)
        open_.append(far)
    return found


def link_fingerprints(marks: DataFrame, distance: int = 4, blocks: int = BLOCKS, agreeing: int = AGREEING) -> DataFrame:
    """Links (a, b) between distinct fingerprints; ``marks`` has one column of
    them. They join exactly those that chains of pairs within ``distance`` join.

    ``distance`` bits can touch ``distance`` blocks at most, so ``blocks`` less
    that many agree. More agreeing blocks make smaller shards and more copies,
    which pays for larger corpora."""
    if blocks - distance < agreeing:
        raise ValueError("too few blocks agree for this distance")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    mark = F.col(marks.columns[0])
    shards = []
    for i, chosen in enumerate(combinations(masks, agreeing)):
        mask = sum(chosen)
        shards.append(F.xxhash64(F.lit(i), mark.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    dealt = marks.select(mark.alias("mark"), F.explode(F.array(*shards)).alias("shard"))

    def search(batches):
        rest_shard = rest_mark = np.zeros(0, np.int64)
        for batch in batches:
            shard = np.concatenate([rest_shard, batch.column(0).to_numpy(zero_copy_only=False)])
            mark = np.concatenate([rest_mark, batch.column(1).to_numpy(zero_copy_only=False)])
            last = np.searchsorted(shard, shard[-1]) if len(shard) else 0
            yield from links_of(shard[:last], mark[:last])
            rest_shard, rest_mark = shard[last:], mark[last:]
        yield from links_of(rest_shard, rest_mark)

    def links_of(shard, mark):
        if len(shard) < 2:
            return
        starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        sizes = np.diff(np.append(starts, len(shard)))
        mark, found = mark.view(np.uint64), []
        small = np.repeat(sizes <= LEAF, sizes)
        for step in range(1, min(LEAF, int(sizes.max()))):  # all small shards side by side
            at = np.flatnonzero((shard[step:] == shard[:-step]) & small[step:])
            at = at[np.bitwise_count(mark[at] ^ mark[at + step]) <= distance]
            found.append(np.stack([mark[at], mark[at + step]], 1))
        for start, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF]):
            found += tree_links(mark[start : start + size], distance)
        if not found:
            return
        pairs = np.unique(np.concatenate(found), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return dealt.select("shard", "mark").repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def _groups(marked: DataFrame, first: Column, distance: int) -> DataFrame:
    """``fingerprint``, ``first`` (the smallest value among its rows) and
    ``root``, which linked fingerprints share."""
    distinct = marked.groupBy("fingerprint").agg(F.min(first).alias("first"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), distance))
    return distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents whose fingerprints differ in ``distance`` bits or fewer are
    linked; component_id is the smallest doc_id that links reach, its own
    included. Texts without words share the fingerprint zero. A null doc_id
    counts only where no other is reached; repeated rows stay repeated; an
    empty table gives no rows."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    # Stored, so that the join can split a component with very many fingerprints.
    grouped = stored(_groups(marked, F.col("doc_id"), distance), "groups")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each component the row with
    the smallest doc_id (null last) stays, with all its columns.

    Rows are told apart by doc_id and text, so different texts stay even if
    their ids are null or repeat; of rows that repeat both, one stays."""
    marked = stored(fingerprints(docs.select("doc_id", "text", doc_key().alias("key")), shingle, ("doc_id", "key")), "fingerprints")
    grouped = _groups(marked, F.struct(F.col("doc_id").isNull(), "doc_id", "key"), distance)
    first = grouped.groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), doc_key().alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
