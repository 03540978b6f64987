"""Even shards by consistent hashing with bounded loads.

The ring has a fixed number of cells, enough for a thousand shards. Every shard
owns several virtual nodes, each at one cell; a row belongs to the first virtual node clockwise from the
cell its id hashes to. A shard takes no more than its share of the rows: what
a full shard can't take moves on clockwise to the next one with room. Row
counts therefore differ by one at most, while nearly all rows stay where plain
consistent hashing puts them, whatever the number of shards."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficpulse.llm.common import stored

#: Cells of the ring, a power of two. The driver holds a count for each.
CELLS = 1 << 17
#: Rows that one window group ranks, about; cells with more are cut into lanes.
LANE_ROWS = 50_000
#: Copies of one row that a single task writes out.
COPIES_PER_TASK = 100_000


def _cell(value: Column, cells: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 65 - cells.bit_length()).cast("int")


def ring_owners(spark, shards: int, virtual_nodes: int, cells: int) -> list[int]:
    """The shard that owns each cell of the ring, from cell 0 on."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select(
            (F.col("id") % shards).cast("int").alias("shard"),
            _cell(F.concat_ws("/", F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)), cells).alias("cell"),
        )
        .groupBy("cell")
        .agg(F.min_by("shard", F.xxhash64("cell", "shard")).alias("shard"))
        .collect()
    )
    at = {r.cell: r.shard for r in nodes}
    owner = at[min(at)]
    owners = [0] * cells
    for cell in range(cells - 1, -1, -1):
        owner = at.get(cell, owner)
        owners[cell] = owner
    return owners


def place_loads(loads: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Spread the rows of each cell over the shards.

    Returns (cell, first rank, end rank, shard, first slot). Each shard first
    takes rows of its own cells; then the rest of each cell walks clockwise to
    shards with room."""
    total = sum(loads.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    parts, rest = [], []

    def take(cell: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - filled[shard])
        if n:
            parts.append((cell, start, start + n, shard, filled[shard]))
            filled[shard] += n
        return start + n

    for cell in sorted(loads):
        start = take(cell, 0, loads[cell], owners[cell])
        if start < loads[cell]:
            rest.append((cell, start))
    for cell, start in rest:
        at = cell
        while start < loads[cell]:
            at = (at + 1) % len(owners)
            start = take(cell, start, loads[cell], owners[at])
    return parts


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    virtual_nodes: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Shard and slot of every row: doc_id, size, text_crc32, shard, slot.

    size is the UTF-8 length of the text plus 1 (null counts as empty), slots
    run from 0 in each shard without gaps. A null id hashes like any other id.
    Repeated ids and repeated rows are placed one by one, so one id that holds
    a third of all rows is spread as well. An empty table gives no rows; other
    columns of ``docs`` are not read. The driver holds one count per ring cell,
    never more than ``CELLS``."""
    spark, cells = docs.sparkSession, CELLS
    content = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        docs[doc_id].alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.pmod(F.monotonically_increasing_id(), F.lit(1024)).alias("part"),
    )
    counted = stored(
        rows.groupBy("doc_id", "size", "text_crc32", "part")
        .agg(F.count("*").alias("copies"))
        .withColumn("cell", _cell(F.col("doc_id"), cells)),
        "shard-rows",
    )
    loads = {r.cell: r.n for r in counted.groupBy("cell").agg(F.sum("copies").alias("n")).collect()}
    owners = ring_owners(spark, shards, virtual_nodes, cells)
    parts = spark.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps([dict(zip("csetf", p)) for p in place_loads(loads, owners, shards)])),
                "array<struct<c:int,s:bigint,e:bigint,t:int,f:bigint>>",
            )
        )
    )

    # Rank of each row inside its cell: lanes are slices of the hash range, in order.
    lanes = max(loads.values(), default=0) // LANE_ROWS + 1
    place = F.xxhash64("doc_id", "size", "text_crc32")
    lane = F.least(F.floor((place.cast("double") / 2.0**64 + 0.5) * lanes), F.lit(lanes - 1))
    placed = counted.withColumn("place", place).withColumn("lane", lane)
    lane_starts = (
        placed.groupBy("cell", "lane")
        .agg(F.sum("copies").alias("n"))
        .select("cell", "lane", (F.sum("n").over(Window.partitionBy("cell").orderBy("lane")) - F.col("n")).alias("base"))
    )
    in_lane = Window.partitionBy("cell", "lane").orderBy("place", "part").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        placed.withColumn("upto", F.sum("copies").over(in_lane))
        .join(lane_starts, ["cell", "lane"])
        .withColumn("end", F.col("base") + F.col("upto"))
        .withColumn("start", F.col("end") - F.col("copies"))
    )
    # parts holds a few rows per ring cell at most, so sending it to every task is safe.
    first, last = F.greatest("start", "s"), F.least("end", "e")
    return (
        ranked.join(F.broadcast(parts), (F.col("cell") == F.col("c")) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")))
        .select("doc_id", "size", "text_crc32", F.col("t").alias("shard"), (F.col("f") + first - F.col("s")).alias("slot"), (last - first).alias("n"))
        .withColumn("skip", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES_PER_TASK).cast("long"))))
        .repartition("shard", "slot", "skip")
        .select(
            "doc_id", "size", "text_crc32", "shard",
            F.explode(F.sequence(F.col("slot") + F.col("skip"), F.col("slot") + F.least(F.col("skip") + COPIES_PER_TASK, F.col("n")) - 1)).alias("slot"),
        )
    )
