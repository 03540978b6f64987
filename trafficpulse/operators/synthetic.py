"""Reproducible dirty offence data for load tests.

Every random choice is a hash of (seed, purpose, row id), so the same row
count and seed give the same rows on any cluster size, and rows are generated
in parallel by ``spark.range`` without a driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.functions.draws import bucket_draw, uniform_draw, weighted_pick
from trafficpulse.schema import DAY_FIRST_FORMAT, ISO_FORMAT

# First event time of a generated table; row i happens i x k minutes later.
DEFAULT_START = "2025-10-27 08:00:00"

POOL_COLUMNS = ("Location", "Violation_Type", "Vehicle_Type", "Severity")


def render_time(ts: Column, fmt: Column, formats: list[str]) -> Column:
    """Write ``ts`` with the layout named in ``fmt`` (one of ``formats``)."""
    out = None
    for f in formats:
        branch = F.date_format(ts, f)
        out = F.when(fmt == F.lit(f), branch) if out is None else out.when(fmt == F.lit(f), branch)
    return out


def generate_records(spark: SparkSession, pools: DataFrame, rows: int, seed: int, start: str = DEFAULT_START,
                     partitions: int | None = None, span_minutes: int | None = None) -> DataFrame:
    """``rows`` dirty records with ids 1..rows drawn from weighted value pools.

    ``pools`` holds (pool, value, weight); it is a fixed handful of values, so
    it is read once into CASE expressions. Event time is ``start`` plus
    id x k minutes with k uniform in 1..5, written with a layout drawn from the
    Timestamp_Format pool. The offset grows past year 9999 beyond roughly
    800 million rows; ``span_minutes`` wraps it to stay within that span."""
    entries: dict[str, list[tuple[str | None, int]]] = {}
    for r in pools.select("pool", "value", "weight").orderBy("pool", "value").collect():
        entries.setdefault(r["pool"], []).append((r["value"], int(r["weight"])))
    ids = spark.range(1, rows + 1, numPartitions=partitions) if partitions else spark.range(1, rows + 1)
    vid = F.col("id")
    k = bucket_draw(seed, "minutes", 5, vid) + 1
    offset = vid * k
    if span_minutes:
        offset = F.pmod(offset, F.lit(int(span_minutes)))
    event = F.timestamp_seconds(F.unix_seconds(F.to_timestamp(F.lit(start))) + offset * 60)
    formats = entries.get("Timestamp_Format", [(ISO_FORMAT, 9), (DAY_FIRST_FORMAT, 1)])
    fmt = weighted_pick([v for v, _ in formats], [w for _, w in formats], seed, "Timestamp_Format", vid)
    cols = [vid.alias("Violation_ID"), render_time(event, fmt, [v for v, _ in formats]).alias("Timestamp")]
    for name in POOL_COLUMNS:
        pool = entries[name]
        cols.append(weighted_pick([v for v, _ in pool], [w for _, w in pool], seed, name, vid).alias(name))
    return ids.select(*cols)


def mix_timestamp_formats(df: DataFrame, column: str = "Timestamp", key: str = "Violation_ID", rate: float = 0.1,
                          seed: int = 0, out: str = "Timestamp_Text") -> DataFrame:
    """Render a timestamp column as text: day-first for about ``rate`` of rows,
    ISO otherwise. The choice depends only on ``seed`` and the row's ``key``."""
    day_first = uniform_draw(seed, "day_first", F.col(key)) < F.lit(rate)
    text = F.when(day_first, F.date_format(column, DAY_FIRST_FORMAT)).otherwise(F.date_format(column, ISO_FORMAT))
    return df.withColumn(out, text)
