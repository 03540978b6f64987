"""Structured Streaming jobs over a landing folder.

Each job reads files as they land, cleans every row when it is read (the same
column expressions as the batch job) and keeps its progress and state in a
checkpoint folder, so a stopped query restarted on the same checkpoint neither
loses nor repeats a row. By default a job runs until the landing folder is
drained (``availableNow``) and returns; with ``available_now=False`` it
returns the running query, which picks up new files until ``stop()``.

Running aggregates use complete output mode into an in-memory table named by
the caller: their state lives in the checkpoint and a restarted query rebuilds
the whole result, while the rows shown stay small (hours, windows, a top
three, nine measures).
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trafficpulse.functions.calendar import hour_of_day
from trafficpulse.operators.clean import AUDIT_MEASURES, audit_flags, clean_violations
from trafficpulse.operators.quality import timed_after_arrival
from trafficpulse.schema import FEED_SCHEMA, RAW_SCHEMA
from trafficpulse.session import use_utc
from trafficpulse.sources.csv import CSV_READ_OPTIONS, list_in_few_tasks

# Functions here run in Python workers; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# What a micro-batch reads at most where workers hold their share of it in pandas.
WORKER_BATCH_BYTES = 4 << 30


def _file_limit(max_files_per_trigger: int | None, max_bytes: int | None = None) -> dict[str, int]:
    """Without a limit a micro-batch takes all files that have landed."""
    if max_files_per_trigger:
        return {"maxFilesPerTrigger": max_files_per_trigger}
    return {"maxBytesPerTrigger": max_bytes} if max_bytes else {}


def read_landing_parquet(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                         max_bytes: int | None = None) -> DataFrame:
    """Stream of landed raw records (Parquet files) in landing order."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .options(**_file_limit(max_files_per_trigger, max_bytes))
        .parquet(landing_dir)
    )


def read_landing_csv(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered CSV files with a header and the declared feed schema."""
    list_in_few_tasks(spark)
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .options(**_file_limit(max_files_per_trigger))
        .csv(landing_glob)
    )


def _run(writer, available_now: bool = True) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def clean_append(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean landed records and append them to a Parquet table (exactly once:
    the file sink commits each batch in its own log)."""
    use_utc(spark)
    clean = clean_violations(read_landing_parquet(spark, landing_dir, max_files_per_trigger))
    writer = clean.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    return _run(writer, available_now)


def csv_ingest(spark: SparkSession, landing_glob: str, out_dir: str, checkpoint_dir: str,
               available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pick up CSV files as they land, clean them and append the clean rows.
    Files already read are recorded in the checkpoint and never read again."""
    use_utc(spark)
    clean = clean_violations(read_landing_csv(spark, landing_glob, max_files_per_trigger))
    writer = clean.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    return _run(writer, available_now)


# Order that picks a first arrival: arrival time, then content for ties.
FIRST_ARRIVAL_ORDER = ["Received_At", "Timestamp", "Location", "Violation_Type", "Vehicle_Type", "Severity",
                       "Source_File"]


def _earliest(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(FIRST_ARRIVAL_ORDER, na_position="first", kind="mergesort")
    return rows.drop_duplicates("Violation_ID", keep="first")


def _earliest_per_id(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one partition of a micro-batch, keep each id's earliest row.

    Every chunk is reduced by itself and the rest is merged once, so the time
    grows in line with the rows."""
    kept = [_earliest(chunk) for chunk in chunks]
    if kept:
        yield _earliest(pd.concat(kept, ignore_index=True))


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _disk_backed_state(spark: SparkSession) -> None:
    """State that grows with every id ever seen belongs on disk: switch the
    default in-memory provider to RocksDB (a restart keeps the provider its
    checkpoint was started with)."""
    current = spark.conf.get(_STATE_PROVIDER, _DEFAULT_PROVIDER)
    if current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_PROVIDER)


def dedupe_by_id(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass only the first arrival of each Violation_ID.

    Each micro-batch is shuffled by id and reduced to one earliest row per id
    (one vectorized pandas pass per partition); Spark's streaming
    de-duplication then remembers every id seen in checkpointed state
    (RocksDB), so a re-delivery in a later batch is dropped however late it
    comes. Within a batch each id has a single row, so the state keeps exactly
    the earliest arrival."""
    _disk_backed_state(spark)
    stream = read_landing_parquet(spark, landing_dir, max_files_per_trigger, WORKER_BATCH_BYTES)
    earliest = stream.repartition("Violation_ID").mapInPandas(_earliest_per_id, RAW_SCHEMA)
    firsts = earliest.dropDuplicates(["Violation_ID"])
    writer = firsts.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    return _run(writer, available_now)


_ARRIVAL = ["Violation_ID", "at", "type", "severity"]
_CHAINED = "Violation_ID bigint, at bigint, type string, severity string, old_at bigint, old_type string, old_severity string"
_DAY = 86_400_000_000  # microseconds

# Ids are dealt into so many groups, whose last arrivals are one value of the state
# each. A started checkpoint relies on the number.
ID_GROUPS = 512


def _chain_arrivals(days: int):
    """Set each arrival of an id beside the one before it, for one group of ids.

    The state holds the last arrival of each id, in Parquet form, until its days
    have passed. Of rows that share an id and arrival time one is left."""

    def chain(_group, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = [pd.read_parquet(io.BytesIO(state.get[0])).assign(landed=False)] if state.exists else []
        rows = pd.concat(known + [chunk[_ARRIVAL].assign(landed=True) for chunk in chunks], ignore_index=True)
        repeated = rows["Violation_ID"].duplicated(keep=False)
        some = rows[repeated].sort_values(_ARRIVAL, na_position="first", kind="mergesort")
        some = some.drop_duplicates(["Violation_ID", "at"], keep="last")
        lasts = pd.concat([rows[~repeated], some.drop_duplicates("Violation_ID", keep="last")])
        lasts = lasts[lasts["at"] >= lasts["at"].max() - days * _DAY]
        state.update((lasts[_ARRIVAL].to_parquet(index=False),))
        follows = some["Violation_ID"].duplicated()
        for column in ("at", "type", "severity"):
            some[f"old_{column}"] = some[column].shift()
        yield some[follows & some["landed"]].drop(columns="landed").astype({"old_at": "int64"})

    return chain


def correction_matches(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, days: int = 7,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each correction beside the values that it replaces: Violation_ID,
    replaced_at, corrected_at, old_type, old_severity, new_type, new_severity.

    A clean row corrects the latest earlier arrival of its id if that came at
    most ``days`` days before and its offence or severity differs. Files land in
    arrival order, and rows with the same arrival time land together.

    Each micro-batch is shuffled once, by groups of ids. A group meets the last
    arrivals of its ids, which its state (RocksDB) holds until their days have
    passed, in one vectorized pandas pass. So an id that is delivered over and
    over keeps one row in the state, and pairs of its rows aren't formed."""
    use_utc(spark)
    _disk_backed_state(spark)
    clean = clean_violations(read_landing_parquet(spark, landing_dir, max_files_per_trigger, WORKER_BATCH_BYTES))
    arrivals = clean.where(F.col("Violation_ID").isNotNull()).select(
        F.pmod(F.xxhash64("Violation_ID"), F.lit(ID_GROUPS)).alias("group"), "Violation_ID",
        F.unix_micros(F.col("Received_At").cast("timestamp")).alias("at"), F.col("Violation_Type").alias("type"), F.col("Severity").alias("severity"),
    )
    chained = arrivals.groupBy("group").applyInPandasWithState(_chain_arrivals(days), _CHAINED, "lasts binary", "append", GroupStateTimeout.NoTimeout)
    recent = F.col("old_at") >= F.col("at") - days * _DAY
    changed = ~(F.col("old_type").eqNullSafe(F.col("type")) & F.col("old_severity").eqNullSafe(F.col("severity")))
    corrections = chained.where(recent & changed).select(
        "Violation_ID", F.timestamp_micros("old_at").cast("timestamp_ntz").alias("replaced_at"), F.timestamp_micros("at").cast("timestamp_ntz").alias("corrected_at"),
        "old_type", "old_severity", F.col("type").alias("new_type"), F.col("severity").alias("new_severity"),
    )
    writer = corrections.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _run(writer, available_now)


def _to_memory(df: DataFrame, name: str, checkpoint_dir: str, mode: str = "complete"):
    return df.writeStream.format("memory").queryName(name).option("checkpointLocation", checkpoint_dir).outputMode(mode)


def hourly_counts(spark: SparkSession, landing_dir: str, name: str, checkpoint_dir: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running clean offences per hour of day (untimed rows in the NULL hour)."""
    use_utc(spark)
    clean = clean_violations(read_landing_parquet(spark, landing_dir, max_files_per_trigger))
    counts = clean.groupBy(hour_of_day("Timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("count"))
    return _run(_to_memory(counts, name, checkpoint_dir), available_now)


def event_hour_windows(spark: SparkSession, landing_dir: str, name: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running clean offences per one-hour event-time window; windows never close."""
    use_utc(spark)
    clean = clean_violations(read_landing_parquet(spark, landing_dir, max_files_per_trigger))
    clean = clean.where(F.col("Timestamp").isNotNull())
    counts = clean.groupBy(F.window("Timestamp", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    return _run(_to_memory(out, name, checkpoint_dir), available_now)


def watermark_window_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            lateness: str = "1 hour", available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean offences per one-hour event-time window, each window written once the
    watermark (latest event time minus ``lateness``) passes its end; rows later
    than that are dropped.

    A misread date can lie months ahead and would close every window up to it.
    Rows timed after their arrival therefore stay out of the counts and are
    stored in ``<out_dir>-ahead`` by a query of their own, which also keeps
    running when ``available_now`` is false."""
    use_utc(spark)

    def timed():
        clean = clean_violations(read_landing_parquet(spark, landing_dir, max_files_per_trigger))
        return clean.where(F.col("Timestamp").isNotNull())

    ahead = timed().where(timed_after_arrival()).writeStream.format("parquet").option("path", f"{out_dir}-ahead")
    _run(ahead.option("checkpointLocation", f"{checkpoint_dir}-ahead").outputMode("append"), available_now)
    counts = (
        timed().where(~timed_after_arrival()).withWatermark("Timestamp", lateness)
        .groupBy(F.window("Timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )
    writer = counts.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    return _run(writer, available_now)


def top_locations(spark: SparkSession, landing_dir: str, name: str, checkpoint_dir: str, k: int = 3,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running top ``k`` locations by clean offences, ties by name; only the k rows
    leave the query after each batch."""
    use_utc(spark)
    clean = clean_violations(read_landing_parquet(spark, landing_dir, max_files_per_trigger))
    counts = clean.groupBy("Location").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("Location")).limit(k)
    return _run(_to_memory(top, name, checkpoint_dir), available_now)


def cleaning_audit(spark: SparkSession, landing_dir: str, name: str, checkpoint_dir: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running totals of the nine cleaning-audit measures (one row, a column each)."""
    use_utc(spark)
    flags = audit_flags(read_landing_parquet(spark, landing_dir, max_files_per_trigger))
    totals = flags.agg(*[F.count_if(F.col(m)).alias(m) for m in AUDIT_MEASURES])
    return _run(_to_memory(totals, name, checkpoint_dir), available_now)
