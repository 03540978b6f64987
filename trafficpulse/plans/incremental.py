"""Restartable incremental loads of landing files into clean tables and reports.

All jobs keep a small manifest table next to the data. A run writes its data
first and appends its manifest rows last; Spark commits an append only when
the whole job succeeds, so a run that stops half-way leaves no manifest rows
and its data is ignored by readers and redone by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficpulse.operators.clean import clean_violations
from trafficpulse.operators.quality import CONTENT_COLUMNS, arrival_order, latest_record_per_id
from trafficpulse.operators.reports import PATTERN_REPORTS, PERIOD_REPORTS, SLOT_KEYS, slot_counts
from trafficpulse.plans.jobs import reports_from_slots
from trafficpulse.schema import CLEAN_COLUMNS, RAW_SCHEMA
from trafficpulse.session import checkpoint_root, use_utc
from trafficpulse.sources.parquet import write_reports

# One row per merged landing file (bucket NULL) and per rewritten bucket
# (Source_File NULL), all rows of a run appended in one commit.
MERGE_MANIFEST = T.StructType(
    [
        T.StructField("Source_File", T.StringType()),
        T.StructField("batch_start", T.TimestampNTZType()),
        T.StructField("version", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("run", T.StringType()),
    ]
)

LOAD_MANIFEST = T.StructType(
    [
        T.StructField("Source_File", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("run", T.StringType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def _batches(raw: DataFrame) -> DataFrame:
    """One row per landing file with the least arrival time of its rows."""
    return raw.groupBy("Source_File").agg(F.min("Received_At").alias("batch_start"))


def _next_batches(raw: DataFrame, done: DataFrame, limit: int | None) -> DataFrame:
    """Landing files not yet done, earliest first, at most ``limit`` of them."""
    finished = done.select("Source_File").where(F.col("Source_File").isNotNull())
    pending = _batches(raw).join(finished, "Source_File", "left_anti")
    if limit is not None:
        pending = pending.orderBy("batch_start", "Source_File").limit(limit)
    return pending


def _rows_of(raw: DataFrame, chosen: DataFrame) -> DataFrame:
    """The part of ``raw`` between the first and last name of the chosen files.

    Landing files are named by date, so the Parquet scan skips most rows of
    other files, and what it reads of them is gone before the join by name."""
    first, last = chosen.agg(F.min("Source_File"), F.max("Source_File")).first()
    return raw.where(F.col("Source_File").between(first, last))


def _read_parts(spark: SparkSession, table_dir: str, parts: DataFrame) -> DataFrame:
    """Stored clean rows of the partitions listed in ``parts``.

    Spark prunes the other folders at run time from the joined list, which is
    never collected."""
    schema = clean_violations(spark.createDataFrame([], RAW_SCHEMA)).select(*CLEAN_COLUMNS).schema
    data = spark.read.schema(T.StructType(schema.fields + parts.schema.fields)).parquet(f"{table_dir}/data")
    return data.join(parts, parts.columns).select(*CLEAN_COLUMNS)


# --- upsert by record id ------------------------------------------------------

# Ids per stored bucket. Ids rise with event time, so a run's new rows fall in
# the few most recent buckets (plus the buckets of corrected older ids), and
# only those buckets are rewritten.
BUCKET_IDS = 1 << 20


def _bucket_of(ids: int) -> F.Column:
    return F.floor(F.col("Violation_ID") / F.lit(ids)).cast("long")


def merged_version(spark: SparkSession, table_dir: str) -> int | None:
    """Latest committed version of an upserted table, None before the first merge."""
    manifest = _read_or_empty(spark, f"{table_dir}/_merged", MERGE_MANIFEST)
    return manifest.agg(F.max("version")).first()[0]


def _latest_buckets(manifest: DataFrame) -> DataFrame:
    """Each stored bucket with its latest committed run."""
    written = manifest.where((F.col("version") > 0) & F.col("bucket").isNotNull())
    return written.groupBy("bucket").agg(F.max_by("run", "version").alias("run"))


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted clean table as of its latest committed merge."""
    manifest = _read_or_empty(spark, f"{table_dir}/_merged", MERGE_MANIFEST)
    if manifest.isEmpty():
        raise ValueError(f"{table_dir} holds no committed merge")
    return _read_parts(spark, table_dir, _latest_buckets(manifest))


def upsert_clean_by_id(spark: SparkSession, raw: DataFrame, table_dir: str, max_batches: int | None = None,
                       bucket_ids: int = BUCKET_IDS, files_per_bucket: int = 8) -> int | None:
    """Merge the next unmerged landing files into a clean table keyed by Violation_ID.

    Files are applied in order of their least Received_At (ties by name). Within
    a file the row with the greatest Received_At stands for its id; a merged row
    replaces the stored row of its id when its Received_At is greater or equal.
    Applying several files at once gives the same table as applying them one by
    one: per id, the row with the greatest (Received_At, application order);
    rows of one file sharing an arrival time are told apart by content.
    That is one aggregate (max_by) over the touched buckets and the new rows.

    The table is stored in id-range buckets (``bucket_ids`` ids each). A run
    writes new folders only for the buckets its rows fall in, then appends one
    manifest row per merged file and per rewritten bucket in a single commit;
    readers follow each bucket's latest committed folder, so a stopped run
    leaves nothing visible and is simply redone. ``bucket_ids`` must stay the
    same for the life of a table. Each bucket is merged by ``files_per_bucket``
    tasks (hash slices of the id) and written as that many files.

    Returns the committed version, or None when nothing was left to merge."""
    use_utc(spark)
    manifest = _read_or_empty(spark, f"{table_dir}/_merged", MERGE_MANIFEST)
    current = manifest.agg(F.max("version")).first()[0]
    checkpoint_root(spark)
    chosen = _next_batches(raw, manifest, max_batches).checkpoint(eager=True)
    if chosen.isEmpty():
        return current
    new_rows = (
        clean_violations(_rows_of(raw, chosen).join(chosen, "Source_File"))
        .withColumnRenamed("batch_start", "_batch_start")
        .withColumn("_applied", F.lit(1))
        .withColumn("bucket", _bucket_of(bucket_ids))
    )
    touched = new_rows.select("bucket").distinct().checkpoint(eager=True)
    rows = new_rows.select(*CLEAN_COLUMNS, "bucket", "_applied", "_batch_start")
    if current is not None:
        stored = _read_parts(spark, table_dir, _latest_buckets(manifest).join(touched, "bucket", "left_semi")).select(
            *CLEAN_COLUMNS, _bucket_of(bucket_ids).alias("bucket"), F.lit(0).alias("_applied"),
            F.col("Received_At").alias("_batch_start"),
        )
        rows = stored.unionByName(rows)
    order = F.struct("Received_At", "_applied", "_batch_start", "Source_File", *CONTENT_COLUMNS)
    winner = F.max_by(F.struct(*CLEAN_COLUMNS), order)
    # Clustering by (bucket, id slice) before merging keeps each slice in one
    # task: the merge needs no second shuffle and each bucket is written as at
    # most files_per_bucket files. The slice is a function of the id, so
    # grouping by it changes nothing.
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("Violation_ID"), F.lit(files_per_bucket)))
    merged = (
        sliced.repartition("bucket", "_slice")
        .groupBy("bucket", "_slice", "Violation_ID")
        .agg(winner.alias("r"))
        .select("bucket", *[F.col(f"r.{c}").alias(c) for c in CLEAN_COLUMNS])
    )
    run = "r" + uuid.uuid4().hex
    merged.withColumn("run", F.lit(run)).write.mode("append").partitionBy("bucket", "run").parquet(
        f"{table_dir}/data"
    )
    version = 1 if current is None else current + 1
    files = chosen.select(
        "Source_File", "batch_start", F.lit(version).cast("long").alias("version"),
        F.lit(None).cast("long").alias("bucket"), F.lit(None).cast("string").alias("run"),
    )
    buckets = touched.select(
        F.lit(None).cast("string").alias("Source_File"), F.lit(None).cast("timestamp_ntz").alias("batch_start"),
        F.lit(version).cast("long").alias("version"), "bucket", F.lit(run).alias("run"),
    )
    files.unionByName(buckets).write.mode("append").parquet(f"{table_dir}/_merged")
    return version


# --- append each landing file once ----------------------------------------------

def loaded_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Manifest of committed loads: (Source_File, rows, run)."""
    return _read_or_empty(spark, f"{table_dir}/_loads", LOAD_MANIFEST)


def read_incremental(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended clean table: data of committed runs only."""
    loads = loaded_runs(spark, table_dir)
    if loads.isEmpty():
        raise ValueError(f"{table_dir} holds no committed load")
    return _read_parts(spark, table_dir, loads.where(F.col("rows") > 0).select("run").distinct())


def incremental_clean_by_file(spark: SparkSession, raw: DataFrame, table_dir: str, max_files: int | None = None,
                              commit: bool = True) -> str | None:
    """Clean the rows of landing files not loaded by an earlier run and append them.

    Data goes to ``data/run=<id>``; the run's files and the clean rows each
    produced are appended to the ``_loads`` manifest afterwards. ``commit=False``
    stops before the manifest, as a run killed at that point would.
    Returns the run id, or None when every file was already loaded."""
    use_utc(spark)
    checkpoint_root(spark)
    chosen = _next_batches(raw, loaded_runs(spark, table_dir), max_files).checkpoint(eager=True)
    if chosen.isEmpty():
        return None
    run = "r" + uuid.uuid4().hex
    clean = clean_violations(_rows_of(raw, chosen).join(chosen.select("Source_File"), "Source_File", "left_semi"))
    clean.write.mode("overwrite").parquet(f"{table_dir}/data/run={run}")
    if not commit:
        return run
    produced = spark.read.parquet(f"{table_dir}/data/run={run}").groupBy("Source_File").agg(
        F.count(F.lit(1)).alias("rows")
    )
    manifest = chosen.select("Source_File").join(produced, "Source_File", "left").select(
        "Source_File", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.lit(run).alias("run")
    )
    manifest.write.mode("append").parquet(f"{table_dir}/_loads")
    return run


# --- reports of the latest versions ----------------------------------------------

def refresh_corrected_reports(spark: SparkSession, raw: DataFrame, table_dir: str, reports_dir: str, max_files: int | None = None,
                              bucket_ids: int = BUCKET_IDS, commit: bool = True) -> int | None:
    """Bring the nine stored reports up to date with landing files not yet counted.

    Each record counts once, in its latest version. Only records of the new
    files are looked at: where one replaces a version counted before, that
    version's count is taken back. ``table_dir`` keeps the versions counted so
    far, appended per run in id-range buckets, and the slot counts from which
    all reports are summed; old versions are looked up only in the buckets that
    new records fall in.

    The files of a run are recorded last. A run that stops before that (as with
    ``commit=False``) leaves the earlier counts in force, and the next run
    counts the same files again from those. Returns the version of the reports,
    or None while nothing was counted; without new files nothing is written."""
    use_utc(spark)
    checkpoint_root(spark)
    manifest = _read_or_empty(spark, f"{table_dir}/_merged", MERGE_MANIFEST)
    last = manifest.agg(F.max_by(F.struct("version", "run"), "version").alias("r")).first()["r"]
    chosen = _next_batches(raw, manifest, max_files).checkpoint(eager=True)
    if last is not None and chosen.isEmpty():
        return last.version
    arrived = _rows_of(raw, chosen).join(chosen.select("Source_File"), "Source_File", "left_semi").select(*raw.columns)
    new = latest_record_per_id(clean_violations(arrived)).withColumn("bucket", _bucket_of(bucket_ids)).checkpoint(eager=True)
    touched = new.select("bucket").distinct()
    records = F.struct(*CLEAN_COLUMNS)
    changed = new.select("Violation_ID", "bucket", records.alias("new"), F.lit(None).cast(new.select(*CLEAN_COLUMNS).schema).alias("old"))
    if last is not None:
        parts = manifest.where(F.col("bucket").isNotNull()).select("bucket", "run").join(touched, "bucket", "left_semi")
        stored = _read_parts(spark, table_dir, parts).join(new.select("Violation_ID"), "Violation_ID", "left_semi")
        counted = latest_record_per_id(stored).select("Violation_ID", records.alias("old"))
        later = F.col("old").isNull() | (arrival_order("new") > arrival_order("old"))
        changed = changed.drop("old").join(counted, "Violation_ID", "left").where(later)
    changed = changed.checkpoint(eager=True)

    run = "r" + uuid.uuid4().hex
    changed.select("new.*", "bucket", F.lit(run).alias("run")).write.mode("append").partitionBy("bucket", "run").parquet(f"{table_dir}/data")
    taken_back = slot_counts(changed.where(F.col("old").isNotNull()).select("old.*")).withColumn("count", -F.col("count"))
    slots = slot_counts(changed.select("new.*")).unionByName(taken_back)
    if last is not None:
        slots = slots.unionByName(spark.read.parquet(f"{table_dir}/slots/run={last.run}"))
    slots = slots.groupBy(*SLOT_KEYS).agg(F.sum("count").alias("count")).where("count <> 0")
    slots.write.parquet(f"{table_dir}/slots/run={run}")
    write_reports(reports_from_slots(spark.read.parquet(f"{table_dir}/slots/run={run}"), [*PATTERN_REPORTS, *PERIOD_REPORTS]), reports_dir)
    if not commit or chosen.isEmpty():
        return last and last.version
    version = last.version + 1 if last else 1
    files = chosen.select("Source_File", "batch_start", F.lit(version).cast("long").alias("version"), F.lit(None).cast("long").alias("bucket"), F.lit(run).alias("run"))
    buckets = changed.select("bucket").distinct().select(
        F.lit(None).cast("string").alias("Source_File"), F.lit(None).cast("timestamp_ntz").alias("batch_start"),
        F.lit(version).cast("long").alias("version"), "bucket", F.lit(run).alias("run"),
    )
    files.unionByName(buckets).write.mode("append").parquet(f"{table_dir}/_merged")
    return version
