"""Batch jobs: clean the feed and store the reports.

Each job takes input and output locations. Outputs are Parquet folders written
in overwrite mode, so a rerun after a stopped or failed run leaves the same
result; every report folder is replaced on its own, so jobs can share a base
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.operators.clean import clean_violations, rejected_rows
from trafficpulse.operators.curate import name_sites, repaired_records
from trafficpulse.operators.reports import (
    PATTERN_REPORTS,
    PERIOD_REPORTS,
    long_form,
    slot_counts,
    violations_crosstab,
)
from trafficpulse.schema import RAW_SCHEMA
from trafficpulse.session import checkpoint_root, scratch_folder, use_utc
from trafficpulse.sources.csv import read_feed_csv
from trafficpulse.sources.parquet import report_path, write_parquet, write_reports


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The landed feed with its declared all-text schema: no inference pass."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path)


def clean_job(spark: SparkSession, raw_path: str, clean_path: str) -> str:
    """Read the raw feed, clean it and store the clean table (map-only, one pass)."""
    use_utc(spark)
    write_parquet(clean_violations(read_raw(spark, raw_path)), clean_path)
    return clean_path


def clean_with_quarantine_job(spark: SparkSession, raw_path: str, clean_path: str, quarantine_path: str) -> None:
    """Store the clean table and, beside it, the rows validation drops with a reason."""
    use_utc(spark)
    raw = read_raw(spark, raw_path)
    write_parquet(clean_violations(raw), clean_path)
    write_parquet(rejected_rows(raw), quarantine_path)


def _slot_base(clean: DataFrame) -> DataFrame:
    """The shared (offence, location, day, hour) aggregate, cut from its lineage
    into the reliable checkpoint folder so every report reuses one scan."""
    checkpoint_root(clean.sparkSession)
    return slot_counts(clean).checkpoint(eager=True)


def reports_from_slots(slots: DataFrame, names) -> dict[str, DataFrame]:
    """The named reports, summed up from the slot aggregate."""
    reports = {}
    for name in names:
        if name == "violations_crosstab":
            reports[name] = violations_crosstab(slots, weight="count")
        else:
            reports[name] = {**PATTERN_REPORTS, **PERIOD_REPORTS}[name](slots, weight="count")
    return reports


def read_long_form(spark: SparkSession, base_dir: str, names) -> DataFrame:
    """The stored reports restated as (report, key1, key2, count)."""
    parts = [long_form(name, spark.read.parquet(report_path(base_dir, name))) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pattern_reports_job(spark: SparkSession, clean_path: str, base_dir: str) -> DataFrame:
    """Six pattern reports (hour, weekday, offence, offence x hour, location, top 3)
    from the stored clean table; returns them in long form."""
    use_utc(spark)
    slots = _slot_base(spark.read.parquet(clean_path))
    write_reports(reports_from_slots(slots, PATTERN_REPORTS), base_dir)
    return read_long_form(spark, base_dir, PATTERN_REPORTS)


def period_reports_job(spark: SparkSession, clean_path: str, base_dir: str) -> DataFrame:
    """Three period reports (day type, three-hour band, offence x day type) from
    the stored clean table; returns them in long form."""
    use_utc(spark)
    slots = _slot_base(spark.read.parquet(clean_path))
    write_reports(reports_from_slots(slots, PERIOD_REPORTS), base_dir)
    return read_long_form(spark, base_dir, PERIOD_REPORTS)


def nine_reports_job(spark: SparkSession, raw_path: str, clean_path: str, base_dir: str) -> DataFrame:
    """Clean the feed and write the clean table and all nine reports, reading the
    raw input once.

    The raw scan feeds only the clean write; the reports come from one scan of
    four clean columns into the slot aggregate."""
    clean_job(spark, raw_path, clean_path)
    return _all_reports(spark, clean_path, base_dir)


def _all_reports(spark: SparkSession, clean_path: str, base_dir: str) -> DataFrame:
    slots = _slot_base(spark.read.parquet(clean_path))
    names = list(PATTERN_REPORTS) + list(PERIOD_REPORTS)
    write_reports(reports_from_slots(slots, names), base_dir)
    return read_long_form(spark, base_dir, names)


def curated_reports_job(spark: SparkSession, raw_path: str, curated_path: str, base_dir: str) -> DataFrame:
    """Write the curated table, one repaired row per record, and all nine reports
    from it; returns them in long form.

    The names of sites depend on all records, so these are stored once in
    between instead of being repaired twice."""
    use_utc(spark)
    records = scratch_folder(spark, "repaired_records")
    write_parquet(repaired_records(read_raw(spark, raw_path)), records)
    write_parquet(name_sites(spark.read.parquet(records)), curated_path)
    return _all_reports(spark, curated_path, base_dir)


def clean_partitioned_by_date_job(spark: SparkSession, raw_path: str, out_path: str,
                                  cluster_by_date: bool = True) -> str:
    """Store the clean table partitioned by UTC event date; untimed rows go to the
    NULL-date partition.

    With ``cluster_by_date`` the rows of a date are brought together first, and
    busy dates are split again: a few files per date whatever the input order,
    at the price of one shuffle. The feed is read once. Without it each task
    writes every date it happens to hold."""
    use_utc(spark)
    clean = clean_violations(read_raw(spark, raw_path)).withColumn("event_date", F.to_date("Timestamp"))
    if cluster_by_date:
        clean = clean.hint("rebalance", "event_date")
    write_parquet(clean, out_path, partition_by=["event_date"])
    return out_path


def clean_csv_feed_job(spark: SparkSession, csv_dir: str, clean_path: str) -> str:
    """Read delivered CSV files (header, declared schema, no inference pass),
    clean them as the landed feed is cleaned and store the six clean columns."""
    use_utc(spark)
    write_parquet(clean_violations(read_feed_csv(spark, csv_dir)), clean_path)
    return clean_path
