"""Restartable loads: split runs, stopped runs and reruns give the one-shot result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from trafficpulse.operators.clean import clean_violations
from trafficpulse.operators.quality import latest_record_per_id
from trafficpulse.plans import incremental as I
from trafficpulse.operators.reports import PATTERN_REPORTS, PERIOD_REPORTS
from trafficpulse.plans.jobs import clean_partitioned_by_date_job, read_long_form, read_raw
from trafficpulse.schema import RAW_SCHEMA
from trafficpulse.sources.parquet import write_reports
from trafficpulse.sources.tables import table_path


def _raw(spark, tables):
    return read_raw(spark, table_path(tables, "violation_records"))


@pytest.mark.parametrize("bucket_ids", [1 << 20, 500])
def test_upsert_in_several_runs_equals_latest_per_id(spark, tiny, scratch, bucket_ids):
    raw = _raw(spark, tiny)
    files = raw.select("Source_File").distinct().count()
    assert I.upsert_clean_by_id(spark, raw, scratch, max_batches=1, bucket_ids=bucket_ids) == 1
    assert I.upsert_clean_by_id(spark, raw, scratch, max_batches=2, bucket_ids=bucket_ids) == 2
    last = I.upsert_clean_by_id(spark, raw, scratch, bucket_ids=bucket_ids)
    assert I.upsert_clean_by_id(spark, raw, scratch, bucket_ids=bucket_ids) == last
    merged = I.read_upserted(spark, scratch)
    expected = latest_record_per_id(clean_violations(raw))
    assert merged.count() == merged.select("Violation_ID").distinct().count()
    key = ["Violation_ID", "Received_At"]
    assert as_multiset(merged.select(*key).collect()) == as_multiset(expected.select(*key).collect())
    manifest = spark.read.parquet(f"{scratch}/_merged")
    assert manifest.where(F.col("Source_File").isNotNull()).count() == files
    if bucket_ids == 500:
        buckets = manifest.where(F.col("bucket").isNotNull())
        assert buckets.select("bucket").distinct().count() > 1
        per_run = buckets.groupBy("version").count().collect()
        assert min(r["count"] for r in per_run) < buckets.select("bucket").distinct().count()


def test_upsert_replaces_on_equal_or_later_arrival(spark, scratch):
    schema = "Violation_ID bigint, Timestamp string, Location string, Violation_Type string, Vehicle_Type string, " \
             "Severity string, Received_At timestamp_ntz, Source_File string"
    # Made-up landing files: a correction arrives in a later file, a stale copy in a third.
    rows = [
        (1, "2025-10-01T08:00:00", "A", "Speeding", "Car", "Low", "2025-10-01 08:01:00", "f1"),
        (1, "2025-10-01T08:00:00", "A", "Red Light", "Car", "High", "2025-10-02 08:00:00", "f2"),
        (1, "2025-10-01T08:00:00", "A", "No Helmet", "Car", "Low", "2025-10-01 09:00:00", "f3"),
        (2, "2025-10-01T08:00:00", "B", "Parking", "Car", "Low", "2025-10-03 08:00:00", "f3"),
    ]
    raw = spark.createDataFrame(rows, schema.replace("timestamp_ntz", "string")).withColumn(
        "Received_At", F.col("Received_At").cast("timestamp_ntz")
    )
    for _ in range(3):
        I.upsert_clean_by_id(spark, raw, scratch, max_batches=1)
    got = {r.Violation_ID: r.Violation_Type for r in I.read_upserted(spark, scratch).collect()}
    assert got == {1: "RED LIGHT"}


def test_incremental_load_survives_a_stopped_run(spark, tiny, scratch):
    raw = _raw(spark, tiny)
    I.incremental_clean_by_file(spark, raw, scratch, max_files=1)
    I.incremental_clean_by_file(spark, raw, scratch, max_files=2, commit=False)
    I.incremental_clean_by_file(spark, raw, scratch, max_files=2)
    I.incremental_clean_by_file(spark, raw, scratch)
    assert I.incremental_clean_by_file(spark, raw, scratch) is None
    loaded = I.read_incremental(spark, scratch)
    assert as_multiset(loaded.collect()) == as_multiset(clean_violations(raw).collect())
    manifest = I.loaded_runs(spark, scratch)
    assert manifest.agg(F.sum("rows")).first()[0] == loaded.count()


def test_partitioned_by_date_round_trip(spark, tiny, scratch):
    clean_partitioned_by_date_job(spark, table_path(tiny, "violation_records"), scratch)
    back = spark.read.parquet(scratch)
    clean = clean_violations(_raw(spark, tiny))
    assert as_multiset(back.drop("event_date").select(*clean.columns).collect()) == as_multiset(clean.collect())
    nulls = back.where(F.col("event_date").isNull())
    assert nulls.count() == clean.where(F.col("Timestamp").isNull()).count()
    one_day = back.where(F.col("event_date") == F.lit("2025-10-02").cast("date"))
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()


def test_merge_of_only_rejected_rows_reads_as_an_empty_table(spark, tiny, scratch):
    raw = _raw(spark, tiny).where("Violation_Type is null")
    I.upsert_clean_by_id(spark, raw, scratch)
    stored = I.read_upserted(spark, scratch)
    assert stored.schema == clean_violations(raw).schema and stored.count() == 0


def test_a_new_file_is_read_without_the_old_ones(spark, tiny, scratch):
    raw = _raw(spark, tiny)
    newest = raw.groupBy("Source_File").count().orderBy(F.desc("Source_File")).limit(1)
    rows = I._rows_of(raw, newest)
    assert {r[0] for r in rows.select("Source_File").distinct().collect()} == {newest.first()[0]}
    assert "GreaterThanOrEqual(Source_File," in rows._jdf.queryExecution().executedPlan().toString()


def test_a_merge_reads_only_the_buckets_it_touches(spark, tiny, scratch):
    I.upsert_clean_by_id(spark, _raw(spark, tiny), scratch, bucket_ids=500)
    stored = I.read_upserted(spark, scratch)
    assert "dynamicpruning" in stored._jdf.queryExecution().executedPlan().toString()


def _nine(spark, reports):
    return as_multiset(read_long_form(spark, reports, [*PATTERN_REPORTS, *PERIOD_REPORTS]).collect())


def test_reports_refreshed_in_several_runs_count_latest_versions(spark, small, scratch):
    raw = _raw(spark, small)
    table, reports = f"{scratch}/counted", f"{scratch}/reports"
    assert I.refresh_corrected_reports(spark, raw, table, reports, max_files=1, bucket_ids=5000) == 1
    # A run that stops before its files are recorded is made up for by the next.
    assert I.refresh_corrected_reports(spark, raw, table, reports, max_files=1, bucket_ids=5000, commit=False) == 1
    assert I.refresh_corrected_reports(spark, raw, table, reports, max_files=1, bucket_ids=5000) == 2
    assert I.refresh_corrected_reports(spark, raw, table, reports, bucket_ids=5000) == 3
    latest = latest_record_per_id(clean_violations(raw))
    write_reports({name: report(latest) for name, report in (PATTERN_REPORTS | PERIOD_REPORTS).items()}, f"{scratch}/expected")
    assert _nine(spark, reports) == _nine(spark, f"{scratch}/expected")
    files = sum(len(found) for *_, found in os.walk(scratch))
    assert I.refresh_corrected_reports(spark, raw, table, reports, bucket_ids=5000) == 3
    assert sum(len(found) for *_, found in os.walk(scratch)) == files


def test_counts_of_replaced_versions_are_taken_back(spark, scratch):
    # Made-up landing files: corrections, a resend, and an offence that isn't kept.
    rows = [
        (1, "2025-10-01T08:00:00", "A", "Speeding", "Car", "Low", "2025-10-01 08:01:00", "f1"),
        (2, "2025-10-01T09:00:00", "B", "Speeding", "Car", "Low", "2025-10-01 09:01:00", "f1"),
        (1, "2025-10-01T08:00:00", "C", "Red Light", "Car", "High", "2025-10-02 08:00:00", "f2"),
        (2, "2025-10-01T09:00:00", "B", "Speeding", "Car", "Low", "2025-10-02 09:01:00", "f2"),
        (1, None, "A", "No Helmet", "Car", "Low", "2025-10-01 09:00:00", "f3"),
        (2, None, "A", "Parking", "Car", "Low", "2025-10-04 09:00:00", "f3"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA.simpleString()[7:-1].replace("timestamp_ntz", "string").replace(":", " "))
    raw = raw.withColumn("Received_At", F.col("Received_At").cast("timestamp_ntz"))
    seen = []
    for _ in range(3):
        I.refresh_corrected_reports(spark, raw, f"{scratch}/counted", f"{scratch}/reports", max_files=1)
        seen.append({(r.Location, r["count"]) for r in spark.read.parquet(f"{scratch}/reports/violations_per_location").collect()})
    # The third file began to arrive before the second.
    assert seen == [{("A", 1), ("B", 1)}, {("A", 1), ("B", 1)}, {("C", 1), ("B", 1)}]
    empty = f"{scratch}/empty"
    assert I.refresh_corrected_reports(spark, raw.limit(0), f"{empty}/counted", f"{empty}/reports") is None
    assert _nine(spark, f"{empty}/reports") == []
