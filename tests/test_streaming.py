"""Streaming jobs over a landing folder, stopped and restarted half-way, agree with
the batch results."""

from __future__ import annotations

import datetime as dt
import io
import uuid

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from trafficpulse.operators import reports as R
from trafficpulse.operators.clean import audit_long, audit_measures, clean_violations
from trafficpulse.operators.quality import first_record_per_id
from trafficpulse.operators.classify import severity_holdout
from trafficpulse.plans.jobs import read_raw
from trafficpulse.schema import RAW_SCHEMA
from trafficpulse.sources.tables import table_path
from trafficpulse.streaming import jobs as S

WAVES = 4


@pytest.fixture(scope="module")
def raw(spark, tiny):
    return read_raw(spark, table_path(tiny, "violation_records")).cache()


def _land(raw, landing, waves):
    """Write the arrival waves in order, two files each, one write per wave."""
    ordered = raw.withColumn("_w", F.ntile(WAVES).over(Window.orderBy("Received_At")))
    for w in waves:
        ordered.where(F.col("_w") == w + 1).drop("_w").repartition(2).write.mode("append").parquet(landing)


def _two_phase(raw, scratch, run):
    landing = f"{scratch}/landing"
    _land(raw, landing, range(0, WAVES // 2))
    run(landing)
    _land(raw, landing, range(WAVES // 2, WAVES))
    run(landing)


def test_clean_append_restart(spark, raw, scratch):
    _two_phase(raw, scratch, lambda landing: S.clean_append(spark, landing, f"{scratch}/out", f"{scratch}/ck",
                                                            max_files_per_trigger=2))
    got = spark.read.parquet(f"{scratch}/out")
    assert as_multiset(got.collect()) == as_multiset(clean_violations(raw).collect())


def test_first_arrival_restart(spark, raw, scratch):
    _two_phase(raw, scratch, lambda landing: S.dedupe_by_id(spark, landing, f"{scratch}/out", f"{scratch}/ck",
                                                            max_files_per_trigger=2))
    got = spark.read.parquet(f"{scratch}/out")
    key = ["Violation_ID", "Received_At"]
    assert got.count() == got.select("Violation_ID").distinct().count()
    assert as_multiset(got.select(*key).collect()) == as_multiset(first_record_per_id(raw).select(*key).collect())


def test_running_counts_restart(spark, raw, scratch):
    names = {k: f"{k}_{uuid.uuid4().hex[:6]}" for k in ("hours", "windows", "top", "audit")}

    def run(landing):
        S.hourly_counts(spark, landing, names["hours"], f"{scratch}/ck1", max_files_per_trigger=2)
        S.event_hour_windows(spark, landing, names["windows"], f"{scratch}/ck2", max_files_per_trigger=2)
        S.top_locations(spark, landing, names["top"], f"{scratch}/ck3", max_files_per_trigger=2)
        S.cleaning_audit(spark, landing, names["audit"], f"{scratch}/ck4", max_files_per_trigger=2)

    _two_phase(raw, scratch, run)
    clean = clean_violations(raw)
    assert as_multiset(spark.table(names["hours"]).collect()) == as_multiset(R.violations_per_hour(clean).collect())
    windows = clean.where(F.col("Timestamp").isNotNull()).groupBy(F.date_trunc("hour", "Timestamp")).count()
    assert as_multiset(spark.table(names["windows"]).select("window_start", "count").collect()) == as_multiset(
        windows.collect()
    )
    assert [tuple(r) for r in spark.table(names["top"]).collect()] == [
        tuple(r) for r in R.top_3_locations(clean).collect()
    ]
    assert as_multiset(audit_long(spark.table(names["audit"])).collect()) == as_multiset(
        audit_measures(raw).collect()
    )


def test_watermark_windows_drop_late_rows(spark, raw, scratch):
    _two_phase(raw, scratch, lambda landing: S.watermark_window_counts(
        spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=2))
    got = spark.read.parquet(f"{scratch}/out")
    clean = clean_violations(raw).where(F.col("Timestamp").isNotNull())
    full = {r[0]: r[1] for r in clean.groupBy(F.date_trunc("hour", "Timestamp")).count().collect()}
    rows = got.collect()
    assert rows, "closed windows are emitted"
    assert len({r.window_start for r in rows}) == len(rows)
    assert all(r["count"] <= full[r.window_start] for r in rows)


def test_corrections_do_not_depend_on_batches(spark, scratch):
    # Made-up arrivals: (id, day, offence, severity). Record 1 changes twice and is resent, 2 changes after
    # eight days, 3 after exactly seven, 4 loses its severity, 5 arrives in two versions at once.
    arrivals = [
        (1, 1, "Speeding", "Low"), (2, 1, "Speeding", "Low"), (3, 1, "Speeding", "Low"), (4, 1, "Red Light", "High"), (5, 1, "Speeding", "Low"),
        (1, 2, "speeding ", "Low"), (1, 3, "Red Light", "Low"), (1, 3, "Red Light", "Low"), (4, 4, "Red Light", None), (4, 5, "Red Light", None),
        (5, 6, "Speeding", "High"), (5, 6, "Speeding", None), (1, 7, "Speeding", "Low"), (3, 8, "No Helmet", "Low"), (2, 9, "No Helmet", "Low"),
        (1, 10, "Parking", "Low"),
    ]
    day = lambda d: dt.datetime(2025, 10, d)
    expected = [
        (1, day(2), day(3), "SPEEDING", "Low", "RED LIGHT", "Low"), (1, day(3), day(7), "RED LIGHT", "Low", "SPEEDING", "Low"),
        (3, day(1), day(8), "SPEEDING", "Low", "NO HELMET", "Low"), (4, day(1), day(4), "RED LIGHT", "High", "RED LIGHT", None),
        (5, day(1), day(6), "SPEEDING", "Low", "SPEEDING", "High"),
    ]
    for name, cuts in (("once", [10]), ("daily", range(1, 11)), ("uneven", [3, 10])):
        start = 0
        for end in cuts:  # each part is landed and read by a query of its own
            rows = [(i, None, "A", offence, "Car", severity, day(d), "f") for i, d, offence, severity in arrivals if start < d <= end]
            spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/landing")
            S.correction_matches(spark, f"{scratch}/{name}/landing", f"{scratch}/{name}/out", f"{scratch}/{name}/ck")
            start = end
        assert as_multiset(spark.read.parquet(f"{scratch}/{name}/out").collect()) == as_multiset(expected), name


def test_corrections_keep_their_state_by_groups_of_ids(spark, scratch):
    rows = spark.range(2_000).selectExpr(
        "id as Violation_ID", "cast(null as string) as Timestamp", "'A' as Location", "'Speeding' as Violation_Type", "'Car' as Vehicle_Type",
        "'Low' as Severity", "timestamp_ntz'2025-10-01 10:00:00' as Received_At", "'f' as Source_File")
    rows.coalesce(1).write.parquet(f"{scratch}/landing")
    progress = S.correction_matches(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck").recentProgress
    assert 0 < max(o["numRowsTotal"] for p in progress for o in p["stateOperators"]) <= S.ID_GROUPS


def test_arrivals_are_forgotten_once_their_days_have_passed():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, chain = State(), S._chain_arrivals(7)
    for day, ident in ((1, 1), (3, 2), (9, 3)):
        list(chain((0,), iter([pd.DataFrame({"Violation_ID": [ident], "at": [day * 86_400_000_000], "type": ["SPEEDING"], "severity": [None]})]), state))
    assert sorted(pd.read_parquet(io.BytesIO(state.get[0]))["Violation_ID"]) == [2, 3]


def test_severity_classifier_without_training_rows(spark, raw):
    one = clean_violations(raw).where("Violation_ID % 5 = 0 and upper(trim(Severity)) = 'LOW'").limit(1)
    assert [(r.label, r.prediction) for r in severity_holdout(one).collect()] == [("LOW", None)]


def test_severity_classifier_beats_majority(spark, data_root):
    clean = clean_violations(read_raw(spark, table_path(f"{data_root}/sf0.1", "violation_records")))
    scored = severity_holdout(clean).cache()
    n = scored.count()
    accuracy = scored.where(F.col("label") == F.col("prediction")).count() / n
    majority = scored.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority + 0.03


def test_running_query_picks_up_new_files(spark, raw, scratch):
    landing = f"{scratch}/landing"
    _land(raw, landing, range(0, 1))
    query = S.clean_append(spark, landing, f"{scratch}/out", f"{scratch}/ck", available_now=False,
                           max_files_per_trigger=2)
    try:
        query.processAllAvailable()
        _land(raw, landing, range(1, WAVES))
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{scratch}/out")
    assert as_multiset(got.collect()) == as_multiset(clean_violations(raw).collect())


def test_watermark_drops_records_later_than_the_limit(spark, scratch):
    schema = "Violation_ID bigint, Timestamp string, Location string, Violation_Type string, Vehicle_Type string, " \
             "Severity string, Received_At string, Source_File string"

    def land(rows):
        df = spark.createDataFrame(rows, schema).withColumn("Received_At", F.col("Received_At").cast("timestamp_ntz"))
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def run():
        S.watermark_window_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck",
                                  max_files_per_trigger=1)

    # Made-up records: two in the 10:00 window, then one at 13:30 moves the
    # watermark to 12:30, then a 10:15 record arrives after its window closed.
    land([(1, "2025-10-01T10:05:00", "A", "Speeding", "Car", "Low", "2025-10-01 10:06:00", "f1"),
          (2, "2025-10-01T10:40:00", "A", "Speeding", "Car", "Low", "2025-10-01 10:41:00", "f1")])
    run()
    # A record dated months ahead doesn't move it, and is set aside.
    land([(9, "2026-03-01T00:00:00", "A", "Speeding", "Car", "Low", "2025-10-01 10:42:00", "f0")])
    run()
    land([(8, "2025-10-01T10:50:00", "A", "Speeding", "Car", "Low", "2025-10-01 10:51:00", "f0")])
    run()
    land([(3, "2025-10-01T13:30:00", "A", "Speeding", "Car", "Low", "2025-10-01 13:31:00", "f2")])
    run()
    land([(4, "2025-10-01T10:15:00", "A", "Speeding", "Car", "Low", "2025-10-01 13:40:00", "f3"),
          (5, "2025-10-01T15:10:00", "A", "Speeding", "Car", "Low", "2025-10-01 15:11:00", "f3")])
    run()
    run()
    got = {(r.window_start, r["count"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert (dt.datetime(2025, 10, 1, 10, 0), 3) in got
    assert all(start != dt.datetime(2025, 10, 1, 10, 0) or count == 3 for start, count in got)
    assert [r.Violation_ID for r in spark.read.parquet(f"{scratch}/out-ahead").collect()] == [9]
