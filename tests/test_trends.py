"""Forecast, anomalies and samples on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from trafficpulse.operators.reports import weekly_offence_trend
from trafficpulse.operators.stats import sample_rows
from trafficpulse.operators.trends import forecast_backtest, hourly_count_forecast, location_hour_anomalies
from trafficpulse.operators.clean import clean_violations
from trafficpulse.plans.jobs import read_raw
from trafficpulse.sources.tables import table_path


def _clean_rows(spark, events):
    rows = [(i, ts, loc, "SPEEDING") for i, (ts, loc) in enumerate(events)]
    rows = spark.createDataFrame(rows, "Violation_ID long, Timestamp timestamp, Location string, Violation_Type string")
    return rows.withColumn("Received_At", F.col("Timestamp").cast("timestamp_ntz"))


def test_forecast_is_mean_of_last_four_weeks(spark):
    last = dt.datetime(2025, 12, 31, 9, 30)  # a Wednesday
    # Made-up history: A has 2 rows every Monday 08:xx for six weeks, one extra
    # in the oldest week that falls outside the four-week window; B one row on
    # the last day; a row without a time is ignored.
    events = []
    for week in range(6):
        monday = dt.datetime(2025, 12, 29, 8, 15) - dt.timedelta(weeks=week)
        events += [(monday, "A"), (monday + dt.timedelta(minutes=5), "A")]
    events.append((dt.datetime(2025, 11, 17, 8, 40), "A"))
    events += [(last, "B"), (None, "C")]
    got = {(r.Location, r.forecast_date, r.hour): r.expected_count
           for r in hourly_count_forecast(_clean_rows(spark, events)).collect()}
    assert got == {("A", dt.date(2026, 1, 5), 8): 2.0, ("B", dt.date(2026, 1, 7), 9): 0.25}


def test_anomaly_flags_one_spike(spark):
    start, end = dt.date(2025, 10, 1), dt.date(2025, 12, 31)
    # Made-up rows: one row every day at 10:00 and a burst of 20 on one of the
    # 13 Tuesdays of the span; a flat slot (std 0) is never flagged.
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    events = [(dt.datetime(d.year, d.month, d.day, 10, 0), "A") for d in days]
    events += [(dt.datetime(2025, 10, 14, 10, 30), "A")] * 19
    got = location_hour_anomalies(_clean_rows(spark, events), start, end).collect()
    assert [(r.Location, r.event_date, r.hour, r["count"]) for r in got] == [("A", dt.date(2025, 10, 14), 10, 20)]
    mean = (12 * 1 + 20) / 13
    assert abs(got[0].mean - mean) < 1e-12
    assert abs(got[0].stddev - math.sqrt((12 * 1 + 400) / 13 - mean ** 2)) < 1e-12


def test_sample_bound_per_offence(spark, data_root):
    clean = clean_violations(read_raw(spark, table_path(f"{data_root}/sf0.1", "violation_records")))
    sample = sample_rows(clean, 0.01, 3)
    totals = {r[0]: r[1] for r in clean.groupBy("Violation_Type").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("Violation_Type").count().collect()}
    for offence, n in totals.items():
        assert abs(kept.get(offence, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99), offence


def test_forecast_beats_flat_baseline_on_held_out_week(spark, data_root):
    clean = clean_violations(read_raw(spark, table_path(f"{data_root}/sf0.1", "violation_records")))
    score = forecast_backtest(clean, dt.date(2025, 12, 24)).first()
    assert score.cells > 0
    assert score.seasonal_mae < score.flat_mae


def test_weekly_trend_counts_an_empty_week_as_zero(spark):
    # Made-up rows: two in the week of Mon 6 Oct, none the next week, one the week after.
    events = [(dt.datetime(2025, 10, 6, 9), "A"), (dt.datetime(2025, 10, 12, 23), "A"),
              (dt.datetime(2025, 10, 20, 1), "A")]
    got = {(r.week_start, r["count"], r.previous_count, r.change)
           for r in weekly_offence_trend(_clean_rows(spark, events)).collect()}
    assert got == {(dt.date(2025, 10, 6), 2, 0, 2), (dt.date(2025, 10, 20), 1, 0, 1)}


def test_forecast_from_part_of_the_feed(spark, data_root):
    clean = clean_violations(read_raw(spark, table_path(f"{data_root}/sf0.01", "violation_records")))
    early = clean.where("Received_At < '2025-10-15'")
    assert early.where("Timestamp < '2025-10-01'").count() > 0  # misread dates before the feed began
    rows = hourly_count_forecast(early).collect()
    assert {r.forecast_date for r in rows} == {dt.date(2025, 10, 15) + dt.timedelta(days=i) for i in range(7)}
    assert {r.history_weeks for r in rows} == {2}
    assert sum(r.expected_count for r in rows) > 0.45 * early.where("Timestamp >= '2025-10-01'").count()
