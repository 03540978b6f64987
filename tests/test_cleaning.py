"""Cleaning rules on hand-built edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficpulse.functions.cleaning import parse_event_time
from trafficpulse.operators.clean import audit_measures, clean_violations, rejected_rows
from trafficpulse.operators.features import period_features, with_calendar_features
from trafficpulse.schema import FEED_SCHEMA

TAB = "\t"

# Made-up feed rows covering fills, padding, both time layouts, impossible
# dates, missing times and invalid offences.
EDGE_ROWS = [
    (1, "2024-03-08T23:59:59", "North", "Speeding", "car", "Low"),
    (2, "09/03/2024 00:00", None, " red light ", None, "Low"),
    (3, "2024-03-10T02:59:59", "N/A", "No Helmet", "NULL", "Low"),
    (4, "2024-03-11T03:00:00", "NULL", "illegal u-turn", "n/a", "Low"),
    (5, "29/02/2024 20:59", "North", "SPEEDING", " Bus ", "Low"),
    (6, "31/02/2024 10:00", "South", "Speeding", "N/A", "Low"),
    (7, None, "East", "Red Light", "Truck", "Low"),
    (8, "2024-03-11T21:00:00", "n/a", "Speeding", "Car", "Low"),
    (9, "2024-03-11T12:00:00", "North", "Parking", "Car", "Low"),
    (10, "2024-03-11T12:00:00", "North", None, "Car", "Low"),
    (11, "2024-03-11T12:00:00", "North", TAB + "Speeding", "Car", "Low"),
]

EXPECTED = [
    (1, dt.datetime(2024, 3, 8, 23, 59, 59), "North", "SPEEDING", "CAR", 6, "Weekday", "21:00 - 23:59"),
    (2, dt.datetime(2024, 3, 9, 0, 0), "Unknown", "RED LIGHT", "UNKNOWN", 7, "Weekend", "00:00 - 02:59"),
    (3, dt.datetime(2024, 3, 10, 2, 59, 59), "Unknown", "NO HELMET", "UNKNOWN", 1, "Weekend", "00:00 - 02:59"),
    (4, dt.datetime(2024, 3, 11, 3, 0), "Unknown", "ILLEGAL U-TURN", "N/A", 2, "Weekday", "03:00 - 05:59"),
    (5, dt.datetime(2024, 2, 29, 20, 59), "North", "SPEEDING", "BUS", 5, "Weekday", "18:00 - 20:59"),
    (6, None, "South", "SPEEDING", "UNKNOWN", None, "Weekday", "21:00 - 23:59"),
    (7, None, "East", "RED LIGHT", "TRUCK", None, "Weekday", "21:00 - 23:59"),
    (8, dt.datetime(2024, 3, 11, 21, 0), "n/a", "SPEEDING", "CAR", 2, "Weekday", "21:00 - 23:59"),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, FEED_SCHEMA)


def test_clean_edge_rows(spark, edge):
    clean = clean_violations(edge)
    feats = period_features(clean).select("Violation_ID", "dayofweek", "day_type", "time_window")
    rows = (
        clean.join(feats, "Violation_ID")
        .select("Violation_ID", "Timestamp", "Location", "Violation_Type", "Vehicle_Type", "dayofweek", "day_type",
                "time_window")
        .orderBy("Violation_ID")
        .collect()
    )
    assert [tuple(r) for r in rows] == EXPECTED


def test_clean_keeps_columns_and_order(edge):
    assert clean_violations(edge).columns == edge.columns


@pytest.mark.parametrize(
    "text",
    [
        "9/3/2024 7:05", "09/03/24 07:05", "0000-01-01T00:00:00", "01/01/0000 00:00", "03/25/2024 10:00", "09/03/2024 24:00", "09/03/2024 07:05:30",
        "2024-03-09 07:05:00", "2024-03-09T07:05", "2024-03-09T07:05:00.123", "2024-03-09T07:05:00Z",
        " 2024-03-09T07:05:00", "", "31/11/2025 10:00", "20240-03-09T07:05:00", "not recorded",
    ],
)
def test_strict_parsing_rejects(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_time("t")).first()[0] is None


def test_day_first_reads_day_before_month(spark):
    df = spark.createDataFrame([("02/01/2025 13:45",), ("2025-01-02T13:45:07",)], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [dt.datetime(2025, 1, 2, 13, 45), dt.datetime(2025, 1, 2, 13, 45, 7)]


def test_calendar_features_null_time(edge):
    feats = with_calendar_features(clean_violations(edge)).where(F.col("Violation_ID") == 6).first()
    assert (feats.hour, feats.dayofweek, feats.day_name, feats.month, feats.year) == (None,) * 5


def test_day_names(spark):
    df = spark.createDataFrame([(f"2024-03-{d:02d}T12:00:00",) for d in range(3, 10)], "Timestamp string")
    df = df.select(parse_event_time("Timestamp").alias("Timestamp"))
    names = [r.day_name for r in with_calendar_features(df).orderBy("Timestamp").collect()]
    assert names == ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def test_rejected_rows_and_reasons(spark, edge):
    extra = spark.createDataFrame([(12, None, None, "   ", None, None), (13, None, None, "", None, None)], FEED_SCHEMA)
    raw = edge.unionByName(extra)
    rejected = {r.Violation_ID: r.reason for r in rejected_rows(raw).collect()}
    assert rejected == {9: "unknown_offence", 10: "missing_offence", 11: "unknown_offence", 12: "missing_offence",
                        13: "missing_offence"}
    assert clean_violations(raw).count() + len(rejected) == raw.count()


def test_audit_measures(edge):
    got = {r.measure: r.rows for r in audit_measures(edge).collect()}
    assert got == {
        "input_rows": 11, "kept_rows": 8, "dropped_rows": 3, "location_filled": 3, "vehicle_filled": 3,
        "vehicle_reshaped": 5, "time_day_first": 2, "time_unparsed": 1, "time_missing": 1,
    }
