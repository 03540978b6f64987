"""Row-level feature tables over clean rows (lazy projections, never stored)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.functions.calendar import (
    calendar_year,
    day_name,
    day_of_week,
    day_type,
    hour_of_day,
    month_of_year,
    time_window,
)
from trafficpulse.schema import NULL_TIME_DAY_TYPE, NULL_TIME_WINDOW


def with_calendar_features(clean: DataFrame, ts: str = "Timestamp") -> DataFrame:
    """Add hour, dayofweek, day_name, month and year; all NULL for a NULL time."""
    t = F.col(ts)
    return clean.withColumns(
        {
            "hour": hour_of_day(t),
            "dayofweek": day_of_week(t),
            "day_name": day_name(t),
            "month": month_of_year(t),
            "year": calendar_year(t),
        }
    )


def with_period_features(clean: DataFrame, ts: str = "Timestamp", day_type_for_null: str | None = NULL_TIME_DAY_TYPE,
                         window_for_null: str | None = NULL_TIME_WINDOW) -> DataFrame:
    """Add dayofweek, day_type, hour and the three-hour time_window.

    By default a missing time counts as a weekday in the last band, which is
    how the period reports count it; pass None to keep it NULL."""
    t = F.col(ts)
    return clean.withColumns(
        {
            "dayofweek": day_of_week(t),
            "day_type": day_type(t, null_label=day_type_for_null),
            "hour": hour_of_day(t),
            "time_window": time_window(t, 3, null_label=window_for_null),
        }
    )


def calendar_features(clean: DataFrame) -> DataFrame:
    return with_calendar_features(clean).select("Violation_ID", "Timestamp", "hour", "dayofweek", "day_name", "month", "year")


def period_features(clean: DataFrame) -> DataFrame:
    return with_period_features(clean).select("Violation_ID", "dayofweek", "day_type", "hour", "time_window")
