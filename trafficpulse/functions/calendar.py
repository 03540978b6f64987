"""Calendar and time-of-day features of an event time.

Each function reads the timestamp in the session time zone; the jobs pin it to
UTC. ``null_label`` arguments decide what a missing time becomes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficpulse.schema import WEEKDAY_LABEL, WEEKEND_DAYS, WEEKEND_LABEL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23."""
    return F.hour(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_col(ts))


def day_name(ts: Column | str) -> Column:
    """Short English day name, Sun ... Sat."""
    return F.date_format(_col(ts), "E")


def month_of_year(ts: Column | str) -> Column:
    return F.month(_col(ts))


def calendar_year(ts: Column | str) -> Column:
    return F.year(_col(ts))


def event_date(ts: Column | str) -> Column:
    """Calendar date of the event."""
    return F.to_date(_col(ts))


def day_type(ts: Column | str, weekend_days: Iterable[int] = WEEKEND_DAYS, null_label: str | None = None) -> Column:
    """'Weekend' on the given days of week, else 'Weekday'; ``null_label`` for a missing time."""
    ts = _col(ts)
    label = F.when(F.dayofweek(ts).isin(list(weekend_days)), F.lit(WEEKEND_LABEL)).otherwise(F.lit(WEEKDAY_LABEL))
    return F.when(ts.isNull(), F.lit(null_label)).otherwise(label)


def time_window(ts: Column | str, hours: int = 3, null_label: str | None = None) -> Column:
    """Time-of-day band of ``hours`` hours, labelled 'HH:00 - HH:59' with its first and last hour."""
    if hours <= 0 or 24 % hours:
        raise ValueError("hours must divide 24")
    ts = _col(ts)
    start = F.hour(ts) - F.pmod(F.hour(ts), F.lit(hours))
    label = F.format_string("%02d:00 - %02d:59", start, start + (hours - 1))
    return F.when(ts.isNull(), F.lit(null_label)).otherwise(label)
