"""Column-level building blocks: every function takes and returns a ``Column``
built only from Spark's own expressions, so it stays inside whole-stage codegen."""

from trafficpulse.functions.calendar import (
    calendar_year,
    day_name,
    day_of_week,
    day_type,
    event_date,
    hour_of_day,
    month_of_year,
    time_window,
)
from trafficpulse.functions.cleaning import (
    fill_missing_value,
    is_valid_offence,
    normalize_text,
    parse_event_time,
    strip_spaces,
    time_format_of,
)
from trafficpulse.functions.draws import uniform_draw, weighted_pick

__all__ = [
    "calendar_year",
    "day_name",
    "day_of_week",
    "day_type",
    "event_date",
    "fill_missing_value",
    "hour_of_day",
    "is_valid_offence",
    "month_of_year",
    "normalize_text",
    "parse_event_time",
    "strip_spaces",
    "time_format_of",
    "time_window",
    "uniform_draw",
    "weighted_pick",
]
