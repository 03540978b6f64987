"""Value-level cleaning rules for the offence feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficpulse.schema import (
    DAY_FIRST_FORMAT,
    DAY_FIRST_SHAPE,
    FILL_VALUE,
    ISO_FORMAT,
    ISO_SHAPE,
    LOOSE_ISO_SHAPE,
    MISSING_SENTINELS,
    SLASH_SHAPE,
    VALID_OFFENCES,
)

# Whole-text shape required before a layout is tried, so that Spark's
# lenient year width (4 to 19 digits) cannot accept what the layout forbids.
_SHAPES = {ISO_FORMAT: ISO_SHAPE, DAY_FIRST_FORMAT: DAY_FIRST_SHAPE}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing_value(c: Column | str, sentinels: Iterable[str] = MISSING_SENTINELS, fill: str = FILL_VALUE) -> Column:
    """NULL or an exact sentinel string becomes ``fill``; other values stay as they are."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(list(sentinels)), F.lit(fill)).otherwise(c)


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.btrim(_col(c), F.lit(" "))


def normalize_text(c: Column | str) -> Column:
    """Strip surrounding spaces, then upper-case."""
    return F.upper(strip_spaces(c))


def is_valid_offence(normalized: Column | str, allowed: Iterable[str] = VALID_OFFENCES) -> Column:
    """True only for a normalized offence in ``allowed``; NULL counts as false."""
    return F.coalesce(_col(normalized).isin(list(allowed)), F.lit(False))


def parse_with(c: Column | str, fmt: str) -> Column:
    """Parse text with one layout; NULL unless the whole text has the layout's shape
    and names a real date and time."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    shape = _SHAPES.get(fmt)
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def parse_event_time(c: Column | str, formats: Iterable[str] = (ISO_FORMAT, DAY_FIRST_FORMAT)) -> Column:
    """First layout that parses wins; text that fits none gives NULL.

    The result is a session-zone timestamp; entry points pin the zone to UTC."""
    return F.coalesce(*[parse_with(c, fmt) for fmt in formats])


def time_format_of(c: Column | str) -> Column:
    """Which layout the raw time text arrives in: iso, day_first, missing or unparsed."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(parse_with(c, ISO_FORMAT).isNotNull(), F.lit("iso"))
        .when(parse_with(c, DAY_FIRST_FORMAT).isNotNull(), F.lit("day_first"))
        .otherwise(F.lit("unparsed"))
    )


def event_time_readings(text: Column | str, numbers: Column | str) -> list[Column]:
    """The times that a text without surrounding spaces can mean: the ISO or
    day-first reading, then the month-first one. NULL where there is none.

    Once the shape fits, the numbers of the text are all that matters;
    ``numbers`` holds them as an array of strings."""
    text, numbers = _col(text), _col(numbers)

    def number(at: int) -> Column:
        return F.get(numbers, F.lit(at)).try_cast("int")

    def time(year: Column, month: int, day: int, second: Column) -> Column:
        return F.try_make_timestamp(year, number(month), number(day), number(3), number(4), second)

    slash, year = text.rlike(SLASH_SHAPE), number(2)
    year = F.when(F.length(F.get(numbers, F.lit(2))) == 2, year + 2000).otherwise(year)
    iso = time(number(0), 1, 2, F.coalesce(number(5), F.lit(0)))
    day_first, month_first = time(year, 1, 0, F.lit(0)), time(year, 0, 1, F.lit(0))
    return [F.when(text.rlike(LOOSE_ISO_SHAPE), iso).when(slash, day_first), F.when(slash, month_first)]
