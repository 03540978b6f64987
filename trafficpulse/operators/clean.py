"""Cleaning the raw offence feed.

All steps are narrow projections and one filter, so cleaning runs as a single
map-only stage with no shuffle and stays inside whole-stage codegen.

The order matters: sentinels are matched on the raw text before normalizing,
so a missing vehicle becomes 'UNKNOWN' while a raw 'n/a' ends up as 'N/A'.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.functions.cleaning import (
    event_time_readings,
    fill_missing_value,
    is_valid_offence,
    normalize_text,
    parse_event_time,
    parse_with,
    strip_spaces,
)
from trafficpulse.schema import (
    ANY_SPACES,
    DAY_FIRST_FORMAT,
    FILL_VALUE,
    ISO_FORMAT,
    MISSING_SENTINELS,
    TIME_FORMATS,
    VALID_OFFENCES,
)


def fill_missing(df: DataFrame, columns: Iterable[str] = ("Location", "Vehicle_Type"),
                 sentinels: Iterable[str] = MISSING_SENTINELS, fill: str = FILL_VALUE) -> DataFrame:
    """Replace NULL and exact sentinel strings with ``fill`` in each column."""
    sentinels = list(sentinels)
    return df.withColumns({c: fill_missing_value(c, sentinels, fill) for c in columns})


def parse_timestamps(df: DataFrame, column: str = "Timestamp", formats: Iterable[str] = TIME_FORMATS) -> DataFrame:
    """Parse the time text with the first layout that fits; otherwise NULL and the row stays.

    A column that is already a timestamp passes through unchanged."""
    dtype = dict(df.dtypes)[column]
    if dtype.startswith("timestamp"):
        return df.withColumn(column, F.col(column).cast("timestamp"))
    return df.withColumn(column, parse_event_time(column, formats))


def normalize_categories(df: DataFrame, columns: Iterable[str] = ("Violation_Type", "Vehicle_Type")) -> DataFrame:
    """Strip surrounding spaces and upper-case each column."""
    return df.withColumns({c: normalize_text(c) for c in columns})


def filter_allowed(df: DataFrame, column: str = "Violation_Type", allowed: Iterable[str] = VALID_OFFENCES) -> DataFrame:
    """Keep rows whose value is in ``allowed``; NULL and everything else is dropped."""
    return df.where(is_valid_offence(column, allowed))


def clean_violations(raw: DataFrame) -> DataFrame:
    """Fill, parse, normalize, validate: the clean offence table.

    Columns keep their names and order; extra columns such as Received_At and
    Source_File pass through unchanged."""
    return (
        raw.transform(fill_missing)
        .transform(parse_timestamps)
        .transform(normalize_categories)
        .transform(filter_allowed)
    )


def repair_event_times(raw: DataFrame) -> DataFrame:
    """The clean table with event times read anew, and ``time_outcome``.

    Of the readings of a time text the latest that is not after the arrival
    counts, since nothing arrives before it happens; if all are after it, or the
    arrival is unknown, the earliest. ``time_outcome`` compares with what plain
    cleaning reads: kept, corrected, recovered or unreadable."""
    clean = clean_violations(raw.withColumn("_text", strip_spaces("Timestamp")))
    arrival, plain = F.col("Received_At").cast("timestamp"), F.col("Timestamp")
    # Columns of their own keep Spark from parsing anew wherever a value is used.
    either, swapped = event_time_readings("_text", "_numbers")
    read = clean.withColumn("_numbers", F.split("_text", "[^0-9]+")).withColumns({"_either": either, "_swapped": swapped})
    readings = [F.col("_either"), F.col("_swapped")]
    repaired = F.coalesce(F.greatest(*[F.when(r <= arrival, r) for r in readings]), F.least(*readings))
    outcome = (
        F.when(F.col("_repaired").isNull(), F.lit("unreadable"))
        .when(plain.isNull(), F.lit("recovered"))
        .when(plain == F.col("_repaired"), F.lit("kept"))
        .otherwise(F.lit("corrected"))
    )
    read = read.withColumn("_repaired", repaired).withColumn("time_outcome", outcome)
    return read.withColumn("Timestamp", F.col("_repaired")).select(*raw.columns, "time_outcome")


def respell_offences(raw: DataFrame, edits: int = 2) -> DataFrame:
    """The raw rows that mean one of the valid offences, with that offence as
    Violation_Type and all else as it was, and ``type_outcome``: kept if plain
    cleaning keeps the row too, else repaired.

    White space of any kind counts as a space and case doesn't matter. A text
    within ``edits`` inserted, deleted or replaced characters of an offence
    stands for it; the offences lie so far apart that none is that near to two.
    One map-only stage: the distance is only worked out where the text isn't an
    offence as it is, and stops at the limit."""
    folded = F.upper(F.btrim(F.regexp_replace("Violation_Type", ANY_SPACES, " ")))
    near = [F.when(F.levenshtein("_folded", F.lit(offence), edits) >= 0, F.lit(offence)) for offence in VALID_OFFENCES]
    read = raw.withColumn("_folded", folded).withColumn("_offence", F.when(F.col("_folded").isin(*VALID_OFFENCES), F.col("_folded")).otherwise(F.coalesce(*near)))
    outcome = F.when(offence_is_valid(), F.lit("kept")).otherwise(F.lit("repaired"))
    found = read.where(F.col("_offence").isNotNull()).withColumn("type_outcome", outcome).withColumn("Violation_Type", F.col("_offence"))
    return found.select(*raw.columns, "type_outcome")


def repair_offence_spelling(raw: DataFrame, edits: int = 2) -> DataFrame:
    """The clean table with offences that only their spelling kept out, and ``type_outcome``."""
    return clean_violations(respell_offences(raw, edits)).select(*raw.columns, "type_outcome")


def offence_is_valid(raw_offence: str = "Violation_Type") -> F.Column:
    """Validation outcome of a raw offence, as cleaning decides it."""
    return is_valid_offence(normalize_text(raw_offence))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows that offence validation drops, unchanged, with a reason.

    'missing_offence' when the offence is NULL or only spaces, else 'unknown_offence'."""
    offence = F.col("Violation_Type")
    reason = (
        F.when(offence.isNull() | (strip_spaces(offence) == F.lit("")), F.lit("missing_offence"))
        .otherwise(F.lit("unknown_offence"))
    )
    return raw.where(~offence_is_valid()).withColumn("reason", reason)


def audit_measures(raw: DataFrame) -> DataFrame:
    """What cleaning changed, as one row per measure, from a single aggregate.

    Every measure is a conditional count, so the aggregate combines partially
    on each task and shuffles one row per task."""
    return audit_from_flags(audit_flags(raw))


AUDIT_MEASURES = (
    "input_rows", "kept_rows", "dropped_rows", "location_filled", "vehicle_filled",
    "vehicle_reshaped", "time_day_first", "time_unparsed", "time_missing",
)


def audit_flags(raw: DataFrame) -> DataFrame:
    """One boolean column per audit measure for each raw row (usable on streams)."""
    kept = offence_is_valid()
    ts = F.col("Timestamp")
    vehicle = F.col("Vehicle_Type")
    location = F.col("Location")
    vehicle_missing = vehicle.isNull() | vehicle.isin(list(MISSING_SENTINELS))
    iso = parse_with(ts, ISO_FORMAT)
    day_first = parse_with(ts, DAY_FIRST_FORMAT)
    flags = {
        "input_rows": F.lit(True),
        "kept_rows": kept,
        "dropped_rows": ~kept,
        "location_filled": kept & (location.isNull() | location.isin(list(MISSING_SENTINELS))),
        "vehicle_filled": kept & vehicle_missing,
        "vehicle_reshaped": kept & ~vehicle_missing & (normalize_text(vehicle) != vehicle),
        "time_day_first": kept & iso.isNull() & day_first.isNotNull(),
        "time_unparsed": kept & ts.isNotNull() & iso.isNull() & day_first.isNull(),
        "time_missing": kept & ts.isNull(),
    }
    return raw.select(*[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])


def audit_totals(flags: DataFrame) -> DataFrame:
    """Sum the audit flags into one row with a column per measure."""
    return flags.agg(*[F.count_if(F.col(m)).alias(m) for m in AUDIT_MEASURES])


def audit_long(totals: DataFrame) -> DataFrame:
    """Turn the one-row measure totals into (measure, rows)."""
    return totals.unpivot([], list(AUDIT_MEASURES), "measure", "rows").select(
        "measure", F.col("rows").cast("long").alias("rows")
    )


def audit_from_flags(flags: DataFrame) -> DataFrame:
    return audit_long(audit_totals(flags))
