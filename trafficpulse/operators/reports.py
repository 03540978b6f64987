"""Frequency reports over clean offence rows.

Each report takes the clean table (or the shared slot aggregate, see
``slot_counts``) and returns a small DataFrame. Counts are built by hash
aggregation with map-side partial aggregation; sorting happens only on the
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficpulse.functions.calendar import day_type, event_date, hour_of_day, time_window
from trafficpulse.operators.counts import count_by, crosstab, top_k, top_k_per_group
from trafficpulse.operators.features import with_calendar_features, with_period_features
from trafficpulse.schema import (
    DAY_NAMES,
    NULL_TIME_DAY_TYPE,
    NULL_TIME_WINDOW,
    WEEKDAY_LABEL,
    WEEKEND_DAYS,
    WEEKEND_LABEL,
)
from trafficpulse.session import checkpoint_root

SLOT_KEYS = ["Violation_Type", "Location", "dayofweek", "hour"]


# --- the shared base -------------------------------------------------------

def slot_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per (Violation_Type, Location, dayofweek, hour).

    Every one of the nine core reports is a sum over these keys, so a job
    that needs several reports scans the clean table once into this aggregate
    (at most 4 x locations x 169 rows) and rolls the reports up from it."""
    feats = clean.select(
        "Violation_Type",
        "Location",
        F.dayofweek("Timestamp").alias("dayofweek"),
        hour_of_day("Timestamp").alias("hour"),
    )
    return count_by(feats, SLOT_KEYS)


def slot_features(slots: DataFrame) -> DataFrame:
    """Day type and band derived from slot keys, with the period reports' labels for a missing time."""
    hour = F.col("hour")
    band_start = hour - F.pmod(hour, F.lit(3))
    band = F.format_string("%02d:00 - %02d:59", band_start, band_start + 2)
    return slots.withColumns(
        {
            "day_type": F.when(F.col("dayofweek").isNull(), F.lit(NULL_TIME_DAY_TYPE))
            .when(F.col("dayofweek").isin(*WEEKEND_DAYS), F.lit(WEEKEND_LABEL))
            .otherwise(F.lit(WEEKDAY_LABEL)),
            "time_window": F.when(hour.isNull(), F.lit(NULL_TIME_WINDOW)).otherwise(band),
            "day_name": F.when(
                F.col("dayofweek").isNotNull(),
                F.element_at(
                    F.array(*[F.lit(d) for d in DAY_NAMES]),
                    F.col("dayofweek"),
                ),
            ),
        }
    )


# --- the nine core reports -------------------------------------------------
# Each accepts clean rows, or the slot aggregate with weight="count".

def _features(df: DataFrame, weight: str | None) -> DataFrame:
    if weight:
        return slot_features(df)
    return with_period_features(with_calendar_features(df))


def violations_per_hour(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per hour of day, NULL hour first."""
    return count_by(_features(df, weight), ["hour"], [F.asc_nulls_first("hour")], weight)


def violations_per_day(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per day of week (not per date)."""
    return count_by(_features(df, weight), ["dayofweek", "day_name"], [F.asc_nulls_first("dayofweek")], weight)


def violations_by_type(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Offences ranked by frequency, ties by name."""
    return count_by(df, ["Violation_Type"], [F.desc("count"), F.asc("Violation_Type")], weight)


def violations_crosstab(df: DataFrame, weight: str | None = None, hours=None) -> DataFrame:
    """Offence x hour of day, zero-filled, one column per observed hour and 'null'.

    Clean rows are first reduced to (offence, hour) counts, at most 4 x 25 rows,
    which are checkpointed; discovering the hours and filling the cells then
    read that small table, so the clean rows are scanned once."""
    if not weight:
        pairs = count_by(df.withColumn("hour", hour_of_day("Timestamp")), ["Violation_Type", "hour"])
        checkpoint_root(df.sparkSession)
        df, weight = pairs.checkpoint(eager=True), "count"
    return crosstab(df, "Violation_Type", "hour", values=hours, weight=weight)


def violations_per_location(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Locations ranked by frequency, 'Unknown' included, ties by name."""
    return count_by(df, ["Location"], [F.desc("count"), F.asc("Location")], weight)


def top_3_locations(df: DataFrame, weight: str | None = None, k: int = 3) -> DataFrame:
    """The k busiest locations, ties by name (code-point order)."""
    return top_k(df, ["Location"], k, weight)


def violations_by_day_type(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Weekday and weekend totals; a missing time counts as a weekday."""
    return count_by(_features(df, weight), ["day_type"], [F.desc("count"), F.asc("day_type")], weight)


def violations_by_window(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per three-hour band in clock order; a missing time falls in the last band."""
    return count_by(_features(df, weight), ["time_window"], [F.asc("time_window")], weight)


def type_by_day_type(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per (offence, day type), offence ascending then count descending."""
    return count_by(
        _features(df, weight), ["Violation_Type", "day_type"],
        [F.asc("Violation_Type"), F.desc("count"), F.asc("day_type")], weight,
    )


PATTERN_REPORTS = {
    "violations_per_hour": violations_per_hour,
    "violations_per_day": violations_per_day,
    "violations_by_type": violations_by_type,
    "violations_crosstab": violations_crosstab,
    "violations_per_location": violations_per_location,
    "top_3_locations": top_3_locations,
}

PERIOD_REPORTS = {
    "violations_by_day_type": violations_by_day_type,
    "violations_by_window": violations_by_window,
    "type_by_day_type": type_by_day_type,
}

def pattern_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """The six pattern reports of a clean table, by folder name (lazy, uncached)."""
    return {name: report(clean) for name, report in PATTERN_REPORTS.items()}


def period_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """The three period reports of a clean table, by folder name (lazy, uncached)."""
    return {name: report(clean) for name, report in PERIOD_REPORTS.items()}


# Report keys, in report order, as restated in the long form.
REPORT_KEYS = {
    "violations_per_hour": ["hour"],
    "violations_per_day": ["dayofweek", "day_name"],
    "violations_by_type": ["Violation_Type"],
    "violations_crosstab": ["Violation_Type_hour"],
    "violations_per_location": ["Location"],
    "top_3_locations": ["Location"],
    "violations_by_day_type": ["day_type"],
    "violations_by_window": ["time_window"],
    "type_by_day_type": ["Violation_Type", "day_type"],
}


def long_form(name: str, report: DataFrame) -> DataFrame:
    """Restate a report as (report, key1, key2, count); crosstab cells become one
    row each, with key2 the hour column's name and zeros kept."""
    if name == "violations_crosstab":
        hour_cols = [c for c in report.columns if c != "Violation_Type_hour"]
        if not hour_cols:
            return report.sparkSession.createDataFrame([], "report string, key1 string, key2 string, count bigint")
        cells = report.unpivot(["Violation_Type_hour"], hour_cols, "key2", "count")
        return cells.select(
            F.lit(name).alias("report"),
            F.col("Violation_Type_hour").alias("key1"),
            F.col("key2").cast("string"),
            F.col("count").cast("long"),
        )
    keys = REPORT_KEYS[name]
    key2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    return report.select(
        F.lit(name).alias("report"),
        F.col(keys[0]).cast("string").alias("key1"),
        key2.alias("key2"),
        F.col("count").cast("long"),
    )


# --- further reports over clean rows ----------------------------------------

def violations_by_vehicle(clean: DataFrame) -> DataFrame:
    return count_by(clean, ["Vehicle_Type"], [F.desc("count"), F.asc("Vehicle_Type")])


def severity_by_type(clean: DataFrame) -> DataFrame:
    """Severity as stored against offence, with each pair's share of its offence."""
    pairs = count_by(clean, ["Violation_Type", "Severity"])
    per_type = Window.partitionBy("Violation_Type")
    return pairs.withColumn("share", F.col("count") / F.sum("count").over(per_type))


def location_hour_grid(clean: DataFrame) -> DataFrame:
    return count_by(clean.withColumn("hour", hour_of_day("Timestamp")), ["Location", "hour"])


def week_hour_grid(clean: DataFrame) -> DataFrame:
    timed = clean.where(F.col("Timestamp").isNotNull())
    return count_by(
        timed.select(F.dayofweek("Timestamp").alias("dayofweek"), hour_of_day("Timestamp").alias("hour")),
        ["dayofweek", "hour"],
        [F.asc("dayofweek"), F.asc("hour")],
    )


def month_year_counts(clean: DataFrame) -> DataFrame:
    feats = clean.select(F.year("Timestamp").alias("year"), F.month("Timestamp").alias("month"))
    return count_by(feats, ["year", "month"], [F.asc_nulls_first("year"), F.asc_nulls_first("month")])


def daily_violation_counts(clean: DataFrame) -> DataFrame:
    """Rows per event date with the date's day type; untimed rows left out."""
    timed = clean.where(F.col("Timestamp").isNotNull()).select(event_date("Timestamp").alias("event_date"))
    daily = count_by(timed, ["event_date"])
    weekend = F.dayofweek("event_date").isin(*WEEKEND_DAYS)
    return daily.select(
        "event_date",
        F.when(weekend, F.lit(WEEKEND_LABEL)).otherwise(F.lit(WEEKDAY_LABEL)).alias("day_type"),
        "count",
    ).orderBy("event_date")


def average_per_day_type(daily: DataFrame) -> DataFrame:
    """Average rows per active date of each day type, from daily counts."""
    return (
        daily.groupBy("day_type")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("count").cast("long").alias("total"))
        .withColumn("average_per_day", F.col("total") / F.col("days"))
    )


def hourly_share_by_day_type(clean: DataFrame) -> DataFrame:
    timed = clean.where(F.col("Timestamp").isNotNull()).select(
        day_type("Timestamp").alias("day_type"), hour_of_day("Timestamp").alias("hour")
    )
    pairs = count_by(timed, ["day_type", "hour"])
    return pairs.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("day_type")))


def location_first_last_seen(clean: DataFrame) -> DataFrame:
    """First and last event time per location and the number of distinct event dates.

    Distinct dates are counted from a (Location, date) pre-aggregate, so the
    hot location never gathers its rows in one task."""
    per_date = clean.groupBy("Location", event_date("Timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.min("Timestamp").alias("lo"), F.max("Timestamp").alias("hi")
    )
    return per_date.groupBy("Location").agg(
        F.sum("n").cast("long").alias("rows"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
        F.count("d").alias("active_dates"),
    )


def top_locations_per_type(clean: DataFrame, k: int = 3) -> DataFrame:
    pairs = count_by(clean, ["Violation_Type", "Location"])
    ranked = top_k_per_group(pairs, ["Violation_Type"], [F.desc("count"), F.asc("Location")], k)
    return ranked.select("Violation_Type", "rank", "Location", "count")


def top_types_per_location(clean: DataFrame) -> DataFrame:
    """Most frequent offence per location (ties to the smaller name) and its share.

    One aggregate over (Location, offence) counts finds both the winner and the
    location total, so the clean rows are scanned once and nothing is joined."""
    pairs = count_by(clean, ["Location", "Violation_Type"])
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("Violation_Type").alias("t")))
    return (
        pairs.groupBy("Location")
        .agg(best.alias("_b"), F.sum("count").alias("_total"))
        .select(
            "Location",
            F.col("_b.t").alias("Violation_Type"),
            (-F.col("_b.neg")).alias("count"),
            ((-F.col("_b.neg")) / F.col("_total")).alias("share"),
        )
    )


def top_locations_per_window(clean: DataFrame, k: int = 3) -> DataFrame:
    banded = clean.withColumn("time_window", time_window("Timestamp", 3, null_label=NULL_TIME_WINDOW))
    pairs = count_by(banded, ["time_window", "Location"])
    ranked = top_k_per_group(pairs, ["time_window"], [F.desc("count"), F.asc("Location")], k)
    return ranked.select("time_window", "rank", "Location", "count")


def peak_hour_per_location(clean: DataFrame) -> DataFrame:
    """Busiest hour per location (ties to the smaller hour) and its share of timed rows."""
    timed = clean.where(F.col("Timestamp").isNotNull()).withColumn("hour", hour_of_day("Timestamp"))
    per_hour = count_by(timed, ["Location", "hour"])
    peak = F.min(F.struct((-F.col("count")).alias("neg"), F.col("hour").alias("hour")))
    return (
        per_hour.groupBy("Location")
        .agg(F.sum("count").cast("long").alias("rows"), peak.alias("_p"))
        .select(
            "Location",
            "rows",
            F.col("_p.hour").alias("peak_hour"),
            (-F.col("_p.neg")).alias("peak_count"),
            ((-F.col("_p.neg")) / F.col("rows")).alias("peak_share"),
        )
    )


def rolling_7day_location_counts(clean: DataFrame) -> DataFrame:
    """Per location and active date: that day's rows and the trailing 7-day sum.

    The window runs over (Location, date) aggregates, at most one row per date
    for each location, so even the busiest location is a small partition."""
    timed = clean.where(F.col("Timestamp").isNotNull()).select("Location", event_date("Timestamp").alias("event_date"))
    daily = count_by(timed, ["Location", "event_date"]).withColumnRenamed("count", "day_count")
    trailing = (
        Window.partitionBy("Location").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    )
    return daily.withColumn("rolling_7day", F.sum("day_count").over(trailing).cast("long"))


def weekly_offence_trend(clean: DataFrame) -> DataFrame:
    """Timed clean rows per offence and calendar week (weeks start on Monday),
    with the previous week's count (0 when it had none) and the change.

    The window runs over (offence, week) aggregates, one row per week, and
    reaches exactly seven days back, so a week without rows is not skipped."""
    timed = clean.where(F.col("Timestamp").isNotNull()).select(
        "Violation_Type", F.to_date(F.date_trunc("week", "Timestamp")).alias("week_start")
    )
    weekly = count_by(timed, ["Violation_Type", "week_start"])
    week_before = (
        Window.partitionBy("Violation_Type").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    )
    previous = F.coalesce(F.sum("count").over(week_before), F.lit(0)).cast("long")
    return weekly.withColumn("previous_count", previous).withColumn(
        "change", F.col("count") - F.col("previous_count")
    )
