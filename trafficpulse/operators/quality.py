"""Feed-quality reports: what arrives, how it repeats, how late it lands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficpulse.functions.cleaning import is_valid_offence, normalize_text, parse_event_time, strip_spaces, time_format_of
from trafficpulse.operators.counts import count_by
from trafficpulse.schema import CLEAN_COLUMNS

CATEGORY_COLUMNS = ("Location", "Violation_Type", "Vehicle_Type", "Severity")

CONTENT_COLUMNS = ("Timestamp", "Location", "Violation_Type", "Vehicle_Type", "Severity")


def distinct_values_profile(raw: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Every distinct raw value of each category column with its row count.

    One scan: the columns are unpivoted into (column_name, value) and counted
    with partial aggregation, so each task ships one row per distinct value."""
    long = raw.select(*columns).unpivot([], list(columns), "column_name", "value")
    return count_by(long, ["column_name", "value"]).withColumnRenamed("count", "rows")


def offence_spelling_map(raw: DataFrame) -> DataFrame:
    """Each raw offence spelling, its normalized form, whether validation keeps it."""
    per_value = count_by(raw, ["Violation_Type"]).withColumnRenamed("count", "rows")
    normalized = normalize_text("Violation_Type")
    return per_value.select(
        F.col("Violation_Type").alias("raw_value"),
        normalized.alias("normalized"),
        is_valid_offence(normalized).alias("valid"),
        "rows",
    )


def timestamp_format_shares(raw: DataFrame) -> DataFrame:
    """Rows and share of each time-text layout: iso, day_first, unparsed, missing."""
    per_format = count_by(raw.select(time_format_of("Timestamp").alias("format")), ["format"])
    total = per_format.agg(F.sum("count")).scalar()
    return per_format.select("format", F.col("count").alias("rows"), (F.col("count") / total).alias("share"))


def source_file_summary(raw: DataFrame) -> DataFrame:
    """Per landing file: rows, clean rows, dropped, untimed clean rows, distinct ids
    and arrival span.

    Distinct ids come from a (file, id) pre-aggregate instead of a distinct
    aggregate, so no row is expanded and both shuffles carry partial sums."""
    kept = is_valid_offence(normalize_text("Violation_Type"))
    untimed = kept & parse_event_time("Timestamp").isNull()
    per_id = raw.groupBy("Source_File", "Violation_ID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("kept"),
        F.count_if(untimed).alias("null_time"),
        F.min("Received_At").alias("first_received"),
        F.max("Received_At").alias("last_received"),
    )
    return per_id.groupBy("Source_File").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("kept").cast("long").alias("kept"),
        (F.sum("rows") - F.sum("kept")).cast("long").alias("dropped"),
        F.sum("null_time").cast("long").alias("null_time"),
        F.count("Violation_ID").alias("distinct_ids"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def dedupe_exact_rows(raw: DataFrame) -> DataFrame:
    """One copy of each row, all columns compared (NULLs equal, text exact).

    Rows hardly repeat, so they are dealt out first: a task that looked for
    copies among the rows it reads would hold all of them for nothing."""
    return raw.repartition(*raw.columns).distinct()


def duplicate_violation_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once: total and distinct rows, whether the content
    differs (a correction) and the last arrival.

    Ids hardly repeat, so counting before the shuffle saves nothing; one
    shuffle by id serves both groupings."""
    per_row = raw.repartition("Violation_ID").groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    content = F.struct(*CONTENT_COLUMNS)
    per_id = per_row.groupBy("Violation_ID").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
        F.max("Received_At").alias("last_received"),
    )
    return per_id.where(F.col("rows") >= 2).select(
        "Violation_ID", "rows", "distinct_rows", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("corrected"),
        "last_received",
    )


def arrival_delay_micros(ts: str = "Timestamp", received: str = "Received_At") -> Column:
    """Arrival minus event time in microseconds, both read as UTC wall-clock times."""
    return F.unix_micros(F.col(received).cast("timestamp")) - F.unix_micros(F.col(ts).cast("timestamp"))


def arrival_delay_seconds(ts: str = "Timestamp", received: str = "Received_At") -> Column:
    """Arrival delay in whole seconds, rounded down."""
    return F.floor(arrival_delay_micros(ts, received) / F.lit(1_000_000)).cast("long")


def timed_after_arrival(tolerance_seconds: int = 300) -> Column:
    """Whether a row's event time lies after its arrival, which only a misread
    date or a wrong clock can cause; clocks may differ by the tolerance."""
    return F.coalesce(arrival_delay_micros() < F.lit(-tolerance_seconds * 1_000_000), F.lit(False))


# Delay bands, lower bound inclusive, in seconds.
DELAY_BANDS = (("negative", None), ("0-5m", 0), ("5m-1h", 300), ("1h-1d", 3600), ("1d-7d", 86400), ("7d+", 604800))


def late_arrival_profile(clean: DataFrame) -> DataFrame:
    """Rows and the greatest delay in each arrival-delay band."""
    delay = arrival_delay_micros()
    band = F.when(delay < 0, F.lit("negative"))
    for (name, _), (_, upper) in zip(DELAY_BANDS[1:], DELAY_BANDS[2:]):
        band = band.when(delay < F.lit(upper * 1_000_000), F.lit(name))
    band = band.otherwise(F.lit("7d+"))
    timed = clean.where(F.col("Timestamp").isNotNull()).select(band.alias("delay_band"), delay.alias("d"))
    return timed.groupBy("delay_band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.floor(F.max("d") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def arrival_order(row: str | None = None) -> Column:
    """What tells the later of two rows of an id: the arrival time, then the content.

    ``row`` names a struct column that holds the row."""
    columns = ["Received_At", *CONTENT_COLUMNS, "Source_File"]
    return F.struct(*[F.col(f"{row}.{c}" if row else c) for c in columns])


def latest_record_per_id(clean: DataFrame) -> DataFrame:
    """For each id, its clean row with the greatest Received_At; rows sharing
    that arrival time are told apart by their content, so reruns agree.

    Ids hardly repeat, so reducing them before the shuffle saves nothing; the
    rows are clustered by id once and each id's latest is taken there."""
    latest = F.max_by(F.struct(*CLEAN_COLUMNS), arrival_order())
    return clean.repartition("Violation_ID").groupBy("Violation_ID").agg(latest.alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in CLEAN_COLUMNS]
    )


def first_record_per_id(raw: DataFrame) -> DataFrame:
    """For each id, its row with the least Received_At (raw columns unchanged);
    rows sharing that arrival time are told apart by their content."""
    cols = raw.columns
    first = F.min_by(F.struct(*cols), F.struct("Received_At", *CONTENT_COLUMNS, "Source_File"))
    return raw.groupBy("Violation_ID").agg(first.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def record_version_history(clean: DataFrame) -> DataFrame:
    """Every version of each record with the period in which it was valid.

    A row starts a version when its content differs from that of the id's
    arrival before it, so resends start none. Of rows sharing an arrival time
    the one with the greatest content counts, as in ``latest_record_per_id``.
    The rows are clustered by id once."""
    moments = (
        clean.repartition("Violation_ID")
        .groupBy("Violation_ID", "Received_At")
        .agg(F.max(F.struct(*CONTENT_COLUMNS)).alias("content"))
    )
    arrivals = Window.partitionBy("Violation_ID").orderBy("Received_At")
    before, number = F.lag("content").over(arrivals), F.row_number().over(arrivals)
    starts = moments.withColumn("_new", (number == 1) | ~F.col("content").eqNullSafe(before)).where("_new")
    return starts.select(
        "Violation_ID",
        number.alias("version"),
        F.col("Received_At").alias("valid_from"),
        F.lead("Received_At").over(arrivals).alias("valid_to"),
        "content.*",
    )


def merge_location_names(clean: DataFrame) -> DataFrame:
    """Each location value with the name of its site, and the rows of both.

    Values name the same site when they hold the same parts between ' & ', in
    any order, whatever their case and surrounding spaces. The site takes its
    most frequent value as name, the first in code-point order among equals.
    Rows are counted per value before the spellings of a site come together."""
    per_value = count_by(clean.select("Location"), ["Location"]).withColumnRenamed("count", "rows")
    parts = F.sort_array(F.split(F.lower(strip_spaces("Location")), " & "))
    site = Window.partitionBy("_site")
    return per_value.withColumn("_site", parts).select(
        "Location",
        F.min(F.struct(-F.col("rows"), "Location")).over(site)["Location"].alias("site_name"),
        "rows",
        F.sum("rows").over(site).alias("site_rows"),
    )
