"""Named queries over a folder of feed tables.

Every function takes ``(spark, tables_dir)``, reads the stored tables it needs
from ``tables_dir`` (``violation_records.parquet`` and friends) and returns a
DataFrame. Queries that store results write them under a fresh folder inside
the session's checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.functions.csvline import line_problem
from trafficpulse.operators import activity as A
from trafficpulse.operators import clean as C
from trafficpulse.operators import history as H
from trafficpulse.operators import quality as Q
from trafficpulse.operators import reports as R
from trafficpulse.operators import stats as S
from trafficpulse.operators import streets as T
from trafficpulse.operators.classify import severity_holdout
from trafficpulse.operators.clusters import location_profile_clusters as _clusters
from trafficpulse.operators.features import calendar_features as _calendar, period_features as _period
from trafficpulse.operators.synthetic import generate_records, mix_timestamp_formats as _mix
from trafficpulse.operators.trends import hourly_count_forecast as _forecast, location_hour_anomalies as _anomalies, weekly_forecast_errors
from trafficpulse.plans import incremental as I
from trafficpulse.plans import jobs as J
from trafficpulse.schema import FEED_COLUMNS, FEED_SCHEMA
from trafficpulse.session import scratch_folder, use_utc
from trafficpulse.sources.csv import scan_csv, write_csv
from trafficpulse.sources.parquet import preview, write_parquet
from trafficpulse.sources.tables import read_csv_lines, read_value_pools, table_path

# Event dates the feed covers; anomaly statistics run over this span.
FEED_SPAN = (dt.date(2025, 10, 1), dt.date(2025, 12, 31))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return J.read_raw(spark, table_path(tables_dir, "violation_records"))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_violations(_raw(spark, tables_dir))


# --- cleaning and stored tables ---------------------------------------------------

def clean_violation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed feed and store the clean table; returns it read back."""
    out = scratch_folder(spark, "clean_violation_records")
    J.clean_job(spark, table_path(tables_dir, "violation_records"), out)
    return spark.read.parquet(out)


def repair_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table with misread and unread event times repaired; returns it read back."""
    out = scratch_folder(spark, "repair_event_times")
    write_parquet(C.repair_event_times(_raw(spark, tables_dir)), out)
    return spark.read.parquet(out)


def offence_spelling_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table with misspelled offences recovered; returns it read back."""
    out = scratch_folder(spark, "offence_spelling_repair")
    write_parquet(C.repair_offence_spelling(_raw(spark, tables_dir)), out)
    return spark.read.parquet(out)


def _stored_clean(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = scratch_folder(spark, name)
    clean_path = J.clean_job(spark, table_path(tables_dir, "violation_records"), f"{base}/clean")
    return clean_path, f"{base}/reports"


def pattern_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table, then the six pattern reports; returns them in long form."""
    clean_path, reports = _stored_clean(spark, tables_dir, "pattern_reports_job")
    return J.pattern_reports_job(spark, clean_path, reports)


def period_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table, then the three period reports; returns them in long form."""
    clean_path, reports = _stored_clean(spark, tables_dir, "period_reports_job")
    return J.period_reports_job(spark, clean_path, reports)


def nine_reports_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean table and all nine reports from one read of the raw feed; long form."""
    base = scratch_folder(spark, "nine_reports_one_pass")
    use_utc(spark)
    return J.nine_reports_job(spark, table_path(tables_dir, "violation_records"), f"{base}/clean", f"{base}/reports")


def curated_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated table, one repaired row per record, and the nine reports from it; long form."""
    base = scratch_folder(spark, "curated_reports_job")
    return J.curated_reports_job(spark, table_path(tables_dir, "violation_records"), f"{base}/curated", f"{base}/reports")


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table and beside it the rejected rows with a reason."""
    base = scratch_folder(spark, "quarantine_rejected_rows")
    J.clean_with_quarantine_job(spark, table_path(tables_dir, "violation_records"), f"{base}/clean",
                                f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def clean_partitioned_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table partitioned by event date; returns it read back."""
    out = scratch_folder(spark, "clean_partitioned_by_date")
    J.clean_partitioned_by_date_job(spark, table_path(tables_dir, "violation_records"), out)
    schema = _clean(spark, tables_dir).schema.add("event_date", "date")
    return spark.read.schema(schema).parquet(out)


def upsert_clean_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing files into a clean table keyed by id; returns the table."""
    table = scratch_folder(spark, "upsert_clean_by_id")
    I.upsert_clean_by_id(spark, _raw(spark, tables_dir), table)
    return I.read_upserted(spark, table)


def corrected_reports_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that count each record in its latest version, refreshed twice: from
    the first landing file, then from all others. Returns them in long form."""
    base = scratch_folder(spark, "corrected_reports_refresh")
    for max_files in (1, None):
        I.refresh_corrected_reports(spark, _raw(spark, tables_dir), f"{base}/counted", f"{base}/reports", max_files)
    return J.read_long_form(spark, f"{base}/reports", [*R.PATTERN_REPORTS, *R.PERIOD_REPORTS])


def incremental_clean_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the clean rows of every not-yet-loaded file; returns the table."""
    table = scratch_folder(spark, "incremental_clean_by_file")
    I.incremental_clean_by_file(spark, _raw(spark, tables_dir), table)
    return I.read_incremental(spark, table)


def write_violation_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed columns as CSV and read them back with the declared schema."""
    out = scratch_folder(spark, "write_violation_csv")
    write_csv(_raw(spark, tables_dir).select(*FEED_COLUMNS), out)
    return scan_csv(spark, out, schema=FEED_SCHEMA, multi_line=True)


def generate_dirty_csv(spark: SparkSession, tables_dir: str, seed: int = 42, rows: int | None = None) -> DataFrame:
    """Generated rows, by default as many as the landed feed holds, written as CSV and read back."""
    if rows is None:
        rows = _raw(spark, tables_dir).count()
    out = scratch_folder(spark, "generate_dirty_csv")
    write_csv(generate_records(spark, read_value_pools(spark, tables_dir), rows, seed), out)
    return scan_csv(spark, out, schema=FEED_SCHEMA)


# --- features and the nine reports ----------------------------------------------------

def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row's id and time with hour, day of week (1 = Sunday), day name, month and year."""
    return _calendar(_clean(spark, tables_dir))


def period_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row's id with day of week, weekday/weekend, hour and three-hour band."""
    return _period(_clean(spark, tables_dir))


def slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per (offence, location, day of week, hour): the base every core report sums."""
    return R.slot_counts(_clean(spark, tables_dir))


def violations_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per hour of day, the untimed rows as the NULL hour first."""
    return R.violations_per_hour(_clean(spark, tables_dir))


def violations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per day of week (not per date)."""
    return R.violations_per_day(_clean(spark, tables_dir))


def violations_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences ranked by clean rows."""
    return R.violations_by_type(_clean(spark, tables_dir))


def violations_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence x hour of day, zero-filled, one column per observed hour and 'null'."""
    return R.violations_crosstab(_clean(spark, tables_dir))


def violations_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations, 'Unknown' included, ranked by clean rows."""
    return R.violations_per_location(_clean(spark, tables_dir))


def top_3_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three locations with the most clean rows, ties by name."""
    return R.top_3_locations(_clean(spark, tables_dir))


def violations_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and weekend totals; untimed rows count as weekday."""
    return R.violations_by_day_type(_clean(spark, tables_dir))


def violations_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per three-hour band; untimed rows fall in the last band."""
    return R.violations_by_window(_clean(spark, tables_dir))


def type_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per offence and day type."""
    return R.type_by_day_type(_clean(spark, tables_dir))


# --- further reports -------------------------------------------------------------------

def violations_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per cleaned vehicle type."""
    return R.violations_by_vehicle(_clean(spark, tables_dir))


def severity_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity as stored against offence, with each pair's share of its offence."""
    return R.severity_by_type(_clean(spark, tables_dir))


def location_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per location and hour of day."""
    return R.location_hour_grid(_clean(spark, tables_dir))


def week_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed clean rows in each of the 168 hours of the week."""
    return R.week_hour_grid(_clean(spark, tables_dir))


def month_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per year and month of the event."""
    return R.month_year_counts(_clean(spark, tables_dir))


def daily_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed clean rows per event date, marked weekday or weekend."""
    return R.daily_violation_counts(_clean(spark, tables_dir))


def average_per_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average clean rows per active weekday date and per active weekend date."""
    return R.average_per_day_type(R.daily_violation_counts(_clean(spark, tables_dir)))


def hourly_share_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day profile of weekdays and of weekends as shares."""
    return R.hourly_share_by_day_type(_clean(spark, tables_dir))


def weekly_offence_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed clean rows per offence and Monday-start week, with last week's count and the change."""
    return R.weekly_offence_trend(_clean(spark, tables_dir))


def location_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event time of each location and its number of active dates."""
    return R.location_first_last_seen(_clean(spark, tables_dir))


def top_locations_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three hotspot locations of each offence."""
    return R.top_locations_per_type(_clean(spark, tables_dir))


def top_types_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent offence of each location and its share there."""
    return R.top_types_per_location(_clean(spark, tables_dir))


def top_locations_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three hotspot locations of each three-hour band."""
    return R.top_locations_per_window(_clean(spark, tables_dir))


def peak_hour_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hour of each location and how concentrated its offences are in it."""
    return R.peak_hour_per_location(_clean(spark, tables_dir))


def rolling_7day_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and active date, the day's rows and the trailing seven-day sum."""
    return R.rolling_7day_location_counts(_clean(spark, tables_dir))


def location_hour_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-hours far above the usual count for that location and hour of the week."""
    return _anomalies(_clean(spark, tables_dir), *FEED_SPAN)


def type_day_type_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of offence mix against weekday/weekend, with p-value and Cramer's V."""
    return S.type_day_type_chi_square(_clean(spark, tables_dir))


def location_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy locations grouped by the shape of their hour-of-day profile (k-means, k = 4)."""
    return _clusters(_clean(spark, tables_dir))


def severity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity predicted for held-out rows (id mod 5 = 0) by a model trained on the rest."""
    return severity_holdout(_clean(spark, tables_dir))


def hourly_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected offences per location and hour for each day of the week after the data ends."""
    return _forecast(_clean(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly forecast replayed on past weeks: its error per location and week."""
    return weekly_forecast_errors(_clean(spark, tables_dir))


def location_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a location's offences follow each other ten times as fast as usual."""
    return A.location_bursts(Q.latest_record_per_id(_clean(spark, tables_dir)), *FEED_SPAN)


def location_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when a location fell silent although at least eight offences were to be expected."""
    return A.location_outages(Q.latest_record_per_id(_clean(spark, tables_dir)), *FEED_SPAN)


def street_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole streets ranked by the offences on them and on the streets they cross."""
    return T.street_ranking(Q.latest_record_per_id(_clean(spark, tables_dir)))


def location_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a location's daily offence level shifted lastingly."""
    return A.location_change_points(Q.latest_record_per_id(_clean(spark, tables_dir)), *FEED_SPAN)


def reports_as_known_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine reports as they stood each Monday, to explain figures published earlier."""
    return H.reports_as_known_weekly(_clean(spark, tables_dir))


def distinct_ids_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one sketch of record ids per arrival date; returns the estimate for every range of dates."""
    out = scratch_folder(spark, "distinct_ids_any_period")
    write_parquet(H.arrival_sketches(_clean(spark, tables_dir)), out)
    return H.distinct_ids_any_period(spark.read.parquet(out))


# --- feed quality ------------------------------------------------------------------------

def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning changed: rows in, kept and dropped, values filled or reshaped, time layouts."""
    return C.audit_measures(_raw(spark, tables_dir))


def csv_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed delivered lines, stored as a quarantine table and read back."""
    lines = read_csv_lines(spark, tables_dir)
    bad = lines.withColumn("problem", line_problem(F.col("line"))).where(F.col("problem").isNotNull())
    out = scratch_folder(spark, "csv_malformed_lines")
    bad.select("file_name", "line_no", "line", "problem").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def source_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, clean rows, dropped, untimed, distinct ids, arrival span."""
    return Q.source_file_summary(_raw(spark, tables_dir))


def timestamp_format_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of each time-text layout: iso, day_first, unparsed, missing."""
    return Q.timestamp_format_shares(_raw(spark, tables_dir))


def distinct_values_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw value of the category columns with its row count."""
    return Q.distinct_values_profile(_raw(spark, tables_dir))


def offence_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw offence spelling, its normalized form and whether it is kept."""
    return Q.offence_spelling_map(_raw(spark, tables_dir))


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each landed row, all columns compared."""
    return Q.dedupe_exact_rows(_raw(spark, tables_dir))


def duplicate_violation_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once, telling resends from corrections."""
    return Q.duplicate_violation_ids(_raw(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and greatest delay in each arrival-delay band."""
    return Q.late_arrival_profile(_clean(spark, tables_dir))


def latest_record_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-arriving clean row of each id."""
    return Q.latest_record_per_id(_clean(spark, tables_dir))


def record_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each record with the period in which it was valid."""
    return Q.record_version_history(_clean(spark, tables_dir))


def merge_location_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name for all spellings of a site, with the rows of each."""
    return Q.merge_location_names(_clean(spark, tables_dir))


# --- estimates and samples --------------------------------------------------------------

def approx_distinct_locations_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct locations per offence (HyperLogLog++)."""
    return S.approx_distinct_locations_per_type(_clean(spark, tables_dir))


def heavy_hitter_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations holding at least one percent of clean rows, with their counts."""
    return S.heavy_hitter_locations(_clean(spark, tables_dir))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile arrival delay per offence, in seconds."""
    return S.approx_lateness_quantiles(_clean(spark, tables_dir))


def sample_clean_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample of the clean rows, about one in a hundred."""
    return S.sample_rows(_clean(spark, tables_dir), fraction, seed)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten clean rows with the smallest ids, in id order; rows sharing an id
    are ordered by arrival time, then content, so the cut is reproducible."""
    order = ["Violation_ID", "Received_At", "Timestamp", "Location", "Violation_Type", "Vehicle_Type", "Severity",
             "Source_File"]
    return preview(_clean(spark, tables_dir), n, order)


def mix_timestamp_formats(spark: SparkSession, tables_dir: str, rate: float = 0.1, seed: int = 3) -> DataFrame:
    """Timed clean rows with their time rendered as text, day-first for about a tenth of ids."""
    timed = _clean(spark, tables_dir).where(F.col("Timestamp").isNotNull()).select("Violation_ID", "Timestamp")
    return _mix(timed, rate=rate, seed=seed)
