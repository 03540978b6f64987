"""Reports against their DuckDB statements, report laws and plan shape."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from trafficpulse.operators import reports as R
from trafficpulse.operators.clean import clean_violations
from trafficpulse.operators.counts import crosstab, top_k_per_group
from trafficpulse.plans import queries as Q
from trafficpulse.plans import query_sql as S
from trafficpulse.plans.jobs import read_raw
from trafficpulse.sources.tables import table_path

# Query name -> statement that states its result.
STATED = {
    "clean_violation_records": S.CLEAN_VIOLATION_RECORDS_SQL,
    "calendar_features": S.CALENDAR_FEATURES_SQL,
    "period_features": S.PERIOD_FEATURES_SQL,
    "slot_counts": S.SLOT_COUNTS_SQL,
    "violations_per_hour": S.VIOLATIONS_PER_HOUR_SQL,
    "violations_per_day": S.VIOLATIONS_PER_DAY_SQL,
    "violations_by_type": S.VIOLATIONS_BY_TYPE_SQL,
    "violations_crosstab": S.VIOLATIONS_CROSSTAB_SQL,
    "violations_per_location": S.VIOLATIONS_PER_LOCATION_SQL,
    "top_3_locations": S.TOP_3_LOCATIONS_SQL,
    "violations_by_day_type": S.VIOLATIONS_BY_DAY_TYPE_SQL,
    "violations_by_window": S.VIOLATIONS_BY_WINDOW_SQL,
    "type_by_day_type": S.TYPE_BY_DAY_TYPE_SQL,
    "pattern_reports_job": S.PATTERN_REPORTS_LONG_SQL,
    "period_reports_job": S.PERIOD_REPORTS_LONG_SQL,
    "nine_reports_one_pass": S.NINE_REPORTS_LONG_SQL,
    "violations_by_vehicle": S.VIOLATIONS_BY_VEHICLE_SQL,
    "severity_by_type": S.SEVERITY_BY_TYPE_SQL,
    "location_hour_grid": S.LOCATION_HOUR_GRID_SQL,
    "week_hour_grid": S.WEEK_HOUR_GRID_SQL,
    "month_year_counts": S.MONTH_YEAR_COUNTS_SQL,
    "daily_violation_counts": S.DAILY_VIOLATION_COUNTS_SQL,
    "average_per_day_type": S.AVERAGE_PER_DAY_TYPE_SQL,
    "hourly_share_by_day_type": S.HOURLY_SHARE_BY_DAY_TYPE_SQL,
    "location_first_last_seen": S.LOCATION_FIRST_LAST_SEEN_SQL,
    "top_locations_per_type": S.TOP_LOCATIONS_PER_TYPE_SQL,
    "top_types_per_location": S.TOP_TYPES_PER_LOCATION_SQL,
    "top_locations_per_window": S.TOP_LOCATIONS_PER_WINDOW_SQL,
    "peak_hour_per_location": S.PEAK_HOUR_PER_LOCATION_SQL,
    "rolling_7day_location_counts": S.ROLLING_7DAY_LOCATION_COUNTS_SQL,
    "location_hour_anomalies": S.LOCATION_HOUR_ANOMALIES_SQL,
    "cleaning_audit": S.CLEANING_AUDIT_SQL,
    "forecast_backtest": S.FORECAST_BACKTEST_SQL,
    "record_version_history": S.RECORD_VERSION_HISTORY_SQL,
    "merge_location_names": S.MERGE_LOCATION_NAMES_SQL,
    "repair_event_times": S.REPAIR_EVENT_TIMES_SQL,
    "quarantine_rejected_rows": S.QUARANTINE_REJECTED_ROWS_SQL,
    "source_file_summary": S.SOURCE_FILE_SUMMARY_SQL,
    "timestamp_format_shares": S.TIMESTAMP_FORMAT_SHARES_SQL,
    "distinct_values_profile": S.DISTINCT_VALUES_PROFILE_SQL,
    "offence_spelling_map": S.OFFENCE_SPELLING_MAP_SQL,
    "dedupe_exact_rows": S.DEDUPE_EXACT_ROWS_SQL,
    "duplicate_violation_ids": S.DUPLICATE_VIOLATION_IDS_SQL,
    "late_arrival_profile": S.LATE_ARRIVAL_PROFILE_SQL,
    "heavy_hitter_locations": S.HEAVY_HITTER_LOCATIONS_SQL,
    "write_violation_csv": S.WRITE_VIOLATION_CSV_SQL,
    "clean_partitioned_by_date": S.CLEAN_PARTITIONED_BY_DATE_SQL,
    "incremental_clean_by_file": S.CLEAN_VIOLATION_RECORDS_SQL,
    "corrected_reports_refresh": S.CORRECTED_REPORTS_LONG_SQL,
    "curated_reports_job": S.CURATED_REPORTS_LONG_SQL,
    "location_bursts": S.LOCATION_BURSTS_SQL,
    "location_outages": S.LOCATION_OUTAGES_SQL,
    "offence_spelling_repair": S.OFFENCE_SPELLING_REPAIR_SQL,
    "latest_record_per_id": S.LATEST_RECORD_PER_ID_SQL,
    "upsert_clean_by_id": S.UPSERT_CLEAN_BY_ID_SQL,
    "csv_malformed_lines": S.CSV_MALFORMED_LINES_SQL,
    "weekly_offence_trend": S.WEEKLY_OFFENCE_TREND_SQL,
    "preview_rows": S.PREVIEW_ROWS_SQL,
}


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("violation_records", "violation_csv_lines", "value_pools"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATED))
def test_query_matches_statement(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    df = getattr(Q, name)(spark, tables)
    rel = _duck(tables).execute(STATED[name])
    assert df.columns == [d[0] for d in rel.description]
    assert as_multiset(df.collect()) == as_multiset(rel.fetchall())


@pytest.fixture(scope="module")
def clean_small(spark, small):
    return clean_violations(read_raw(spark, table_path(small, "violation_records"))).cache()


def test_report_laws(clean_small):
    n = clean_small.count()
    by_type = {r[0]: r[1] for r in R.violations_by_type(clean_small).collect()}
    per_hour = {r[0]: r[1] for r in R.violations_per_hour(clean_small).collect()}
    for report in (R.violations_per_hour, R.violations_per_day, R.violations_by_type, R.violations_per_location,
                   R.violations_by_day_type, R.violations_by_window, R.type_by_day_type):
        assert report(clean_small).agg(F.sum("count")).first()[0] == n
    tab = R.violations_crosstab(clean_small).collect()
    hour_cols = [c for c in tab[0].asDict() if c != "Violation_Type_hour"]
    assert {r.Violation_Type_hour: sum(r[c] for c in hour_cols) for r in tab} == by_type
    col_sums = {c: sum(r[c] for r in tab) for c in hour_cols}
    assert col_sums == {("null" if h is None else str(h)): v for h, v in per_hour.items()}
    top = [tuple(r) for r in R.top_3_locations(clean_small).collect()]
    assert top == [tuple(r) for r in R.violations_per_location(clean_small).limit(3).collect()]


def test_reports_from_slots_equal_direct(clean_small):
    slots = R.slot_counts(clean_small)
    for name, report in {**R.PATTERN_REPORTS, **R.PERIOD_REPORTS}.items():
        direct = report(clean_small)
        rolled = report(slots, weight="count")
        assert as_multiset(direct.collect()) == as_multiset(rolled.select(*direct.columns).collect()), name


def test_ordered_reports_keep_order(clean_small):
    hours = [r.hour for r in R.violations_per_hour(clean_small).collect()]
    assert hours[0] is None and hours[1:] == sorted(hours[1:])
    counts = [r["count"] for r in R.violations_per_location(clean_small).collect()]
    assert counts == sorted(counts, reverse=True)
    windows = [r.time_window for r in R.violations_by_window(clean_small).collect()]
    assert windows == sorted(windows)


def test_results_do_not_depend_on_partitioning(clean_small):
    base = as_multiset(R.slot_counts(clean_small).collect())
    assert as_multiset(R.slot_counts(clean_small.repartition(3)).collect()) == base
    assert as_multiset(R.slot_counts(clean_small.repartition(17)).collect()) == base


def test_crosstab_zero_fill_and_null_column(spark):
    df = spark.createDataFrame([("a", 2), ("a", 2), ("a", 10), ("b", None), (None, 2)], "k string, h int")
    tab = crosstab(df, "k", "h")
    assert tab.columns == ["k_h", "2", "10", "null"]
    assert as_multiset(tab.collect()) == as_multiset([("a", 2, 1, 0), ("b", 0, 0, 1), ("null", 1, 0, 0)])


def test_top_k_per_group_with_ties(spark):
    # Made-up groups where one group holds most items and ties are common.
    rows = [("g1", f"item{i:04d}", i % 7) for i in range(2000)] + [("g2", f"x{i}", 5) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, item string, count long")
    order = [F.desc("count"), F.asc("item")]
    top = top_k_per_group(df, ["g"], order, 3)
    expected = [("g1", f"item{i:04d}", 6) for i in (6, 13, 20)] + [("g2", f"x{i}", 5) for i in (0, 1, 2)]
    assert as_multiset(top.select("g", "item", "count").collect()) == as_multiset(expected)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_stage(spark, tiny):
    clean = clean_violations(read_raw(spark, table_path(tiny, "violation_records")))
    plan = _plan(clean)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hour_report_reads_only_needed_columns(spark, tiny):
    report = R.violations_per_hour(clean_violations(read_raw(spark, table_path(tiny, "violation_records"))))
    plan = _plan(report)
    assert "ReadSchema: struct<Timestamp:string,Violation_Type:string>" in plan
    assert "partial_count" in plan


def test_busiest_three_is_bounded_top_k(spark, tiny):
    plan = _plan(R.top_3_locations(clean_violations(read_raw(spark, table_path(tiny, "violation_records")))))
    assert "TakeOrderedAndProject" in plan


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["g1", "g1", "g1", "g2", "g3"]), st.text(alphabet="abcXYZé ", max_size=4),
                       st.integers(0, 5)), min_size=1, max_size=300),
    st.integers(1, 4),
)
def test_top_k_per_group_matches_sorting(spark, rows, k):
    # Made-up (group, item, count) rows; one group holds most items and counts tie often.
    unique = {(g, item): c for g, item, c in rows}
    df = spark.createDataFrame([(g, i, c) for (g, i), c in unique.items()], "g string, item string, count long")
    got = top_k_per_group(df, ["g"], [F.desc("count"), F.asc("item")], k)
    expected = []
    for g in sorted({g for g, _ in unique}):
        items = sorted(((-c, i) for (gg, i), c in unique.items() if gg == g))
        expected += [(g, i, -neg, r + 1) for r, (neg, i) in enumerate(items[:k])]
    assert as_multiset(got.select("g", "item", "count", "rank").collect()) == as_multiset(expected)
