"""Reports as known, id sketches, bursts and changes of level against plain versions."""

from __future__ import annotations

import datetime as dt
import re
import itertools

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from trafficpulse.operators import activity, history
from trafficpulse.operators.clean import clean_violations
from trafficpulse.plans import queries as Q
from trafficpulse.plans import query_sql as S
from trafficpulse.plans.jobs import read_raw
from trafficpulse.sources.tables import table_path


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_reports_equal_those_of_the_rows_known(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = Q.reports_as_known_weekly(spark, tables).collect()
    con = duckdb.connect()
    con.execute(f"CREATE TABLE feed AS FROM read_parquet('{table_path(tables, 'violation_records')}')")
    valid = "upper(trim(Violation_Type, ' ')) IN ('SPEEDING', 'RED LIGHT', 'ILLEGAL U-TURN', 'NO HELMET')"
    first, last = con.execute(f"SELECT min(Received_At)::DATE, max(Received_At)::DATE FROM feed WHERE {valid}").fetchone()
    expected, day = [], first + dt.timedelta(days=7 - first.weekday())
    while day <= last + dt.timedelta(days=7 - last.weekday()):
        con.execute(f"CREATE OR REPLACE VIEW violation_records AS SELECT * FROM feed WHERE Received_At < '{day}'")
        expected += [(day, *row) for row in con.execute(S.CORRECTED_REPORTS_LONG_SQL).fetchall()]
        day += dt.timedelta(days=7)
    assert as_multiset(found) == as_multiset(expected)


def test_any_period_has_its_distinct_ids(spark, small):
    clean = clean_violations(read_raw(spark, table_path(small, "violation_records")))
    days = {}
    for r in clean.select("Violation_ID", F.to_date("Received_At").alias("d")).collect():
        days.setdefault(r.d, set()).add(r.Violation_ID)
    found = {(r.first_date, r.last_date): r.distinct_ids for r in Q.distinct_ids_any_period(spark, small).collect()}
    exact = {}
    for first in days:
        ids = set()
        for last in sorted(d for d in days if d >= first):
            ids |= days[last]
            exact[first, last] = len(ids)
    assert found.keys() == exact.keys()
    errors = np.array([abs(found[k] - exact[k]) / exact[k] for k in exact])
    assert errors.max() <= 0.1 and (errors <= 0.05).mean() >= 0.95


def test_bursts_cross_midnight_and_dates_without_bursts(spark):
    # Made-up times: a burst over midnight, one inside a day, and single rows between them.
    times = ["2025-10-01 10:00:00", *(f"2025-10-02 23:59:5{i}" for i in range(3)), *(f"2025-10-03 00:00:0{i}" for i in range(3)), "2025-10-03 20:00:00"]
    times += ["2025-10-05 08:00:00"] * 5 + ["2025-10-06 07:00:00", None]
    rows = spark.createDataFrame([("A", t) for t in times], "Location string, t string").select("Location", F.col("t").cast("timestamp").alias("Timestamp"))
    found = activity.location_bursts(rows, dt.date(2025, 10, 1), dt.date(2025, 12, 31)).collect()
    assert sorted((str(r.burst_start), str(r.burst_end), r["count"]) for r in found) == [
        ("2025-10-02 23:59:50", "2025-10-03 00:00:02", 6), ("2025-10-05 08:00:00", "2025-10-05 08:00:00", 5),
    ]


def test_silences_account_for_every_offence(spark):
    # Made-up offences: A reports every hour but for ten days, B once, C only outside the span.
    start, end = dt.datetime(2025, 10, 1), dt.date(2025, 12, 31)
    hours = [h for h in range(92 * 24) if not 30 * 24 <= h < 40 * 24]
    rows = [("A", start + dt.timedelta(hours=h, minutes=30)) for h in hours for _ in range(2)]
    rows += [("B", start), ("B", None), ("C", dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "Location string, Timestamp timestamp")
    every = activity.location_outages(df, start.date(), end, least=0.0).groupBy("Location").agg(F.sum("expected")).collect()
    assert dict(map(tuple, every)) == pytest.approx({"A": 2 * len(hours), "B": 1})
    (found,) = activity.location_outages(df, start.date(), end).collect()
    assert (found.Location, found.silence_start, found.silence_end) == ("A", dt.datetime(2025, 10, 30, 23, 30), dt.datetime(2025, 11, 10, 0, 30))


def test_level_changes_equal_trying_all_splits():
    draw = np.random.default_rng(2)
    for least in (2, 3):
        counts = np.vstack([draw.poisson(2, (60, 12)), np.hstack([draw.poisson(1, (20, 6)), draw.poisson(9, (20, 6))]), np.full((1, 12), 4), np.zeros((1, 12), int)])
        for row, found in zip(counts, activity.level_changes(counts, least)):
            options = []
            for n in range(12 // least if row.var() else 1):
                for cuts in itertools.combinations(range(least, 12 - least + 1), n):
                    parts = np.split(row, cuts)
                    if min(map(len, parts)) >= least:
                        cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * n * row.var() * np.log(12)
                        options.append((round(cost, 9), (*cuts, 12), parts))
            _, cuts, parts = min(options, key=lambda o: o[:2])
            assert [c[0] for c in found] == list(cuts[:-1])
            assert [m for c in found for m in c[1:]] == pytest.approx([m for a, b in itertools.pairwise(parts) for m in (a.mean(), b.mean())])


def test_planted_change_of_level_is_found(spark):
    # Made-up offences: two a day, six a day from the 41st day on; another location stays level.
    start = dt.datetime(2025, 10, 1, 12)
    rows = [("A", start + dt.timedelta(days=d)) for d in range(92) for _ in range(2 if d < 40 else 6)] + [("B", start + dt.timedelta(days=d)) for d in range(92)]
    found = activity.location_change_points(spark.createDataFrame(rows, "Location string, Timestamp timestamp"), dt.date(2025, 10, 1), dt.date(2025, 12, 31))
    assert [tuple(r) for r in found.collect()] == [("A", dt.date(2025, 11, 10), 2.0, 6.0)]


def test_rows_of_a_busy_location_are_dealt_out_by_date(spark):
    # Made-up times: one location, four rows on each of 30 dates, five more on the first.
    times = [dt.datetime(2025, 10, 1 + d, h) for d in range(30) for h in (1, 7, 13, 19)] + [dt.datetime(2025, 10, 1, 3, 0, s) for s in range(5)]
    rows = spark.createDataFrame([("A", t) for t in times], "Location string, Timestamp timestamp")
    found = activity.location_bursts(rows, dt.date(2025, 10, 1), dt.date(2025, 12, 31))
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\), REPARTITION", plan)
    assert "ShuffledHashJoin" in plan and [len(keys.split(", ")) for keys in dealt][:2] == [3, 3]  # two columns and the number of partitions
    assert [r["count"] for r in found.collect()] == [5]
