"""Generated data, estimates, samples, the chi-square test and k-means."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from trafficpulse.functions.cleaning import parse_event_time
from trafficpulse.operators.clean import clean_violations
from trafficpulse.operators.clusters import SHARES, hour_profiles, location_profile_clusters
from trafficpulse.operators.stats import (
    approx_distinct_locations_per_type,
    approx_lateness_quantiles,
    chi2_survival,
    heavy_hitter_locations,
    sample_rows,
    type_day_type_chi_square,
)
from trafficpulse.operators.quality import arrival_delay_seconds, dedupe_exact_rows
from trafficpulse.operators.synthetic import generate_records, mix_timestamp_formats
from trafficpulse.plans.jobs import read_raw
from trafficpulse.sources.tables import read_value_pools, table_path


def test_chi2_survival_known_values():
    assert abs(chi2_survival(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(chi2_survival(7.814727903251178, 3) - 0.05) < 1e-9
    assert abs(chi2_survival(2.0, 2) - math.exp(-1.0)) < 1e-12
    assert abs(chi2_survival(50.0, 10) - 2.6690e-07) < 1e-10


def test_generated_rows_follow_pools_and_partitioning(spark, tiny):
    pools = read_value_pools(spark, tiny)
    n = 100_000
    a = generate_records(spark, pools, n, seed=11, partitions=3)
    b = generate_records(spark, pools, n, seed=11, partitions=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    weights = {}
    for r in pools.collect():
        weights.setdefault(r.pool, []).append((r.value, r.weight))
    for column in ("Location", "Violation_Type", "Vehicle_Type", "Severity"):
        total = sum(w for _, w in weights[column])
        got = {r[0]: r[1] for r in a.groupBy(column).count().collect()}
        for value, w in weights[column]:
            assert abs(got.get(value, 0) / n - w / total) < 0.005, (column, value)
    day_first = a.where(F.col("Timestamp").rlike("^[0-9]{2}/")).count() / n
    fmt_total = sum(w for _, w in weights["Timestamp_Format"])
    share = dict(weights["Timestamp_Format"])["dd/MM/yyyy HH:mm"] / fmt_total
    assert abs(day_first - share) < 0.005
    assert a.where(parse_event_time("Timestamp").isNull()).count() == 0


def test_mixed_formats_parse_back(spark, small):
    clean = clean_violations(read_raw(spark, table_path(small, "violation_records")))
    timed = clean.where(F.col("Timestamp").isNotNull()).select("Violation_ID", "Timestamp")
    mixed = mix_timestamp_formats(timed, rate=0.1, seed=5)
    back = mixed.select(
        (parse_event_time("Timestamp_Text") == F.when(F.col("Timestamp_Text").contains("/"),
                                                      F.date_trunc("minute", "Timestamp")).otherwise(F.col("Timestamp"))
         ).alias("ok"),
        F.col("Timestamp_Text").contains("/").alias("day_first"),
    )
    stats = back.agg(F.count_if(~F.col("ok")), F.avg(F.col("day_first").cast("double"))).first()
    assert stats[0] == 0 and abs(stats[1] - 0.1) < 0.01
    again = mix_timestamp_formats(timed.repartition(7), rate=0.1, seed=5)
    assert as_multiset(again.collect()) == as_multiset(mixed.collect())


def test_estimates_within_bounds(spark, small):
    clean = clean_violations(read_raw(spark, table_path(small, "violation_records"))).cache()
    exact = {r[0]: r[1] for r in clean.groupBy("Violation_Type").agg(F.countDistinct("Location")).collect()}
    for r in approx_distinct_locations_per_type(clean).collect():
        assert abs(r.distinct_locations - exact[r.Violation_Type]) <= 0.05 * exact[r.Violation_Type]
    n = clean.count()
    counts = {r[0]: r[1] for r in clean.groupBy("Location").count().collect()}
    hitters = {r.Location: r.est_count for r in heavy_hitter_locations(clean).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(hitters)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in hitters.items())
    delays = clean.where(F.col("Timestamp").isNotNull()).select("Violation_Type", arrival_delay_seconds().alias("d"))
    by_type = {}
    for r in delays.collect():
        by_type.setdefault(r.Violation_Type, []).append(r.d)
    for r in approx_lateness_quantiles(clean).collect():
        values = sorted(by_type[r.Violation_Type])
        m = len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est == values[-(-round(100 * q) * m // 100) - 1]


def test_sample_is_reproducible_and_sized(spark, small, scratch):
    clean = clean_violations(read_raw(spark, table_path(small, "violation_records")))
    sample = as_multiset(sample_rows(clean, 0.01, 9).collect())
    clean.repartition(4).write.parquet(f"{scratch}/four-files")
    assert sample == as_multiset(sample_rows(spark.read.parquet(f"{scratch}/four-files"), 0.01, 9).collect())
    n = clean.count()
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    copies = sample_rows(spark.range(2000).selectExpr("1 as same"), 0.5, 9).count()
    assert abs(copies - 1000) <= 4 * math.sqrt(500)


def test_chi_square_without_timed_rows(spark, small):
    clean = clean_violations(read_raw(spark, table_path(small, "violation_records")))
    untimed = type_day_type_chi_square(clean.where("Timestamp is null")).collect()
    assert [tuple(r) for r in untimed] == [(None, None, None, None)]


def test_chi_square_against_direct_arithmetic(spark, small):
    clean = clean_violations(read_raw(spark, table_path(small, "violation_records")))
    got = type_day_type_chi_square(clean).first()
    cells = (
        clean.where(F.col("Timestamp").isNotNull())
        .groupBy("Violation_Type", F.dayofweek("Timestamp").isin(1, 7).alias("we"))
        .count()
        .collect()
    )
    types = sorted({r.Violation_Type for r in cells})
    obs = np.zeros((len(types), 2))
    for r in cells:
        obs[types.index(r.Violation_Type), int(r.we)] = r["count"]
    expected = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi = float(((obs - expected) ** 2 / expected).sum())
    assert abs(got.chi_square - chi) < 1e-6 * max(1.0, chi)
    assert got.dof == len(types) - 1
    assert abs(got.p_value - chi2_survival(chi, len(types) - 1)) < 1e-9
    assert abs(got.cramers_v - math.sqrt(chi / obs.sum())) < 1e-9


def test_kmeans_matches_plain_lloyd(spark, small):
    clean = clean_violations(read_raw(spark, table_path(small, "violation_records")))
    profiles = hour_profiles(clean).orderBy(F.desc("rows"), "Location").collect()
    names = [r.Location for r in profiles]
    x = np.array([[r[p] for p in SHARES] for r in profiles])
    k = min(4, len(x))
    centers = x[:k].copy()
    labels = None
    for _ in range(50):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
        new = d.argmin(1)
        for j in range(k):
            if (new == j).any():
                centers[j] = x[new == j].mean(0)
        if labels is not None and (new == labels).all():
            break
        labels = new
    got = {r.Location: (r.cluster, r.distance) for r in location_profile_clusters(clean).collect()}
    for i, name in enumerate(names):
        assert got[name][0] == labels[i]
        assert abs(got[name][1] - np.sqrt(((x[i] - centers[labels[i]]) ** 2).sum())) < 1e-9


def test_generated_times_wrap_within_span(spark, tiny):
    pools = read_value_pools(spark, tiny)
    gen = generate_records(spark, pools, 1000, seed=2, span_minutes=60 * 24 * 92)
    base = generate_records(spark, pools, 1000, seed=2)
    parsed = gen.select(parse_event_time("Timestamp").alias("t"))
    bounds = parsed.agg(F.min("t"), F.max("t")).first()
    assert bounds[0] >= dt.datetime(2025, 10, 27, 8, 0)
    assert bounds[1] < dt.datetime(2026, 1, 27, 8, 0)
    assert gen.count() == base.count() == 1000


@pytest.mark.parametrize("operator", [dedupe_exact_rows, lambda rows: sample_rows(rows, 0.5, 7)], ids=["dedupe_exact_rows", "sample_rows"])
def test_rows_are_dealt_out_before_they_are_compared(spark, operator):
    rows = spark.range(40).selectExpr("id % 20 as a", "cast(id % 20 as string) as b")
    plan = operator(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
