"""Statistics, estimates and samples over clean offence rows."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficpulse.functions.calendar import day_type
from trafficpulse.functions.draws import uniform_draw
from trafficpulse.operators.counts import count_by
from trafficpulse.operators.quality import arrival_delay_seconds
from trafficpulse.schema import WEEKDAY_LABEL, WEEKEND_LABEL

# Functions here run in Python workers; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_locations_per_type(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations per offence (sketches merge
    map-side; memory per group is fixed by ``rsd``)."""
    return clean.groupBy("Violation_Type").agg(F.approx_count_distinct("Location", rsd).alias("distinct_locations"))


def heavy_hitter_locations(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of clean rows, with their counts.

    One scan of the clean rows: partial counts per location; the total is a
    scalar subquery over those counts, which reuses the same shuffle, so no
    task ever holds every location."""
    per_location = count_by(clean, ["Location"])
    total = per_location.agg(F.sum("count")).scalar()
    return per_location.where(F.col("count") >= F.lit(share) * total).select(
        "Location", F.col("count").alias("est_count")
    )


def approx_lateness_quantiles(clean: DataFrame, band_seconds: int = 3600) -> DataFrame:
    """50th, 90th and 99th percentile arrival delay (seconds) per offence: the
    delays at positions ceil(q x n), exactly.

    Rows are counted per offence and second of delay first. Running totals over
    bands of delays then tell which band holds each position, and only that
    band's seconds are ranked, so no task sorts an offence's rows."""
    timed = clean.where(F.col("Timestamp").isNotNull()).select("Violation_Type", arrival_delay_seconds().alias("delay"))
    counts = timed.groupBy("Violation_Type", "delay").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("band", F.floor(F.col("delay") / band_seconds))
    upwards = Window.partitionBy("Violation_Type").orderBy("band")
    bands = (
        counts.groupBy("Violation_Type", "band").agg(F.sum("n").alias("in_band"))
        .withColumn("upto", F.sum("in_band").over(upwards))
        .withColumn("all", F.sum("in_band").over(Window.partitionBy("Violation_Type")))
        .withColumn("q", F.explode(F.array(*[F.lit(p) for p in (50, 90, 99)])))
        .withColumn("target", F.ceil(F.col("q") * F.col("all") / 100))
        .withColumn("below", F.col("upto") - F.col("in_band"))
        .where((F.col("below") < F.col("target")) & (F.col("target") <= F.col("upto")))
        .select("Violation_Type", "band", "q", "target", "below")
    )
    inside = Window.partitionBy("Violation_Type", "q").orderBy("delay")
    found = (
        counts.join(bands, ["Violation_Type", "band"])
        .withColumn("upto", F.col("below") + F.sum("n").over(inside))
        .where(F.col("upto") >= F.col("target"))
    )
    return found.groupBy("Violation_Type").agg(
        *[F.min(F.when(F.col("q") == p, F.col("delay"))).alias(f"p{p}") for p in (50, 90, 99)]
    )


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with chance ``fraction``.

    The draw hashes the seed with the row's content and its number among rows
    of the same content, so repeated rows are separate draws and neither files
    nor partitions change the sample. Rows hardly repeat, so they are dealt out
    before they are counted and no task holds all rows that it reads."""
    copies = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    drawn = F.filter(
        F.sequence(F.lit(1).cast("long"), F.col("_copies")),
        lambda copy: uniform_draw(seed, "sample", copy, *[F.col(c) for c in df.columns]) < F.lit(fraction),
    )
    return copies.select(*df.columns, F.explode(drawn).alias("_copy")).drop("_copy")


# --- chi-square test of offence mix against day type -------------------------

def _gamma_upper_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a + 1, continued fraction above."""
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        n = a
        for _ in range(10_000):
            n += 1
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        step = d * c
        h *= step
        if abs(step - 1) < 1e-16:
            break
    return math.exp(log_front) * h


def chi2_survival(statistic: float, dof: int) -> float:
    """P(X > statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if dof <= 0 or statistic is None or math.isnan(statistic):
        return float("nan")
    return _gamma_upper_regularized(dof / 2.0, statistic / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    known = statistic.notna() & dof.notna()
    return pd.Series([chi2_survival(float(s), int(d)) if k else None for s, d, k in zip(statistic, dof, known)], dtype="float64")


def type_day_type_chi_square(clean: DataFrame) -> DataFrame:
    """Chi-square test of independence between offence and day type.

    The clean rows are reduced to one row per offence with its weekday and
    weekend counts; the test is arithmetic over those few rows. Without timed
    rows all four values are NULL."""
    timed = clean.where(F.col("Timestamp").isNotNull()).select(
        "Violation_Type", day_type("Timestamp").alias("day_type")
    )
    per_type = timed.groupBy("Violation_Type").agg(
        F.count_if(F.col("day_type") == WEEKDAY_LABEL).alias("n_wd"),
        F.count_if(F.col("day_type") == WEEKEND_LABEL).alias("n_we"),
    )
    # per_type has one row per valid offence (four at most), so column totals
    # come from a window over those rows rather than a second scan.
    everything = Window.partitionBy()
    with_totals = per_type.select(
        "n_wd", "n_we",
        (F.col("n_wd") + F.col("n_we")).alias("r"),
        F.sum("n_wd").over(everything).alias("c_wd"),
        F.sum("n_we").over(everything).alias("c_we"),
    ).withColumn("n", F.col("c_wd") + F.col("c_we"))

    def cell(observed: str, col_total: str) -> Column:
        expected = F.col("r") * F.col(col_total) / F.col("n")
        return F.when(F.col(col_total) > 0, F.pow(F.col(observed) - expected, 2) / expected).otherwise(F.lit(0.0))

    summed = with_totals.agg(
        F.sum(cell("n_wd", "c_wd") + cell("n_we", "c_we")).alias("chi_square"),
        F.count(F.lit(1)).alias("types"),
        F.max((F.col("c_wd") > 0).cast("int") + (F.col("c_we") > 0).cast("int")).alias("day_types"),
        F.max("n").alias("n"),
    )
    dof = ((F.col("types") - 1) * (F.col("day_types") - 1)).cast("int")
    smaller = F.least(F.col("types") - 1, F.col("day_types") - 1)
    return summed.select(
        F.col("chi_square").cast("double").alias("chi_square"),
        dof.alias("dof"),
        chi2_p_value(F.col("chi_square").cast("double"), dof).alias("p_value"),
        F.when(smaller > 0, F.sqrt(F.col("chi_square") / (F.col("n") * smaller))).alias("cramers_v"),
    )
