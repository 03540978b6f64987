"""Group busy locations by the shape of their hour-of-day profile (k-means).

The profile table (one row per busy location, an array of 24 shares) is built
by one aggregate and cut from its lineage with a reliable checkpoint. Each
k-means round is one aggregate over it: distances to the k current centers
(k x 24 numbers) are array functions, which keep the center values out of the
generated code so every round reuses the same compiled plan, and the new
centers are k averaged rows. Nothing but the centers reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficpulse.functions.calendar import hour_of_day
from trafficpulse.session import checkpoint_root

SHARES = [f"p{h}" for h in range(24)]


def hour_profiles(clean: DataFrame, min_rows: int = 100) -> DataFrame:
    """Locations with at least ``min_rows`` timed rows: rows and 24 hourly shares."""
    timed = clean.where(F.col("Timestamp").isNotNull()).select("Location", hour_of_day("Timestamp").alias("h"))
    per = timed.groupBy("Location").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col("h") == h).alias(f"c{h}") for h in range(24)]
    )
    return per.where(F.col("rows") >= min_rows).select(
        "Location", "rows", *[(F.col(f"c{h}") / F.col("rows")).alias(SHARES[h]) for h in range(24)]
    )


def _sq_distance(center: list[float] | Column) -> Column:
    """Squared Euclidean distance between the profile and one center."""
    c = center if isinstance(center, Column) else F.array(*[F.lit(float(x)) for x in center])
    diffs = F.zip_with(F.col("_p"), c, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center, ties to the lower index."""
    d = F.array(*[_sq_distance(c) for c in centers])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def location_profile_clusters(clean: DataFrame, k: int = 4, min_rows: int = 100, max_rounds: int = 50) -> DataFrame:
    """k-means over hour profiles, seeded with the k busiest locations (ties by
    name), stopping when no assignment changes or after ``max_rounds`` rounds.

    Returns Location, rows, cluster and the Euclidean distance to the
    cluster's center after the last round."""
    checkpoint_root(clean.sparkSession)
    profiles = hour_profiles(clean, min_rows)
    profiles = profiles.withColumn("_p", F.array(*SHARES)).checkpoint(eager=True)
    seeds = profiles.orderBy(F.desc("rows"), F.asc("Location")).limit(k).collect()
    if not seeds:
        return profiles.select("Location", "rows", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    centers = [[float(r[p]) for p in SHARES] for r in seeds]
    previous = None
    assigned_by = centers
    for _ in range(max_rounds):
        cluster = _nearest(centers)
        aggs = [F.avg(p).alias(p) for p in SHARES]
        if previous is not None:
            aggs.append(F.count_if(_nearest(previous) != cluster).alias("changed"))
        moved = profiles.groupBy(cluster.alias("c")).agg(*aggs).collect()
        new_centers = [list(c) for c in centers]
        for row in moved:
            new_centers[row["c"]] = [float(row[p]) for p in SHARES]
        changed = sum(row["changed"] for row in moved) if previous is not None else None
        assigned_by = centers
        previous, centers = centers, new_centers
        if changed == 0:
            break
    cluster = _nearest(assigned_by)
    final = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centers])
    distance = F.sqrt(_sq_distance(F.element_at(final, cluster + 1)))
    return profiles.select("Location", "rows", cluster.alias("cluster"), distance.alias("distance"))
