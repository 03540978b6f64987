"""Whole streets, ranked over the graph of streets that cross."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficpulse.functions.cleaning import strip_spaces
from trafficpulse.operators.counts import count_by
from trafficpulse.session import checkpoint_root


def crossing_streets(records: DataFrame) -> DataFrame:
    """Each street with each street that it crosses, and the records that name both:
    street, other and weight.

    A crossing is a location of two different names around one ' & '; case,
    surrounding spaces and the order of the names don't matter. Records are
    counted per location before the names are read."""
    names = F.split(F.lower(strip_spaces("Location")), " & ")
    sites = count_by(records, ["Location"]).withColumn("names", names).where("size(names) = 2 and names[0] <> names[1]")
    both = F.explode(F.array(F.col("names"), F.reverse("names"))).alias("pair")
    pairs = sites.select(both, "count").select(F.col("pair")[0].alias("street"), F.col("pair")[1].alias("other"), "count")
    return pairs.groupBy("street", "other").agg(F.sum("count").alias("weight"))


def street_ranking(records: DataFrame, damping: float = 0.85, precision: float = 1e-9) -> DataFrame:
    """Streets with their records and a score that rises with those of the streets
    they cross: street, count and score. Scores add up to 1.

    Of its score a street keeps nothing: ``damping`` of it goes to the streets
    it crosses, in proportion to their common records, and the rest to all
    streets alike. Passes end once no score changes by more than ``precision``
    of itself. Every pass also leans on the one before the last (Chebyshev's
    iteration), which leads to the same scores in about a third of the passes:
    weights are alike in both directions, so all errors shrink without turning.
    Scores stay distributed and are stored after each pass."""
    checkpoint_root(records.sparkSession)
    crossings = crossing_streets(records).withColumn("count", F.sum("weight").over(Window.partitionBy("street"))).checkpoint(eager=True)
    links = crossings.select("street", "other", (F.col("weight") / F.col("count")).alias("share"))
    streets = crossings.groupBy("street").agg(F.max("count").alias("count")).checkpoint(eager=True)
    even = 1 / max(streets.count(), 1)
    scores = streets.select("street", "count", F.lit(even).alias("score"), F.lit(0.0).alias("before"), F.lit(1.0).alias("lean"))
    # The weight of each pass is a column: as a number in the plan it would have every pass compiled anew.
    next_lean = 1 / (1 - damping**2 * F.when(F.col("lean") == 1, 0.5).otherwise(F.col("lean") / 4))
    change = math.inf
    while change > precision:
        received = links.join(scores, "street").groupBy(F.col("other").alias("street")).agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        plain = (1 - damping) * even + damping * F.col("received")
        score = F.col("before") + F.col("lean") * (plain - F.col("before"))
        scores = scores.join(received, "street").select(
            "street", "count", score.alias("score"), F.col("score").alias("before"), next_lean.alias("lean")
        ).checkpoint(eager=True)
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0] or 0.0
    return scores.select("street", "count", "score")
