"""Street scores against a plain matrix computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficpulse.operators.clean import clean_violations
from trafficpulse.operators.quality import latest_record_per_id
from trafficpulse.operators.streets import crossing_streets, street_ranking
from trafficpulse.plans.jobs import read_raw
from trafficpulse.sources.tables import table_path


def plain_scores(pairs: dict[tuple[str, str], int]) -> dict[str, float]:
    """Scores by repeated matrix products, from the weight of each unordered pair."""
    names = sorted({street for pair in pairs for street in pair})
    weights = np.zeros((len(names), len(names)))
    for (a, b), n in pairs.items():
        weights[names.index(a), names.index(b)] += n
        weights[names.index(b), names.index(a)] += n
    scores = np.full(len(names), 1 / len(names))
    for _ in range(300):
        scores = 0.15 / len(names) + 0.85 * weights @ (scores / weights.sum(axis=0))
    return dict(zip(names, scores))


def test_streets_of_a_small_town(spark):
    # Made-up locations; the last five name no crossing of two streets.
    places = ["Elm St & Oak Rd"] * 5 + [" oak rd & ELM st "] * 2 + ["Oak Rd & Ash Ln", "Fir Way & Yew Way", "Yew Way & Fir Way"]
    places += ["Elm St & elm st", "Elm St", "Elm St & Oak Rd & Ash Ln", "Unknown", None]
    rows = {r.street: (r["count"], r.score) for r in street_ranking(spark.createDataFrame([(p,) for p in places], "Location string")).collect()}
    assert {s: n for s, (n, _) in rows.items()} == {"elm st": 7, "oak rd": 8, "ash ln": 1, "fir way": 2, "yew way": 2}
    expected = plain_scores({("elm st", "oak rd"): 7, ("oak rd", "ash ln"): 1, ("fir way", "yew way"): 2})
    assert {s: score for s, (_, score) in rows.items()} == pytest.approx(expected, rel=1e-8)


def test_streets_of_the_feed(spark, tiny):
    records = latest_record_per_id(clean_violations(read_raw(spark, table_path(tiny, "violation_records"))))
    pairs = {(r.street, r.other): r.weight for r in crossing_streets(records).where(F.col("street") < F.col("other")).collect()}
    assert {r.street: r.score for r in street_ranking(records).collect()} == pytest.approx(plain_scores(pairs), rel=1e-8)


def test_no_crossings_give_no_streets(spark):
    assert street_ranking(spark.createDataFrame([("Elm St",)], "Location string")).collect() == []
