"""How a location's offences come and go: sudden bursts, silences and lasting changes of level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficpulse.functions.calendar import event_date
from trafficpulse.session import checkpoint_root

HOUR = 3_600_000_000
WEEK_HOURS = 168


def location_bursts(records: DataFrame, start: dt.date, end: dt.date, least: int = 5, speed: int = 10) -> DataFrame:
    """Spells of at least ``least`` offences that follow each other ``speed``
    times as fast as is usual at their location: Location, burst_start,
    burst_end and count.

    The usual gap is the span from ``start`` to ``end`` divided by the
    location's offences in it. Offences are put in order within each location
    and date, so a busy location is shared among tasks; what is left to see
    across midnight are the first and last spell of each date. Both sides of
    the join are dealt out by location and date: else Spark would take over the
    dealing by location alone that the usual gap needs."""
    span = ((end - start).days + 1) * 86_400_000_000
    timed = records.where(event_date("Timestamp").between(F.lit(start), F.lit(end))).select(
        "Location", event_date("Timestamp").alias("day"), F.unix_micros("Timestamp").alias("at")
    ).repartition("Location", "day")
    of_place = Window.partitionBy("Location")
    days = timed.groupBy("Location", "day").agg(F.max("at").alias("last"), F.count("*").alias("n")).select(
        "Location", "day", F.lag("last").over(of_place.orderBy("day")).alias("before"),
        F.floor(F.lit(span) / (speed * F.sum("n").over(of_place))).alias("most"),
    ).repartition("Location", "day").hint("shuffle_hash")
    of_day = Window.partitionBy("Location", "day").orderBy("at")
    gap = F.col("at") - F.coalesce(F.lag("at").over(of_day), "before")
    apart = timed.join(days, ["Location", "day"]).withColumn("apart", F.coalesce((gap > F.col("most")).cast("int"), F.lit(1)))
    spells = apart.withColumn("spell", F.sum("apart").over(of_day.rowsBetween(Window.unboundedPreceding, 0))).groupBy("Location", "day", "spell").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.max("apart").alias("apart")
    )
    in_day = Window.partitionBy("Location", "day")
    borders = spells.withColumn("end", F.max("spell").over(in_day)).withColumn("start", F.min("spell").over(in_day))
    open_ = borders.where((F.col("n") >= least) | (F.col("spell") == F.col("end")) | (F.col("spell") == F.col("start")))
    joined = open_.withColumn("burst", F.sum("apart").over(of_place.orderBy("first").rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("Location", "burst").agg(
        F.timestamp_micros(F.min("first")).alias("burst_start"), F.timestamp_micros(F.max("last")).alias("burst_end"), F.sum("n").alias("count")
    ).where(F.col("count") >= least).drop("burst")


def location_outages(records: DataFrame, start: dt.date, end: dt.date, least: float = 8.0) -> DataFrame:
    """Silences in which at least ``least`` offences were to be expected:
    Location, silence_start, silence_end and expected.

    A silence lies between two offences of a location, or between one and the
    edge of the span from ``start`` to ``end``. What is expected adds up the
    location's usual rates in the hours of the week, an hour only partly inside
    counting in proportion; over all silences it is the number of offences.

    Offences at the same second are merged before the shuffle, so a location
    has at most as many moments as the span has seconds, however busy it is."""
    checkpoint_root(records.sparkSession)
    days = (end - start).days + 1
    since = F.unix_micros("Timestamp") - F.unix_micros(F.lit(start).cast("timestamp"))
    inside = records.where(event_date("Timestamp").between(F.lit(start), F.lit(end)))
    moments = inside.groupBy("Location", since.alias("at")).agg(F.count("*").alias("n")).checkpoint(eager=True)

    slot = F.floor(F.col("at") / HOUR) % WEEK_HOURS
    dates = F.floor((days - 1 - F.floor(F.col("slot") / 24)) / 7) + 1
    rates = moments.groupBy("Location", slot.alias("slot")).agg(F.sum("n").alias("n")).withColumn("rate", F.col("n") / dates)
    usual = rates.groupBy("Location").agg(F.collect_list(F.struct("slot", "rate")).alias("usual"), F.max("rate").alias("most"))

    of_place = Window.partitionBy("Location").orderBy("at")
    after = F.struct(F.col("at").alias("from"), F.coalesce(F.lead("at").over(of_place), F.lit(days * 24 * HOUR)).alias("to"))
    first = F.when(F.lag("at").over(of_place).isNull(), F.struct(F.lit(0).cast("long").alias("from"), F.col("at").alias("to")))
    silences = moments.select("Location", F.array_compact(F.array(after, first)).alias("silences")).select("Location", F.inline("silences"))

    def spent(at: str, slot: Column) -> Column:
        """Hours of a slot of the week that have passed at a time."""
        weeks, rest = F.floor(F.col(at) / (WEEK_HOURS * HOUR)), F.col(at) % (WEEK_HOURS * HOUR)
        return weeks + F.least(F.greatest(rest / HOUR - slot, F.lit(0.0)), F.lit(1.0))

    expected = F.aggregate("usual", F.lit(0.0), lambda total, u: total + u["rate"] * (spent("to", u["slot"]) - spent("from", u["slot"])))
    # Most silences are too short even at the location's busiest hour.
    long_enough = (F.col("to") - F.col("from")) / HOUR * F.col("most") >= least - 1e-6
    found = silences.join(usual, "Location").where(long_enough).withColumn("expected", expected).where(F.round("expected", 9) >= least)
    clock = F.unix_micros(F.lit(start).cast("timestamp"))
    return found.select(
        "Location", F.timestamp_micros(clock + F.col("from")).alias("silence_start"), F.timestamp_micros(clock + F.col("to")).alias("silence_end"), "expected"
    )


def level_changes(counts: np.ndarray, least: int = 7) -> list[list[tuple[int, float, float]]]:
    """For each series (row) of daily counts, where its level changes: (day,
    mean before, mean after).

    The split has the least sum of squared differences from the means of its
    stretches plus 2 * variance * ln(days) for each change; stretches hold
    ``least`` days or more. All series are solved together from their ends: the
    best split from a day on takes the best next change and the best split
    from there. Of equal splits the one with the earliest changes counts."""
    series, days = counts.shape
    zero = np.zeros((series, 1))
    sums, squares = np.cumsum(np.hstack([zero, counts]), axis=1), np.cumsum(np.hstack([zero, counts.astype(float) ** 2]), axis=1)
    variance = squares[:, -1] / days - (sums[:, -1] / days) ** 2
    fee = 2 * variance * np.log(days)
    best = np.full((series, days + 1), np.inf)
    best[:, days] = -fee
    then = np.full((series, days), days)
    for start in range(days - least, -1, -1):
        stops = np.arange(start + least, days + 1)
        size = stops - start
        cost = squares[:, stops] - squares[:, [start]] - (sums[:, stops] - sums[:, [start]]) ** 2 / size + best[:, stops] + fee[:, None]
        best[:, start] = cost.min(axis=1)
        near = cost <= best[:, [start]] + 1e-9 * (1 + squares[:, [-1]])
        then[:, start] = stops[near.argmax(axis=1)]
    found = []
    for row in range(series):
        changes, start = [], 0
        while variance[row] > 1e-12 and (stop := int(then[row, start])) < days:
            after = int(then[row, stop])
            changes.append((stop, (sums[row, stop] - sums[row, start]) / (stop - start), (sums[row, after] - sums[row, stop]) / (after - stop)))
            start = stop
        found.append(changes)
    return found


def location_change_points(records: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Dates on which a location's daily number of offences changed lastingly:
    Location, change_date, mean_before and mean_after.

    A location's series is one row of daily counts, zero where it has none, so
    workers hold a bounded number of small series whatever the number of rows."""
    days = (end - start).days + 1
    day = F.datediff(event_date("Timestamp"), F.lit(start))
    counted = records.where(day.between(0, days - 1)).groupBy("Location", day.alias("day")).agg(F.count("*").alias("n"))
    series = counted.groupBy("Location").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("n")).select(
        "Location", F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.element_at("n", d), F.lit(0))).alias("counts")
    )

    def search(batches):
        for batch in batches:
            if len(batch):
                changes = level_changes(np.stack(batch["counts"].to_list()))
                rows = [(place, start + dt.timedelta(days=day), before, after) for place, own in zip(batch["Location"], changes) for day, before, after in own]
                yield pd.DataFrame(rows, columns=["Location", "change_date", "mean_before", "mean_after"])

    return series.mapInPandas(search, "Location string, change_date date, mean_before double, mean_after double")
