"""Time-series views of clean offences: unusual hours and next-week forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficpulse.functions.calendar import event_date, hour_of_day
from trafficpulse.operators.quality import timed_after_arrival
from trafficpulse.session import checkpoint_root


def _dates_per_weekday(start: dt.date, end: dt.date) -> dict[int, int]:
    """How many dates in [start, end] fall on each day of week (1 = Sunday)."""
    counts = {d: 0 for d in range(1, 8)}
    day = start
    while day <= end:
        counts[(day.isoweekday() % 7) + 1] += 1
        day += dt.timedelta(days=1)
    return counts


def location_hour_anomalies(clean: DataFrame, start: dt.date, end: dt.date, z: float = 3.0,
                            min_count: int = 5) -> DataFrame:
    """Location-hours with far more offences than usual for that location and
    hour of the week.

    A cell is (Location, event_date, hour). For each location and weekly slot
    (day of week, hour) the mean and population standard deviation run over
    every date of the span on that weekday, absent cells counting zero. The
    statistics come from a window over the slot's cells (at most one per
    weekday date of the span), so no location's rows gather in one task."""
    per_weekday = _dates_per_weekday(start, end)
    n_dates = F.element_at(
        F.create_map(*[x for d, n in per_weekday.items() for x in (F.lit(d), F.lit(float(n)))]),
        F.col("dow"),
    )
    timed = clean.where(F.col("Timestamp").isNotNull()).select(
        "Location", event_date("Timestamp").alias("event_date"), hour_of_day("Timestamp").alias("hour")
    )
    in_span = timed.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    cells = in_span.groupBy("Location", "event_date", "hour").agg(F.count(F.lit(1)).alias("count"))
    slot = Window.partitionBy("Location", "dow", "hour")
    stats = cells.withColumn("dow", F.dayofweek("event_date")).select(
        "Location", "event_date", "hour", "count",
        (F.sum("count").over(slot) / n_dates).alias("mean"),
        (F.sum(F.col("count") * F.col("count")).over(slot) / n_dates).alias("_sq"),
    )
    std = F.sqrt(F.greatest(F.col("_sq") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    return (
        stats.withColumn("stddev", std)
        .where((F.col("count") > F.col("mean") + F.lit(z) * F.col("stddev")) & (F.col("count") >= min_count))
        .select("Location", "event_date", "hour", "count", "mean", "stddev")
    )


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Offences per Location, date and hour, and the first arrival among them.

    Rows timed after their arrival are misread and don't count. The counts are
    stored, as forecasts derive the dates that they cover from them as well."""
    timed = clean.where(F.col("Timestamp").isNotNull() & ~timed_after_arrival(0)).select(
        "Location", event_date("Timestamp").alias("d"), hour_of_day("Timestamp").alias("hour"), F.to_date("Received_At").alias("arrived")
    )
    checkpoint_root(clean.sparkSession)
    return timed.groupBy("Location", "d", "hour").agg(F.count(F.lit(1)).alias("n"), F.min("arrived").alias("arrived")).checkpoint(eager=True)


def hourly_count_forecast(clean: DataFrame, weeks: int = 4, as_of: dt.date | None = None) -> DataFrame:
    """Expected offences per location and hour for each day of the week after
    ``as_of`` (default: the last event date): the mean count of that weekly
    slot over the ``weeks`` weeks up to ``as_of``, or over those that the feed
    covers if it is younger (seasonal mean; slots never seen forecast zero and
    are omitted). The feed covers the dates since its first arrival: a misread
    date can lie long before that."""
    hours = hourly_counts(clean)
    last = hours.agg(F.max("d")).scalar() if as_of is None else F.lit(as_of)
    days = F.datediff(last, hours.agg(F.coalesce(F.min("arrived"), F.min("d"))).scalar()) + 1
    covered = F.greatest(F.lit(1), F.least(F.lit(weeks), F.ceil(days / 7))).cast("int")
    history = hours.where((F.col("d") > F.date_sub(last, 7 * weeks)) & (F.col("d") <= last))
    slots = history.groupBy("Location", F.dayofweek("d").alias("dow"), "hour").agg(F.sum("n").alias("n"))
    offset = F.pmod(F.col("dow") - F.dayofweek(last) - 1, F.lit(7)) + 1
    return slots.select(
        "Location",
        F.date_add(last, offset.cast("int")).alias("forecast_date"),
        "hour",
        (F.col("n") / covered).alias("expected_count"),
        covered.alias("history_weeks"),
    )


def forecast_backtest(clean: DataFrame, as_of: dt.date, weeks: int = 4) -> DataFrame:
    """Score the forecast made as of ``as_of`` on the following seven days.

    Cells are (Location, date, hour) for locations seen in the history, every
    hour of the seven days, absent rows counting zero. Returns one row with the
    mean absolute error of the seasonal forecast and of a flat baseline (each
    location's mean hourly count over the same history)."""
    forecast = hourly_count_forecast(clean, weeks, as_of)
    timed = clean.where(F.col("Timestamp").isNotNull()).select(
        "Location", event_date("Timestamp").alias("d"), hour_of_day("Timestamp").alias("hour")
    )
    start, end = as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=7)
    actual = (
        timed.where(F.col("d").between(F.lit(start), F.lit(end)))
        .groupBy("Location", F.col("d").alias("forecast_date"), "hour")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    history = timed.where((F.col("d") > F.lit(as_of - dt.timedelta(weeks=weeks))) & (F.col("d") <= F.lit(as_of)))
    flat = history.groupBy("Location").agg((F.count(F.lit(1)) / F.lit(float(weeks * 7 * 24))).alias("flat"))
    cells = flat.select(
        "Location", "flat",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("forecast_date"),
    ).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    scored = (
        cells.join(forecast.select("Location", "forecast_date", "hour", "expected_count"),
                   ["Location", "forecast_date", "hour"], "left")
        .join(actual, ["Location", "forecast_date", "hour"], "left")
        .select(
            F.coalesce("expected_count", F.lit(0.0)).alias("f"),
            F.col("flat"),
            F.coalesce("actual", F.lit(0)).alias("a"),
        )
    )
    return scored.agg(
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("seasonal_mae"),
        F.avg(F.abs(F.col("flat") - F.col("a"))).alias("flat_mae"),
        F.count(F.lit(1)).alias("cells"),
    )


def weekly_forecast_errors(clean: DataFrame, weeks: int = 4) -> DataFrame:
    """Error of the seasonal forecast per location, for every past week that can
    be forecast: expected_total, actual_total and the summed absolute_error of
    the week's hours.

    Weeks end on the last event date and every seven days before it. One counts
    if each date of the ``weeks`` weeks before it has offences somewhere. The
    count of an hour serves as its own actual value and, with a weight, as part
    of what is expected in the same hour of the following weeks, so both sides
    meet in one grouping without a join."""
    hours = hourly_counts(clean)
    last = hours.agg(F.max("d")).scalar()
    later = hours.select("Location", "hour", "d", "n", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("later"))
    cells = (
        later.groupBy("Location", F.date_add("d", F.col("later") * 7).alias("d"), "hour")
        .agg(
            F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("actual"),
            (F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)) / weeks).alias("expected"),
        )
        .withColumn("week", F.floor(F.datediff(last, "d") / 7))
    )
    full = hours.select("d").distinct().groupBy(F.floor(F.datediff(last, "d") / 7).alias("of")).count().where("count = 7")
    tested = (
        full.select(F.explode(F.sequence(F.col("of") - weeks, F.col("of") - 1)).alias("week"))
        .groupBy("week").count().where((F.col("count") == weeks) & (F.col("week") >= 0)).select("week")
    )
    return cells.join(tested, "week").groupBy("Location", "week").agg(
        F.sum("expected").alias("expected_total"),
        F.sum("actual").alias("actual_total"),
        F.sum(F.abs(F.col("expected") - F.col("actual"))).alias("absolute_error"),
    ).select(
        "Location", F.date_sub(last, (F.col("week") * 7 + 6).cast("int")).alias("week_start"),
        "expected_total", "actual_total", "absolute_error",
    )
