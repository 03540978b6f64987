"""Reports as they stood on earlier dates, and record counts of any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficpulse.operators.counts import count_by, top_k_per_group
from trafficpulse.operators.quality import arrival_order
from trafficpulse.operators.reports import REPORT_KEYS, SLOT_KEYS, slot_features
from trafficpulse.session import checkpoint_root


def known_slots(clean: DataFrame) -> DataFrame:
    """The slot counts of each Monday's known records: report_date, the slot keys and count.

    A record is known from the first Monday after its arrival until a Monday by
    which a later version has arrived. It so adds to one slot on one Monday and
    takes from it on another; running sums over the few changes of a slot give
    its counts, without a row for every record and week."""
    monday = F.next_day(F.to_date("Received_At"), "Mon")
    span = clean.agg(F.min(monday).alias("first"), F.max(monday).alias("last"))
    slot = F.struct(F.col("Violation_Type"), F.col("Location"), F.dayofweek("Timestamp").alias("dayofweek"), F.hour("Timestamp").alias("hour"))
    weekly = clean.repartition("Violation_ID").groupBy("Violation_ID", monday.alias("since")).agg(F.max_by(slot, arrival_order()).alias("slot"))
    replaced = F.lead("since").over(Window.partitionBy("Violation_ID").orderBy("since"))
    changes = weekly.withColumn("until", replaced).select("slot", F.explode(F.array(
        F.struct(F.col("since").alias("date"), F.lit(1).alias("n")), F.struct(F.col("until").alias("date"), F.lit(-1).alias("n")),
    )).alias("change")).where("change.date is not null")
    summed = changes.groupBy("slot", "change.date").agg(F.sum("change.n").alias("n"))
    of_slot = Window.partitionBy("slot").orderBy("date")
    steps = summed.select("slot", "date", F.sum("n").over(of_slot).alias("count"), F.lead("date").over(of_slot).alias("next"))
    until = F.coalesce(F.date_sub("next", 7), span.select("last").scalar())
    dates = steps.where("count > 0").withColumn("report_date", F.explode(F.sequence("date", until, F.expr("interval 7 days"))))
    return dates.select("report_date", *[F.col(f"slot.{key}") for key in SLOT_KEYS], "count")


def long_reports(slots: DataFrame, by: str) -> DataFrame:
    """The nine reports in long form for each value of ``by``, from slot counts that carry it."""
    slots = slot_features(slots)

    def restated(name: str, counted: DataFrame, key1: Column, key2: Column | None = None) -> DataFrame:
        second = F.lit(None) if key2 is None else key2
        return counted.select(by, F.lit(name).alias("report"), key1.cast("string").alias("key1"), second.cast("string").alias("key2"), F.col("count").cast("long").alias("count"))

    parts = []
    for name, keys in REPORT_KEYS.items():
        if name not in ("violations_crosstab", "top_3_locations"):
            parts.append(restated(name, count_by(slots, [by, *keys], weight="count"), *map(F.col, keys)))
    places = count_by(slots, [by, "Location"], weight="count")
    parts.append(restated("top_3_locations", top_k_per_group(places, [by], [F.desc("count"), F.asc("Location")], 3), F.col("Location")))
    # Every offence of a date meets every hour of that date, so that empty cells show as zero.
    hour = F.coalesce(F.col("hour").cast("string"), F.lit("null")).alias("hour")
    cells = slots.groupBy(by, "Violation_Type", hour).agg(F.sum("count").alias("n"))
    axes = cells.groupBy(by).agg(F.collect_set("Violation_Type").alias("offences"), F.collect_set("hour").alias("hours"))
    grid = axes.select(by, F.explode("offences").alias("Violation_Type"), "hours").select(by, "Violation_Type", F.explode("hours").alias("hour"))
    table = grid.join(cells, [by, "Violation_Type", "hour"], "left").withColumn("count", F.coalesce("n", F.lit(0)))
    parts.append(restated("violations_crosstab", table, F.col("Violation_Type"), F.col("hour")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reports_as_known_weekly(clean: DataFrame) -> DataFrame:
    """The nine reports in long form as they stood on each Monday.

    Only records that had arrived before that Monday count, each in the latest
    version then known, so later arrivals never change an earlier date."""
    checkpoint_root(clean.sparkSession)
    return long_reports(known_slots(clean).checkpoint(eager=True), "report_date")


def arrival_sketches(clean: DataFrame, precision: int = 12) -> DataFrame:
    """For each arrival date a sketch of the record ids that arrived: arrival_date
    and sketch, at most a few kilobytes whatever the number of records."""
    return clean.groupBy(F.to_date("Received_At").alias("arrival_date")).agg(F.hll_sketch_agg("Violation_ID", precision).alias("sketch"))


def distinct_ids_any_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct ids between any two arrival dates, both included:
    first_date, last_date and distinct_ids, from the stored sketches alone.

    The sketches of a range are merged as the range grows by a date at a time,
    so each pair of dates costs one merge; the error is about 1.6 percent."""
    first = sketches.select(F.col("arrival_date").alias("first_date"))
    ranges = first.join(sketches, F.col("first_date") <= F.col("arrival_date"))
    growing = Window.partitionBy("first_date").orderBy("arrival_date")
    merged = F.hll_union_agg("sketch").over(growing)
    return ranges.select("first_date", F.col("arrival_date").alias("last_date"), F.hll_sketch_estimate(merged).alias("distinct_ids"))
