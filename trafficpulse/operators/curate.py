"""The curated table: every usable row of the feed, one per record, with all repairs applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.operators.clean import repair_event_times, respell_offences
from trafficpulse.operators.quality import latest_record_per_id, merge_location_names


def repaired_records(raw: DataFrame) -> DataFrame:
    """The latest version of each record, its offence and event time repaired.

    Offences come first, since the rows that they recover have times to repair
    and may be the latest version of their record."""
    respelled = respell_offences(raw).select(*raw.columns)
    return latest_record_per_id(repair_event_times(respelled))


def name_sites(records: DataFrame) -> DataFrame:
    """The records with one location name for all spellings of a site.

    Only the spellings that change are joined, a small part of all names; a
    busy site under its usual name matches none of them."""
    names = merge_location_names(records).where("site_name <> Location").select("Location", "site_name")
    named = records.join(names, "Location", "left").withColumn("Location", F.coalesce("site_name", "Location"))
    return named.select(*records.columns)
