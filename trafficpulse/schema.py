"""Schemas and the fixed vocabulary of the offence feed.

Every value here defines what a clean row means, so cleaning, validation,
reports and their SQL checks all read them from this one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a delivered record, in feed order.
FEED_COLUMNS = ["Violation_ID", "Timestamp", "Location", "Violation_Type", "Vehicle_Type", "Severity"]

# Feed columns as delivered: a 64-bit id and five untouched text fields.
FEED_SCHEMA = T.StructType(
    [T.StructField("Violation_ID", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FEED_COLUMNS[1:]]
)

# The landed table adds arrival time (no zone) and the landing file.
RAW_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [T.StructField("Received_At", T.TimestampNTZType()), T.StructField("Source_File", T.StringType())]
)

# The four offences that validation keeps, in their normalized spelling.
VALID_OFFENCES = ("SPEEDING", "RED LIGHT", "ILLEGAL U-TURN", "NO HELMET")

# White space of any kind: ASCII controls and separators, next line, and Unicode's spaces.
ANY_SPACES = r"[\t-\r\x1c-\x20\x{85}\p{Z}]+"

# Exact strings (besides NULL) that mean "missing" in Location and Vehicle_Type.
MISSING_SENTINELS = ("NULL", "N/A")

# Value written in place of a missing Location or Vehicle_Type.
FILL_VALUE = "Unknown"

# Accepted event-time layouts, tried in this order.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"
TIME_FORMATS = (ISO_FORMAT, DAY_FIRST_FORMAT)

# Whole-text shapes of the two layouts: two-digit fields and a four-digit year
# from 0001 (the calendar has no year zero).
ISO_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}\z"

# Wider layouts that repairing reads: ISO with optional seconds, fraction and Z;
# slash dates with one- or two-digit fields and a two- or four-digit year.
LOOSE_ISO_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?Z?\z"
SLASH_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/((?!0000)[0-9]{4}|[0-9]{2}) [0-9]{1,2}:[0-5][0-9]\z"

# Day-of-week numbers (1 = Sunday ... 7 = Saturday) that make a weekend.
WEEKEND_DAYS = (1, 7)
WEEKDAY_LABEL = "Weekday"
WEEKEND_LABEL = "Weekend"

# Short day names by day-of-week number, Sunday first (Spark's pattern "E").
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# Labels the period reports give rows without a parsed time: such rows
# count as weekday rows in the last band of the day.
NULL_TIME_DAY_TYPE = WEEKDAY_LABEL
NULL_TIME_WINDOW = "21:00 - 23:59"

# Header line of a delivered CSV file.
CSV_HEADER = ",".join(FEED_COLUMNS)

# Clean table column order.
CLEAN_COLUMNS = FEED_COLUMNS + ["Received_At", "Source_File"]
