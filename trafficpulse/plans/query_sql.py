"""DuckDB SQL that states what the named queries return, over the same tables
registered as views under their names. The test suite runs each statement
next to the Spark query and compares the rows.

DuckDB differs from Spark in a few places the statements account for: its
day of week starts at 0 on Sunday, its hour() is a BIGINT, its trim() strips
more than spaces unless told which characters, and its strptime accepts
single-digit fields, so each layout is guarded by a whole-text pattern.
"""

from __future__ import annotations

# Clean rows, as the cleaning job produces them.
CLEAN_CTE = """
clean AS (
  SELECT
    Violation_ID,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND Timestamp[1:4] <> '0000'
           THEN try_strptime(Timestamp, '%Y-%m-%dT%H:%M:%S') END,
      CASE WHEN regexp_full_match(Timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                AND Timestamp[7:10] <> '0000'
           THEN try_strptime(Timestamp, '%d/%m/%Y %H:%M') END
    ) AS TIMESTAMP) AS Timestamp,
    CASE WHEN Location IS NULL OR Location IN ('NULL', 'N/A') THEN 'Unknown' ELSE Location END AS Location,
    upper(trim(Violation_Type, ' ')) AS Violation_Type,
    upper(trim(CASE WHEN Vehicle_Type IS NULL OR Vehicle_Type IN ('NULL', 'N/A') THEN 'Unknown'
                    ELSE Vehicle_Type END, ' ')) AS Vehicle_Type,
    Severity,
    Received_At,
    Source_File
  FROM violation_records
  WHERE upper(trim(Violation_Type, ' ')) IN ('SPEEDING', 'RED LIGHT', 'ILLEGAL U-TURN', 'NO HELMET')
)"""

# Clean rows with every time feature; a missing time keeps NULL calendar
# features but counts as a weekday in the last band.
FEATURES_CTE = CLEAN_CTE + """,
feats AS (
  SELECT *,
    CAST(hour(Timestamp) AS INTEGER) AS hour,
    CAST(dayofweek(Timestamp) + 1 AS INTEGER) AS dayofweek,
    strftime(Timestamp, '%a') AS day_name,
    CAST(month(Timestamp) AS INTEGER) AS month,
    CAST(year(Timestamp) AS INTEGER) AS year,
    CASE WHEN Timestamp IS NULL THEN 'Weekday'
         WHEN dayofweek(Timestamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    CASE WHEN Timestamp IS NULL THEN '21:00 - 23:59'
         ELSE printf('%02d:00 - %02d:59', hour(Timestamp) - hour(Timestamp) % 3,
                     hour(Timestamp) - hour(Timestamp) % 3 + 2) END AS time_window
  FROM clean
)"""

CLEAN_VIOLATION_RECORDS_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

CLEAN_PARTITIONED_BY_DATE_SQL = "WITH " + CLEAN_CTE + "\nSELECT *, CAST(Timestamp AS DATE) AS event_date FROM clean"

CALENDAR_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT Violation_ID, Timestamp, hour, dayofweek, day_name, month, year FROM feats"""

PERIOD_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT Violation_ID, dayofweek, day_type, hour, time_window FROM feats"""

SLOT_COUNTS_SQL = "WITH " + FEATURES_CTE + """
SELECT Violation_Type, Location, dayofweek, hour, count(*) AS count FROM feats GROUP BY ALL"""

_PER_HOUR = "SELECT hour, count(*) AS count FROM feats GROUP BY hour"
_PER_DAY = "SELECT dayofweek, day_name, count(*) AS count FROM feats GROUP BY dayofweek, day_name"
_BY_TYPE = "SELECT Violation_Type, count(*) AS count FROM feats GROUP BY Violation_Type"
_PER_LOCATION = "SELECT Location, count(*) AS count FROM feats GROUP BY Location"
_TOP3 = _PER_LOCATION + " ORDER BY count DESC, Location LIMIT 3"
_BY_DAY_TYPE = "SELECT day_type, count(*) AS count FROM feats GROUP BY day_type"
_BY_WINDOW = "SELECT time_window, count(*) AS count FROM feats GROUP BY time_window"
_TYPE_BY_DAY_TYPE = "SELECT Violation_Type, day_type, count(*) AS count FROM feats GROUP BY Violation_Type, day_type"

VIOLATIONS_PER_HOUR_SQL = "WITH " + FEATURES_CTE + "\n" + _PER_HOUR + " ORDER BY hour NULLS FIRST"
VIOLATIONS_PER_DAY_SQL = "WITH " + FEATURES_CTE + "\n" + _PER_DAY + " ORDER BY dayofweek NULLS FIRST"
VIOLATIONS_BY_TYPE_SQL = "WITH " + FEATURES_CTE + "\n" + _BY_TYPE + " ORDER BY count DESC, Violation_Type"
VIOLATIONS_PER_LOCATION_SQL = "WITH " + FEATURES_CTE + "\n" + _PER_LOCATION + " ORDER BY count DESC, Location"
TOP_3_LOCATIONS_SQL = "WITH " + FEATURES_CTE + "\n" + _TOP3
VIOLATIONS_BY_DAY_TYPE_SQL = "WITH " + FEATURES_CTE + "\n" + _BY_DAY_TYPE + " ORDER BY count DESC"
VIOLATIONS_BY_WINDOW_SQL = "WITH " + FEATURES_CTE + "\n" + _BY_WINDOW + " ORDER BY time_window"
TYPE_BY_DAY_TYPE_SQL = "WITH " + FEATURES_CTE + "\n" + _TYPE_BY_DAY_TYPE + " ORDER BY Violation_Type, count DESC"

# Offence x hour, one column per hour 0-23 and one for a missing time.
VIOLATIONS_CROSSTAB_SQL = "WITH " + FEATURES_CTE + "\nSELECT Violation_Type AS Violation_Type_hour, " + ", ".join(
    [f'CAST(count(*) FILTER (WHERE hour = {h}) AS BIGINT) AS "{h}"' for h in range(24)]
    + ['CAST(count(*) FILTER (WHERE hour IS NULL) AS BIGINT) AS "null"']
) + " FROM feats GROUP BY Violation_Type"

_PATTERN_LONG = f"""
SELECT 'violations_per_hour' AS report, CAST(hour AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2, count
  FROM ({_PER_HOUR})
UNION ALL
SELECT 'violations_per_day', CAST(dayofweek AS VARCHAR), day_name, count FROM ({_PER_DAY})
UNION ALL
SELECT 'violations_by_type', Violation_Type, NULL, count FROM ({_BY_TYPE})
UNION ALL
SELECT 'violations_crosstab', t.Violation_Type, h.name, coalesce(c.count, 0)
  FROM (SELECT DISTINCT Violation_Type FROM feats) t
  CROSS JOIN (SELECT DISTINCT hour, coalesce(CAST(hour AS VARCHAR), 'null') AS name FROM feats) h
  LEFT JOIN (SELECT Violation_Type, hour, count(*) AS count FROM feats GROUP BY ALL) c
    ON c.Violation_Type = t.Violation_Type AND c.hour IS NOT DISTINCT FROM h.hour
UNION ALL
SELECT 'violations_per_location', Location, NULL, count FROM ({_PER_LOCATION})
UNION ALL
SELECT 'top_3_locations', Location, NULL, count FROM ({_TOP3})"""

_PERIOD_LONG = f"""
SELECT 'violations_by_day_type' AS report, day_type AS key1, CAST(NULL AS VARCHAR) AS key2, count
  FROM ({_BY_DAY_TYPE})
UNION ALL
SELECT 'violations_by_window', time_window, NULL, count FROM ({_BY_WINDOW})
UNION ALL
SELECT 'type_by_day_type', Violation_Type, day_type, count FROM ({_TYPE_BY_DAY_TYPE})"""

PATTERN_REPORTS_LONG_SQL = "WITH " + FEATURES_CTE + "\n" + _PATTERN_LONG
PERIOD_REPORTS_LONG_SQL = "WITH " + FEATURES_CTE + "\n" + _PERIOD_LONG
NINE_REPORTS_LONG_SQL = "WITH " + FEATURES_CTE + "\n" + _PATTERN_LONG + "\nUNION ALL\n" + _PERIOD_LONG

VIOLATIONS_BY_VEHICLE_SQL = "WITH " + CLEAN_CTE + """
SELECT Vehicle_Type, count(*) AS count FROM clean GROUP BY Vehicle_Type ORDER BY count DESC, Vehicle_Type"""

SEVERITY_BY_TYPE_SQL = "WITH " + CLEAN_CTE + """
SELECT Violation_Type, Severity, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY Violation_Type) AS share
FROM clean GROUP BY Violation_Type, Severity"""

LOCATION_HOUR_GRID_SQL = "WITH " + FEATURES_CTE + """
SELECT Location, hour, count(*) AS count FROM feats GROUP BY Location, hour"""

WEEK_HOUR_GRID_SQL = "WITH " + FEATURES_CTE + """
SELECT dayofweek, hour, count(*) AS count FROM feats WHERE Timestamp IS NOT NULL GROUP BY dayofweek, hour"""

MONTH_YEAR_COUNTS_SQL = "WITH " + FEATURES_CTE + """
SELECT year, month, count(*) AS count FROM feats GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST"""

_DAILY = """
SELECT CAST(Timestamp AS DATE) AS event_date,
       CASE WHEN dayofweek(CAST(Timestamp AS DATE)) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS count
FROM clean WHERE Timestamp IS NOT NULL GROUP BY 1, 2"""

DAILY_VIOLATION_COUNTS_SQL = "WITH " + CLEAN_CTE + "\n" + _DAILY + " ORDER BY event_date"

AVERAGE_PER_DAY_TYPE_SQL = "WITH " + CLEAN_CTE + f""", daily AS ({_DAILY})
SELECT day_type, count(*) AS days, CAST(sum(count) AS BIGINT) AS total, sum(count) / count(*) AS average_per_day
FROM daily GROUP BY day_type"""

HOURLY_SHARE_BY_DAY_TYPE_SQL = "WITH " + FEATURES_CTE + """
SELECT day_type, hour, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY day_type) AS share
FROM feats WHERE Timestamp IS NOT NULL GROUP BY day_type, hour"""

LOCATION_FIRST_LAST_SEEN_SQL = "WITH " + CLEAN_CTE + """
SELECT Location, count(*) AS rows, min(Timestamp) AS first_seen, max(Timestamp) AS last_seen,
       count(DISTINCT CAST(Timestamp AS DATE)) AS active_dates
FROM clean GROUP BY Location"""

TOP_LOCATIONS_PER_TYPE_SQL = "WITH " + CLEAN_CTE + """,
pairs AS (SELECT Violation_Type, Location, count(*) AS count FROM clean GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY Violation_Type ORDER BY count DESC, Location) AS INTEGER) AS rank
           FROM pairs)
SELECT Violation_Type, rank, Location, count FROM ranked WHERE rank <= 3"""

TOP_TYPES_PER_LOCATION_SQL = "WITH " + CLEAN_CTE + """,
pairs AS (SELECT Location, Violation_Type, count(*) AS count FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Location ORDER BY count DESC, Violation_Type) AS r,
                  sum(count) OVER (PARTITION BY Location) AS total FROM pairs)
SELECT Location, Violation_Type, count, count / total AS share FROM ranked WHERE r = 1"""

TOP_LOCATIONS_PER_WINDOW_SQL = "WITH " + FEATURES_CTE + """,
pairs AS (SELECT time_window, Location, count(*) AS count FROM feats GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY time_window ORDER BY count DESC, Location) AS INTEGER) AS rank
           FROM pairs)
SELECT time_window, rank, Location, count FROM ranked WHERE rank <= 3"""

PEAK_HOUR_PER_LOCATION_SQL = "WITH " + FEATURES_CTE + """,
per_hour AS (SELECT Location, hour, count(*) AS count FROM feats WHERE Timestamp IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Location ORDER BY count DESC, hour) AS r,
                  sum(count) OVER (PARTITION BY Location) AS rows FROM per_hour)
SELECT Location, CAST(rows AS BIGINT) AS rows, hour AS peak_hour, count AS peak_count, count / rows AS peak_share
FROM ranked WHERE r = 1"""

ROLLING_7DAY_LOCATION_COUNTS_SQL = "WITH " + CLEAN_CTE + """,
daily AS (SELECT Location, CAST(Timestamp AS DATE) AS event_date, count(*) AS day_count
          FROM clean WHERE Timestamp IS NOT NULL GROUP BY ALL)
SELECT Location, event_date, day_count,
       CAST(sum(day_count) OVER (PARTITION BY Location ORDER BY event_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7day
FROM daily"""

LOCATION_HOUR_ANOMALIES_SQL = "WITH " + FEATURES_CTE + """,
span AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-10-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
ndates AS (SELECT dayofweek(d) + 1 AS dow, count(*) AS n FROM span GROUP BY 1),
cells AS (SELECT Location, CAST(Timestamp AS DATE) AS event_date, hour, count(*) AS count
          FROM feats WHERE Timestamp IS NOT NULL
            AND CAST(Timestamp AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY ALL),
slots AS (SELECT c.Location, dayofweek(c.event_date) + 1 AS dow, c.hour,
                 sum(c.count) / max(n.n) AS mean,
                 sqrt(greatest(sum(c.count * c.count) / max(n.n) - pow(sum(c.count) / max(n.n), 2), 0)) AS stddev
          FROM cells c JOIN ndates n ON n.dow = dayofweek(c.event_date) + 1 GROUP BY 1, 2, 3)
SELECT c.Location, c.event_date, c.hour, c.count, s.mean, s.stddev
FROM cells c JOIN slots s ON s.Location = c.Location AND s.dow = dayofweek(c.event_date) + 1 AND s.hour = c.hour
WHERE c.count > s.mean + 3 * s.stddev AND c.count >= 5"""

# Raw-row flags shared by the audit and the quality reports.
_RAW_FLAGS = """
flags AS (
  SELECT *,
    upper(trim(Violation_Type, ' ')) IN ('SPEEDING', 'RED LIGHT', 'ILLEGAL U-TURN', 'NO HELMET') AS kept0,
    regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND Timestamp[1:4] <> '0000' AND try_strptime(Timestamp, '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS iso0,
    regexp_full_match(Timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      AND Timestamp[7:10] <> '0000' AND try_strptime(Timestamp, '%d/%m/%Y %H:%M') IS NOT NULL AS day_first0
  FROM violation_records
),
f AS (SELECT *, coalesce(kept0, false) AS kept, coalesce(iso0, false) AS iso,
             coalesce(day_first0, false) AS day_first FROM flags)"""

CLEANING_AUDIT_SQL = "WITH " + _RAW_FLAGS + """
SELECT measure, CAST(rows AS BIGINT) AS rows FROM (
  SELECT
    count(*) AS input_rows,
    count(*) FILTER (WHERE kept) AS kept_rows,
    count(*) FILTER (WHERE NOT kept) AS dropped_rows,
    count(*) FILTER (WHERE kept AND (Location IS NULL OR Location IN ('NULL', 'N/A'))) AS location_filled,
    count(*) FILTER (WHERE kept AND (Vehicle_Type IS NULL OR Vehicle_Type IN ('NULL', 'N/A'))) AS vehicle_filled,
    count(*) FILTER (WHERE kept AND NOT (Vehicle_Type IS NULL OR Vehicle_Type IN ('NULL', 'N/A'))
                     AND upper(trim(Vehicle_Type, ' ')) <> Vehicle_Type) AS vehicle_reshaped,
    count(*) FILTER (WHERE kept AND NOT iso AND day_first) AS time_day_first,
    count(*) FILTER (WHERE kept AND Timestamp IS NOT NULL AND NOT iso AND NOT day_first) AS time_unparsed,
    count(*) FILTER (WHERE kept AND Timestamp IS NULL) AS time_missing
  FROM f
) UNPIVOT (rows FOR measure IN (input_rows, kept_rows, dropped_rows, location_filled, vehicle_filled,
                                vehicle_reshaped, time_day_first, time_unparsed, time_missing))"""

QUARANTINE_REJECTED_ROWS_SQL = """
SELECT *, CASE WHEN Violation_Type IS NULL OR trim(Violation_Type, ' ') = '' THEN 'missing_offence'
               ELSE 'unknown_offence' END AS reason
FROM violation_records
WHERE NOT coalesce(upper(trim(Violation_Type, ' ')) IN ('SPEEDING', 'RED LIGHT', 'ILLEGAL U-TURN', 'NO HELMET'), false)"""

SOURCE_FILE_SUMMARY_SQL = "WITH " + _RAW_FLAGS + """
SELECT Source_File, count(*) AS rows, count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE NOT kept) AS dropped,
       count(*) FILTER (WHERE kept AND NOT iso AND NOT day_first) AS null_time,
       count(DISTINCT Violation_ID) AS distinct_ids,
       min(Received_At) AS first_received, max(Received_At) AS last_received
FROM f GROUP BY Source_File"""

TIMESTAMP_FORMAT_SHARES_SQL = "WITH " + _RAW_FLAGS + """,
fmt AS (SELECT CASE WHEN Timestamp IS NULL THEN 'missing' WHEN iso THEN 'iso' WHEN day_first THEN 'day_first'
                    ELSE 'unparsed' END AS format FROM f)
SELECT format, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM fmt GROUP BY format"""

DISTINCT_VALUES_PROFILE_SQL = """
SELECT 'Location' AS column_name, Location AS value, count(*) AS rows FROM violation_records GROUP BY 2
UNION ALL SELECT 'Violation_Type', Violation_Type, count(*) FROM violation_records GROUP BY 2
UNION ALL SELECT 'Vehicle_Type', Vehicle_Type, count(*) FROM violation_records GROUP BY 2
UNION ALL SELECT 'Severity', Severity, count(*) FROM violation_records GROUP BY 2"""

OFFENCE_SPELLING_MAP_SQL = """
SELECT Violation_Type AS raw_value, upper(trim(Violation_Type, ' ')) AS normalized,
       coalesce(upper(trim(Violation_Type, ' ')) IN ('SPEEDING', 'RED LIGHT', 'ILLEGAL U-TURN', 'NO HELMET'), false)
         AS valid,
       count(*) AS rows
FROM violation_records GROUP BY Violation_Type"""

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM violation_records"

DUPLICATE_VIOLATION_IDS_SQL = """
WITH per_row AS (SELECT *, count(*) AS n FROM violation_records GROUP BY ALL),
contents AS (SELECT DISTINCT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type, Severity FROM violation_records),
per_id AS (SELECT Violation_ID, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
                  max(Received_At) AS last_received FROM per_row GROUP BY Violation_ID)
SELECT p.Violation_ID, p.rows, p.distinct_rows,
       (SELECT count(*) FROM contents c WHERE c.Violation_ID = p.Violation_ID) > 1 AS corrected,
       p.last_received
FROM per_id p WHERE p.rows >= 2"""

LATE_ARRIVAL_PROFILE_SQL = "WITH " + CLEAN_CTE + """,
d AS (SELECT epoch_us(Received_At) - epoch_us(Timestamp) AS us FROM clean WHERE Timestamp IS NOT NULL)
SELECT CASE WHEN us < 0 THEN 'negative' WHEN us < 300000000 THEN '0-5m' WHEN us < 3600000000 THEN '5m-1h'
            WHEN us < 86400000000 THEN '1h-1d' WHEN us < 604800000000 THEN '1d-7d' ELSE '7d+' END AS delay_band,
       count(*) AS rows, CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1"""

HEAVY_HITTER_LOCATIONS_SQL = "WITH " + CLEAN_CTE + """,
per AS (SELECT Location, count(*) AS est_count FROM clean GROUP BY Location)
SELECT Location, est_count FROM per WHERE est_count >= 0.01 * (SELECT sum(est_count) FROM per)"""

WRITE_VIOLATION_CSV_SQL = """
SELECT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type, Severity FROM violation_records"""

EVENT_HOUR_WINDOWS_SQL = "WITH " + CLEAN_CTE + """
SELECT date_trunc('hour', Timestamp) AS window_start, date_trunc('hour', Timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM clean WHERE Timestamp IS NOT NULL GROUP BY 1, 2"""

_CONTENT_DESC = ("Timestamp DESC NULLS LAST, Location DESC NULLS LAST, Violation_Type DESC NULLS LAST, "
                 "Vehicle_Type DESC NULLS LAST, Severity DESC NULLS LAST")

LATEST_RECORD_PER_ID_SQL = "WITH " + CLEAN_CTE + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY Violation_ID
                                        ORDER BY Received_At DESC, {_CONTENT_DESC}, Source_File DESC) AS r
           FROM clean)
SELECT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type, Severity, Received_At, Source_File
FROM ranked WHERE r = 1"""

# Clean rows of which each id has only its latest.
LATEST_CTE = CLEAN_CTE.replace("clean AS", "arrived AS", 1) + f""",
clean AS (SELECT * FROM arrived QUALIFY row_number() OVER (PARTITION BY Violation_ID
                                                       ORDER BY Received_At DESC, {_CONTENT_DESC}, Source_File DESC) = 1)"""

CORRECTED_REPORTS_LONG_SQL = NINE_REPORTS_LONG_SQL.replace(CLEAN_CTE, LATEST_CTE)

UPSERT_CLEAN_BY_ID_SQL = "WITH " + CLEAN_CTE + f""",
batches AS (SELECT Source_File, min(Received_At) AS batch_start FROM violation_records GROUP BY Source_File),
ranked AS (SELECT c.*, row_number() OVER (PARTITION BY Violation_ID
                                          ORDER BY Received_At DESC, b.batch_start DESC, c.Source_File DESC,
                                                   {_CONTENT_DESC}) AS r
           FROM clean c JOIN batches b ON b.Source_File = c.Source_File)
SELECT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type, Severity, Received_At, Source_File
FROM ranked WHERE r = 1"""

FIRST_ARRIVAL_PER_ID_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY Violation_ID
                                             ORDER BY Received_At, Timestamp NULLS FIRST, Location NULLS FIRST,
                                                      Violation_Type NULLS FIRST, Vehicle_Type NULLS FIRST,
                                                      Severity NULLS FIRST, Source_File) AS r
                FROM violation_records)
SELECT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type, Severity, Received_At, Source_File
FROM ranked WHERE r = 1"""

# Malformed delivered lines. An unquoted field is empty or starts with
# anything but a quote; a quoted field runs to its closing quote.
CSV_MALFORMED_LINES_SQL = """
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') AS t
  FROM violation_csv_lines
),
c AS (
  SELECT *,
    regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS well,
    regexp_replace(t, '(^|,)"(?:[^"]|"")*"', '\\1', 'g') AS bare,
    regexp_extract(t, '^("(?:[^"]|"")*"|[^,]*)', 1) AS f0
  FROM l
),
d AS (
  SELECT *,
    length(bare) - length(replace(bare, ',', '')) + 1 AS n,
    CASE WHEN starts_with(f0, '"') THEN replace(f0[2:-2], '""', '"') ELSE f0 END AS id_text
  FROM c
)
SELECT file_name, line_no, line,
  CASE WHEN t = 'Violation_ID,Timestamp,Location,Violation_Type,Vehicle_Type,Severity' THEN NULL
       WHEN t = '' THEN 'blank'
       WHEN NOT well THEN 'bad_quote'
       WHEN n < 6 THEN 'too_few_fields'
       WHEN n > 6 THEN 'too_many_fields'
       WHEN NOT (regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL) THEN 'bad_id'
  END AS problem
FROM d
WHERE problem IS NOT NULL"""

WEEKLY_OFFENCE_TREND_SQL = "WITH " + CLEAN_CTE + """,
weekly AS (SELECT Violation_Type, CAST(date_trunc('week', Timestamp) AS DATE) AS week_start, count(*) AS count
           FROM clean WHERE Timestamp IS NOT NULL GROUP BY ALL)
SELECT Violation_Type, week_start, count,
       CAST(coalesce(sum(count) OVER (PARTITION BY Violation_Type ORDER BY week_start
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0) AS BIGINT) AS previous_count,
       count - CAST(coalesce(sum(count) OVER (PARTITION BY Violation_Type ORDER BY week_start
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0) AS BIGINT) AS change
FROM weekly"""

PREVIEW_ROWS_SQL = "WITH " + CLEAN_CTE + """
SELECT * FROM clean
ORDER BY Violation_ID, Received_At, Timestamp NULLS FIRST, Location NULLS FIRST, Violation_Type NULLS FIRST,
         Vehicle_Type NULLS FIRST, Severity NULLS FIRST, Source_File
LIMIT 10"""

FORECAST_BACKTEST_SQL = "WITH " + CLEAN_CTE + """,
timed AS (
  SELECT Location, CAST(Timestamp AS DATE) AS d, hour(Timestamp) AS h, count(*) AS n
  FROM clean
  WHERE Timestamp IS NOT NULL AND (Received_At IS NULL OR Timestamp <= Received_At)
  GROUP BY ALL
),
weeks AS (
  SELECT CAST(l - CAST(7 * k + 6 AS INTEGER) AS DATE) AS week_start
  FROM (SELECT max(d) AS l, unnest(range(0, (max(d) - min(d)) // 7 + 1)) AS k FROM timed)
),
tested AS (
  SELECT week_start FROM weeks JOIN (SELECT DISTINCT d FROM timed) ON d >= week_start - 28 AND d < week_start
  GROUP BY week_start HAVING count(*) = 28
),
cells AS (
  SELECT week_start, Location, d, h, n AS actual, 0 AS expected
  FROM tested JOIN timed ON d >= week_start AND d < week_start + 7
  UNION ALL
  SELECT week_start, Location, d + CAST(back AS INTEGER), h, 0, n
  FROM tested, (VALUES (7), (14), (21), (28)) AS b(back) JOIN timed ON d + back >= week_start AND d + back < week_start + 7
),
hours AS (
  SELECT week_start, Location, sum(actual) AS actual, sum(expected) / 4.0 AS expected FROM cells
  GROUP BY week_start, Location, d, h
)
SELECT Location, week_start, CAST(sum(expected) AS DOUBLE) AS expected_total, CAST(sum(actual) AS BIGINT) AS actual_total,
       CAST(sum(abs(expected - actual)) AS DOUBLE) AS absolute_error
FROM hours GROUP BY Location, week_start"""

RECORD_VERSION_HISTORY_SQL = "WITH " + CLEAN_CTE + f""",
moments AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY Violation_ID, Received_At ORDER BY {_CONTENT_DESC}) = 1
),
marked AS (
  SELECT *, row(Timestamp, Location, Violation_Type, Vehicle_Type, Severity) AS content,
         row_number() OVER w AS n, lag(content) OVER w AS earlier
  FROM moments WINDOW w AS (PARTITION BY Violation_ID ORDER BY Received_At NULLS FIRST)
)
SELECT Violation_ID, CAST(row_number() OVER w AS INTEGER) AS version, Received_At AS valid_from,
       lead(Received_At) OVER w AS valid_to, Timestamp, Location, Violation_Type, Vehicle_Type, Severity
FROM marked WHERE n = 1 OR content IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY Violation_ID ORDER BY Received_At NULLS FIRST)"""

CORRECTION_MATCHES_SQL = "WITH " + CLEAN_CTE + """,
moments AS (
  SELECT Violation_ID, Received_At, Violation_Type, Severity FROM clean
  QUALIFY row_number() OVER (PARTITION BY Violation_ID, Received_At ORDER BY Violation_Type DESC, Severity DESC NULLS LAST) = 1
),
paired AS (
  SELECT Violation_ID, lag(Received_At) OVER w AS replaced_at, Received_At AS corrected_at, lag(Violation_Type) OVER w AS old_type,
         lag(Severity) OVER w AS old_severity, Violation_Type AS new_type, Severity AS new_severity
  FROM moments WINDOW w AS (PARTITION BY Violation_ID ORDER BY Received_At)
)
SELECT * FROM paired
WHERE corrected_at - INTERVAL 7 DAY <= replaced_at AND (old_type <> new_type OR old_severity IS DISTINCT FROM new_severity)"""

MERGE_LOCATION_NAMES_SQL = "WITH " + CLEAN_CTE + """,
named AS (
  SELECT Location, list_sort(string_split(lower(trim(Location, ' ')), ' & ')) AS site, count(*) AS rows
  FROM clean GROUP BY ALL
)
SELECT Location, first_value(Location) OVER (PARTITION BY site ORDER BY rows DESC, Location) AS site_name,
       rows, CAST(sum(rows) OVER (PARTITION BY site) AS BIGINT) AS site_rows
FROM named"""

REPAIR_EVENT_TIMES_SQL = "WITH " + CLEAN_CTE.replace("    Severity,\n", "    Severity, trim(violation_records.Timestamp, ' ') AS t,\n") + """,
slashed AS (
  SELECT *, regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}:[0-9]{2})$', ['a', 'b', 'y', 'h']) AS p,
         regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?([.][0-9]+)?Z?$', ['d', 'm', 's', 'f']) AS i
  FROM clean
),
readings AS (
  SELECT *, if(length(p.y) = 2, '20' || p.y, p.y) AS y,
         list_filter([
           try_strptime(i.d || ' ' || i.m || if(i.s = '', ':00', i.s), '%Y-%m-%d %H:%M:%S'),
           try_strptime(p.a || '/' || p.b || '/' || y || ' ' || p.h, '%d/%m/%Y %H:%M'),
           try_strptime(p.a || '/' || p.b || '/' || y || ' ' || p.h, '%m/%d/%Y %H:%M')
         ], lambda r: r IS NOT NULL AND NOT (i.s = '' AND i.f <> '') AND year(r) > 0) AS all_
  FROM slashed
),
repaired AS (
  SELECT *, coalesce(list_max(list_filter(all_, lambda r: r <= Received_At)), list_min(all_)) AS r FROM readings
)
SELECT Violation_ID, CAST(r AS TIMESTAMP) AS Timestamp, Location, Violation_Type, Vehicle_Type, Severity, Received_At, Source_File,
       CASE WHEN r IS NULL THEN 'unreadable' WHEN Timestamp IS NULL THEN 'recovered' WHEN r = Timestamp THEN 'kept'
            ELSE 'corrected' END AS time_outcome
FROM repaired"""


LOCATION_BURSTS_SQL = "WITH " + LATEST_CTE + """,
timed AS (
  SELECT Location, Timestamp AS t, count(*) OVER (PARTITION BY Location) AS n FROM clean
  WHERE Timestamp >= '2025-10-01' AND Timestamp < '2026-01-01'
),
gaps AS (
  SELECT *, CAST(epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY Location ORDER BY t)) AS HUGEINT) * n * 10
            <= CAST(92 AS HUGEINT) * 86400000000 AS near
  FROM timed
),
spells AS (
  SELECT *, sum(CASE WHEN near THEN 0 ELSE 1 END) OVER (PARTITION BY Location ORDER BY t ROWS UNBOUNDED PRECEDING) AS spell
  FROM (SELECT *, row_number() OVER (PARTITION BY Location ORDER BY t, coalesce(near, false)) AS r FROM gaps)
)
SELECT Location, min(t) AS burst_start, max(t) AS burst_end, count(*) AS count
FROM spells GROUP BY Location, spell HAVING count(*) >= 5"""

# Spellings folded and compared with every offence, row by row.
_RESPELLED_CTES = """folded AS (
  SELECT *, upper(trim(regexp_replace(Violation_Type, '[\\t-\\r\\x1c-\\x20\\x{85}\\p{Z}]+', ' ', 'g'), ' ')) AS f FROM violation_records
),
repaired AS (
  SELECT * EXCLUDE f, (SELECT min(o) FROM (VALUES ('SPEEDING'), ('RED LIGHT'), ('ILLEGAL U-TURN'), ('NO HELMET')) AS v(o)
                       WHERE levenshtein(f, o) <= 2) AS offence
  FROM folded
)"""

OFFENCE_SPELLING_REPAIR_SQL = "WITH " + CLEAN_CTE.replace(
    "FROM violation_records\n  WHERE upper(trim(Violation_Type, ' ')) IN", "FROM repaired\n  WHERE offence IN"
).replace("upper(trim(Violation_Type, ' ')) AS Violation_Type", "offence AS Violation_Type").replace(
    "    Source_File\n", """    Source_File,
    CASE WHEN upper(trim(Violation_Type, ' ')) IN ('SPEEDING', 'RED LIGHT', 'ILLEGAL U-TURN', 'NO HELMET')
         THEN 'kept' ELSE 'repaired' END AS type_outcome\n"""
).replace("clean AS (", _RESPELLED_CTES + ",\nclean AS (", 1) + "\nSELECT * FROM clean"

# Offences, then times, then the latest version, then the names of sites.
CURATED_CTE = _RESPELLED_CTES + """,
respelled AS (SELECT * EXCLUDE offence REPLACE (offence AS Violation_Type) FROM repaired WHERE offence IS NOT NULL),
retimed AS (""" + REPAIR_EVENT_TIMES_SQL.replace("violation_records", "respelled") + f"""),
newest AS (SELECT * EXCLUDE time_outcome FROM retimed
           QUALIFY row_number() OVER (PARTITION BY Violation_ID ORDER BY Received_At DESC, {_CONTENT_DESC}, Source_File DESC) = 1),
sites AS (""" + MERGE_LOCATION_NAMES_SQL.replace(CLEAN_CTE, "clean AS (FROM newest)") + """),
clean AS (SELECT newest.* REPLACE (site_name AS Location) FROM newest JOIN sites ON sites.Location = newest.Location)"""

CURATED_REPORTS_LONG_SQL = NINE_REPORTS_LONG_SQL.replace(CLEAN_CTE, CURATED_CTE)

# Every hour of every silence meets the usual rate of its hour of the week.
LOCATION_OUTAGES_SQL = "WITH " + LATEST_CTE + """,
timed AS (SELECT Location, Timestamp AS t FROM clean WHERE Timestamp >= '2025-10-01' AND Timestamp < '2026-01-01'),
dates AS (SELECT dayofweek(d) AS day, count(*) AS n FROM range(TIMESTAMP '2025-10-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) AS r(d) GROUP BY 1),
rates AS (
  SELECT Location, day, hour(t) AS h, count(*) / any_value(n) AS rate
  FROM timed JOIN dates ON day = dayofweek(t) GROUP BY ALL
),
silences AS (
  SELECT Location, t AS a, lead(t, 1, TIMESTAMP '2026-01-01') OVER (PARTITION BY Location ORDER BY t) AS b FROM timed
  UNION ALL
  SELECT Location, TIMESTAMP '2025-10-01', min(t) FROM timed GROUP BY Location
),
hours AS (SELECT *, unnest(range(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS start FROM silences WHERE a < b)
SELECT Location, a AS silence_start, b AS silence_end,
       sum(rate * (epoch_us(least(b, start + INTERVAL 1 HOUR)) - epoch_us(greatest(a, start))) / 3600000000) AS expected
FROM hours JOIN rates USING (Location) WHERE day = dayofweek(start) AND h = hour(start)
GROUP BY ALL HAVING round(expected, 9) >= 8"""
