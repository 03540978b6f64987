"""CSV sinks and sources, and the line checks against a plain Python reading."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from trafficpulse.functions.csvline import line_problem
from trafficpulse.schema import CSV_HEADER, FEED_COLUMNS, FEED_SCHEMA
from trafficpulse.sources.csv import read_feed_csv, scan_csv, write_csv
from trafficpulse.sources.parquet import write_reports
from trafficpulse.sources.tables import read_csv_lines
from trafficpulse.streaming.jobs import read_landing_csv

# Made-up records with the awkward values a feed carries.
ODD_ROWS = [
    (1, "2025-10-01T08:00:00", "  padded  ", "\tSpeeding", "Car ", "Low"),
    (2, None, "", "Red Light", None, ""),
    (3, "01/10/2025 08:00", 'Quote "inside", and comma', "No Helmet", "Bus", "High"),
    (4, "x", "Mühlbach Str & Élodie Ave", "Speeding ", "n/a", "Medium"),
    (4, "x", "Mühlbach Str & Élodie Ave", "Speeding ", "n/a", "Medium"),
    (None, None, None, None, None, None),
]


def test_write_then_read_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, FEED_SCHEMA)
    write_csv(df.repartition(3), f"{scratch}/out")
    back = scan_csv(spark, f"{scratch}/out", schema=FEED_SCHEMA)
    assert as_multiset(back.collect()) == as_multiset(ODD_ROWS)


def test_write_replaces_earlier_contents(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, FEED_SCHEMA)
    write_csv(df, f"{scratch}/out")
    write_csv(df.limit(1), f"{scratch}/out")
    assert scan_csv(spark, f"{scratch}/out", schema=FEED_SCHEMA).count() == 1


def test_feed_reader_conventions(spark, scratch):
    path = f"{scratch}/in/a.csv"
    os.makedirs(os.path.dirname(path))
    # Made-up delivered file: byte-order mark, CR line ends, a quoted empty
    # field, a short line, a long line, a blank line, a bad id.
    text = (
        "﻿" + CSV_HEADER + "\r\n"
        '1,,"",Speeding,"a,""b""",  pad  \r\n'
        "2.0,t\r\n"
        " 3,a,b,c,d,e,f\r\n"
        "\r\n"
        '"4",2025-10-01T08:00:00,b\r\n'
    )
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = read_feed_csv(spark, f"{scratch}/in").collect()
    assert [tuple(r) for r in rows] == [
        (1, None, "", "Speeding", 'a,"b"', "  pad  "),
        (None, "t", None, None, None, None),
        (None, "a", "b", "c", "d", "e"),
        (4, "2025-10-01T08:00:00", "b", None, None, None),
    ]


def test_header_only_file_and_missing_path(spark, scratch):
    os.makedirs(f"{scratch}/h")
    with open(f"{scratch}/h/a.csv", "w") as fh:
        fh.write(CSV_HEADER + "\n")
    assert read_feed_csv(spark, f"{scratch}/h").count() == 0
    with pytest.raises(Exception):
        read_feed_csv(spark, f"{scratch}/missing").collect()


def _python_problem(line: str) -> str | None:
    """Plain reading of one line, field by field."""
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("﻿") else text
    if text == CSV_HEADER:
        return None
    if text == "":
        return "blank"
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return "bad_quote"
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    break
                value.append(text[j])
                j += 1
            j += 1
            if j < n and text[j] != ",":
                return "bad_quote"
            fields.append("".join(value))
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j])
        if j >= n:
            break
        i = j + 1
    if len(fields) < 6:
        return "too_few_fields"
    if len(fields) > 6:
        return "too_many_fields"
    first = fields[0]
    digits = first[1:] if first[:1] in "+-" else first
    if not (digits.isascii() and digits.isdigit()) or not (-(2**63) <= int(first) < 2**63):
        return "bad_id"
    return None


CRAFTED = [
    CSV_HEADER, "﻿" + CSV_HEADER + "\r", "", "\r", '1,a,"b,c",d,e,f', '1,a,"b""c",d,e,f', '1,a,"b"x,d,e,f',
    '1,a,"unclosed,d,e,f', '1,a,b"c,d,e,f', "1,a,b,c,d", "1,a,b,c,d,e,f", "+12,a,b,c,d,e", "-0,a,b,c,d,e",
    "1.0,a,b,c,d,e", " 1,a,b,c,d,e", "99999999999999999999,a,b,c,d,e", '"7",a,b,c,d,e', '"",a,b,c,d,e',
    ",,,,,", '"a""",b,c,d,e,f', "1,a,b,c,d,e\r",
]


def test_line_checks_match_plain_reading(spark, tiny):
    crafted = spark.createDataFrame([(s,) for s in CRAFTED], "line string")
    stored = read_csv_lines(spark, tiny).select("line")
    rows = crafted.unionByName(stored).select("line", line_problem(F.col("line")).alias("p")).collect()
    mismatches = [(r.line, r.p, _python_problem(r.line)) for r in rows if r.p != _python_problem(r.line)]
    assert mismatches == []


def test_report_rewrite_keeps_sibling_folders(spark, scratch):
    a = spark.createDataFrame([(1, 2)], "k int, count long")
    b = spark.createDataFrame([(3, 4)], "k int, count long")
    write_reports({"first": a, "second": a}, scratch)
    write_reports({"first": b}, scratch)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/first").collect()] == [(3, 4)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/second").collect()] == [(1, 2)]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=[",", '"', "a", "1", "-", " ", "\r", "﻿"], max_size=24), min_size=1,
                max_size=300))
def test_line_checks_on_generated_lines(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(line_problem(F.col("line"))).collect()]
    assert got == [_python_problem(s) for s in lines]


def test_values_with_line_breaks_round_trip(spark, scratch):
    # Made-up values with embedded line breaks and quotes.
    rows = [(1, "a\nb", 'x "y"\r\nz', None, "", " s ")]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    write_csv(df, f"{scratch}/out")
    back = scan_csv(spark, f"{scratch}/out", schema=FEED_SCHEMA, multi_line=True)
    assert [tuple(r) for r in back.collect()] == rows


_value = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00\n\r"),
                                     max_size=12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), _value, _value, _value, _value,
                          _value), min_size=1, max_size=40))
def test_generated_rows_round_trip(spark, rows):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(spark.createDataFrame(rows, FEED_SCHEMA), f"{out}/csv")
    back = scan_csv(spark, f"{out}/csv", schema=FEED_SCHEMA)
    assert as_multiset(back.collect()) == as_multiset(rows)


def test_reader_infers_column_types(spark, scratch):
    # Made-up deliveries: with a day-first time the column stays text, with ISO times alone it is read as times.
    mixed = [(1, "2025-10-27T08:05:00", "Elm St", "Speeding", None, "Low"), (2, "27/10/2025 08:06", None, "NULL", "Car", "High")]
    for name, rows, time_type in (("mixed", mixed, "string"), ("iso", mixed[:1], "timestamp")):
        write_csv(spark.createDataFrame(rows, FEED_SCHEMA), f"{scratch}/{name}")
        found = scan_csv(spark, f"{scratch}/{name}")
        assert found.dtypes == [("Violation_ID", "int"), ("Timestamp", time_type), *[(c, "string") for c in FEED_COLUMNS[2:]]]
    rows = {tuple(r) for r in scan_csv(spark, f"{scratch}/mixed").collect()}
    assert rows == set(mixed)  # an empty field is NULL, the text NULL stays text
    large = [(3_000_000_000, *mixed[0][1:])]
    write_csv(spark.createDataFrame(large, FEED_SCHEMA), f"{scratch}/large")
    assert scan_csv(spark, f"{scratch}/large").dtypes[0] == ("Violation_ID", "bigint")


@pytest.mark.parametrize("read", [lambda spark, folder: read_feed_csv(spark, folder), lambda spark, folder: read_landing_csv(spark, f"{folder}/*/*.csv")],
                         ids=["table", "stream"])
def test_many_small_files_are_listed_in_few_tasks(spark, scratch, read):
    cores = spark.sparkContext.defaultParallelism
    for i in range(40 + cores):  # from 33 paths on, Spark lists them in a job
        os.makedirs(f"{scratch}/landing/{i}")
        with open(f"{scratch}/landing/{i}/a.csv", "w") as f:
            f.write(f"{CSV_HEADER}\n{i},,A,Speeding,Car,Low\n")
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    tracker, group = spark.sparkContext.statusTracker(), f"listing {scratch}"
    spark.sparkContext.setJobGroup(group, "listing")
    try:
        read(spark, f"{scratch}/landing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= cores
