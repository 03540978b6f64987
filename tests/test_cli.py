"""The command-line entry runs jobs between the locations it is given."""

from __future__ import annotations

import os

from tests.conftest import as_multiset
from trafficpulse.__main__ import main
from trafficpulse.operators.clean import clean_violations
from trafficpulse.operators.reports import PATTERN_REPORTS, PERIOD_REPORTS
from trafficpulse.plans.jobs import read_raw
from trafficpulse.sources.tables import table_path


def test_clean_then_reports(spark, tiny, scratch):
    raw = table_path(tiny, "violation_records")
    assert main(["clean", raw, f"{scratch}/clean"]) == 0
    stored = spark.read.parquet(f"{scratch}/clean")
    assert as_multiset(stored.collect()) == as_multiset(clean_violations(read_raw(spark, raw)).collect())
    assert main(["period-reports", f"{scratch}/clean", f"{scratch}/reports"]) == 0
    assert main(["pattern-reports", f"{scratch}/clean", f"{scratch}/reports"]) == 0
    by_window = spark.read.parquet(f"{scratch}/reports/violations_by_window")
    per_hour = spark.read.parquet(f"{scratch}/reports/violations_per_hour")
    assert by_window.groupBy().sum("count").first()[0] == stored.count()
    assert per_hour.groupBy().sum("count").first()[0] == stored.count()


def test_stream_until_drained(spark, tiny, scratch):
    raw = spark.read.parquet(table_path(tiny, "violation_records"))
    raw.repartition(3).write.parquet(f"{scratch}/landing")
    assert main(["stream-clean", f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", "--until-drained"]) == 0
    stored = spark.read.parquet(f"{scratch}/out")
    assert as_multiset(stored.collect()) == as_multiset(clean_violations(raw).collect())


def test_nine_reports_job_writes_clean_table_and_nine_folders(spark, tiny, scratch):
    assert main(["nine-reports", table_path(tiny, "violation_records"), f"{scratch}/clean", f"{scratch}/reports"]) == 0
    folders = {name for name in os.listdir(f"{scratch}/reports") if not name.startswith(("_", "."))}
    assert folders == set(PATTERN_REPORTS) | set(PERIOD_REPORTS)
    clean_rows = spark.read.parquet(f"{scratch}/clean").count()
    for name in folders - {"violations_crosstab", "top_3_locations"}:
        assert spark.read.parquet(f"{scratch}/reports/{name}").groupBy().sum("count").first()[0] == clean_rows
