"""Readers and writers: the stored feed tables, CSV files and Parquet tables."""

from trafficpulse.sources.csv import read_feed_csv, scan_csv, write_csv
from trafficpulse.sources.parquet import preview, report_path, scan_parquet, write_parquet, write_reports
from trafficpulse.sources.tables import read_csv_lines, read_table, read_value_pools, read_violation_records

__all__ = [
    "preview",
    "read_csv_lines",
    "read_feed_csv",
    "read_table",
    "read_value_pools",
    "read_violation_records",
    "report_path",
    "scan_csv",
    "scan_parquet",
    "write_csv",
    "write_parquet",
    "write_reports",
]
