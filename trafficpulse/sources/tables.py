"""Readers for the feed's stored tables, one Parquet table per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_violation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed: one row per delivered record, raw text kept."""
    return read_table(spark, tables_dir, "violation_records")


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of delivered CSV files: (file_name, line_no, line)."""
    return read_table(spark, tables_dir, "violation_csv_lines")


def read_value_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted value pools for synthetic dirty records: (pool, value, weight)."""
    return read_table(spark, tables_dir, "value_pools")
