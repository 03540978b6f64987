"""Parquet sources and sinks for clean tables and reports."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table with the schema kept in its footers."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Store a table, by default replacing earlier contents of ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a stage as a DataFrame; deterministic when
    ``order_by`` is given (planned as a bounded top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def report_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}"


def write_reports(reports: Mapping[str, DataFrame], base_dir: str, parallel: int = 4) -> dict[str, str]:
    """Store each report in its own folder ``base_dir/<name>``.

    Each write replaces only its own folder, so jobs can share a base folder.
    Reports are small, so their writes are submitted as concurrent Spark jobs
    (``parallel`` at a time) instead of queuing one after another. Every
    write is attempted; the first failure is raised once all have finished."""
    paths = {name: report_path(base_dir, name) for name in reports}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_parquet, df, paths[name]) for name, df in reports.items()]
    for future in futures:
        future.result()
    return paths
