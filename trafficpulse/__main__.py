"""Command-line entry to the batch jobs, for spark-submit or ``python -m trafficpulse``.

Each command takes input and output locations and runs one job on the
session that spark-submit (or the local default) provides.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from trafficpulse.plans import incremental, jobs
from trafficpulse.streaming import jobs as streams


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trafficpulse", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str, *args: str) -> None:
        p = sub.add_parser(name, help=help_text)
        for arg in args:
            p.add_argument(arg)

    command("clean", "clean the landed feed into a Parquet table", "raw", "clean")
    command("clean-csv", "clean delivered CSV files into a Parquet table", "csv_dir", "clean")
    command("quarantine", "clean the feed and keep rejected rows beside it", "raw", "clean", "quarantine")
    command("pattern-reports", "six pattern reports from a stored clean table", "clean", "reports")
    command("period-reports", "three period reports from a stored clean table", "clean", "reports")
    command("nine-reports", "clean table and all nine reports from one read of the feed", "raw", "clean", "reports")
    command("partition-by-date", "clean table partitioned by event date", "raw", "out")
    upsert = sub.add_parser("upsert", help="merge unmerged landing files into a table keyed by id")
    upsert.add_argument("raw")
    upsert.add_argument("table")
    upsert.add_argument("--max-files", type=int, default=None)
    load = sub.add_parser("load-new-files", help="append clean rows of landing files not yet loaded")
    load.add_argument("raw")
    load.add_argument("table")
    load.add_argument("--max-files", type=int, default=None)
    for name, help_text in (
        ("stream-clean", "clean landed Parquet records as they arrive and append them"),
        ("stream-csv", "clean delivered CSV files as they land and append them"),
        ("stream-first-arrival", "pass only the first arrival of each record id"),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("landing")
        p.add_argument("out")
        p.add_argument("checkpoint")
        p.add_argument("--until-drained", action="store_true",
                       help="process what has landed and stop, instead of running until stopped")
        p.add_argument("--files-per-batch", type=int, default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"trafficpulse-{args.command}").getOrCreate()
    if args.command == "clean":
        jobs.clean_job(spark, args.raw, args.clean)
    elif args.command == "clean-csv":
        jobs.clean_csv_feed_job(spark, args.csv_dir, args.clean)
    elif args.command == "quarantine":
        jobs.clean_with_quarantine_job(spark, args.raw, args.clean, args.quarantine)
    elif args.command == "pattern-reports":
        jobs.pattern_reports_job(spark, args.clean, args.reports)
    elif args.command == "period-reports":
        jobs.period_reports_job(spark, args.clean, args.reports)
    elif args.command == "nine-reports":
        jobs.nine_reports_job(spark, args.raw, args.clean, args.reports)
    elif args.command == "partition-by-date":
        jobs.clean_partitioned_by_date_job(spark, args.raw, args.out)
    elif args.command == "upsert":
        incremental.upsert_clean_by_id(spark, jobs.read_raw(spark, args.raw), args.table, args.max_files)
    elif args.command == "load-new-files":
        incremental.incremental_clean_by_file(spark, jobs.read_raw(spark, args.raw), args.table, args.max_files)
    elif args.command.startswith("stream-"):
        job = {"stream-clean": streams.clean_append, "stream-csv": streams.csv_ingest,
               "stream-first-arrival": streams.dedupe_by_id}[args.command]
        query = job(spark, args.landing, args.out, args.checkpoint, available_now=args.until_drained,
                    max_files_per_trigger=args.files_per_batch)
        if not args.until_drained:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
