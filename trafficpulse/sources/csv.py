"""CSV sources and sinks.

Reads and writes follow one convention, so a written folder reads back to the
same rows: fields with a comma or a double quote are quoted, an inner quote is
doubled, NULL is an empty field and the empty string is a quoted empty field.
White space inside values is kept on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trafficpulse.schema import FEED_SCHEMA

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field reads as this marker and then as NULL; a quoted
    # empty field reads as the empty string. NUL never occurs in feed text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def list_in_few_tasks(spark: SparkSession) -> None:
    """Feeds deliver thousands of small files. By default each listed path gets a
    task of its own, which costs far more time than the listing itself."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, recursive: bool = False,
             multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the reader makes one pass and never guesses types; without
    it the reader infers column types, which costs an extra full pass.
    ``multi_line`` lets quoted values span line breaks; each file is then read
    by one task, so keep it for folders of many files."""
    list_in_few_tasks(spark)
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_feed_csv(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Delivered offence CSV files under ``path`` with the declared feed schema.

    Short lines are padded with NULL, fields past the sixth ignored, an id that
    is not an integer becomes NULL, blank lines and each file's header give no
    row, and a trailing carriage return is not data."""
    return scan_csv(spark, path, schema=FEED_SCHEMA, recursive=recursive)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 500_000) -> None:
    """Write a header and the rows with values unchanged, replacing earlier contents.

    A value holding a line break is quoted; read such folders back with
    ``scan_csv(..., multi_line=True)``, which reads each file in one task. Files
    therefore hold ``rows_per_file`` rows at most."""
    df.write.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).mode(mode).csv(path)
