"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trafficpulse.session import scratch_folder


#: Rows whose texts a Python worker holds at once.
SLICE_ROWS = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage, so that later steps neither repeat the work nor see other
    values when an executor is lost."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def doc_key() -> Column:
    """Tells documents apart, also where ids are null or repeat."""
    return F.xxhash64("doc_id", "text")


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, few at a time, so that a worker never holds the
    texts of a whole batch and all that is made of them."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def map_texts(
    docs: DataFrame,
    columns: list[str],
    score: Callable[[list[str]], list[tuple]],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """``columns`` of ``docs`` plus the fields of ``schema`` that ``score``
    gives for each text. ``score`` takes the texts of some rows at a time, with
    null as the empty text, and returns one tuple per text."""
    added = StructType.fromDDL(schema)
    picked = docs.select(*columns, docs[text].alias("__text"))
    out = StructType(picked.schema.fields[:-1] + added.fields)
    types = to_arrow_schema(added)

    def run(batches):
        for batch in in_slices(batches):
            found = score([t or "" for t in batch.column(batch.num_columns - 1).to_pylist()])
            arrays = [pa.array(values, type=f.type) for values, f in zip(zip(*found), types)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names=out.names)

    return picked.mapInArrow(run, out)
