"""Table-agnostic counting primitives that every report is built from.

All of them aggregate before they sort or rank, so the shuffled data is the
partial aggregate (a few rows per key and task), never the input rows. A hot
key, even one holding a third of all rows, is absorbed by the map-side partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _ordering(order_by: OrderSpec | None) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in (order_by or [])]


def count_by(df: DataFrame, keys: Sequence[str], order_by: OrderSpec | None = None, weight: str | None = None) -> DataFrame:
    """Rows per key combination as ``count`` (bigint); NULL keys form a group.

    ``weight`` sums a column of pre-aggregated counts instead of counting rows,
    so reports can be rolled up from a shared base aggregate."""
    agg = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    out = df.groupBy(*keys).agg(agg.alias("count"))
    order = _ordering(order_by)
    return out.orderBy(*order) if order else out


def top_k(df: DataFrame, keys: Sequence[str], k: int, weight: str | None = None) -> DataFrame:
    """The ``k`` key combinations with the largest counts, ties by key ascending.

    Planned as a bounded top-k (TakeOrderedAndProject), not a global sort."""
    counted = count_by(df, keys, weight=weight)
    return counted.orderBy(F.desc("count"), *[F.asc(k_) for k_ in keys]).limit(k)


def crosstab(df: DataFrame, row: str, column: str, values: Sequence[object] | None = None,
             weight: str | None = None) -> DataFrame:
    """Zero-filled contingency table: one row per ``row`` value, one bigint column
    per ``column`` value named by its text, 'null' for NULL.

    The first column is named ``<row>_<column>`` and holds the row value as
    text. Without ``values`` one aggregated row tells which column values occur
    (the result's schema depends on them); the counts are then a single
    aggregate with one conditional sum per column. Meant for columns with few
    values, such as hours."""
    if values is None:
        seen = df.agg(F.sort_array(F.collect_set(column)).alias("values"), F.count_if(F.col(column).isNull()).alias("missing")).first()
        values = [*seen["values"], *([None] if seen["missing"] else [])]
    amount = F.col(weight) if weight else F.lit(1)
    cells = []
    for v in values:
        match = F.col(column).isNull() if v is None else (F.col(column) == F.lit(v))
        name = "null" if v is None else str(v)
        cells.append(F.sum(F.when(match, amount).otherwise(F.lit(0))).cast("long").alias(name))
    first = f"{row}_{column}"
    key = F.coalesce(F.col(row).cast("string"), F.lit("null")).alias(first)
    if not cells:
        return df.select(key).distinct()
    return df.groupBy(key).agg(*cells)


def top_k_per_group(df: DataFrame, group: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total order, numbered 1..k.

    ``df`` is already aggregated (one row per group and item). Spark applies
    the limit in every task before the shuffle, so even a group that holds most
    items sends k rows per task at most. The order must be total (end it with
    the item key) for the result to be exact."""
    ranking = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(ranking)).where(F.col(rank_name) <= k)
