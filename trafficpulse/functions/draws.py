"""Reproducible random draws from a hash of the row's own values.

``F.rand(seed)`` depends on how rows fall into partitions; a hash of a stable
key and the seed does not, so the same seed gives the same draws on any
cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 53


def uniform_draw(seed: int, salt: str, *keys: Column) -> Column:
    """A double in [0, 1) determined by ``seed``, ``salt`` and the key columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def bucket_draw(seed: int, salt: str, n: int, *keys: Column) -> Column:
    """An integer in [0, n) determined by ``seed``, ``salt`` and the key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *keys), F.lit(n))


def weighted_pick(values: Sequence[str | None], weights: Sequence[int], seed: int, salt: str, *keys: Column) -> Column:
    """Pick one of ``values`` with chance weight / total weight.

    The pool is a fixed, small list; the pick is a CASE over cumulative weight."""
    if not values or len(values) != len(weights):
        raise ValueError("values and weights must be non-empty and of equal length")
    total = int(sum(weights))
    u = bucket_draw(seed, salt, total, *keys)
    expr = None
    upper = 0
    for value, weight in zip(values, weights):
        upper += int(weight)
        cond = u < F.lit(upper)
        lit = F.lit(value).cast("string")
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr
