"""Keyed, reproducible bucket assignment.

A row's bucket depends only on its key and a seed: the first eight hex
digits of ``md5('<seed>:<key>')`` read as an integer, modulo ``buckets``.
It needs no sort or shuffle, survives repartitioning and recomputation,
and copies of a record always land in the same bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_bucket(key: Column | str, seed: int = 1, buckets: int = 10000) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def keyed_sample(
    key: Column | str,
    names: Sequence[str] = ("Training", "Test", "Validation"),
    weights: Sequence[float] = (0.6, 0.2, 0.2),
    seed: int = 1,
    buckets: int = 10000,
) -> Column:
    """Sample name for each row, by cumulative weight over the key's bucket."""
    total = float(sum(weights))
    bucket = keyed_bucket(key, seed, buckets)
    expr = None
    upper = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        upper += w / total
        bound = int(round(upper * buckets))
        expr = F.when(bucket < bound, F.lit(name)) if expr is None else expr.when(bucket < bound, F.lit(name))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
