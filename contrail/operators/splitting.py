"""Three-way splits into training, test and validation samples.

A split is a ``sample`` column, not three filtered copies: one pass tags
every row and consumers filter on the tag. Neither mode sorts or shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.hashing import keyed_sample

SAMPLES: tuple[str, str, str] = ("Training", "Test", "Validation")
WEIGHTS: tuple[float, float, float] = (0.6, 0.2, 0.2)
SEED = 1


def split_keyed(
    df: DataFrame,
    key: str = "record_id",
    names: Sequence[str] = SAMPLES,
    weights: Sequence[float] = WEIGHTS,
    seed: int = SEED,
    out: str = "sample",
) -> DataFrame:
    """Tag rows by a hash of their key: reproducible across runs, engines and
    partitionings, and copies of a record share a sample."""
    return df.withColumn(out, keyed_sample(key, names, weights, seed))


def split_random(
    df: DataFrame,
    names: Sequence[str] = SAMPLES,
    weights: Sequence[float] = WEIGHTS,
    seed: int = SEED,
    out: str = "sample",
) -> DataFrame:
    """Tag each row independently at random with the given weights.

    Membership depends on the input partitioning, as with ``randomSplit``,
    but there is no per-partition sort. Materialise the result before using
    it more than once if the input order is not deterministic.
    """
    total = float(sum(weights))
    # One draw per row, held in a column: every comparison must read the
    # same number, not draw a new one.
    draw = "_split_draw"
    u = F.col(draw)
    expr = None
    upper = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        upper += w / total
        expr = F.when(u < upper, F.lit(name)) if expr is None else expr.when(u < upper, F.lit(name))
    tag = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(draw, F.rand(seed)).withColumn(out, tag).drop(draw)


def sample_of(df: DataFrame, name: str, col: str = "sample") -> DataFrame:
    return df.where(F.col(col) == F.lit(name))
