"""Running values along an order, when one key may hold a large share of all rows.

A plain window gathers all rows of a key in one task. Here the rows are first cut
into parts along the order, however many of them one key has. Windows then work
inside a part, and what a key's earlier parts add is joined to it. At most one key
crosses from a part into the next, so that table never has more rows than parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import written

PART = "_part"


def in_parts(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df``, written in parts along ``keys`` and ``order``; ``_part`` numbers them.

    ``keys`` and ``order`` together should tell rows apart: equal ones share a part.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys, *order)
    return written(ranged.withColumn(PART, F.spark_partition_id()), "ordered-parts")


def _with_carried(df: DataFrame, keys: Sequence[str], at_end: Column, merge, out: str) -> DataFrame:
    """Add ``out``: what ``merge`` makes of ``at_end`` over a key's earlier parts; null in its first."""
    ends = df.groupBy(*keys, PART).agg(at_end.alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col(PART).alias("_into"), merge("_end").over(earlier).alias(out))
    same = F.col(PART) == F.col("_into")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    crossing = F.broadcast(carried.filter(F.col(out).isNotNull()))
    return df.join(crossing, same, "left").drop("_into", *[f"_of_{k}" for k in keys])


def latest_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str, before: bool = False
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the key up to each row, or up to the row before it.

    ``df`` comes from :func:`in_parts` with the same keys and order.
    """
    df = df.withColumn("_value", value)
    at = F.when(F.col("_value").isNotNull(), F.struct(*order))
    df = _with_carried(df, keys, F.max_by("_value", at), lambda end: F.last(end, ignorenulls=True), "_carried")
    within = Window.partitionBy(*keys, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return df.withColumn(out, F.coalesce(F.last("_value", ignorenulls=True).over(within), "_carried")).drop("_value", "_carried")


def position(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: each row's number inside its key, from 1, in ``order``; equal rows are numbered in any order.

    ``df`` comes from :func:`in_parts` with the same keys and order.
    """
    df = _with_carried(df, keys, F.count("*"), F.sum, "_carried")
    number = F.row_number().over(Window.partitionBy(*keys, PART).orderBy(*order))
    return df.withColumn(out, (number + F.coalesce("_carried", F.lit(0))).cast("long")).drop("_carried")
