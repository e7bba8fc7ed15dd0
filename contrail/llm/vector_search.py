"""Exact top-k search by inner product with a pivot-distance index.

Vectors are lifted by one coordinate so that all have the same length; the
largest inner products are then the smallest distances, and the triangle
inequality holds. Every vector is keyed by its nearest pivot and its distance
from it. Sorted by that key, the vectors of a pivot form annuli of growing
radius. A query first searches the part of the index where it would itself
lie. Its k-th best distance so far then excludes every annulus whose distance
range is too far from the query's own distance to the pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import stored
from contrail.session import broadcast_if_small

PIVOTS = 64
PART_ROWS = 20_000
ANNULUS_ROWS = 256
QUERY_BLOCK = 2048
# Relative slack for rounding in distances; it only admits more candidates.
SLACK = 1e-6

_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integer components, padded with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = (
        column.flatten().to_numpy()
    )
    return rows


def _distances(rows: np.ndarray, lift: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of lifted rows from the lifted pivots (last column: lift)."""
    square = (rows**2).sum(1) + lift**2
    product = rows @ pivots[:, :-1].T + np.outer(lift, pivots[:, -1])
    return np.sqrt(np.maximum(square[:, None] + (pivots**2).sum(1)[None, :] - 2 * product, 0))


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floats while they are exact, else in integers."""
    bound = queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0)
    if bound < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def _search(queries: pd.DataFrame, part: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """Best ``k`` vectors of one part for each query, by annuli of growing distance."""
    part = part.sort_values(["pivot", "distance", "vec_id"])
    rows = _matrix(pa.array(part["vector"], pa.list_(pa.float64())), width)
    asked = _matrix(pa.array(queries["vector"], pa.list_(pa.float64())), width)
    to_pivots = np.stack(queries["to_pivots"].to_numpy())
    vec_ids, query_ids = part["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    pivot, distance = part["pivot"].to_numpy(), part["distance"].to_numpy()
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    reach = queries["reach"].to_numpy().copy()  # lifted distance of the k-th best so far
    total = queries["square"].to_numpy()  # |query|^2 plus the common squared length

    starts = [s for p in np.unique(pivot) for s in range(*np.searchsorted(pivot, [p, p + 1]), ANNULUS_ROWS)]
    annuli = []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        own = to_pivots[:, pivot[start]]
        gap = np.maximum(np.maximum(own - distance[end - 1], distance[start] - own), 0)
        annuli.append((gap.min(), start, end, gap))
    for _, start, end, gap in sorted(annuli, key=lambda annulus: annulus[:2]):
        near = np.flatnonzero(gap <= reach * (1 + SLACK) + SLACK * np.sqrt(total))
        if not len(near):
            continue
        scores = np.concatenate([best[near], _products(asked[near], rows[start:end])], axis=1)
        ids = np.concatenate([best_ids[near], np.tile(vec_ids[start:end], (len(near), 1))], axis=1)
        own_row = ids == query_ids[near][:, None]
        scores[own_row], ids[own_row] = np.iinfo(np.int64).min, np.iinfo(np.int64).max
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        best[near], best_ids[near] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        full = best_ids[near, -1] < np.iinfo(np.int64).max
        worst = np.sqrt(np.maximum(total[near] - 2.0 * best[near, -1], 0))
        reach[near] = np.where(full, np.minimum(reach[near], worst), reach[near])
    found = best_ids.ravel() < np.iinfo(np.int64).max
    return pd.DataFrame({"query_id": np.repeat(query_ids, k)[found], "vec_id": best_ids.ravel()[found], "score": best.ravel()[found]})


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors for each query.

    Components x of ``vectors(vec_id, embedding)`` become floor(scale * x);
    the score is their integer inner product, and ties go to the smaller
    ``vec_id``. Vectors that are null or hold a null, infinite or NaN
    component take no part, nor do rows without an id. Shorter vectors are
    padded with zeros. Queries with fewer than ``k`` others return them all.
    Repeated rows of a vector are one vector. Scores must fit 63 bits.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = stored(
        vectors.filter(whole & F.col("vec_id").isNotNull())
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
                is_query.alias("asks")).dropDuplicates(["vec_id"]),
        "vectors",
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, width, longest = usable.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    if not rows:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    chosen = usable.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").toArrow()["vector"].combine_chunks()
    pivots = _matrix(chosen, width)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _matrix(batch.column("vector"), width)
            away = _distances(data, np.sqrt(np.maximum(longest - (data**2).sum(1), 0)), pivots)
            pivot = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(pivot.astype(np.int32)), pa.array(away.min(1))],
                names=["vec_id", "vector", "pivot", "distance"],
            )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries are lifted by zero, so that the lift does not enter their products."""
        for batch in batches:
            data = _matrix(batch.column("vector"), width)
            away = _distances(data, np.zeros(len(data)), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(list(away), pa.list_(pa.float64())),
                 pa.array((data**2).sum(1) + longest), pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1))],
                names=["query_id", "vector", "to_pivots", "square", "pivot", "distance"],
            )

    parts = -(-rows // PART_ROWS)
    index = usable.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<double>, pivot int, distance double")
    index = stored(
        index.repartitionByRange(parts, "pivot", "distance", "vec_id").withColumn("part", F.spark_partition_id()), "pivot-index"
    )
    queries = stored(
        usable.filter("asks").select("vec_id", "vector").mapInArrow(
            ask, "query_id long, vector array<double>, to_pivots array<double>, square double, pivot int, distance double"
        ),
        "queries",
    )
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    rings = stored(
        index.groupBy("part", "pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer")), "annuli"
    )
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search_part(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or part.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _search(asked, part, k, width)

    def search(asked: DataFrame) -> DataFrame:
        groups = asked.groupBy("part", "block").cogroup(copies.groupBy("part", "block"))
        return groups.applyInPandas(search_part, _FOUND)

    gap = F.greatest(F.lit(0.0), F.col("inner") - F.col("own"), F.col("own") - F.col("outer"))
    routed = (
        queries.withColumn("pivot_distances", F.col("to_pivots"))
        .select("*", F.posexplode("pivot_distances").alias("near_pivot", "own")).drop("pivot_distances", "pivot", "distance")
        .join(broadcast_if_small(rings.withColumnRenamed("pivot", "near_pivot"), rings.count()), "near_pivot")
        .groupBy("query_id", "part").agg(F.min(F.struct(gap.alias("gap"), "own"))["gap"].alias("gap"))
    )
    routed = stored(routed, "routes")
    home = routed.groupBy("query_id").agg(F.min(F.struct("gap", "part"))["part"].alias("part"))
    unbounded = F.lit(float("inf")).alias("reach")
    first = stored(search(queries.join(home, "query_id").select("*", unbounded)), "home-results")
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("worst"))
    reach = F.when(F.col("n") >= k, F.sqrt(F.greatest(F.lit(0.0), F.col("square") - 2 * F.col("worst")))).otherwise(float("inf"))
    others = (
        queries.join(reached, "query_id", "left").withColumn("reach", F.coalesce(reach, F.lit(float("inf")))).drop("n", "worst")
        .join(routed.join(home, ["query_id", "part"], "left_anti"), "query_id")
        .filter(F.col("gap") <= F.col("reach") * (1 + SLACK) + SLACK * F.sqrt("square")).drop("gap")
    )
    return _top(first.union(search(others)), k).select("query_id", "rank", "vec_id", "score")
