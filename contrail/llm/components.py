"""Connected components of a link table, by union-find and star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each batch of links: every node with its smallest known relative."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[up]
            return node

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        found = [(node, root(node)) for node in list(parent)]
        found = [pair for pair in found if pair[0] != pair[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["child", "parent"]
        )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node of ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Links are first
    contracted by union-find inside each task. Then every round points each
    node and its other parents at its smallest parent, and skips over parents
    that have a parent themselves, until only stars are left. Minimums are
    taken before the shuffle, so a node with very many links is no burden.
    """
    edges = links.select("a", "b").filter("a <> b").mapInArrow(_local_forest, "child long, parent long")
    edges = stored(edges, "component-links")
    while True:
        top = edges.groupBy("child").agg(F.min("parent").alias("top"))
        pointed = (
            edges.join(top, "child")
            .select(F.explode(F.array(
                F.struct("child", F.col("top").alias("parent")),
                F.struct(F.col("parent").alias("child"), F.col("top").alias("parent")),
            )).alias("link"))
            .select("link.*").filter("child <> parent").distinct()
        )
        above = pointed.groupBy(F.col("child").alias("_node")).agg(F.min("parent").alias("_top"))
        edges = stored(
            pointed.join(above, F.col("parent") == F.col("_node"), "left")
            .select("child", F.coalesce("_top", "parent").alias("parent"), F.col("_top").isNotNull().alias("moved"))
            .distinct(),
            "component-links",
        )
        rows, nodes, moved = edges.agg(F.count("*"), F.countDistinct("child"), F.count_if("moved")).first()
        edges = edges.select("child", "parent")
        if rows == nodes and not moved:
            roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
            return edges.toDF("node", "component").union(roots)
