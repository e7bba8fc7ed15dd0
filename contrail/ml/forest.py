"""A random forest for regression whose trees all grow together, level by level.

Inputs are cut into at most ``maxBins`` bins, at quantiles of all rows. For every
level, each partition adds up its labels by node, input and bin, for a random third
of the inputs per node. Spark adds the partitions' sums, and the split of each node
that lowers the squared error most is taken. So twelve levels take twelve passes
over one byte per input and row, whatever the number of rows and trees.

Nodes are numbered from the root, 0; after node i come 2i + 1 and 2i + 2. A node
without a split sends its rows to the left, so that every row ends on the last level.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows whose quantiles are taken together, before those of all rows are merged.
SUMMARY_ROWS = 500_000
# Rows that walk down a tree and are added up together; all that is kept of them
# meanwhile fits a core's cache.
WALKED_ROWS = 32_768
# Nodes whose sums are sent together, and bytes of sums in one task.
SENT_NODES = 64
SUMMED_BYTES = 256 << 20
# From this level on, nodes are small enough for sums in single precision.
SINGLE_PRECISION_LEVEL = 6
NO_SPLIT = 255

# How often a row is drawn, by a random 16-bit number: Poisson with mean 1.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def walk(flat: np.ndarray, rows: np.ndarray, start: np.ndarray, threshold: np.ndarray, levels: int) -> np.ndarray:
    """The node that each of ``rows`` reaches after ``levels`` levels.

    ``flat`` holds the bins of one input after the other; those of a node's input begin at ``start``.
    """
    node = np.zeros(len(rows), np.int64)
    cell, value, limit, right = (np.empty(len(rows), kind) for kind in (np.int64, np.uint8, np.uint8, bool))
    for _ in range(levels):
        # All places exist, so "clip" changes none; it spares a check of each.
        start.take(node, out=cell, mode="clip")
        cell += rows
        flat.take(cell, out=value, mode="clip")
        threshold.take(node, out=limit, mode="clip")
        np.greater(value, limit, out=right)
        node += node
        node += 1
        node += right
    return node


def matrix(arrays: pa.ListArray) -> np.ndarray:
    """Rows of equally many numbers."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Bins of rows of inputs, with a row per input: the number of cuts below each value."""
    return np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, values.T)]).astype(np.uint8)


def find_cuts(rows: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Up to ``max_bins - 1`` cuts of each input in ``rows(x)``, which part all rows evenly.

    An input with few values is cut after each of them.
    """
    levels = 4 * max_bins

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summary(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for i, column in enumerate(np.concatenate(held).T):
                values, n = np.unique(column, return_counts=True)
                if len(values) > levels:
                    last = np.searchsorted(np.cumsum(n), np.arange(1, levels + 1) * len(column) / levels)
                    values, n = values[last], np.full(levels, len(column) / levels)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), i, np.int32)), pa.array(values), pa.array(n.astype(float))], names=["input", "value", "n"]
                )

        held: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                held.append(matrix(batch.column("x")))
            if sum(map(len, held)) >= SUMMARY_ROWS:
                yield from summary(held)
                held = []
        if held:
            yield from summary(held)

    found = rows.select("x").mapInArrow(summarise, "input int, value double, n double").groupBy("input", "value").agg(F.sum("n").alias("n"))
    table = found.orderBy("input", "value").toArrow()
    inputs, values, n = (table[name].to_numpy() for name in ("input", "value", "n"))
    cuts = []
    for i in range(inputs.max() + 1):
        value, upto = values[inputs == i], np.cumsum(n[inputs == i])
        if len(value) > max_bins:
            value = value[np.unique(np.searchsorted(upto, np.arange(1, max_bins) * upto[-1] / max_bins))]
        else:
            value = value[:-1]
        cuts.append(value)
    return cuts


class Growth:
    """The trees while they grow, and their nodes of the current level that may be split."""

    def __init__(self, trees: int, depth: int, inputs: int, seed: int, mean: float):
        self.depth, self.inputs, self.seed, self.level = depth, inputs, seed, 0
        self.feature = np.zeros((trees, (1 << depth) - 1), np.uint8)
        self.threshold = np.full(self.feature.shape, NO_SPLIT, np.uint8)
        self.value = np.full((trees, 1 << depth), mean)
        self.gain = np.zeros((trees, inputs))
        self.open = [np.zeros(1, np.int64)] * trees
        self._draw_inputs()

    def _draw_inputs(self) -> None:
        random = np.random.default_rng([self.seed, self.level])
        chosen = -(-self.inputs // 3)
        self.chosen = [random.random((len(nodes), self.inputs)).argsort(axis=1)[:, :chosen] for nodes in self.open]

    def split(self, found: pa.Table) -> None:
        """Take the splits in ``found`` and go on to the next level."""
        c = {name: found[name].to_numpy() for name in found.column_names}
        order = np.lexsort([c["node"], c["tree"]])
        tree, node, cut, gain, left, left_mean, right, right_mean = (
            c[name][order] for name in ("tree", "node", "cut", "gain", "n_left", "mean_left", "n_right", "mean_right")
        )
        bounds = np.searchsorted(tree, np.arange(len(self.open) + 1))
        for t, (first, last) in enumerate(zip(bounds, bounds[1:])):
            at = slice(first, last)
            place, used = self.open[t][node[at]], self.chosen[t][node[at], c["choice"][order][at]]
            heap = place + (1 << self.level) - 1
            self.feature[t, heap], self.threshold[t, heap] = used, cut[at]
            np.add.at(self.gain[t], used, gain[at])
            below = self.depth - self.level - 1
            self.value[t, 2 * place << below], self.value[t, 2 * place + 1 << below] = left_mean[at], right_mean[at]
            self.open[t] = np.sort(np.concatenate([2 * place[left[at] > 1], 2 * place[right[at] > 1] + 1]))
        self.level += 1
        self._draw_inputs()


def tree_sums(flat: np.ndarray, label: np.ndarray, largest: float, times: np.ndarray, growth: Growth, tree: int, bins: int) -> np.ndarray:
    """Number and sum of labels of the rows drawn ``times`` by open node, chosen input and bin.

    Whole labels are added up together with the number of rows, as ``unit * number + sum``.
    That is exact in double precision and gives back both, in half the additions.
    ``largest`` is the greatest size of a label if all are whole, else infinite.
    """
    nodes, chosen, first = growth.open[tree], growth.chosen[tree], (1 << growth.level) - 1
    drawn = int(times.sum(dtype=np.int64))
    unit = 2.0 ** np.ceil(np.log2(2 * drawn * largest + 2))
    joint = unit * (drawn + 1) < 2.0**53
    sums = np.zeros((2, chosen.shape[1], len(nodes) * bins))
    number = np.full(1 << growth.level, -1)
    number[nodes] = np.arange(len(nodes))
    walked, starts = growth.feature[tree].astype(np.int64) * len(label), np.ascontiguousarray(chosen.T) * len(label)
    for at in range(0, len(label), WALKED_ROWS):
        rows = at + np.flatnonzero(times[at : at + WALKED_ROWS] != 0)
        node = number.take(walk(flat, rows, walked, growth.threshold[tree], growth.level) - first)
        if len(nodes) < len(number):
            rows, node = rows[node >= 0], node[node >= 0]
        weight, labels = times.take(rows).astype(np.float64), label.take(rows)
        added = [(sums[1], weight * (labels + unit))] if joint else [(sums[0], weight), (sums[1], weight * labels)]
        base, cell, value = node * bins, np.empty(len(rows), np.int64), np.empty(len(rows), np.uint8)
        for i, start in enumerate(starts):
            start.take(node, out=cell, mode="clip")
            cell += rows
            flat.take(cell, out=value, mode="clip")
            np.add(base, value, out=cell)
            for total, part in added:
                np.add.at(total[i], cell, part)
    if joint:
        np.rint(sums[1] / unit, out=sums[0])
        sums[1] -= unit * sums[0]
        sums = sums.astype(np.result_type(np.int8, *map(np.min_scalar_type, (int(sums.min()), int(sums.max())))))
    elif growth.level >= SINGLE_PRECISION_LEVEL:
        sums = sums.astype(np.float32)
    return np.ascontiguousarray(sums.reshape(2, chosen.shape[1], len(nodes), bins).transpose(2, 0, 1, 3))


def level_sums(blocks: DataFrame, growth: Growth, bins: int) -> DataFrame:
    """Each partition's number and sum of labels by node, chosen input and bin.

    Whole numbers are sent in the smallest type that holds a tree's sums.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(growth)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels, held = [], [], []
        for batch in batches:
            for part, label, block in zip(*(batch.column(name) for name in ("part", "label", "bins"))):
                parts.append(part.as_py())
                labels.append(np.frombuffer(label.as_buffer(), np.float64))
                held.append(np.frombuffer(block.as_buffer(), np.uint8).reshape(-1, len(labels[-1])))
        if not parts:
            return
        label, values, growth = np.concatenate(labels), np.concatenate(held, axis=1), shared.value
        labels, held, flat = [], [], values.ravel()
        largest = np.abs(label).max() if (label == np.rint(label)).all() else np.inf
        for tree, nodes in enumerate(growth.open):
            if not len(nodes):
                continue
            random = np.random.default_rng([growth.seed, parts[0], tree])
            times = _TIMES_DRAWN.take(random.integers(0, 1 << 16, len(label), np.uint16), mode="clip")
            sums = tree_sums(flat, label, largest, times, growth, tree, bins)
            sent = range(0, len(nodes), SENT_NODES)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(sent), tree, np.int32)), pa.array(np.array(sent, np.int32)),
                    pa.array(np.full(len(sent), parts[0], np.int32)), pa.array([sums.dtype.str] * len(sent)),
                    pa.array([pa.compress(sums[at : at + SENT_NODES], "lz4", asbytes=True) for at in sent], pa.binary()),
                ],
                names=["tree", "first", "part", "kind", "sums"],
            )

    return blocks.mapInArrow(tally, "tree int, first int, part int, kind string, sums binary")


def best_splits(sums: DataFrame, growth: Growth, bins: int, partitions: int, least: float) -> pa.Table:
    """The best split of each open node that gains more than ``least`` for each of its rows."""
    chosen, nodes = growth.chosen[0].shape[1], list(map(len, growth.open))
    node_sums = 2 * chosen * bins
    size = sum(nodes) * node_sums * partitions * (4 if growth.level >= SINGLE_PRECISION_LEVEL else 8)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            for tree, first, part, kind, sums in zip(*(batch.column(name) for name in ("tree", "first", "part", "kind", "sums"))):
                held[tree.as_py(), first.as_py()].append((part.as_py(), np.dtype(kind.as_py()), sums.as_buffer()))
        for (tree, first), parts in held.items():
            total = np.zeros(min(SENT_NODES, nodes[tree] - first) * node_sums)
            for _, kind, part in sorted(parts, key=lambda p: p[0]):
                total += np.frombuffer(pa.decompress(part, len(total) * kind.itemsize, "lz4"), kind)
            left = total.reshape(-1, 2, chosen, bins).cumsum(axis=-1)
            right = left[..., -1:] - left
            with np.errstate(divide="ignore", invalid="ignore"):
                score = left[:, 1] ** 2 / left[:, 0] + right[:, 1] ** 2 / right[:, 0]
            score[(left[:, 0] < 0.5) | (right[:, 0] < 0.5)] = -np.inf
            node = np.arange(len(left))
            choice, cut = np.divmod(score.reshape(len(left), -1).argmax(axis=1), bins)
            n, y = left[:, 0, 0, -1], left[:, 1, 0, -1]
            gain = score[node, choice, cut] - y**2 / np.maximum(n, 1)
            node = np.flatnonzero(gain > least * n)
            choice, cut = choice[node], cut[node]
            (n_left, y_left), (n_right, y_right) = (side[node, :, choice, cut].T for side in (left, right))
            columns = {
                "tree": np.full(len(node), tree, np.int32), "node": (first + node).astype(np.int32), "choice": choice.astype(np.int32),
                "cut": cut.astype(np.int32), "gain": gain[node], "n_left": n_left, "mean_left": y_left / n_left,
                "n_right": n_right, "mean_right": y_right / n_right,
            }
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))

    schema = "tree int, node int, choice int, cut int, gain double, n_left double, mean_left double, n_right double, mean_right double"
    return sums.repartition(max(1, size // SUMMED_BYTES), "tree", "first").mapInArrow(choose, schema).toArrow()


class _ForestParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits between the root and a leaf", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of an input, up to 255", TypeConverters.toInt)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(numTrees=100, maxDepth=12, maxBins=128, seed=0)


class ForestRegressor(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits trees on bootstrap samples, which depend on the seed and on each row's place in its partition."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", numTrees=100, maxDepth=12, maxBins=128, seed=0):
        super().__init__()
        self._set(**self._input_kwargs)
        if not 2 <= maxBins <= NO_SPLIT:
            raise ValueError(f"maxBins must be from 2 to {NO_SPLIT}")

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("double").alias("label"))
        mean, low, high = rows.agg(F.avg("label"), F.min("label"), F.max("label")).first()
        if mean is None:
            raise ValueError("no row to fit a forest on")
        cuts, middle = find_cuts(rows, self.getOrDefault(self.maxBins)), round(mean)
        bins = max(map(len, cuts)) + 1

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                label = batch.column("label").to_numpy(zero_copy_only=False) - middle
                packed = [label.tobytes()], [binned(matrix(batch.column("x")), cuts).tobytes()]
                yield pa.RecordBatch.from_arrays([batch.column("part")[:1], *(pa.array(p, pa.binary()) for p in packed)], names=["part", "label", "bins"])

        blocks = rows.withColumn("part", F.spark_partition_id()).mapInArrow(pack, "part int, label binary, bins binary")
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        growth = Growth(self.getOrDefault(self.numTrees), self.getOrDefault(self.maxDepth), len(cuts), self.getSeed(), mean - middle)
        try:
            partitions = blocks.select("part").distinct().count()
            while growth.level < growth.depth and any(map(len, growth.open)):
                sums = level_sums(blocks, growth, bins)
                growth.split(best_splits(sums, growth, bins, partitions, 1e-9 * (high - low) ** 2))
        finally:
            blocks.unpersist()
        shares = growth.gain / np.maximum(growth.gain.sum(axis=1, keepdims=True), 1e-300)
        model = ForestModel(cuts, growth.feature, growth.threshold, np.clip(growth.value + middle, low, high), shares.sum(axis=0))
        return self._copyValues(model)


class ForestModel(Model, _ForestParams, MLWritable, MLReadable):
    """Splits by tree and node, and the mean label by tree and node of the last level."""

    def __init__(self, cuts=(), feature=None, threshold=None, value=None, gain=None):
        super().__init__()
        self.cuts, self.feature, self.threshold, self.value, self.gain = cuts, feature, threshold, value, gain

    @property
    def getNumTrees(self) -> int:
        return len(self.feature)

    @property
    def totalNumNodes(self) -> int:
        return len(self.feature) + 2 * int((self.threshold != NO_SPLIT).sum())

    @property
    def featureImportances(self) -> DenseVector:
        """Each input's share in what the splits gained, with equal weight for every tree."""
        return Vectors.dense(self.gain / max(self.gain.sum(), 1e-300))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.cuts, self.feature, self.threshold, self.value
        shared = dataset.sparkSession.sparkContext.broadcast(trees)

        @F.arrow_udf("double")
        def predict(x: pa.Array) -> pa.Array:
            cuts, feature, threshold, value = shared.value
            if not len(x):
                return pa.array([], pa.float64())
            bins, rows, total = binned(matrix(x), cuts).ravel(), np.arange(len(x)), np.zeros(len(x))
            depth, first = value.shape[1].bit_length() - 1, value.shape[1] - 1
            for tree in range(len(value)):
                total += value[tree].take(walk(bins, rows, feature[tree].astype(np.int64) * len(x), threshold[tree], depth) - first)
            return pa.array(total / len(value))

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol())))

    def write(self) -> MLWriter:
        return _ForestModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestModelReader(cls)


class _ForestModelWriter(MLWriter):
    def __init__(self, instance: ForestModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        m = self.instance
        extra = {"cuts": [cut.tolist() for cut in m.cuts], "gain": m.gain.tolist()}
        DefaultParamsWriter.saveMetadata(m, path, self.sc, extraMetadata=extra)
        rows = [(i, *(bytearray(part[i].tobytes()) for part in (m.feature, m.threshold, m.value))) for i in range(len(m.feature))]
        trees = SparkSession.builder.getOrCreate().createDataFrame(rows, "tree int, feature binary, threshold binary, value binary")
        trees.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "trees"))


class _ForestModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sc)
        rows = SparkSession.builder.getOrCreate().read.parquet(os.path.join(path, "trees")).orderBy("tree").collect()
        parts = (np.stack([np.frombuffer(row[name], kind) for row in rows]) for name, kind in (("feature", np.uint8), ("threshold", np.uint8), ("value", np.float64)))
        model = ForestModel([np.array(cut, float) for cut in metadata["cuts"]], *parts, np.array(metadata["gain"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
