"""The forest against plain Python: its passes, splits, leaves and saved form."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from contrail.ml import forest
from contrail.ml.forest import ForestModel, ForestRegressor


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(3)
    made = random.integers(0, 40, (900, 4)).astype(float)
    # Made-up labels that depend on two of four inputs.
    return spark.createDataFrame([(Vectors.dense(x), int(3 * x[0] - x[2] + 20 * (x[0] > 25))) for x in made], ["features", "label"]).repartition(3).cache()


def test_every_level_takes_one_pass_for_all_trees(rows, monkeypatch):
    passes, one = [], forest.level_sums
    monkeypatch.setattr(forest, "level_sums", lambda blocks, growth, bins: passes.append(growth.level) or one(blocks, growth, bins))
    model = ForestRegressor(numTrees=40, maxDepth=6, seed=5).fit(rows)
    assert passes == list(range(6)) and model.getNumTrees == 40
    importance = model.featureImportances.toArray()
    assert importance.sum() == pytest.approx(1) and set(importance.argsort()[2:]) == {0, 2}


def test_single_split_is_the_best_one(spark):
    steps = spark.createDataFrame([(Vectors.dense([float(i % 30)]), 7 if i % 30 > 11 else -2) for i in range(600)], ["features", "label"])
    model = ForestRegressor(numTrees=3, maxDepth=1, seed=1).fit(steps)
    scored = model.transform(steps).collect()
    assert all(row.prediction == pytest.approx(row.label) for row in scored)
    assert model.totalNumNodes == 9


def test_saved_trees_give_what_a_walk_by_hand_gives(rows, tmp_path):
    model = ForestRegressor(numTrees=5, maxDepth=8, maxBins=16, seed=2).fit(rows)
    model.save(f"{tmp_path}/forest")
    saved = ForestModel.load(f"{tmp_path}/forest")
    for row in saved.transform(rows).collect():
        found = []
        for feature, threshold, value in zip(model.feature, model.threshold, model.value):
            node = 0
            for _ in range(8):
                split = threshold[node]
                right = split < 255 and row.features[feature[node]] > model.cuts[feature[node]][split]
                node = 2 * node + 1 + right
            found.append(value[node - 255])
        assert row.prediction == pytest.approx(np.mean(found))


@pytest.mark.parametrize("scale", [1, 0.37])
@pytest.mark.parametrize("level", [0, 3, 7])
def test_sums_of_a_level_equal_plain_sums(scale, level, monkeypatch):
    """Whole labels take one addition per row and input, others two; rows are added up in several pieces."""
    monkeypatch.setattr(forest, "WALKED_ROWS", 700)
    random, n, bins = np.random.default_rng(level), 3000, 16
    growth = forest.Growth(1, 8, 5, 1, 0.0)
    growth.feature[:], growth.threshold[:] = random.integers(0, 5, growth.feature.shape), random.integers(3, 12, growth.feature.shape)
    growth.level, growth.open = level, [np.arange(0, 1 << level, 2)]
    growth._draw_inputs()
    values, label, times = random.integers(0, bins, (5, n)).astype(np.uint8), random.integers(-60, 60, n) * scale, random.poisson(1, n).astype(np.uint8)
    expected = np.zeros((len(growth.open[0]), 2, 2, bins))
    for row in range(n):
        node = 0
        for _ in range(level):
            node = 2 * node + 1 + (values[growth.feature[0, node], row] > growth.threshold[0, node])
        node -= (1 << level) - 1
        if node % 2 == 0:
            for i, used in enumerate(growth.chosen[0][node // 2]):
                expected[node // 2, :, i, values[used, row]] += times[row], times[row] * label[row]
    found = forest.tree_sums(values.ravel(), label, 60.0 if scale == 1 else np.inf, times, growth, 0, bins)
    assert found.dtype.kind == ("i" if scale == 1 else "f")
    assert found == pytest.approx(expected, rel=1e-5, abs=1e-4)
