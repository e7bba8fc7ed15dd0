"""Whitening against plain NumPy, with eigenvalues that coincide or nearly do."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm.queries import whitened_embeddings
from contrail.llm.whitening import fit_whitening, refined_eigenvectors, usable, vector_width

SPECTRA = {
    "spread": np.geomspace(1, 1e-8, 40),
    "equal": np.repeat([4.0, 4.0, 1.0, 1.0], 10),
    "close": 1 + np.arange(40) * 1e-9,
    "pairs": np.repeat(np.arange(1, 21), 2) + np.tile([0, 1e-10], 20),
    "singular": np.concatenate([np.ones(3), np.zeros(37)]),
    "huge": np.arange(1, 41) * 1e12,
}


@pytest.mark.parametrize("name", SPECTRA)
def test_refined_eigenvectors_are_right_to_double_precision(name):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    matrix = basis * SPECTRA[name] @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = refined_eigenvectors(matrix)
    size = np.abs(SPECTRA[name]).max()
    assert np.allclose(values, np.sort(SPECTRA[name])[::-1], rtol=0, atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * size


def test_refinement_improves_on_single_precision():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(200, 30)) * np.linspace(1, 3, 30)
    matrix = rows.T @ rows / 200
    single = np.linalg.eigh(matrix.astype(np.float32))[1].astype(float)
    _, refined = refined_eigenvectors(matrix)
    errors = [np.abs(v.T @ v - np.eye(30)).max() for v in (single, refined)]
    assert errors[0] > 1e-8 and errors[1] < 1e-14


def test_whitened_values_are_uncorrelated_with_unit_variance(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 50
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, v array<double>").repartition(4)
    fitted = fit_whitening(df, "v")
    values = np.array([r.whitened for r in fitted.transform(df, "v", 4).orderBy("vec_id").collect()])
    assert np.abs(np.cov(values.T, bias=True) - np.eye(4)).max() < 1e-10
    centred = rows - rows.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs(values), np.abs(expected), atol=1e-9)


def test_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [(i, [i * 0.25, -i * 0.5, 1.0]) for i in range(6)]
    odd = [(10, None), (11, []), (12, [1.0, None, 2.0]), (13, [nan, 0.0, 0.0]), (14, [0.0, -inf, 0.0]), (15, [1.0, 2.0])]
    rows = [*good, good[2], (None, [0.5, 0.5, 0.5]), *odd]
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("n", F.lit("another column")).write.parquet(path)
    result = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(result) == 8 * 3 and {r.vec_id for r in result} == {*range(6), None}
    steps = np.array([[np.floor(1024 * c) + 100_000 for c in v] for _, v in rows[:8]])
    deviation = ((8 * steps - steps.sum(0)) ** 2).sum(1)
    assert {r.deviation for r in result if r.vec_id == 5} == {int(deviation[5])}
    assert all(r.identity_error < 1e-9 and r.n == 8 for r in result)
    varying = {r.component for r in result if r.whitened is not None}
    assert varying < {1, 2, 3} and abs(sum({r.component: r.explained for r in result}.values()) - 1) < 1e-12


def test_vectors_without_variance_and_empty_tables(spark, tmp_path):
    same = [(1, [0.5, 0.5]), (2, [0.5, 0.5])]
    for name, rows in (("same", same), ("none", [])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        result = whitened_embeddings(spark, str(tmp_path / name)).collect()
        assert len(result) == 2 * len(rows)
        assert all(r.whitened is None and r.explained is None and r.identity_error is None and r.deviation == 0 for r in result)


def test_most_frequent_width_counts(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0],), ([3.0, 4.0],), (None,)], "v array<double>")
    assert vector_width(df.filter(usable(F.col("v"))), "v") == 2
