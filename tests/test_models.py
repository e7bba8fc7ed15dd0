"""Encodings, medians, scaling, least squares, the forest and the metrics,
on small hand-made inputs with known answers."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from contrail.ml import MedianImputer, TargetEncoder
from contrail.ml.delay_model import ForestSettings, fit_delay_model
from contrail.operators.encoding import category_label_means, category_mean_window
from contrail.operators.metrics import model_comparison, regression_metrics
from contrail.sources.layout import FEATURE_COLUMNS


@pytest.fixture
def origins(spark):
    return spark.createDataFrame([("A", 10), ("A", 20), ("A", 31), ("B", 0), ("C", -5)], "Origin string, label int")


def test_target_encoding_fit_and_unseen(spark, origins):
    model = TargetEncoder(inputCols=["Origin"]).fit(origins)
    got = {r.value: r.encoded for r in model.mapping.collect()}
    assert got == {"A": 20.333333, "B": 0.0, "C": -5.0}
    probe = spark.createDataFrame([("A", 1), ("Z", 2)], "Origin string, label int")
    enc = {r.Origin: r.OriginEncoded for r in model.transform(probe).collect()}
    assert enc == {"A": 20.333333, "Z": None}
    # The fallback is the median of the encoded column over training rows.
    imputer = MedianImputer(inputCols=["OriginEncoded"], outputCols=["OriginEncoded"]).fit(model.transform(origins))
    filled = {r.Origin: r.OriginEncoded for r in imputer.transform(model.transform(probe)).collect()}
    assert filled == {"A": 20.333333, "Z": 20.333333}


def test_window_and_aggregate_agree(spark, origins):
    win = {r.Origin: r.OriginEncoded for r in category_mean_window(origins, "Origin").collect()}
    agg = {r.value: r.encoded for r in category_label_means(origins, ["Origin"]).collect()}
    assert win == agg


def test_holdout_labels_change_nothing(spark, origins):
    tagged = origins.withColumn("sample", F.when(F.col("Origin") == "C", "Test").otherwise("Training"))
    changed = tagged.withColumn("label", F.when(F.col("sample") == "Test", F.lit(999)).otherwise(F.col("label")))
    fit = lambda df: sorted(TargetEncoder(inputCols=["Origin"]).fit(df.where("sample = 'Training'")).mapping.collect())
    assert fit(tagged) == fit(changed)


def test_median_ignores_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    model = MedianImputer(inputCols=["x"], outputCols=["y"]).fit(df)
    assert model.getMedians() == {"x": 2.0}
    assert sorted(r.y for r in model.transform(df).collect()) == [1.0, 2.0, 2.0, 2.0, 3.0, 4.0]


def test_median_of_empty_column_fails(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    with pytest.raises(ValueError):
        MedianImputer(inputCols=["x"], outputCols=["y"]).fit(df)


def test_scaler_divides_by_sample_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "a double, c double")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["a", "c"], outputCol="f"),
        StandardScaler(inputCol="f", outputCol="s", withStd=True, withMean=False),
    ]).fit(df)
    rows = [r.s for r in model.transform(df).select(vector_to_array("s").alias("s")).collect()]
    assert [round(r[0], 4) for r in rows] == [0.7746, 1.5492, 2.3238, 3.0984]
    assert [r[1] for r in rows] == [0.0] * 4


def test_metrics_example_and_constant_label(spark):
    df = spark.createDataFrame([("s", 3.0, 2.5), ("s", -0.5, 0.0), ("s", 2.0, 2.0), ("s", 7.0, 8.0),
                                ("k", 4.0, 3.0), ("k", 4.0, 5.0)], "g string, y double, p double")
    got = {r.g: (r.rmse, r.r2) for r in regression_metrics(df, "y", "p", ["g"]).collect()}
    assert math.isclose(got["s"][0], 0.612372, abs_tol=1e-6) and math.isclose(got["s"][1], 0.948608, abs_tol=1e-6)
    assert got["k"][1] is None
    report = model_comparison(df.withColumnRenamed("g", "sample").withColumnRenamed("y", "label"), {"M": "p"})
    assert {(r.Sample, r.RMSE, r.R_squared) for r in report.collect()} == {("s", 0.612, 0.949), ("k", 1.0, None)}


def small_flights(spark, n=400):
    """Made-up model-input rows with a planted linear signal."""
    df = spark.range(n).select(
        F.col("id").alias("record_id"),
        (F.col("id") % 7 + 1).cast("int").alias("DayofWeek"),
        F.concat(F.lit("O"), (F.col("id") % 5).cast("string")).alias("Origin"),
        F.concat(F.lit("D"), (F.col("id") % 3).cast("string")).alias("Dest"),
        (60 + F.col("id") % 50).cast("int").alias("CRSElapsedTime"),
        ((F.col("id") * 7) % 41 - 10).cast("int").alias("DepDelay"),
        (300 + (F.col("id") * 13) % 900).cast("int").alias("Distance"),
        F.when(F.col("id") % 9 == 0, F.lit(None)).otherwise((5 + F.col("id") % 20).cast("double")).alias("TaxiOut"),
        F.cos(F.col("id")).alias("xDepTime"), F.sin(F.col("id")).alias("yDepTime"),
        F.cos(F.col("id") / 3).alias("xDayofYear"), F.sin(F.col("id") / 3).alias("yDayofYear"),
    )
    return df.withColumn("label", (F.col("DepDelay") + F.col("record_id") % 4 + F.col("DayofWeek")).cast("int"))


def test_linear_residuals_are_orthogonal(spark):
    df = small_flights(spark)
    model = fit_delay_model(df, forest=None)
    scored = model.transform(df).select("label", "prediction_lr", vector_to_array("scaledFeatures").alias("s"))
    rows = scored.collect()
    resid = [r.label - r.prediction_lr for r in rows]
    assert abs(sum(resid)) < 1e-6 * len(rows)
    for j in range(len(FEATURE_COLUMNS)):
        assert abs(sum(e * r.s[j] for e, r in zip(resid, rows))) < 1e-5 * len(rows)


def test_forest_is_repeatable_and_bounded(spark):
    df = small_flights(spark).repartition(2, "record_id").cache()
    settings = ForestSettings(num_trees=10, max_depth=5, max_bins=32)
    a = fit_delay_model(df, forest=settings, linear=False).transform(df).select("record_id", "prediction_rf")
    b = fit_delay_model(df, forest=settings, linear=False).transform(df).select("record_id", "prediction_rf")
    assert sorted(a.collect()) == sorted(b.collect())
    lo, hi, sd = df.agg(F.min("label"), F.max("label"), F.stddev_pop("label")).first()
    preds = [r.prediction_rf for r in a.collect()]
    assert all(lo <= p <= hi for p in preds)
    rmse = math.sqrt(sum((r.label - r.prediction_rf) ** 2 for r in a.join(df, "record_id").collect()) / len(preds))
    assert rmse < sd
