"""Regression metrics as grouped aggregates.

All models and samples are evaluated in one pass: predictions are unpivoted
into (model, prediction) pairs and a single groupBy computes every metric,
instead of one job per model, sample and metric.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _err2(label: str, prediction: str) -> Column:
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return err * err


def rmse_expr(label: str, prediction: str) -> Column:
    """sqrt(mean((label - prediction)^2))."""
    return F.sqrt(F.avg(_err2(label, prediction)))


def r2_expr(label: str, prediction: str) -> Column:
    """1 - SSE/SST with SST about the group's own mean label; null when SST is 0."""
    sse = F.sum(_err2(label, prediction))
    sst = F.var_pop(F.col(label).cast("double")) * F.count(F.col(label))
    return F.when(sst > 0, F.lit(1.0) - sse / sst)


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str], with_count: bool = False
) -> DataFrame:
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    aggs += [rmse_expr(label, prediction).alias("rmse"), r2_expr(label, prediction).alias("r2")]
    return df.groupBy(*by).agg(*aggs)


def unpivot_predictions(
    df: DataFrame, predictions: Mapping[str, str], keep: Sequence[str], model_col: str = "Model"
) -> DataFrame:
    """One row per input row and model: ``keep`` columns, model name, prediction."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias(model_col), F.col(col).cast("double").alias("prediction"))
                for name, col in predictions.items()
            ]
        )
    )
    return df.select(*keep, pairs.alias("_p")).select(*keep, f"_p.{model_col}", "_p.prediction")


def model_comparison(
    df: DataFrame,
    predictions: Mapping[str, str],
    label: str = "label",
    sample: str = "sample",
    places: int = 3,
) -> DataFrame:
    """(Model, Sample, RMSE, R_squared) for each model and sample, rounded."""
    long = unpivot_predictions(df, predictions, [sample, label])
    return long.groupBy("Model", F.col(sample).alias("Sample")).agg(
        F.round(rmse_expr(label, "prediction"), places).alias("RMSE"),
        F.round(r2_expr(label, "prediction"), places).alias("R_squared"),
    )
