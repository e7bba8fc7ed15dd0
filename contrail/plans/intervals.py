"""Ranges that hold a flight's true arrival delay with a stated probability."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.metrics import unpivot_predictions
from contrail.operators.ordered import in_parts, position
from contrail.plans.departures import departure_features_of, one_report_per_flight, saved_or_trained, score
from contrail.plans.model_choice import PREDICTIONS, utc
from contrail.session import broadcast_if_small, read_table, written

LOG = logging.getLogger(__name__)
COVERAGE_PERCENT = 90
CALIBRATION_CUTOFF = "2009-03-01 00:00:00"


def needed_rank(n: Column, percent: int) -> Column:
    """Rank of the error that covers ``percent`` of new flights, given ``n`` past errors."""
    return F.ceil((n + 1) * percent / 100).cast("long")


def error_margins(errors: DataFrame, keys: list[str], percent: int = COVERAGE_PERCENT) -> DataFrame:
    """``keys, n, margin`` from ``errors(keys, error)``: the exact error at the needed rank.

    With fewer errors than that rank, ``margin`` is null. A busy key's errors are
    ranked over many tasks.
    """
    ranked = position(in_parts(errors.select(*keys, "error"), keys, ["error"]), keys, ["error"], "rank")
    sizes = errors.groupBy(*keys).agg(F.count("*").alias("n"))
    sizes = written(sizes.withColumn("rank", needed_rank(F.col("n"), percent)), "calibration-sizes")
    return sizes.join(ranked.select(*keys, "rank", "error"), [*keys, "rank"], "left").select(*keys, "n", F.col("error").alias("margin"))


def calibrated_intervals(
    predictions: DataFrame, errors: DataFrame, percent: int = COVERAGE_PERCENT
) -> DataFrame:
    """Add ``n, lower, upper`` to ``predictions(Model, Origin, prediction, ...)``.

    The range reaches as far as the needed error of the same model at the same
    airport in ``errors(Model, Origin, error)``. Airports with too few errors use
    those of all airports; with too few of these the range is null.
    """
    own = written(error_margins(errors.filter("Origin is not null"), ["Model", "Origin"], percent), "airport-margins")
    # One row per model.
    general = written(error_margins(errors, ["Model"], percent), "general-margins").withColumnsRenamed({"n": "n_all", "margin": "margin_all"})
    known = own.filter("margin is not null")
    joined = predictions.join(broadcast_if_small(known, known.count()), ["Model", "Origin"], "left").join(F.broadcast(general), "Model", "left")
    margin = F.coalesce("margin", "margin_all")
    return joined.select(
        *predictions.columns, F.coalesce("n", "n_all", F.lit(0)).cast("long").alias("n"),
        (F.col("prediction") - margin).alias("lower"), (F.col("prediction") + margin).alias("upper"),
    )


def interval_coverage(intervals: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per model: later flights whose delay is known by now, and the share within the range."""
    actual = one_report_per_flight(arrivals.filter("ArrDelay is not null").select("flight_id", "ArrDelay"))
    inside = F.col("ArrDelay").between(F.col("lower"), F.col("upper"))
    return intervals.join(actual, "flight_id").groupBy("Model").agg(
        F.count("*").alias("flights"), F.avg(inside.cast("int")).alias("covered"), F.avg(F.col("upper") - F.col("lower")).alias("mean_width")
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, model_path: str | None = None, cutoff: str = CALIBRATION_CUTOFF
) -> DataFrame:
    """A range for the arrival delay of every flight that left from ``cutoff``
    (UTC) on, which holds the true delay 90% of the time.

    Ranges come from the models' errors on earlier live flights at the same
    airport, as far as both reports had come by then. No shape of the errors is
    assumed. The share of later flights that lay within their range is logged;
    :func:`prediction_interval_coverage` returns it.
    """
    model = saved_or_trained(spark, data_dir, model_path)
    features = one_report_per_flight(departure_features_of(read_table(spark, data_dir, "departures")))
    scored = score(model, features, keep=["Origin"])
    long = written(unpivot_predictions(scored, PREDICTIONS, ["flight_id", "departed_at", "reported_at", "Origin"]), "live-predictions")
    arrivals = read_table(spark, data_dir, "arrivals")
    known = arrivals.filter((F.col("reported_at") < utc(cutoff)) & F.col("ArrDelay").isNotNull())
    past = long.filter((F.col("departed_at") < utc(cutoff)) & (F.col("reported_at") < utc(cutoff)))
    errors = past.join(one_report_per_flight(known.select("flight_id", "ArrDelay")), "flight_id").select(
        "Model", "Origin", F.abs(F.col("ArrDelay") - F.col("prediction")).alias("error")
    )
    later = long.filter(F.col("departed_at") >= utc(cutoff)).drop("reported_at")
    intervals = written(calibrated_intervals(later, written(errors, "live-errors")), "prediction-intervals")
    for row in interval_coverage(intervals, arrivals).collect():
        LOG.info("%s: %.1f%% of %d later flights within their range", row["Model"], 100 * (row["covered"] or math.nan), row["flights"])
    return intervals.select("Model", "flight_id", "departed_at", "n", "prediction", "lower", "upper")


def prediction_interval_coverage(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How many later flights lay within their range, and how wide the ranges were, per model."""
    return interval_coverage(prediction_intervals(spark, data_dir, model_path), read_table(spark, data_dir, "arrivals"))
