"""Continuously maintained daily accuracy of the delay models.

Scored departures (one per flight) are joined with arrival reports (one per
flight, known delay only) as a stream-stream join. The join's state is
bounded by watermarks on report time and a time-range condition: reports
count up to five days after their event, so a flight's two reports lie
within a week of each other. Each micro-batch's matched pairs are reduced
to additive sums per (day, model) and written under the batch id; the
daily metrics are a small aggregate over those sums, so a replayed batch
replaces its own sums and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.ml.delay_model import PREDICTION_LR, PREDICTION_RF, DelayModel
from contrail.operators.metrics import unpivot_predictions
from contrail.plans.departures import utc_day
from contrail.streaming.scoring import RESEND_WINDOW, scored_departures

# Longest gap between a departure report and the arrival report of the same flight.
REPORT_GAP = "7 days"


def matched_pairs(departures_stream: DataFrame, arrivals_stream: DataFrame, model: DelayModel) -> DataFrame:
    preds = scored_departures(departures_stream, model).select(
        F.col("flight_id").alias("d_flight_id"), "departed_at", F.col("reported_at").alias("d_reported_at"),
        PREDICTION_LR, PREDICTION_RF,
    )
    actual = (
        arrivals_stream.where(F.col("ArrDelay").isNotNull())
        .withWatermark("reported_at", RESEND_WINDOW)
        .dropDuplicatesWithinWatermark(["flight_id"])
        .select(F.col("flight_id").alias("a_flight_id"), "ArrDelay", F.col("reported_at").alias("a_reported_at"))
    )
    cond = (
        (F.col("d_flight_id") == F.col("a_flight_id"))
        & (F.col("a_reported_at") >= F.col("d_reported_at") - F.expr(f"INTERVAL {REPORT_GAP}"))
        & (F.col("a_reported_at") <= F.col("d_reported_at") + F.expr(f"INTERVAL {REPORT_GAP}"))
    )
    return preds.join(actual, cond, "inner")


def batch_sums(pairs: DataFrame) -> DataFrame:
    """Additive accuracy sums per (day, model) for one batch of pairs."""
    long = unpivot_predictions(
        pairs.withColumn("day", utc_day(F.col("departed_at"))),
        {"Lr": PREDICTION_LR, "Rf": PREDICTION_RF},
        ["day", "ArrDelay"],
        model_col="model",
    )
    err = F.col("ArrDelay").cast("double") - F.col("prediction")
    y = F.col("ArrDelay").cast("long")
    return long.groupBy("day", "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(y).alias("sum_y"),
        F.sum(y * y).alias("sum_y2"),
    )


def _write_sums(pairs: DataFrame, batch_id: int, path: str) -> None:
    (
        batch_sums(pairs)
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def start_monitoring(
    departures_stream: DataFrame,
    arrivals_stream: DataFrame,
    model: DelayModel,
    sums_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        matched_pairs(departures_stream, arrivals_stream, model)
        .writeStream.foreachBatch(lambda df, batch_id: _write_sums(df, batch_id, sums_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_accuracy_from_sums(spark: SparkSession, sums_path: str) -> DataFrame:
    """(day, model, n, rmse, r2) from all committed batch sums."""
    totals = spark.read.parquet(sums_path).groupBy("day", "model").agg(
        F.sum("n").alias("n"), F.sum("sse").alias("sse"), F.sum("sum_y").alias("sy"), F.sum("sum_y2").alias("syy")
    )
    # Exact integers: a constant delay must give exactly 0, whatever its size.
    n, sy, syy = (F.col(c).cast("decimal(19,0)") for c in ("n", "sy", "syy"))
    sst = (n * syy - sy * sy).cast("double") / F.col("n")
    return totals.select(
        "day",
        "model",
        F.col("n").cast("long").alias("n"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )
