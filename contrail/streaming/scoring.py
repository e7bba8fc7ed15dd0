"""Continuous scoring of departure reports with a fixed, trained model.

Reports are deduplicated per flight within a watermark on ``reported_at``
(re-sent reports are copies), prepared like batch departures and scored.
The Parquet file sink records committed batches in its own log, so output
is exactly once across restarts. Reports that arrive days after their
departure are scored: the watermark is on report time, not departure time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from contrail.ml.delay_model import DelayModel
from contrail.plans.departures import departure_features_of, score

# How far a report may lie behind the newest one and still count; re-sent
# copies are recognised over the same time.
RESEND_WINDOW = "5 days"


def scored_departures(departures_stream: DataFrame, model: DelayModel, resend_window: str = RESEND_WINDOW) -> DataFrame:
    """One scored row per flight: flight_id, departed_at, reported_at and both predictions."""
    first = departures_stream.withWatermark("reported_at", resend_window).dropDuplicatesWithinWatermark(["flight_id"])
    return score(model, departure_features_of(first))


def start_departure_scoring(
    departures_stream: DataFrame,
    model: DelayModel,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        scored_departures(departures_stream, model)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
