"""Continuous ingest of delivered CSV lines into the typed flight table.

The stream of lines is processed per micro-batch with the batch ingest
steps: header check per file, typed rows of accepted files, quarantine of
rejected ones, and a log row per file. Each output is written under the
micro-batch id with partition overwrite, so a batch replayed after a crash
replaces its own partial output. Files are checked within the batch that
brings them, so a delivered file must arrive whole in one batch (a file
source does this when each source file holds whole deliveries). Files with
an older delivery time than ones already processed are ingested like any
other: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.sources import feed_lines as fl


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def ingest_batch(lines: DataFrame, batch_id: int, table_path: str, quarantine_path: str, log_path: str) -> None:
    statuses = fl.validate_files(lines).persist()
    try:
        _overwrite_batch(fl.accepted_rows(lines, statuses), table_path, batch_id)
        _overwrite_batch(fl.rejected_lines(lines, statuses), quarantine_path, batch_id)
        _overwrite_batch(statuses.withColumn("ingested_at", F.current_timestamp()), log_path, batch_id)
    finally:
        statuses.unpersist()


def start_feed_ingest(
    lines_stream: DataFrame,
    table_path: str,
    quarantine_path: str,
    log_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what is there and stops."""
    writer = lines_stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, table_path, quarantine_path, log_path)
    ).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
