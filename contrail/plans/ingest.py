"""Batch ingest of delivered CSV lines into a typed flight table.

Each run takes the files not yet recorded in the ingest log, checks every
file's header, writes the typed rows of accepted files to the flight table
and the lines of rejected files to a quarantine table with the reason, and
finally records the files in the log. Data is written under a batch number
with partition overwrite, and the log is written last, so a run that stops
part-way is simply repeated: it gets the same batch number and replaces
its own partial output. Readers see only batches recorded in the log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import materialize, path_exists, read_table, scratch_path
from contrail.sources import feed_lines as fl

LOG = logging.getLogger(__name__)
LINES = "feed_lines"


def _write_batch(df: DataFrame, path: str, batch: int) -> None:
    (
        df.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str, log_path: str) -> DataFrame:
    """Ingest files of ``lines`` not yet in the log; returns this run's log rows."""
    spark = lines.sparkSession
    batch = 0
    if path_exists(spark, log_path):
        log = spark.read.parquet(log_path)
        lines = lines.join(log.select("file_name"), on="file_name", how="left_anti")
        last = log.agg(F.max("batch")).collect()[0][0]
        batch = 0 if last is None else int(last) + 1
    statuses = materialize(fl.validate_files(lines))
    _write_batch(fl.accepted_rows(lines, statuses), table_path, batch)
    _write_batch(fl.rejected_lines(lines, statuses), quarantine_path, batch)
    run_log = statuses.withColumns({"batch": F.lit(batch), "ingested_at": F.current_timestamp()})
    run_log.write.mode("append").parquet(log_path)
    rejected = statuses.where(F.col("status") == fl.STATUS_MISMATCH).count()
    if rejected:
        LOG.warning("ingest batch %d: %d file(s) rejected and quarantined", batch, rejected)
    return run_log


def read_ingested(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The flight table restricted to batches the log has committed."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], flight_table_schema())
    committed = spark.read.parquet(log_path).select("batch").distinct()
    return spark.read.parquet(table_path).join(committed, on="batch", how="left_semi").drop("batch")


def flight_table_schema():
    from pyspark.sql import types as T

    from contrail.sources.layout import FLIGHT_SCHEMA

    head = [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
    return T.StructType(head + list(FLIGHT_SCHEMA.fields))


# --- jobs over the feed_lines table ------------------------------------------------

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every non-empty data line of every delivered file."""
    return fl.parse_lines(read_table(spark, data_dir, LINES))


def csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header status and data-line count of each delivered file."""
    return fl.validate_files(read_table(spark, data_dir, LINES))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed data lines per delivered file."""
    return fl.quality_report(read_table(spark, data_dir, LINES))


def flight_feed_ingest(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Ingest the delivered lines into a typed flight table and read it back.

    ``target_dir`` holds the flight table, the quarantine and the ingest
    log; a fresh folder in the shared checkpoint root is used by default.
    """
    target = target_dir or scratch_path(spark, "flight-ingest")
    table, quarantine, log = f"{target}/flights", f"{target}/quarantine", f"{target}/ingest_log"
    ingest_lines(read_table(spark, data_dir, LINES), table, quarantine, log)
    return read_ingested(spark, table, log)
