"""Delivered flight CSV files on storage.

Before any file is read as data, each file's first line is checked against
the layout. Files that fail are reported and left out; the rest are read
with Spark's CSV reader under the fixed schema, which checks each header
again (ignoring case) while parsing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import broadcast_if_small, empty_files, materialize
from contrail.sources.errors import InputPathError, SchemaMismatchError
from contrail.sources.feed_lines import STATUS_MISMATCH, STATUS_OK, header_matches
from contrail.sources.layout import FLIGHT_SCHEMA


def _text(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise InputPathError(path) from exc
        raise


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its URL-encoded path and header status. Files without
    any byte have no header and do not match.

    The first line of a file is the first row read from the split that
    starts at offset 0; ``monotonically_increasing_id`` follows read order
    within a task, so the smallest id in that split is line 1. Each line is
    reduced to a match flag and only the flag of the smallest id is kept
    (``min_by`` over fixed-width values, a hash aggregate): one small row
    per file is shuffled, never the file's lines.
    """
    text = _text(spark, path)
    first_split = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("_pos"),
        header_matches(F.col("value")).alias("_ok"),
    ).where(F.col("start") == 0)
    headers = first_split.groupBy("file_path").agg(F.min_by("_ok", "_pos").alias("_ok"))
    status = F.when(F.col("_ok"), F.lit(STATUS_OK)).otherwise(F.lit(STATUS_MISMATCH))
    empty = [(name, STATUS_MISMATCH) for name in empty_files(spark, path)]
    return headers.select("file_path", status.alias("status")).union(
        spark.createDataFrame(empty, "file_path string, status string")
    )


def read_flight_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Typed CSV scan with the fixed layout; a mismatched header raises
    :class:`SchemaMismatchError` when the data is read."""
    df = spark.read.csv(paths, schema=FLIGHT_SCHEMA, header=True, enforceSchema=False, sep=",")
    return df.select(*FLIGHT_SCHEMA.fieldNames())


def check_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read eagerly enough to surface input errors, with their real cause.

    Raises :class:`InputPathError` for a missing path and
    :class:`SchemaMismatchError` when any file's header does not match.
    """
    _text(spark, path)
    bad = file_headers(spark, path).where(F.col("status") == STATUS_MISMATCH).select("file_path").limit(1).collect()
    if bad:
        raise SchemaMismatchError(f"header of {bad[0]['file_path']} does not match the flight layout")
    return read_flight_csv(spark, path)


def read_delivered_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows of accepted files, per-file header status).

    The folder is read once under the fixed layout, and rows of rejected
    files are left out by the path that Spark gives for each row. File names
    may hold any character, and no list of them passes through the driver.
    """
    headers = materialize(file_headers(spark, path))
    rejected = headers.where(F.col("status") == STATUS_MISMATCH).select("file_path")
    rows = spark.read.csv(path, schema=FLIGHT_SCHEMA, header=True, enforceSchema=True, sep=",")
    rows = rows.withColumn("file_path", F.col("_metadata.file_path"))
    accepted = rows.join(broadcast_if_small(rejected, rejected.count()), "file_path", "left_anti")
    return accepted.select(*FLIGHT_SCHEMA.fieldNames()), headers
