"""Delivered CSV files held as text lines: (file_name, line_no, line, ...).

Line 1 of each file is its header. Data lines are split on every comma and
typed by the flight layout. Everything here is column expressions plus one
aggregate per file, so a feed of any size is read in parallel and a large
file is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.numbers import is_bad_double, is_bad_int, parse_double, parse_int
from contrail.session import broadcast_if_small, materialize
from contrail.sources.errors import InputPathError, SchemaMismatchError
from contrail.sources.layout import FLIGHT_LAYOUT, LAYOUT_NAMES

LAYOUT_HEADER = ",".join(LAYOUT_NAMES)
STATUS_OK, STATUS_EMPTY, STATUS_MISMATCH = "ok", "empty", "schema_mismatch"


def header_matches(line: Column) -> Column:
    """True when a header line names the layout columns in order, ignoring case."""
    return F.coalesce(F.lower(line) == F.lit(LAYOUT_HEADER.lower()), F.lit(False))


def is_data_line(line_no: str = "line_no", line: str = "line") -> Column:
    return (F.col(line_no) > 1) & (F.length(F.col(line)) > 0)


def typed_fields(line: Column) -> list[Column]:
    """The 29 layout columns parsed from one CSV text line.

    Missing trailing fields are null, extra fields are ignored and an empty
    field is null. Numbers that do not parse as their type are null; text
    keeps 'NA', case and spaces.
    """
    fields = F.split(line, ",", -1)
    out = []
    for i, (name, dtype) in enumerate(FLIGHT_LAYOUT):
        raw = F.get(fields, i)
        text = F.when(F.length(raw) > 0, raw)
        if isinstance(dtype, T.IntegerType):
            value = parse_int(text)
        elif isinstance(dtype, T.DoubleType):
            value = parse_double(text)
        else:
            value = text
        out.append(value.alias(name))
    return out


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One typed row per non-empty data line (line_no > 1), headers unchecked."""
    return lines.where(is_data_line()).select(*keep, *typed_fields(F.col("line")))


def validate_files(lines: DataFrame) -> DataFrame:
    """One row per file: status ('ok', 'empty', 'schema_mismatch') and the
    number of non-empty data lines.

    The header is reduced to a 0/1 match flag before aggregating, so the
    per-file aggregate keeps fixed-width buffers and stays hash-based (a
    string max would force a sort of every line).
    """
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, header_matches(F.col("line")).cast("int"))).alias("_header_ok"),
        F.count(F.when(is_data_line(), 1)).alias("data_lines"),
    )
    status = (
        F.when(F.coalesce(F.col("_header_ok"), F.lit(0)) != 1, F.lit(STATUS_MISMATCH))
        .when(F.col("data_lines") == 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )
    return per_file.select("file_name", status.alias("status"), F.col("data_lines").cast("long"))


def _bad_number(fields: Column) -> Column:
    cond = F.lit(False)
    for i, (_, dtype) in enumerate(FLIGHT_LAYOUT):
        raw = F.get(fields, i)
        if isinstance(dtype, T.IntegerType):
            cond = cond | F.coalesce(is_bad_int(raw), F.lit(False))
        elif isinstance(dtype, T.DoubleType):
            cond = cond | F.coalesce(is_bad_double(raw), F.lit(False))
    return cond


def quality_report(lines: DataFrame) -> DataFrame:
    """Per file: data lines and how many are empty, short, long or hold a
    number that does not parse."""
    n_fields = len(LAYOUT_NAMES)
    data = F.col("line_no") > 1
    non_empty = F.length(F.col("line")) > 0
    fields = F.split(F.col("line"), ",", -1)
    width = F.size(fields)
    return lines.groupBy("file_name").agg(
        F.count(F.when(data, 1)).cast("long").alias("data_lines"),
        F.count(F.when(data & ~non_empty, 1)).cast("long").alias("empty_lines"),
        F.count(F.when(data & non_empty & (width < n_fields), 1)).cast("long").alias("short_lines"),
        F.count(F.when(data & non_empty & (width > n_fields), 1)).cast("long").alias("long_lines"),
        F.count(F.when(data & non_empty & _bad_number(fields), 1)).cast("long").alias("bad_numbers"),
    )


def accepted_rows(lines: DataFrame, statuses: DataFrame | None = None) -> DataFrame:
    """Typed rows of files whose header matches the layout.

    The per-file statuses are counted: within the broadcast limit no line is
    shuffled; beyond it, a sort-merge join can split large files.
    """
    statuses = statuses if statuses is not None else materialize(validate_files(lines))
    ok = statuses.where(F.col("status") != STATUS_MISMATCH).select("file_name")
    ok = broadcast_if_small(ok, ok.count())
    kept = lines.join(ok, on="file_name", how="left_semi")
    return parse_lines(kept, keep=("file_name", "line_no", "delivered_at"))


def rejected_lines(lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """All lines of files whose header fails, with the reason."""
    bad = statuses.where(F.col("status") == STATUS_MISMATCH).select("file_name", F.col("status").alias("reason"))
    return lines.join(broadcast_if_small(bad, bad.count()), on="file_name", how="inner")


def read_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Typed rows of one delivered file, checked before use.

    Raises :class:`InputPathError` when no line of ``file_name`` exists and
    :class:`SchemaMismatchError` when its header does not match the layout.
    Only the file's one status row is brought to the driver.
    """
    one = lines.where(F.col("file_name") == F.lit(file_name))
    status = validate_files(one).select("status").collect()
    if not status:
        raise InputPathError(file_name)
    if status[0]["status"] == STATUS_MISMATCH:
        raise SchemaMismatchError(f"header of {file_name} does not match the flight layout")
    return parse_lines(one, keep=("file_name", "line_no", "delivered_at"))
