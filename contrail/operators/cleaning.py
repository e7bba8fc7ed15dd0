"""Row cleaning: remove leaking columns, unusable rows and label outliers.

Every step is a projection or a filter, so a chain of them compiles to one
scan with the predicates pushed into the Parquet reader and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.layout import (
    CANCELLED,
    LABEL,
    LABEL_SOURCE,
    LEAKAGE_COLUMNS,
    REQUIRED_COLUMNS,
)


def drop_leakage_columns(df: DataFrame, columns: Sequence[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Remove columns that leak the outcome or that the model never uses."""
    return df.drop(*columns)


def labelled(col: str = LABEL_SOURCE) -> Column:
    return F.col(col).isNotNull()


def filter_labelled(df: DataFrame, col: str = LABEL_SOURCE) -> DataFrame:
    """Keep rows with a known label."""
    return df.where(labelled(col))


def operated(col: str = CANCELLED, value: int = 0) -> Column:
    return F.col(col) == F.lit(value)


def filter_not_cancelled(df: DataFrame, col: str = CANCELLED, value: int = 0) -> DataFrame:
    """Keep flights whose flag equals ``value`` (null removes), then drop the flag."""
    return df.where(operated(col, value)).drop(col)


def in_range(col: str = LABEL_SOURCE, lo: int = -20, hi: int = 80) -> Column:
    return F.col(col).between(lo, hi)


def filter_delay_outliers(df: DataFrame, col: str = LABEL_SOURCE, lo: int = -20, hi: int = 80) -> DataFrame:
    """Keep labels from ``lo`` to ``hi``, both included; a null label is removed."""
    return df.where(in_range(col, lo, hi))


def complete(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``columns``. The text 'NA' is a value."""
    return df.where(complete(columns))


def designate_label(df: DataFrame, col: str = LABEL_SOURCE, label: str = LABEL) -> DataFrame:
    """Rename the target column to ``label`` in place."""
    return df.withColumnRenamed(col, label)


def clean_flights(df: DataFrame) -> DataFrame:
    """The job's cleaning stage: leakage columns dropped; labelled, operated,
    in-range and complete rows kept; the cancellation flag dropped.

    The four row rules are independent predicates, so their order does not
    matter; Catalyst merges them into one filter at the scan.
    """
    return (
        df.transform(drop_leakage_columns)
        .transform(filter_labelled)
        .transform(filter_not_cancelled)
        .transform(filter_delay_outliers)
        .transform(drop_incomplete_rows)
    )
