"""Strict number parsing for delimited text fields.

A field that is not a number of the column's type becomes null. An int is
an optional sign and digits within 32 bits; a double also allows a decimal
point, an exponent and 'NaN'. Whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def _present(text: Column) -> Column:
    return (F.length(text) > 0) & (text != F.lit("NA"))


def is_bad_int(text: Column) -> Column:
    """True for a non-empty, non-'NA' field that does not parse as an int."""
    return _present(text) & parse_int(text).isNull()


def is_bad_double(text: Column) -> Column:
    """True for a non-empty, non-'NA' field that does not parse as a double."""
    return _present(text) & parse_double(text).isNull()
