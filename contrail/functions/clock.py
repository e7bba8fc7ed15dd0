"""Local clock texts written as ``HHmm`` without leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_clock(col: Column | str) -> Column:
    """Left-pad a clock text with '0' to four characters.

    ``lpad`` also cuts longer texts to their first four characters, so
    ``'12005'`` becomes ``'1200'``; ``'NA'`` becomes ``'00NA'``.
    """
    return F.lpad(F.col(col) if isinstance(col, str) else col, 4, "0")


def clock_minute(col: Column | str) -> Column:
    """Minute of day (0..1439) of a clock text, or null when it is invalid.

    Valid means: after padding, exactly four digits ``HHmm`` with
    ``HH <= 23`` and ``mm <= 59``. ``'2400'``, ``'1565'``, ``'+930'``,
    ``'NA'`` and null are invalid.
    """
    padded = pad_clock(col)
    hh = F.substring(padded, 1, 2).try_cast("int")
    mm = F.substring(padded, 3, 2).try_cast("int")
    valid = padded.rlike("^[0-9]{4}$") & (hh <= 23) & (mm <= 59)
    return F.when(valid, hh * 60 + mm)
