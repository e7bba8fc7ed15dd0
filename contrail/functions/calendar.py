"""Flight dates from month and day texts, placed in a fixed non-leap year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The non-leap year every flight date is placed in, whatever its own year.
CALENDAR_YEAR = 2002


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_leap_day(month: Column | str, day: Column | str) -> Column:
    """Day text with 29 February folded onto 28 February.

    Both parts are read as integers (``'02'`` counts as 2); a part that is
    null or not an integer text never matches, leaving the day unchanged.
    """
    m, d = _col(month), _col(day)
    return F.when((m.try_cast("int") == 2) & (d.try_cast("int") == 29), F.lit("28")).otherwise(d)


def pad_part(part: Column | str) -> Column:
    """Left-pad a date part with '0' to two characters, or cut it to two."""
    return F.lpad(_col(part), 2, "0")


def date_from_parts(month: Column | str, day: Column | str) -> Column:
    """The date (month, day) in the fixed calendar year, null when it does not exist.

    The leap day is folded first, then each part is padded or cut to two
    characters. A part that is not two digits, a month outside 1..12 and a
    day past the month's end all give null. Built from date arithmetic, not
    text parsing, so it never raises under ANSI mode.
    """
    d_txt = pad_part(fold_leap_day(month, day))
    m_txt = pad_part(month)
    m = m_txt.try_cast("int")
    d = d_txt.try_cast("int")
    month_ok = m_txt.rlike("^[0-9]{2}$") & m.between(1, 12)
    first = F.make_date(F.lit(CALENDAR_YEAR), F.when(month_ok, m), F.lit(1))
    last_day = F.dayofmonth(F.last_day(first))
    valid = month_ok & d_txt.rlike("^[0-9]{2}$") & (d >= 1) & (d <= last_day)
    return F.when(valid, F.date_add(first, d - 1))


def day_of_year(date: Column | str) -> Column:
    """Zero-based day of year: 1 January is 0, 1 March 59, 31 December 364."""
    return (F.dayofyear(_col(date)) - 1).cast("int")
