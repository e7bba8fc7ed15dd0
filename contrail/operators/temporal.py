"""Date and clock features: leap-day fold, dates, day of year, padded clocks
and their cyclical encodings.

Minutes of the day and days of the year are fixed domains (1,440 and 365
values). Their encodings are computed once, by Spark, from ``range`` and the
same column expressions, and attached to the rows by a broadcast equi-join
on the padded texts: an invalid clock or date finds no partner and drops
out, and each row pays one hash lookup instead of date arithmetic and six
decimal roundings. The broadcast side never grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import calendar, clock
from contrail.functions.cyclical import DAY_PERIOD, MINUTE_PERIOD, cyclical_pair

CLOCK_COLUMNS: list[str] = ["DepTime", "CRSDepTime", "CRSArrTime"]


def fold_leap_day(df: DataFrame, month: str = "Month", day: str = "DayofMonth") -> DataFrame:
    """29 February becomes 28 February (the day text becomes '28')."""
    return df.withColumn(day, calendar.fold_leap_day(month, day))


def date_from_parts(
    df: DataFrame, month: str = "Month", day: str = "DayofMonth", out: str = "Date"
) -> DataFrame:
    """Add the date in the fixed non-leap year; null when it does not exist."""
    return df.withColumn(out, calendar.date_from_parts(month, day))


def day_of_year(df: DataFrame, date: str = "Date", out: str = "DayofYear") -> DataFrame:
    """Add the zero-based day of year (0..364) of ``date``."""
    return df.withColumn(out, calendar.day_of_year(date))


def pad_clock(df: DataFrame, columns: Sequence[str] = CLOCK_COLUMNS) -> DataFrame:
    """Pad (or cut) clock texts to four characters, in one projection."""
    return df.withColumns({c: clock.pad_clock(c) for c in columns})


def clock_domain(spark: SparkSession, name: str, period: int = MINUTE_PERIOD) -> DataFrame:
    """Every valid clock text ``HHmm`` with ``x<name>``, ``y<name>`` (1,440 rows)."""
    m = F.col("id")
    text = F.concat(F.lpad(F.floor(m / 60).cast("string"), 2, "0"), F.lpad((m % 60).cast("string"), 2, "0"))
    x, y = cyclical_pair(m, period)
    return spark.range(24 * 60).select(text.alias(f"_{name}_clock"), x.alias("x" + name), y.alias("y" + name))


def day_domain(spark: SparkSession, out: str = "DayofYear", period: int = DAY_PERIOD) -> DataFrame:
    """Every day of the fixed year as (MM, dd) texts, with ``out`` (0..364)
    and ``x<out>``, ``y<out>`` (365 rows)."""
    d = F.date_add(F.make_date(F.lit(calendar.CALENDAR_YEAR), F.lit(1), F.lit(1)), F.col("id").cast("int"))
    x, y = cyclical_pair(F.col("id"), period)
    return spark.range(365).select(
        F.lpad(F.month(d).cast("string"), 2, "0").alias("_mm"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("_dd"),
        F.col("id").cast("int").alias(out),
        x.alias("x" + out),
        y.alias("y" + out),
    )


def _join_clock(df: DataFrame, col: str, period: int) -> DataFrame:
    domain = F.broadcast(clock_domain(df.sparkSession, col, period))
    key = f"_{col}_clock"
    return df.join(domain, clock.pad_clock(df[col]) == domain[key], "inner").drop(key)


def _join_day(df: DataFrame, month: str, day: str, out: str, period: int) -> DataFrame:
    domain = F.broadcast(day_domain(df.sparkSession, out, period))
    cond = (calendar.pad_part(df[month]) == domain["_mm"]) & (
        calendar.pad_part(calendar.fold_leap_day(df[month], df[day])) == domain["_dd"]
    )
    return df.join(domain, cond, "inner").drop("_mm", "_dd")


def valid_clock(columns: Sequence[str]):
    """Predicate form of the clock check, for counting rather than joining."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & clock.clock_minute(c).isNotNull()
    return cond


def valid_date(month: str = "Month", day: str = "DayofMonth"):
    """Predicate form of the date check, for counting rather than joining."""
    return calendar.date_from_parts(month, day).isNotNull()


def cyclical_time_encoding(
    df: DataFrame, columns: Sequence[str] = ("DepTime",), period: int = MINUTE_PERIOD
) -> DataFrame:
    """Keep rows whose clocks are all valid and add ``x<col>``, ``y<col>``
    for each; the clock columns come back padded."""
    out = df
    for c in columns:
        out = _join_clock(out, c, period)
    return out.withColumns({c: clock.pad_clock(c) for c in columns})


def cyclical_day_encoding(
    df: DataFrame,
    month: str = "Month",
    day: str = "DayofMonth",
    out: str = "DayofYear",
    period: int = DAY_PERIOD,
) -> DataFrame:
    """Keep rows with a valid date and add the day of year and its
    ``x<out>``, ``y<out>`` encoding."""
    return _join_day(df, month, day, out, period)


def restrict_time_domain(
    df: DataFrame, clock_col: str = "DepTime", month: str = "Month", day: str = "DayofMonth"
) -> DataFrame:
    """Keep rows whose departure clock and calendar date are both valid.

    Only a filter is needed here (no encodings are attached), and the
    predicate form is cheaper than a semi-join to the domains."""
    return df.where(valid_clock([clock_col]) & valid_date(month, day))


def time_features(
    df: DataFrame,
    clock_col: str = "DepTime",
    month: str = "Month",
    day: str = "DayofMonth",
) -> DataFrame:
    """The whole time stage: valid rows only, with the clock encoding, then
    DayofYear and its encoding. Source columns are left in place."""
    return _join_day(_join_clock(df, clock_col, MINUTE_PERIOD), month, day, "DayofYear", DAY_PERIOD)
