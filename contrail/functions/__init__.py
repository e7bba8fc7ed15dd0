"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from contrail.functions.calendar import (
    date_from_parts,
    day_of_year,
    fold_leap_day,
    pad_part,
)
from contrail.functions.clock import clock_minute, pad_clock
from contrail.functions.cyclical import cyclical_pair
from contrail.functions.hashing import keyed_bucket, keyed_sample
from contrail.functions.numbers import parse_double, parse_int, is_bad_double, is_bad_int

__all__ = [
    "clock_minute", "cyclical_pair", "date_from_parts", "day_of_year",
    "fold_leap_day", "is_bad_double", "is_bad_int", "keyed_bucket",
    "keyed_sample", "pad_clock", "pad_part", "parse_double", "parse_int",
]
