"""Points on a circle for periodic values such as minute of day or day of year."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisors of the two periodic features: one less than the number of values,
# so the last value (23:59, 31 December) lands on the first (00:00, 1 January).
MINUTE_PERIOD = 1439
DAY_PERIOD = 364


def cyclical_pair(value: Column, period: int, scale: int = 6) -> tuple[Column, Column]:
    """(x, y) = (cos theta, sin theta) with theta = 2*pi*value/period.

    The angle is rounded to ``scale`` places before the cosine and sine,
    and both results are rounded again, half away from zero.
    """
    theta = F.round(F.lit(2.0 * math.pi) * value / F.lit(float(period)), scale)
    return F.round(F.cos(theta), scale), F.round(F.sin(theta), scale)
