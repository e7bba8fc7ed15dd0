"""Onward flights that passengers of an arriving flight can reach or may miss."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.departures import one_report_per_flight
from contrail.session import read_table, written

SHORTEST_MINUTES, LONGEST_MINUTES = 45, 180
MINUTE = 60_000_000
SPAN = (LONGEST_MINUTES - SHORTEST_MINUTES) * MINUTE
# Onward flights that are counted together, in whole time bins of an airport.
GROUP_FLIGHTS = 100_000


def count_below(points: np.ndarray, first: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each query, how many of the ``first`` leading ``points`` are under its limit.

    Points are sorted inside blocks of 1, 2, 4 and more; any leading stretch is made
    of one block for each binary digit of its length, which a binary search counts.
    """
    values = np.unique(points)
    ranks, wanted = np.searchsorted(values, points), np.searchsorted(values, limits)
    found, place, width = np.zeros(len(first), np.int64), np.arange(len(points)), len(values) + 1
    for digit in range(len(points).bit_length()):
        keys = np.sort((place >> digit) * width + ranks)
        used = np.flatnonzero(first >> digit & 1)
        block = (first[used] >> digit) - 1
        found[used] += np.searchsorted(keys, block * width + wanted[used]) - (block << digit)
    return found


def _count(group: pd.DataFrame) -> pd.DataFrame:
    """Connections and those at risk, for arrivals and onward flights of many airports and time bins.

    Times are counted from the start of the bin and placed on one line, bin after bin.
    """
    place = group.groupby(["airport", "bin"]).ngroup().to_numpy() * (SPAN + 1)
    onward = group["low"].isna().to_numpy()
    start = group["bin"].to_numpy() * SPAN

    def on_line(column: str, rows: np.ndarray) -> np.ndarray:
        return place[rows] + np.clip(group[column].to_numpy(dtype=np.int64, na_value=0)[rows] - start[rows], -1, SPAN)

    scheduled, left = on_line("scheduled", onward), group["time"].to_numpy(np.int64)
    order = np.argsort(scheduled, kind="stable")
    begin = np.searchsorted(scheduled[order], on_line("low", ~onward), side="left")
    # A bin's end belongs to the next bin.
    end = np.searchsorted(scheduled[order], np.minimum(on_line("high", ~onward), place[~onward] + SPAN - 1), side="right")
    points, limits = left[onward][order], left[~onward]
    at_risk = count_below(points, end, limits) - count_below(points, begin, limits)
    return pd.DataFrame({"flight_id": group["flight_id"][~onward], "connections": end - begin, "at_risk": at_risk})


def connections_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every arriving flight, the departures that passengers could connect to
    by schedule, and how many of these left too soon after the actual arrival.

    A connection leaves the same airport 45 to 180 minutes after the scheduled
    arrival. It is at risk if it really left less than 45 minutes after the
    flight arrived. Departures are kept in time bins as long as that window, and
    each arrival asks its own and the next bin; flights are counted there, never
    paired, so a busy airport costs no more per flight than a quiet one.
    """
    shortest = SHORTEST_MINUTES * MINUTE
    reports = read_table(spark, data_dir, "departures").select("flight_id", "departed_at", "DepDelay", "Origin", "Dest")
    departed = F.unix_micros("departed_at")
    departures = written(one_report_per_flight(reports).select(
        "flight_id", "Origin", "Dest", departed.alias("time"), (departed - F.col("DepDelay").cast("long") * MINUTE).alias("scheduled")
    ), "onward-flights")
    arrivals = read_table(spark, data_dir, "arrivals").filter("ArrDelay is not null").select("flight_id", "arrived_at", "ArrDelay")
    arrived = F.unix_micros("arrived_at")
    low = arrived - F.col("ArrDelay").cast("long") * MINUTE + shortest
    asked = departures.filter("Dest is not null").join(one_report_per_flight(arrivals), "flight_id")
    asked = asked.select(
        "*", low.alias("low"), (low + SPAN).alias("high"), (arrived + shortest).alias("limit")
    )

    def bin_of(time: Column) -> Column:
        return F.floor(time / SPAN).cast("long")

    nothing = F.lit(None).cast("long")
    onward = departures.filter("Origin is not null and scheduled is not null").select(
        F.col("Origin").alias("airport"), bin_of(F.col("scheduled")).alias("bin"), "flight_id", "scheduled", "time",
        nothing.alias("low"), nothing.alias("high"),
    )
    queries = asked.select(
        F.col("Dest").alias("airport"), F.explode(F.sequence(bin_of(F.col("low")), bin_of(F.col("high")))).alias("bin"),
        "flight_id", nothing.alias("scheduled"), F.col("limit").alias("time"), "low", "high",
    )
    groups = departures.count() // GROUP_FLIGHTS + 1
    group = F.pmod(F.xxhash64("airport", "bin"), F.lit(groups))
    counted = onward.union(queries).groupBy(group).applyInPandas(_count, "flight_id long, connections long, at_risk long")
    totals = counted.groupBy("flight_id").agg(F.sum("connections").alias("connections"), F.sum("at_risk").alias("at_risk"))
    # A flight with odd times may seem to connect to itself.
    itself = F.coalesce((F.col("Origin") == F.col("Dest")) & F.col("scheduled").between(F.col("low"), F.col("high")), F.lit(False))
    risky = itself & (F.col("time") < F.col("limit"))
    return asked.join(totals, "flight_id").select(
        "flight_id", "Dest", "arrived_at", (F.col("connections") - itself.cast("long")).alias("connections"),
        (F.col("at_risk") - risky.cast("long")).alias("at_risk"),
    )
