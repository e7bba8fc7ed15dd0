"""Delays that an aircraft carries from one flight to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.ordered import PART, in_parts, latest_value, position
from contrail.plans.departures import one_report_per_flight
from contrail.session import read_table, written

TURNAROUND_MINUTES = 30
NO_AIRCRAFT = ["", "NA", "0"]
MINUTE = 60_000_000


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many minutes of each departure's delay came from the same aircraft's
    flight before it, and the flight with which that chain of delays began.

    An aircraft can leave half an hour after it arrived. What this leaves of the
    time after the scheduled departure is carried over, but never more than the
    flight's delay. ``leg`` counts the flights of the chain so far. Flights
    without a named aircraft stand alone. An aircraft's flights are followed
    through all parts of the table; none is gathered in one task.
    """
    arrived = one_report_per_flight(read_table(spark, data_dir, "arrivals").select("flight_id", "arrived_at"))
    departures = read_table(spark, data_dir, "departures").select("flight_id", "departed_at", "DepDelay", "TailNum")
    flights = one_report_per_flight(departures).join(arrived, "flight_id", "left").select(
        "flight_id", F.unix_micros("departed_at").alias("departed"), F.unix_micros("arrived_at").alias("arrived"),
        F.coalesce("DepDelay", F.lit(0)).cast("long").alias("delay"), F.trim("TailNum").alias("aircraft"),
    )
    flights = written(flights, "aircraft-flights")
    named = F.coalesce(~F.col("aircraft").isin(NO_AIRCRAFT), F.lit(False))
    alone = flights.filter(~named).select("flight_id", F.lit(0.0).alias("carried_minutes"), F.col("flight_id").alias("first_flight_id"), F.lit(1).cast("long").alias("leg"))

    keys, order = ["aircraft"], ["departed", "flight_id"]
    rows = in_parts(flights.filter(named), keys, order)
    rows = latest_value(rows, keys, order, F.struct("arrived"), "previous", before=True)
    late = F.col("previous.arrived") + TURNAROUND_MINUTES * MINUTE - (F.col("departed") - F.col("delay") * MINUTE)
    carried = F.greatest(F.lit(0), F.least(late, F.greatest(F.lit(0), F.col("delay") * MINUTE)))
    carried = F.when(F.col("previous.arrived").isNull(), 0).otherwise(carried)
    rows = position(rows.withColumn("carried", carried).drop("previous"), keys, order, "number")
    rows = written(rows.select("aircraft", PART, *order, "carried", "number"), "carried-delays")

    begins = F.when(F.col("carried") == 0, F.struct("flight_id", "number"))
    chained = latest_value(rows, keys, order, begins, "first")
    return chained.select(
        "flight_id", (F.col("carried") / MINUTE).alias("carried_minutes"), F.col("first.flight_id").alias("first_flight_id"),
        (F.col("number") - F.col("first.number") + 1).alias("leg"),
    ).union(alone)
