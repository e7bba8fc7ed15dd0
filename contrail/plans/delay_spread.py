"""How delays spread from airport to airport through the route network."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import broadcast_if_small, read_table, written

PASSED_ON = 0.85
SETTLED = 1e-11
ROUNDS_PER_JOB = 4


def airport_code(column: str) -> Column:
    return F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)


def delay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by the delay that they pass on, directly and through others.

    An airport is credited with its share of the minutes late at each destination,
    and with ``PASSED_ON`` of what that destination passes on in turn. Scores sum
    to 1. They are found by adding up one more stop in every round until the
    rounds add nothing; each job runs several rounds, and its result, one row per
    airport, is written before the next.
    """
    flights = read_table(spark, data_dir, "flight_records").select("record_id", "Origin", "Dest", "ArrDelay").dropDuplicates(["record_id"])
    named = flights.select(airport_code("Origin").alias("a"), airport_code("Dest").alias("b"), "ArrDelay").filter("a != '' and b != ''")
    late = F.coalesce(F.sum(F.when(F.col("ArrDelay") > 0, F.col("ArrDelay"))), F.lit(0)).cast("long")
    routes = written(named.groupBy("a", "b").agg(late.alias("minutes")), "late-routes")
    ends = F.explode(F.array(
        F.struct(F.col("a").alias("airport"), F.col("minutes").alias("out"), F.lit(0).cast("long").alias("into")),
        F.struct(F.col("b").alias("airport"), F.lit(0).cast("long").alias("out"), F.col("minutes").alias("into")),
    ))
    airports = written(routes.select(ends.alias("end")).select("end.*").groupBy("airport").agg(
        F.sum("out").alias("minutes_out"), F.sum("into").alias("minutes_in")
    ), "airports")
    n = airports.count()
    small = broadcast_if_small(airports, n)
    shares = routes.filter("minutes > 0").join(small, F.col("b") == F.col("airport")).select(
        "a", "b", (F.col("minutes") / F.col("minutes_in")).alias("share")
    )
    # Each airport also gets a route without weight, so that it stays in every round.
    shares = written(shares.union(airports.select("airport", "airport", F.lit(0.0))), "route-shares")

    credit = airports.select(F.col("airport").alias("b"), "minutes_in", F.lit(1.0).alias("credit"))
    change = 1.0
    while n and change > SETTLED:
        # The total is known from what goes in and is passed on, so it is set right at once.
        total, passing = credit.agg(F.sum("credit"), F.coalesce(F.sum(F.when(F.col("minutes_in") > 0, F.col("credit"))), F.lit(0.0))).first()
        before = after = credit.select("b", (F.col("credit") * (n / (total - PASSED_ON * passing))).alias("credit"))
        for _ in range(ROUNDS_PER_JOB):
            passed = F.lit(1.0) + PASSED_ON * F.sum(F.col("share") * F.col("credit"))
            after = shares.join(broadcast_if_small(after, n), "b").groupBy("a").agg(passed.alias("credit")).withColumnRenamed("a", "b")
        moved = after.join(before.withColumnRenamed("credit", "earlier"), "b")
        credit = written(moved.join(small.select(F.col("airport").alias("b"), "minutes_in"), "b"), "passed-on-delay")
        change = credit.agg(F.sum(F.abs(F.col("credit") - F.col("earlier"))) / F.sum("credit")).first()[0]
    total = credit.agg(F.sum("credit")).first()[0] or 1.0
    credit = credit.select(F.col("b").alias("airport"), "credit")
    return small.join(credit, "airport").select(
        "airport", "minutes_out", "minutes_in", (F.col("credit") / total).alias("score")
    )
