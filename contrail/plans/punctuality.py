"""How punctual flights were: a monthly report per carrier, and the delays that
an airport had lately seen when a flight took off."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import read_table

ON_TIME_MINUTES = 15
RECENT_HOURS = 3

DELAY_CAUSES = {
    "carrier_minutes": "CarrierDelay",
    "weather_minutes": "WeatherDelay",
    "nas_minutes": "NASDelay",
    "security_minutes": "SecurityDelay",
    "late_aircraft_minutes": "LateAircraftDelay",
}


def whole_number(text: str, digits: int) -> Column:
    """The number that a text of one to ``digits`` digits states, else null."""
    return F.when(F.col(text).rlike(rf"\A[0-9]{{1,{digits}}}\z"), F.col(text)).cast("int")


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and carrier: flights, cancellations, diversions, the share of
    arrivals under 15 minutes late, and delay minutes by cause.

    Re-delivered records count once. Carrier codes are compared without outer
    spaces and in capitals. Months that cannot be read form a group of their
    own, as do missing carriers, so that no flight is left out.
    """
    columns = ["record_id", "Year", "Month", "UniqueCarrier", "Cancelled", "Diverted", "ArrDelay", *DELAY_CAUSES.values()]
    flights = read_table(spark, data_dir, "flight_records").select(*columns).dropDuplicates(["record_id"])
    month = whole_number("Month", 4)
    groups = [
        whole_number("Year", 4).alias("year"),
        F.when(month.between(1, 12), month).alias("month"),
        F.translate(F.trim("UniqueCarrier"), ascii_lowercase, ascii_uppercase).alias("carrier"),
    ]
    return flights.groupBy(*groups).agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == "1").alias("diverted"),
        F.count("ArrDelay").alias("arrived"),
        F.avg((F.col("ArrDelay") < ON_TIME_MINUTES).cast("int")).alias("on_time"),
        *[F.coalesce(F.sum(whole_number(cause, 9)), F.lit(0)).alias(name) for name, cause in DELAY_CAUSES.items()],
    )


def recent_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every departure, the number and mean delay of the arrivals at its
    airport in the three hours before, as far as they were reported by then.

    An arrival counts from the moment that it is known until three hours after
    it landed. It adds its delay to a running total at the first moment and
    takes it off at the second, so departures are never paired with arrivals.
    Totals run within one airport and three hours; an arrival that counts
    across such a border enters both sides. A busy airport is thus spread over
    many small groups.
    """
    span = F.lit(RECENT_HOURS * 3_600_000_000)
    departures = (
        read_table(spark, data_dir, "departures").select("flight_id", "departed_at", "Origin", "Dest").dropDuplicates(["flight_id"])
    )
    arrivals = (
        read_table(spark, data_dir, "arrivals").filter("ArrDelay is not null").dropDuplicates(["flight_id"])
        .join(departures.filter("Dest is not null").select("flight_id", F.col("Dest").alias("airport")), "flight_id")
        .select(
            "airport", F.col("ArrDelay").cast("long").alias("delay"),
            F.unix_micros(F.greatest("arrived_at", "reported_at")).alias("known"),
            (F.unix_micros("arrived_at") + span).alias("old"),
        )
        .filter("known < old")
    )

    def window_of(time: str) -> Column:
        return F.col(time) - F.pmod(F.col(time), span)

    changes = (
        arrivals.withColumn("window", F.explode(F.sequence(window_of("known"), window_of("old"), span)))
        .select("airport", "window", F.explode(F.array(
            F.struct(F.greatest("known", "window").alias("time"), F.lit(1).alias("arrivals"), F.col("delay")),
            F.struct(F.col("old").alias("time"), F.lit(-1).alias("arrivals"), (-F.col("delay")).alias("delay")),
        )).alias("change"))
        .select("airport", "window", "change.*")
    )
    asked = departures.withColumn("time", F.unix_micros("departed_at")).select(
        F.col("Origin").alias("airport"), window_of("time").alias("window"), "time", "flight_id", "departed_at"
    )
    so_far = Window.partitionBy("airport", "window").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        asked.unionByName(changes, allowMissingColumns=True)
        .withColumns({name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in ("arrivals", "delay")})
        .filter("departed_at is not null")
        .select("flight_id", "departed_at", "arrivals", F.when(F.col("arrivals") > 0, F.col("delay") / F.col("arrivals")).alias("mean_delay"))
    )
