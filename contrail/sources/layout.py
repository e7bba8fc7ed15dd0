"""The 29-field flight delivery layout and the column groups the job uses."""

from __future__ import annotations

from pyspark.sql import types as T

# The delivered flight layout: field names and Spark types, in file order.
FLIGHT_LAYOUT: list[tuple[str, T.DataType]] = [
    ("Year", T.StringType()),
    ("Month", T.StringType()),
    ("DayofMonth", T.StringType()),
    ("DayofWeek", T.IntegerType()),
    ("DepTime", T.StringType()),
    ("CRSDepTime", T.StringType()),
    ("ArrTime", T.StringType()),
    ("CRSArrTime", T.StringType()),
    ("UniqueCarrier", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("ActualElapsedTime", T.StringType()),
    ("CRSElapsedTime", T.IntegerType()),
    ("AirTime", T.StringType()),
    ("ArrDelay", T.IntegerType()),
    ("DepDelay", T.IntegerType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("Distance", T.IntegerType()),
    ("TaxiIn", T.IntegerType()),
    ("TaxiOut", T.DoubleType()),
    ("Cancelled", T.IntegerType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.StringType()),
    ("CarrierDelay", T.StringType()),
    ("WeatherDelay", T.StringType()),
    ("NASDelay", T.StringType()),
    ("SecurityDelay", T.StringType()),
    ("LateAircraftDelay", T.StringType()),
]

LAYOUT_NAMES: list[str] = [name for name, _ in FLIGHT_LAYOUT]

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_LAYOUT])

# Columns that leak the outcome (known only after arrival) or are unused.
LEAKAGE_COLUMNS: list[str] = [
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay", "CancellationCode", "Year",
]

# Columns a usable record must carry (TaxiOut is imputed instead).
REQUIRED_COLUMNS: list[str] = [
    "Month", "DayofMonth", "DayofWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum", "CRSElapsedTime", "ArrDelay",
    "DepDelay", "Origin", "Dest", "Distance",
]

# The same check for live departure reports, which carry no label.
REQUIRED_FEATURE_COLUMNS: list[str] = [c for c in REQUIRED_COLUMNS if c != "ArrDelay"]

LABEL_SOURCE = "ArrDelay"
LABEL = "label"
CANCELLED = "Cancelled"

# Categorical columns encoded by their mean label.
ENCODED_CATEGORIES: list[str] = ["DayofWeek", "Origin", "Dest"]
ALL_CATEGORIES: list[str] = ["DayofWeek", "UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest"]

# Columns whose gaps are filled with training medians.
IMPUTED_COLUMNS: list[str] = ["TaxiOut", "DayofWeekEncoded", "OriginEncoded", "DestEncoded"]

# The eleven model inputs, in vector order.
FEATURE_COLUMNS: list[str] = [
    "CRSElapsedTime", "DepDelay", "Distance", "TaxiOutImputed", "xDayofYear",
    "yDayofYear", "xDepTime", "yDepTime", "DayofWeekEncodedImputed",
    "OriginEncodedImputed", "DestEncodedImputed",
]
