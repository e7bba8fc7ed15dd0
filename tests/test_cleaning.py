"""Cleaning rules: change one field of an otherwise valid row."""

import re

import pytest

from contrail.operators import cleaning, temporal
from contrail.sources.layout import FLIGHT_SCHEMA, LAYOUT_NAMES, LEAKAGE_COLUMNS

VALID = {
    "Year": "2008", "Month": "3", "DayofMonth": "5", "DayofWeek": 3, "DepTime": "930", "CRSDepTime": "925",
    "ArrTime": "1100", "CRSArrTime": "1055", "UniqueCarrier": "AA", "FlightNum": 12, "TailNum": "N1",
    "ActualElapsedTime": "90", "CRSElapsedTime": 90, "AirTime": "70", "ArrDelay": 5, "DepDelay": 5,
    "Origin": "AAA", "Dest": "BBB", "Distance": 500, "TaxiIn": 4, "TaxiOut": 10.0, "Cancelled": 0,
    "CancellationCode": None, "Diverted": "0", "CarrierDelay": "NA", "WeatherDelay": "NA", "NASDelay": "NA",
    "SecurityDelay": "NA", "LateAircraftDelay": "NA",
}


def rows_with(spark, field, values):
    data = []
    for v in values:
        row = dict(VALID)
        row[field] = v
        data.append(tuple(row[c] for c in LAYOUT_NAMES))
    return spark.createDataFrame(data, FLIGHT_SCHEMA)


@pytest.mark.parametrize(
    "field,kept,removed",
    [
        ("ArrDelay", [-20, 0, 80], [-21, 81, None]),
        ("Cancelled", [0], [1, None]),
        ("TailNum", ["N1", "NA"], [None]),
        ("CRSDepTime", ["930", "2400"], [None]),
        ("TaxiOut", [3.0, None, float("nan")], []),
    ],
)
def test_clean_flights_keeps_and_removes(spark, field, kept, removed):
    df = rows_with(spark, field, kept + removed)
    out = cleaning.clean_flights(df)
    assert out.count() == len(kept)
    assert "Cancelled" not in out.columns
    assert not set(LEAKAGE_COLUMNS) & set(out.columns)


def test_rules_commute(spark):
    df = rows_with(spark, "ArrDelay", [-30, -20, 5, 80, 90, None])
    a = cleaning.filter_delay_outliers(cleaning.filter_labelled(df)).count()
    b = cleaning.filter_labelled(cleaning.filter_delay_outliers(df)).count()
    assert a == b == 3


def test_designate_label_keeps_position(spark):
    df = rows_with(spark, "ArrDelay", [1])
    out = cleaning.designate_label(df)
    assert out.columns.index("label") == df.columns.index("ArrDelay")


def test_restrict_time_domain_equals_join_to_full_domain(spark):
    clocks = ["0", "5", "2359", "2400", "960", "NA", "+930", "12005"]
    df = rows_with(spark, "DepTime", clocks)
    kept = sorted(r.DepTime for r in temporal.restrict_time_domain(df).collect())
    domain = spark.range(1440).selectExpr(
        "lpad(cast(id div 60 as string), 2, '0') || lpad(cast(id % 60 as string), 2, '0') AS t"
    )
    padded = df.withColumn("p", temporal.clock.pad_clock("DepTime"))
    via_join = sorted(r.DepTime for r in padded.join(domain, padded.p == domain.t, "inner").collect())
    assert kept == via_join == sorted(["0", "5", "2359", "12005"])


def test_row_steps_do_not_shuffle(spark):
    df = rows_with(spark, "ArrDelay", [1, 2])
    plan = temporal.time_features(cleaning.clean_flights(df))._jdf.queryExecution().executedPlan().toString()
    # the only exchanges allowed are broadcasts of the fixed time domains
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"] * plan.count("Exchange")
    assert "hashpartitioning" not in plan and "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
