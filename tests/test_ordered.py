"""Running values over rows of one busy key that fill many parts, and the delay
chains of aircraft, against loops over sorted rows. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contrail.operators.ordered import PART, in_parts, latest_value, position
from contrail.plans.aircraft import aircraft_delay_chains

START = dt.datetime(2009, 1, 1)


def test_values_cross_parts(spark):
    rng = random.Random(2)
    rows = [("busy" if rng.random() < 0.8 else rng.choice(["a", "b", None]), i, rng.choice([None, None, None, i])) for i in range(900)]
    df = in_parts(spark.createDataFrame(rows, "k string, i int, v int").repartition(5), ["k"], ["i"])
    assert df.filter("k = 'busy'").select(PART).distinct().count() > 3
    found = position(df, ["k"], ["i"], "n")
    found = latest_value(found, ["k"], ["i"], F.col("v"), "upto")
    found = latest_value(found, ["k"], ["i"], F.col("v"), "earlier", before=True)
    last, n, expected = {}, {}, set()
    for k, i, v in rows:
        n[k] = n.get(k, 0) + 1
        earlier = last.get(k)
        last[k] = v if v is not None else earlier
        expected.add((k, i, n[k], last[k], earlier))
    assert {(r.k, r.i, r.n, r.upto, r.earlier) for r in found.collect()} == expected


def chains(departures, arrivals):
    arrived, found, previous = dict(arrivals), {}, {}
    for flight, left, delay, tail in sorted(set(departures), key=lambda r: (r[1], r[0])):
        aircraft = (tail or "").strip(" ")
        before = None if aircraft in ("", "NA", "0") else previous.get(aircraft)
        carried = 0.0
        if before in arrived:
            due = left - dt.timedelta(minutes=delay or 0)
            late = (arrived[before] + dt.timedelta(minutes=30) - due).total_seconds() / 60
            carried = max(0.0, min(late, max(delay or 0, 0)))
        found[flight] = (carried, *((found[before][1], found[before][2] + 1) if carried else (flight, 1)))
        previous[aircraft] = flight
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_aircraft_delay_chains(spark, tmp_path, seed):
    rng = random.Random(seed)
    departures, arrivals = [], []
    for flight in range(600):
        left = START + dt.timedelta(minutes=rng.randrange(0, 30_000, 10))
        tail = rng.choice(["N1"] * 12 + ["N2", " N2 ", "n2", "NA", "0", " ", None])
        departures.append((flight, left, rng.choice([None, -5, 0, 20, 60, 200]), tail))
        if rng.random() < 0.9:
            arrivals.append((flight, left + dt.timedelta(minutes=rng.randrange(30, 400))))
    schema = "flight_id long, departed_at timestamp, DepDelay int, TailNum string"
    spark.createDataFrame(departures + departures[:50], schema).repartition(3).write.parquet(str(tmp_path / "departures.parquet"))
    spark.createDataFrame(arrivals + arrivals[:50], "flight_id long, arrived_at timestamp").write.parquet(str(tmp_path / "arrivals.parquet"))
    result = aircraft_delay_chains(spark, str(tmp_path)).collect()
    expected = chains(departures, arrivals)
    assert len(result) == 600
    assert {r.flight_id: (r.carried_minutes, r.first_flight_id, r.leg) for r in result} == expected
    assert max(leg for *_, leg in expected.values()) > 5
