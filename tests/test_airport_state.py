"""Live airport state against a loop over all moments, with the reports cut into
different batches. The reports are made up."""

import datetime as dt
import random

import pytest

from contrail.streaming.airport_state import airport_history, start_airport_state

START = dt.datetime(2009, 1, 1)
REPORTS = "flight_id long, departed_at timestamp, reported_at timestamp, Origin string, DepDelay int"


def minutes(n):
    return START + dt.timedelta(minutes=n)


def made_up_reports():
    rng = random.Random(9)
    rows = []
    for flight in range(150):
        left = rng.randrange(2000)
        reported = left + rng.choice([1, 2, 5, 9, 59, 60, 300])
        rows.append((flight, minutes(left), minutes(reported), rng.choice(["A", "A", "A", "B", "b", None]), rng.choice([-5, 0, 30, None])))
    rows += rng.sample(rows, 20)
    # The airport C has no other report after these.
    rows += [(900, minutes(10), minutes(12), "C", 7), (901, minutes(5000), minutes(5000), "A", 1)]
    return sorted(rows, key=lambda r: r[2])


def history(reports):
    latest = max(r[2] for r in reports)
    current = {}
    for flight, left, reported, origin, delay in set(reports):
        end = left + dt.timedelta(minutes=60)
        if origin is not None and delay is not None and reported < end:
            current.setdefault(origin, []).append((reported, end, delay))
    found = set()
    for origin, flights in current.items():
        for moment in {m for reported, end, _ in flights for m in (reported, end) if m <= latest}:
            delays = [delay for reported, end, delay in flights if reported <= moment < end]
            found.add((origin, moment, len(delays), sum(delays) / len(delays) if delays else None))
    return found


@pytest.mark.parametrize("drops", [1, 4])
def test_state_survives_restarts_and_wakes_quiet_airports(spark, tmp_path, drops):
    reports = made_up_reports()
    size = -(-len(reports) // drops)
    source, changes, checkpoint = (str(tmp_path / name) for name in ("source", "changes", "checkpoint"))
    for at in range(0, len(reports), size):
        spark.createDataFrame(reports[at : at + size], REPORTS).write.mode("append").parquet(source)
        stream = spark.readStream.schema(REPORTS).parquet(source)
        start_airport_state(stream, changes, checkpoint).awaitTermination()
    found = airport_history(spark, changes).collect()
    assert {(r.Origin, r.since, r.flights, r.mean_delay) for r in found} == history(reports)
    assert len(found) == len(history(reports))
