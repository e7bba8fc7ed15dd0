"""Connections, spread of delays, drift, forecasts from the schedule and corrected
records, each against a plain computation on small rows made up for the tests."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.ml.delay_model import ForestSettings
from contrail.plans.advance_forecast import advance_delay_forecast, fit_schedule_model
from contrail.plans.connections import count_below
from contrail.plans.corrections import RecordHistory
from contrail.plans.delay_spread import delay_spread

DAY = dt.date(2009, 1, 1)


@pytest.mark.parametrize("n", [0, 1, 2, 7, 300])
def test_counts_below_a_limit(n):
    rng = np.random.default_rng(n)
    points, first, limits = rng.integers(0, 20, n), rng.integers(0, n + 1, 80), rng.integers(-2, 23, 80)
    assert count_below(points, first, limits).tolist() == [int((points[:f] < limit).sum()) for f, limit in zip(first, limits)]


def test_delay_spread_solves_its_equations(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, rng.choice("ABCDE"), rng.choice("ABCDEFG"), rng.choice([None, -3, 0, 5, 40])) for i in range(200)]
    rows += [rows[0], (900, " a ", "b", 10), (901, "", "B", 99), (902, None, "B", 99), (903, "H", "I", -1)]
    spark.createDataFrame(rows, "record_id long, Origin string, Dest string, ArrDelay int").write.parquet(str(tmp_path / "flight_records.parquet"))
    minutes = dict.fromkeys(itertools.product("ABCDEFGHI", repeat=2), 0)
    for _, a, b, delay in set(rows):
        if a and b and a.strip():
            minutes[a.strip().upper(), b.upper()] += max(delay or 0, 0)
    matrix = np.array([[minutes[a, b] for b in "ABCDEFGHI"] for a in "ABCDEFGHI"], float)
    into = matrix.sum(0)
    shares = np.where(into > 0, matrix / np.maximum(into, 1), 1 / 9)
    scores = np.linalg.solve(np.eye(9) - 0.85 * shares, np.full(9, 0.15 / 9))
    found = {r.airport: r for r in delay_spread(spark, str(tmp_path)).collect()}
    assert "".join(sorted(found)) == "ABCDEFGHI"
    for i, airport in enumerate("ABCDEFGHI"):
        row = found[airport]
        assert (row.minutes_out, row.minutes_in) == (matrix[i].sum(), into[i])
        assert row.score == pytest.approx(scores[i], rel=1e-9)


def test_forecasts_know_nothing_of_the_day_of_departure(spark, data_root, tmp_path):
    data_dir, path = f"{data_root}/sf0.001", str(tmp_path / "model")
    fit_schedule_model(spark, data_dir, ForestSettings(num_trees=5, max_depth=5)).save(path)
    departures = spark.read.parquet(f"{data_dir}/departures.parquet")
    unknown = {"DepTime": F.lit("9999"), "DepDelay": F.lit(None).cast("int"), "TaxiOut": F.lit(float("nan"))}
    departures.union(departures.limit(20)).withColumns(unknown).write.parquet(str(tmp_path / "departures.parquet"))
    known = sorted(advance_delay_forecast(spark, data_dir, path).collect())
    assert known == sorted(advance_delay_forecast(spark, str(tmp_path), path).collect())
    assert len(known) == len({r.flight_id for r in known}) > 100


RECORD = "record_id long, Year string, Month string, ArrDelay int, TaxiOut double"


def test_corrected_records_keep_their_history(spark, tmp_path):
    nan = float("nan")
    history = RecordHistory(spark, str(tmp_path / "history"), spark.createDataFrame([], RECORD).schema)

    def apply(rows, delivery):
        return history.apply(spark.createDataFrame(rows, RECORD), delivery)

    def versions():
        return sorted((r.record_id, r.from_delivery, r.to_delivery or 0, r.ArrDelay, r.Month) for r in history.versions().collect())

    first = [(1, "2008", "11", 5, nan), (2, "2008", "11", None, None), (3, "2008", "12", 7, 1.0), (4, None, None, 1, 1.0), (4, None, None, 1, 1.0)]
    assert versions() == [] and apply(first, 1) == 4
    files = set((tmp_path / "history" / "records").rglob("*.parquet"))
    assert apply(first, 2) == 0 and set((tmp_path / "history" / "records").rglob("*.parquet")) == files
    # One record is corrected, one is new, one moves to December; record 4 isn't delivered.
    second = [(1, "2008", "11", 6, nan), (2, "2008", "12", None, None), (5, "2008", "12", 0, 0.0)]
    assert apply(second, 3) == 3
    assert versions() == [
        (1, 1, 3, 5, "11"), (1, 3, 0, 6, "11"), (2, 1, 3, None, "11"), (2, 3, 0, None, "12"),
        (3, 1, 0, 7, "12"), (4, 1, 0, 1, None), (5, 3, 0, 0, "12"),
    ]
    new = {p.parent.name for p in set((tmp_path / "history" / "records").rglob("*.parquet")) - files}
    assert new == {"stored_month=2008_11", "stored_month=2008_12"}
    assert apply([(1, "2008", "11", 5, nan)], 4) == 1
    assert [v for v in versions() if v[0] == 1] == [(1, 1, 3, 5, "11"), (1, 3, 4, 6, "11"), (1, 4, 0, 5, "11")]


def test_first_delivery_is_written_once_and_deals_whole_records_once(spark, tmp_path, monkeypatch):
    history = RecordHistory(spark, str(tmp_path / "history"), spark.createDataFrame([], RECORD).schema)
    monkeypatch.setattr("contrail.plans.corrections.written", None)
    assert history.apply(spark.createDataFrame([(i // 2, "2008", str(i // 2 % 12 + 1), 5, 1.0) for i in range(100)], RECORD), 1) == 50
    assert history.current().count() == history.versions().count() == 50


def test_unfinished_delivery_leaves_the_history_as_it_was(spark, tmp_path):
    history = RecordHistory(spark, str(tmp_path / "history"), spark.createDataFrame([], RECORD).schema)
    history.apply(spark.createDataFrame([(1, "2008", "1", 5, 1.0)], RECORD), 1)
    before = history.versions().collect()
    # Files of a delivery that stopped before it was logged.
    stray = history.current().drop("stored_month").withColumns({"ArrDelay": F.lit(9), "batch": F.lit("x"), "stored_month": F.lit("2008_1")})
    stray.write.mode("append").partitionBy("batch", "stored_month").parquet(f"{history.path}/records")
    assert history.versions().collect() == before
