"""Added reports: per-carrier accuracy, feature importance and input drift."""

import math

import pytest
from pyspark.sql import functions as F

from contrail.ml.delay_model import ForestSettings
from contrail.plans import evaluation, flights
from contrail.sources.layout import FEATURE_COLUMNS

SMALL_FOREST = ForestSettings(num_trees=3, max_depth=4)


def test_feature_importance(spark, sf001):
    rows = flights.feature_importance(spark, sf001).collect()
    assert [r.feature for r in rows] == FEATURE_COLUMNS
    assert math.isclose(sum(r.forest_importance for r in rows), 1.0, abs_tol=1e-9)
    weights = {r.name: r.value for r in flights.fitted_parameters(spark, sf001).where("stage = 'linear'").collect()}
    for r in rows:
        assert math.isclose(r.linear_weight, weights[r.feature], rel_tol=1e-9, abs_tol=1e-12)


def test_carrier_report_covers_every_row(spark, sf001, small_model):
    report = flights.delay_by_carrier_report(spark, sf001, small_model)
    per_model = {r.Model: r.n for r in report.groupBy("Model").agg(F.sum("rows").alias("n")).collect()}
    total = flights.prepare_model_input(spark, sf001).count()
    assert per_model == {"Lr": total, "Rf": total}


def _brute_segment_accuracy(rows):
    """Per (model, sample, origin, dest): rows, RMSE and R-squared, by loops."""
    groups = {}
    for sample, origin, dest, label, lr, rf in rows:
        for model, pred in (("Lr", lr), ("Rf", rf)):
            groups.setdefault((model, sample, origin, dest), []).append((label, pred))
    out = {}
    for key, pairs in groups.items():
        n = len(pairs)
        sse = sum((y - p) ** 2 for y, p in pairs)
        mean = sum(y for y, _ in pairs) / n
        sst = sum((y - mean) ** 2 for y, _ in pairs)
        out[key] = (n, round(math.sqrt(sse / n), 3), round(1 - sse / sst, 3) if sst > 0 else None)
    return out


def test_segment_accuracy_matches_brute_force(spark):
    # small built rows: a hot route, a null destination, a one-flight route
    # and a route whose labels are all equal (R-squared undefined)
    rows = [("Training", "SFO", "LAX", 10 + i % 7, 9.5 + i % 5, 11.0 - i % 3) for i in range(40)]
    rows += [("Training", "SFO", None, 3, 1.0, 4.0), ("Training", "SFO", None, -8, -2.0, -6.5)]
    rows += [("Test", "JFK", "BOS", 12, 10.0, 13.0)]
    rows += [("Test", "ORD", "DEN", 5, 4.0, 6.0), ("Test", "ORD", "DEN", 5, 5.5, 5.0)]
    scored = spark.createDataFrame(
        rows, "sample string, Origin string, Dest string, label int, prediction_lr double, prediction_rf double"
    )
    got = {
        (r.Model, r.Sample, r.Origin, r.Dest): (r.rows, r.RMSE, r.R_squared)
        for r in flights.segment_accuracy(scored, ["Origin", "Dest"]).collect()
    }
    want = _brute_segment_accuracy(rows)
    assert got.keys() == want.keys()
    for key, (n, rmse, r2) in want.items():
        assert got[key][0] == n
        assert math.isclose(got[key][1], rmse, abs_tol=1e-9)
        assert (got[key][2] is None) == (r2 is None)
        if r2 is not None:
            assert math.isclose(got[key][2], r2, abs_tol=1e-9)


@pytest.fixture(scope="module")
def small_model(spark, sf001, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("models") / "small")
    flights.fit_on_training(flights.keyed_input(spark, sf001), forest=SMALL_FOREST).save(path)
    return path


def test_route_report_covers_every_row(spark, sf001, small_model):
    report = flights.delay_by_route_report(spark, sf001, small_model)
    per_model = {r.Model: r.n for r in report.groupBy("Model").agg(F.sum("rows").alias("n")).collect()}
    total = flights.prepare_model_input(spark, sf001).count()
    assert per_model == {"Lr": total, "Rf": total}


def test_accuracy_reports_share_one_scored_table(spark, sf001, small_model):
    rows = evaluation.model_accuracy_reports(spark, sf001, small_model).collect()
    samples = {r.sample: r["count"] for r in flights.keyed_input(spark, sf001).groupBy("sample").count().collect()}
    totals = {}
    for r in rows:
        totals[r.report, r.Model, r.Sample] = totals.get((r.report, r.Model, r.Sample), 0) + r.rows
    assert totals == {(k, m, s): n for k in evaluation.REPORTS for m in ("Lr", "Rf") for s, n in samples.items()}
    overall = {(r.Model, r.Sample, r.RMSE, r.R_squared) for r in rows if r.report == "all"}
    assert overall == {tuple(r) for r in flights.model_report(spark, sf001, small_model).collect()}
    carriers = {(r.Model, r.Sample, r.UniqueCarrier, r.rows, r.RMSE, r.R_squared) for r in rows if r.report == "carrier"}
    assert carriers == {tuple(r) for r in flights.delay_by_carrier_report(spark, sf001, small_model).collect()}


def test_backtest_trains_on_earlier_years_only(spark, sf001, tmp_path):
    report = {(r.test_year, r.Model): r for r in evaluation.yearly_backtest(spark, sf001, SMALL_FOREST).collect()}
    years = sorted({year for year, _ in report})
    assert len(years) > 1 and len(report) == 2 * len(years)
    for before, year in zip(years, years[1:]):
        for model in ("Lr", "Rf"):
            assert report[year, model].training_rows == report[before, model].training_rows + report[before, model].test_rows
    earlier = flights.records(spark, sf001).filter(F.col("Year") <= str(years[0]))
    earlier.write.parquet(str(tmp_path / "flight_records.parquet"))
    again = evaluation.yearly_backtest(spark, str(tmp_path), SMALL_FOREST).collect()
    assert {(r.test_year, r.Model): r for r in again} == {key: r for key, r in report.items() if key[0] == years[0]}


def test_weekday_report_covers_every_row(spark, sf001, small_model):
    report = flights.delay_by_weekday_report(spark, sf001, small_model)
    per_model = {r.Model: r.n for r in report.groupBy("Model").agg(F.sum("rows").alias("n")).collect()}
    total = flights.prepare_model_input(spark, sf001).count()
    assert per_model == {"Lr": total, "Rf": total}
    weekdays = {r.DayofWeek for r in report.select("DayofWeek").distinct().collect()}
    assert weekdays <= set(range(1, 8))
