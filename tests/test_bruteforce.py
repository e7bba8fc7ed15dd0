"""Queries without a SQL statement, checked against brute-force computations
on the collected sf0.01 rows, exact round trips and held-out accuracy."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from contrail.ml.delay_model import DelayModel, ForestSettings, fit_delay_model
from contrail.operators.splitting import sample_of
from contrail.plans import flights


def test_medians_are_exact_ranks(spark, sf001):
    encoded = flights.target_encoding_apply(spark, sf001).where("sample = 'Training'").toPandas()
    got = {r.column: r.median for r in flights.impute_median(spark, sf001).collect()}
    for col, value in got.items():
        v = encoded[col].dropna().to_numpy()
        v = np.sort(v[~np.isnan(v)])
        assert value == v[math.ceil(len(v) / 2) - 1]


def test_quantile_ranks_within_tolerance(spark, sf001):
    labels = flights.prepare_model_input(spark, sf001).select("Origin", "label").toPandas()
    got = flights.delay_quantiles_by_origin(spark, sf001).toPandas().set_index("Origin")
    for origin, grp in labels.groupby("Origin"):
        v = np.sort(grp["label"].to_numpy())
        n = len(v)
        assert got.loc[origin, "flights"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got.loc[origin, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_encodings_brute_force(spark, sf001):
    tagged = flights.keyed_input(spark, sf001).toPandas()
    training = tagged[tagged["sample"] == "Training"]
    got = {(r.column, r.value): (r.encoded, r.rows) for r in flights.target_encoding_fit_all(spark, sf001).collect()}
    for col in ["DayofWeek", "UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest"]:
        for value, grp in training.groupby(col):
            enc, rows = got[(col, str(value))]
            assert rows == len(grp)
            mean = float(int(grp["label"].sum())) / len(grp)
            assert enc == float(Decimal(repr(mean)).quantize(Decimal("1e-6"), rounding=ROUND_HALF_UP))


def test_model_round_trip_and_holdout_accuracy(spark, sf001, tmp_path):
    tagged = flights.keyed_input(spark, sf001).persist()
    settings = ForestSettings(num_trees=20, max_depth=8, max_bins=64)
    model = fit_delay_model(sample_of(tagged, "Training"), forest=settings)
    path = str(tmp_path / "model")
    model.save(path)
    loaded = DelayModel.load(path)
    cols = ["record_id", "sample", "label", "prediction_lr", "prediction_rf"]
    a = model.transform(tagged).select(*cols).toPandas().sort_values(["record_id", "sample", "label", "prediction_lr"])
    b = loaded.transform(tagged).select(*cols).toPandas().sort_values(["record_id", "sample", "label", "prediction_lr"])
    pd.testing.assert_frame_equal(a.reset_index(drop=True), b.reset_index(drop=True))
    for sample, grp in a.groupby("sample"):
        sst = ((grp["label"] - grp["label"].mean()) ** 2).sum()
        for pred in ("prediction_lr", "prediction_rf"):
            assert 1 - ((grp["label"] - grp[pred]) ** 2).sum() / sst > 0.5, (sample, pred)
    train = a[a["sample"] == "Training"]
    lo, hi = train["label"].min(), train["label"].max()
    assert a["prediction_rf"].between(lo, hi).all()
    tagged.unpersist()


def test_random_split_is_a_partition_of_the_input(spark, sf001):
    tags = flights.split_random(spark, sf001)
    counts = {r.sample: r.n for r in tags.groupBy("sample").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    assert total == flights.prepare_model_input(spark, sf001).count()
    for name, weight in (("Training", 0.6), ("Test", 0.2), ("Validation", 0.2)):
        assert abs(counts[name] / total - weight) < 0.03


def half_up(x: float, places: int) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _training_design(spark, sf001):
    """Gap-filled features and labels of all rows, plus exact training medians."""
    rows = flights.target_encoding_apply(spark, sf001).toPandas()
    train = rows[rows["sample"] == "Training"]
    filled = rows.copy()
    for col in ["TaxiOut", "DayofWeekEncoded", "OriginEncoded", "DestEncoded"]:
        v = np.sort(train[col].dropna().to_numpy())
        filled[col] = rows[col].fillna(v[math.ceil(len(v) / 2) - 1])
    order = ["CRSElapsedTime", "DepDelay", "Distance", "TaxiOut", "xDayofYear", "yDayofYear",
             "xDepTime", "yDepTime", "DayofWeekEncoded", "OriginEncoded", "DestEncoded"]
    return filled, order


def test_fallback_fills_with_exact_medians(spark, sf001):
    filled, _ = _training_design(spark, sf001)
    got = flights.target_encoding_with_fallback(spark, sf001).toPandas()
    key = ["record_id", "sample", "label", "DepDelay", "Distance", "CRSElapsedTime"]
    cols = ["DayofWeekEncoded", "OriginEncoded", "DestEncoded"]
    a = got.sort_values(key + cols).reset_index(drop=True)[cols]
    b = filled.sort_values(key + cols).reset_index(drop=True)[cols]
    assert np.allclose(a.to_numpy(), b.to_numpy(), rtol=0, atol=0)


def test_linear_chain_matches_numpy(spark, sf001):
    filled, order = _training_design(spark, sf001)
    train = filled[filled["sample"] == "Training"]
    sd = train[order].std(ddof=1).to_numpy()
    x = train[order].to_numpy() / np.where(sd > 0, sd, 1.0)
    design = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(design, train["label"].to_numpy().astype(float), rcond=None)
    params = {(r.stage, r.name): r.value for r in flights.fitted_parameters(spark, sf001).collect()}
    names = ["CRSElapsedTime", "DepDelay", "Distance", "TaxiOutImputed", "xDayofYear", "yDayofYear",
             "xDepTime", "yDepTime", "DayofWeekEncodedImputed", "OriginEncodedImputed", "DestEncodedImputed"]
    for name, s in zip(names, sd):
        assert math.isclose(params[("deviation", name)], s, rel_tol=1e-9)
    assert math.isclose(params[("linear", "intercept")], coef[0], rel_tol=1e-6, abs_tol=1e-6)
    for name, c in zip(names, coef[1:]):
        assert math.isclose(params[("linear", name)], c, rel_tol=1e-6, abs_tol=1e-6)
    scaled = flights.scale_features(spark, sf001).where("sample = 'Training'").toPandas()
    got = np.array(sorted(tuple(np.round(v, 9)) for v in scaled["scaled"]))
    want = np.array(sorted(tuple(np.round(v, 9)) for v in x))
    assert np.allclose(got, want, atol=1e-8)
    # Metrics per sample from the numpy fit.
    all_x = filled[order].to_numpy() / np.where(sd > 0, sd, 1.0)
    filled = filled.assign(pred=coef[0] + all_x @ coef[1:])
    rmse = {r.sample: r.rmse for r in flights.metric_rmse(spark, sf001).collect()}
    r2 = {r.sample: r.r2 for r in flights.metric_r2(spark, sf001).collect()}
    for sample, grp in filled.groupby("sample"):
        err = grp["label"] - grp["pred"]
        assert math.isclose(rmse[sample], math.sqrt((err ** 2).mean()), rel_tol=1e-6)
        sst = ((grp["label"] - grp["label"].mean()) ** 2).sum()
        assert math.isclose(r2[sample], 1 - (err ** 2).sum() / sst, rel_tol=1e-6)


def test_baseline_departure_delay_rows(spark, sf001):
    tagged = flights.keyed_input(spark, sf001).toPandas()
    report = {(r.Model, r.Sample): (r.RMSE, r.R_squared) for r in flights.baseline_report(spark, sf001).collect()}
    for sample, grp in tagged.groupby("sample"):
        err = grp["label"] - grp["DepDelay"]
        sst = ((grp["label"] - grp["label"].mean()) ** 2).sum()
        want = (half_up(math.sqrt((err ** 2).mean()), 3), half_up(1 - (err ** 2).sum() / sst, 3))
        got = report[("DepDelay", sample)]
        assert all(abs(g - w) < 1.5e-3 for g, w in zip(got, want)), (got, want)
