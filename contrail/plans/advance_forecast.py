"""Delay forecasts from the schedule alone, before the day of departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.ml.delay_model import PREDICTION_LR, PREDICTION_RF, SCHEDULE_FEATURES, DelayModel, ForestSettings, fit_delay_model, spread
from contrail.operators import cleaning, temporal
from contrail.operators.splitting import sample_of, split_keyed
from contrail.plans.departures import one_report_per_flight
from contrail.plans.flights import model_input, records
from contrail.session import read_table

SCHEDULE_COLUMNS = ["CRSElapsedTime", "Distance", "DayofWeek", "Origin", "Dest", "UniqueCarrier"]


def fit_schedule_model(spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()) -> DelayModel:
    """Both models on the Training rows, with inputs that are known in advance."""
    rows = temporal.cyclical_time_encoding(model_input(records(spark, data_dir), keep=["CRSDepTime"]), ["CRSDepTime"])
    return fit_delay_model(sample_of(split_keyed(rows), "Training"), forest, features=SCHEDULE_FEATURES)


def schedule_features(departures: DataFrame) -> DataFrame:
    """One row per flight with a complete schedule, a valid scheduled clock and a valid date."""
    planned = departures.select("flight_id", "Month", "DayofMonth", "CRSDepTime", *SCHEDULE_COLUMNS)
    complete = one_report_per_flight(cleaning.drop_incomplete_rows(planned, SCHEDULE_COLUMNS))
    return temporal.cyclical_day_encoding(temporal.cyclical_time_encoding(complete, ["CRSDepTime"]))


def advance_delay_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict the arrival delay of every scheduled flight without its departure
    delay, taxi time or actual clock times, by the saved model at ``model_path``
    or, without one, by a model of the flight history."""
    model = DelayModel.load(model_path) if model_path else fit_schedule_model(spark, data_dir)
    planned = schedule_features(read_table(spark, data_dir, "departures"))
    return model.transform(spread(planned)).select("flight_id", PREDICTION_LR, PREDICTION_RF)
