"""How well the delay models predict: every accuracy report from one scored
table, and a test on each year with models that know only earlier years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.ml.delay_model import INPUT_COLUMNS, PREDICTION_LR, PREDICTION_RF, ForestSettings, fit_delay_model, spread
from contrail.plans.flights import model_input, records, scored_history, segment_accuracy, train_job_model
from contrail.session import scratch_path, written
from contrail.sources.layout import LABEL

SEGMENTS = {"UniqueCarrier": "string", "Origin": "string", "Dest": "string", "DayofWeek": "int"}
REPORTS = {"all": [], "carrier": ["UniqueCarrier"], "route": ["Origin", "Dest"], "weekday": ["DayofWeek"]}


def model_accuracy_reports(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """RMSE and R-squared of both models per sample: overall, per carrier, per
    route and per weekday, each group with its number of rows.

    The flight history is scored once, by the saved model at ``model_path``
    or, without one, by a model that is first fitted and saved. The scored
    rows are written to a table, from which all reports come.
    """
    if model_path is None:
        model_path = scratch_path(spark, "delay-model")
        train_job_model(spark, data_dir, keyed=True).save(model_path)
    scored = scored_history(spark, data_dir, model_path)
    scored = written(scored.select("sample", LABEL, *SEGMENTS, PREDICTION_LR, PREDICTION_RF), "scored-history")

    def report(name: str, by: list[str]) -> DataFrame:
        segments = [F.col(c) if c in by else F.lit(None).cast(kind).alias(c) for c, kind in SEGMENTS.items()]
        return segment_accuracy(scored, by).select(
            F.lit(name).alias("report"), "Model", "Sample", *segments, "rows", "RMSE", "R_squared"
        )

    return reduce(DataFrame.unionByName, [report(name, by) for name, by in REPORTS.items()])


def yearly_backtest(spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()) -> DataFrame:
    """RMSE and R-squared of both models on each year of the flight history
    but the first, fitted on all rows of earlier years.

    Rows whose year is not written with four digits are left out. With fewer
    than two years there is nothing to test, and the report is empty.
    """
    year = F.when(F.col("Year").rlike(r"\A[0-9]{4}\z"), F.col("Year")).cast("int")
    dated = model_input(records(spark, data_dir).withColumn("test_year", year), keep=["test_year"])
    rows = written(dated.filter("test_year is not null").select("test_year", *INPUT_COLUMNS), "dated-flights")
    report = spark.createDataFrame(
        [], "test_year int, Model string, training_rows bigint, test_rows bigint, RMSE double, R_squared double"
    )
    known = 0
    for tested, count in rows.groupBy("test_year").count().orderBy("test_year").collect():
        if known:
            model = fit_delay_model(rows.filter(F.col("test_year") < tested), forest=forest)
            scored = model.transform(spread(rows.filter(F.col("test_year") == tested)))
            accuracy = segment_accuracy(scored.withColumn("sample", F.col("test_year")), [])
            report = report.union(accuracy.select(
                F.col("Sample").alias("test_year"), "Model", F.lit(known).cast("long"), "rows", "RMSE", "R_squared"
            ))
        known += count
    return report
