"""The arrival-delay job over delivered CSV files.

Reads a folder of delivered flight CSV files, sets aside files whose header
does not match the layout, and runs the whole job on the rest: cleaning,
time features, the seeded random split, training-only encodings, medians,
scaling, the linear model and the forest, and the per-model, per-sample
RMSE and R-squared report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.ml.delay_model import ForestSettings
from contrail.operators.splitting import split_random
from contrail.plans.flights import delay_job_report, model_input
from contrail.sources.csv_files import read_delivered_csv
from contrail.sources.feed_lines import STATUS_MISMATCH

LOG = logging.getLogger(__name__)


def run_arrival_delay_job(
    spark: SparkSession, csv_path: str, forest: ForestSettings | None = ForestSettings()
) -> tuple[DataFrame, DataFrame]:
    """(report, rejected files). A missing path raises ``InputPathError``."""
    flights, headers = read_delivered_csv(spark, csv_path)
    rejected = headers.where(F.col("status") == STATUS_MISMATCH).select("file_path")
    n_rejected = rejected.count()
    if n_rejected:
        LOG.warning("%d delivered file(s) set aside: header does not match the flight layout", n_rejected)
    report = delay_job_report(split_random(model_input(flights)), forest)
    return report, rejected


def arrival_delay_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """The job's report (Model, Sample, RMSE, R_squared) for a CSV folder."""
    report, _ = run_arrival_delay_job(spark, csv_path)
    return report
