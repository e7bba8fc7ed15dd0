"""Jobs over the flight history table: cleaning and time features, splits,
target encodings, the delay model, scoring and model reports.

Every function taking ``(spark, data_dir)`` reads ``flight_records`` from
``data_dir``. Row-level steps (cleaning, time features, splits, scoring)
are projections and filters on one scan; the only shuffles are the small
aggregates that fit encodings, medians and metrics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import calendar
from contrail.functions.cyclical import MINUTE_PERIOD
from contrail.functions.hashing import keyed_bucket
from contrail.ml.delay_model import (
    PREDICTION_LR,
    PREDICTION_RF,
    DelayModel,
    ForestSettings,
    features_array,
    fit_delay_model,
    preprocessing_stages,
    spread,
)
from contrail.ml.median_imputer import MedianImputer
from contrail.ml.target_encoder import TargetEncoder
from contrail.operators import cleaning, temporal
from contrail.operators.encoding import category_label_means, category_mean_window as mean_window, out_of_fold_encodings
from contrail.operators.metrics import model_comparison, r2_expr, regression_metrics, rmse_expr, unpivot_predictions
from contrail.operators.splitting import sample_of, split_keyed as tag_keyed, split_random as tag_random
from contrail.session import read_table, scratch_path, written
from contrail.sources.layout import (
    ALL_CATEGORIES,
    ENCODED_CATEGORIES,
    FEATURE_COLUMNS,
    IMPUTED_COLUMNS,
    LABEL,
    REQUIRED_COLUMNS,
)

RECORDS = "flight_records"
ENCODING_FOLDS = 5

MODEL_INPUT_COLUMNS: list[str] = [
    "record_id", "DayofWeek", "UniqueCarrier", "FlightNum", "TailNum", "CRSElapsedTime",
    "label", "DepDelay", "Origin", "Dest", "Distance", "TaxiOut",
    "xDepTime", "yDepTime", "xDayofYear", "yDayofYear",
]

ENCODED_COLUMNS: list[str] = [
    "record_id", "sample", "CRSElapsedTime", "label", "DepDelay", "Distance", "TaxiOut",
    "xDepTime", "yDepTime", "xDayofYear", "yDayofYear",
    "DayofWeekEncoded", "OriginEncoded", "DestEncoded",
]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def _keep(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[c for c in columns if c in df.columns])


# --- row-level operators as jobs -------------------------------------------------

def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight history without the columns that leak the outcome."""
    return cleaning.drop_leakage_columns(records(spark, data_dir))


def filter_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a known arrival delay."""
    return cleaning.filter_labelled(records(spark, data_dir))


def filter_not_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that operated, without the cancellation flag."""
    return cleaning.filter_not_cancelled(records(spark, data_dir))


def filter_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose arrival delay lies in -20..80 minutes."""
    return cleaning.filter_delay_outliers(records(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights carrying every column the model or its checks need."""
    return cleaning.drop_incomplete_rows(records(spark, data_dir))


def designate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight history with the arrival delay named ``label``."""
    return cleaning.designate_label(records(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's cleaning stage over the flight history."""
    return cleaning.clean_flights(records(spark, data_dir))


def fold_leap_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, Month and DayofMonth with 29 February folded onto the 28th."""
    return temporal.fold_leap_day(records(spark, data_dir)).select("record_id", "Month", "DayofMonth")


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and the flight's date placed in the fixed non-leap year."""
    return temporal.date_from_parts(records(spark, data_dir)).select("record_id", "Date")


def day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and the zero-based day of year of the built date."""
    df = records(spark, data_dir)
    return df.select("record_id", calendar.day_of_year(calendar.date_from_parts("Month", "DayofMonth")).alias("DayofYear"))


def pad_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and the three clock texts padded to HHmm."""
    return temporal.pad_clock(records(spark, data_dir)).select("record_id", *temporal.CLOCK_COLUMNS)


def cyclical_time_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a valid departure clock, and its point on the circle."""
    df = temporal.cyclical_time_encoding(records(spark, data_dir), ["DepTime"])
    return df.select("record_id", "DepTime", "xDepTime", "yDepTime")


def cyclical_day_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a valid date, its day of year and its point on the circle."""
    df = temporal.cyclical_day_encoding(records(spark, data_dir))
    return df.select("record_id", "DayofYear", "xDayofYear", "yDayofYear")


def restrict_time_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose departure clock and calendar date are both valid."""
    return temporal.restrict_time_domain(records(spark, data_dir))


def cyclical_scheduled_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclical encodings of the scheduled departure and arrival clocks."""
    df = temporal.cyclical_time_encoding(records(spark, data_dir), ["CRSDepTime", "CRSArrTime"], MINUTE_PERIOD)
    return df.select("record_id", "xCRSDepTime", "yCRSDepTime", "xCRSArrTime", "yCRSArrTime")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole time stage over every flight record."""
    df = temporal.time_features(records(spark, data_dir))
    return df.select("record_id", "DayofYear", "xDepTime", "yDepTime", "xDayofYear", "yDayofYear")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows survive each cleaning and time step, in order.

    One scan and one global aggregate: each step is a cumulative predicate
    counted with a conditional sum.
    """
    df = records(spark, data_dir)
    steps = [
        ("input", F.lit(True)),
        ("labelled", cleaning.labelled()),
        ("operated", cleaning.operated()),
        ("in_range", cleaning.in_range()),
        ("complete", cleaning.complete(REQUIRED_COLUMNS)),
        ("valid_clock", temporal.valid_clock(["DepTime"])),
        ("valid_date", temporal.valid_date()),
    ]
    cond = F.lit(True)
    aggs = []
    for i, (name, step) in enumerate(steps):
        cond = cond & F.coalesce(step, F.lit(False))
        aggs.append(F.count(F.when(cond, 1)).alias(f"s{i}"))
    counts = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("step"), F.col(f"s{i}").alias("rows"))
                  for i, (n, _) in enumerate(steps)])
    )
    return counts.select(stacked.alias("s")).select("s.position", "s.step", "s.rows")


def origin_delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean arrival delay per origin, over the cleaned rows."""
    df = cleaning.clean_flights(records(spark, data_dir))
    return df.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("flights"), F.round(F.avg("ArrDelay"), 6).alias("mean_delay")
    )


# --- model input, splits and encodings --------------------------------------------

def model_input(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned rows with valid clock and date, the four cyclical features, the
    label and the columns named in ``keep``; one row per usable input row."""
    timed = temporal.time_features(cleaning.clean_flights(df))
    return _keep(cleaning.designate_label(timed), [*MODEL_INPUT_COLUMNS, *keep])


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-input rows of the flight history."""
    return model_input(records(spark, data_dir))


def keyed_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input tagged with the reproducible keyed split."""
    return tag_keyed(prepare_model_input(spark, data_dir))


def random_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input tagged with the seeded random split."""
    return tag_random(prepare_model_input(spark, data_dir))


def split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample of each distinct record key."""
    return keyed_input(spark, data_dir).select("record_id", "sample").distinct()


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample of each model-input row under the random split."""
    return random_input(spark, data_dir).select("record_id", "sample")


def category_mean_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row with the mean training label of its origin."""
    training = sample_of(keyed_input(spark, data_dir), "Training")
    return mean_window(training.select("record_id", "Origin", "label"), "Origin").select(
        "record_id", "Origin", "label", "OriginEncoded"
    )


def fit_encoder(training: DataFrame, columns=ENCODED_CATEGORIES):
    return TargetEncoder(inputCols=list(columns), labelCol=LABEL).fit(training)


def target_encoding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean-label encodings of weekday, origin and destination."""
    training = sample_of(keyed_input(spark, data_dir), "Training")
    return fit_encoder(training).mapping.select("column", "value", "encoded")


def target_encoding_fit_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training encodings of all six categorical columns, with row counts."""
    training = sample_of(keyed_input(spark, data_dir), "Training")
    return category_label_means(training, ALL_CATEGORIES, LABEL, with_rows=True)


def encoded_input(spark: SparkSession, data_dir: str):
    """(tagged input, fitted encoder, encoded rows of all samples)."""
    tagged = keyed_input(spark, data_dir)
    encoder = fit_encoder(sample_of(tagged, "Training"))
    return tagged, encoder, encoder.transform(tagged)


def target_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every sample with the training encodings; unseen is null."""
    _, _, encoded = encoded_input(spark, data_dir)
    return encoded.select(*ENCODED_COLUMNS)


def out_of_fold_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rows in which no Training row's own label enters its encodings.

    Training rows are dealt into five folds by their key, so copies of a record
    share one, and are encoded from the other four. Test and Validation rows have
    no fold and are encoded from all Training rows.
    """
    tagged = keyed_input(spark, data_dir)
    training = sample_of(tagged, "Training").withColumn("fold", keyed_bucket("record_id") % ENCODING_FOLDS)
    held_out = tagged.where("sample != 'Training'").withColumn("fold", F.lit(None).cast("int"))
    columns = [*ENCODED_COLUMNS[:2], "fold", *ENCODED_COLUMNS[2:]]
    return out_of_fold_encodings(training, ENCODED_CATEGORIES, "fold").select(*columns).union(
        fit_encoder(training).transform(held_out).select(*columns)
    )


def target_encoding_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rows with unseen categories filled by the training median of
    each encoded column."""
    _, _, encoded = encoded_input(spark, data_dir)
    enc_cols = [c + "Encoded" for c in ENCODED_CATEGORIES]
    imputer = MedianImputer(inputCols=enc_cols, outputCols=enc_cols).fit(sample_of(encoded, "Training"))
    return imputer.transform(encoded).select(*ENCODED_COLUMNS)


def unseen_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and column: rows, and rows whose category is absent from training."""
    _, _, encoded = encoded_input(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(F.col(c + "Encoded").isNull(), 1)).alias(c) for c in ENCODED_CATEGORIES]
    counts = encoded.groupBy("sample").agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("unseen")) for c in ENCODED_CATEGORIES])
    )
    return counts.select("sample", "rows", stacked.alias("u")).select("sample", "u.column", "rows", "u.unseen")


def delay_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, approximate median and 90th percentile of the label per origin.

    ``percentile_approx`` is a mergeable sketch, so a hot origin is reduced
    per task before the shuffle; its rank error is at most 1/10000 of n.
    """
    df = prepare_model_input(spark, data_dir)
    q = F.percentile_approx("label", [0.5, 0.9], 10000)
    return df.groupBy("Origin").agg(F.count(F.lit(1)).alias("flights"), q.alias("q")).select(
        "Origin", "flights", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


# --- the delay model ---------------------------------------------------------------

def fit_preprocessing(training: DataFrame, scale: bool = True):
    return Pipeline(stages=preprocessing_stages(scale=scale)).fit(training)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of taxi-out time and the three encodings."""
    _, _, encoded = encoded_input(spark, data_dir)
    model = MedianImputer(inputCols=list(IMPUTED_COLUMNS), outputCols=[c + "Imputed" for c in IMPUTED_COLUMNS]).fit(
        sample_of(encoded, "Training")
    )
    rows = [(c, float(v)) for c, v in model.getMedians().items()]
    return spark.createDataFrame(rows, "column string, median double")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven gap-filled model inputs of every row, as an array."""
    tagged = keyed_input(spark, data_dir)
    model = fit_preprocessing(sample_of(tagged, "Training"), scale=False)
    return model.transform(tagged).select("record_id", "sample", "label", features_array("features").alias("features"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven inputs divided by their training standard deviations."""
    tagged = keyed_input(spark, data_dir)
    model = fit_preprocessing(sample_of(tagged, "Training"))
    return model.transform(tagged).select("record_id", "sample", features_array("scaledFeatures").alias("scaled"))


def fit_on_training(tagged: DataFrame, forest: ForestSettings | None = ForestSettings(), linear: bool = True) -> DelayModel:
    return fit_delay_model(sample_of(tagged, "Training"), forest=forest, linear=linear)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the least-squares model on scaled inputs."""
    model = fit_on_training(keyed_input(spark, data_dir), forest=None)
    return model.parameters(spark).where(F.col("stage") == "linear").select(
        F.col("name").alias("term"), F.col("value").alias("coefficient")
    )


def fitted_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fitted median, deviation and linear weight, as a long table."""
    return fit_on_training(keyed_input(spark, data_dir), forest=None).parameters(spark)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for every row of every sample."""
    tagged = keyed_input(spark, data_dir)
    model = fit_on_training(tagged, linear=False)
    return model.transform(spread(tagged)).select("record_id", "sample", "label", PREDICTION_RF)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and forest predictions for every row of every sample."""
    tagged = keyed_input(spark, data_dir)
    model = fit_on_training(tagged)
    return model.transform(spread(tagged)).select("record_id", "sample", "label", PREDICTION_LR, PREDICTION_RF)


def _linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = keyed_input(spark, data_dir)
    return fit_on_training(tagged, forest=None).transform(tagged)


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the linear model per sample."""
    m = regression_metrics(_linear_scores(spark, data_dir), LABEL, PREDICTION_LR, ["sample"])
    return m.select("sample", "rmse")


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared of the linear model per sample, about each sample's mean."""
    m = regression_metrics(_linear_scores(spark, data_dir), LABEL, PREDICTION_LR, ["sample"])
    return m.select("sample", "r2")


def model_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """RMSE and R-squared of both models on the three keyed samples."""
    scored = scored_history(spark, data_dir, model_path)
    return model_comparison(scored, {"Lr": PREDICTION_LR, "Rf": PREDICTION_RF})


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model against the naive 'arrival delay = departure delay'."""
    scored = _linear_scores(spark, data_dir)
    return model_comparison(scored, {"Lr": PREDICTION_LR, "DepDelay": "DepDelay"})


def delay_job_report(tagged: DataFrame, forest: ForestSettings | None = ForestSettings()) -> DataFrame:
    """Fit on the Training sample of ``tagged`` and report both models on all samples.

    The rows are written to a table first, so that fit and report see the same
    samples even where these were drawn at random.
    """
    unused = [c for c in ("TailNum", "FlightNum") if c in tagged.columns]
    tagged = written(spread(tagged.drop(*unused)), "tagged-flights")
    model = fit_on_training(tagged, forest=forest)
    return model_comparison(model.transform(tagged), {"Lr": PREDICTION_LR, "Rf": PREDICTION_RF})


def arrival_delay_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job on the flight history table, with the random split."""
    return delay_job_report(random_input(spark, data_dir))


def train_job_model(spark: SparkSession, data_dir: str, keyed: bool = False) -> DelayModel:
    """The job's model, fitted on the Training sample of the flight history."""
    return fit_on_training(keyed_input(spark, data_dir) if keyed else random_input(spark, data_dir))


def train_delay_models(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the delay model on the keyed Training sample and save it.

    Returns what the saved model holds, read back from ``model_path``: every
    fitted number plus the forest's size.
    """
    model_path = model_path or scratch_path(spark, "delay-model")
    train_job_model(spark, data_dir, keyed=True).save(model_path)
    loaded = DelayModel.load(model_path)
    forest = loaded.forest
    extra = spark.createDataFrame(
        [("forest", "trees", float(forest.getNumTrees)), ("forest", "nodes", float(forest.totalNumNodes))],
        "stage string, name string, value double",
    )
    return loaded.parameters(spark).unionByName(extra)


def segment_accuracy(
    scored: DataFrame, by: Sequence[str], predictions: Mapping[str, str] | None = None
) -> DataFrame:
    """RMSE and R-squared of each model per sample and segment (``by``), with
    the segment's row count, so that readers can tell small segments apart.

    One grouped aggregate over (model, sample, segment); partial aggregation
    runs before the shuffle, so a segment holding most of the rows costs one
    partial row per task, not one sorted group.
    """
    predictions = predictions or {"Lr": PREDICTION_LR, "Rf": PREDICTION_RF}
    long = unpivot_predictions(scored, predictions, ["sample", *by, LABEL])
    return long.groupBy("Model", F.col("sample").alias("Sample"), *by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(rmse_expr(LABEL, "prediction"), 3).alias("RMSE"),
        F.round(r2_expr(LABEL, "prediction"), 3).alias("R_squared"),
    )


def scored_history(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every keyed row with both predictions, by the saved model at
    ``model_path`` or, without one, by a model fitted on the Training sample."""
    tagged = keyed_input(spark, data_dir)
    model = DelayModel.load(model_path) if model_path else fit_on_training(tagged)
    return model.transform(spread(tagged))


def delay_by_carrier_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """RMSE and R-squared of both models per carrier and keyed sample, with
    row counts, to find carriers the model serves badly."""
    return segment_accuracy(scored_history(spark, data_dir, model_path), ["UniqueCarrier"])


def delay_by_route_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """RMSE and R-squared of both models per origin-destination route and
    keyed sample, with row counts, to find routes whose delays the features
    miss."""
    return segment_accuracy(scored_history(spark, data_dir, model_path), ["Origin", "Dest"])


def delay_by_weekday_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """RMSE and R-squared of both models per day of week and keyed sample,
    with row counts, to show whether the weekday encoding leaves errors that
    differ from day to day."""
    return segment_accuracy(scored_history(spark, data_dir, model_path), ["DayofWeek"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input: the forest's impurity importance (summing to 1) and
    the linear weight of the scaled feature, from the keyed Training fit."""
    model = fit_on_training(keyed_input(spark, data_dir))
    importances = model.forest.featureImportances.toArray()
    weights = model.linear.coefficients.toArray()
    rows = [(name, float(imp), float(w)) for name, imp, w in zip(FEATURE_COLUMNS, importances, weights)]
    return spark.createDataFrame(rows, "feature string, forest_importance double, linear_weight double")
