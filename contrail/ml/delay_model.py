"""The arrival-delay model: encodings, medians, assembly, scaling, a linear
model and a random forest, fitted together on the training split only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.ml.forest import ForestModel, ForestRegressor
from contrail.ml.median_imputer import MedianImputer, MedianImputerModel
from contrail.ml.target_encoder import TargetEncoder, TargetEncoderModel
from contrail.sources.layout import ENCODED_CATEGORIES, FEATURE_COLUMNS, LABEL

PREDICTION_LR = "prediction_lr"
PREDICTION_RF = "prediction_rf"


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings; the defaults are the job's full forest."""

    num_trees: int = 100
    max_depth: int = 12
    max_bins: int = 128
    seed: int = 235498149
    # Training rows are dealt into this many partitions, or into more of at most
    # ``partition_rows``. Every level sends each partition's sums over the network,
    # so many small partitions cost more than they save.
    partitions: int = 12
    partition_rows: int = 4_000_000


@dataclass(frozen=True)
class FeatureSet:
    """Model inputs in vector order, and the categories that they encode.

    Inputs named ``<column>Imputed`` are columns whose gaps get the training
    median; ``<category>Encoded`` is a category's mean label.
    """

    columns: tuple[str, ...] = tuple(FEATURE_COLUMNS)
    categories: tuple[str, ...] = tuple(ENCODED_CATEGORIES)

    @property
    def imputed(self) -> list[str]:
        return [c.removesuffix("Imputed") for c in self.columns if c.endswith("Imputed")]

    @property
    def inputs(self) -> list[str]:
        """Prepared columns that a fit reads."""
        encoded = {f"{c}Encoded" for c in self.categories}
        plain = [c.removesuffix("Imputed") for c in self.columns]
        return [LABEL, *self.categories, *(c for c in plain if c not in encoded)]


def encoded_inputs(*categories: str) -> tuple[str, ...]:
    return tuple(f"{c}EncodedImputed" for c in categories)


BASE_FEATURES = FeatureSet()
# The base, with scheduled times, carrier, flight number and aircraft.
EXTENDED_FEATURES = FeatureSet(
    columns=(
        *FEATURE_COLUMNS, "xCRSDepTime", "yCRSDepTime", "xCRSArrTime", "yCRSArrTime",
        *encoded_inputs("UniqueCarrier", "FlightNum", "TailNum"),
    ),
    categories=(*ENCODED_CATEGORIES, "UniqueCarrier", "FlightNum", "TailNum"),
)
# What the schedule tells before the day of departure.
SCHEDULE_FEATURES = FeatureSet(
    columns=(
        "CRSElapsedTime", "Distance", "xDayofYear", "yDayofYear", "xCRSDepTime", "yCRSDepTime",
        *encoded_inputs(*ENCODED_CATEGORIES, "UniqueCarrier"),
    ),
    categories=(*ENCODED_CATEGORIES, "UniqueCarrier"),
)


def preprocessing_stages(
    median_relative_error: float = 0.0, scale: bool = True, features: FeatureSet = BASE_FEATURES
) -> list:
    """Encoder, imputer, assembler and (optionally) scaler."""
    stages = [
        TargetEncoder(inputCols=list(features.categories), labelCol=LABEL),
        MedianImputer(
            inputCols=features.imputed,
            outputCols=[c + "Imputed" for c in features.imputed],
            relativeError=median_relative_error,
        ),
        VectorAssembler(inputCols=list(features.columns), outputCol="features"),
    ]
    if scale:
        stages.append(StandardScaler(inputCol="features", outputCol="scaledFeatures", withStd=True, withMean=False))
    return stages


def delay_pipeline(
    forest: ForestSettings | None = ForestSettings(),
    median_relative_error: float = 0.0,
    linear: bool = True,
    features: FeatureSet = BASE_FEATURES,
) -> Pipeline:
    """Stages in order; ``forest=None`` or ``linear=False`` leaves a model out."""
    stages = preprocessing_stages(median_relative_error, features=features)
    if linear:
        stages.append(
            LinearRegression(
                featuresCol="scaledFeatures",
                labelCol=LABEL,
                predictionCol=PREDICTION_LR,
                regParam=0.0,
                elasticNetParam=0.0,
                standardization=False,
            )
        )
    if forest is not None:
        stages.append(
            ForestRegressor(
                featuresCol="scaledFeatures",
                labelCol=LABEL,
                predictionCol=PREDICTION_RF,
                numTrees=forest.num_trees,
                maxDepth=forest.max_depth,
                maxBins=forest.max_bins,
                seed=forest.seed,
            )
        )
    return Pipeline(stages=stages)


@dataclass
class DelayModel:
    """A fitted delay pipeline with typed access to its stages."""

    pipeline_model: PipelineModel

    def _stage(self, kind):
        for s in self.pipeline_model.stages:
            if isinstance(s, kind):
                return s
        return None

    @property
    def encoder(self) -> TargetEncoderModel:
        return self._stage(TargetEncoderModel)

    @property
    def imputer(self) -> MedianImputerModel:
        return self._stage(MedianImputerModel)

    @property
    def scaler(self) -> StandardScalerModel:
        return self._stage(StandardScalerModel)

    @property
    def linear(self) -> LinearRegressionModel:
        return self._stage(LinearRegressionModel)

    @property
    def forest(self) -> ForestModel | None:
        return self._stage(ForestModel)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add features and predictions to prepared rows; no row is shuffled."""
        return self.pipeline_model.transform(df)

    def only(self, prediction: str) -> "DelayModel":
        """The same pipeline with the one model that gives ``prediction``."""
        unused = {PREDICTION_LR: ForestModel, PREDICTION_RF: LinearRegressionModel}[prediction]
        return DelayModel(PipelineModel([s for s in self.pipeline_model.stages if not isinstance(s, unused)]))

    def save(self, path: str) -> None:
        self.pipeline_model.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "DelayModel":
        return cls(PipelineModel.load(path))

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Every fitted number except the trees: (stage, name, value)."""
        names = self._stage(VectorAssembler).getInputCols()
        rows = [("median", c, float(v)) for c, v in self.imputer.getMedians().items()]
        rows += [("deviation", n, float(v)) for n, v in zip(names, self.scaler.std.toArray())]
        rows.append(("linear", "intercept", float(self.linear.intercept)))
        rows += [("linear", n, float(v)) for n, v in zip(names, self.linear.coefficients.toArray())]
        return spark.createDataFrame(rows, "stage string, name string, value double")


# Prepared columns that the model reads, besides the key and sample of a row.
INPUT_COLUMNS = BASE_FEATURES.inputs


def arranged(df: DataFrame, partitions: int) -> DataFrame:
    """The same rows, dealt into ``partitions`` and ordered by their contents alone.

    A forest draws its samples by a row's place in its partition. Arranged rows
    give the same model from any number of files and cores.
    """
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def spread(df: DataFrame) -> DataFrame:
    """Rows for slow work on each of them, such as scoring by a forest.

    A table read in fewer tasks than there are cores is small and is dealt out
    over them. A larger one is left where it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def fit_delay_model(
    training: DataFrame,
    forest: ForestSettings | None = ForestSettings(),
    median_relative_error: float = 0.0,
    linear: bool = True,
    features: FeatureSet = BASE_FEATURES,
) -> DelayModel:
    """Fit the pipeline on ``training``, read once and kept for the many passes."""
    kept = training.select(*features.inputs)
    if forest is not None:
        kept = arranged(kept, max(forest.partitions, -(-kept.count() // forest.partition_rows)))
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return DelayModel(delay_pipeline(forest, median_relative_error, linear, features).fit(kept))
    finally:
        kept.unpersist()


def features_array(col: str = "features") -> F.Column:
    return vector_to_array(F.col(col))
