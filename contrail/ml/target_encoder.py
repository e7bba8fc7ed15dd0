"""Mean target encoding as an Estimator, so one fitted pipeline holds every
learned value and applies the same training mappings to any split."""

from __future__ import annotations

import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.encoding import apply_encodings, category_label_means
from contrail.session import materialize


class _TargetEncoderParams(HasInputCols, HasLabelCol):
    suffix = Param(Params._dummy(), "suffix", "suffix of each encoded column", TypeConverters.toString)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(suffix="Encoded", labelCol="label")

    def getSuffix(self) -> str:
        return self.getOrDefault(self.suffix)


class TargetEncoder(Estimator, _TargetEncoderParams, MLWritable, MLReadable):
    """Fits unsmoothed, rounded mean-label encodings of ``inputCols``.

    A row's own label counts towards its category's mean. Unseen categories
    are left null by the model, so a later imputer decides their value.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="label", suffix="Encoded"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "TargetEncoderModel":
        cols = self.getInputCols()
        mapping = materialize(category_label_means(dataset, cols, self.getLabelCol(), with_rows=True))
        sizes = {r["column"]: r["n"] for r in mapping.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        model = TargetEncoderModel(mapping, {c: int(sizes.get(c, 0)) for c in cols})
        model._set(inputCols=cols, labelCol=self.getLabelCol(), suffix=self.getSuffix())
        return model

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class TargetEncoderModel(Model, _TargetEncoderParams, MLWritable, MLReadable):
    """Holds the long mapping table (column, value, encoded, rows)."""

    def __init__(self, mapping: DataFrame | None = None, sizes: dict[str, int] | None = None):
        super().__init__()
        self.mapping = mapping
        self.sizes = sizes or {}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_encodings(dataset, self.mapping, self.getInputCols(), self.sizes, self.getSuffix())

    def write(self) -> MLWriter:
        return _TargetEncoderModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TargetEncoderModelReader(cls)


class _TargetEncoderModelWriter(MLWriter):
    def __init__(self, instance: TargetEncoderModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc, extraMetadata={"sizes": self.instance.sizes})
        self.instance.mapping.write.mode("overwrite").parquet(os.path.join(path, "mapping"))


class _TargetEncoderModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> TargetEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sc)
        spark = SparkSession.builder.getOrCreate()
        mapping = spark.read.parquet(os.path.join(path, "mapping"))
        model = TargetEncoderModel(mapping, {k: int(v) for k, v in metadata.get("sizes", {}).items()})
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
