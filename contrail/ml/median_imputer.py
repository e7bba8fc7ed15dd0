"""Median imputation fitted on the training split.

Nulls and NaN are both missing. By default the median is exact: the value
at rank ceil(n/2) of the observed values, computed by ``percentile_disc``,
whose partial aggregates are value histograms (memory grows with distinct
values, which for encodings and minute counts stays small). With a
positive ``relativeError`` the bounded-memory quantile sketch is used
instead, within that rank error.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, HasRelativeError
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def observed(col: str) -> Column:
    """The column as double with NaN turned into null."""
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


def median_expr(col: str, relative_error: float) -> Column:
    if relative_error > 0:
        return F.percentile_approx(observed(col), 0.5, int(round(1.0 / relative_error)))
    value = f"CAST(`{col}` AS DOUBLE)"
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN isnan({value}) THEN NULL ELSE {value} END)")


def column_medians(df: DataFrame, cols: list[str], relative_error: float = 0.0) -> dict[str, float | None]:
    row = df.agg(*[median_expr(c, relative_error).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


class _MedianParams(HasInputCols, HasOutputCols, HasRelativeError):
    medians = Param(Params._dummy(), "medians", "fitted median per input column", TypeConverters.toListFloat)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(relativeError=0.0)


class MedianImputer(Estimator, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, relativeError=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        medians = column_medians(dataset, cols, self.getRelativeError())
        empty = [c for c, v in medians.items() if v is None]
        if empty:
            raise ValueError(f"no observed value to take a median of in column(s) {empty}")
        model = MedianImputerModel()
        model._set(
            inputCols=cols,
            outputCols=self.getOutputCols(),
            relativeError=self.getRelativeError(),
            medians=[float(medians[c]) for c in cols],
        )
        return model


class MedianImputerModel(Model, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self):
        super().__init__()

    def getMedians(self) -> dict[str, float]:
        return dict(zip(self.getInputCols(), self.getOrDefault(self.medians)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = {
            out: F.coalesce(observed(c), F.lit(m))
            for c, out, m in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.medians))
        }
        return dataset.withColumns(fills)
