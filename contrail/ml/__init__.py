"""``pyspark.ml`` stages that learn from the training split."""

from contrail.ml.median_imputer import MedianImputer, MedianImputerModel
from contrail.ml.target_encoder import TargetEncoder, TargetEncoderModel

__all__ = ["MedianImputer", "MedianImputerModel", "TargetEncoder", "TargetEncoderModel"]
