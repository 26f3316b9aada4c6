"""Robust scaling: center on the median and scale by the interquartile range (IQR).

MLlib's RobustScaler does not interpolate its quartiles and zeroes out any feature with an IQR of zero,
such as a rare indicator. Here the quartiles are exact and such a feature keeps its scale.
"""

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import aliased_columns
from firstday.models.base import as_array
from firstday.models.order_statistics import quantiles
from firstday.models.persistence import StoredModel
from firstday.models.predictors import Scaling, from_jsonable, to_jsonable
from firstday.models.training import TrainingSets
from firstday.sources.workspace import materialize


def robust_scalings(training: TrainingSets) -> list[Scaling]:
    """Compute a median/IQR scaling for each training set, using only that set's rows."""
    q1, median, q3 = np.moveaxis(quantiles(training, (0.25, 0.5, 0.75)), -1, 0)
    return [
        Scaling(center, np.where(iqr == 0, 1.0, iqr))
        for center, iqr in zip(median, q3 - q1)
    ]


class RobustScaler(
    Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Standalone pipeline stage for robust scaling of a vector or array column."""

    def __init__(self, *, inputCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> "RobustScalerModel":
        features = as_array(dataset, self.getInputCol()).alias("features")
        df = materialize(
            dataset.select(
                features,
                *aliased_columns(
                    {"label": "0D", "row_id": "monotonically_increasing_id()"}
                ),
            )
        )
        with TrainingSets(df, ["row_id"]) as training:
            if not training.sizes[0]:
                raise ValueError("cannot fit on an empty table")
            return self._copyValues(RobustScalerModel(robust_scalings(training)[0]))


class RobustScalerModel(StoredModel, HasInputCol, HasOutputCol):
    """Applies a fitted scaling, returning vectors for vector input and arrays for array input."""

    def __init__(self, scaling: Scaling):
        super().__init__()
        self.scaling = scaling

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            self.scaling.sql(index, f"_unscaled[{index}]")
            for index in range(len(self.scaling.center))
        )
        scaled_col = F.expr(f"array({', '.join(terms)})")
        if isinstance(dataset.schema[self.getInputCol()].dataType, VectorUDT):
            scaled_col = array_to_vector(scaled_col)
        unscaled_df = dataset.withColumn(
            "_unscaled", as_array(dataset, self.getInputCol())
        )
        return unscaled_df.withColumn(self.getOutputCol(), scaled_col).drop("_unscaled")

    def _state(self, path: str) -> dict:
        return to_jsonable(self.scaling)

    @classmethod
    def _from_state(cls, state: dict, path: str) -> "RobustScalerModel":
        return cls(from_jsonable(state))
