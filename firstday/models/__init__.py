"""Regressors and ensembles implemented as `pyspark.ml` estimators.

Training data stays on the executors. Fitting takes a few passes, each of which aggregates the data into
statistics whose size is independent of the row count. All cross-validation folds share these passes.
"""

from firstday.models.base import LogTarget, RegressionModel, Regressor
from firstday.models.boosting import BoostedTrees
from firstday.models.kernel_ridge import KernelRidge
from firstday.models.linear import ElasticNet, Lasso
from firstday.models.scaling import RobustScaler

__all__ = [
    "BoostedTrees",
    "ElasticNet",
    "KernelRidge",
    "Lasso",
    "LogTarget",
    "RegressionModel",
    "Regressor",
    "RobustScaler",
]
