"""Penalised least squares on robustly scaled features, solved exactly from moments computed in one pass."""

import numpy as np
from pyspark.ml.param import TypeConverters

from firstday.models.base import FunctionModel, RegressionModel, Regressor, param
from firstday.models.predictors import Linear, Scaling
from firstday.models.scaling import robust_scalings
from firstday.models.training import TrainingSets
from firstday.operators.partials import Arrays

# Collinear features, such as a full set of month indicators, make the optimum non-unique. A ridge penalty this
# small relative to each feature's variance selects one solution without affecting the fit.
_TIE_BREAK = 1e-12

# A weight stays inactive unless its absolute gradient exceeds the penalty by this fraction of the terms involved.
_TOLERANCE = 1e-13


def scaled_moments(training: TrainingSets) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each set's means and covariance matrix for the scaled features followed by the label."""
    scalings = training.shared(robust_scalings)
    label_means = [
        training.extent(cells).label_sum / size
        for cells, size in zip(training.sets, training.sizes)
    ]

    def compute_sums(set_no: int, features: np.ndarray, labels: np.ndarray) -> Arrays:
        columns = np.vstack([scalings[set_no](features), labels - label_means[set_no]])
        return columns.sum(axis=1), columns @ columns.T

    moments = []
    for (sums, gram), size, label_mean in zip(
        training.per_set(compute_sums), training.sizes, label_means
    ):
        means = sums / size
        moments.append(
            (
                np.append(means[:-1], means[-1] + label_mean),
                gram / size - np.outer(means, means),
            )
        )
    return moments


def solve_equilibrated(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system whose rows may differ by many orders of magnitude."""
    scale = 1 / np.sqrt(np.diag(matrix))
    equilibrated = matrix * np.outer(scale, scale)
    try:
        return scale * np.linalg.solve(equilibrated, scale * rhs)
    except np.linalg.LinAlgError:
        # With an extreme outlier, the penalty can be lost to rounding, leaving two of its lags numerically collinear.
        return scale * np.linalg.lstsq(equilibrated, scale * rhs)[0]


def minimise_with_l1(
    quadratic: np.ndarray, linear: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the w that minimises w'Qw / 2 - linear'w + penalty * |w|, with inactive weights exactly 0.

    Uses an active-set method (Lee et al. 2007). Unlike coordinate descent, it is not slowed down
    by highly correlated lag features.
    """
    weights = np.zeros(len(linear))
    signs = np.zeros(len(linear))
    for _ in range(100 * len(linear) + 1):
        # Activate the inactive weight that most violates the optimality condition, if any does.
        neg_gradient = linear - quadratic @ weights
        tolerance = _TOLERANCE * (np.abs(linear) + np.abs(quadratic) @ np.abs(weights))
        violation = np.where(
            (signs == 0) & (np.diag(quadratic) > 0),
            np.abs(neg_gradient) - penalty - tolerance,
            0,
        )
        if not (violation > 0).any():
            return weights
        signs[violation.argmax()] = np.sign(neg_gradient[violation.argmax()])
        # Step towards the optimum for these signs, deactivating each weight that would cross zero.
        while signs.any():
            active = np.flatnonzero(signs)
            optimum = np.linalg.solve(
                quadratic[np.ix_(active, active)],
                linear[active] - penalty * signs[active],
            )
            crossing = np.flatnonzero(optimum * signs[active] < 0)
            if not crossing.size:
                weights[active] = optimum
                break
            step_sizes = (
                weights[active][crossing] / (weights[active] - optimum)[crossing]
            )
            weights[active] += step_sizes.min() * (optimum - weights[active])
            drop_index = active[crossing[step_sizes.argmin()]]
            weights[drop_index] = signs[drop_index] = 0
    raise ArithmeticError("the L1-penalised fit did not converge")


class ElasticNet(Regressor):
    """Minimises mean(error^2) / 2 + alpha * l1Ratio * |w| + alpha * (1 - l1Ratio) * w^2 / 2.

    The weights w apply to robustly scaled features, and the intercept is not penalised.
    """

    needs_keyed_rows = False

    alpha = param("alpha", "strength of the penalty")
    l1Ratio = param("l1Ratio", "share of the penalty that is L1")
    featureIndices = param(
        "featureIndices",
        "positions of the features to use; all if unset",
        TypeConverters.toListInt,
    )

    def __init__(self, **params):
        super().__init__({"alpha": 1.0, "l1Ratio": 0.5}, **params)

    def _fit_sets(self, training: TrainingSets) -> list[RegressionModel]:
        per_set = zip(training.shared(robust_scalings), training.shared(scaled_moments))
        return [
            FunctionModel(self._solve(scaling, *moments))
            for scaling, moments in per_set
        ]

    def _solve(
        self, scaling: Scaling, means: np.ndarray, covariance: np.ndarray
    ) -> Linear:
        alpha = self.getOrDefault("alpha")
        l1_ratio = self.getOrDefault("l1Ratio")
        weights = np.zeros(len(means) - 1)
        selected = (
            self.getOrDefault("featureIndices")
            if self.isSet("featureIndices")
            else list(range(len(weights)))
        )
        tie_break = _TIE_BREAK * covariance[selected, selected]
        quadratic = covariance[np.ix_(selected, selected)] + np.diag(
            alpha * (1 - l1_ratio) + tie_break
        )
        # The second solve centres the tie-breaking ridge penalty on the first solution, which cancels its bias.
        for _ in range(2):
            linear = covariance[selected, -1] + tie_break * weights[selected]
            weights[selected] = minimise_with_l1(quadratic, linear, alpha * l1_ratio)
        return Linear(scaling, float(means[-1] - weights @ means[:-1]), weights)


class Lasso(ElasticNet):
    """Elastic net with only the L1 penalty."""

    def __init__(self, **params):
        super().__init__(l1Ratio=1.0, **params)
