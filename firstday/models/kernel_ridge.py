"""Kernel ridge regression with the kernel (<x, z> / d + coef0)^2, without the n-by-n kernel matrix.

The kernel is a weighted dot product of the monomials of degree two or less. Ridge regression on
those monomials therefore gives exactly the same function, and needs only their fixed-size Gram matrix
(946 monomials for 42 features). The matrix is stored as a factor from QR decompositions, because forming
it explicitly would let a single extreme outlier destroy the precision of all other rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.param import TypeConverters
from pyspark.sql import SparkSession

from firstday.models.base import FunctionModel, RegressionModel, Regressor, param
from firstday.models.predictors import Quadratic, Scaling
from firstday.models.scaling import robust_scalings
from firstday.models.training import TrainingSets
from firstday.operators.partials import Arrays, KeyedArrays

# The Gram matrix grows with the fourth power of the feature count; at this limit it takes about 90 MB.
MAX_FEATURES = 80

_EXPANSION_BATCH_ROWS = 4_096

# A feature is sparse if it is non-zero in less than this fraction of a block's rows.
_SPARSE_DENSITY_THRESHOLD = 0.25


def condensed(*parts: np.ndarray) -> np.ndarray:
    """Stack `parts` and reduce them by QR to a factor with the same Gram matrix and no more rows than columns.

    Ordering rows and columns by descending magnitude lets Householder QR preserve the precision of the small ones
    (Cox and Higham 1998).
    """
    rows = np.vstack(parts)
    sorted_rows, column_order = _sort_by_magnitude(rows)
    return np.linalg.qr(sorted_rows, mode="r")[:, np.argsort(column_order)]


def merge_factors(left: Arrays, right: Arrays) -> Arrays:
    """Merge partial results that each hold one factor."""
    return (condensed(*left, *right),)


def _sort_by_magnitude(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows and all but the last column by descending magnitude. Return the matrix and the column order."""
    magnitudes = np.abs(rows[:, :-1])
    column_order = np.append(
        np.argsort(-magnitudes.max(axis=0, initial=0), kind="stable"),
        magnitudes.shape[1],
    )
    return (
        rows[np.argsort(-magnitudes.max(axis=1), kind="stable")].take(
            column_order, axis=1
        ),
        column_order,
    )


@dataclass(frozen=True, eq=False)
class Gram:
    """Gram matrix of the label and the monomials u_i * u_j, i <= j, where u is 1 followed by the scaled features.

    The matrix equals `factor.T @ factor`. Columns are ordered as the constant, the linear terms, the quadratic
    terms and the label.
    """

    scaling: Scaling
    factor: np.ndarray

    @cached_property
    def matrix(self) -> np.ndarray:
        return self.factor.T @ self.factor

    @property
    def n_rows(self) -> int:
        return round(self.factor[:, 0] @ self.factor[:, 0])

    def rescaled(self, scaling: Scaling) -> "Gram":
        """Return the Gram matrix under another scaling. Each new monomial is a linear combination of the old ones."""
        if scaling is self.scaling:
            return self
        affine = np.diag(np.append(1.0, self.scaling.divisor / scaling.divisor))
        affine[1:, 0] = (self.scaling.center - scaling.center) / scaling.divisor
        i, j = _monomials(len(scaling.center))
        basis_change = np.eye(self.factor.shape[1])
        basis_change[:-1, :-1] = (
            affine[i][:, i] * affine[j][:, j]
            + (i != j) * affine[i][:, j] * affine[j][:, i]
        )
        return Gram(scaling, self.factor @ basis_change.T)

    def solve(self, alpha: float, coef0: float) -> Quadratic:
        """Solve the kernel ridge problem for this Gram matrix."""
        n_features = len(self.scaling.center)
        scales = monomial_scales(n_features, coef0)
        penalty = np.sqrt(alpha) * np.eye(len(scales), len(scales) + 1)
        sorted_rows, column_order = _sort_by_magnitude(
            np.vstack([self.factor * np.append(scales, 1), penalty])
        )
        r_factor = np.linalg.qr(sorted_rows, mode="r")[: len(scales)]
        weights = np.linalg.solve(r_factor[:, :-1], r_factor[:, -1])[
            np.argsort(column_order[:-1])
        ]
        form = np.zeros((n_features + 1, n_features + 1))
        form[_monomials(n_features)] = scales * weights
        return Quadratic(self.scaling, form)


def monomial_scales(n_features: int, coef0: float) -> np.ndarray:
    """Return the scale factor of each monomial in the kernel's feature map."""
    i, j = _monomials(n_features)
    factors = np.append(coef0, np.full(n_features, 1 / n_features))
    return np.sqrt(factors[i] * factors[j] * np.where(i == j, 1, 2))


def _monomials(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n_features + 1)


@dataclass(frozen=True, eq=False)
class CellGrams:
    """Per-cell Gram matrix factors under a common scaling, which can be combined for any set of cells."""

    scaling: Scaling
    factors: Mapping[int, np.ndarray]

    @classmethod
    def compute(cls, training: TrainingSets, scaling: Scaling) -> "CellGrams":
        """Compute all factors in one pass, expanding each row once regardless of how many sets contain it."""
        if len(scaling.center) > MAX_FEATURES:
            raise ValueError(
                f"kernel ridge takes {MAX_FEATURES} features at most, not {len(scaling.center)}"
            )

        def factorise(cell: int, block: Arrays) -> KeyedArrays:
            yield cell, (_gram_factor(scaling.with_ones(block[0]), block[1]),)

        if not training.cell_sizes:
            return cls(scaling, {})
        finalisers = (
            dict.fromkeys(training.cell_sizes, tuple)
            if training.blocks.n_partitions > 1
            else None
        )
        totals = training.blocks.aggregate(factorise, merge_factors, finalisers)
        return cls(scaling, {cell: factor for cell, (factor,) in totals.items()})

    def of(self, cells: Iterable[int]) -> Gram:
        empty = np.zeros((0, len(_monomials(len(self.scaling.center))[0]) + 1))
        return Gram(
            self.scaling,
            np.vstack(
                [empty, *(self.factors.get(cell, empty) for cell in sorted(cells))]
            ),
        )

    def solve(
        self,
        spark: SparkSession,
        sets: Sequence[tuple[Iterable[int], Scaling]],
        alpha: float,
        coef0: float,
    ) -> list[Quadratic]:
        """Fit each set of cells under its own scaling, using one task per set.

        The factors are safe to broadcast: MAX_FEATURES bounds their size, and there are only a few cells.
        """
        broadcast_factors = spark.sparkContext.broadcast(dict(self.factors))
        scaling = self.scaling

        def solve_set(set_no: int) -> np.ndarray:
            cells, set_scaling = sets[set_no]
            return (
                CellGrams(scaling, broadcast_factors.value)
                .of(cells)
                .rescaled(set_scaling)
                .solve(alpha, coef0)
                .form
            )

        forms = (
            spark.sparkContext.range(len(sets), numSlices=len(sets))
            .map(solve_set)
            .collect()
        )
        broadcast_factors.destroy()
        return [
            Quadratic(set_scaling, form) for (_, set_scaling), form in zip(sets, forms)
        ]


def _gram_factor(design_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute a factor of a block's Gram matrix.

    Rows of a large block are grouped by their first non-zero sparse feature. With one-hot features, most monomials
    are zero throughout such a group and are excluded from its decomposition.
    """
    if len(labels) <= 2 * _EXPANSION_BATCH_ROWS:
        return _dense_gram_factor(design_matrix, labels)
    is_nonzero, (i, j) = design_matrix != 0, _monomials(len(design_matrix) - 1)
    groups = np.vstack(
        [is_nonzero[is_nonzero.mean(axis=1) < _SPARSE_DENSITY_THRESHOLD], is_nonzero[0]]
    ).argmax(axis=0)
    factors = []
    for group in np.unique(groups):
        if sum(map(len, factors)) > 2 * _EXPANSION_BATCH_ROWS:
            factors = [condensed(*factors)]
        row_mask = groups == group
        feature_mask = is_nonzero[:, row_mask].any(axis=1)
        group_factor = _dense_gram_factor(
            design_matrix[np.ix_(feature_mask, row_mask)], labels[row_mask]
        )
        factors.append(np.zeros((len(group_factor), len(i) + 1)))
        factors[-1][
            :, np.append(feature_mask[i] & feature_mask[j], True)
        ] = group_factor
    return condensed(*factors)


def _dense_gram_factor(design_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    factor = ()
    for start in range(0, len(labels), _EXPANSION_BATCH_ROWS):
        batch = slice(start, start + _EXPANSION_BATCH_ROWS)
        terms = np.vstack(
            [
                *(
                    design_matrix[i, batch] * design_matrix[i:, batch]
                    for i in range(len(design_matrix))
                ),
                labels[batch],
            ]
        )
        factor = (condensed(*factor, terms.T),)
    return factor[0]


def _unscaled_grams(training: TrainingSets) -> CellGrams:
    return CellGrams.compute(
        training, Scaling.identity(len(training.extent(training.cells).low))
    )


def _scaled_grams(training: TrainingSets) -> CellGrams:
    return CellGrams.compute(training, training.shared(robust_scalings)[0])


class KernelRidge(Regressor):
    """Solves (K + alpha * I) a = y for the degree-two polynomial kernel. There is no separate intercept."""

    needs_keyed_rows = False

    alpha = param("alpha", "strength of the ridge penalty, above 0")
    coef0 = param("coef0", "constant inside the kernel")
    scaled = param(
        "scaled",
        "whether to scale the features robustly first",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__({"alpha": 1.0, "coef0": 1.0, "scaled": False}, **params)

    def _fit_sets(self, training: TrainingSets) -> list[RegressionModel]:
        is_scaled = self.getOrDefault("scaled")
        grams = training.shared(_scaled_grams if is_scaled else _unscaled_grams)
        scalings = (
            training.shared(robust_scalings)
            if is_scaled
            else [grams.scaling] * len(training.sets)
        )
        return self.fit_grams(
            training.rows.sparkSession, grams, list(zip(training.sets, scalings))
        )

    def fit_grams(
        self,
        spark: SparkSession,
        grams: CellGrams,
        sets: Sequence[tuple[Iterable[int], Scaling]] | None = None,
    ) -> list[RegressionModel]:
        """Fit one model per `(cells, scaling)` pair in `sets`, or a single model on all cells by default."""
        sets = sets or [(list(grams.factors), grams.scaling)]
        return [
            FunctionModel(fit)
            for fit in grams.solve(
                spark, sets, *map(self.getOrDefault, ("alpha", "coef0"))
            )
        ]
