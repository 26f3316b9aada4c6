"""Cross-validated grid search for scaled kernel ridge models, using one Gram matrix per fold.

Other estimators are tuned with `pyspark.ml.tuning`, which fits each candidate separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from firstday.models.base import RegressionModel
from firstday.models.kernel_ridge import CellGrams, Gram, KernelRidge, monomial_scales
from firstday.models.scaling import robust_scalings
from firstday.models.training import TrainingSets


@dataclass(frozen=True)
class GridSearchResult:
    """Mean R-squared per `(coef0, alpha)`, the best pair, and its model refitted on all rows."""

    scores: dict[tuple[float, float], float | None]
    best: tuple[float, float]
    model: RegressionModel


def search_kernel_ridge(
    folds: TrainingSets, coef0s: Sequence[float], alphas: Sequence[float]
) -> GridSearchResult:
    """Cross-validate every `(coef0, alpha)` pair and refit the best one on all rows.

    Grid values must be positive, and each training set must hold out one non-empty fold.
    Scores are None if any fold's labels are constant. Ties are broken by lower alpha, then lower coef0.
    """
    *fold_scalings, global_scaling = robust_scalings(
        folds.with_sets([*folds.sets, folds.cells])
    )
    grams = CellGrams.compute(folds, global_scaling)
    coef0s, alphas = sorted(coef0s), sorted(alphas)
    param_grid = [(coef0, alpha) for alpha in alphas for coef0 in coef0s]
    extents = [folds.extent(folds.cells - cells) for cells in folds.sets]
    if any(extent.label_low == extent.label_high for extent in extents):
        scores = dict.fromkeys(param_grid)
        best_params = param_grid[0]
    else:
        fold_scores = []
        for cells, scaling in zip(folds.sets, fold_scalings):
            coefficients = _fit_grid(grams.of(cells).rescaled(scaling), coef0s, alphas)
            fold_scores.append(
                _r_squared(
                    grams.of(folds.cells - cells).rescaled(scaling), coefficients
                )
            )
        scores = dict(zip(param_grid, np.mean(fold_scores, axis=0).tolist()))
        best_params = max(param_grid, key=scores.get)
    [best_model] = KernelRidge(coef0=best_params[0], alpha=best_params[1]).fit_grams(
        folds.rows.sparkSession, grams
    )
    return GridSearchResult(scores, best_params, best_model)


def _fit_grid(
    gram: Gram, coef0s: Sequence[float], alphas: Sequence[float]
) -> np.ndarray:
    """Solve for the monomial coefficients, with one column per grid point, ordered by alpha and then coef0.

    coef0 only affects the constant and linear terms, and alpha only shifts eigenvalues. The large quadratic
    block is therefore diagonalized once and eliminated, leaving a small Schur complement system per pair.
    """
    n_features = len(gram.scaling.center)
    affine = slice(0, n_features + 1)
    quad = slice(n_features + 1, -1)
    affine_penalties = [
        np.diag(monomial_scales(n_features, coef0)[affine] ** -2.0) for coef0 in coef0s
    ]
    quad_scales = monomial_scales(n_features, 1.0)[n_features + 1 :]
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram.matrix[quad, quad] * np.outer(quad_scales, quad_scales)
    )
    basis = quad_scales[:, None] * eigenvectors
    coupling = basis.T @ gram.matrix[quad, affine]
    quad_rhs = basis.T @ gram.matrix[quad, -1]
    affine_coefs, quad_coefs = [], []
    for alpha in alphas:
        multipliers = coupling.T / (eigenvalues + alpha)
        schur, rhs = (
            gram.matrix[affine, affine] - multipliers @ coupling,
            gram.matrix[affine, -1] - multipliers @ quad_rhs,
        )
        solutions = np.stack(
            [
                np.linalg.solve(schur + alpha * penalty, rhs)
                for penalty in affine_penalties
            ]
        )
        affine_coefs.append(solutions)
        quad_coefs.append((quad_rhs - solutions @ coupling.T) / (eigenvalues + alpha))
    return np.vstack([np.vstack(affine_coefs).T, basis @ np.vstack(quad_coefs).T])


def _r_squared(held_out: Gram, coefficients: np.ndarray) -> np.ndarray:
    residual_coefs = np.vstack([coefficients, -np.ones(coefficients.shape[1])])
    ss_residual = np.einsum(
        "ip,ip->p", held_out.matrix @ residual_coefs, residual_coefs
    )
    ss_total = held_out.matrix[-1, -1] - held_out.matrix[0, -1] ** 2 / held_out.n_rows
    return 1 - ss_residual / ss_total
