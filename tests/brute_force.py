"""In-memory reference models that follow the textbook definitions and use different algorithms from the library."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from firstday.panel import FEATURES
from firstday.plans.features_sql import MODEL_MATRIX
from tests.comparing import run_sql

KEY = ["file_no", "line_no"]


def fit_robust_scaler(x):
    q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    return lambda rows: (rows - median) / np.where(q3 == q1, 1, q3 - q1)


def elastic_net(x, y, alpha=0.0005, l1_ratio=0.99):
    """Fit an elastic net using the alternating direction method of multipliers (ADMM)."""
    scale = fit_robust_scaler(x)
    z = scale(x) - scale(x).mean(axis=0)
    rho = 0.003
    inverse = np.linalg.inv(
        z.T @ z / len(y) + (alpha * (1 - l1_ratio) + rho) * np.eye(z.shape[1])
    )
    target_cov = z.T @ (y - y.mean()) / len(y)
    sparse = dual = np.zeros(z.shape[1])
    for _ in range(200_000):
        dense = inverse @ (target_cov + rho * (sparse - dual))
        prev_sparse, sparse = sparse, np.sign(dense + dual) * np.maximum(
            np.abs(dense + dual) - alpha * l1_ratio / rho, 0
        )
        dual = dual + dense - sparse
        if (
            max(np.abs(dense - sparse).max(), np.abs(prev_sparse - sparse).max())
            < 1e-12
        ):
            break
    return lambda rows: y.mean() + (scale(rows) - scale(x).mean(axis=0)) @ sparse


def lasso(x, y):
    return elastic_net(x, y, l1_ratio=1.0)


def huber(x, y, alpha=0.05, epsilon=0.1):
    """Fit Huber regression using iteratively reweighted least squares (IRLS)."""
    scale = fit_robust_scaler(x)
    design = np.column_stack([np.ones(len(y)), scale(x)])
    penalty = len(y) * alpha * np.diag([0.0] + [1.0] * x.shape[1])
    weights = np.ones(len(y))
    for _ in range(300):
        coefs = np.linalg.solve(
            design.T * weights @ design + penalty, design.T * weights @ y
        )
        weights = epsilon / np.maximum(np.abs(design @ coefs - y), epsilon)
    return lambda rows: coefs[0] + scale(rows) @ coefs[1:]


def kernel_ridge(x, y, alpha=60.0, coef0=2.5):
    """Fit kernel ridge regression using the full kernel matrix."""

    def kernel(rows):
        return (rows @ x.T / x.shape[1] + coef0) ** 2

    dual = np.linalg.solve(kernel(x) + alpha * np.eye(len(y)), y)
    return lambda rows: kernel(rows) @ dual


def fit_kernel_ridge_qr(x, y, alpha=60.0, coef0=2.5):
    """Fit kernel ridge regression using a single QR factorisation of the full feature map.

    Rows and columns are sorted by descending norm for numerical stability with extreme feature values.
    """

    def expand_features(rows):
        augmented = np.column_stack(
            [np.full(len(rows), np.sqrt(coef0)), rows / np.sqrt(rows.shape[1])]
        )
        i, j = np.triu_indices(augmented.shape[1])
        return augmented[:, i] * augmented[:, j] * np.where(i == j, 1, np.sqrt(2))

    column_order = np.argsort(-np.linalg.norm(expand_features(x), axis=0))
    system = np.vstack(
        [
            expand_features(x)[:, column_order],
            np.sqrt(alpha) * np.eye(len(column_order)),
        ]
    )
    row_order = np.argsort(-np.linalg.norm(system, axis=1))
    q, r = np.linalg.qr(system[row_order])
    weights = np.linalg.solve(
        r, q.T @ np.append(y, np.zeros(len(column_order)))[row_order]
    )
    return lambda rows: expand_features(rows)[:, column_order] @ weights


def fit_scaled_kernel_ridge(x, y, alpha=50000.0, coef0=30000.0):
    scale = fit_robust_scaler(x)
    model = kernel_ridge(scale(x), y, alpha, coef0)
    return lambda rows: model(scale(rows))


NON_TREE_MODELS = {
    "lasso": lasso,
    "elastic_net": elastic_net,
    "kernel_ridge": kernel_ridge,
    "huber": huber,
}


def exact_greedy_boosting(x, y, subsamples, rate, min_rows):
    """Return fitted values after boosting one three-leaf tree per `(columns, in_bag)`, with exhaustive split search."""

    def find_best_split(node_mask, residuals, columns, in_bag):
        candidates = [(0.0, None)]
        for column in x.T[columns]:
            for threshold in np.unique(column):
                children = [
                    node_mask & (column <= threshold),
                    node_mask & (column > threshold),
                ]
                child_residuals = [residuals[child & in_bag] for child in children]
                if min(map(len, child_residuals)) >= min_rows:
                    gain = sum(
                        len(r) * (r.mean() - residuals[node_mask & in_bag].mean()) ** 2
                        for r in child_residuals
                    )
                    candidates.append((gain, children))
        return max(candidates, key=lambda candidate: candidate[0])

    fitted = np.full(len(y), y.mean())
    for columns, in_bag in subsamples:
        residuals = y - fitted
        _, (left, right) = find_best_split(
            np.ones(len(y), bool), residuals, columns, in_bag
        )
        left_gain, left_children = find_best_split(left, residuals, columns, in_bag)
        right_gain, right_children = find_best_split(right, residuals, columns, in_bag)
        leaves = (
            [*left_children, right]
            if left_gain > right_gain
            else [left, *(right_children or [right])]
        )
        fitted = fitted + sum(
            leaf * rate * residuals[leaf & in_bag].mean() for leaf in leaves
        )
    return fitted


def assign_contiguous_folds(n_rows, n_folds=5):
    return np.repeat(
        np.arange(n_folds),
        [len(indices) for indices in np.array_split(np.arange(n_rows), n_folds)],
    )


def held_out(fit, x, y, folds):
    predictions = np.empty(len(y))
    for fold in np.unique(folds):
        predictions[folds == fold] = fit(x[folds != fold], y[folds != fold])(
            x[folds == fold]
        )
    return predictions


def stack(x, y, base_learners, meta_alpha=0.1):
    """Fit a stacking ensemble on out-of-fold predictions from five contiguous folds."""
    folds = assign_contiguous_folds(len(y))
    fold_models = [
        [fit(x[folds != fold], y[folds != fold]) for fold in range(5)]
        for fit in base_learners
    ]
    oof_predictions = [
        np.concatenate([model(x[folds == fold]) for fold, model in enumerate(models)])
        for models in fold_models
    ]
    meta_model = kernel_ridge(np.column_stack(oof_predictions), y, meta_alpha)
    return lambda rows: meta_model(
        np.column_stack(
            [
                np.mean([model(rows) for model in models], axis=0)
                for models in fold_models
            ]
        )
    )


def mape(target, prediction):
    target = np.asarray(target)
    prediction = np.asarray(prediction)
    return 100 * np.abs(1 - prediction[target != 0] / target[target != 0]).mean()


def extract_features(df: pd.DataFrame, extra_features=()):
    return df[[*FEATURES, *extra_features]].to_numpy(float)


def sort_by_key(df) -> pd.DataFrame:
    pandas_df = df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    return pandas_df.sort_values(KEY, ignore_index=True)


@dataclass(frozen=True)
class ModelMatrix:
    """Reference model matrix built with DuckDB and sorted by key."""

    rows: pd.DataFrame
    train: pd.DataFrame
    test: pd.DataFrame
    x: np.ndarray
    y: np.ndarray
    folds: np.ndarray


@cache
def matrix_of(data_dir: str) -> ModelMatrix:
    df = sort_by_key(run_sql(MODEL_MATRIX, data_dir).to_pandas())
    train, test = (sort_by_key(df[df.split == split]) for split in ("train", "test"))
    return ModelMatrix(
        df,
        train,
        test,
        extract_features(train),
        train.label.to_numpy(),
        assign_contiguous_folds(len(train)),
    )
