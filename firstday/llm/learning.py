"""Bounded stratified sampling of training data, and solvers for fitting linear models to the samples."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.sources.workspace import prepare_lookup, materialize


def stratified_sample(
    df: DataFrame, stratum_col: str, hash_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows with distinct `(stratum_col, hash_col)`, roughly balanced where strata sizes allow.

    `hash_col` holds 64-bit hashes and is the only source of randomness, so the sample is deterministic.
    Only the two key columns are shuffled to select it; a second scan fetches the remaining columns.
    """
    keys = materialize(df.select(stratum_col, hash_col).distinct())
    keys_with_counts = keys.join(
        prepare_lookup(keys.groupBy(stratum_col).count()), stratum_col
    )
    ranked = keys_with_counts.withColumn(
        "likely_rank", F.expr(f"({hash_col} / pow(2, 64) + 0.5) * count")
    )
    sampled_keys = (
        ranked.filter(f"likely_rank <= {2 * max_rows + 64}")
        .orderBy("likely_rank", stratum_col, hash_col)
        .limit(max_rows)
    )
    # Safe to broadcast: the sampled keys are limited to `max_rows`.
    sample = df.join(
        F.broadcast(sampled_keys.select(stratum_col, hash_col)),
        [stratum_col, hash_col],
        "left_semi",
    )
    return sample.dropDuplicates([stratum_col, hash_col])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise the summed logistic loss plus `penalty / 2` times their squared L2 norm.

    Targets are probabilities. Uses Newton's method with a backtracking line search to guarantee convergence.
    """

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + penalty * weights
        scaled = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        current_loss = loss(weights)
        if gradient @ step <= 1e-9 * (1 + current_loss):
            return weights - step
        while loss(weights - step) > current_loss - 1e-4 * gradient @ step:
            step /= 2
        weights = weights - step


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, tolerance: float = 0.01
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights. Labels must be 1 or -1.

    Dual coordinate descent (Hsieh et al. 2008) runs until no row violates optimality by more than `tolerance`.
    """
    weights = np.zeros(features.shape[1], features.dtype)
    duals = [0.0] * len(labels)
    hessian_diag = (np.einsum("ij,ij->i", features, features) + 0.5 / cost).tolist()
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for row in rng.permutation(len(labels)).tolist():
            gradient = (
                labels[row] * float(features[row] @ weights)
                - 1
                + duals[row] * 0.5 / cost
            )
            if delta := max(-gradient / hessian_diag[row], -duals[row]):
                duals[row] += delta
                weights += delta * labels[row] * features[row]
                max_violation = max(max_violation, abs(delta) * hessian_diag[row])
    return weights
