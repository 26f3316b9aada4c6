"""Tests that model fitting and grid search avoid redundant computation."""

import numpy as np
from numpy.testing import assert_allclose

from firstday.models import kernel_ridge
from tests.test_models import table


def test_one_hot_features_reduce_gram_factor_cost_without_losing_accuracy(monkeypatch):
    rng = np.random.default_rng(1)
    n_samples = 20_000
    costs = []
    original_condensed = kernel_ridge.condensed
    features = np.vstack(
        [
            np.ones(n_samples),
            rng.normal(size=(3, n_samples)),
            np.eye(9)[:8, rng.integers(9, size=n_samples)],
        ]
    )
    features = np.vstack(
        [features, rng.normal(size=n_samples) * (rng.random(n_samples) < 0.01)]
    )
    labels = rng.normal(size=n_samples)

    def condense_and_record_cost(*blocks):
        costs.append(sum(map(len, blocks)) * blocks[0].shape[1] ** 2)
        return original_condensed(*blocks)

    monkeypatch.setattr(kernel_ridge, "condensed", condense_and_record_cost)
    factor, (i, j) = kernel_ridge._gram_factor(features, labels), np.triu_indices(
        len(features)
    )
    terms = np.vstack([features[i] * features[j], labels])
    assert_allclose(factor.T @ factor, terms @ terms.T, atol=1e-8)
    assert sum(costs) < n_samples * len(terms) ** 2 / 4
