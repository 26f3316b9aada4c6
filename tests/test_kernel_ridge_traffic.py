"""Test how much data a multi-partition kernel ridge fit collects to the driver."""

import math

import numpy as np
from numpy.testing import assert_allclose

from firstday.models import KernelRidge, blocks
from tests.test_models import table
from tests.traffic import traffic


def test_fit_collects_one_factor_regardless_of_partition_count(spark, monkeypatch):
    x = np.random.default_rng(6).normal(size=(1200, 20))
    train_df = table(spark, x, x[:, 0] * x[:, 1])
    expected = KernelRidge().fit(train_df).predictor(x.T)
    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", 300)
    with traffic(spark) as metrics:
        actual = KernelRidge().fit(train_df).predictor(x.T)
    assert_allclose(actual, expected, atol=1e-9)
    factor_bytes = 8 * (math.comb(20 + 2, 2) + 1) ** 2
    assert 0 < metrics["returned_bytes"] < 2 * factor_bytes
