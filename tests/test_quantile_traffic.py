"""Tests for how much data the exact quantile search collects to the driver from many partitions."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from firstday.models import blocks
from firstday.models.order_statistics import PROBES_PER_FEATURE, quantiles
from firstday.models.training import TrainingSets
from tests.test_models import table
from tests.traffic import traffic


@pytest.mark.parametrize(
    "sets", [[[0, 1, 2]], [[0, 1], [1, 2]]], ids=["one set", "two sets"]
)
def test_total_collected_bytes_stay_below_one_full_probe_result(
    spark, monkeypatch, sets
):
    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", 200)
    x = np.random.default_rng(5).lognormal(size=(600, 20))
    quartiles = (0.25, 0.5, 0.75)
    with TrainingSets(
        table(spark, x, x[:, 0]), ["id"], "id % 3", sets
    ) as training, traffic(spark) as metrics:
        actual = quantiles(training, quartiles)
    assert_allclose(
        actual,
        [
            np.quantile(x[np.isin(np.arange(600) % 3, folds)], quartiles, axis=0).T
            for folds in sets
        ],
    )
    assert 0 < metrics["returned_bytes"] < 20 * PROBES_PER_FEATURE * 16
