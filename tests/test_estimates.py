"""Test the approximate statistics jobs against exact values computed from the same tables."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from firstday.plans import exploration, quality
from tests.brute_force import matrix_of

pytestmark = pytest.mark.parametrize("tables", ["small_dir", "dirty_dir", "empty_dir"])


def assert_within_rank_error(estimate, sorted_values, probability, relative_error):
    n = len(sorted_values)
    min_rank = math.floor((probability - relative_error) * n)
    max_rank = math.ceil((probability + relative_error) * n + 1)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def load_sorted_finite_values(data_dir, table, column):
    values = pd.read_parquet(f"{data_dir}/{table}.parquet", columns=[column])[
        column
    ].to_numpy(float)
    return np.sort(values[np.isfinite(values)])


def test_approx_column_profile_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = quality.approx_column_profile(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 54
    for row in rows:
        values = load_sorted_finite_values(
            data_dir,
            {1: "readings_train", 2: "readings_test"}[row.file_no],
            row.column_name,
        )
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(len(np.unique(values)), rel=0.03, abs=1)
        if not len(values):
            assert row[3:] == (0, *[None] * 5)
            continue
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        for estimate, probability in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_within_rank_error(estimate, values, probability, 0.001)


def test_approx_scaler_statistics_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = matrix_of(data_dir).train
    rows = exploration.approx_scaler_statistics(spark, data_dir).collect()
    assert len(rows) == (42 if len(train) else 0)
    for row in rows:
        assert (row.n_rows, row.divisor) == (len(train), row.q3 - row.q1 or 1)
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_within_rank_error(
                estimate, np.sort(train[row.feature]), probability, 0.001
            )


def test_approx_density_curve_matches_exact_kde(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    targets = load_sorted_finite_values(data_dir, "readings_train", "target")
    curves = (
        exploration.approx_density_curve(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    assert len(curves) == (200 if len(targets) else 0)
    for column_name, curve in curves.groupby("column_name"):
        values = (
            targets[targets > 0]
            if column_name == "target"
            else np.log1p(targets[targets > 0])
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values[0] - 3 * bandwidth, values[-1] + 3 * bandwidth, 100)
        density = (
            np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(math.tau)
        )
        assert_allclose(curve.x, x, atol=1e-9)
        assert_allclose(curve.bandwidth, bandwidth)
        assert_allclose(curve.density, density, atol=0.001 * density.max())
