"""Tests for the estimators on synthetic data, using the `pyspark.ml` interface."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import PythonException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from firstday.models import (
    BoostedTrees,
    ElasticNet,
    KernelRidge,
    Lasso,
    LogTarget,
    RobustScaler,
    blocks,
    boosting_rows,
)
from firstday.models.linear import minimise_with_l1
from firstday.models.order_statistics import quantiles
from firstday.models.resumable import ResumableValidation
from firstday.models.training import TrainingSets
from tests import brute_force
from tests.comparing import assert_same_rows


def table(spark, x, y):
    x = np.asarray(x, float).reshape(len(y), -1)
    rows = [
        (n, n % 3, features, float(label))
        for n, (features, label) in enumerate(zip(x.tolist(), y))
    ]
    return (
        spark.createDataFrame(
            rows, "id int, fold int, features array<double>, label double"
        )
        .coalesce(2)
        .cache()
    )


def collect_predictions(model, df, column="prediction"):
    return model.transform(df).toPandas().sort_values("id")[column].to_numpy()


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 25, size=(600, 4)) / 4
    y = 3 + x[:, 0] + (x[:, 1] > 3) * x[:, 2] + rng.normal(0, 0.2, 600)
    return table(spark, x, y), x, y


@pytest.mark.parametrize(
    ("estimator", "x", "y", "expected"),
    [
        (Lasso(alpha=1 / 3), [-1, 0, 1], [1, 3, 5], [1.5, 3, 4.5]),
        (ElasticNet(alpha=1 / 3, l1Ratio=0.5), [-1, 0, 1], [1, 3, 5], [1.6, 3, 4.4]),
        (KernelRidge(alpha=1, coef0=1), [0, 1], [1, 2], [2 / 3, 5 / 3]),
        (LogTarget(Lasso(alpha=10)), [0, 1], [9, 99], [30.622777] * 2),
    ],
)
def test_estimators_match_known_solutions(spark, estimator, x, y, expected):
    df = table(spark, x, y)
    assert_allclose(collect_predictions(estimator.fit(df), df), expected, rtol=1e-7)


def test_robust_scaler_interpolates_quartiles_and_preserves_sparse_indicators(spark):
    df = table(
        spark, np.column_stack([[1, 2, 3, 4, 5, 6, 7, 20], [0] * 7 + [1]]), [0] * 8
    )
    assert_allclose(
        collect_predictions(RobustScaler().fit(df), df, "scaled")[-1],
        [4.428571, 1],
        rtol=1e-6,
    )


def test_quantiles_are_exact_with_ties_and_extreme_values(spark):
    rng, n = np.random.default_rng(2), 9001
    x = np.column_stack(
        [
            rng.normal(size=n),
            rng.integers(2, size=n),
            np.where(np.arange(n) < 2, [-1e308, 1e308] * (n // 2) + [0], rng.random(n)),
            1 + rng.integers(9, size=n) * np.finfo(float).eps,
            np.exp(rng.normal(0, 6, n)),
        ]
    )
    with TrainingSets.leaving_out(table(spark, x, np.zeros(n)), ["id"], 3) as training:
        actual = quantiles(training, (0.25, 0.5, 0.75))
    for fold in range(3):
        assert_allclose(
            actual[fold].T,
            np.quantile(x[np.arange(n) % 3 != fold], (0.25, 0.5, 0.75), axis=0),
            rtol=3e-16,
        )


@given(st.integers(0, 10_000), st.integers(2, 40), st.sampled_from([1e-4, 1e-2, 0.3]))
@settings(max_examples=150, deadline=None, database=None)
def test_l1_solver_satisfies_kkt_conditions_with_collinear_features(
    seed, n_rows, penalty
):
    rng = np.random.default_rng(seed)
    x_base = rng.normal(size=(n_rows, 5))
    x = np.column_stack(
        [
            x_base,
            x_base[:, :2],
            x_base[:, 0] - x_base[:, 1],
            np.eye(4)[rng.integers(4, size=n_rows)],
        ]
    )
    x, y = x - x.mean(axis=0), x @ rng.normal(size=12) + rng.normal(size=n_rows)
    quadratic = x.T @ x / n_rows
    linear = x.T @ y / n_rows
    weights = minimise_with_l1(
        quadratic + 1e-12 * np.diag(np.diag(quadratic)), linear, penalty
    )
    neg_gradient = linear - quadratic @ weights
    assert_allclose(
        neg_gradient[weights != 0], penalty * np.sign(weights[weights != 0]), atol=1e-7
    )
    assert (np.abs(neg_gradient) < penalty + 1e-7).all()


def test_kernel_ridge_is_numerically_stable_with_extreme_outliers(
    spark, small_dir, monkeypatch
):
    matrix = brute_force.matrix_of(small_dir)
    x = matrix.x.copy()
    x_test = brute_force.extract_features(matrix.test)
    x[5, [0, 39, 40]] *= 999_999 / x[5, 0]
    x[700, 1:6] = x[900, 3] = 999_999
    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", 400)
    predictor = (
        KernelRidge(alpha=60, coef0=2.5).fit(table(spark, x, matrix.y)).predictor
    )
    assert_allclose(
        predictor(x_test.T),
        brute_force.fit_kernel_ridge_qr(x, matrix.y)(x_test),
        atol=1e-6,
    )


def test_boosted_trees_match_exact_greedy_reference_with_subsampling(
    sample, monkeypatch
):
    df, x, y = sample
    monkeypatch.setattr(boosting_rows, "CHECKPOINT_PASSES", 20)
    sampling_params = {"rowShare": 0.8, "bagRounds": 5, "featureShare": 0.5}
    estimator = BoostedTrees(
        numRounds=40, learningRate=0.1, minLeafRows=6, keyCols=["id"], **sampling_params
    )
    hashes = (
        df.selectExpr("id", "xxhash64(id) AS hash")
        .toPandas()
        .sort_values("id")
        .hash.to_numpy()
        .view(np.uint64)
    )
    draws = [
        (draw.features, hashes * draw.multiplier <= draw.limit)
        for draw in (estimator.draw(n, 4) for n in range(40))
    ]
    assert len({bag.tobytes() for _, bag in draws}) == 8 and all(
        0.74 < bag.mean() < 0.86 for _, bag in draws
    )
    assert {len(columns) for columns, _ in draws} == {2} and len(
        {tuple(columns) for columns, _ in draws}
    ) == 6
    assert_allclose(
        collect_predictions(estimator.fit(df), df),
        brute_force.exact_greedy_boosting(x, y, draws, 0.1, 6),
        atol=1e-7,
    )


def test_leaf_values_gains_and_losses_are_exact(sample):
    df, x, y = sample
    train_mask = np.arange(len(y)) % 3 != 0
    with TrainingSets.leaving_out(df, ["id"], 3) as folds:
        [fit] = BoostedTrees(numRounds=60, learningRate=0.02, minLeafRows=10).boost(
            folds.with_sets([{1, 2}]), [{0}]
        )
    trees, residuals = fit.trees, y - fit.trees.base
    for n, (feature, threshold, side, steps) in enumerate(
        zip(trees.feature, trees.threshold, trees.side, trees.steps)
    ):
        branch = (x[:, feature[0]] > threshold[0]) == side
        leaf = branch * (1 + (trees.gain[n, 1] > 0) * (x[:, feature[1]] > threshold[1]))
        means = (
            pd.Series(residuals[train_mask]).groupby(leaf[train_mask]).transform("mean")
        )
        assert np.bincount(leaf[train_mask]).min() >= 10
        assert_allclose(steps.cumsum()[leaf[train_mask]], 0.02 * means, atol=1e-8)
        assert trees.gain[n].sum() == pytest.approx(
            ((means - means.mean()) ** 2).sum(), rel=1e-6
        )
        residuals = residuals - steps.cumsum()[leaf]
        expected_losses = np.mean(residuals[train_mask] ** 2), np.mean(
            residuals[~train_mask] ** 2
        )
        assert (fit.train_l2[n], fit.valid_l2[n]) == pytest.approx(
            expected_losses, rel=1e-7
        )


def test_trees_do_not_depend_on_partitioning(sample, monkeypatch):
    df = sample[0]
    estimator = BoostedTrees(
        numRounds=20,
        learningRate=0.05,
        rowShare=0.8,
        bagRounds=5,
        featureShare=0.5,
        keyCols=["id"],
    )
    expected = collect_predictions(estimator.fit(df), df)
    assert not np.array_equal(
        collect_predictions(estimator.fit(df, {estimator.seed: 1}), df), expected
    )
    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", 30)
    assert_array_equal(
        collect_predictions(estimator.fit(df.repartition(5)), df), expected
    )


def test_estimators_work_in_pipelines_and_grid_searches(sample, tmp_path):
    df = sample[0].selectExpr(
        "id", "fold", "label", *(f"features[{i}] AS x{i}" for i in range(4))
    )
    kernel_ridge = KernelRidge()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=df.columns[3:], outputCol="features"),
            kernel_ridge,
        ]
    )
    grid = ParamGridBuilder().addGrid(kernel_ridge.alpha, [1e6, 0.1]).build()
    evaluator = RegressionEvaluator(metricName="r2")
    cv_model = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold"
    ).fit(df)
    cv_model.bestModel.save(str(tmp_path / "model"))
    expected = brute_force.kernel_ridge(*sample[1:], alpha=0.1, coef0=1)(sample[1])
    assert_allclose(
        collect_predictions(PipelineModel.load(str(tmp_path / "model")), df),
        expected,
        atol=1e-7,
    )


def test_null_features_raise_on_fit_and_yield_missing_predictions(sample):
    df = sample[0].selectExpr(
        "id", "label", "array(IF(id = 0, NULL, features[0])) AS features"
    )
    with pytest.raises(PythonException, match="null or non-finite"):
        Lasso().fit(df)
    with pytest.raises(ValueError, match="empty table"):
        Lasso().fit(df.where("id < 0"))
    for estimator in (Lasso(alpha=100), BoostedTrees(numRounds=2)):
        assert list(
            np.isnan(collect_predictions(estimator.fit(df.where("id > 0")), df))[:2]
        ) == [True, False]


def test_resume_reruns_only_incomplete_or_changed_fits(sample, tmp_path):
    df = sample[0]
    estimators = {"lasso": Lasso(alpha=0.01), "kernel": KernelRidge()}

    def make_validation(df=df, folder="fits", **overrides):
        return ResumableValidation(
            df, estimators | overrides, ["id"], str(tmp_path / folder), 3
        )

    make_validation().run(max_fits=4)
    assert make_validation().pending() == [("kernel", 1), ("kernel", 2)]
    with pytest.raises(RuntimeError, match="not been run"):
        make_validation().values()
    next((tmp_path / "fits").glob("lasso-1-*/_SUCCESS")).unlink()
    marker_mtimes = {
        marker: marker.stat().st_mtime_ns
        for marker in (tmp_path / "fits").glob("*/_SUCCESS")
    }
    make_validation().run()
    make_validation(folder="at_once").run()
    assert marker_mtimes == {
        marker: marker.stat().st_mtime_ns for marker in marker_mtimes
    }
    assert_same_rows(
        make_validation().values(), make_validation(folder="at_once").values()
    )
    assert make_validation(df.repartition(4), lasso=Lasso(alpha=0.01)).pending() == []
    assert make_validation(lasso=Lasso(alpha=0.02)).pending() == [
        ("lasso", fold) for fold in range(3)
    ]
    assert len(make_validation(df.where("id > 0")).pending()) == 6
