"""Tests for the model training jobs, compared with in-memory fits on the feature matrix built by DuckDB."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from firstday.models import presets
from firstday.panel import FEATURES
from firstday.plans import forecasts, recursion
from firstday.plans.features_sql import (
    EVENT_FEATURE_TABLE,
    IS_COMPLETE,
    derived_columns_sql,
)
from firstday.plans.preparation_sql import ACTIVE_PANEL
from tests import brute_force
from tests.brute_force import (
    KEY,
    NON_TREE_MODELS,
    sort_by_key,
    extract_features,
    held_out,
    mape,
    matrix_of,
)
from tests.comparing import run_sql

pytestmark = pytest.mark.usefixtures("matrices_built_once")

COEF0S = [
    10,
    100,
    150,
    200,
    300,
    400,
    500,
    *range(600, 2001, 200),
    2500,
    3000,
    3500,
    4000,
    5000,
    10000,
    20000,
    30000,
]
ALPHAS = [
    10,
    100,
    200,
    300,
    1000,
    1500,
    2000,
    2500,
    *range(3000, 10000, 1000),
    *range(10000, 30001, 5000),
    4e4,
    5e4,
]
QUARTERS = [
    date(2016, 1, 1),
    date(2016, 4, 1),
    date(2016, 7, 1),
    date(2016, 10, 1),
    date(2017, 1, 1),
]
FEATURE_SETS = {
    "base": [],
    "long_lags": ["var1_6", "var1_7", "var1_8", "var1_9", "var1_10"],
    "var1_stats": ["var1_median", "var1_var", "var1_std", "var1_mean"],
    "target_stats": ["log_target_var", "log_target_std", "log_target_mean"],
    "raw_targets": ["target_1", "target_2", "target_3", "target_4", "target_5"],
    "sensors": ["var6", "var7", "var8", "var9", "var10", "var11", "var12", "var13"],
}


@pytest.fixture(params=["small_dir", "dirty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def last_value_mape(matrix):
    return mape(matrix.train.target, np.expm1(matrix.train.log_target_1))


@pytest.mark.parametrize("name", NON_TREE_MODELS)
def test_forecast_matches_reference_model(spark, data_dir, name):
    matrix = matrix_of(data_dir)
    actual = sort_by_key(getattr(forecasts, f"{name}_forecast")(spark, data_dir))
    id_cols = [*KEY, "asset_id", "reading_date", "split"]
    assert actual[id_cols].equals(matrix.rows[id_cols])
    expected = NON_TREE_MODELS[name](matrix.x, matrix.y)(extract_features(matrix.rows))
    assert_allclose(np.log1p(actual.prediction), expected, atol=1e-6)


def test_robust_scale_uses_train_quartiles(spark, data_dir):
    matrix = matrix_of(data_dir)
    scaled = extract_features(sort_by_key(forecasts.robust_scale(spark, data_dir)))
    assert_allclose(
        scaled,
        brute_force.fit_robust_scaler(matrix.x)(extract_features(matrix.rows)),
        atol=1e-12,
    )


def test_lasso_coefficients_satisfy_kkt_conditions(spark, data_dir):
    matrix = matrix_of(data_dir)
    terms = forecasts.lasso_coefficients(spark, data_dir).toPandas().set_index("term")
    center, scale, weights = terms.loc[list(FEATURES)].to_numpy().T
    scaled = (matrix.x - center) / scale
    residuals = matrix.y - terms.weight["intercept"] - scaled @ weights
    neg_gradient = scaled.T @ residuals / len(residuals)
    assert abs(residuals.mean()) < 1e-10
    assert_allclose(
        neg_gradient[weights != 0], 0.0005 * np.sign(weights[weights != 0]), atol=1e-9
    )
    assert (weights == 0).any() and (
        np.abs(neg_gradient[weights == 0]) < 0.0005 + 1e-9
    ).all()


def load_train_events(data_dir):
    sql = f"FROM ({EVENT_FEATURE_TABLE}) WHERE split = 'train' AND {IS_COMPLETE}"
    return sort_by_key(run_sql(sql, data_dir).to_pandas())


def test_fits_one_model_per_maintenance_type(spark, small_dir):
    sql = f"FROM ({derived_columns_sql(ACTIVE_PANEL)}) WHERE var16 = 1 AND var27 BETWEEN 1 AND 13 AND {IS_COMPLETE}"
    events = sort_by_key(run_sql(sql, small_dir).to_pandas())
    actual = sort_by_key(forecasts.forecast_by_maintenance_type(spark, small_dir))
    assert len(actual) == (
        events.split == "test"
    ).sum() and 0 < actual.prediction.count() < len(actual)
    for job_type, group in actual.groupby("var27"):
        train, test = (
            events[(events.var27 == job_type) & (events.split == split)]
            for split in ("train", "test")
        )
        expected = brute_force.kernel_ridge(extract_features(train), train.log_target)(
            extract_features(test)
        )
        assert set(group.n_train) == {len(train)}
        assert_allclose(
            np.log1p(group.prediction),
            expected if len(train) > 42 else np.nan,
            atol=1e-6,
        )


def test_loaded_model_scores_all_active_readings(spark, dirty_dir):
    matrix = matrix_of(dirty_dir)
    readings = sort_by_key(
        run_sql(derived_columns_sql(ACTIVE_PANEL), dirty_dir).to_pandas()
    )
    actual = sort_by_key(forecasts.saved_model_scoring(spark, dirty_dir))
    expected = brute_force.lasso(matrix.x, matrix.y)(extract_features(readings))
    assert_allclose(actual.prediction, np.expm1(expected), rtol=1e-5, atol=1e-6)


def test_align_forecasts_joins_predictions_by_event_key(spark, dirty_dir):
    matrix = matrix_of(dirty_dir)
    actual = sort_by_key(forecasts.align_forecasts(spark, dirty_dir))
    assert list(actual.columns) == [
        *KEY,
        "asset_id",
        "reading_date",
        "previous_target",
        "lasso",
        "kernel_ridge",
    ]
    assert_allclose(np.log1p(actual.previous_target), matrix.test.log_target_1)
    for name in ("lasso", "kernel_ridge"):
        assert_allclose(
            np.log1p(actual[name]),
            NON_TREE_MODELS[name](matrix.x, matrix.y)(extract_features(matrix.test)),
            atol=1e-6,
        )


def test_boosted_trees_preset_uses_tuned_hyperparameters():
    expected = {
        "numRounds": 1000,
        "learningRate": 0.01,
        "minLeafRows": 6,
        "maxBins": 255,
        "seed": 0,
    }
    expected |= {"rowShare": 0.8, "bagRounds": 5, "featureShare": 0.2319}
    assert {
        name: presets.boosted_trees().getOrDefault(name) for name in expected
    } == expected


def read_submission(output_dir):
    submission = pd.concat(
        pd.read_csv(part, float_precision="round_trip")
        for part in output_dir.glob("submission/*.csv")
    )
    assert list(submission.columns) == ["Id", "target"]
    return sorted(zip(submission.Id, submission.target))


def test_recursive_forecast_uses_earlier_predictions_as_lags(
    spark, data_dir, short_slices, tmp_path
):
    matrix = matrix_of(data_dir)
    readings = run_sql(ACTIVE_PANEL, data_dir).to_pandas()
    predict = brute_force.elastic_net(matrix.x, matrix.y)
    test = matrix.test.set_index(KEY)
    expected = {}
    for _, group in readings.sort_values(["reading_date", *KEY]).groupby("asset_id"):
        log_targets = list(np.log1p(group.target.where(group.target > -1)))
        is_filled = [False] * len(group)
        for i, key in enumerate(zip(group.file_no, group.line_no)):
            if key in test.index:
                lags = pd.Series(log_targets[:i][::-1]).reindex(range(15)).ffill()
                lag_features = {f"log_target_{k + 1}": lag for k, lag in lags.items()}
                lag_features |= {
                    "log_target_min": lags[:10].min(),
                    "log_target_median": lags[:10].median(),
                }
                event = test.loc[[key]].assign(**lag_features)
                expected[key] = (
                    sum(is_filled[:i][-15:]),
                    predict(extract_features(event))[0],
                )
                if event.target.item() == 0:
                    log_targets[i], is_filled[i] = expected[key][1], True
    actual = sort_by_key(recursion.recursive_forecast(spark, data_dir, str(tmp_path)))
    assert_allclose(
        np.c_[actual.n_filled, np.log1p(actual.prediction)],
        [expected[key] for key in test.index],
        atol=1e-6,
    )
    assert_allclose(
        np.log1p(actual.plain_prediction), predict(extract_features(test)), atol=1e-6
    )
    assert (
        actual.n_filled.any()
        and (actual.prediction == actual.plain_prediction)[actual.n_filled == 0].all()
    )
    assert read_submission(tmp_path) == sorted(zip(actual.asset_id, actual.prediction))
