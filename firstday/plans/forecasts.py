"""Single-model and averaging-ensemble forecasts for train and test events."""

from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.functions.expressions import lookup_expr, aliased_columns
from firstday.models import presets
from firstday.models.base import RegressionModel
from firstday.models.ensembles import Averaging
from firstday.models.predictors import Scaling
from firstday.models.scaling import robust_scalings
from firstday.models.scoring import with_selected_predictions
from firstday.models.training import TrainingSets
from firstday.models.validation import on_original_scale
from firstday.operators.combine import join_one_to_one, union_all
from firstday.operators.series import Series
from firstday.plans.matrix import ModelMatrix, build_forecaster, save_model
from firstday.schema import JOB_TYPE, JOB_TYPES, ROW_KEY
from firstday.session import run_concurrently
from firstday.sources.reports import create_report_table
from firstday.sources.sinks import write_table
from firstday.sources.tables import Inputs
from firstday.sources.workspace import resolve_output_folder


def _forecast(spark: SparkSession, data_dir: str, estimator: Estimator) -> DataFrame:
    matrix = ModelMatrix.read(spark, data_dir).if_fittable()
    return (
        matrix.fit_forecaster(estimator)
        .transform(matrix.rows)
        .select(*panel.EVENT_ID, "split", "prediction")
    )


def lasso_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast post-maintenance output with lasso regression, whose L1 penalty performs feature selection."""
    return _forecast(spark, data_dir, presets.lasso())


def elastic_net_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast post-maintenance output with elastic net regression (combined L1 and L2 penalties)."""
    return _forecast(spark, data_dir, presets.elastic_net())


def kernel_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast post-maintenance output with degree-2 kernel ridge regression to capture pairwise interactions."""
    return _forecast(spark, data_dir, presets.kernel_ridge())


def huber_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast post-maintenance output with Huber regression, which is robust to outliers and mislabelled events."""
    return _forecast(spark, data_dir, presets.huber())


def boosted_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast post-maintenance output with 1,000 boosted trees of three leaves each."""
    return _forecast(spark, data_dir, presets.boosted_trees())


def average_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five base model forecasts and their average, computed on the log scale."""
    matrix = ModelMatrix.read(spark, data_dir).if_fittable()
    ensemble = Averaging(presets.base_models())
    ensemble_model = matrix.fit_forecaster(ensemble).inner
    predictions = ensemble_model.score_with_members(
        matrix.rows, "features", "prediction", list(ensemble.members)
    )
    prediction_columns = [*ensemble.members, "prediction"]
    return on_original_scale(predictions, prediction_columns).select(
        *ROW_KEY, "split", *prediction_columns
    )


def align_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write three test forecasts to separate tables, then join them on the row key rather than row order."""
    full_matrix = ModelMatrix.read(spark, data_dir, ["target_1"])
    test_events = union_all([full_matrix.rows, full_matrix.incomplete]).filter(
        "split = 'test'"
    )
    forecasts = {
        "previous_target": test_events.selectExpr(
            *panel.EVENT_ID, "target_1 AS previous_target"
        )
    }
    matrix = full_matrix.if_fittable()
    for name, model in matrix.fit(
        {"lasso": presets.lasso(), "kernel_ridge": presets.kernel_ridge()}
    ).items():
        forecasts[name] = (
            build_forecaster(model)
            .transform(matrix.test)
            .selectExpr(*ROW_KEY, f"prediction AS {name}")
        )
    folder = resolve_output_folder(spark, output_dir)
    stored = run_concurrently(
        spark,
        [partial(write_table, df, folder, name) for name, df in forecasts.items()],
    )
    return join_one_to_one(dict(zip(forecasts, stored)), ROW_KEY)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale each event's features using the training set's median and interquartile range."""
    matrix = ModelMatrix.read(spark, data_dir).if_fittable()
    with TrainingSets(matrix.train, ROW_KEY) as training:
        scaling = (
            robust_scalings(training)[0]
            if matrix.n_train
            else Scaling.identity(len(panel.FEATURES))
        )
    scaled_exprs = {
        name: scaling.sql(index, name) for index, name in enumerate(panel.FEATURES)
    }
    return matrix.rows.select(*ROW_KEY, "split", *aliased_columns(scaled_exprs))


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso's scaling parameters and coefficients, to inspect selected features or score elsewhere."""
    matrix = ModelMatrix.read(spark, data_dir)
    terms = []
    if matrix.n_train:
        predictor = matrix.fit_forecaster(presets.lasso()).inner.predictor
        params = np.stack(
            [predictor.scaling.center, predictor.scaling.divisor, predictor.weights]
        ).tolist()
        terms = [
            *zip(panel.FEATURES, *params),
            ("intercept", None, None, predictor.intercept),
        ]
    return create_report_table(
        spark, terms, "term string, center double, divisor double, weight double"
    )


def score_readings(
    active_readings: DataFrame,
    model: RegressionModel,
    series: Series = panel.ASSET_SERIES,
) -> DataFrame:
    """Predict each active reading's output as if it followed a type-6 job, or null if a feature is missing."""
    features = panel.with_derived_columns(
        panel.with_lag_features(active_readings.select(*panel.FEATURE_SOURCES), series)
    )
    return model.transform(features).select(*panel.EVENT_ID, "prediction")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the lasso model, then score all active readings and write the predictions."""
    folder = resolve_output_folder(spark, output_dir)
    active_readings = panel.get_active_readings(Inputs.read(spark, data_dir))
    series = panel.ASSET_SERIES.cut_for_lags(active_readings, panel.MAX_LAG)
    model = ModelMatrix.of(
        panel.build_event_features(active_readings, series=series)
    ).fit_forecaster(presets.lasso())
    loaded_model = RegressionModel.load(save_model(model, folder))
    return write_table(
        score_readings(active_readings, loaded_model, series), folder, "scored_readings"
    )


def forecast_by_maintenance_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast test events with a separate kernel ridge model for each job type.

    All models are fitted in one pass. A job type needs more training events than features to get a forecast.
    """
    events = panel.build_event_features(
        panel.get_active_readings(Inputs.read(spark, data_dir)), JOB_TYPES
    )
    matrix = ModelMatrix.of(events, [JOB_TYPE])
    with TrainingSets(
        matrix.train, ROW_KEY, JOB_TYPE, [{job_type} for job_type in JOB_TYPES]
    ) as training:
        train_sizes = dict(zip(JOB_TYPES, training.sizes))
        eligible_types = [
            job_type
            for job_type, size in train_sizes.items()
            if size > len(panel.FEATURES)
        ]
        models = presets.kernel_ridge().fit_sets(
            training.with_sets({job_type} for job_type in eligible_types)
        )
    predictions = with_selected_predictions(
        matrix.test, {"prediction": dict(zip(eligible_types, models))}, JOB_TYPE
    )
    n_train_expr = f"CAST({lookup_expr(JOB_TYPE, train_sizes)} AS BIGINT) AS n_train"
    return on_original_scale(predictions, ["prediction"]).selectExpr(
        *panel.EVENT_ID, JOB_TYPE, n_train_expr, "prediction"
    )
