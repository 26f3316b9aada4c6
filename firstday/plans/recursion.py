"""Recursive forecasting, in which an asset's earlier predictions feed the lag features of its later events.

An unlabelled event has the placeholder target 0, which distorts the lag features of the asset's subsequent
events, so each placeholder is first replaced with its own prediction. An event depends on earlier ones only if its
lags include a placeholder, which splits an asset's events into independent chains that are processed in parallel.
"""

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.functions.expressions import column_list_sql, with_expressions
from firstday.models import presets
from firstday.models.base import LogTargetModel
from firstday.models.blocks import feature_matrix
from firstday.models.predictors import Predictor
from firstday.operators.columns import with_log_columns
from firstday.operators.lags import lag_names, with_unpadded_lags
from firstday.operators.series import Series, with_running_max
from firstday.plans.matrix import ModelMatrix
from firstday.schema import ASSET, CUTOFF, DAY, IS_FLAGGED, ROW_KEY
from firstday.sources.sinks import write_submission
from firstday.sources.tables import Inputs
from firstday.sources.workspace import materialize, resolve_output_folder

_IS_TEST_EVENT = f"{IS_FLAGGED} AND {DAY} >= DATE '{CUTOFF}'"

# Feature vector indices of the features derived from lagged targets.
_LAG_INDICES = [
    panel.FEATURES.index(name) for name in lag_names("log_target", panel.MAX_LAG)
]
_MINIMUM = panel.FEATURES.index("log_target_min")
_MEDIAN = panel.FEATURES.index("log_target_median")
_N_SUMMARISED = len(panel.SUMMARISED_LAGS["log_target"])


def recursive_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast test events with elastic net, both with and without imputing earlier placeholder targets."""
    active_readings = panel.get_active_readings(Inputs.read(spark, data_dir))
    series = panel.ASSET_SERIES.cut_for_lags(active_readings, panel.MAX_LAG)
    matrix = ModelMatrix.of(
        panel.build_event_features(active_readings, series=series)
    ).if_fittable()
    forecasts = materialize(
        forecast_recursively(
            matrix.fit_forecaster(presets.elastic_net()),
            matrix.test,
            active_readings,
            series,
        )
    )
    write_submission(
        forecasts.selectExpr(f"{ASSET} AS id", "prediction AS target"),
        resolve_output_folder(spark, output_dir),
    )
    return forecasts


def forecast_recursively(
    model: LogTargetModel,
    events: DataFrame,
    active_readings: DataFrame,
    series: Series = panel.ASSET_SERIES,
) -> DataFrame:
    """Return recursive and non-recursive predictions for the test events of a model matrix.

    `n_filled` is the number of placeholder lags imputed for each event.
    """
    placeholder_id_expr = f"IF({_IS_TEST_EVENT} AND target = 0, concat_ws(':', {column_list_sql(ROW_KEY)}), NULL) AS mark"
    log_readings = with_log_columns(active_readings, ["target"])
    tagged_readings = log_readings.selectExpr(
        *panel.EVENT_ID,
        "log_target",
        placeholder_id_expr,
        f"{_IS_TEST_EVENT} AS wanted",
    )
    lag_depths = dict.fromkeys(("log_target", "mark"), panel.MAX_LAG)
    lag_array_exprs = (
        f"array({column_list_sql(lag_names(name, depth))}) AS earlier_{name}s"
        for name, depth in lag_depths.items()
    )
    history = (
        with_unpadded_lags(tagged_readings, series, lag_depths)
        .filter("wanted")
        .selectExpr(*ROW_KEY, "mark", *lag_array_exprs)
    )

    base_predictions = model.transform(events).selectExpr(
        *panel.EVENT_ID, "features", "prediction AS plain_prediction"
    )
    chain_start_expr = f"IF(size(array_compact(earlier_marks)) = 0, struct({column_list_sql(series.order)}), NULL)"
    joined = materialize(
        with_expressions(
            base_predictions.join(history, list(ROW_KEY)), {"opening": chain_start_expr}
        )
    )
    chains = with_running_max(joined, series, "opening", "chain").repartition(
        ASSET, "chain"
    )
    output_template = joined.selectExpr(
        *panel.EVENT_ID,
        "0 AS n_filled",
        "plain_prediction",
        "plain_prediction AS prediction",
    )
    predictor = model.inner.predictor
    sorted_events = chains.drop("opening", "chain").sortWithinPartitions(*series.key)
    return sorted_events.mapInArrow(
        lambda batches: _forecast_chains(batches, predictor),
        output_template.schema.toNullable(),
    )


def _forecast_chains(
    batches: Iterator[pa.RecordBatch], predictor: Predictor
) -> Iterator[pa.RecordBatch]:
    """Forecast complete chains in order, buffering only the most recent predictions to bound memory use."""
    recent_predictions: deque[tuple[str, float]] = deque(maxlen=len(_LAG_INDICES))
    for batch in batches:
        features, lags = (
            feature_matrix(batch["features"]).T.copy(),
            feature_matrix(batch["earlier_log_targets"]).T,
        )
        predictions = batch["plain_prediction"].to_numpy().copy()
        n_filled = np.zeros(len(batch), np.int32)
        log_predictions = predictor(features.T)
        for i, (placeholder_id, lag_ids) in enumerate(
            zip(batch["mark"].to_pylist(), batch["earlier_marks"].to_pylist())
        ):
            predictions_by_id = dict(recent_predictions)
            n_filled[i] = sum(lag_id in predictions_by_id for lag_id in lag_ids)
            if n_filled[i]:
                imputed_lags = [
                    predictions_by_id.get(lag_id, lag)
                    for lag_id, lag in zip(lag_ids, lags[i])
                ]
                log_predictions[i] = predictor(
                    _replace_lags(features[i], imputed_lags)[:, None]
                )[0]
                predictions[i] = np.expm1(log_predictions[i])
            if placeholder_id:
                recent_predictions.append((placeholder_id, log_predictions[i]))
        output_batch = batch.select([*ROW_KEY, ASSET, DAY, "plain_prediction"])
        yield output_batch.add_column(4, "n_filled", pa.array(n_filled)).append_column(
            "prediction", pa.array(predictions)
        )


def _replace_lags(features: np.ndarray, lags: list[float]) -> np.ndarray:
    """Update a feature vector's log-target lags and their minimum and median in place, forward-filling missing lags."""
    for i in range(1, len(lags)):
        if math.isnan(lags[i]):
            lags[i] = lags[i - 1]
    features[_LAG_INDICES] = lags
    features[_MINIMUM], features[_MEDIAN] = min(lags[:_N_SUMMARISED]), np.median(
        lags[:_N_SUMMARISED]
    )
    return features
