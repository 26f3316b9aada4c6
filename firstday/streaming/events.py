"""Streaming jobs that compute event features, forecasts and error metrics, updating them as late readings arrive."""

from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.event_store import EVENT_ID_TYPES, EVENT_VALUE_COLUMNS, EventStore
from firstday.functions.expressions import aliased_columns
from firstday.functions.metrics import error_summary, mape
from firstday.models import presets
from firstday.models.base import RegressionModel
from firstday.plans.matrix import ModelMatrix, save_model
from firstday.schema import ASSET_DAY, DAY
from firstday.session import run_concurrently
from firstday.sources.files import join_path, is_complete
from firstday.sources.tables import Inputs
from firstday.sources.versioned import DELETED, KeyedTable, Layout
from firstday.sources.workspace import resolve_output_folder
from firstday.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_foreach_batch,
    stream_feed,
)

_MESSAGE_COLUMNS = ("line_no AS message_no", *ASSET_DAY)

_FORECAST_TYPES = EVENT_ID_TYPES | dict.fromkeys(
    ("target", "target_1", "prediction"), "double"
)
_MONTHLY_TYPES = {
    "month_start": "date",
    "n_scored": "bigint",
    "n_undefined": "bigint",
    "mape": "double",
    "last_value_mape": "double",
}


def stream_event_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the 42 features of the feed's type-6 events, using only the feed as history."""
    folder = resolve_output_folder(spark, output_dir)
    store = EventStore(spark, folder)
    run_foreach_batch(stream_feed(spark, data_dir, pace), store.absorb, folder, pace)
    return store.events.read().selectExpr(*_MESSAGE_COLUMNS, *EVENT_VALUE_COLUMNS)


class StreamingForecaster:
    """Scores feed events with a saved model, using the training and test files as extra history for lag features.

    The first run fits a lasso model and saves it to `folder/model`, unless a model already exists there,
    and seeds the history with the files' active readings. The model is never retrained on feed data.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.store = EventStore(spark, folder, feed_only=True)
        self.table = KeyedTable(
            spark,
            join_path(folder, "forecasts"),
            _FORECAST_TYPES,
            panel.EVENT_ID,
            Layout(DAY),
        )
        active_readings = panel.get_active_readings(Inputs.read(spark, data_dir))

        def load_or_train_model() -> RegressionModel:
            if not is_complete(spark, join_path(folder, "model", "metadata")):
                save_model(
                    ModelMatrix.of(
                        panel.build_event_features(active_readings)
                    ).fit_forecaster(presets.lasso()),
                    folder,
                )
            return RegressionModel.load(join_path(folder, "model"))

        self.model, _ = run_concurrently(
            spark, [load_or_train_model, lambda: self.store.start_from(active_readings)]
        )

    def advance(self, version: int, messages: DataFrame) -> None:
        """Upsert forecasts for events that a micro-batch adds or updates, and delete those for invalidated events."""
        self.store.absorb(version, messages)
        self.table.merge(
            version,
            self.model.transform(self.store.events.changed_by(version)),
            delete_where=DELETED,
        )


def stream_event_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a forecast for each type-6 event in the feed. The prediction is null if a feature is missing."""
    folder = resolve_output_folder(spark, output_dir)
    forecaster = StreamingForecaster(spark, data_dir, folder)
    run_foreach_batch(
        stream_feed(spark, data_dir, pace), forecaster.advance, folder, pace
    )
    return forecaster.table.read().selectExpr(*_MESSAGE_COLUMNS, "prediction")


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track monthly MAPE for the deployed model and for the last-value baseline on the same events."""
    folder = resolve_output_folder(spark, output_dir)
    forecaster = StreamingForecaster(spark, data_dir, folder)
    monthly_errors = KeyedTable(
        spark, join_path(folder, "monthly_errors"), _MONTHLY_TYPES, ["month_start"]
    )
    month_key = {"month_start": f"trunc({DAY}, 'month')"}
    baseline_mape = (
        f"{mape('target', 'target_1')} FILTER (WHERE prediction IS NOT NULL)"
    )
    aggregations = error_summary() | {"last_value_mape": baseline_mape}

    def update_monthly_errors(version: int, messages: DataFrame) -> None:
        forecaster.advance(version, messages)
        changes = forecaster.table.changed_by(version)
        affected_months = changes.select(*aliased_columns(month_key)).distinct()
        forecasts = forecaster.table.read(near=changes)
        metrics = affected_months.join(
            forecasts.groupBy(*aliased_columns(month_key)).agg(
                *aliased_columns(aggregations)
            ),
            "month_start",
            "left",
        )
        monthly_errors.merge(version, metrics, delete_where="n_scored IS NULL")

    run_foreach_batch(
        stream_feed(spark, data_dir, pace), update_monthly_errors, folder, pace
    )
    return monthly_errors.read()
