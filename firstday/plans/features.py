"""Feature engineering jobs: individual feature groups, the event feature table and the model matrix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.functions.expressions import all_not_null, aliased_columns
from firstday.functions.scalars import from_log_scale
from firstday.operators.columns import (
    MONTH_COLUMNS,
    nullify_non_finite,
    with_log_columns,
    with_month_indicators,
    with_one_hot,
)
from firstday.operators.combine import repeated, union_files
from firstday.operators.lags import (
    lag_names,
    next_lag_cascade,
    with_lag_cascade,
    with_row_statistics,
)
from firstday.operators.series import Series, with_lags
from firstday.plans.matrix import ModelMatrix
from firstday.schema import (
    ASSET,
    ASSET_DAY,
    DAY,
    JOB_TYPE,
    ROW_KEY,
    TEST_FILE,
    TRAIN_FILE,
    VALUE_COLUMNS,
)
from firstday.sources.sinks import write_table
from firstday.sources.tables import Inputs, read_table, read_test, read_train
from firstday.sources.workspace import resolve_output_folder

_TRAIN_SERIES = Series(ASSET, (DAY, "line_no"))
_TRAIN_ID = ("line_no", *ASSET_DAY)


def _load_active_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.drop_downtime(nullify_non_finite(read_train(spark, data_dir))).select(
        *_TRAIN_ID, "var1", "target"
    )


def _load_lagged_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.with_lag_features(_load_active_train(spark, data_dir), _TRAIN_SERIES)


def previous_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active training reading, return the asset's previous active reading and the gap in days."""
    lag_specs = {
        "previous_date": (DAY, 1),
        "var1_1": ("var1", 1),
        "target_1": ("target", 1),
    }
    return with_lags(
        _load_active_train(spark, data_dir), _TRAIN_SERIES, lag_specs
    ).selectExpr(
        *_TRAIN_ID,
        "previous_date",
        f"datediff({DAY}, previous_date) AS gap_days",
        "var1_1",
        "target_1",
    )


def lag_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 40 lags of each active training reading, padding short histories with their oldest value."""
    return _load_lagged_train(spark, data_dir).select(*_TRAIN_ID, *panel.LAG_COLUMNS)


def lag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute max, min, median, standard deviation, mean and variance over ten lags per active training reading."""
    stats_df = with_row_statistics(
        _load_lagged_train(spark, data_dir), panel.SUMMARISED_LAGS
    )
    return stats_df.select(*_TRAIN_ID, *panel.STATISTIC_COLUMNS)


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios and differences of var1 against its previous value and its recent minimum."""
    stats_df = with_row_statistics(
        _load_lagged_train(spark, data_dir), panel.SUMMARISED_LAGS
    )
    return stats_df.select(*_TRAIN_ID, *aliased_columns(panel.CHANGE_EXPRESSIONS))


def log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the 14 long-tailed columns of the training file and add the inverse-transformed target."""
    log_df = with_log_columns(
        nullify_non_finite(read_train(spark, data_dir)),
        (*panel.LAGGED_LOGS, *panel.OTHER_LOGS),
    )
    return log_df.selectExpr(
        "line_no",
        *panel.LOG_COLUMNS,
        f"{from_log_scale('log_target')} AS restored_target",
    )


def month_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar month of each training reading as a number and as twelve one-hot columns."""
    readings = with_month_indicators(read_train(spark, data_dir), DAY)
    return readings.selectExpr("line_no", f"month({DAY}) AS month_no", *MONTH_COLUMNS)


def one_hot_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each reading's job type using the categories observed in the train and test files."""
    readings = union_files(
        {TRAIN_FILE: read_train(spark, data_dir), TEST_FILE: read_test(spark, data_dir)}
    )
    return with_one_hot(readings.select(*ROW_KEY, JOB_TYPE), JOB_TYPE)


def latest_asset_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute and write the history features for each asset's next reading, for scoring the next event."""
    active = with_log_columns(
        panel.get_active_readings(Inputs.read(spark, data_dir)), ["target"]
    )
    columns = ("var1", "log_target")
    lags = next_lag_cascade(
        active,
        panel.ASSET_SERIES,
        {column: panel.LAG_DEPTHS[column] for column in columns},
    )
    stats_df = with_row_statistics(
        lags, {column: panel.SUMMARISED_LAGS[column] for column in columns}
    )
    asset_summary = active.groupBy(ASSET).agg(
        *aliased_columns({"n_rows": "count(*)", "last_date": f"max({DAY})"})
    )
    history_features = [name for name in panel.FEATURES if name in stats_df.columns]
    history = asset_summary.join(stats_df, ASSET).select(
        *asset_summary.columns, *history_features
    )
    return write_table(
        history, resolve_output_folder(spark, output_dir), "asset_history"
    )


def recent_history_forecast(
    spark: SparkSession, data_dir: str, depth: int = 3, cutoff: date = date(2024, 1, 25)
) -> DataFrame:
    """Forecast each purchase's value from the user's recent events, reusing the asset panel's preparation steps."""
    user_events = (
        nullify_non_finite(read_table(spark, data_dir, "events"))
        .selectExpr(
            "user_id",
            "ts",
            "event_id",
            "value",
            "event_type <=> 'purchase' AS is_purchase",
        )
        .filter(f"{all_not_null(['user_id', 'ts'])} AND (value > 0 OR is_purchase)")
    )
    # Exact duplicates have no tiebreaker, so count them. Duplicates from number depth + 1 onward have the
    # same lag history, so collapse them into one row and expand it again at the end.
    row_counts = user_events.groupBy(*user_events.columns).agg(
        *aliased_columns({"copies": "count(*)"})
    )
    numbered = row_counts.selectExpr(
        "*", f"explode(sequence(1, least(copies, {depth + 1}))) AS copy_no"
    )
    series = Series("user_id", ("ts", "event_id", "value", "is_purchase", "copy_no"))
    lagged = with_lag_cascade(
        with_log_columns(numbered, ["value"]), series, {"value": 1, "log_value": depth}
    )
    purchases = lagged.filter(
        f"is_purchase AND ts >= DATE '{cutoff}' AND value_1 IS NOT NULL"
    )
    stats_df = with_row_statistics(purchases, {"recent": lag_names("log_value", depth)})
    forecasts = stats_df.selectExpr(
        "event_id",
        "user_id",
        "value AS actual",
        f"{from_log_scale('recent_mean')} AS forecast",
        f"IF(copy_no > {depth}, copies - {depth}, 1) AS times",
    )
    return repeated(forecasts, "times")


def event_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its reading columns and all 91 derived columns."""
    events = panel.build_wide_events(
        panel.get_active_readings(Inputs.read(spark, data_dir))
    )
    return events.select(
        *panel.EVENT_ID, "split", *VALUE_COLUMNS, *panel.DERIVED_COLUMNS
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete events with their 42 features and, for train events, the log-scale label."""
    return ModelMatrix.read(spark, data_dir).rows.drop("features")


def incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events excluded from the model matrix, with the names of their missing inputs."""
    return panel.with_missing_inputs(ModelMatrix.read(spark, data_dir).incomplete)
