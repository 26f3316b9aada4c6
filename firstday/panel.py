"""Transformations from raw readings to events and their features, shared by batch and streaming jobs.

The order matters. Downtime is dropped before computing lags, so that lag 1 of an event is the
last productive reading before the maintenance; events are selected only after computing lags.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from firstday.functions.expressions import (
    all_not_null,
    as_double_array,
    is_in,
    with_expressions,
    with_pushdown_barrier,
)
from firstday.functions.scalars import ratio
from firstday.operators.columns import (
    MONTH_COLUMNS,
    nullify_non_finite,
    with_log_columns,
    with_month_indicators,
)
from firstday.operators.combine import union_files
from firstday.operators.lags import (
    STATISTICS,
    lag_names,
    pad_lags,
    with_lag_cascade,
    with_unpadded_lags,
    with_row_statistics,
)
from firstday.operators.repair import relocate_flags
from firstday.operators.series import Series, with_lags
from firstday.schema import (
    ASSET,
    ASSET_DAY,
    CUTOFF,
    DAY,
    EVENT_FLAG,
    FORECAST_JOB_TYPE,
    IS_FLAGGED,
    JOB_TYPE,
    READING_TYPES,
    ROW_KEY,
    TEST_FILE,
    TRAIN_FILE,
    VALUE_COLUMNS,
)
from firstday.sources.tables import Inputs

ASSET_SERIES = Series(ASSET, (DAY, *ROW_KEY))
EVENT_ID = (*ROW_KEY, *ASSET_DAY)

LAG_DEPTHS = {"var1": 10, "log_var1": 10, "target": 5, "log_target": 15}
MAX_LAG = max(LAG_DEPTHS.values())
LAG_COLUMNS = tuple(
    name for column, depth in LAG_DEPTHS.items() for name in lag_names(column, depth)
)

# Statistics use the first ten lags, even when more are available.
SUMMARISED_LAGS = {
    column: lag_names(column, 10) for column in ("var1", "log_var1", "log_target")
}
STATISTIC_COLUMNS = tuple(
    f"{column}_{statistic}" for column in SUMMARISED_LAGS for statistic in STATISTICS
)

CHANGE_EXPRESSIONS = {
    "var1_over_var1_1": ratio("var1", "var1_1"),
    "var1_over_var1_min": ratio("var1", "var1_min"),
    "var1_minus_var1_min": "var1 - var1_min",
    "var1_minus_var1_1": "var1 - var1_1",
    "log_var1_over_log_var1_1": ratio("log_var1", "log_var1_1"),
    "log_var1_over_log_var1_min": ratio("log_var1", "log_var1_min"),
    "log_var1_minus_log_var1_min": "log_var1 - log_var1_min",
}

# Long-tailed columns to log-transform. The first two are also lagged on the log scale.
LAGGED_LOGS = ("var1", "target")
OTHER_LOGS = (
    "var2",
    "var3",
    "var4",
    "var5",
    "var6",
    "var7",
    "var8",
    "var9",
    "var15",
    "var20",
    "var22",
    "var23",
)
LOG_COLUMNS = ("log_var1", *(f"log_{column}" for column in OTHER_LOGS), "log_target")

DERIVED_COLUMNS = (
    *LOG_COLUMNS,
    *LAG_COLUMNS,
    *STATISTIC_COLUMNS,
    *CHANGE_EXPRESSIONS,
    *MONTH_COLUMNS,
)

# Ordered input features for every model.
FEATURES = (
    "var1",
    *lag_names("var1", 5),
    "var1_min",
    *lag_names("log_target", 15),
    "log_target_min",
    "log_target_median",
    "var2",
    "var3",
    "log_var20",
    *MONTH_COLUMNS,
    "var1_over_var1_1",
    "var1_over_var1_min",
    "log_var1_over_log_var1_1",
)

# Source columns required to compute features and select events.
FEATURE_SOURCES = (
    *EVENT_ID,
    "var1",
    "var2",
    "var3",
    "var20",
    EVENT_FLAG,
    JOB_TYPE,
    "target",
)


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test files, using null for missing columns and non-finite values."""
    combined = union_files({TRAIN_FILE: train, TEST_FILE: test})
    present = set(combined.columns)
    columns = [
        name if name in present else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in READING_TYPES.items()
    ]
    return nullify_non_finite(combined.selectExpr(*ROW_KEY, *columns))


def drop_downtime(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null asset and date that have either positive output or the event flag."""
    return readings.filter(
        f"{all_not_null(ASSET_DAY)} AND (target > 0 OR {EVENT_FLAG} = 1)"
    )


def get_active_readings(inputs: Inputs) -> DataFrame:
    """Correct the training file's misplaced flags, union it with the test file and drop downtime."""
    repaired = relocate_flags(
        inputs.train.filter(all_not_null(ASSET_DAY)), inputs.corrections
    )
    return drop_downtime(union_train_test(repaired.drop("changed"), inputs.test))


def with_lag_features(readings: DataFrame, series: Series = ASSET_SERIES) -> DataFrame:
    """Add the logs of var1 and the target, and the 40 padded lags."""
    return with_lag_cascade(with_log_columns(readings, LAGGED_LOGS), series, LAG_DEPTHS)


def with_derived_columns(lagged: DataFrame) -> DataFrame:
    """Add row-level features: lag statistics, changes, month indicators and logs of the available columns."""
    df = with_expressions(
        with_row_statistics(lagged, SUMMARISED_LAGS), CHANGE_EXPRESSIONS
    )
    present = set(lagged.columns)
    return with_month_indicators(
        with_log_columns(df, [column for column in OTHER_LOGS if column in present]),
        DAY,
    )


def _select_and_split_events(flagged: DataFrame, cutoff: date) -> DataFrame:
    """Keep flagged readings that have a previous target and assign the train/test `split` by date."""
    events = flagged.filter("target_1 IS NOT NULL")
    return with_expressions(
        events, {"split": f"IF({DAY} < DATE '{cutoff}', 'train', 'test')"}
    )


def _nullify_unused_values(active: DataFrame, condition: str) -> DataFrame:
    """Null out unused columns in readings needed only as lag history, to reduce shuffle size."""
    other_columns = [
        name for name in active.columns if name not in (*EVENT_ID, *LAGGED_LOGS)
    ]
    return with_expressions(
        active, {name: f"IF({condition}, {name}, NULL)" for name in other_columns}
    )


def events_with_previous(active: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return events with only the previous date and target as lags. Cheaper than computing all features."""
    lag_specs = {"previous_date": (DAY, 1), "target_1": ("target", 1)}
    lagged = with_lags(
        _nullify_unused_values(active, IS_FLAGGED), ASSET_SERIES, lag_specs
    )
    return _select_and_split_events(lagged.filter(IS_FLAGGED), cutoff)


def compute_features_where(
    active: DataFrame, condition: str, series: Series = ASSET_SERIES
) -> DataFrame:
    """Compute all derived columns for active readings matching `condition`, filtering before logs and padding."""
    depths = {
        name: max(LAG_DEPTHS[name], LAG_DEPTHS[f"log_{name}"]) for name in LAGGED_LOGS
    }
    filtered = with_unpadded_lags(
        _nullify_unused_values(active, condition), series, depths
    ).filter(condition)
    raw_lags = [lag for name, depth in depths.items() for lag in lag_names(name, depth)]
    log_df = with_log_columns(filtered, [*depths, *raw_lags]).drop(
        *(lag for lag in raw_lags if lag not in LAG_COLUMNS)
    )
    return with_derived_columns(pad_lags(log_df, LAG_DEPTHS))


def build_event_features(
    active: DataFrame,
    job_types: Sequence[int] = (FORECAST_JOB_TYPE,),
    cutoff: date = CUTOFF,
    series: Series = ASSET_SERIES,
) -> DataFrame:
    """Return the events (first days after maintenance) that have history, with all derived columns."""
    is_flagged = f"({EVENT_FLAG} = 1 AND {is_in(JOB_TYPE, job_types)})"
    return _select_and_split_events(
        compute_features_where(active, is_flagged, series), cutoff
    )


def build_wide_events(active: DataFrame) -> DataFrame:
    """Build events for callers that need all columns. Most source columns are joined back after the window."""
    lagged = build_event_features(
        active.select(*EVENT_ID, *LAGGED_LOGS, EVENT_FLAG, JOB_TYPE)
    )
    passthrough = active.filter(IS_FLAGGED).drop(
        *ASSET_DAY, *LAGGED_LOGS, EVENT_FLAG, JOB_TYPE
    )
    return with_log_columns(lagged.join(passthrough, list(ROW_KEY)), OTHER_LOGS)


def validate_features(features: Sequence[str]) -> tuple[str, ...]:
    """Check that the given reading or derived columns are valid model inputs, and return them in order."""
    errors = [
        f"{name} is unknown"
        for name in features
        if name not in (*VALUE_COLUMNS, *DERIVED_COLUMNS)
    ]
    errors += [
        f"{name} is what gets forecast"
        for name in features
        if name in ("target", "log_target")
    ]
    errors += [
        f"{name} is repeated" for name, count in Counter(features).items() if count > 1
    ]
    if errors or not features:
        raise ValueError(
            f"cannot use these features: {'; '.join(errors) or 'there are none'}"
        )
    return tuple(features)


def with_label(events: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add `label` (the log target of train events) and `is_complete` (whether a model can use the event)."""
    is_complete = (
        f"{all_not_null(features)} AND (split = 'test' OR log_target IS NOT NULL)"
    )
    labelled = with_expressions(
        events, {"label": "IF(split = 'train', log_target, NULL)"}
    )
    return with_pushdown_barrier(labelled, "is_complete", is_complete)


def with_missing_inputs(
    labelled: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """List each event's null features in `missing`, including the label if it is null for a train event."""
    null_checks = [f"IF({name} IS NULL, '{name}', NULL)" for name in features]
    null_checks.append("IF(split = 'train' AND label IS NULL, 'label', NULL)")
    return labelled.selectExpr(
        *EVENT_ID, "split", f"concat_ws(',', {', '.join(null_checks)}) AS missing"
    )


def with_feature_vector(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble the given columns into `features`, an ordered array of doubles."""
    return with_expressions(df, {"features": as_double_array(features)})
