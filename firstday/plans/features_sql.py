"""DuckDB reference queries for the feature jobs. Lags use window frames instead of falling back to shorter lags."""

from firstday import panel
from firstday.plans.preparation_sql import (
    ACTIVE_PANEL,
    ASSET_WINDOW,
    IS_ACTIVE,
    SPLIT,
    TRAIN_READINGS,
    UNION_PANELS,
)
from firstday.schema import VALUE_COLUMNS


def _log_sql(expr: str) -> str:
    return f"CASE WHEN {expr} > -1 THEN ln(1 + CAST({expr} AS DOUBLE)) END"


def _lag_sql(expr: str, offset: int) -> str:
    return f"first_value({expr} IGNORE NULLS) OVER (w ROWS BETWEEN {offset} PRECEDING AND 1 PRECEDING)"


_LOGS = ", ".join(
    f"{_log_sql(name.removeprefix('log_'))} AS {name}" for name in panel.LOG_COLUMNS
)
_MONTHS = ", ".join(
    f"CASE WHEN month(reading_date) = {m} THEN 1 ELSE 0 END AS month_{m}"
    for m in range(1, 13)
)
_LAGS = ", ".join(
    f"{_lag_sql(name, k)} AS {name}_{k}"
    for name, depth in panel.LAG_DEPTHS.items()
    for k in range(1, depth + 1)
)
_LIST_FUNCTIONS = {
    "max": "max",
    "min": "min",
    "median": "median",
    "std": "stddev",
    "mean": "avg",
    "var": "var_samp",
}
_STATISTICS = ", ".join(
    f"list_aggregate([{', '.join(lags)}], '{function}') AS {name}_{statistic}"
    for name, lags in panel.SUMMARISED_LAGS.items()
    for statistic, function in _LIST_FUNCTIONS.items()
)
_CHANGES = """
    var1 / nullif(var1_1, 0) AS var1_over_var1_1, var1 / nullif(var1_min, 0) AS var1_over_var1_min,
    var1 - var1_min AS var1_minus_var1_min, var1 - var1_1 AS var1_minus_var1_1,
    log_var1 / nullif(log_var1_1, 0) AS log_var1_over_log_var1_1,
    log_var1 / nullif(log_var1_min, 0) AS log_var1_over_log_var1_min,
    log_var1 - log_var1_min AS log_var1_minus_log_var1_min
"""

FEATURES = ", ".join(panel.FEATURES)


def derived_columns_sql(query: str) -> str:
    """Build SQL that adds all derived columns to the readings returned by `query`."""
    log_query = f"SELECT *, {_LOGS}, {_MONTHS}, {SPLIT} AS split FROM ({query})"
    lag_query = f"SELECT *, {_LAGS} FROM ({log_query}) WINDOW w AS ({ASSET_WINDOW})"
    return f"SELECT *, {_CHANGES} FROM (SELECT *, {_STATISTICS} FROM ({lag_query}))"


def event_features_sql(query: str) -> str:
    """Build SQL that selects events, with all derived columns, from the readings returned by `query`."""
    return f"SELECT * FROM ({derived_columns_sql(query)}) WHERE var16 = 1 AND var27 = 6 AND target_1 IS NOT NULL"


_ACTIVE_TRAIN = f"SELECT * FROM ({TRAIN_READINGS}) WHERE {IS_ACTIVE}"
_DERIVED_TRAIN = derived_columns_sql(_ACTIVE_TRAIN)

PREVIOUS_READING = f"""
SELECT line_no, asset_id, reading_date, lag(reading_date) OVER w AS previous_date,
    CAST(reading_date - lag(reading_date) OVER w AS INT) AS gap_days,
    lag(var1) OVER w AS var1_1, lag(target) OVER w AS target_1
FROM ({_ACTIVE_TRAIN}) WINDOW w AS ({ASSET_WINDOW})
"""

LAG_CASCADE = f"SELECT line_no, asset_id, reading_date, {', '.join(panel.LAG_COLUMNS)} FROM ({_DERIVED_TRAIN})"

LAG_STATISTICS = f"SELECT line_no, asset_id, reading_date, {', '.join(panel.STATISTIC_COLUMNS)} FROM ({_DERIVED_TRAIN})"

CHANGE_FEATURES = f"SELECT line_no, asset_id, reading_date, {', '.join(panel.CHANGE_EXPRESSIONS)} FROM ({_DERIVED_TRAIN})"

LOG_COLUMNS = f"""
SELECT line_no, {_LOGS}, CASE WHEN target > -1 THEN target END AS restored_target FROM ({TRAIN_READINGS})
"""

MONTH_INDICATORS = f"SELECT line_no, CAST(month(reading_date) AS INT) AS month_no, {_MONTHS} FROM readings_train"

ONE_HOT_OBSERVED = f"""
WITH readings AS ({UNION_PANELS}),
observed AS (SELECT coalesce(list(DISTINCT var27 ORDER BY var27), []) AS types FROM readings WHERE var27 IS NOT NULL)
SELECT file_no, line_no, var27, CAST(list_position(types, var27) - 1 AS INT) AS slot,
    [CASE WHEN category = var27 THEN 1 ELSE 0 END FOR category IN types] AS indicators
FROM (SELECT *, (SELECT types FROM observed) AS types FROM readings)
"""

_WITH_PLACEHOLDER_READINGS = f"""
WITH active AS ({ACTIVE_PANEL})
SELECT * FROM active UNION ALL BY NAME
SELECT asset_id, max(reading_date) AS reading_date, 99 AS file_no, count(*) AS n_rows FROM active GROUP BY asset_id
"""

LATEST_ASSET_HISTORY = f"""
SELECT asset_id, n_rows, reading_date AS last_date, {", ".join(panel.FEATURES[1:24])}
FROM ({derived_columns_sql(_WITH_PLACEHOLDER_READINGS)}) WHERE file_no = 99
"""

RECENT_HISTORY_FORECAST = f"""
WITH cleaned AS (
    SELECT event_id, user_id, ts, CASE WHEN isfinite(value) THEN value END AS value,
        event_type IS NOT DISTINCT FROM 'purchase' AS is_purchase
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
lagged AS (
    SELECT *, lag(value) OVER w AS before, [{", ".join(_lag_sql(_log_sql("value"), k) for k in (1, 2, 3))}] AS lags
    FROM cleaned WHERE value > 0 OR is_purchase
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, value NULLS FIRST, is_purchase))
SELECT event_id, user_id, value AS actual, exp(list_avg(lags)) - 1 AS forecast
FROM lagged WHERE is_purchase AND ts >= TIMESTAMP '2024-01-25' AND before IS NOT NULL
"""

EVENT_FEATURE_TABLE = f"""
SELECT file_no, line_no, asset_id, reading_date, split, {", ".join(VALUE_COLUMNS + panel.DERIVED_COLUMNS)}
FROM ({event_features_sql(ACTIVE_PANEL)})
"""

HAS_ALL_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in panel.FEATURES)
IS_COMPLETE = f"{HAS_ALL_FEATURES} AND (split = 'test' OR log_target IS NOT NULL)"

MODEL_MATRIX = f"""
SELECT file_no, line_no, asset_id, reading_date, split, target,
    CASE WHEN split = 'train' THEN log_target END AS label, {FEATURES}
FROM ({EVENT_FEATURE_TABLE}) WHERE {IS_COMPLETE}
"""

_MISSING_FEATURES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in panel.FEATURES
)

INCOMPLETE_EVENTS = f"""
SELECT file_no, line_no, asset_id, reading_date, split,
    concat_ws(',', {_MISSING_FEATURES}, CASE WHEN split = 'train' AND log_target IS NULL THEN 'label' END) AS missing
FROM ({EVENT_FEATURE_TABLE}) WHERE NOT ({IS_COMPLETE})
"""
