"""DuckDB SQL equivalents of the validation jobs that do not train a model."""

from firstday.plans.features_sql import EVENT_FEATURE_TABLE, MODEL_MATRIX

FOLDS_CONTIGUOUS = f"""
SELECT file_no, line_no, row_number() OVER w - 1 AS row_no, CAST(ntile(5) OVER w - 1 AS INT) AS fold
FROM ({MODEL_MATRIX}) WHERE split = 'train' WINDOW w AS (ORDER BY file_no, line_no)
"""

_FORECASTS = {
    "last_value": "target_1",
    "recent_median": "exp(log_target_median) - 1",
    "recent_mean": "exp(log_target_mean) - 1",
}
_ERRORS = " UNION ALL ".join(
    f"SELECT '{name}' AS predictor, count(miss) AS n_scored, count(*) - count(miss) AS n_undefined, avg(miss) AS mape "
    f"FROM (SELECT 100 * abs((target - ({forecast_expr})) / nullif(target, 0)) AS miss FROM train)"
    for name, forecast_expr in _FORECASTS.items()
)

BASELINE_MAPE = f"WITH train AS MATERIALIZED (FROM ({EVENT_FEATURE_TABLE}) WHERE split = 'train') {_ERRORS}"
