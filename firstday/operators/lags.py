"""Lag features and row-wise statistics for time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firstday.functions import rowwise
from firstday.functions.expressions import (
    column_list_sql,
    aliased_columns,
    quoted,
    with_expressions,
    with_wide_projection,
)
from firstday.operators.series import Series, get_last_rows, with_lags

STATISTICS = ("max", "min", "median", "std", "mean", "var")


def lag_names(column: str, max_lag: int) -> list[str]:
    """Return the column names for lags 1 through `max_lag`."""
    return [f"{column}_{k}" for k in range(1, max_lag + 1)]


def with_lag_cascade(
    df: DataFrame, series: Series, max_lags: Mapping[str, int]
) -> DataFrame:
    """Add padded lags `<column>_1` through `<column>_<max_lag>` for each column, using a single shuffle.

    Lag k is the value k rows earlier, falling back to lag k - 1 if that is null or missing. A short
    history is therefore padded with its oldest value: after 10, 20, 30 the lags are 30, 20, 10, 10, ...
    """
    return pad_lags(with_unpadded_lags(df, series, max_lags), max_lags)


def with_unpadded_lags(
    df: DataFrame, series: Series, max_lags: Mapping[str, int]
) -> DataFrame:
    """Add lag columns without padding, so callers can filter first and pad only the remaining rows."""
    return with_lags(df, series, _lag_offsets(max_lags))


def next_lag_cascade(
    df: DataFrame, series: Series, max_lags: Mapping[str, int]
) -> DataFrame:
    """Return one row per series with the padded lags for the time step after its last row."""
    lag_exprs = {
        name: f"max({quoted(column)}) FILTER (WHERE steps_back = {k})"
        for name, (column, k) in _lag_offsets(max_lags).items()
    }
    recent_df = get_last_rows(df, series, max(max_lags.values()))
    return pad_lags(
        recent_df.groupBy(quoted(series.entity)).agg(*aliased_columns(lag_exprs)),
        max_lags,
    )


def _lag_offsets(max_lags: Mapping[str, int]) -> dict[str, tuple[str, int]]:
    return {
        name: (column, k)
        for column, max_lag in max_lags.items()
        for k, name in enumerate(lag_names(column, max_lag), 1)
    }


def pad_lags(df: DataFrame, max_lags: Mapping[str, int]) -> DataFrame:
    """Fill each null lag with the nearest non-null lag at a smaller offset."""
    fill_exprs = {
        name: f"coalesce({column_list_sql(reversed(lag_names(column, k)))})"
        for name, (column, k) in _lag_offsets(max_lags).items()
    }
    return with_wide_projection(df, fill_exprs)


def with_row_statistics(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the row-wise STATISTICS of each `prefix: columns` group as `<prefix>_<statistic>` columns."""
    helper_exprs = {}
    min_max_exprs = {}
    mean_median_exprs = {}
    variance_exprs = {}
    stddev_exprs = {}
    for prefix, columns in column_groups.items():
        values = [quoted(column) for column in columns]
        count_column = f"_{prefix}_count"
        sorted_column = f"_{prefix}_sorted"
        helper_exprs |= {
            count_column: rowwise.row_count(values),
            sorted_column: rowwise.row_sorted(values),
        }
        min_max_exprs |= {
            f"{prefix}_max": rowwise.row_max(values),
            f"{prefix}_min": rowwise.row_min(values),
        }
        mean_median_exprs[f"{prefix}_median"] = rowwise.row_median(
            quoted(sorted_column), quoted(count_column)
        )
        mean_median_exprs[f"{prefix}_mean"] = rowwise.row_mean(
            values, quoted(count_column), quoted(f"{prefix}_min")
        )
        variance_exprs[f"{prefix}_var"] = rowwise.row_variance(
            values, quoted(count_column), quoted(f"{prefix}_mean")
        )
        stddev_exprs[f"{prefix}_std"] = f"sqrt({quoted(f'{prefix}_var')})"
    for projection in (helper_exprs | min_max_exprs, mean_median_exprs, variance_exprs):
        df = with_wide_projection(df, projection)
    return with_expressions(df, stddev_exprs).drop(*helper_exprs)
