"""Data profiling operators that return one row of statistics per input column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData

from firstday.functions.expressions import (
    column_list_sql,
    aliased_columns,
    quoted,
    unpivot_expr,
    text,
    with_expressions,
)
from firstday.functions.scalars import finite, is_finite
from firstday.operators.series import Series, with_lags
from firstday.sources.reports import create_report_table

# KLL sketches are exact up to this many rows. Beyond that, the rank error is under 0.04%.
QUANTILE_SKETCH_SIZE = 8_192

# HyperLogLog distinct counts use 2^14 registers, for a standard error under 1%.
DISTINCT_PRECISION = 14

# Sketches are large, so pre-merge them in this many buckets instead of sending them all to a single task.
MERGE_BUCKETS = 1_024

_SERIES_COUNTS = ("n_series", "n_varying_series")


def aggregate_to_rows(
    df: DataFrame | GroupedData,
    label_column: str,
    aggregates: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Run a single aggregation and return one row per named set of aggregates.

    Ungrouped input produces these rows even when it is empty.
    """
    structs = [
        f"struct({text(name)} AS {label_column}, {', '.join(f'{sql} AS {column}' for column, sql in columns.items())})"
        for name, columns in aggregates.items()
    ]
    return df.agg(
        *aliased_columns({"results": f"array({', '.join(structs)})"})
    ).selectExpr("inline(results)")


def count_invalid_values(
    df: DataFrame, columns: Sequence[str], valid_ranges: Mapping[str, str]
) -> DataFrame:
    """Count each column's nulls, non-finite values, and finite values that fail a range check such as `>= 0`."""
    dtypes = dict(df.dtypes)
    count_exprs = {}
    for name in columns:
        value = quoted(name)
        finite_check = (
            is_finite(value) if dtypes[name] in ("double", "float") else "true"
        )
        range_check = (
            f"{value} {valid_ranges[name]}" if name in valid_ranges else "true"
        )
        count_exprs[name] = {
            "n_rows": "count(*)",
            "n_null": f"count_if({value} IS NULL)",
            "n_non_finite": f"count_if(NOT {finite_check})",
            "n_out_of_range": f"count_if({finite_check} AND NOT ({range_check}))",
        }
    return aggregate_to_rows(df, "column_name", count_exprs)


def count_changes(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Count each column's changes between consecutive rows of a series, and the series in which it varies."""
    current_df = with_expressions(
        df, {"_now": f"struct({column_list_sql(columns)})"}
    ).select(*map(quoted, series.key), "_now")
    lagged_df = with_lags(current_df, series, {"_before": ("_now", 1)})
    changed_exprs = {
        name: f"_now.{quoted(name)} != _before.{quoted(name)}" for name in columns
    }
    varying_exprs = {
        name: f"min({quoted(name)}) < max({quoted(name)})" for name in columns
    }
    changes_df = _aggregate_change_flags(
        lagged_df.select(*aliased_columns(changed_exprs)), "n_pairs", "n_changes"
    )
    varying_df = _aggregate_change_flags(
        df.groupBy(quoted(series.entity))
        .agg(*aliased_columns(varying_exprs))
        .drop(series.entity),
        *_SERIES_COUNTS,
    )
    change_pct_expr = "try_divide(100D * n_changes, n_pairs) AS change_pct"
    return changes_df.join(varying_df, "column_name").selectExpr(
        *changes_df.columns, change_pct_expr, *_SERIES_COUNTS
    )


def _aggregate_change_flags(
    flags_df: DataFrame, non_null_alias: str, true_alias: str
) -> DataFrame:
    count_exprs = {
        name: {
            non_null_alias: f"count({quoted(name)})",
            true_alias: f"count_if({quoted(name)})",
        }
        for name in flags_df.columns
    }
    return aggregate_to_rows(flags_df, "column_name", count_exprs)


def _sketch_exprs(value: str) -> dict[str, str]:
    return {
        "n_values": f"count({value})",
        "sketch": f"kll_sketch_agg_double({value}, {QUANTILE_SKETCH_SIZE})",
    }


def _merge_sketch_exprs() -> dict[str, str]:
    return {
        "n_values": "sum(n_values)",
        "sketch": f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    }


def _quantile_exprs(**quantiles: float) -> list[str]:
    return [
        f"IF(n_values > 0, kll_sketch_get_quantile_double(sketch, {probability}D), NULL) AS {name}"
        for name, probability in quantiles.items()
    ]


def _group_by_merge_bucket(df: DataFrame, *keys: str) -> GroupedData:
    return with_expressions(
        df, {"_lane": f"pmod(spark_partition_id(), {MERGE_BUCKETS})"}
    ).groupBy("_lane", *keys)


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_values` and approximate `q1`, `median` and `q3` per column in a single pass with bounded memory."""
    bucket_sketches_df = _group_by_merge_bucket(
        df.selectExpr(unpivot_expr(columns)), "column_name"
    ).agg(*aliased_columns(_sketch_exprs("value")))
    merged_df = bucket_sketches_df.groupBy("column_name").agg(
        *aliased_columns(_merge_sketch_exprs())
    )
    return merged_df.selectExpr(
        "column_name", "n_values", *_quantile_exprs(q1=0.25, median=0.5, q3=0.75)
    )


def approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's finite values: exact count, min and max, and approximate distinct count and percentiles."""
    partial_exprs = {}
    for name in columns:
        value = quoted(name)
        partial_exprs[name] = _sketch_exprs(value) | {
            "seen": f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {DISTINCT_PRECISION})",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
        }
    merge_exprs = _merge_sketch_exprs() | {
        "n_distinct": "hll_sketch_estimate(hll_union_agg(seen))",
        "min_value": "min(min_value)",
        "max_value": "max(max_value)",
    }
    finite_df = df.select(
        *aliased_columns(
            {name: finite(f"CAST({quoted(name)} AS DOUBLE)") for name in columns}
        )
    )
    column_names_df = create_report_table(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    merged_df = (
        aggregate_to_rows(
            _group_by_merge_bucket(finite_df), "column_name", partial_exprs
        )
        .groupBy("column_name")
        .agg(*aliased_columns(merge_exprs))
    )
    profile_df = column_names_df.join(merged_df, "column_name", "left").fillna(
        0, ["n_values", "n_distinct"]
    )
    percentile_exprs = _quantile_exprs(p01=0.01, p50=0.5, p99=0.99)
    return profile_df.selectExpr(
        "column_name",
        "n_values",
        "n_distinct",
        "min_value",
        *percentile_exprs,
        "max_value",
    )
