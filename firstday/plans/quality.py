"""Data quality checks for the raw readings and their corrections."""

from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.functions.expressions import all_not_null, aliased_columns
from firstday.functions.scalars import is_finite
from firstday.operators.columns import nullify_non_finite
from firstday.operators.combine import union_files
from firstday.operators.profiles import (
    count_changes,
    count_invalid_values,
    approx_profile,
)
from firstday.operators.repair import explode_corrections, relocate_flags
from firstday.operators.series import Series, with_running_max
from firstday.schema import (
    ASSET,
    ASSET_DAY,
    DAY,
    IS_FLAGGED,
    READING_COLUMNS,
    ROW_KEY,
    TEST_FILE,
    TRAIN_FILE,
    VALID_RANGES,
    VALUE_COLUMNS,
)
from firstday.sources.tables import read_corrections, read_test, read_train
from firstday.sources.workspace import prepare_lookup

IS_MISLABELLED = f"({IS_FLAGGED} AND target = 0)"


def _read_train_and_test(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    return {
        TRAIN_FILE: read_train(spark, data_dir),
        TEST_FILE: read_test(spark, data_dir),
    }


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite and out-of-range values per file and column. Fail on a missing or mistyped column."""
    dfs_by_file = _read_train_and_test(spark, data_dir)
    return union_files(
        {
            file_no: count_invalid_values(df, READING_COLUMNS, VALID_RANGES)
            for file_no, df in dfs_by_file.items()
        }
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate statistics per file and value column, to classify columns and compare train with test."""
    dfs_by_file = _read_train_and_test(spark, data_dir)
    return union_files(
        {
            file_no: approx_profile(df, VALUE_COLUMNS)
            for file_no, df in dfs_by_file.items()
        }
    )


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each value column changes within an asset, to classify it as constant, slow or fast changing."""
    readings = nullify_non_finite(read_train(spark, data_dir)).filter(
        all_not_null(ASSET_DAY)
    )
    profile = count_changes(readings, Series(ASSET, (DAY, "line_no")), VALUE_COLUMNS)
    return profile.withColumnsRenamed(
        {"n_series": "n_assets", "n_varying_series": "n_varying_assets"}
    )


def series_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each asset's duplicate dates, missing dates and out-of-order rows (those following a later-dated row)."""
    readings = (
        union_files(_read_train_and_test(spark, data_dir))
        .select(*panel.EVENT_ID)
        .filter(all_not_null(ASSET_DAY))
    )
    with_max_date = with_running_max(
        readings, Series(ASSET, ROW_KEY), DAY, "latest_so_far"
    )
    daily_aggs = {"n": "count(*)", "n_late": f"count_if({DAY} < latest_so_far)"}
    asset_aggs = {
        "n_rows": "sum(n)",
        "n_days": "count(*)",
        "first_date": f"min({DAY})",
        "last_date": f"max({DAY})",
        "n_repeated_days": "count_if(n > 1)",
        "n_missing_days": f"datediff(max({DAY}), min({DAY})) + 1 - count(*)",
        "n_late_rows": "sum(n_late)",
    }
    return (
        with_max_date.groupBy(*ASSET_DAY)
        .agg(*aliased_columns(daily_aggs))
        .groupBy(ASSET)
        .agg(*aliased_columns(asset_aggs))
    )


def mislabelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-output readings still flagged after corrections, each with the next date of positive output."""
    readings = read_train(spark, data_dir).filter(all_not_null(ASSET_DAY))
    mislabelled = relocate_flags(
        readings.filter("target = 0"), read_corrections(spark, data_dir)
    ).filter(IS_MISLABELLED)
    # Apply the window to daily aggregates rather than raw readings, so the date range bounds the partition size.
    later_days_window = f"PARTITION BY {ASSET} ORDER BY {DAY} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    next_output_dates = (
        readings.filter(f"target >= 0 AND {is_finite('target')}")
        .groupBy(*ASSET_DAY)
        .agg(
            *aliased_columns(
                {
                    "produced": "bool_or(target > 0)",
                    "stood_still": "bool_or(target = 0)",
                }
            )
        )
        .selectExpr(
            "*", f"min(IF(produced, {DAY}, NULL)) OVER ({later_days_window}) AS date_to"
        )
        .filter("stood_still")
    )
    return mislabelled.join(next_output_dates, list(ASSET_DAY), "left").selectExpr(
        "line_no",
        ASSET,
        f"{DAY} AS date_from",
        "date_to",
        f"datediff(date_to, {DAY}) AS days_moved",
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw training rows each correction matches. Unmatched corrections would otherwise fail silently."""
    join_keys = list(ASSET_DAY)
    flag_updates = explode_corrections(read_corrections(spark, data_dir))
    corrected_days = (
        flag_updates.filter(all_not_null(join_keys))
        .groupBy(*join_keys)
        .agg(*aliased_columns({"last_no": "max(correction_no)"}))
    )
    daily_counts = (
        read_train(spark, data_dir)
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                {"n": "count(*)", "n_wrong": f"count_if({IS_MISLABELLED})"}
            )
        )
    )
    audit_aggs = {
        "n_from_rows": "coalesce(sum(n) FILTER (WHERE NOT sets_flag), 0)",
        "n_to_rows": "coalesce(sum(n) FILTER (WHERE sets_flag), 0)",
        "n_mislabelled": "coalesce(sum(n_wrong) FILTER (WHERE NOT sets_flag), 0)",
        "touched_later": "coalesce(max(last_no) > correction_no, false)",
    }
    # Spark pushes the semi join below the aggregation when the corrections are small enough to broadcast.
    day_stats = corrected_days.join(
        daily_counts.join(corrected_days, join_keys, "left_semi"), join_keys, "left"
    )
    return (
        flag_updates.join(prepare_lookup(day_stats), join_keys, "left")
        .groupBy("correction_no", ASSET)
        .agg(*aliased_columns(audit_aggs))
    )
