"""Clean, union and filter the raw readings to produce the events to forecast."""

from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.functions.expressions import aliased_columns
from firstday.functions.scalars import is_finite
from firstday.operators.columns import nullify_non_finite
from firstday.operators.combine import union_all, union_files, with_share_of_total
from firstday.operators.repair import patch_cells, relocate_flags
from firstday.schema import (
    ASSET,
    ASSET_DAY,
    EVENT_FLAG,
    IS_FLAGGED,
    JOB_TYPE,
    READING_COLUMNS,
    TEST_FILE,
    VALUE_COLUMNS,
)
from firstday.sources.tables import Inputs, read_corrections, read_table, read_train


def relocate_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training file's event flags and job types after applying the flag corrections."""
    repaired = relocate_flags(
        read_train(spark, data_dir), read_corrections(spark, data_dir)
    )
    return repaired.select("line_no", *ASSET_DAY, EVENT_FLAG, JOB_TYPE, "changed")


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cell-level updates in `cell_patches` to the training readings."""
    readings = nullify_non_finite(read_train(spark, data_dir))
    patched = patch_cells(
        readings, read_table(spark, data_dir, "cell_patches"), ASSET_DAY, VALUE_COLUMNS
    )
    return patched.select("line_no", *READING_COLUMNS, "n_patched")


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test files so that lag features of test readings can use the training history.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    dfs = (
        read_table(spark, data_dir, name, {"line_no": "bigint"})
        for name in ("readings_train", "readings_test")
    )
    return panel.union_train_test(*dfs)


def active_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test readings used to build features, with flags corrected and downtime removed."""
    return panel.get_active_readings(Inputs.read(spark, data_dir))


def select_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select first days after type-6 maintenance that have a prior reading, split into train and test by date."""
    events = panel.events_with_previous(active_panel(spark, data_dir))
    return events.select(
        *panel.EVENT_ID, "split", "target", "previous_date", "target_1"
    )


def awaiting_forecast(test: DataFrame, events: DataFrame) -> DataFrame:
    """Find readings that are flagged in the test file, are events with the placeholder target 0, or both."""
    flagged = (
        union_files({TEST_FILE: test})
        .filter(IS_FLAGGED)
        .selectExpr(*panel.EVENT_ID, "true AS by_flag")
    )
    placeholders = events.filter("target = 0").selectExpr(
        *panel.EVENT_ID, "false AS by_flag"
    )
    indicator_aggs = {
        "flagged_in_test": "bool_or(by_flag)",
        "zero_target_event": "bool_or(NOT by_flag)",
    }
    return (
        union_all([flagged, placeholders])
        .groupBy(*panel.EVENT_ID)
        .agg(*aliased_columns(indicator_aggs))
    )


def unlabelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that need a forecast, identified by test flag or zero target, showing where the two disagree."""
    inputs = Inputs.read(spark, data_dir)
    return awaiting_forecast(
        inputs.test, panel.events_with_previous(panel.get_active_readings(inputs))
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's output in the training file as a percentage of the total across all assets."""
    positive_readings = read_train(spark, data_dir).filter(
        f"{ASSET} IS NOT NULL AND target > 0 AND {is_finite('target')}"
    )
    totals = positive_readings.groupBy(ASSET).agg(
        *aliased_columns({"total_target": "sum(target)"})
    )
    return with_share_of_total(totals, "total_target", "share_pct")
