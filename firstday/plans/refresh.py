"""Incrementally refresh stored tables from the message feed. Reruns with the same `output_dir` resume."""

from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.event_store import MONTH_ASSET_LAYOUT, EVENT_VALUE_COLUMNS, EventStore
from firstday.functions.expressions import all_not_null, with_expressions
from firstday.operators.columns import nullify_non_finite
from firstday.operators.combine import get_latest_per_key, union_all
from firstday.schema import (
    ASSET_DAY,
    FEED_FILE,
    READING_COLUMNS,
    READING_TYPES,
    ROW_KEY,
)
from firstday.session import run_concurrently
from firstday.sources.files import join_path
from firstday.sources.sinks import write_table
from firstday.sources.tables import Inputs, read_feed, read_test, read_train
from firstday.sources.versioned import KeyedTable
from firstday.sources.workspace import resolve_output_folder


def open_daily_panel(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the daily panel table, which holds one reading per asset and day plus lineage columns."""
    column_types = READING_TYPES | {"origin": "string", "message_no": "bigint"}
    return KeyedTable(
        spark, join_path(folder, "panel"), column_types, ASSET_DAY, MONTH_ASSET_LAYOUT
    )


def upsert_messages(table: KeyedTable, messages: DataFrame) -> None:
    """Upsert the latest message per asset and day, unless the stored row has an equal or higher `message_no`."""
    valid_messages = messages.filter(all_not_null(ASSET_DAY))
    latest_messages = get_latest_per_key(valid_messages, ASSET_DAY, ["message_no"])
    existing = table.read(near=valid_messages).selectExpr(
        *ASSET_DAY, "origin", "message_no AS stored_no"
    )
    changes = latest_messages.join(existing, list(ASSET_DAY), "left").filter(
        "stored_no IS NULL OR message_no > stored_no"
    )
    origin_expr = "IF(origin IN ('kept', 'updated'), 'updated', 'inserted')"
    table.merge(
        table.latest_version() + 1, with_expressions(changes, {"origin": origin_expr})
    )


def panel_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest reading per asset and day from the train and test files, then upsert the feed.

    `origin` records whether a row was kept from the files, or updated or inserted by the feed.
    Rows with a null asset or date are written to the `quarantine` table.
    """
    folder = resolve_output_folder(spark, output_dir)
    file_readings = panel.union_train_test(
        read_train(spark, data_dir), read_test(spark, data_dir)
    )
    feed = nullify_non_finite(read_feed(spark, data_dir))
    feed_readings = feed.selectExpr(
        f"{FEED_FILE} AS file_no", "message_no AS line_no", *READING_COLUMNS
    )
    all_readings = union_all([file_readings, feed_readings])
    has_keys = all_not_null(ASSET_DAY)
    null_key_rows = all_readings.filter(f"NOT {has_keys}")
    initial_rows = with_expressions(
        file_readings.filter(has_keys), {"origin": "'kept'", "message_no": "NULL"}
    )
    table = open_daily_panel(spark, folder)
    run_concurrently(
        spark,
        [
            lambda: table.create_from_newest(initial_rows, ROW_KEY),
            lambda: write_table(null_key_rows, folder, "quarantine"),
        ],
    )
    upsert_messages(table, feed)
    return table.read().drop("message_no")


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the event store from the train and test files, then apply the feed, recomputing only affected events.

    The result matches a full rebuild from all three sources. `is_new` marks events absent from the initial load.
    """
    store = EventStore(spark, resolve_output_folder(spark, output_dir))
    store.start_from(panel.get_active_readings(Inputs.read(spark, data_dir)))
    store.refresh(read_feed(spark, data_dir))
    initial_keys = store.events.read(before=1).selectExpr(
        *ROW_KEY, "true AS was_stored"
    )
    refreshed = store.events.read().join(initial_keys, list(ROW_KEY), "left")
    return refreshed.selectExpr(
        *panel.EVENT_ID, "was_stored IS NULL AS is_new", *EVENT_VALUE_COLUMNS
    )
