"""Streaming jobs that ingest raw readings and monitor their data quality."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstday.functions.expressions import (
    all_not_null,
    aliased_columns,
    with_expressions,
)
from firstday.functions.scalars import finite
from firstday.operators.columns import nullify_non_finite
from firstday.operators.combine import get_latest_per_key
from firstday.schema import (
    ASSET_DAY,
    DAY,
    FEED_TYPES,
    IS_FLAGGED,
    READING_TYPES,
    UPLOAD_TYPES,
)
from firstday.session import run_concurrently
from firstday.sources import csv_files
from firstday.sources.files import join_path
from firstday.sources.versioned import AppendTable, KeyedTable, Layout
from firstday.sources.workspace import materialize, resolve_output_folder
from firstday.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    create_file_stream_reader,
    run_foreach_batch,
    stream_feed,
    stream_table,
)

_QUARANTINE_TYPES = {
    "upload_id": "bigint",
    "line_no": "bigint",
    "reason": "string",
    "bad_column": "string",
    "raw_line": "string",
}
_LOAD_LOG_TYPES = {
    "upload_id": "bigint",
    "file_name": "string",
    "n_accepted": "bigint",
    "n_rejected": "bigint",
    "first_date": "date",
    "last_date": "date",
}

# Data quality checks, counted per arrival date. A message can match more than one.
_FEED_CHECKS = {
    "n_messages": "true",
    "n_unkeyed": f"NOT {all_not_null(ASSET_DAY)}",
    "n_late": f"datediff(CAST(received_at AS DATE), {DAY}) > 1",
    "n_missing_target": f"{finite('target')} IS NULL",
    "n_events": IS_FLAGGED,
    "n_zero_target_events": f"{IS_FLAGGED} AND target = 0",
}


class UploadTables:
    """Target tables for CSV ingestion: `readings`, `quarantine` for rejected lines, and a per-file `load_log`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = AppendTable(
            spark,
            join_path(folder, "readings"),
            {"upload_id": "bigint"} | READING_TYPES,
        )
        self.quarantine = AppendTable(
            spark, join_path(folder, "quarantine"), _QUARANTINE_TYPES
        )
        self.load_log = AppendTable(
            spark, join_path(folder, "load_log"), _LOAD_LOG_TYPES
        )

    def load(self, version: int, uploads: DataFrame) -> None:
        """Load a batch of uploads, each holding an entire file in its `content` column."""
        self.load_lines(
            version, uploads.drop("content"), csv_files.explode_upload_lines(uploads)
        )

    def load_lines(self, version: int, uploads: DataFrame, lines: DataFrame) -> None:
        """Load the lines of a batch of files. The log is written last so that it only lists fully loaded files."""
        parsed_lines = materialize(csv_files.parse_lines(lines))
        rows_by_table = {
            self.readings: csv_files.get_accepted_rows(parsed_lines),
            self.quarantine: csv_files.get_rejected_lines(parsed_lines),
        }
        run_concurrently(
            uploads.sparkSession,
            [
                partial(table.append, version, rows)
                for table, rows in rows_by_table.items()
            ],
        )
        aggregations = {
            "n_accepted": "count_if(reason IS NULL)",
            "n_rejected": "count(reason)",
            "first_date": f"min({DAY}) FILTER (WHERE reason IS NULL)",
            "last_date": f"max({DAY}) FILTER (WHERE reason IS NULL)",
        }
        log_entries = uploads.join(
            parsed_lines.groupBy("upload_id").agg(*aliased_columns(aggregations)),
            "upload_id",
            "left",
        )
        self.load_log.append(
            version, log_entries.fillna(0, ["n_accepted", "n_rejected"])
        )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each uploaded CSV file exactly once as it arrives, and return the load log."""
    folder = resolve_output_folder(spark, output_dir)
    tables = UploadTables(spark, folder)
    run_foreach_batch(
        stream_table(spark, data_dir, "csv_uploads", UPLOAD_TYPES, pace),
        tables.load,
        folder,
        pace,
    )
    return tables.load_log.read()


def watch_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest each CSV file that arrives in `csv_dir` exactly once, and return the load log.

    Each file is read in input splits and identified by a hash of its path.
    """
    tables = UploadTables(spark, output_dir)
    upload_id = {"upload_id": "xxhash64(file_name)"}

    def load_batch(version: int, batch: DataFrame) -> None:
        text_lines = csv_files.materialize_text_lines(batch)
        uploads = text_lines.select("file_name").distinct()
        lines = csv_files.extract_data_lines(text_lines)
        tables.load_lines(
            version,
            with_expressions(uploads, upload_id),
            with_expressions(lines, upload_id),
        )

    run_foreach_batch(
        csv_files.read_text_splits(create_file_stream_reader(spark, pace), csv_dir),
        load_batch,
        output_dir,
        pace,
    )
    return tables.load_log.read()


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the feed's latest reading per asset and day. Messages missing either key go to `quarantine`.

    The table resolves each key to its highest message number on read, so merging a batch needs no table scan.
    """
    folder = resolve_output_folder(spark, output_dir)
    types = READING_TYPES | {"message_no": "bigint"}
    readings = KeyedTable(
        spark, join_path(folder, "panel"), types, ASSET_DAY, newest_by="message_no"
    )
    quarantine = KeyedTable(
        spark, join_path(folder, "quarantine"), FEED_TYPES, ["message_no"]
    )

    def upsert_batch(version: int, messages: DataFrame) -> None:
        has_keys = all_not_null(ASSET_DAY)
        latest_readings = get_latest_per_key(
            nullify_non_finite(messages.filter(has_keys)), ASSET_DAY, ["message_no"]
        )
        rows_by_table = {
            readings: latest_readings,
            quarantine: messages.filter(f"NOT {has_keys}").distinct(),
        }
        run_concurrently(
            spark,
            [
                partial(table.merge, version, rows)
                for table, rows in rows_by_table.items()
            ],
        )

    run_foreach_batch(stream_feed(spark, data_dir, pace), upsert_batch, folder, pace)
    return readings.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count invalid, late and mislabelled messages per arrival date, ignoring duplicates.

    Messages can be redelivered at any time, so streaming deduplication state would grow without bound.
    Check results are stored in a table instead, and each micro-batch recomputes only the dates it affects.
    """
    folder = resolve_output_folder(spark, output_dir)
    date_key = {"received_date": "date"}
    check_result_types = (
        date_key | {"message_no": "bigint"} | dict.fromkeys(_FEED_CHECKS, "boolean")
    )
    check_results = AppendTable(
        spark,
        join_path(folder, "checked_messages"),
        check_result_types,
        Layout(*date_key, *date_key),
    )
    daily_counts = KeyedTable(
        spark,
        join_path(folder, "daily_counts"),
        date_key | dict.fromkeys(_FEED_CHECKS, "bigint"),
        list(date_key),
    )

    def update_daily_counts(version: int, messages: DataFrame) -> None:
        batch_results = with_expressions(
            messages, {"received_date": "CAST(received_at AS DATE)"} | _FEED_CHECKS
        )
        check_results.append(version, batch_results)
        affected_dates = check_results.added_by(version).select(*date_key).distinct()
        affected_results = check_results.read(near=affected_dates).join(
            affected_dates, list(date_key), "left_semi"
        )
        aggregations = {name: f"count_if({name})" for name in _FEED_CHECKS}
        daily_counts.merge(
            version,
            affected_results.distinct()
            .groupBy(*date_key)
            .agg(*aliased_columns(aggregations)),
        )

    run_foreach_batch(
        stream_feed(spark, data_dir, pace), update_daily_counts, folder, pace
    )
    return daily_counts.read()
