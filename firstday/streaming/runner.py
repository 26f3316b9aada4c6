"""Helpers for reading a table as a file stream and processing its micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from firstday.schema import FEED_TYPES, to_ddl
from firstday.sources.files import join_path, is_folder
from firstday.sources.tables import table_path


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an `interval`, such as "1 minute", the query processes available data and stops."""

    files_per_batch: int = 4_096
    interval: str | None = None


AVAILABLE_NOW = Pace()


def create_file_stream_reader(spark: SparkSession, trigger: Pace) -> DataStreamReader:
    """Create a file stream reader.

    Overrides `maxFileAge`, because by default Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    column_types: dict[str, str],
    trigger: Pace,
) -> DataFrame:
    """Stream the Parquet files of a table in `data_dir` with the given schema."""
    path = table_path(data_dir, name)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    source_path = path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    return (
        create_file_stream_reader(spark, trigger)
        .schema(to_ddl(column_types))
        .parquet(source_path)
    )


def stream_feed(spark: SparkSession, data_dir: str, trigger: Pace) -> DataFrame:
    """Stream messages from the reading feed."""
    return stream_table(spark, data_dir, "reading_feed", FEED_TYPES, trigger)


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    folder: str,
    trigger: Pace,
    output_mode: str = "append",
) -> None:
    """Call `process_batch(version, batch_df)` for each micro-batch, with versions starting at 1.

    On restart, Spark replays the unfinished batch with the same rows and version. Callbacks
    write to versioned tables, so each batch is applied exactly once.
    """
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_id + 1, batch_df))
        .option("checkpointLocation", join_path(folder, "checkpoint"))
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
