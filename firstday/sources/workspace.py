"""The shared folder named by `spark.checkpoint.dir`, which outlives any executor."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstday.sources.files import join_path, resolve_hadoop_path

MAX_BROADCAST_ROWS = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="firstday-")
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the `chosen` output folder, defaulting to a new path under the shared folder."""
    return str(chosen) if chosen else _new_folder_path(spark)


def _new_folder_path(spark: SparkSession) -> str:
    return join_path(get_shared_folder(spark), f"firstday-{uuid.uuid4().hex}")


class Scratch:
    """A temporary subfolder of the shared folder for intermediate Parquet tables.

    It is deleted on leaving the `with` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._folder = _new_folder_path(spark)
        self._file_system, self._own = resolve_hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._own)
        self._file_system.deleteOnExit(self._own)

    def new_path(self) -> str:
        """Return a unique path in the scratch folder."""
        return join_path(self._folder, uuid.uuid4().hex)

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize the rows as a Parquet table in the scratch folder and read it back."""
        return write_new_table(rows, self.new_path(), **options)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.delete(self._own, True)
        self._file_system.cancelDeleteOnExit(self._own)


def write_new_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a Parquet table and read it back. The path must not already exist."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for wide tables that are read repeatedly and benefit from column pruning."""
    return Scratch(rows.sparkSession).store(rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is within MAX_BROADCAST_ROWS."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table with one row per key for a join against potentially skewed data.

    If it is too large to broadcast, both sides are shuffled and AQE splits the other side's skewed partitions.
    That optimization does not apply when an aggregate feeds the join directly, so the lookup is materialized first.
    """
    return broadcast_if_small(materialize(rows))
