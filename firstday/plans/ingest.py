"""Ingest CSV readings and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from firstday.functions.expressions import with_expressions
from firstday.schema import CORRECTION_TYPES, FILE_TYPES, UPLOAD_TYPES, to_ddl
from firstday.sources import csv_files
from firstday.sources.reports import create_report_table
from firstday.sources.sinks import write_table
from firstday.sources.tables import Inputs, read_table, require_columns
from firstday.sources.workspace import resolve_output_folder


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_uploads", UPLOAD_TYPES)


def load_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse CSV lines, write them once to the typed `lines` table, and return the accepted readings.

    Valid rows go to the `verdict=accepted` partition. Rejected lines go to `verdict=quarantined` with their
    raw text and rejection reason.
    """
    partition_exprs = {"verdict": "IF(reason IS NULL, 'accepted', 'quarantined')"}
    stored = write_table(
        with_expressions(csv_files.parse_lines(lines), partition_exprs),
        output_dir,
        "lines",
        *partition_exprs,
    )
    return csv_files.get_accepted_rows(stored.filter("verdict = 'accepted'"))


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CSV files into the readings schema, matching each file's columns by name."""
    return load_lines(
        csv_files.explode_upload_lines(_read_uploads(spark, data_dir)),
        resolve_output_folder(spark, output_dir),
    )


def ingest_folder(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV file or a folder of CSV files into the readings schema, matching columns by name."""
    return load_lines(
        csv_files.read_csv_lines(spark, csv_path),
        resolve_output_folder(spark, output_dir),
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write malformed upload lines to the `quarantine` table with their location and rejection reason."""
    parsed = csv_files.parse_lines(
        csv_files.explode_upload_lines(_read_uploads(spark, data_dir))
    )
    return write_table(
        csv_files.get_rejected_lines(parsed),
        resolve_output_folder(spark, output_dir),
        "quarantine",
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types from its values to help detect schema drift."""
    return csv_files.infer_types(_read_uploads(spark, data_dir))


def load_inputs(
    spark: SparkSession, train: str, test: str, corrections: str | None, output_dir: str
) -> Inputs:
    """Load the forecast inputs and validate their schemas.

    Paths ending in `.parquet` are read as Parquet, all others as CSV. Malformed CSV readings are written to
    `train_quarantine` and `test_quarantine` under `output_dir`.
    """

    def load_readings(path: str, name: str) -> DataFrame:
        if _is_parquet_path(path):
            return require_columns(spark.read.parquet(path), FILE_TYPES, path)
        accepted, rejected = csv_files.read_csv_readings(spark, path)
        write_table(rejected, output_dir, f"{name}_quarantine")
        return accepted

    return Inputs(
        load_readings(train, "train"),
        load_readings(test, "test"),
        _read_corrections(spark, corrections),
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_corrections(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return create_report_table(spark, [], to_ddl(CORRECTION_TYPES))
    if _is_parquet_path(path):
        return require_columns(spark.read.parquet(path), CORRECTION_TYPES, path)
    return spark.read.csv(
        path,
        to_ddl(CORRECTION_TYPES),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
