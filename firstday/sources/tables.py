"""Input table readers with schema validation."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstday.schema import CORRECTION_TYPES, FILE_TYPES, READING_TYPES
from firstday.session import run_concurrently
from firstday.sources.files import join_path


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""

    def __init__(self, source: str, errors: list[str]):
        super().__init__(f"{source} does not match its schema: {'; '.join(errors)}")


def require_columns(df: DataFrame, types: Mapping[str, str], source: str) -> DataFrame:
    """Return `df` if it has the required columns and types; otherwise raise SchemaError listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(source, errors)
    return df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, either a single Parquet file or a folder of them."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table from `data_dir` and validate the columns listed in `types`."""
    return require_columns(
        spark.read.parquet(table_path(data_dir, name)), types or {}, name
    )


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training data."""
    return read_table(spark, data_dir, "readings_train", FILE_TYPES)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw test data."""
    return read_table(spark, data_dir, "readings_test", FILE_TYPES)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained corrections for misdated event flags in the training data."""
    return read_table(spark, data_dir, "flag_corrections", CORRECTION_TYPES)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages delivered by the reading feed so far."""
    return read_table(
        spark, data_dir, "reading_feed", {"message_no": "bigint"} | READING_TYPES
    )


@dataclass(frozen=True)
class Inputs:
    """The three raw input tables required by every forecast."""

    train: DataFrame
    test: DataFrame
    corrections: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        readers = (read_train, read_test, read_corrections)
        return cls(
            *run_concurrently(
                spark, [partial(reader, spark, data_dir) for reader in readers]
            )
        )
