"""Output writers. Each output has its own subfolder, which is overwritten on rerun."""

from pyspark.sql import DataFrame

from firstday.sources.files import join_path


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_columns: str
) -> DataFrame:
    """Write the rows to `folder/name` as Parquet and read the table back."""
    path = join_path(folder, name)
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_columns))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_submission(forecasts: DataFrame, folder: str) -> DataFrame:
    """Write `id` and `target` to `folder/submission` as CSV with the header `Id,target` and read it back."""
    path = join_path(folder, "submission")
    forecasts.selectExpr("id AS Id", "target").write.mode("overwrite").csv(
        path, header=True
    )
    return forecasts.sparkSession.read.csv(
        path, schema="id bigint, target double", header=True, mode="FAILFAST"
    )
