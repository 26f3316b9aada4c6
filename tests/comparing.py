"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.fleet import TABLE_TYPES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _in_order(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in table.schema
        if field.name not in float_cols and not pa.types.is_list(field.type)
    ]
    rounded = {name: np.round(table[name].to_numpy(), 5) + 0.0 for name in float_cols}
    sort_keys = pa.table(
        {name: table[name] for name in exact_cols} | rounded
    ).append_column("_row", [np.arange(table.num_rows)])
    return table.take(
        sort_keys.sort_by([(name, "ascending") for name in [*exact_cols, *rounded]])[
            "_row"
        ]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match. Doubles may differ within `tolerance`; null and NaN are distinct."""
    actual, expected = (
        _in_order(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            pa.types.is_list(actual_col.type) or actual_col.type == expected_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance / 1000,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
