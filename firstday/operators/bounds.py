"""Range bucketing against a short, sorted list of boundary keys embedded in the query plan.

The bounds pass through the driver as JSON strings, which round-trip any column type losslessly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstday.functions.expressions import (
    column_list_sql,
    text,
    with_expressions,
    with_pushdown_barrier,
)

BOUND_INDEX_COL = "_below"

_LOSSLESS_JSON_OPTIONS = "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


def serialize_bounds(keys_expr: str) -> str:
    """Return SQL that sorts an array of key structs and serializes each one to JSON for `search_bounds`."""
    return f"transform(sort_array({keys_expr}), _bound -> to_json(_bound, {_LOSSLESS_JSON_OPTIONS}))"


def search_bounds(
    df: DataFrame,
    keys: Sequence[str],
    bounds: Sequence[str],
    only: Column | None = None,
) -> DataFrame:
    """Add `BOUND_INDEX_COL`: the number of bounds strictly less than the row's key, or 0 for rows not matching `only`.

    Uses a binary search with one projection per level, which stays within whole-stage codegen. A filter on
    `BOUND_INDEX_COL` would be pushed down through every level and double in size at each, so pass the
    column through a generator first to block predicate pushdown.
    """
    row_key = F.expr(f"struct({column_list_sql(keys)})")
    schema_ddl = text(
        f"ARRAY<STRUCT<{StructType([df.schema[column] for column in keys]).toNullable().toDDL()}>>"
    )
    indexed_df = df.withColumns(
        {
            "_key": row_key if only is None else F.when(only, row_key),
            BOUND_INDEX_COL: F.lit(0),
        }
    )
    for level in reversed(range(len(bounds).bit_length())):
        midpoints = ",".join(bounds[2**level - 1 :: 2 * 2**level])
        midpoint = f"get(from_json({text(f'[{midpoints}]')}, {schema_ddl}, {_LOSSLESS_JSON_OPTIONS}), {BOUND_INDEX_COL})"
        indexed_df = with_expressions(
            indexed_df,
            {BOUND_INDEX_COL: f"2 * {BOUND_INDEX_COL} + IF(_key > {midpoint}, 1, 0)"},
        )
    return indexed_df.drop("_key")


def with_bucket_index(
    df: DataFrame,
    keys: Sequence[str],
    bounds: Sequence[str],
    output_col: str,
    only: Column | None = None,
) -> DataFrame:
    """Add the `search_bounds` index as `output_col`, behind a pushdown barrier so it is safe to filter and join on."""
    return with_pushdown_barrier(
        search_bounds(df, keys, bounds, only).drop(output_col),
        output_col,
        BOUND_INDEX_COL,
    ).drop(BOUND_INDEX_COL)
