"""Apply manually maintained corrections to a DataFrame.

Corrections are first reduced to one row per join key, so duplicate keys on either side never cause
join fan-out. Correction tables grow with the data, so they are broadcast only when small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstday.functions.expressions import (
    all_not_null,
    aliased_columns,
    quoted,
    text,
    with_expressions,
    with_wide_projection,
)
from firstday.functions.scalars import finite
from firstday.schema import ASSET_DAY, EVENT_FLAG, FORECAST_JOB_TYPE, JOB_TYPE
from firstday.sources.workspace import prepare_lookup


def explode_corrections(
    corrections_df: DataFrame, keys: Sequence[str] = ASSET_DAY
) -> DataFrame:
    """Expand each correction into two rows: the date to clear (`sets_flag` false) and the date to flag (true)."""
    entity_column, date_column = map(quoted, keys)
    stack_expr = (
        f"stack(2, date_from, false, date_to, true) AS ({date_column}, sets_flag)"
    )
    return corrections_df.selectExpr("correction_no", entity_column, stack_expr)


def relocate_flags(
    df: DataFrame,
    corrections_df: DataFrame,
    *,
    keys: Sequence[str] = ASSET_DAY,
    flag_column: str = EVENT_FLAG,
    type_column: str = JOB_TYPE,
    event_type: int = FORECAST_JOB_TYPE,
) -> DataFrame:
    """Move event flags from `date_from` to `date_to`, as if applying corrections in ascending `correction_no` order.

    Setting a flag also sets the event type; clearing a flag never reverts it. Adds a boolean `changed` column.
    """
    agg_exprs = {
        "_flag": "CAST(max(struct(correction_no, sets_flag)).sets_flag AS INT)",
        "_typed": "bool_or(sets_flag)",
    }
    updates_df = (
        explode_corrections(corrections_df, keys)
        .filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*aliased_columns(agg_exprs))
    )
    old_flag = quoted(flag_column)
    old_type = quoted(type_column)
    new_flag = f"coalesce(_flag, {old_flag})"
    new_type = f"IF(_typed, {event_type}, {old_type})"
    update_exprs = {
        flag_column: new_flag,
        type_column: new_type,
        "changed": f"NOT ({new_flag} <=> {old_flag} AND {new_type} <=> {old_type})",
    }
    return with_expressions(
        df.join(prepare_lookup(updates_df), list(keys), "left"), update_exprs
    ).drop(*agg_exprs)


def patch_cells(
    df: DataFrame, patches_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite cells from `(patch_no, *keys, column_name, new_value)` rows, using the highest `patch_no` per cell.

    A null `new_value` sets the cell to null. Patches that target other columns, or whose value cannot be cast
    losslessly to the column's type, are ignored. Adds `n_patched`, the number of cells written in each row.
    """
    dtypes = dict(df.dtypes)
    cast_checks_sql = " ".join(
        f"WHEN {text(name)} THEN try_cast(new_value AS {dtypes[name]}) <=> new_value"
        for name in columns
    )
    valid_patches_df = with_expressions(
        patches_df, {"new_value": finite("new_value")}
    ).filter(f"{all_not_null(keys)} AND CASE column_name {cast_checks_sql} END")
    latest_patches_df = valid_patches_df.groupBy(*keys, "column_name").agg(
        *aliased_columns({"new_value": "max_by(new_value, patch_no)"})
    )
    # Each join key has at most one entry per column.
    patch_map_expr = "map_from_entries(collect_list((column_name, new_value)))"
    patch_maps_df = latest_patches_df.groupBy(*keys).agg(
        *aliased_columns({"_patch": patch_map_expr})
    )
    update_exprs = {"n_patched": "IF(_patch IS NULL, 0, size(_patch))"} | {
        name: f"IF(map_contains_key(_patch, {text(name)}), CAST(_patch[{text(name)}] AS {dtypes[name]}), {quoted(name)})"
        for name in columns
    }
    return with_wide_projection(
        df.join(prepare_lookup(patch_maps_df), list(keys), "left"), update_exprs
    ).drop("_patch")
