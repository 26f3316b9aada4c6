"""Balanced cross-validation folds. Assignment depends only on the row keys, never on partitioning.

Only the key columns are ranked to find the fold boundaries, so full rows are not shuffled. The input
is scanned several times, so pass a materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstday.functions.expressions import (
    is_in,
    column_list_sql,
    lookup_expr,
    quoted,
    with_expressions,
    with_pushdown_barrier,
)
from firstday.operators.bounds import with_bucket_index, serialize_bounds
from firstday.operators.series import Series, with_position

N_FOLDS = 5
SHUFFLE_SEED = 156


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Add `row_no`, a global zero-based row number.

    `order_by` must uniquely identify each row. `max_rows` is an optional upper bound on the input row count.
    """
    return _number_rows_per_group(_with_group_key(df, None), order_by, max_rows).drop(
        "_deck"
    )


def get_fold_boundaries(n_rows: int, n_folds: int = N_FOLDS) -> list[int]:
    """Return the start index of each fold after the first. The first `n_rows % n_folds` folds get one extra row."""
    fold_size, remainder = divmod(n_rows, n_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]


def with_contiguous_folds(
    df: DataFrame,
    order_by: Sequence[str],
    n_folds: int = N_FOLDS,
    within: str | None = None,
) -> DataFrame:
    """Add `fold`, assigning contiguous blocks of rows sorted by the unique key `order_by`.

    To stratify, set `within` to a low-cardinality integer column. Each of its groups is split independently.
    """
    keyed_df = _with_group_key(df, within)
    sort_key = ("_deck", *order_by)
    keys_df = keyed_df.select(*map(quoted, sort_key))
    group_sizes = dict(keys_df.groupBy("_deck").count().collect())
    if not group_sizes:
        return with_expressions(df, {"fold": "0"})
    fold_ends = {
        group: {start - 1 for start in get_fold_boundaries(size, n_folds)}
        for group, size in group_sizes.items()
    }
    is_fold_end = lookup_expr(
        "_deck",
        {group: is_in("row_no", indices) for group, indices in fold_ends.items()},
    )
    boundary_keys_df = _number_rows_per_group(
        keys_df, order_by, max(group_sizes.values())
    ).filter(is_fold_end)
    (bounds,) = boundary_keys_df.selectExpr(
        serialize_bounds(f"collect_list(struct({column_list_sql(sort_key)}))")
    ).first()
    # A row's fold index is the number of boundaries before it, minus those belonging to earlier groups.
    offsets = {
        group: sum(
            len(indices) for other, indices in fold_ends.items() if other < group
        )
        for group in group_sizes
    }
    bucketed_df = with_bucket_index(keyed_df, sort_key, bounds, "fold")
    return with_expressions(
        bucketed_df, {"fold": f"fold - {lookup_expr('_deck', offsets)}"}
    ).drop("_deck")


def with_shuffled_folds(
    df: DataFrame,
    keys: Sequence[str],
    n_folds: int = N_FOLDS,
    seed: int = SHUFFLE_SEED,
    within: str | None = None,
) -> DataFrame:
    """Add `fold`, assigning contiguous blocks of rows sorted by a seeded hash of their unique keys."""
    hashed_df = with_expressions(
        df, {"_draw": f"xxhash64({seed}L, {column_list_sql(keys)})"}
    )
    return with_contiguous_folds(hashed_df, ("_draw", *keys), n_folds, within).drop(
        "_draw"
    )


def _with_group_key(df: DataFrame, within: str | None) -> DataFrame:
    """Add `_deck`, the window partition key. A plain literal would trigger a Spark warning for every small table."""
    return with_pushdown_barrier(df, "_deck", quoted(within) if within else "0")


def _number_rows_per_group(
    keyed_df: DataFrame, order_by: Sequence[str], max_group_size: int | None
) -> DataFrame:
    return with_position(
        keyed_df, Series("_deck", tuple(order_by)), "row_no", max_group_size
    )
