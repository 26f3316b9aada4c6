"""Union, join and deduplication helpers for DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import (
    column_list_sql,
    aliased_columns,
    quoted,
    text,
)
from firstday.session import get_shuffle_partitions
from firstday.sources.workspace import prepare_lookup

# Number of wide rows one task can sort in memory. Below a tenth of this, a task is not worth its startup overhead.
SORTED_ROWS = 400_000

# Expected number of sampled rows for a key with SORTED_ROWS rows when sampling for hot keys.
_HOT_KEY_SAMPLES = 40


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_files(dfs_by_file: Mapping[int, DataFrame]) -> DataFrame:
    """Union DataFrames, tagging each row with its source `file_no`."""
    return union_all(
        df.selectExpr(f"{file_no} AS file_no", "*")
        for file_no, df in dfs_by_file.items()
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the highest version.

    Spark keeps one row per key in each task before the shuffle, so heavily duplicated keys do not cause skew.
    """
    order_by = ", ".join(f"{quoted(name)} DESC" for name in version_cols)
    ranked_df = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {column_list_sql(keys)} ORDER BY {order_by}) AS _age",
    )
    return ranked_df.filter("_age = 1").drop("_age")


def get_latest_per_key_sorted(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Like `get_latest_per_key`, but globally sorted by key, using one shuffle and one in-memory sort.

    The input is scanned more than once. Hot keys are deduplicated first to avoid partition skew. They are
    detected by random sampling, which does not affect the result.
    """
    n_rows = rows.count()
    sample_df = rows.selectExpr(f"struct({column_list_sql(keys)}) AS _key").sample(
        min(1.0, _HOT_KEY_SAMPLES / SORTED_ROWS), seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("_key")
        .count()
        .filter(f"count > {_HOT_KEY_SAMPLES // 4}")
        .select("_key")
    )
    if (
        n_rows > SORTED_ROWS
        and not (hot_keys_df := prepare_lookup(hot_keys_df)).isEmpty()
    ):
        is_hot_key = F.expr(f"struct({column_list_sql(keys)}) = _key")
        deduped_hot_df = get_latest_per_key(
            rows.join(hot_keys_df, is_hot_key, "left_semi"), keys, version_cols
        )
        rows = rows.join(hot_keys_df, is_hot_key, "left_anti").unionByName(
            deduped_hot_df
        )
    min_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(10 * n_rows / SORTED_ROWS),
    )
    n_partitions = max(1, min_partitions, math.ceil(n_rows / SORTED_ROWS))
    return get_latest_per_key(
        rows.repartitionByRange(n_partitions, *map(quoted, keys)), keys, version_cols
    )


def repeated(rows: DataFrame, count_col: str, run: int = 65_536) -> DataFrame:
    """Replicate each row `count_col` times. Counts must be at least 1.

    Large counts are split into chunks of at most `run` copies and repartitioned to avoid skew.
    """
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence(0, {quoted(count_col)} - 1, {run})) AS _done"
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *map(quoted, chunks_df.columns)
    )
    exploded_df = repartitioned_df.selectExpr(
        "*", f"explode(sequence(1, least({quoted(count_col)} - _done, {run}))) AS _copy"
    )
    return exploded_df.drop(count_col, "_done", "_copy")


def join_one_to_one(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join several tables one-to-one on `keys` in a single shuffle.

    A duplicate join key raises an error naming the table and the key when the result is evaluated.
    """
    value_cols = [
        name for df in tables.values() for name in df.columns if name not in keys
    ]
    if len(set(value_cols)) < len(value_cols):
        raise ValueError(
            f"the tables must not share columns beyond their keys: {value_cols}"
        )
    count_exprs = {
        f"_held_{index}": f"count_if(_table = {index})" for index in range(len(tables))
    }
    merged_df = (
        union_all(
            df.selectExpr("*", f"{index} AS _table")
            for index, df in enumerate(tables.values())
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                {name: f"max({quoted(name)})" for name in value_cols} | count_exprs
            )
        )
    )
    key_json = f"to_json(struct({column_list_sql(keys)}))"
    duplicate_checks = " ".join(
        f"WHEN {count_col} > 1 THEN raise_error(concat({text(f'{name} holds a row twice: ')}, {key_json}))"
        for name, count_col in zip(tables, count_exprs)
    )
    in_all_tables = " AND ".join(f"{count_col} = 1" for count_col in count_exprs)
    return merged_df.filter(f"CASE {duplicate_checks} ELSE {in_all_tables} END").drop(
        *count_exprs
    )


def with_share_of_total(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add each value as a percentage of the column total, or null if the total is zero."""
    total = rows.selectExpr(f"sum({quoted(column)})").scalar()
    return rows.withColumn(
        name, F.try_divide(F.expr(f"100D * {quoted(column)}"), total)
    )
