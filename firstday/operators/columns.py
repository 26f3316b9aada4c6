"""Column-level cleaning, rescaling and encoding."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import quoted, with_expressions
from firstday.functions.scalars import finite, indicator, to_log_scale

MONTH_COLUMNS = tuple(f"month_{month}" for month in range(1, 13))

# Cardinality limit for one-hot encoding, since every encoded row stores one entry per category.
MAX_CATEGORIES = 100_000


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null. Spark would otherwise treat NaN as a large positive number."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return with_expressions(df, {name: finite(quoted(name)) for name in float_cols})


def with_log_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `log_<column>`, computed as ln(1 + column), for each column."""
    return with_expressions(
        df, {f"log_{column}": to_log_scale(quoted(column)) for column in columns}
    )


def with_month_indicators(df: DataFrame, date_col: str) -> DataFrame:
    """Add all twelve 0/1 month indicators, so that the feature set doesn't depend on which months occur."""
    month_expr = f"month({quoted(date_col)})"
    return with_expressions(
        df,
        {
            name: indicator(month_expr, month)
            for month, name in enumerate(MONTH_COLUMNS, 1)
        },
    )


def with_one_hot(
    df: DataFrame, column: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """One-hot encode a column over its distinct non-null values.

    Adds `slot`, the value's index in the sorted categories, and `indicators`, an array with a 1 at
    that index. A null value gets a null `slot` and an all-zero array.
    """
    distinct_df = df.select(quoted(column)).dropna().distinct()
    categories_table = distinct_df.limit(max_categories + 1).toArrow()
    if categories_table.num_rows > max_categories:
        raise ValueError(
            f"{column} has more than {max_categories} distinct values and cannot be one-hot encoded"
        )
    categories_df = df.sparkSession.createDataFrame(
        categories_table, distinct_df.schema
    )
    sorted_categories = categories_df.selectExpr(
        f"sort_array(collect_list({quoted(column)}))"
    ).scalar()
    indexed_df = df.withColumn(
        "slot",
        (F.array_position(sorted_categories, F.col(quoted(column))) - 1).cast("int"),
    )
    n_categories = categories_table.num_rows
    one_hot_expr = f"concat(array_repeat(0, slot), array(1), array_repeat(0, {n_categories - 1} - slot))"
    return with_expressions(
        indexed_df,
        {"indicators": f"coalesce({one_hot_expr}, array_repeat(0, {n_categories}))"},
    )
