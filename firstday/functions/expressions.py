"""Helpers for building SQL expression strings and applying them to DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list_sql(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build columns for `select` or `agg` from a mapping of aliases to SQL expressions."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_wide_projection(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like `with_expressions`, but bypass whole-stage codegen, making wide projections several times faster.

    Whole-stage codegen would compile the projection into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Adding a higher-order function makes Spark split the projection into small methods.
    """
    name, sql = next(iter(expressions.items()))
    return with_expressions(
        df,
        {
            **expressions,
            name: f"IF(exists(array(true), always -> always), {sql}, NULL)",
        },
    )


def with_pushdown_barrier(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column and block predicate pushdown for filters that reference it.

    Spark pushes a filter below the projections it depends on by inlining their expressions, which can evaluate
    expensive ones many times. It does not push a filter below the generator that produces its column.
    """
    return df.selectExpr("*", f"explode(array({sql})) AS {quoted(name)}")


def all_not_null(names: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) + ")"


def is_in(value: str, numbers: Iterable[int]) -> str:
    """Build an IN predicate over the given integers."""
    return f"({value} IN ({', '.join(map(str, sorted(numbers)))}))"


def lookup_expr(value: str, mapping: Mapping[object, object]) -> str:
    """Build a CASE expression that looks up the value in a small mapping of SQL literals; null if unmatched."""
    return f"(CASE {value} {' '.join(f'WHEN {key} THEN {result}' for key, result in mapping.items())} END)"


def as_double_array(names: Iterable[str]) -> str:
    """Combine numeric columns into an array of doubles."""
    return f"array({', '.join(f'CAST({quoted(name)} AS DOUBLE)' for name in names)})"


def unpivot_expr(names: Iterable[str]) -> str:
    """Build a generator that unpivots columns into `(column_name, value)` rows, casting values to double."""
    pairs = [f"{text(name)}, CAST({quoted(name)} AS DOUBLE)" for name in names]
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_name, value)"
