"""Exact quantiles per group, for groups of any size.

Spark's `percentile` collects all of a group's distinct values in one task. This module instead uses sketches to
iteratively narrow a bracket around each quantile until it contains a bounded number of distinct values. Only
those values are sorted; values outside the bracket are just counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firstday.functions.expressions import (
    all_not_null,
    column_list_sql,
    aliased_columns,
    quoted,
)
from firstday.sources.workspace import broadcast_if_small, materialize

# Maximum number of distinct values per bracket that a single task may have to sort.
MAX_SORTED_VALUES = 100_000

# A sketch splits a bracket into this many quantile intervals, with a rank error of at most a tenth of an
# interval. The next bracket spans fewer than _STEPS_KEPT intervals.
_STEPS = 1_000
_STEPS_KEPT = 5

_SUMMARY_AGGREGATES = {
    "n_values": "count(*)",
    "min_value": "min(_value)",
    "max_value": "max(_value)",
}


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, along with `n_values`, `min_value` and `max_value`.

    `quantiles` maps output column names to probabilities. Rows with a null key or value are skipped, and values
    must be finite. The input is scanned twice for groups of up to 20 million values, plus once for every
    additional factor of 200.
    """
    group_columns = [*map(quoted, keys)]
    counts_df = bracketed_counts(rows, keys, column, sorted(set(quantiles.values())))
    cumulative_df = counts_df.selectExpr(
        "*",
        f"sum(_count) OVER (PARTITION BY {column_list_sql(keys)}, _p ORDER BY _spot) AS _up_to",
    )
    return cumulative_df.groupBy(*group_columns, *_SUMMARY_AGGREGATES).agg(
        *aliased_columns(
            {name: _interpolation_expr(p) for name, p in quantiles.items()}
        )
    )


def bracketed_counts(
    rows: DataFrame, keys: Sequence[str], column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute the `_count` of each distinct value in the bracket, per group and probability `_p`.

    Values below and above the bracket are aggregated into one row per side.
    """
    group_columns = [*map(quoted, keys)]
    values_df = rows.filter(all_not_null([*keys, column])).selectExpr(
        *group_columns,
        f"CAST({quoted(column)} AS DOUBLE) AS _value",
        f"explode(array({', '.join(f'{p}D' for p in probabilities)})) AS _p",
    )
    brackets_df = _narrow_brackets(
        values_df.selectExpr("*", "double('-inf') AS _low", "double('inf') AS _high"),
        group_columns,
    )
    max_bracket_size = (
        (brackets_df.selectExpr("max(n_values)").first()[0] or 0) * _STEPS_KEPT / _STEPS
    )
    while max_bracket_size > MAX_SORTED_VALUES:
        brackets_df = _narrow_brackets(
            values_df.join(brackets_df, [*keys, "_p"]), group_columns
        )
        max_bracket_size *= _STEPS_KEPT / _STEPS

    bucket_expr = "CASE WHEN _value < _low THEN double('-inf') WHEN _value > _high THEN double('inf') ELSE _value END"
    # Keep the nearest value on each side of the bracket, since interpolation may still need it.
    agg_exprs = {
        "_count": "count(*)",
        "_nearest": "IF(_spot = double('inf'), min(_value), max(_value))",
    }
    bucketed_df = values_df.join(brackets_df, [*keys, "_p"]).selectExpr(
        "*", f"{bucket_expr} AS _spot"
    )
    return bucketed_df.groupBy(*group_columns, *_SUMMARY_AGGREGATES, "_p", "_spot").agg(
        *aliased_columns(agg_exprs)
    )


def _narrow_brackets(
    bracketed_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Narrow each bracket using a quantile sketch of the values strictly inside it."""
    in_bracket_value = "IF(_value > _low AND _value < _high, _value, NULL)"
    probabilities_sql = ", ".join(f"{step / _STEPS}D" for step in range(_STEPS + 1))
    sketch_exprs = {
        "_steps": f"percentile_approx({in_bracket_value}, array({probabilities_sql}), {10 * _STEPS})",
        "_share": f"try_divide(_p * (count(*) - 1) - count_if(_value <= _low), count({in_bracket_value}))",
    }
    step_expr = f"floor(least(greatest(_share, -1), 2) * {_STEPS})"
    bound_exprs = {
        "_low": f"coalesce(get(_steps, CAST(least({step_expr} - 1, {_STEPS}) AS INT)), _low)",
        "_high": f"coalesce(get(_steps, CAST(greatest({step_expr} + 2, 0) AS INT)), _high)",
    }
    sketches_df = bracketed_df.groupBy(*group_columns, "_p", "_low", "_high").agg(
        *aliased_columns(_SUMMARY_AGGREGATES | sketch_exprs)
    )
    # Sketches depend on merge order, so materialize the result to ensure retried tasks see the same brackets.
    return broadcast_if_small(
        materialize(
            sketches_df.select(
                *group_columns,
                "_p",
                *_SUMMARY_AGGREGATES,
                *aliased_columns(bound_exprs),
            )
        )
    )


def _interpolation_expr(p: float) -> str:
    position = f"({p}D * (n_values - 1))"
    lower, upper = (
        f"min(IF(_p = {p}D AND _up_to > {round_func}({position}), _nearest, NULL))"
        for round_func in ("floor", "ceil")
    )
    return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
