"""Skew-resistant window operations on series of any length.

A window partitioned by entity processes each series in a single task, regardless of its length. This module
splits long series into slices of consecutive rows, evaluates windows per slice, and passes each slice the
state it needs from preceding slices. Results do not depend on the slice boundaries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import column_list_sql, quoted, with_expressions
from firstday.operators.bounds import (
    BOUND_INDEX_COL,
    with_bucket_index,
    search_bounds,
    serialize_bounds,
)
from firstday.session import get_shuffle_partitions

# Session config key and default for the minimum target number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.firstday.minSliceRows"
MIN_SLICE_ROWS = 16_384

# Slices per shuffle partition, and the maximum number of split points sent to tasks.
SLICES_PER_PARTITION = 4
MAX_SLICES = 65_536

# Split points are chosen from a hash-based sample of row keys, with about this many samples per slice.
SAMPLES_PER_SLICE = 256

SLICE = "_slice"


@dataclass(frozen=True)
class Series:
    """The partition column and ordering columns of a series. Together they uniquely identify a row."""

    entity: str
    order: tuple[str, ...]
    lag_cuts: "Cuts | None" = None

    def cut_for_lags(self, rows: DataFrame, max_lag: int) -> "Series":
        """Return a copy with precomputed slice boundaries, reusable for lags up to `max_lag` on the same rows."""
        return replace(
            self,
            lag_cuts=replace(find_cuts(rows, self, overlap=max_lag), overlap=max_lag),
        )

    @property
    def key(self) -> tuple[str, ...]:
        return (self.entity, *self.order)

    def window(
        self, *, sliced: bool = False, descending: bool = False, frame: str = ""
    ) -> str:
        """Build the OVER clause, partitioned by entity and, if `sliced`, by slice."""
        partition_by = column_list_sql(
            [self.entity, SLICE] if sliced else [self.entity]
        )
        order_by = ", ".join(
            quoted(name) + (" DESC" if descending else "") for name in self.order
        )
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"


@dataclass(frozen=True)
class Cuts:
    """The entities whose series are split and the sorted upper bounds of their slices. Falsy if none are split."""

    series: Series
    entities: Sequence = ()
    bounds: Sequence[str] = ()
    overlap: int = 0

    def __bool__(self) -> bool:
        return bool(self.entities)

    @property
    def is_cut(self) -> Column:
        return F.col(quoted(self.series.entity)).isin(list(self.entities))

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add the SLICE index column, which increments at each boundary within a series."""
        return with_bucket_index(
            rows, self.series.key, self.bounds, SLICE, only=self.is_cut
        )


def find_cuts(
    rows: DataFrame, series: Series, *, overlap: int = 0, longest: int | None = None
) -> Cuts:
    """Compute slice boundaries for series that are long enough to cause task skew.

    With `overlap`, each boundary is paired with a second one at least that many rows earlier.
    Pass the maximum series length as `longest`, if known, to skip sampling when all series are short.
    """
    spark = rows.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    if longest is not None and longest <= 2 * min_slice_rows:
        return Cuts(series)
    max_slices = min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)
    samples_per_slice = max(min(SAMPLES_PER_SLICE, min_slice_rows), 2 * overlap)

    sample_interval = math.ceil(min_slice_rows / samples_per_slice)
    samples_df = _sample_keys(rows, series, sample_interval).persist()
    try:
        sample_counts_df = samples_df.groupBy(quoted(series.entity)).count()
        total_samples, max_series_samples = sample_counts_df.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
        # Scale the sampling interval with table size to limit the number of split points and samples to sort.
        scale_factor = max(
            1, math.ceil(total_samples / (samples_per_slice * max_slices))
        )
        if max_series_samples <= 2 * samples_per_slice * scale_factor:
            return Cuts(series)
        return _select_slice_bounds(
            _sample_keys(samples_df, series, sample_interval * scale_factor),
            series,
            samples_per_slice,
            overlap,
        )
    finally:
        samples_df.unpersist()


def _sample_keys(rows: DataFrame, series: Series, sample_interval: int) -> DataFrame:
    return rows.select(*map(quoted, series.key)).filter(
        f"pmod(xxhash64({column_list_sql(series.key)}), {sample_interval}) = 0"
    )


def _select_slice_bounds(
    samples_df: DataFrame, series: Series, n: int, overlap: int
) -> Cuts:
    key_expr = f"struct({column_list_sql(series.key)})"
    bounds_expr = (
        f"array(lag({key_expr}, {overlap}) {series.window()}, {key_expr})"
        if overlap
        else f"array({key_expr})"
    )
    entities, bounds = (
        samples_df.selectExpr(
            quoted(series.entity),
            f"row_number() {series.window()} AS _n",
            f"{bounds_expr} AS _bounds",
        )
        .filter(f"pmod(_n, {n}) = 0")
        .selectExpr(
            f"collect_set({quoted(series.entity)})",
            serialize_bounds("flatten(collect_list(_bounds))"),
        )
        .first()
    )
    return Cuts(series, entities, bounds)


def with_lags(
    rows: DataFrame, series: Series, lags: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add a lag column for each `name: (column, k)`, holding the value k rows earlier in the same series.

    Uses a single shuffle. The last rows of each slice are replicated into the next slice to provide its lookback.
    """
    cuts = series.lag_cuts
    max_lag = max(k for _, k in lags.values())
    if cuts is None or cuts.overlap < max_lag:
        cuts = find_cuts(rows, series, overlap=max_lag)
    window = series.window(sliced=bool(cuts))
    lag_exprs = {
        name: f"lag({quoted(column)}, {k}) {window}"
        for name, (column, k) in lags.items()
    }
    if not cuts:
        return with_expressions(rows, lag_exprs)
    # Boundaries come in pairs, so an odd boundary index identifies a row in the overlap between two slices.
    slice_index = f"shiftright({BOUND_INDEX_COL}, 1)"
    explode_expr = f"posexplode(IF(({BOUND_INDEX_COL} & 1) = 0, array({slice_index}), array({slice_index}, {slice_index} + 1))) AS (_lent, {SLICE})"
    replicated_df = search_bounds(
        rows, series.key, cuts.bounds, cuts.is_cut
    ).selectExpr("*", explode_expr)
    return (
        with_expressions(replicated_df, lag_exprs)
        .filter("_lent = 0")
        .drop(BOUND_INDEX_COL, SLICE, "_lent")
    )


def get_last_rows(rows: DataFrame, series: Series, n_rows: int) -> DataFrame:
    """Return the last `n_rows` rows of each series, numbered by `steps_back` (1 is the latest).

    Spark also applies the window group limit before the shuffle, so long series do not need slicing here.
    """
    ranked_df = with_expressions(
        rows, {"steps_back": f"row_number() {series.window(descending=True)}"}
    )
    return ranked_df.filter(f"steps_back <= {n_rows}")


def with_running_max(
    rows: DataFrame, series: Series, column: str, name: str
) -> DataFrame:
    """Add the running maximum of `column` within each series."""
    cuts = find_cuts(rows, series)
    max_expr = f"max({quoted(column)})"
    window_exprs = {
        name: f"{max_expr} {series.window(sliced=bool(cuts), frame='ROWS UNBOUNDED PRECEDING')}"
    }
    return _apply_sliced_window(
        rows,
        cuts,
        window_exprs,
        max_expr,
        "max",
        {name: f"greatest({quoted(name)}, _carry)"},
    )


def with_position(
    rows: DataFrame, series: Series, name: str, longest: int | None = None
) -> DataFrame:
    """Add a zero-based row number within each series."""
    cuts = find_cuts(rows, series, longest=longest)
    window_exprs = {
        name: f"CAST(row_number() {series.window(sliced=bool(cuts))} AS BIGINT) - 1"
    }
    return _apply_sliced_window(
        rows,
        cuts,
        window_exprs,
        "count(*)",
        "sum",
        {name: f"{quoted(name)} + coalesce(_carry, 0)"},
    )


def _apply_sliced_window(
    rows: DataFrame,
    cuts: Cuts,
    within: Mapping[str, str],
    slice_agg_expr: str,
    merge_func: str,
    adjustment_exprs: Mapping[str, str],
) -> DataFrame:
    """Evaluate the `within` window expressions per slice, then adjust by `_carry`, an aggregate of preceding slices."""
    if not cuts:
        return with_expressions(rows, within)
    entity_column = quoted(cuts.series.entity)
    preceding_window = f"PARTITION BY {entity_column} ORDER BY {SLICE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sliced_df = cuts.numbered(rows)
    prefix_aggs_df = (
        sliced_df.filter(cuts.is_cut)
        .groupBy(entity_column, SLICE)
        .agg(F.expr(f"{slice_agg_expr} AS _own"))
        .selectExpr(
            entity_column,
            SLICE,
            f"{merge_func}(_own) OVER ({preceding_window}) AS _carry",
        )
    )
    # Each split point yields at most two slices, so the broadcast size is bounded by MAX_SLICES, not by data volume.
    joined_df = with_expressions(sliced_df, within).join(
        F.broadcast(prefix_aggs_df), [cuts.series.entity, SLICE], "left"
    )
    return with_expressions(joined_df, adjustment_exprs).drop(SLICE, "_carry")
