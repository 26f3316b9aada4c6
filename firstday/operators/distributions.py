"""Aggregations for distribution plots: histograms, kernel density estimates and 2D bin counts.

Each scans its input twice: first to compute the range or bandwidth, then to compute the counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from firstday.functions.expressions import (
    all_not_null,
    lookup_expr,
    aliased_columns,
    quoted,
    unpivot_expr,
    text,
    with_expressions,
    with_wide_projection,
)
from firstday.functions.scalars import double, normal_density
from firstday.operators.quantiles import exact_quantiles
from firstday.sources.reports import create_report_table

MAX_BINS = 50
CURVE_POINTS = 100

# Number of bandwidths by which a density curve extends beyond the data range.
CURVE_MARGIN = 3

# Bucket width, in bandwidths, for approximate density curves. Replacing a value with its bucket mean changes
# its contribution by under 0.1% up to ten bandwidths away, beyond which the contribution is negligible.
MERGE_WIDTH = 1 / 128


@dataclass(frozen=True)
class Bins:
    """Equal-width bins from `low` to `high`. The last bin includes `high`."""

    low: float = 0.0
    high: float = 0.0
    count: int = 1

    def number(self, value: str) -> str:
        """Return a SQL expression for the bin index of a non-null value."""
        if self.low == self.high:
            return "0"
        scaled = f"{self.count}D * ({value} - {double(self.low)}) / {double(self.high - self.low)}"
        return f"CAST(least(floor({scaled}), {self.count - 1}) AS INT)"

    def lower_edge(self, bin_index: str) -> str:
        return f"({double(self.low)} + ({bin_index}) * {double(self.high - self.low)} / {self.count})"


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(unpivot_expr(columns)).filter("value IS NOT NULL")


def _lookup_by_column(
    expressions: Mapping[str, str], key_column: str = "column_name"
) -> str:
    return lookup_expr(
        key_column, {text(column): sql for column, sql in expressions.items()}
    )


def freedman_diaconis_bins(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[Bins, int]]:
    """Return each column's bins and non-null count n.

    The bin width is about 2 * IQR / n^(1/3). Falls back to sqrt(n) bins when the IQR is zero.
    """
    quartiles_df = exact_quantiles(
        _unpivot(df, columns), ["column_name"], "value", {"q1": 0.25, "q3": 0.75}
    )
    bins_by_column = dict.fromkeys(columns, (Bins(), 0))
    for column, n, low, high, q1, q3 in quartiles_df.collect():
        width = 2 * (q3 - q1) / n ** (1 / 3)
        n_bins = (
            math.ceil(min((high - low) / width, MAX_BINS))
            if width
            else min(math.isqrt(n), MAX_BINS)
        )
        bins_by_column[column] = Bins(low, high, n_bins if low < high else 1), n
    return bins_by_column


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins_by_column: dict[str, tuple[Bins, int]] | None = None,
) -> DataFrame:
    """Compute a density histogram, including empty bins, for each column with non-null values.

    Pass `bins_by_column` to reuse precomputed bins.
    """
    bins_by_column = bins_by_column or freedman_diaconis_bins(df, columns)
    all_bins = [
        (column, bin_index, n)
        for column, (bins, n) in bins_by_column.items()
        if n
        for bin_index in range(bins.count)
    ]
    bin_index_expr = _lookup_by_column(
        {column: bins.number("value") for column, (bins, _) in bins_by_column.items()}
    )
    counts_df = (
        _unpivot(df, columns)
        .groupBy("column_name", *aliased_columns({"bin_no": bin_index_expr}))
        .count()
    )
    low, high = (
        _lookup_by_column(
            {
                column: bins.lower_edge(bin_index)
                for column, (bins, _) in bins_by_column.items()
            }
        )
        for bin_index in ("bin_no", "bin_no + 1")
    )
    width = _lookup_by_column(
        {
            column: double((bins.high - bins.low) / bins.count)
            for column, (bins, _) in bins_by_column.items()
        }
    )
    return (
        create_report_table(
            df.sparkSession, all_bins, "column_name string, bin_no int, n_values bigint"
        )
        .join(counts_df, ["column_name", "bin_no"], "left")
        .selectExpr(
            "column_name",
            "bin_no",
            f"{low} AS bin_low",
            f"{high} AS bin_high",
            "coalesce(count, 0) AS n_rows",
            f"try_divide(coalesce(count, 0), n_values * {width}) AS density",
        )
    )


def cell_counts(
    df: DataFrame, panels: Mapping[tuple[str, str], tuple[Bins, Bins]]
) -> DataFrame:
    """Count rows per grid cell for each column pair in a single pass, skipping nulls and empty cells.

    Returns `x_column`, `y_column`, `x_bin`, `y_bin`, the cell's lower edges `x_low` and `y_low`, and `n_rows`.
    """
    axes = list(
        dict.fromkeys(
            axis for names, grid in panels.items() for axis in zip(names, grid)
        )
    )
    bin_indices_sql = ", ".join(
        f"nvl2({quoted(name)}, {bins.number(quoted(name))}, NULL)"
        for name, bins in axes
    )
    axis_pairs_sql = ", ".join(
        "({} AS x, {} AS y)".format(*map(axes.index, zip(*panel)))
        for panel in panels.items()
    )
    counts_df = (
        with_wide_projection(df, {"_bins": f"array({bin_indices_sql})"})
        .selectExpr(
            "_bins",
            f"inline(CAST(array({axis_pairs_sql}) AS ARRAY<STRUCT<x: INT, y: INT>>))",
        )
        .groupBy("x", "y", *aliased_columns({"x_bin": "_bins[x]", "y_bin": "_bins[y]"}))
        .count()
    )
    axis_specs_sql = ", ".join(
        f"({text(name)}, {double(bins.low)}, {double(bins.high)}, {bins.count})"
        for name, bins in axes
    )
    axis_specs_sql = f"CAST(array({axis_specs_sql}) AS ARRAY<STRUCT<name: STRING, low: DOUBLE, high: DOUBLE, n: INT>>)"
    return with_expressions(
        counts_df.dropna(), {axis: f"{axis_specs_sql}[{axis}]" for axis in "xy"}
    ).selectExpr(
        *(f"{axis}.name AS {axis}_column" for axis in "xy"),
        *(f"{axis}_bin" for axis in "xy"),
        *(
            f"{axis}.low + {axis}_bin * ({axis}.high - {axis}.low) / {axis}.n AS {axis}_low"
            for axis in "xy"
        ),
        "count AS n_rows",
    )


def pair_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pair plot cell counts for every ordered pair of `columns`, excluding rows with a null in any of them."""
    non_null_df = df.filter(all_not_null(columns))
    bins_by_column = freedman_diaconis_bins(non_null_df, columns)
    panels = {
        (x, y): (bins_by_column[x][0], bins_by_column[y][0])
        for x, y in product(columns, columns)
    }
    return cell_counts(non_null_df, panels).drop("x_low", "y_low")


def grid_counts(
    df: DataFrame, pairs: Sequence[tuple[str, str]], n_bins: int = MAX_BINS
) -> DataFrame:
    """Compute `cell_counts` for binned scatter plots. Each grid spans the rows where both columns are non-null."""
    min_max_exprs = (
        f"coalesce({agg_func}({quoted(name)}) FILTER (WHERE {all_not_null(pair)}), 0D)"
        for pair in pairs
        for name in pair
        for agg_func in ("min", "max")
    )
    bounds = iter(df.selectExpr("count(*)", *min_max_exprs).first()[1:])
    return cell_counts(
        df,
        {
            pair: tuple(Bins(next(bounds), next(bounds), n_bins) for _ in pair)
            for pair in pairs
        },
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], *, exact: bool = True
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each non-constant column, using Scott's rule for the bandwidth.

    Duplicate values are aggregated into weights before the kernel is evaluated. With `exact=False`, nearby
    values are also bucketed together, which brings the cost close to that of a histogram.
    """
    values_df = _unpivot(df, columns)
    stats_exprs = {
        "n": "count(*)",
        "low": "min(value)",
        "high": "max(value)",
        "deviation": "stddev_samp(value)",
    }
    curve_param_exprs = dict.fromkeys(columns, "CAST(NULL AS ARRAY<DOUBLE>)")
    for column, n, low, high, stddev in (
        values_df.groupBy("column_name").agg(*aliased_columns(stats_exprs)).collect()
    ):
        if low < high:
            bandwidth = stddev * n ** (-1 / 5)
            curve_params = (
                bandwidth,
                low - CURVE_MARGIN * bandwidth,
                high + CURVE_MARGIN * bandwidth,
            )
            curve_param_exprs[column] = f"array({', '.join(map(double, curve_params))})"
    bandwidth, start, stop = (
        f"{_lookup_by_column(curve_param_exprs)}[{index}]" for index in range(3)
    )

    bucket_expr = (
        "value"
        if exact
        else f"floor((value - {start}) / ({bandwidth} * {double(MERGE_WIDTH)}))"
    )
    weighted_df = (
        values_df.filter(f"{bandwidth} IS NOT NULL")
        .groupBy("column_name", *aliased_columns({"alike": bucket_expr}))
        .agg(
            *aliased_columns(
                {
                    "weight": "count(*)",
                    "center": "min(value)" if exact else "avg(value)",
                }
            )
        )
    )
    points_df = with_expressions(
        weighted_df.selectExpr(
            "*", f"explode(sequence(0, {CURVE_POINTS - 1})) AS point_no"
        ),
        {
            "x": f"{start} + point_no * ({stop} - {start}) / {CURVE_POINTS - 1}",
            "bandwidth": bandwidth,
        },
    )
    density_expr = (
        f"sum(weight * {normal_density('x', 'center', 'bandwidth')}) / sum(weight)"
    )
    return points_df.groupBy("column_name", "point_no", "x", "bandwidth").agg(
        *aliased_columns({"density": density_expr})
    )
