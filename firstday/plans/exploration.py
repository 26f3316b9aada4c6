"""Exploratory data analysis of the events: summary tables for standard plots."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.functions.expressions import aliased_columns
from firstday.functions.scalars import is_finite
from firstday.operators.columns import with_log_columns
from firstday.operators.combine import union_all
from firstday.operators.correlation import correlation_matrix, get_top_correlated
from firstday.operators.distributions import (
    cell_counts,
    density_curves,
    freedman_diaconis_bins,
    grid_counts,
    histogram,
    pair_counts,
)
from firstday.operators.profiles import approx_quartiles
from firstday.operators.quantiles import exact_quantiles
from firstday.operators.series import with_lags
from firstday.plans.preparation import awaiting_forecast
from firstday.schema import (
    ASSET,
    CUTOFF,
    DAY,
    EVENT_FLAG,
    JOB_TYPE,
    READING_TYPES,
    VALUE_COLUMNS,
)
from firstday.session import run_concurrently
from firstday.sources.reports import create_report_table
from firstday.sources.sinks import write_table
from firstday.sources.tables import Inputs, read_train
from firstday.sources.workspace import (
    materialize,
    materialize_as_parquet,
    resolve_output_folder,
)

NUMERIC_COLUMNS = (ASSET, *VALUE_COLUMNS, *panel.DERIVED_COLUMNS)
TOP_COLUMNS = 20

# Columns for the distribution plots (a long-tailed column and its log), the scatter plot and the pair plot.
DISTRIBUTION_COLUMNS = ("var22", "log_var22")
SCATTER_COLUMNS = ("var7", "target")
PAIR_COLUMNS = ("target", "target_1")
DOUBLE_COLUMNS = tuple(
    name for name, dtype in READING_TYPES.items() if dtype == "double"
)


def _load_active_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.get_active_readings(Inputs.read(spark, data_dir))


def _load_train_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.build_wide_events(_load_active_readings(spark, data_dir)).filter(
        "split = 'train'"
    )


def _materialize_plot_events(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    events = with_log_columns(
        panel.events_with_previous(_load_active_readings(spark, data_dir)),
        panel.OTHER_LOGS,
    )
    return materialize(events.filter("split = 'train'").select(*columns))


def _build_scatter_grid(active: DataFrame) -> DataFrame:
    return grid_counts(active, [SCATTER_COLUMNS]).drop("x_column", "y_column")


def _get_top_correlated(train: DataFrame) -> DataFrame:
    return get_top_correlated(train, NUMERIC_COLUMNS, "target", TOP_COLUMNS)


def _compute_dense_correlations(train: DataFrame, top_df: DataFrame) -> DataFrame:
    columns = [row.column_name for row in top_df.collect()]
    return correlation_matrix(
        panel.with_label(train).filter("is_complete"), columns, pairwise=False
    ).drop("n_rows")


def correlation_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all numeric columns of the train events, using pairwise-complete rows."""
    return correlation_matrix(_load_train_events(spark, data_dir), NUMERIC_COLUMNS)


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 columns with the highest signed correlation with the target, including the target itself."""
    return _get_top_correlated(_load_train_events(spark, data_dir))


def correlation_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the top 20 columns, using the complete train events for every pair."""
    train = materialize_as_parquet(_load_train_events(spark, data_dir))
    return _compute_dense_correlations(train, _get_top_correlated(train))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of var22 and its log over the train events, with data-driven bin widths."""
    return histogram(
        _materialize_plot_events(spark, data_dir, DISTRIBUTION_COLUMNS),
        DISTRIBUTION_COLUMNS,
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of var22 and its log over the train events."""
    return density_curves(
        _materialize_plot_events(spark, data_dir, DISTRIBUTION_COLUMNS),
        DISTRIBUTION_COLUMNS,
    )


def pair_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair plot counts of output before and after maintenance for the train events."""
    return pair_counts(
        _materialize_plot_events(spark, data_dir, PAIR_COLUMNS), PAIR_COLUMNS
    )


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned scatter plot counts of var7 against the target over all active readings."""
    return _build_scatter_grid(_load_active_readings(spark, data_dir))


def approx_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density of positive daily output and its log over the whole training file."""
    productive = read_train(spark, data_dir).filter(
        f"target > 0 AND {is_finite('target')}"
    )
    return density_curves(
        with_log_columns(productive, ["target"]), ("target", "log_target"), exact=False
    )


def approx_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles used for feature scaling in a single pass over the train events."""
    events = panel.with_label(
        panel.build_event_features(_load_active_readings(spark, data_dir))
    )
    complete_train = events.filter("split = 'train' AND is_complete")
    return approx_quartiles(complete_train, panel.FEATURES).selectExpr(
        "column_name AS feature",
        "n_values AS n_rows",
        "q1",
        "median",
        "q3",
        "IF(q3 = q1, 1D, q3 - q1) AS divisor",
    )


def maintenance_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare output just before and after maintenance by job type, to identify the types worth forecasting."""
    readings = with_lags(
        _load_active_readings(spark, data_dir),
        panel.ASSET_SERIES,
        {"before": ("target", 1)},
    )
    jobs = readings.filter(
        f"{DAY} < DATE '{CUTOFF}' AND {EVENT_FLAG} = 1 AND {JOB_TYPE} IS NOT NULL AND target > 0 AND before > 0"
    )
    jobs = materialize(
        jobs.selectExpr(JOB_TYPE, ASSET, "before", "target", "target / before AS ratio")
    )
    aggregations = {
        "n_events": "count(*)",
        "n_assets": f"count(DISTINCT {ASSET})",
        "mean_before": "avg(before)",
        "mean_after": "avg(target)",
    }
    medians = exact_quantiles(jobs, [JOB_TYPE], "ratio", {"median_ratio": 0.5})
    stats_by_type = jobs.groupBy(JOB_TYPE).agg(*aliased_columns(aggregations))
    return stats_by_type.join(medians.select(JOB_TYPE, "median_ratio"), JOB_TYPE)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the events once, write all eight exploration tables and return their row counts."""
    folder = resolve_output_folder(spark, output_dir)
    inputs = Inputs.read(spark, data_dir)
    active = panel.get_active_readings(inputs)
    events = materialize_as_parquet(panel.build_wide_events(active))
    train = events.filter("split = 'train'")
    plot_df, top_df = run_concurrently(
        spark,
        [
            lambda: materialize(train.select(*DISTRIBUTION_COLUMNS, *PAIR_COLUMNS)),
            lambda: _get_top_correlated(train),
        ],
    )
    reports = {
        "unlabelled_events": lambda: awaiting_forecast(inputs.test, events),
        "value_histogram": lambda: histogram(plot_df, DISTRIBUTION_COLUMNS),
        "density_curve": lambda: density_curves(plot_df, DISTRIBUTION_COLUMNS),
        "scatter_grid": lambda: _build_scatter_grid(active),
        "correlation_pairwise": lambda: correlation_matrix(train, NUMERIC_COLUMNS),
        "top_correlated": lambda: top_df,
        "correlation_dense": lambda: _compute_dense_correlations(train, top_df),
        "pair_distribution": lambda: pair_counts(plot_df, PAIR_COLUMNS),
    }

    def write_report(name: str, build: Callable[[], DataFrame]) -> tuple[str, int]:
        return name, write_table(build(), folder, name).count()

    counts = run_concurrently(
        spark, [partial(write_report, *report) for report in reports.items()]
    )
    return create_report_table(spark, counts, "report string, n_rows bigint")


def column_plot_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = DOUBLE_COLUMNS,
) -> DataFrame:
    """Write one table per plot type for the given reading or derived columns, and return the union of all four.

    `histogram` and `density` cover each column and its log over the train events. `pair` counts those events
    for each pair of columns, using their histogram bins. `scatter` counts all active readings by each column
    and the target. Nulls are skipped per column or pair.
    """
    columns = list(dict.fromkeys(columns))
    if not columns or not set(columns) <= set(NUMERIC_COLUMNS):
        invalid = [name for name in columns if name not in NUMERIC_COLUMNS]
        raise ValueError(
            f"plots need one or more numeric reading or derived columns, and these are none: {invalid}"
        )
    folder = resolve_output_folder(spark, output_dir)
    active = _load_active_readings(spark, data_dir)
    series = panel.ASSET_SERIES.cut_for_lags(active, panel.MAX_LAG)
    values = aliased_columns(
        {
            name: f"CAST({name} AS DOUBLE)"
            for name in dict.fromkeys([*columns, "target"])
        }
    )
    readings = panel.with_derived_columns(
        panel.with_lag_features(active, series)
    ).select(*values)
    events = materialize(
        panel.build_event_features(active, series=series)
        .filter("split = 'train'")
        .select(*values)
    )
    log_inputs = [name for name in columns if f"log_{name}" not in columns]
    events, plot_columns = with_log_columns(events, log_inputs), [
        *columns,
        *(f"log_{name}" for name in log_inputs),
    ]
    bins = freedman_diaconis_bins(events, plot_columns)

    def to_plot_schema(df: DataFrame, index_column: str, x_column: str) -> DataFrame:
        return df.selectExpr(
            "column_name",
            "''",
            index_column,
            "0",
            x_column,
            "CAST(NULL AS DOUBLE)",
            "density",
        )

    plots = {
        "histogram": lambda: to_plot_schema(
            histogram(events, plot_columns, bins), "bin_no", "bin_low"
        ),
        "density": lambda: to_plot_schema(
            density_curves(events, plot_columns), "point_no", "x"
        ),
        "scatter": lambda: grid_counts(
            readings, [(name, "target") for name in columns if name != "target"]
        ),
        "pair": lambda: cell_counts(
            events,
            {(x, y): (bins[x][0], bins[y][0]) for x, y in permutations(columns, 2)},
        ),
    }

    def write_plot_table(plot: str) -> DataFrame:
        names = ("x_column", "y_column", "x_no", "y_no", "x", "y")
        table = (
            plots[plot]()
            .toDF(*names, "value")
            .selectExpr(*names, "CAST(value AS DOUBLE) AS value")
        )
        return write_table(table, folder, plot).selectExpr(f"'{plot}' AS plot", "*")

    return union_all(
        run_concurrently(spark, [partial(write_plot_table, plot) for plot in plots])
    )
