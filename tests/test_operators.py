"""Operator tests: small cases with known results, and edge cases compared with NumPy and pandas."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import SparkRuntimeException

from firstday.functions.expressions import aliased_columns
from firstday.functions.metrics import error_summary
from firstday.operators import quantiles
from firstday.operators.columns import with_one_hot
from firstday.operators.combine import join_one_to_one, repeated
from firstday.operators.correlation import correlation_matrix, get_top_correlated
from firstday.operators.distributions import density_curves, grid_counts, histogram
from firstday.operators.partials import FAN_IN, aggregate_arrays
from firstday.operators.profiles import approx_profile, approx_quartiles
from firstday.operators.quantiles import exact_quantiles
from firstday.plans import preparation
from tests import fleet


def day(day_of_month):
    return date(2015, 1, day_of_month)


def test_event_selection_uses_relocated_flag_and_skips_downtime(spark, tmp_path):
    readings = [
        fleet.make_reading(1, day(1), 50.0, event=True),
        fleet.make_reading(1, day(2), 0.0, event=True),
        fleet.make_reading(1, day(3), 0.0),
        fleet.make_reading(1, day(4), 70.0),
    ]
    corrections = [
        {"correction_no": 1, "asset_id": 1, "date_from": day(2), "date_to": day(4)}
    ]
    tables = {
        "readings_train": fleet.numbered(readings),
        "flag_corrections": corrections,
    }
    data_dir = fleet.write_tables(tmp_path, tables)
    repaired = sorted(preparation.relocate_event_flags(spark, data_dir).collect())
    assert [row[3:] for row in repaired] == [
        (1, 6, False),
        (0, 6, True),
        (0, 0, False),
        (1, 6, True),
    ]
    assert preparation.select_events(spark, data_dir).collect() == [
        (1, 4, 1, day(4), "train", 70, day(1), 50)
    ]


def test_union_panels_matches_columns_by_name(spark, tmp_path):
    train = fleet.to_arrow_table(
        "readings_train", fleet.numbered([fleet.make_reading(1, day(1), 5.0)])
    ).drop_columns("var8")
    pq.write_table(train, tmp_path / "readings_train.parquet")
    pq.write_table(
        train.select(train.column_names[::-1]).drop_columns("var7"),
        tmp_path / "readings_test.parquet",
    )
    train_row, test_row = sorted(
        preparation.union_panels(spark, str(tmp_path)).collect()
    )
    assert (train_row.var7, train_row.var8) == (1.5, None)
    assert test_row.asDict() == train_row.asDict() | {"file_no": 2, "var7": None}


def test_error_summary_counts_rows_excluded_from_mape(spark):
    df = spark.createDataFrame(
        [(100, 110), (200, 180), (50, 50), (0, 1)], "target int, prediction int"
    )
    assert tuple(df.select(*aliased_columns(error_summary())).first()) == pytest.approx(
        (3, 1, 6.666667)
    )


def test_join_one_to_one_keeps_matching_keys_and_rejects_duplicates(spark):
    left = spark.createDataFrame([(1, None), (2, 20.0), (3, 30.0)], "id int, a double")
    right = spark.createDataFrame([(4, 0.4), (2, 0.2), (1, 0.1)], "id int, b double")
    assert sorted(
        join_one_to_one({"left": left, "right": right}, ["id"]).collect()
    ) == [(1, None, 0.1), (2, 20, 0.2)]
    with pytest.raises(
        SparkRuntimeException, match='right holds a row twice: {"id":4}'
    ):
        join_one_to_one(
            {"left": left, "right": right.union(right.where("id = 4"))}, ["id"]
        ).collect()


def test_rows_are_repeated_across_chunks(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 4), ("c", 9)], "name string, times bigint"
    )
    assert dict(repeated(df, "times", run=4).groupBy("name").count().collect()) == {
        "a": 1,
        "b": 4,
        "c": 9,
    }


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than 10 distinct values"):
        with_one_hot(spark.range(11), "id", max_categories=10)


@pytest.mark.parametrize("n_partitions", [1, FAN_IN, 2 * FAN_IN + 3])
def test_partial_aggregates_are_merged_and_finalised_at_any_tree_depth(
    spark, n_partitions
):
    def sum_by_parity(batch):
        ids = batch["id"].to_numpy()
        return [
            (parity, (ids[ids % 2 == parity].sum(keepdims=True),)) for parity in (0, 1)
        ]

    df = spark.range(0, 1000, 1, n_partitions)
    finalisers = dict.fromkeys((0, 1), lambda arrays: (-arrays[0],))
    assert aggregate_arrays(df, sum_by_parity, n_partitions=n_partitions) == {
        0: (249_500,),
        1: (250_000,),
    }
    assert aggregate_arrays(df, sum_by_parity, finish=finalisers) == {
        0: (-249_500,),
        1: (-250_000,),
    }


@pytest.mark.parametrize("max_sorted", [100_000, 1])
def test_quantiles_are_exact_across_group_sizes(spark, monkeypatch, max_sorted):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", max_sorted)
    rng = np.random.default_rng(0)
    groups = [rng.normal(size=size) for size in (*range(1, 12), 4999, 5000, 60_001)]
    groups.append(rng.integers(3, size=30_000) * 1.0)
    pdf = pd.DataFrame(
        {
            "g": np.repeat(np.arange(len(groups)), list(map(len, groups))),
            "v": np.concatenate(groups),
        }
    )
    probs = {"p0": 0.0, "q1": 0.25, "median": 0.5, "p999": 0.999, "p1": 1.0}
    df = spark.createDataFrame(pdf).repartition(7)
    actual = exact_quantiles(df, ["g"], "v", probs).toPandas().sort_values("g")
    assert_allclose(
        actual[list(probs)],
        [np.quantile(group, list(probs.values())) for group in groups],
        rtol=1e-12,
    )


@pytest.mark.parametrize("n_rows", [3_001, 1_000_001])
def test_quantile_sort_size_per_task_is_bounded(spark, monkeypatch, n_rows):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 50)
    df = spark.range(n_rows).selectExpr("0 AS g", f"double(id * 7919 % {n_rows}) AS v")
    assert quantiles.bracketed_counts(df, ["g"], "v", [0.5]).count() <= 50
    assert (
        exact_quantiles(df, ["g"], "v", {"median": 0.5}).first().median == n_rows // 2
    )


def test_correlation_matrix_handles_large_offsets_nulls_and_zero_variance(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=900)
    pdf = pd.DataFrame(
        {
            "base": base,
            "offset": 1e9 + base + rng.normal(size=900),
            "constant": 0.1,
            "sparse": np.where(base > 1, rng.normal(size=900), np.nan),
            "flat_where_sparse": np.where(base > 1, 0.7, base),
            "far_where_sparse": np.where(base > 1, 1e7 + base, base),
            "single": [3.0] + [np.nan] * 899,
        }
    )
    df = spark.createDataFrame(pdf).replace(float("nan"), None).repartition(FAN_IN + 2)
    actual = (
        correlation_matrix(df, df.columns)
        .toPandas()
        .pivot(index="col_a", columns="col_b", values="r")
    )
    expected = (pdf - [0, 1e9, 0, 0, 0, 1e7, 0]).corr()
    assert np.isnan(expected.loc["sparse", "flat_where_sparse"])
    assert_allclose(actual.loc[pdf.columns, pdf.columns], expected, atol=1e-8)


def test_top_correlated_ranks_by_signed_correlation_then_name(spark):
    df = spark.range(50).selectExpr(
        "id AS y", "id AS twin", "-id AS mirror", "id * id AS square", "1 AS flat"
    )
    ranked = get_top_correlated(df, df.columns, "y", 20).collect()
    assert [row[:2] for row in ranked] == [
        ("twin", 1),
        ("y", 2),
        ("square", 3),
        ("mirror", 4),
    ]


def test_distributions_handle_zero_iqr_and_all_null_columns(spark):
    df = spark.range(10).selectExpr(
        "2D AS flat", "IF(id = 0, 4D, 1D) AS spike", "double(NULL) AS void"
    )
    assert sorted(histogram(df, df.columns).collect()) == [
        ("flat", 0, 2, 2, 10, None),
        ("spike", 0, 1, 2, 9, 0.9),
        ("spike", 1, 2, 3, 0, 0),
        ("spike", 2, 3, 4, 1, 0.1),
    ]
    assert {row.column_name for row in density_curves(df, df.columns).collect()} == {
        "spike"
    }
    bin_counts_df = grid_counts(df, [("flat", "spike")]).select(
        "x_bin", "y_bin", "n_rows"
    )
    assert sorted(bin_counts_df.collect()) == [(0, 0, 9), (0, 49, 1)]


def test_approximate_density_is_accurate_with_extreme_outliers(spark):
    df = (
        spark.range(40_000)
        .selectExpr("exp(randn(1)) AS tailed", "IF(id = 5, 1e5, randn(2)) AS stray")
        .cache()
    )
    exact, approx = (
        density_curves(df, df.columns, exact=is_exact)
        .toPandas()
        .pivot_table("density", "point_no", "column_name")
        for is_exact in (True, False)
    )
    assert ((approx - exact).abs().max() < 0.001 * exact.max()).all()


def test_sketches_stay_within_error_bounds(spark):
    zero_expr = (
        "CASE WHEN id < 9 THEN -0D WHEN id < 20 THEN 0D ELSE double('nan') END AS zero"
    )
    df = spark.range(200_000).selectExpr("id AS even", zero_expr, "int(NULL) AS void")
    profile = {row.column_name: row for row in approx_profile(df, df.columns).collect()}
    uniform_stats = profile["even"]
    quartiles = approx_quartiles(df, ["even"]).first()
    assert (
        uniform_stats.n_values,
        uniform_stats.min_value,
        uniform_stats.max_value,
    ) == (200_000, 0, 199_999)
    assert uniform_stats.n_distinct == pytest.approx(200_000, rel=0.04)
    assert (uniform_stats.p01, uniform_stats.p50, uniform_stats.p99) == pytest.approx(
        (2_000, 100_000, 198_000), abs=150
    )
    assert quartiles[1:] == pytest.approx((200_000, 50_000, 100_000, 150_000), abs=150)
    assert profile["zero"][1:] == (20, 1, 0, 0, 0, 0, 0) and profile["void"][1:] == (
        0,
        0,
        *[None] * 5,
    )
