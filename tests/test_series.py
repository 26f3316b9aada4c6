"""Tests for lags, running maxima, row positions and folds on series partitioned into many slices."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from firstday.operators import series
from firstday.operators.bounds import with_bucket_index
from firstday.operators.folds import with_contiguous_folds, with_shuffled_folds
from firstday.operators.lags import (
    lag_names,
    next_lag_cascade,
    with_lag_cascade,
    with_row_statistics,
)
from firstday.operators.series import (
    Series,
    find_cuts,
    with_position,
    with_lags,
    with_running_max,
)

DAILY_SERIES = Series("entity", ("day",))
TIMESTAMP_SERIES = Series("entity name", ("at", "serial"))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: half of the rows belong to one entity, and half of those share a timestamp."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(
                ["it's busy"] * 10 + ["second"] * 4 + ["a", "b", "c", "d", "e", "f"]
            ),
            datetime(2020, 1, 1)
            + timedelta(microseconds=rng.choice([500, rng.randrange(1000)])),
            serial,
            rng.choice([None, *[rng.random()] * 9]),
        )
        for serial in range(6000)
    ]
    return spark.createDataFrame(
        rows, "`entity name` string, at timestamp, serial int, x double"
    ).cache()


def to_sorted_pandas(df):
    return df.toPandas().sort_values(list(TIMESTAMP_SERIES.key), ignore_index=True)


def test_missing_lag_falls_back_to_previous_lag(spark):
    rows = [
        (1, 1, 10.0),
        (1, 2, 20.0),
        (1, 3, None),
        (1, 4, 40.0),
        (1, 5, 50.0),
        (2, 1, 7.0),
    ]
    df = spark.createDataFrame(rows, "entity int, day int, x double")
    assert [
        row[3:]
        for row in sorted(with_lag_cascade(df, DAILY_SERIES, {"x": 3}).collect())
    ] == [
        (None, None, None),
        (10, 10, 10),
        (20, 10, 10),
        (None, 20, 10),
        (40, 40, 20),
        (None, None, None),
    ]


def test_row_statistics_include_padded_lags(spark):
    df = spark.createDataFrame(
        [(1, 1, 10.0), (1, 2, 20.0), (1, 3, 30.0)], "entity int, day int, x double"
    )
    row = with_row_statistics(
        next_lag_cascade(df, DAILY_SERIES, {"x": 10}), {"x": lag_names("x", 10)}
    ).first()
    assert (row.x_max, row.x_min, row.x_median, row.x_mean) == (30, 10, 10, 13)
    assert (row.x_var, row.x_std) == pytest.approx((45.555556, 6.749486))


def test_row_statistics_handle_all_null_single_and_constant_values(spark):
    df = spark.createDataFrame(
        [(None,) * 3, (None, 5.0, None), (0.1,) * 3], "a double, b double, c double"
    )
    actual = with_row_statistics(df, {"s": ["a", "b", "c"]}).select(
        "s_min", "s_median", "s_mean", "s_var", "s_std"
    )
    assert actual.collect() == [
        (None,) * 5,
        (5, 5, 5, None, None),
        (0.1, 0.1, 0.1, 0, 0),
    ]


def test_slice_sizes_are_bounded_on_skewed_data(skewed, short_slices):
    cuts = find_cuts(skewed, TIMESTAMP_SERIES)
    sizes = [
        row["count"]
        for row in cuts.numbered(skewed)
        .groupBy("entity name", series.SLICE)
        .count()
        .collect()
    ]
    assert "it's busy" in cuts.entities and len(cuts.bounds) <= 64 and max(sizes) < 200


@pytest.mark.parametrize("depth", [1, 15, 70])
def test_lags_are_correct_across_slice_boundaries(skewed, short_slices, depth):
    actual = to_sorted_pandas(
        with_lags(skewed, TIMESTAMP_SERIES, {"near": ("x", 1), "far": ("x", depth)})
    )
    by_entity = to_sorted_pandas(skewed).groupby("entity name").x
    assert actual.near.equals(by_entity.shift(1)) and actual.far.equals(
        by_entity.shift(depth)
    )


def test_running_max_and_position_are_correct_across_slice_boundaries(
    skewed, short_slices
):
    by_entity = to_sorted_pandas(skewed).groupby("entity name")
    assert to_sorted_pandas(
        with_running_max(skewed, TIMESTAMP_SERIES, "serial", "top")
    ).top.equals(by_entity.serial.cummax())
    assert to_sorted_pandas(
        with_position(skewed, TIMESTAMP_SERIES, "place")
    ).place.equals(by_entity.cumcount())


def test_bucket_index_supports_filtering_with_max_number_of_bounds(spark):
    bounds = [f'{{"id":{3 * n}}}' for n in range(2 * series.MAX_SLICES)]
    bucketed_df = with_bucket_index(
        spark.range(0, 3 * len(bounds), 7), ["id"], bounds, "n"
    )
    assert bucketed_df.where("n != ceil(id / 3)").count() == 0


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(13, [3, 3, 3, 2, 2]), (5, [1] * 5), (3, [1, 1, 1]), (1, [1]), (0, [])],
)
def test_remainder_rows_are_assigned_to_first_folds(spark, n_rows, sizes):
    folds = [
        row.fold
        for row in sorted(with_contiguous_folds(spark.range(n_rows), ["id"]).collect())
    ]
    assert folds == [fold for fold, size in enumerate(sizes) for _ in range(size)]
    assert (
        sorted(
            row.fold
            for row in with_shuffled_folds(spark.range(n_rows), ["id"]).collect()
        )
        == folds
    )


def test_shuffled_folds_depend_only_on_keys_and_seed(spark, short_slices):
    def assign_folds(df, seed=156):
        return (
            with_shuffled_folds(df, ["id"], seed=seed)
            .toPandas()
            .set_index("id")
            .fold.sort_index()
        )

    folds = assign_folds(spark.range(10_003))
    assert list(folds.value_counts().sort_index()) == [2001, 2001, 2001, 2000, 2000]
    assert folds.equals(
        assign_folds(spark.range(10_003).repartition(3).withColumn("label", F.rand()))
    )
    assert 0.15 < (folds == assign_folds(spark.range(10_003), seed=157)).mean() < 0.25
    assert 0.15 < (folds == folds.shift()).mean() < 0.25
    assert (
        pd.crosstab(folds, folds.index // 2001, normalize="columns")
        .stack()
        .between(0.15, 0.25)
        .all()
    )


def test_folds_are_balanced_within_each_group(spark):
    df = spark.range(24).selectExpr(
        "id", "CASE WHEN id < 2 THEN 0 WHEN id < 13 THEN 3 ELSE 7 END AS part"
    )
    counts = Counter(
        (row.part, row.fold)
        for row in with_shuffled_folds(df, ["id"], 3, within="part").collect()
    )
    assert counts == {
        (0, 0): 1,
        (0, 1): 1,
        (3, 0): 4,
        (3, 1): 4,
        (3, 2): 3,
        (7, 0): 4,
        (7, 1): 4,
        (7, 2): 3,
    }
