"""Tests for the physical plan properties needed to scale to large inputs."""

import contextlib
import io
import re

import pytest

from firstday import panel
from firstday.operators import series
from firstday.operators.lags import with_lag_cascade
from firstday.operators.repair import relocate_flags
from firstday.operators.series import Series
from firstday.plans import features, forecasts, preparation, quality
from firstday.sources import workspace


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def model_events(spark, data_dir):
    return panel.build_event_features(preparation.active_panel(spark, data_dir))


@pytest.mark.parametrize(
    "job", [features.lag_cascade, features.lag_statistics, model_events]
)
def test_feature_jobs_shuffle_readings_once_with_sliced_series(
    spark, dirty_dir, short_slices, job
):
    plan = get_query_plan(job(spark, dirty_dir))
    assert len(re.findall(r"hashpartitioning\(asset_id#\d+L, _slice", plan)) == 1
    assert len(re.findall(r"^\(\d+\) Window$", plan, re.MULTILINE)) == 1
    assert plan.count("readings_train.parquet") == 1
    assert not re.search("Python|SinglePartition|NestedLoop|Cartesian", plan)


def test_event_feature_table_prunes_columns_before_window_shuffle(
    spark, dirty_dir, short_slices
):
    plan = get_query_plan(features.event_feature_table(spark, dirty_dir))
    [shuffle_input] = re.findall(
        r"Input .*\nArguments: hashpartitioning\(asset_id#\d+L, _slice", plan
    )
    assert set(re.findall(r"var\d+", shuffle_input)) == {"var1", "var16", "var27"}
    assert len(re.findall(r"^\(\d+\) Window$", plan, re.MULTILINE)) == 1
    assert plan.count("readings_train.parquet") == 2
    assert not re.search("Python|SinglePartition|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "job",
    [
        preparation.active_panel,
        preparation.keyed_update,
        quality.correction_audit,
        quality.mislabelled_events,
    ],
)
def test_lookup_tables_above_row_limit_get_no_broadcast_hint(
    spark, dirty_dir, monkeypatch, job
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Broadcast" not in get_query_plan(job(spark, dirty_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_skew_join_splits_hot_key_when_corrections_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    readings_df = session.range(0, 50_000, 1, 8).selectExpr(
        "id",
        "IF(id < 45000, 1, id) AS asset_id",
        "date_from_unix_date(int(id DIV 45000)) AS reading_date",
        "0 AS var16",
        "0 AS var27",
    )
    corrections_df = session.range(3).selectExpr(
        "id AS correction_no",
        "id AS asset_id",
        "date(NULL) AS date_from",
        "date_from_unix_date(0) AS date_to",
    )
    repaired_df = relocate_flags(readings_df, corrections_df)
    assert sum(row.changed for row in repaired_df.collect()) == 45_000
    assert "skew=true" in get_query_plan(repaired_df)


def test_long_series_is_sliced_with_default_settings(spark):
    df = spark.range(150_000).selectExpr(
        "IF(id % 3 = 0, id, -1) AS asset", "id AS day", "double(id) AS value"
    )
    lagged_df = with_lag_cascade(df, Series("asset", ("day",)), {"value": 3})
    assert re.search(r"hashpartitioning\(asset#\d+L, _slice", get_query_plan(lagged_df))


def test_panel_scoring_computes_slice_boundaries_once(spark, dirty_dir, monkeypatch):
    calls, find_cuts = [], series.find_cuts
    monkeypatch.setattr(
        series,
        "find_cuts",
        lambda *args, **kwargs: calls.append(1) or find_cuts(*args, **kwargs),
    )
    forecasts.saved_model_scoring(spark, dirty_dir)
    assert len(calls) == 1
