"""Test that multi-partition boosting limits the data collected to the driver and produces identical trees."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from firstday.models import BoostedTrees, blocks, boosting_rows
from firstday.models.training import TrainingSets
from tests.test_models import table
from tests.traffic import traffic


@pytest.fixture
def folds(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", 200)
    x = np.random.default_rng(8).integers(20, size=(600, 12))
    with TrainingSets.leaving_out(
        table(spark, x, x[:, 0] * x[:, 1] + x[:, 2]), ["id"], 3
    ) as training_sets:
        yield training_sets


def fit_boosted_trees(folds):
    return BoostedTrees(numRounds=9, rowShare=0.8, minLeafRows=6).boost(
        folds, [{0}, {1}, {2}], patience=3
    )


@pytest.mark.parametrize("uncut_rows", [0, 600], ids=["spread sets", "short sets"])
def test_each_pass_collects_less_than_one_histogram(
    spark, folds, monkeypatch, uncut_rows
):
    result_sizes = []
    original_histograms = boosting_rows.BinnedRows.histograms

    def record_result_size(*args):
        with traffic(spark) as metrics:
            result = original_histograms(*args)
        result_sizes.append(metrics["returned_bytes"])
        return result

    monkeypatch.setattr(boosting_rows, "UNCUT_ROWS", uncut_rows, raising=False)
    monkeypatch.setattr(boosting_rows.BinnedRows, "histograms", record_result_size)
    fit_boosted_trees(folds)
    assert (
        0 < min(result_sizes) and max(result_sizes) < 12 * boosting_rows.BIN_SLOTS * 16
    )


def test_distributed_training_produces_same_trees_after_cache_eviction(
    spark, folds, monkeypatch
):
    expected_fits = fit_boosted_trees(folds)
    original_histograms = boosting_rows.BinnedRows.histograms

    def evict_cache_and_compute_histograms(binned_rows, *args):
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
            binned_rows._blocks.id(), True
        )
        return original_histograms(binned_rows, *args)

    for name, value in {
        "UNCUT_ROWS": 0,
        "MERGED_AT_ONCE": 2,
        "CARRY_PASSES": 3,
        "CHECKPOINT_PASSES": 6,
    }.items():
        monkeypatch.setattr(boosting_rows, name, value)
    monkeypatch.setattr(
        boosting_rows.BinnedRows, "histograms", evict_cache_and_compute_histograms
    )
    for actual, expected in zip(fit_boosted_trees(folds), expected_fits, strict=True):
        for name in ("feature", "threshold", "side", "steps", "gain"):
            assert_array_equal(
                getattr(actual.trees, name), getattr(expected.trees, name)
            )
        assert_allclose(
            [actual.train_l2, actual.valid_l2],
            [expected.train_l2, expected.valid_l2],
            rtol=1e-12,
        )


@pytest.fixture
def passes(spark, monkeypatch):
    """Record the traffic metrics of each boosting pass as it runs."""
    pass_metrics = []
    original_histograms = boosting_rows.BinnedRows.histograms

    def record_metrics(*args):
        with traffic(spark) as metrics:
            pass_metrics.append(metrics)
            return original_histograms(*args)

    monkeypatch.setattr(boosting_rows.BinnedRows, "histograms", record_metrics)
    return pass_metrics


def test_alternating_root_features_need_one_pass_per_tree(spark, passes):
    x = np.tile([[0, 0], [0, 1], [1, 0], [1, 1]], (50, 1))
    with TrainingSets(table(spark, x, x @ [1, 0.96]), ["id"]) as training_sets:
        [fit] = BoostedTrees(numRounds=8, learningRate=0.2).boost(training_sets)
    assert fit.trees.feature[:, 0].tolist() == [0, 1] * 4
    # Two extra passes: one to find the first root split and one to compute the final loss.
    assert len(passes) == 8 + 2


def test_tasks_per_pass_depend_on_cores_not_input_partitions(
    spark, folds, passes, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(boosting_rows, "UNCUT_ROWS", 0)
    fit_boosted_trees(folds)
    assert folds.blocks.n_partitions == 3
    assert {metrics["tasks"] for metrics in passes[1:]} == {2 + 1}
