"""Test the quality ranker on held-out texts. Low-quality samples are generated by corrupting clean text."""

import zlib

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from firstday.llm.jobs import quality_report
from firstday.llm.learning import fit_logistic, sigmoid
from firstday.llm.quality import (
    Ranker,
    drop_low_quality,
    preference_pairs,
    score_quality,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows, generate_text

CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:20] * 12,
)
ROWS = [
    (
        n,
        (
            CORRUPTIONS[n % 3](generate_text(n, 30 + n))
            if n % 5 == 0
            else generate_text(n, 30 + n)
        ),
    )
    for n in range(200)
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").selectExpr(
        "*", "1 AS draw", "2 AS steps"
    )


@pytest.fixture(scope="module")
def labels(spark):
    invalid_labels = [(None, 0), (150, None), (777, 0), (1, 1), (151, 2)]
    return create_labels_df(
        spark, [(n, int(n % 5 != 0)) for n in range(100)] + invalid_labels
    )


def test_pairwise_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    feature_diffs *= np.where(
        rng.random(40_000) < sigmoid(feature_diffs @ true_weights), 1, -1
    )[:, None]
    fitted_weights = fit_logistic(feature_diffs, np.ones(40_000), penalty=1.0)
    assert_allclose(fitted_weights, true_weights, atol=0.05)
    assert_allclose(
        sigmoid(-feature_diffs @ fitted_weights) @ feature_diffs,
        fitted_weights,
        atol=1e-4,
    )


def test_preference_pairs_are_bounded_and_pair_positives_with_negatives(labels):
    pairs = preference_pairs(
        labels.where("doc_id < 100"), max_rows=50, opponents=3
    ).toPandas()
    assert len(pairs) == len(pairs.drop_duplicates()) == 3 * 30
    assert (
        (pairs.better_id % 5 != 0).all()
        and (pairs.worse_id % 5 == 0).all()
        and pairs.worse_id.nunique() == 20
    )


def test_rejects_unseen_low_quality_text_and_keeps_clean_text(spark, labels):
    trailing_spam_row = (1000, generate_text(1, 3_000) + "BUY### " * 50_000)
    docs_df = documents(spark, [*ROWS, *EDGE_CASE_ROWS, trailing_spam_row])
    scored_rows = score_quality(docs_df, labels).collect()
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scored_rows
    )
    assert [rows_by_id[n].kept for n in (*range(200), 1000)] == [
        n % 5 != 0 for n in (*range(200), 1000)
    ]
    assert rows_by_id[9001].score == rows_by_id[9002].score
    filtered_df = drop_low_quality(docs_df.repartition(2), labels)
    assert normalize_rows(filtered_df.select("doc_id")) == normalize_rows(
        row[:1] for row in scored_rows if row.kept
    )


@pytest.mark.parametrize(("share", "n_rejected"), [(0, 0), (0.1, 20), (1, 200)])
def test_quantile_threshold_applies_to_custom_ranker(spark, share, n_rejected):
    docs_df = documents(spark, ROWS)
    pairs_df = spark.createDataFrame(
        [(1, 0), (2, 5), (3, 10), (None, 5), (4, 999)], "better_id long, worse_id long"
    )
    scores = score_quality(
        docs_df,
        create_labels_df(spark, []),
        reject_share=share,
        ranker=Ranker.fit(docs_df, pairs_df),
    ).toPandas()
    assert list(scores.sort_values("strength").kept) == [False] * n_rejected + [
        True
    ] * (200 - n_rejected)


@pytest.mark.parametrize("known", [[], [(1, 1)], [(5, 0)]])
def test_missing_label_class_keeps_all_documents_with_equal_scores(spark, known):
    scored_df = score_quality(
        documents(spark, ROWS[:10]), create_labels_df(spark, known)
    )
    assert scored_df.select("score", "kept").collect() == [(0.5, True)] * 10


def test_empty_input_returns_no_rows(spark, labels):
    assert score_quality(documents(spark, []), labels).collect() == []


def test_quality_report_is_accurate_without_label_leakage(spark, small_dir, tmp_path):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    holdout_mask = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id]
    )
    labels.assign(quality=labels.quality ^ holdout_mask).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{small_dir}/documents.parquet")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    report = quality_report(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert (report.predicted == (report.score >= 0.5)).all() and list(
        report.held_out[labels.doc_id]
    ) == list(holdout_mask)
    assert (report.predicted[labels.doc_id].to_numpy() == labels.quality)[
        holdout_mask
    ].mean() > 0.97
