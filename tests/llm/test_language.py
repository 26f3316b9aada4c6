"""Test language identification on held-out texts."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.testing import assert_allclose

from firstday.llm.jobs import language_report
from firstday.llm.language import LanguageModel, ngram_features
from firstday.llm.learning import stratified_sample, fit_svm
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

# Synthetic languages. Languages in the same family share all but three syllables.
SYLLABLES = {
    "da": "en er de sk li ka te ne ge ø æg hv",
    "sv": "en er de sk li ka te ne ge ö äck tt",
    "no": "en er de sk li ka te ne ge øy kj ei",
    "es": "os as ra do ta co me la ci ñ ón ue",
    "pt": "os as ra do ta co me la ci ão nh çõ",
    "xx": "ши ко ра то не ва ли мо",
}


def test_distinguishes_languages_within_family(spark):
    labelled_rows = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 50)
    ]
    invalid_rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS] + [
        (-1, None, "zz"),
        (-2, "12 34", "zz"),
    ]
    model = LanguageModel.fit(
        documents(spark, labelled_rows[:180] + invalid_rows, ", lang string")
    )
    assert model.families.entrants == ("germanic", "romance", "xx")
    assert [family.weights.shape[1] for family in model.languages] == [3, 1, 0]

    mixed_language_row = (
        5000,
        generate_text(1, 2_000, SYLLABLES["sv"])
        + generate_text(2, 100_000, SYLLABLES["pt"]),
    )
    rows = (
        [row[:2] for row in labelled_rows[180:]] + EDGE_CASE_ROWS + [mixed_language_row]
    )
    predictions = model.identify(documents(spark, rows)).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [by_id[doc_id].lang_pred for doc_id, _, _ in labelled_rows[180:]] == [
        lang for _, _, lang in labelled_rows[180:]
    ]
    assert {by_id[doc_id][2:] for doc_id in (9001, 9002, 9003)} == {("und", 0)}
    assert by_id[5000][1:3] == ("romance", "pt") and by_id[9004].lang_pred in SYLLABLES


def test_handles_empty_and_single_language_training_data(spark):
    empty_df = documents(spark, [], ", lang string")
    docs = documents(spark, [(1, "abc", "fr")], ", lang string")
    assert LanguageModel.fit(empty_df).identify(docs).collect() == [
        (1, "und", "und", 0)
    ]
    assert LanguageModel.fit(docs).identify(docs).collect() == [(1, "romance", "fr", 1)]
    assert LanguageModel.fit(docs).identify(empty_df).collect() == []


def test_ngram_features_are_independent_of_batching():
    batch = ["Ein Satz", "", "été", "x"]
    assert_allclose(
        ngram_features(pa.array(batch)),
        np.vstack([ngram_features(pa.array([text])) for text in batch]),
    )


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=200))
    weights = fit_svm(features, labels, cost=0.5, tolerance=1e-9)
    assert_allclose(
        weights,
        (labels * np.maximum(1 - labels * (features @ weights), 0)) @ features,
        atol=1e-6,
    )


def test_stratified_sample_is_bounded_balanced_and_deterministic(spark):
    stratum_expr = "CASE WHEN id < 7 THEN 'rare' WHEN id < 900 THEN 'some' ELSE 'most' END AS stratum"
    df = spark.range(30_000).selectExpr(
        stratum_expr, "xxhash64(least(id, 20000)) AS draw"
    )
    sample = stratified_sample(df, "stratum", "draw", 407).toPandas()
    counts = sample.stratum.value_counts()
    assert (
        len(sample) == 407
        and counts["rare"] == 7
        and abs(counts["some"] - counts["most"]) < 80
    )
    assert set(
        stratified_sample(df.repartition(5), "stratum", "draw", 407).toPandas().draw
    ) == set(sample.draw)


def test_language_report_is_accurate_without_label_leakage(spark, small_dir, tmp_path):
    docs = (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.index]
    )
    docs.assign(lang=docs.lang.mask(held_out, "wrong")).reset_index().to_parquet(
        tmp_path / "documents.parquet"
    )
    report = (
        language_report(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(report.held_out) == list(held_out) and set(report.lang_pred) <= {
        *docs.lang,
        "und",
    }
    assert (report.lang_pred == docs.lang)[held_out].mean() > 0.98
