"""Test vectorized word tokenization and shingling against a pure Python reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firstday.llm.arrays import batch_slices
from firstday.llm.corpus import select_texts
from firstday.llm.words import Words, hash_shingles, count_hashes_per_text, words_expr
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words

TEXTS = st.lists(
    st.text("abA1 .\né\x00\U0001f600", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(max_examples=200, deadline=None, database=None)
def test_tokenization_matches_reference_without_hash_collisions(batch):
    tokenized = Words.split(pa.array(["cut off", *batch])[1:])
    expected = [word for text in batch for word in words(text)]
    assert tokenized.strings().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(words(text)) for text in batch]
    assert (
        len(set(zip(tokenized.hashes().tolist(), expected)))
        == len(set(tokenized.hashes()))
        == len(set(expected))
    )


@given(TEXTS, st.integers(1, 5))
@settings(max_examples=200, deadline=None, database=None)
def test_shingles_are_counted_per_text(batch, width):
    tokenized = Words.split(pa.array(batch))
    text_indices, _, counts = count_hashes_per_text(
        *hash_shingles(tokenized.hashes(), tokenized.counts, width)
    )
    for text_idx, tokens in enumerate(map(words, batch)):
        expected_counts = Counter(
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, bool(tokens)))
        )
        assert sorted(counts[text_indices == text_idx]) == sorted(
            expected_counts.values()
        )


@given(st.lists(st.integers(0, 50), max_size=30), st.integers(1, 60))
@settings(max_examples=200, deadline=None, database=None)
def test_batch_slices_are_bounded_and_cover_each_item_once(costs, limit):
    batches = [
        costs[batch_slice]
        for batch_slice in batch_slices(np.array(costs, np.int64), limit)
    ]
    assert sum(batches, []) == costs and all(
        sum(batch) <= limit + max(batch) for batch in batches
    )


def test_sql_tokenization_matches_reference(spark):
    for row in (
        select_texts(documents(spark, EDGE_CASE_ROWS))
        .selectExpr("text", f"{words_expr('text')} AS found")
        .collect()
    ):
        assert row.found == words(row.text)


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert select_texts(invalid_utf8_df).first().text == "a�b"
