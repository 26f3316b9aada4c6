"""Test that sequence packing is lossless and its solver satisfies the optimality conditions."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firstday.llm.jobs import packed_pieces
from firstday.llm.packing import assemble_sequences, pack_documents
from firstday.llm.packing_plan import (
    exact_fit_combinations,
    non_negative_least_squares,
    plan_placements,
)
from firstday.llm.tokenizing import broadcast_encoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 5, 40]), min_size=1, max_size=48
).map(lambda counts: np.array([0, *counts]))


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(spark, request):
    return broadcast_encoder(
        spark, get_tokenizer_path(request.param)
    ), Tokenizer.from_file(get_tokenizer_path(request.param))


@given(st.text() | st.text(" \n\t'stld1.=-a \u0085"))
@example("it's <|endoftext|> <|endoftext|>x")
@example(" " * 1_100_000 + "a")
@settings(max_examples=300, deadline=None, database=None)
def test_broadcast_encoder_matches_reference_tokenizer(both_encoders, text):
    encode, tokenizer = both_encoders
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(HISTOGRAMS)
@example(np.append(0, np.random.default_rng(0).integers(0, 10**9, 256)))
@settings(max_examples=150, deadline=None, database=None)
def test_nnls_satisfies_kkt_conditions(histogram):
    combinations = exact_fit_combinations(histogram)
    repeat_counts = non_negative_least_squares(combinations, histogram.astype(float), 0)
    packing_matrix = (combinations[:, :, None] == np.arange(1, len(histogram))).sum(
        axis=1
    )
    neg_gradient = packing_matrix @ (histogram[1:] - repeat_counts @ packing_matrix)
    tolerance = 1e-6 * histogram.max()
    assert (combinations.sum(axis=1) == len(histogram) - 1).all()
    assert (
        (repeat_counts >= 0).all()
        and (neg_gradient <= tolerance).all()
        and (np.abs(neg_gradient[repeat_counts > 0]) <= tolerance).all()
    )


@given(HISTOGRAMS, st.integers(0, 50))
@settings(max_examples=150, deadline=None, database=None)
def test_plan_assigns_each_token_a_unique_position(histogram, max_padding):
    window = len(histogram) - 1
    placements = plan_placements(histogram, max_padding)
    pieces = [
        (length, rank + n, start + n * stride)
        for length, rank, count, start, stride in placements
        for n in range(count)
    ]
    expected_ranks = [
        (length, rank)
        for length, count in enumerate(histogram)
        for rank in range(count)
    ]
    assert sorted(piece[:2] for piece in pieces) == expected_ranks
    token_positions = sorted(
        position + n for length, _, position in pieces for n in range(length)
    )
    sequence_lengths = np.bincount(np.array(token_positions, int) // window)
    assert token_positions == [
        sequence_id * window + n
        for sequence_id, length in enumerate(sequence_lengths)
        for n in range(length)
    ]
    assert (
        sequence_lengths.all() and (window - sequence_lengths[:-1] <= max_padding).all()
    )
    assert max_padding < window or all(
        position % window + length <= window for length, _, position in pieces
    )


def test_nnls_finds_perfect_packing_missed_by_best_fit():
    histogram = np.zeros(101, int)
    histogram[[51, 26, 23]] = 6_000_000
    histogram[[45, 28, 27]] = 3_000_000
    placements = plan_placements(histogram, max_padding=100)
    assert (
        max(p.position + (p.n_pieces - 1) * p.stride + p.length for p in placements)
        == 9_000_000 * 100
    )


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    skewed_length_rows = [(2000 + n, "the same" + " and" * 37) for n in range(150)]
    rows = [
        *EDGE_CASE_ROWS,
        *skewed_length_rows,
        *((n, generate_text(n, n % 70)) for n in range(300)),
        (1000, generate_text(0, 30_000)),
    ]
    sequences = assemble_sequences(
        pack_documents(documents(spark, rows), window=64), window=64, pad_id=7
    ).collect()
    unpacked_tokens = Counter()
    for sequence in sequences:
        token_ids, n_tokens = (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            sequence.n_tokens,
        )
        assert token_ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )
        boundaries = np.cumsum(
            [0, *(piece.length for piece in sequence.pieces)]
        ).tolist()
        assert boundaries == [*(piece.offset for piece in sequence.pieces), n_tokens]
        unpacked_tokens.update(
            (p.doc_id, p.start + n, token_ids[p.offset + n])
            for p in sequence.pieces
            for n in range(p.length)
        )
    assert unpacked_tokens == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(ids_of(text))
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(-(-unpacked_tokens.total() // 64))
    )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []


def test_packing_report_covers_all_tokens_with_minimal_padding(
    spark, small_dir, ids_of
):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    token_ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in zip(docs.doc_id, docs.text)
    }
    pieces = packed_pieces(spark, small_dir).toPandas()
    for piece in pieces.itertuples():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    for group_col, position_col in (("doc_id", "start"), ("sequence_id", "offset")):
        sorted_pieces = pieces.sort_values(position_col)
        assert (
            sorted_pieces.groupby(group_col).length.cumsum()
            == sorted_pieces[position_col] + sorted_pieces.length
        ).all()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.sum() == sum(map(len, token_ids_by_doc.values()))
        and sequence_lengths.max() == 1024
        and sequence_lengths.mean() > 0.995 * 1024
    )
