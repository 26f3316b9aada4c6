"""Test secret scanning against reference regexes and exhaustive segmentation. All credentials are fake."""

import hashlib
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstday.llm.guess_cost import (
    CHARACTER_COST,
    JOIN_COST,
    min_cost_segmentation,
    find_patterns,
)
from firstday.llm.jobs import secret_report
from firstday.llm.secret_scan import frequent_words, scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows, generate_text

WORD_RANKS = {"password": 1, "dragon": 30, "was": 5, "sad": 900}
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_fixed_pattern_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("Dragon1987", ["word", "date"]),
        ("24.12.1999", ["date"]),
        ("xkxkxkxk", ["repeat"]),
        ("zxcvbnm,1qaz", ["keyboard_walk", "keyboard_walk"]),
        ("DRAGONg7%Lm19991224", ["word", "brute_force", "date"]),
        ("", []),
    ],
)
def test_segmentation_detects_common_password_patterns(value, kinds):
    assert [
        segment.kind for segment in min_cost_segmentation(value, WORD_RANKS)[1]
    ] == kinds


@given(st.text("wasd@1920.Qé", min_size=1, max_size=16))
@settings(max_examples=300, deadline=None, database=None)
def test_segmentation_has_minimum_cost(value):
    candidates = [segment[1:] for segment in find_patterns(value, WORD_RANKS)]
    candidates += [
        (start, end, (end - start) * CHARACTER_COST)
        for end in range(len(value) + 1)
        for start in range(end)
    ]

    @cache
    def min_suffix_cost(offset):
        return min(
            (
                JOIN_COST + cost + min_suffix_cost(end)
                for start, end, cost in candidates
                if start == offset
            ),
            default=0,
        )

    cost, segments = min_cost_segmentation(value, WORD_RANKS)
    assert cost == pytest.approx(min_suffix_cost(0) - JOIN_COST)
    assert cost == pytest.approx(
        sum(segment.cost + JOIN_COST for segment in segments) - JOIN_COST
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_flags_high_entropy_credentials_and_ignores_placeholders(spark):
    secret_cases = {
        "\U0001f600 db_pwd: 'k9#Vq2!xLm7$' and on": "k9#Vq2!xLm7$",
        "My password is Zr8&nq0Wb": "Zr8&nq0Wb",
        "see postgres://admin:t7Hq!2zPk9@db.example.com/x": "t7Hq!2zPk9",
        "Authorization: Bearer mF_9.B5f-4.1JqM": "mF_9.B5f-4.1JqM",
        "run --token xqzvkwpjhgbd " * 5: "xqzvkwpjhgbd",
    }
    non_secret_texts = [
        "password=changeme",
        "pwd: xxxxxxxxxxxxxxxx",
        "secret = Summer2019",
        "token: qwertyuiop",
    ]
    non_secret_texts += [
        "passwort=Donaudampfer1990",
        "Der Donaudampfer, ein Donaudampfer, kein Donaudampfer",
        "Zr8&nq0Wb",
    ]
    texts = [*secret_cases, *non_secret_texts]
    detected = {
        (texts[row.doc_id], texts[row.doc_id][span.start : span.end])
        for row in scan_secrets(documents(spark, list(enumerate(texts)))).collect()
        for span in row.spans
        if span.kind == "credential"
    }
    assert detected == set(secret_cases.items())


def test_frequent_words_aggregates_across_documents(spark):
    rows = [
        (n, "Zebra apple 1234 ab pwd=copied" + " mango" * (n % 2) * 3) for n in range(6)
    ] + [(7, "rare")]
    assert frequent_words(documents(spark, rows)) == ["mango", "apple", "zebra"]
    assert frequent_words(documents(spark, rows), n_words=2) == ["mango"]


def test_fixed_patterns_handle_edge_cases_and_long_texts(spark):
    texts = [
        "token: token: abcdefg ſecret=abcdefg toKen=abcdefg API_KEY\" : 'abc.de' apikey=abcde",
        f"é\U0001f600 AKIA{'7' * 30} AKIA{'A' * 15} {'a' * 23} secret={'0f' * 12}",
        f"{generate_text(1, 100_000)} passwd={'9c' * 20_000}",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    results = scan_secrets(documents(spark, rows)).collect()
    fixed_pattern_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "credential"])
        for row in results
    ]
    assert normalize_rows(fixed_pattern_spans) == normalize_rows(
        (doc_id, find_fixed_pattern_spans(text)) for doc_id, text in rows
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_report_matches_reference_regexes(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    for row, text in zip(
        sorted(secret_report(spark, small_dir).collect()),
        docs["text"].to_pylist(),
        strict=True,
    ):
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_fixed_pattern_spans(text)
        ]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            expected_spans
        ) == bool(row.spans)
