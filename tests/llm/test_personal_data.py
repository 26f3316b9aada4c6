"""Test PII detection against reference regexes and known cases. All people, numbers and addresses are fictional."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.testing import assert_allclose

from firstday.llm.jobs import personal_data_report
from firstday.llm.personal_data import LabelModel, find_personal_data
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows, generate_text


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = ["4111111111111111", "+1 (555) ", "b.c", "x@y.z", "1.2.3", "256"]
    fragments += "0123456789....  --+@()aé\x01\n\U0001f600"
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=60))) for n in range(400)),
    ]
    results = find_personal_data(documents(spark, rows)).collect()
    rule_based_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.certain])
        for row in results
    ]
    assert normalize_rows(rule_based_spans) == normalize_rows(
        (doc_id, find_validated_pii_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in rule_based_spans for span in spans} == set(
        REFERENCE_PII_RULES
    )


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    long_texts = [
        "1 " * 50_000,
        "7" * 100_000,
        "a" * 200_000 + " @",
        "+1" + " " * 100_000,
        "Ab " * 20_000,
        generate_text(0, 50_000),
    ]
    text = " | ".join([*long_texts, "a@b" + ".c" * 50_000, "10.0.0.1, " * 5_000])
    [row] = find_personal_data(documents(spark, [(1, text)])).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "a@b" + ".c" * 50_000
    ] + ["10.0.0.1"] * 5_000


def test_classifier_detects_pii_supported_by_labeling_functions(spark):
    pii_cases = {
        "Please call me on (415) 555-0134 today.": ("phone", "(415) 555-0134"),
        "Reach us at +1 (415) 555-0134.": ("phone", "+1 (415) 555-0134"),
        "Her SSN is 219-09-9999.": ("ssn", "219-09-9999"),
        "Paid by Amex 3782 822463 10005 there.": ("card", "3782 822463 10005"),
        "IBAN: DE89 3704 0044 0532 0130 00, thanks": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "Yesterday Maria Garcia came by.": ("name", "Maria Garcia"),
        "Seen by Dr. Quilla Vantor at noon.": ("name", "Quilla Vantor"),
        "They live at 12 Old Maple Street now.": ("address", "12 Old Maple Street"),
        "She was born on 1984-07-21 in a barn.": ("birthdate", "1984-07-21"),
    }
    non_pii_texts = [
        "Order 415 555 0134 has shipped, see part 000-12-3456.",
        "Published 2021-03-04 under the Apache License in New York by Zorp Blatt.",
        "Card 4111 1111 1111 1112 and host 300.1.2.3 and IBAN DE00 3704 0044 0532 0130 00 are invalid.",
        "We saw 12 Angry Men twice.",
    ]
    texts = [*pii_cases, *non_pii_texts]
    results = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    spans_by_text = {
        texts[doc_id]: [
            (span.kind, texts[doc_id][span.start : span.end]) for span in spans
        ]
        for doc_id, spans in results
    }
    assert spans_by_text == {
        text: [pii_cases[text]] if text in pii_cases else [] for text in texts
    }


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.6, 0.85, 0.7, 0.75])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    candidates_df = spark.createDataFrame(
        pa.table({"kind_no": np.full(len(votes), 2), "votes": votes.tolist()})
    )
    assert_allclose(
        LabelModel.fit(candidates_df).reliabilities[2], accuracies, atol=0.015
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_pii_report_has_no_false_positives(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        sorted(personal_data_report(spark, small_dir).collect()), texts, strict=True
    ):
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_validated_pii_spans(text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PII_RULES
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
            ",".join(expected_spans),
        )
