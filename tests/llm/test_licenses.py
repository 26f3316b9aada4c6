"""Test the filtered similarity join against a brute-force comparison of every block with every template."""

import random

import pyarrow.parquet as pq
import pytest

from firstday.llm.jobs import license_report
from firstday.llm.licenses import LICENSE_TEMPLATES, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    generate_text,
    words,
)

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def mentions(text):
    doc_words = words(text)
    candidates = (
        (n, label, name.split())
        for name, label in LICENSE_NAMES.items()
        for n in range(len(doc_words))
    )
    return sorted(
        (n, label)
        for n, label, name in candidates
        if doc_words[n : n + len(name)] == name
    )


def matches(text, templates=LICENSE_TEMPLATES, threshold=0.9, stride=24):
    doc_words = words(text)
    results = []
    template_sets = [set(words(template)) for _, template in templates]
    for start in range(0, max(len(doc_words) - stride, 1), stride):
        scores = (
            len(template & set(doc_words[start : start + 2 * stride])) / len(template)
            for template in template_sets
        )
        results += [
            (start, templates[n][0], n, score)
            for n, score in enumerate(scores)
            if score >= threshold
        ]
    return sorted(results)


def run_license_scan(docs, *args, **kwargs):
    rows = scan_licenses(docs, *args, **kwargs).collect()
    return [
        (
            row.doc_id,
            row.n_words,
            [*map(tuple, row.mentions)],
            [*map(tuple, row.matches)],
        )
        for row in rows
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(30)]
    templates = [
        (f"t{n % 7}", " ".join(rng.sample(vocabulary[:24], rng.randint(2, 10))))
        for n in range(12)
    ]
    rows = [
        (n, " ".join(rng.choices(vocabulary, range(30, 0, -1), k=rng.randint(0, 90))))
        for n in range(150)
    ]
    expected = [
        (doc_id, len(words(text)), [], matches(text, templates, threshold, 10))
        for doc_id, text in rows
    ]
    assert (
        sorted(
            run_license_scan(
                documents(spark, rows), templates, threshold=threshold, stride=10
            )
        )
        == expected
    )
    assert sum(len(row[3]) for row in expected) > 20


def test_finds_notices_in_edge_case_and_long_texts(spark):
    modified_notice = "Permission is hereby\n# granted, FREE of charge, to any legal person obtaining a copy of the software"
    long_text = f"{generate_text(1, 60_000)} {modified_notice} {generate_text(2, 500)} CC-BY cc by; Apache\nLicense"
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, "mit licensed, submit license, mit license"),
        (3, "GNU General Public"),
    ]
    actual = run_license_scan(documents(spark, rows))
    assert normalize_rows(actual) == normalize_rows(
        (n, len(words(t)), mentions(t), matches(t)) for n, t in rows
    )
    [(_, _, doc_mentions, doc_matches)] = [row for row in actual if row[0] == 1]
    assert [label for _, label in doc_mentions] == ["cc-by", "cc-by", "apache"] and {
        match[1] for match in doc_matches
    } == {"mit"}


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert run_license_scan(documents(spark, []), phrases={}) == []
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(documents(spark, []), [("empty", "...")])


def test_license_report_matches_brute_force(spark, small_dir):
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        doc_mentions, doc_matches = mentions(doc["text"]), matches(doc["text"])
        mentioned_labels = {label for _, label in doc_mentions}
        mention_bounds = (
            (doc_mentions[0][0], doc_mentions[-1][0]) if doc_mentions else (None, None)
        )
        labels = ",".join(sorted(mentioned_labels)), ",".join(
            sorted(mentioned_labels | {match[1] for match in doc_matches})
        )
        max_score = max((match[3] for match in doc_matches), default=0.0)
        expected.append(
            (
                doc["doc_id"],
                len(words(doc["text"])),
                len(doc_mentions),
                *mention_bounds,
                *labels,
                max_score,
            )
        )
    assert normalize_rows(license_report(spark, small_dir)) == normalize_rows(expected)
