"""Test the positional index against a brute-force scan of every position in every text."""

import random

import pytest

from firstday.llm import phrase_index
from firstday.llm.decontamination import measure_contamination, drop_contaminated
from firstday.llm.jobs import contamination_report
from firstday.llm.jobs_sql import CONTAMINATION_REPORT_SQL
from firstday.llm.phrase_index import PhraseIndex
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    generate_text,
    run_sql,
    words,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "1 AS member", "2 AS term"
    )


def find_shortest_matches(text, item, window, slop):
    """Yield `(start, end, exact)` for each phrase's shortest match at each start position."""
    doc_words, item_words = words(text), words(item)
    width = min(window or len(item_words), len(item_words))
    for phrase in {
        tuple(item_words[n : n + width])
        for n in range(len(item_words) - width + 1)
        if width
    }:
        for start in (
            position for position, word in enumerate(doc_words) if word == phrase[0]
        ):
            lookahead = iter(
                enumerate(doc_words[start : start + width + slop], start + 1)
            )
            ends = [
                next((end for end, word in lookahead if word == term), None)
                for term in phrase
            ]
            if ends[-1]:
                yield start, ends[-1], ends[-1] - start == width


@pytest.fixture(scope="module")
def repetitive(spark, tmp_path_factory):
    """A corpus indexed in many small segments, with a tiny vocabulary to produce many near matches."""
    rng = random.Random(2)
    path = str(tmp_path_factory.mktemp("index") / "postings")
    rows = [
        (n, " ".join(rng.choices("abcDe", [8, 5, 3, 2, 1], k=rng.randint(0, 60))))
        for n in range(80)
    ]
    items = [
        (n, ", ".join(rng.choices("abcdez", [8, 5, 3, 2, 1, 1], k=n % 9)))
        for n in range(27)
    ]
    PhraseIndex.build(documents(spark, rows), path, segment_bytes=1_500)
    return rows, items, PhraseIndex.load(spark, path)


@pytest.mark.parametrize(("window", "slop"), [(None, 0), (5, 0), (None, 2), (6, 1)])
def test_passages_cover_exactly_the_matching_words(
    spark, repetitive, monkeypatch, window, slop
):
    rows, items, index = repetitive
    monkeypatch.setattr(phrase_index, "MAX_BROADCAST_BYTES", 10**9 * slop)
    monkeypatch.setattr(phrase_index, "_CANDIDATES_AT_ONCE", 200)
    passages = index.search(
        create_benchmark_df(spark, items), window=window, slop=slop, block_bytes=700
    ).collect()
    actual = [
        (p.doc_id, int(p.item_id), p.exact, position)
        for p in passages
        for position in range(p.start, p.end)
    ]
    expected = {
        (doc_id, item_id, exact, position)
        for doc_id, text in rows
        for item_id, item in items
        for start, end, exact in find_shortest_matches(text, item, window, slop)
        for position in range(start, end)
    }
    assert sorted(actual) == sorted(expected) and {row[2] for row in actual} == {
        True,
        not slop,
    }


def test_finds_quotes_in_every_batch_of_large_segment(spark, tmp_path):
    quote = " ".join(f"quoted{n}" for n in range(12))
    rows = [
        (n, f"{generate_text(n, 9_000)} {quote}" if n % 3 else None) for n in range(31)
    ]
    assert sum(len(text or "") for _, text in rows) > 2 * phrase_index._BATCH_BYTES
    index = PhraseIndex.build(
        documents(spark, rows).coalesce(1), str(tmp_path / "postings")
    )
    actual = index.search(create_benchmark_df(spark, [(1, quote)]), window=10).select(
        "doc_id", "start", "end"
    )
    ends = {doc_id: len(words(text)) for doc_id, text in rows if text}
    assert normalize_rows(actual) == normalize_rows(
        [(doc_id, end - 12, end) for doc_id, end in ends.items()]
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, tmp_path):
    quote = generate_text(7, 30)
    items = [
        (10, quote),
        (9, quote.upper()),
        (9, quote),
        (None, "comes twice"),
        (3, None),
        (4, "?!"),
        (5, "same ID"),
    ]
    quote_prefix = " ".join(quote.split()[:9])
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 80_000)} {quote}"),
        (2, quote_prefix),
        (3, quote.removeprefix(quote_prefix)),
    ]
    expected = []
    for doc_id, text in rows:
        hits = [
            (item_id, *match)
            for item_id, item in items
            for match in find_shortest_matches(text, item, 10, 0)
        ]
        n_hit = len(
            {position for _, start, end, _ in hits for position in range(start, end)}
        )
        matched_item_ids = sorted({str(hit[0]) for hit in hits if hit[0] is not None})
        expected.append((doc_id, len(words(text)), n_hit, matched_item_ids, n_hit > 0))
    docs = documents(spark, rows)
    benchmark = create_benchmark_df(spark, items)
    index = PhraseIndex.build(docs, str(tmp_path / "index"))
    assert normalize_rows(
        measure_contamination(index, benchmark).drop("text_hash")
    ) == normalize_rows(expected)
    clean_rows = [row for row, report_row in zip(rows, expected) if not report_row[-1]]
    assert normalize_rows(
        drop_contaminated(docs, benchmark).select("doc_id", "text")
    ) == normalize_rows(clean_rows)
    assert [
        row.n_hit
        for row in measure_contamination(
            index, create_benchmark_df(spark, [])
        ).collect()
    ] == [0] * len(rows)
    assert (
        measure_contamination(
            PhraseIndex.build(documents(spark, []), str(tmp_path / "empty")), benchmark
        ).collect()
        == []
    )


def test_contamination_report_matches_duckdb(spark, small_dir):
    assert_same_rows(
        contamination_report(spark, small_dir),
        run_sql(CONTAMINATION_REPORT_SQL, small_dir),
    )
