"""Test hash-index deduplication against a dictionary-based reference implementation."""

from collections import Counter

import pytest

from firstday.llm.exact_duplicates import (
    Directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from firstday.llm.jobs import exact_duplicate_groups
from firstday.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL
from firstday.sources.workspace import Scratch
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    normalize_rows,
    generate_text,
    run_sql,
)

LONG_TEXT = generate_text(0, 50_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"Text {n % 70}") for n in range(100)),
    *((100 + n, "HOT text" if n % 2 else "hot TEXT") for n in range(100)),
    *enumerate(
        [
            "Été",
            "ÉTé",
            "été",
            "été ",
            "K",
            "K",
            LONG_TEXT,
            LONG_TEXT.upper(),
            LONG_TEXT + "!",
        ],
        300,
    ),
]


def expected_dedup_rows(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(ascii_lower(text), []).append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(("key_bits", "has_collisions"), [(62, False), (4, True)])
def test_groups_by_content_despite_hash_collisions(spark, key_bits, has_collisions):
    actual = find_exact_duplicates(
        documents(spark, ROWS), capacity=6, key_bits=key_bits
    ).collect()
    assert normalize_rows(row[:4] for row in actual) == normalize_rows(
        expected_dedup_rows(ROWS)
    )
    assert (
        any(row.chain_position for row in actual) == has_collisions
        and len({row.bucket for row in actual}) > 2
    )


def test_directory_doubles_and_splits_only_overflowing_buckets(spark):
    keys_df = spark.createDataFrame(
        [(key,) for key in (0, 1, 2, 3, 4, 20, 40, 63)], "key long"
    )
    directory = Directory.grow(keys_df, capacity=4, key_bits=6, scratch=Scratch(spark))
    slots_per_bucket = Counter(
        (row.bucket, row.local_depth) for row in directory.slots.collect()
    )
    assert directory.depth == 4 and slots_per_bucket == {
        (0, 4): 1,
        (1, 4): 1,
        (2, 3): 2,
        (4, 2): 4,
        (8, 1): 8,
    }
    routed_df = directory.route(keys_df).selectExpr(
        "key", "bucket", "spark_partition_id()"
    )
    assert sorted(routed_df.collect())[3:] == [
        (3, 0, 0),
        (4, 1, 0),
        (20, 4, 2),
        (40, 8, 4),
        (63, 8, 4),
    ]


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert normalize_rows(deduped_df.select("doc_id")) == normalize_rows(
        row[:1] for row in expected_dedup_rows(ROWS) if row[3]
    )
    assert {row[:2] for row in deduped_df.collect()} <= set(ROWS)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_exact_duplicate_groups_match_duckdb(spark, small_dir):
    assert_same_rows(
        exact_duplicate_groups(spark, small_dir),
        run_sql(EXACT_DUPLICATE_GROUPS_SQL, small_dir),
    )
