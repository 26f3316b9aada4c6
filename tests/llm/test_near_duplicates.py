"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from firstday.llm import near_duplicates as module
from firstday.llm.components import connected_components
from firstday.llm.dart_minhash import compute_signatures
from firstday.llm.jobs import near_duplicate_classes
from firstday.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    generate_text,
    words,
)


def expected_dedup_rows(rows):
    """Compute the expected `(doc_id, class_id, class_size, kept)` rows by brute force."""
    tokenized = [words(text) for _, text in rows]
    shingle_counts = [
        Counter(
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        )
        for tokens in tokenized
    ]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        is_similar = overlap and 5 * overlap >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - overlap
        )
        if clusters[a] is not clusters[b] and (
            is_similar or (rows[a][1] or "") == (rows[b][1] or "")
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    canonical_indices = [
        min(cluster, key=lambda n: (rows[n][0] is None, rows[n][0] or 0, n))
        for cluster in clusters
    ]
    return [
        (rows[n][0], rows[canonical_idx][0], len(clusters[n]), n == canonical_idx)
        for n, canonical_idx in enumerate(canonical_indices)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(3)
    base = rng.exponential(scale, 40)
    weights = np.stack(
        [
            base,
            base,
            base * 0.5,
            base * rng.uniform(0.2, 3, 40),
            np.where(base > scale, base, 0),
        ]
    )
    set_ids, element_ids = np.nonzero(weights)
    signatures = compute_signatures(
        set_ids,
        rng.integers(0, 2**63, 40).astype(np.uint64)[element_ids],
        weights[set_ids, element_ids],
        5,
        4096,
    )
    for other, signature in zip(weights, signatures):
        similarity = np.minimum(base, other).sum() / np.maximum(base, other).sum()
        assert (signature == signatures[0]).mean() == pytest.approx(
            similarity, abs=0.03
        )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 400)]
        + [(7, 6), (500, 500)]
    )
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).toPandas()
    groups = sorted(sorted(nodes) for _, nodes in components.groupby("component").node)
    assert groups == [list(range(41)), list(range(100, 400)), [500]]


def test_connected_components_plan_size_estimate_stays_bounded(spark):
    components_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 1 << 20
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of each tile in every comparison round."""
    sizes, original_links = [], module._links

    def record_tile_sizes(tiles, similarity):
        sizes.append([row["count"] for row in tiles.groupBy("tile").count().collect()])
        return original_links(tiles, similarity)

    monkeypatch.setattr(module, "_links", record_tile_sizes)
    return sizes


def test_large_cluster_and_shared_passage_scale_linearly(spark, tile_sizes):
    shared_passage_texts = [
        f"{generate_text(4, 100)} {generate_text(100 + n // 2, 160)} end{n}"
        for n in range(300)
    ]
    texts = [
        *shared_passage_texts,
        generate_text(2, 200),
        *(apply_random_edits(generate_text(2, 200), n, 3) for n in range(300)),
    ]
    results = find_near_duplicates(documents(spark, list(enumerate(texts)))).collect()
    assert all(row.class_id == min(row.doc_id // 2 * 2, 300) for row in results)
    hub_tile_sizes, cross_cluster_tile_sizes = tile_sizes
    assert (
        sum(hub_tile_sizes) < 2 * len(texts)
        and max(hub_tile_sizes) < 100
        and not cross_cluster_tile_sizes
    )


@pytest.mark.parametrize(
    "fewest_own_words", [26, 20], ids=["all fall short", "some reach the threshold"]
)
def test_templated_pages_scale_linearly(spark, tile_sizes, fewest_own_words):
    # The template has 200 shingles, so two pages are near duplicates if they add at most 50 words combined.
    template = " ".join(f"w{n}" for n in range(204))
    pages = [
        " ".join([template, *(f"p{n}x{k}" for k in range(fewest_own_words + n % 17))])
        for n in range(300)
    ]
    rows = list(enumerate([*pages, *(f"{page} more" for page in pages[::5])]))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_bytes=100_000)
    ).drop("text_hash")
    assert normalize_rows(result_df) == normalize_rows(expected_dedup_rows(rows))
    assert sum(map(sum, tile_sizes)) < 4 * len(rows)


def test_clusters_match_brute_force_with_bounded_tile_sizes(spark, tile_sizes):
    edit_chain = [generate_text(1, 200)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    unique_words_text = " ".join(f"w{n}" for n in range(104))
    texts = [
        *edit_chain,
        *(apply_random_edits(generate_text(2, 300), n, n % 2) for n in range(240)),
        *(apply_random_edits(generate_text(3, 150), n, 1 + n % 4) for n in range(50)),
        *(
            f"{generate_text(4, 100)} {generate_text(100 + n, 5 + 2 * n)}"
            for n in range(60)
        ),
        *(
            f"{generate_text(6, 150)} {generate_text(a, 20)} {generate_text(b, 20)}"
            for a, b in combinations(range(200, 209), 2)
        ),
        *(" ".join(unique_words_text.split()[:n]) for n in (104, 84, 67)),
        *("spam " * 50, "spam " * 55, "spam " * 500, "Two words", "two, WORDS!", "two"),
        *(
            generate_text(5, 40_000),
            apply_random_edits(generate_text(5, 40_000), 0, 500),
            generate_text(5, 20_000),
        ),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_bytes=100_000)
    ).drop("text_hash")
    assert normalize_rows(result_df) == normalize_rows(expected_dedup_rows(rows))
    assert all(0 < max(sizes) < 45 for sizes in tile_sizes)


def test_empty_input_and_invalid_config(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_near_duplicate_report_matches_brute_force(spark, tiny_dir):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    expected = expected_dedup_rows(list(zip(docs.doc_id.tolist(), docs.text)))
    assert normalize_rows(near_duplicate_classes(spark, tiny_dir)) == normalize_rows(
        expected
    )
