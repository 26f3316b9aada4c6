"""Near-duplicate detection using LSH banding on DartMinHash signatures, with every match verified on the texts.

Two texts share an edge if the weighted Jaccard similarity of their word shingles, each weighted by its count,
meets a threshold. A cluster is a connected component of that graph. No step materializes all pairs in a bucket:

1. Collapse exact duplicates into one node and compute its signature. Each band of the signature is a bucket key.
2. Prune nodes that share no bucket, or have too many unique darts to be similar to any other node. This removes
   large groups of texts that only share a passage. Only the remaining candidates' texts are shuffled.
3. Compare each candidate with one hub, the best-connected node in most of its buckets. This merges a group of
   near duplicates of any size in linear time. Then prune clusters with too many unique darts as well.
4. In buckets with at most one block of texts outside their largest cluster, compare all pairs except those
   within that cluster.
5. In larger buckets, such as those of pages generated from one template, use an exact count of the shingles
   exclusive to a node's cluster to prune nodes that cannot meet the threshold. Compare the rest with a hub
   again, then compare all remaining pairs.

Comparisons run in tiles of bounded size, each of which returns a spanning forest of the edges it finds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import aliased_columns
from firstday.llm.arrays import (
    batch_slices,
    derive_hashes,
    expand_group_indices,
    map_arrow_batches,
    mix64,
    packed_rows,
)
from firstday.llm.components import connected_components, map_to_components
from firstday.llm.corpus import filter_by_verdicts, select_texts
from firstday.llm.dart_minhash import DART_TYPE, compute_signatures
from firstday.llm.words import Words, hash_shingles, count_hashes_per_text
from firstday.sources.workspace import Scratch, prepare_lookup, materialize

# Acceptable probability that a node with a true match is pruned for having too many unique darts.
_PRUNING_MISS_PROBABILITY = 1e-6

# Floating-point tolerance, so that a bound never prunes a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9

# Per-row overhead added to the text size, which bounds a block's row count as well as its bytes.
_ROW_BYTES = 8 << 10

_BATCH_BYTES = 1 << 18
_DIGEST_EXPR = "unhex(sha2(text, 256))"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters.

    With the defaults, the false negative rate is four in a million at the threshold, and lower for more similar
    pairs. A lower threshold needs more or narrower bands. A tile holds two blocks of about `block_bytes`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_darts: int = 5
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_darts, self.block_bytes)
            < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")

    @property
    def n_darts(self) -> int:
        return self.n_bands * self.band_darts

    @property
    def min_shared_darts(self) -> int:
        """Minimum number of darts that matching texts share, except with probability _PRUNING_MISS_PROBABILITY."""
        n, p = self.n_darts, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > _PRUNING_MISS_PROBABILITY
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Assign every row to a near-duplicate cluster and mark the smallest `doc_id` of each cluster as kept.

    Returns `doc_id`, `class_id` (the cluster's kept id), `class_size`, `kept` and `text_hash` for every input row.

    A text shorter than a shingle counts as one shingle. A text without words is clustered only with its exact
    duplicates, and null text is treated as empty. Null ids sort last. Duplicate rows are all counted and returned,
    but exactly one row per cluster is kept; ties on id are broken by text digest. Empty input returns no rows.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    rows = select_texts(docs).withColumn("digest", F.expr(_DIGEST_EXPR))
    members = scratch.store(
        _with_signatures(rows, similarity).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    first_expr = (
        "min(struct(doc_id IS NULL AS is_unnamed, doc_id, digest, row_no)) AS first"
    )
    nodes = members.groupBy("digest", "text_hash", "signature").agg(
        F.expr(first_expr), F.count("*").alias("n_rows")
    )
    nodes = scratch.store(nodes.withColumn("node", F.col("first.row_no")))

    candidates = scratch.store(
        _with_texts(_find_lsh_candidates(nodes, similarity), rows)
    )
    assignments = nodes.selectExpr("digest", "first", "n_rows", "node AS component")
    assignments = materialize(
        map_to_components(
            assignments,
            "component",
            _cluster_candidates(candidates, similarity, scratch),
        )
    )
    clusters = assignments.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("size")
    )
    clusters_by_digest = assignments.join(
        materialize(clusters), "component"
    ).selectExpr(
        "digest",
        "keeper.doc_id AS class_id",
        "size AS class_size",
        "keeper.row_no AS keep_row",
    )
    verdicts = members.join(materialize(clusters_by_digest), "digest")
    return verdicts.selectExpr(
        "doc_id", "class_id", "class_size", "row_no = keep_row AS kept", "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all its columns, for each cluster found by `find_near_duplicates`."""
    with Scratch(docs.sparkSession) as scratch:
        return filter_by_verdicts(
            docs, find_near_duplicates(docs, similarity, scratch=scratch)
        )


def _shingle_counts(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.split(texts)
    return count_hashes_per_text(
        *hash_shingles(words.hashes(), words.counts, shingle_words)
    )


def _with_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace the `text` column with a `signature`, which is null if the text has no words."""
    shingle_words = similarity.shingle_words
    n_darts = similarity.n_darts

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, shingles, counts = _shingle_counts(
                batch["text"], shingle_words
            )
            signatures = packed_rows(
                compute_signatures(text_indices, shingles, counts, len(batch), n_darts)
            )
            has_words = np.bincount(text_indices, minlength=len(batch)) > 0
            yield batch.drop_columns("text").append_column(
                "signature", pc.if_else(has_words, signatures, None)
            )

    schema = "doc_id bigint, text_hash bigint, digest binary, signature binary"
    return map_arrow_batches(
        rows, add_signatures, schema, _BATCH_BYTES, row_bytes=n_darts
    )


def _keys(n_keys: int, darts_per_key: int) -> str:
    """Build SQL that explodes `signature` into one `(place, key)` row per slice of `darts_per_key` darts."""
    slice_bytes = darts_per_key * DART_TYPE.itemsize
    key_expr = (
        f"xxhash64(n, substring(signature, n * {slice_bytes} + 1, {slice_bytes}))"
    )
    return f"posexplode(transform(sequence(0, {n_keys - 1}), n -> {key_expr})) AS (place, key)"


def _find_lsh_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that share at least one band and at least `min_shared_darts` darts with other nodes."""
    nodes = nodes.filter("signature IS NOT NULL").select(
        "node", "digest", "text_hash", "signature"
    )
    criteria = (similarity.n_bands, similarity.band_darts, 1), (
        similarity.n_darts,
        1,
        similarity.min_shared_darts,
    )
    for n_keys, darts_per_key, min_shared in criteria:
        nodes_by_key = nodes.selectExpr("node", _keys(n_keys, darts_per_key)).groupBy(
            "key"
        )
        unique_keys = nodes_by_key.agg(
            F.count("*").alias("n_nodes"), F.max("node").alias("node")
        ).filter("n_nodes = 1")
        pruned_nodes = (
            unique_keys.groupBy("node").count().filter(f"count > {n_keys - min_shared}")
        )
        nodes = materialize(
            nodes.join(pruned_nodes, "node", "left_anti").repartition("node")
        )
    return nodes


def _with_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    matched_rows = rows.drop("digest").join(
        prepare_lookup(nodes.select("text_hash")), "text_hash", "left_semi"
    )
    distinct_texts = (
        matched_rows.select("text")
        .distinct()
        .withColumn("digest", F.expr(_DIGEST_EXPR))
    )
    size_expr = f"CAST(octet_length(text) AS BIGINT) + {_ROW_BYTES} AS size"
    return nodes.join(distinct_texts, "digest").selectExpr(
        "node", "signature", size_expr, "text"
    )


def _cluster_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Cluster the stored candidates and return their `(node, component)` assignments."""
    block_bytes = similarity.block_bytes
    buckets = candidates.selectExpr(
        "node", "size", _keys(similarity.n_bands, similarity.band_darts)
    )
    collisions = buckets.drop("place").join(
        materialize(buckets.groupBy("key").count().filter("count > 1")), "key"
    )
    buckets = materialize(
        collisions.selectExpr(
            "key", "node", "size", "sum(count) OVER (PARTITION BY node) AS reach"
        )
    )

    def merge_clusters(clusters: DataFrame, tiles: DataFrame) -> DataFrame:
        edges = _links(
            tiles.join(candidates.select("node", "text"), "node"), similarity
        )
        return scratch.store(
            map_to_components(
                clusters, "component", connected_components(edges, scratch)
            )
        )

    clusters = merge_clusters(
        candidates.selectExpr("node", "node AS component"),
        _build_hub_tiles(buckets, block_bytes),
    )
    active_nodes = clusters.join(
        _find_isolated_clusters(candidates, clusters, similarity),
        "component",
        "left_anti",
    )
    buckets = materialize(buckets.drop("reach").join(materialize(active_nodes), "node"))
    mixed_buckets = _summarize_mixed_buckets(buckets, block_bytes)
    clusters = merge_clusters(
        clusters,
        _build_cross_cluster_tiles(buckets, mixed_buckets.filter("n_other = 1")),
    )
    if (large_buckets := mixed_buckets.filter("n_other > 1")).isEmpty():
        return clusters

    # Process large buckets last: shingles shared by near duplicates only count as exclusive once they are clustered.
    large_bucket_nodes = (
        buckets.join(large_buckets, "key", "left_semi")
        .drop("component")
        .join(clusters, "node")
    )
    linkable = _filter_linkable_nodes(
        materialize(large_bucket_nodes), candidates, similarity
    )
    clusters = merge_clusters(
        clusters,
        map_to_components(
            _build_hub_tiles(linkable, block_bytes), "component", clusters
        ),
    )
    buckets = materialize(linkable.join(clusters, "node"))
    return merge_clusters(
        clusters,
        _build_cross_cluster_tiles(
            buckets, _summarize_mixed_buckets(buckets, block_bytes)
        ),
    )


def _find_isolated_clusters(
    candidates: DataFrame, clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the clusters that share darts with other clusters at too few signature positions to match any of them."""
    darts = candidates.join(clusters, "node").selectExpr(
        "component", _keys(similarity.n_darts, 1)
    )
    aggregations = {
        "n_nodes": "count(*)",
        "component": "min(component)",
        "last": "max(component)",
    }
    exclusive_darts = (
        darts.groupBy("place", "key")
        .agg(*aliased_columns(aggregations))
        .filter("component = last")
    )
    per_position = exclusive_darts.groupBy("component", "place").agg(
        F.sum("n_nodes").alias("count")
    )
    exclusive_counts = (
        per_position.join(clusters.groupBy("component").count(), ["component", "count"])
        .groupBy("component")
        .count()
    )
    return materialize(
        exclusive_counts.filter(
            f"count > {similarity.n_darts - similarity.min_shared_darts}"
        )
    )


def _filter_linkable_nodes(
    buckets: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(key, node, size, reach)` for the nodes that could match another cluster in the same bucket.

    Shingles exclusive to one of two clusters add to the union of two texts but never to their intersection. At
    threshold t, the exclusive shingle ratios of matching texts therefore sum to at most 1 / t - 1. The hub score
    `reach` is the negated ratio, so nodes with a lower ratio are preferred as hubs.
    """
    nodes = candidates.select("node", "text").join(
        prepare_lookup(buckets.select("node", "component").distinct()), "node"
    )
    ratios = materialize(
        buckets.join(_exclusive_shingle_ratios(nodes, similarity.shingle_words), "node")
    )
    min_ratios = prepare_lookup(
        ratios.groupBy("key").agg(F.min("ratio").alias("least"))
    )
    can_match = (
        F.col("ratio") + F.col("least")
        <= 1 / similarity.threshold - 1 + _ROUNDING_TOLERANCE
    )
    return materialize(
        ratios.join(min_ratios, "key")
        .filter(can_match)
        .selectExpr("key", "node", "size", "-ratio AS reach")
    )


def _exclusive_shingle_ratios(nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each node's ratio of cluster-exclusive to shared shingle weight, or null if it shares no shingles."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, shingles, counts = _shingle_counts(
                batch["text"], shingle_words
            )
            id_columns = {
                name: batch[name].take(text_indices) for name in ("node", "component")
            }
            yield pa.record_batch(
                id_columns | {"shingle": shingles.view(np.int64), "weight": counts}
            )

    weights = map_arrow_batches(
        nodes,
        explode_shingles,
        "node bigint, component bigint, shingle bigint, weight bigint",
        _BATCH_BYTES,
    )
    shared_shingles = (
        weights.groupBy("shingle")
        .agg(F.expr("min(component) != max(component) AS is_common"))
        .filter("is_common")
    )
    ratio_expr = "sum(weight) / sum(weight) FILTER (WHERE is_common) - 1 AS ratio"
    return (
        weights.join(prepare_lookup(shared_shingles), "shingle", "left")
        .groupBy("node")
        .agg(F.expr(ratio_expr))
    )


def _build_hub_tiles(buckets: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair each node with its most frequent hub. A bucket's hub is its node with the highest `reach`.

    Only the hub is replicated across its tiles, so these can be much smaller than a block.
    """
    hubs = materialize(
        buckets.groupBy("key").agg(F.expr("max(struct(reach, node)) AS hub"))
    )
    pair_counts = (
        buckets.join(hubs, "key")
        .filter("node != hub.node")
        .groupBy("node", "size", "hub")
        .count()
    )
    spokes = materialize(
        pair_counts.groupBy("node", "size").agg(
            F.expr("max(struct(count, hub)).hub.node AS hub")
        )
    )
    blocks_per_hub = materialize(
        spokes.groupBy("hub").agg(
            F.expr(f"ceil(8 * sum(size) / {block_bytes}) AS n_blocks")
        )
    )
    salted_spokes = spokes.join(blocks_per_hub, "hub").selectExpr(
        "hub", "node", "pmod(xxhash64(node), n_blocks) AS block"
    )
    replicated_hubs = blocks_per_hub.selectExpr(
        "hub", "hub AS node", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    return salted_spokes.unionByName(replicated_hubs).selectExpr(
        "xxhash64(hub, block) AS tile", "node", "node AS component"
    )


def _summarize_mixed_buckets(buckets: DataFrame, block_bytes: int) -> DataFrame:
    """Return each multi-cluster bucket's largest cluster (`main`), with block counts for it and for the others."""
    return materialize(
        buckets.groupBy("key", "component")
        .agg(
            *aliased_columns({"size": "sum(size)", "roster": "bit_xor(xxhash64(node))"})
        )
        .groupBy("key")
        .agg(
            *aliased_columns(
                {
                    "main": "max(struct(size, component))",
                    "total": "sum(size)",
                    "roster": "bit_xor(roster)",
                }
            )
        )
        .filter("total > main.size")
        # Buckets with identical node sets only need to be compared once.
        .dropDuplicates(["roster"])
        .selectExpr(
            "key",
            "main.component AS main",
            f"ceil(main.size / {block_bytes}) AS n_main",
            f"ceil((total - main.size) / {block_bytes}) AS n_other",
        )
    )


def _build_cross_cluster_tiles(
    buckets: DataFrame, mixed_buckets: DataFrame
) -> DataFrame:
    """Build tiles that cover every node pair in a mixed bucket, except pairs within its largest cluster."""
    block_expr = "IF(component = main, n_other + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_other)) AS block"
    partner_expr = (
        "explode(sequence(0, n_other - 1 + IF(component = main, 0, n_main))) AS partner"
    )
    return (
        buckets.join(mixed_buckets, "key")
        .selectExpr("key", "node", "component", block_expr, partner_expr)
        .selectExpr(
            "xxhash64(key, least(block, partner), greatest(block, partner)) AS tile",
            "node",
            "component",
        )
    )


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges `(a, b)` that connect the components of all similar texts within each tile."""
    shingle_words = similarity.shingle_words
    threshold = similarity.threshold

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        intersection = _intersection_weights(
            *_shingle_counts(tile["text"].combine_chunks(), shingle_words), len(tile)
        )
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        adjacency = (intersection / union >= threshold) | (
            components[:, None] == components
        )
        roots = np.arange(len(tile))
        while not np.array_equal(
            roots, min_roots := np.where(adjacency, roots, len(tile)).min(axis=1)
        ):
            roots = min_roots[min_roots]
        is_relabeled = components != components[roots]
        return pa.table(
            {"a": components[is_relabeled], "b": components[roots[is_relabeled]]}
        )

    forests = (
        tiles.select("tile", "component", "text")
        .groupBy("tile")
        .applyInArrow(build_spanning_forest, "a long, b long")
    )
    return forests.distinct()


def _intersection_weights(
    text: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the weighted intersection of every pair of texts: the sum over shingles of the smaller count."""
    # Numbering each occurrence of a shingle reduces this to the size of a set intersection.
    entry_indices, occurrences = expand_group_indices(counts)
    hashes = derive_hashes(shingles[entry_indices], occurrences)
    order = np.argsort(hashes)
    postings = text[entry_indices[order]]
    hashes = hashes[order]
    posting_starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    posting_lengths = np.diff(posting_starts, append=len(postings))
    # Deduplicate shingles with identical posting lists, so each list enters the matrix product only once.
    fingerprints = np.add.reduceat(
        mix64(postings.astype(np.uint64) + np.uint64(1)), posting_starts
    )
    _, unique_indices, multiplicities = np.unique(
        fingerprints, return_index=True, return_counts=True
    )
    intersection = np.zeros((n_texts, n_texts))
    for batch in batch_slices(np.full(len(unique_indices), n_texts), 1 << 20):
        list_indices, offsets = expand_group_indices(
            posting_lengths[unique_indices[batch]]
        )
        incidence = np.zeros((n_texts, batch.stop - batch.start))
        incidence[
            postings[posting_starts[unique_indices[batch]][list_indices] + offsets],
            list_indices,
        ] = 1
        intersection += (incidence * multiplicities[batch]) @ incidence.T
    return intersection
