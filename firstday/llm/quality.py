"""A quality filter trained on pairwise preferences (Bradley and Terry 1952).

A text's strength is a weighted sum of its features, and the probability that one text is preferred to another is
the logistic function of the difference in their strengths. The weights are fitted to a bounded sample of pairs.
Pairs only give a relative ranking, so the rejection threshold is a quantile of the strengths across the whole
corpus: either one set by the caller, or the one that best agrees with all the labels.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, IntegerType

from firstday.llm.arrays import (
    map_arrow_batches,
    counts_to_offsets,
    packed_rows,
    unpack_rows,
)
from firstday.llm.corpus import filter_by_verdicts, select_texts
from firstday.llm.learning import stratified_sample, fit_logistic
from firstday.llm.quality_features import N_FEATURES, describe
from firstday.sources.workspace import materialize

MAX_LABELLED_ROWS = 8_000
MAX_PAIRS = 32_000

# Strengths are quantized at this resolution and clipped to +/- _MAX_STEPS to keep their exact histogram small.
_STEPS_PER_UNIT = 256
_MAX_STEPS = 64 * _STEPS_PER_UNIT

_RUN_BYTES = 1 << 18


def preference_pairs(
    labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS, opponents: int = 8
) -> DataFrame:
    """Build `(better_id, worse_id)` pairs from a sample of at most `max_rows` `(doc_id, quality)` labels.

    Each majority-class document is paired with up to `opponents` minority-class documents, assigned round-robin.
    """
    sample = stratified_sample(
        labels.withColumn("draw", F.xxhash64("doc_id")), "quality", "draw", max_rows
    )
    sample = sample.toArrow().sort_by("draw")
    better_ids, worse_ids = (
        sample["doc_id"].to_numpy()[sample["quality"].to_numpy() == label]
        for label in (1, 0)
    )
    n_minority, n_majority = sorted([len(better_ids), len(worse_ids)])
    majority_idx, shift = (
        axis.ravel()
        for axis in np.meshgrid(
            np.arange(n_majority), np.arange(min(opponents, n_minority))
        )
    )
    pair_indices = [majority_idx, (majority_idx + shift) % max(n_minority, 1)]
    better_idx, worse_idx = (
        pair_indices if len(better_ids) == n_majority else pair_indices[::-1]
    )
    pairs = pa.table(
        {"better_id": better_ids[better_idx], "worse_id": worse_ids[worse_idx]}
    )
    return labels.sparkSession.createDataFrame(pairs)


@dataclass(frozen=True, eq=False)
class Ranker:
    """A linear Bradley-Terry model with one weight per text feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pairs: DataFrame,
        *,
        max_pairs: int = MAX_PAIRS,
        penalty: float = 0.01,
    ) -> "Ranker":
        """Minimise the logistic loss on the feature differences of at most `max_pairs` `(better_id, worse_id)` pairs.

        Pairs with an unknown or null id are dropped. If several texts share an id, the one with the lowest hash is used.
        """
        pairs = pairs.select("better_id", "worse_id").dropna()
        pairs = materialize(
            pairs.orderBy(F.xxhash64(*pairs.columns), *pairs.columns).limit(max_pairs)
        )
        # Safe to broadcast because `max_pairs` bounds its size.
        paired_ids = F.broadcast(
            pairs.selectExpr("explode(array(better_id, worse_id)) AS doc_id")
        )
        training_docs = select_texts(docs).join(paired_ids, "doc_id", "left_semi")
        training_docs = training_docs.groupBy("doc_id").agg(
            F.min_by("text", "text_hash").alias("text")
        )
        feature_table = _map_features(
            training_docs, packed_rows, "features", BinaryType()
        ).toArrow()
        features = unpack_rows(feature_table["features"], np.float64, N_FEATURES)
        id_to_row = {
            doc_id: row_idx
            for row_idx, doc_id in enumerate(feature_table["doc_id"].to_pylist())
        }
        valid_pairs = [
            (id_to_row[a], id_to_row[b])
            for a, b in sorted(pairs.collect())
            if a in id_to_row and b in id_to_row
        ]
        better_idx, worse_idx = np.array(valid_pairs, np.int64).reshape(-1, 2).T
        return cls(
            fit_logistic(
                features[better_idx] - features[worse_idx],
                np.ones(len(valid_pairs)),
                penalty,
            )
        )

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash` and `steps` (the quantized strength) for every row."""

        def compute_quantized_strengths(features: np.ndarray) -> pa.Array:
            steps = np.rint(features @ self.weights * _STEPS_PER_UNIT)
            return pa.array(steps.clip(-_MAX_STEPS, _MAX_STEPS).astype(np.int32))

        return _map_features(
            select_texts(docs), compute_quantized_strengths, "steps", IntegerType()
        )


def _map_features(
    df: DataFrame,
    transform: Callable[[np.ndarray], pa.Array],
    output_col: str,
    output_type: DataType,
) -> DataFrame:
    """Replace `text` with a column computed by applying `transform` to its features."""

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns("text").append_column(
                output_col, transform(describe(batch["text"]))
            )
            for batch in batches
        )

    return map_arrow_batches(
        df,
        featurize_partition,
        df.drop("text").schema.add(output_col, output_type),
        _RUN_BYTES,
        N_FEATURES,
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    ranker: Ranker | None = None,
) -> DataFrame:
    """Score every text using `(doc_id, quality)` labels, where 1 is preferred to 0, and flag low scores for rejection.

    Unless a `ranker` is given, one is fitted to pairs from at most `max_labelled_rows` labelled documents. The threshold
    is the `reject_share` quantile of all strengths, or by default the quantile that misclassifies the fewest labels.
    Returns `doc_id`, `text_hash`, `strength`, `score` (the probability of being preferred to a text exactly at the
    threshold) and `kept` (true if the score is at least 0.5) for every row.

    Null texts are scored as empty strings. Equal strengths get the same result, so ties at the quantile are all kept.
    Labels that are null, or whose id is null or not in `docs`, are ignored; unless both classes have labels, all texts
    get the same strength and are kept. Rows with null or duplicate ids are preserved. Empty input returns no rows.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    labels = labels.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(quality AS INT) AS quality"
    )
    labels = labels.filter("quality IN (0, 1)").distinct()
    labels = materialize(
        labels.join(
            select_texts(docs).select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    ranker = ranker or Ranker.fit(docs, preference_pairs(labels, max_labelled_rows))
    scored = materialize(ranker.strengths(docs))

    histogram = _score_histogram(scored)
    if reject_share is None:
        labelled = scored.join(labels, "doc_id")
        threshold_bin = _find_best_threshold(
            _score_histogram(labelled.filter("quality = 0")),
            _score_histogram(labelled.filter("quality = 1")),
        )
        n_rejected = int(histogram[:threshold_bin].sum()) if ranker.weights.any() else 0
    else:
        n_rejected = int(round(reject_share * histogram.sum(), 6))
    threshold = _quantile(histogram, n_rejected)
    return scored.selectExpr(
        "doc_id",
        "text_hash",
        f"steps / {_STEPS_PER_UNIT} AS strength",
        f"1 / (1 + exp(({threshold}D - steps) / {_STEPS_PER_UNIT})) AS score",
        f"steps >= {threshold}D AS kept",
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that `score_quality` keeps with the same options, preserving all columns."""
    return filter_by_verdicts(docs, score_quality(docs, labels, **kwargs))


def _score_histogram(scored: DataFrame) -> np.ndarray:
    """Count the rows at each quantized strength, from lowest to highest."""
    counts = scored.groupBy("steps").count().toArrow()
    histogram = np.zeros(2 * _MAX_STEPS + 1, np.int64)
    histogram[counts["steps"].to_numpy() + _MAX_STEPS] = counts["count"].to_numpy()
    return histogram


def _find_best_threshold(
    negative_counts: np.ndarray, positive_counts: np.ndarray
) -> int:
    """Return the threshold bin that minimises false negatives plus false positives, taking the middle one on ties."""
    errors = counts_to_offsets(positive_counts) - counts_to_offsets(negative_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2])


def _quantile(histogram: np.ndarray, n_below: int) -> float:
    """Return a threshold, in steps, with at most `n_below` rows below it, midway between adjacent non-empty bins."""
    nonempty_bins = np.flatnonzero(histogram)
    if not len(nonempty_bins):
        return 0.0
    padded_bins = np.concatenate(
        [[nonempty_bins[0]], nonempty_bins, [nonempty_bins[-1] + 1]]
    )
    n_bins_below = np.searchsorted(
        np.cumsum(histogram[nonempty_bins]), n_below, side="right"
    )
    return float(padded_bins[n_bins_below : n_bins_below + 2].mean() - _MAX_STEPS)
