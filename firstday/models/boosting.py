"""Gradient boosting of three-leaf trees on squared loss (Friedman 2001), using distributed histograms.

Both splits of every tree are the best ones for that round's residuals, bag and features. The second split needs
histograms on either side of the root split, which would take two passes per tree. Instead, each pass speculatively
uses the root split predicted by the previous pass. If the histograms confirm it, the tree is complete; otherwise the
pass is repeated with the correct split, so a misprediction never changes a tree. All training sets share each pass.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.param import TypeConverters

from firstday.models.base import FunctionModel, RegressionModel, Regressor, param
from firstday.models.boosting_rows import (
    BIN_SLOTS,
    BinnedRows,
    RoundSample,
    HistogramRequest,
)
from firstday.models.order_statistics import values_at_ranks
from firstday.models.predictors import Trees
from firstday.models.training import TrainingSets
from firstday.operators.partials import Arrays, KeyedArrays
from firstday.sources.workspace import get_shared_folder

# Fixed-point precision of the residuals. Fewer bits are used if their sum over all rows could overflow.
_RESIDUAL_BITS = 34

# Number of candidate features for predicting the next tree's root split, chosen by highest most recent gain.
N_SPECULATIVE_FEATURES = 5

# Sentinel split that sends every row to the left child.
_NO_SPLIT = (0, BIN_SLOTS - 1)


@dataclass(frozen=True)
class BoostingFit:
    """The trees up to the best round, and the training and validation MSE after each completed round."""

    trees: Trees
    train_l2: np.ndarray
    valid_l2: np.ndarray

    @property
    def best_round(self) -> int:
        return len(self.trees.side)


class BoostedTrees(Regressor):
    """Gradient-boosted trees initialised with the mean label. Features are not scaled."""

    numRounds = param("numRounds", "number of trees", TypeConverters.toInt)
    learningRate = param(
        "learningRate", "share of a leaf's mean residual that its tree takes"
    )
    minLeafRows = param(
        "minLeafRows", "fewest rows of the bag in a leaf", TypeConverters.toInt
    )
    maxBins = param("maxBins", "most bins per feature, 2 to 256", TypeConverters.toInt)
    rowShare = param("rowShare", "chance of a row to be in a bag")
    bagRounds = param(
        "bagRounds", "trees after which the bag is redrawn", TypeConverters.toInt
    )
    featureShare = param("featureShare", "share of the features that a tree may use")
    seed = param("seed", "seed of all random draws", TypeConverters.toInt)

    def __init__(self, **params):
        defaults = {
            "numRounds": 100,
            "learningRate": 0.1,
            "minLeafRows": 20,
            "maxBins": 255,
            "rowShare": 1.0,
            "bagRounds": 1,
            "featureShare": 1.0,
            "seed": 0,
        }
        super().__init__(defaults, **params)

    def _fit_sets(self, training: TrainingSets) -> list[RegressionModel]:
        return [FunctionModel(fit.trees) for fit in self.boost(training)]

    def draw(self, round_no: int, n_features: int) -> RoundSample:
        """Sample the features and the bag for a zero-based round. Deterministic for a given seed."""
        get = self.getOrDefault
        shuffled = np.random.default_rng([get("seed"), 0, round_no]).permutation(
            n_features
        )
        features = np.sort(shuffled[: max(1, round(get("featureShare") * n_features))])
        bag_rng = np.random.default_rng([get("seed"), 1, round_no // get("bagRounds")])
        odd_multiplier = bag_rng.integers(1 << 63, dtype=np.uint64) * 2 + 1
        return RoundSample(
            features, odd_multiplier, np.uint64(math.ceil(get("rowShare") * 2**64) - 1)
        )

    def boost(
        self,
        training: TrainingSets,
        held_out: Sequence[set[int]] | None = None,
        patience: int | None = None,
    ) -> list[BoostingFit]:
        """Fit each training set and track the validation error on its `held_out` cells. Sets must be non-empty.

        With `patience`, a set stops early after that many consecutive rounds without a lower validation error.
        """
        self._check_settings()
        validation = training.with_sets(held_out or [()] * len(training.sets))
        encodings = _fit_encodings(training, validation, self.getOrDefault("maxBins"))
        settings = [
            self.getOrDefault(name)
            for name in ("numRounds", "learningRate", "minLeafRows")
        ]
        runs = [_BoostingState(*settings, patience) for _ in encodings]
        sampler = cache(lambda round_no: self.draw(round_no, len(encodings[0].edges)))
        search = partial(
            _find_best_splits,
            rate=self.getOrDefault("learningRate"),
            min_rows=self.getOrDefault("minLeafRows"),
        )
        with _bin_rows(training, validation, encodings) as rows:
            while requests := {
                set_no: run.request(sampler)
                for set_no, run in enumerate(runs)
                if not run.is_done
            }:
                for set_no, result in rows.histograms(requests, search).items():
                    if tree := runs[set_no].advance(
                        requests[set_no], _PassResult(*result)
                    ):
                        rows.add_tree(set_no, tree)
        return [
            run.result(*per_set)
            for run, *per_set in zip(runs, encodings, training.sizes, validation.sizes)
        ]

    def _check_settings(self) -> None:
        get = self.getOrDefault
        if not 2 <= get("maxBins") <= BIN_SLOTS:
            raise ValueError(f"maxBins must lie between 2 and {BIN_SLOTS}")
        if min(get("numRounds"), get("minLeafRows"), get("bagRounds")) < 1:
            raise ValueError("numRounds, minLeafRows and bagRounds must be positive")
        if not all(
            0 < get(name) <= 1 for name in ("learningRate", "rowShare", "featureShare")
        ):
            raise ValueError(
                "learningRate, rowShare and featureShare must lie in (0, 1]"
            )


@dataclass(frozen=True, eq=False)
class _Encoding:
    """Quantises one set's rows: features to bin indices, and labels to fixed-point offsets from a base value."""

    edges: np.ndarray
    base: float
    unit: float

    def __call__(self, features: np.ndarray, labels: np.ndarray) -> Arrays:
        bins = np.stack(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(self.edges, features)
            ]
        )
        return bins, np.rint((labels - self.base) / self.unit)

    def decoded(self, trees: Trees) -> Trees:
        """Convert trees fitted on quantised data back to the original feature and label scales."""
        pad_width = ((0, 0), (0, BIN_SLOTS - self.edges.shape[1]))
        edges = np.pad(self.edges, pad_width, constant_values=np.finfo(np.float64).max)
        threshold = edges[trees.feature, trees.threshold]
        unit = self.unit
        return replace(
            trees,
            base=self.base,
            threshold=threshold,
            steps=trees.steps * unit,
            gain=trees.gain * unit**2,
        )


class _PassResult(NamedTuple):
    """One set's losses from a pass, and the best splits for the left child, right child, root and next root.

    `places` holds the position of each split's feature among the sampled features.
    `sides` holds the row count and residual sum of each child; `stems` holds the same for the rows left of its split.
    `root_gains` holds the best root split gain for each of the round's features.
    """

    loss: list[int]
    gains: list[float]
    places: list[int]
    bins: list[int]
    sides: list[list[float]]
    stems: list[list[float]]
    root_gains: list[float]


class _BoostingState:
    """The trees fitted so far for one set, with the sums of squared training and validation errors."""

    def __init__(self, n_rounds: int, rate: float, min_rows: int, patience: int | None):
        self.n_rounds = n_rounds
        self.rate = rate
        self.min_rows = min_rows
        self.patience = patience
        self.table: list[list] = []
        self.losses: list[list[int]] = []
        self.last_gains: dict[int, float] = {}
        self.best_round, self.expected_root = 0, _NO_SPLIT

    @property
    def is_done(self) -> bool:
        rounds_since_best = len(self.losses) - self.best_round
        return len(self.losses) == self.n_rounds or bool(
            self.patience and rounds_since_best >= self.patience
        )

    def request(self, sampler: Callable[[int], RoundSample]) -> HistogramRequest:
        """Build the histogram request for the next pass. `sampler` returns the sample for a given round."""
        next_sample = sampler(len(self.table) + 1)
        ranked = sorted(
            next_sample.features.tolist(),
            key=lambda feature: -self.last_gains.get(feature, math.inf),
        )
        speculative_sample = next_sample._replace(
            features=np.sort(ranked[:N_SPECULATIVE_FEATURES])
        )
        return HistogramRequest(
            sampler(len(self.table)), self.expected_root, speculative_sample
        )

    def advance(
        self, request: HistogramRequest, pass_result: _PassResult
    ) -> list | None:
        """Update the state with the result of a pass, and return the round's tree if it is complete."""
        loss, gains, positions, bins, child_stats, left_leaf_stats, root_gains = (
            pass_result
        )
        self.last_gains.update(zip(request.draw.features.tolist(), root_gains))
        if len(self.losses) < len(self.table):
            if (
                not (self.patience and self.losses)
                or loss[1] < self.losses[self.best_round - 1][1]
            ):
                self.best_round = len(self.table)
            self.losses.append(loss)
        if self.is_done:
            return None
        sampled_features = [request.draw.features] * 3 + [request.next_draw.features]
        *child_splits, root, next_root = (
            (int(features[position]), bin_no) if gain else _NO_SPLIT
            for features, gain, position, bin_no in zip(
                sampled_features, gains, positions, bins
            )
        )
        if root != request.split:
            self.expected_root = root
            return None

        side = int(gains[1] >= gains[0])
        sibling, branch, left_leaf = np.array(
            [child_stats[1 - side], child_stats[side], left_leaf_stats[side]]
        )
        values = [
            round(self.rate * total / max(count, 1))
            for count, total in (sibling, left_leaf, branch - left_leaf)
        ]
        steps = np.diff(values, prepend=0.0).tolist()
        features, thresholds = zip(root, child_splits[side])
        self.table.append([*features, *thresholds, side, *steps, gains[2], gains[side]])
        self.expected_root = next_root
        return self.table[-1]

    def result(self, encoding: _Encoding, n_train: int, n_valid: int) -> BoostingFit:
        mse = (
            np.array(self.losses, np.float64)
            * encoding.unit**2
            / np.maximum([n_train, n_valid], 1)
        )
        return BoostingFit(
            encoding.decoded(Trees.from_table(self.table[: self.best_round])), *mse.T
        )


def _find_best_splits(totals: Arrays, rate: float, min_rows: int) -> tuple:
    """Reduce a set's histograms to the fields of a `_PassResult`. A plain tuple avoids serialising the class."""
    loss, *histograms = totals
    # Cumulative row counts and residual sums per side, feature and bin.
    current_hist, next_hist = (histogram.cumsum(axis=-1) for histogram in histograms)
    child_stats = current_hist[:, :, 0, -1].astype(np.float64)
    # Approximate this round's residual update as the learning rate times each side's mean residual.
    approx_update = rate * child_stats[:, 1] / np.maximum(child_stats[:, 0], 1)
    nodes = [
        node.astype(np.float64)
        for node in (*current_hist, current_hist.sum(axis=0), next_hist.sum(axis=0))
    ]
    nodes[3][1] -= (approx_update[:, None, None] * next_hist[:, 0]).sum(axis=0)
    bin_gains = [_split_gains(*node, min_rows) for node in nodes]
    gains = [float(gain.max()) for gain in bin_gains]
    positions, bins = (
        index.tolist()
        for index in np.divmod([gain.argmax() for gain in bin_gains], BIN_SLOTS)
    )
    left_leaf_stats = [
        nodes[i][:, positions[i], bins[i] if gains[i] else _NO_SPLIT[1]].tolist()
        for i in (0, 1)
    ]
    return (
        loss.tolist(),
        gains,
        positions,
        bins,
        child_stats.tolist(),
        left_leaf_stats,
        bin_gains[2].max(axis=1).tolist(),
    )


def _split_gains(counts: np.ndarray, sums: np.ndarray, min_rows: int) -> np.ndarray:
    """Return the reduction in squared error for a split at each feature and bin, given cumulative histograms."""
    n_rows, total = counts[0, -1], sums[0, -1]
    contrast = sums * n_rows - total * counts
    allowed = np.minimum(counts, n_rows - counts) >= min_rows
    return np.divide(
        contrast**2,
        counts * (n_rows - counts) * n_rows,
        out=np.zeros(counts.shape),
        where=allowed,
    )


def _fit_encodings(
    training: TrainingSets, validation: TrainingSets, n_bins: int
) -> list[_Encoding]:
    """Fit approximate quantile bins for each set, and pick the smallest label unit whose sums cannot overflow."""
    ranks = np.outer(training.sizes, np.arange(n_bins - 1)) // (n_bins - 1)
    all_edges = np.sort(values_at_ranks(training, ranks, rank_error=0.5 / n_bins))
    bits = min(_RESIDUAL_BITS, 60 - sum(training.cell_sizes.values()).bit_length())
    encodings = []
    for edges, train_cells, valid_cells, size in zip(
        all_edges, training.sets, validation.sets, training.sizes
    ):
        extent = training.extent(train_cells | valid_cells)
        unit = 2.0 ** (
            math.frexp(extent.label_high - extent.label_low or extent.label_high)[1]
            - bits
        )
        encodings.append(
            _Encoding(
                edges,
                unit * round(training.extent(train_cells).label_sum / size / unit),
                unit,
            )
        )
    return encodings


def _bin_rows(
    training: TrainingSets, validation: TrainingSets, encodings: list[_Encoding]
) -> BinnedRows:
    """Bin every set's rows to one byte per feature, within their existing partitions."""
    set_specs = list(enumerate(zip(training.sets, validation.sets, encodings)))

    def encode_partition(blocks: Iterable[tuple[int, Arrays]]) -> KeyedArrays:
        for cell, (features, labels, row_hashes) in blocks:
            for set_no, (train_cells, valid_cells, encoding) in set_specs:
                if cell in train_cells | valid_cells:
                    yield set_no, (
                        *encoding(features, labels),
                        np.full(len(labels), cell in valid_cells),
                        row_hashes,
                    )

    get_shared_folder(training.rows.sparkSession)
    sizes = training.with_sets(
        train | valid for train, valid in zip(training.sets, validation.sets)
    ).sizes
    return BinnedRows(training.blocks.decoded().mapPartitions(encode_partition), sizes)
