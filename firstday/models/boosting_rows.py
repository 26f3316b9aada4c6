"""Executor-side boosting: cached binned rows with their residuals, and histogram aggregation over them.

Residuals are fixed-point integers, so all sums are exact and the trees do not depend on the partitioning.
An RDD is used because a fit makes over a thousand passes, and query planning would take longer than each
pass itself. For the same reason, histograms stay on the executors and only the derived results are collected.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark import RDD, StorageLevel

from firstday.models.blocks import BLOCK_ROWS, MIN_PARTITION_ROWS, rebatch_blocks
from firstday.operators.partials import Arrays, KeyedArrays, add

T = TypeVar("T")

# Partial histograms, keyed by set and by the partition, or group of partitions, that they cover.
Partials = Iterable[tuple[tuple[int, int], Arrays]]

# Passes between applying pending trees to the cached residuals. This bounds the number of trees a pass evaluates.
CARRY_PASSES = 10

# Passes between checkpoints to the shared folder. This bounds the recomputation after an executor is lost.
CHECKPOINT_PASSES = 200

# Sets of up to this many rows stay in one partition, as computing their histograms is faster than shuffling them.
UNCUT_ROWS = BLOCK_ROWS

# Every task adds overhead to every pass, and binned rows are narrow, so use a few large partitions.
BINNED_PARTITION_ROWS = 3_000_000

# Fan-in of the tree reduction: the approximate number of histograms that one task merges sequentially.
MERGED_AT_ONCE = 64

BIN_SLOTS = 256

# Only a worker's imports push the number of GC-tracked objects above this threshold.
_GC_FREEZE_THRESHOLD = 20_000


class RoundSample(NamedTuple):
    """A round's sampled features and bag. A row is in the bag if `hash * multiplier <= limit`."""

    features: np.ndarray
    multiplier: np.uint64
    limit: np.uint64


class HistogramRequest(NamedTuple):
    """One set's request for the current and next round's histograms, on both sides of a split."""

    draw: RoundSample
    split: tuple[int, int]
    next_draw: RoundSample


class BinnedRows:
    """Cached `(set_no, (bins, residuals, held_out, row hashes))` blocks. Use as a context manager.

    `chunks` have the same structure as blocks but may be of any length. `sizes` gives each set's row count.
    """

    def __init__(self, chunks: RDD, sizes: Sequence[int]):
        self._is_spread = max(sizes) > UNCUT_ROWS
        self._blocks = _partition_blocks(chunks, sizes, self._is_spread).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._new_trees: dict[int, list[list]] = {}
        self._n_passes = 0

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def add_tree(self, set_no: int, tree: list) -> None:
        """Register a tree to subtract from the set's residuals in later passes. `tree` is a `Trees.from_table` row."""
        self._new_trees.setdefault(set_no, []).append(tree)

    def histograms(
        self, requests: Mapping[int, HistogramRequest], finish: Callable[[Arrays], T]
    ) -> dict[int, T]:
        """Aggregate all requested sets in one pass, and return `finish(totals)` for each, computed on an executor.

        The totals are the squared training and validation errors, and the histograms of the current and next round.
        Histograms are indexed by side of the split, statistic (row count or residual sum), feature and bin.
        """
        self._n_passes += 1
        previous_blocks = self._blocks
        if self._n_passes % CARRY_PASSES == 0:
            self._carry_forward()
        trees = self._new_trees
        specs = {
            set_no: tuple(map(tuple, request)) for set_no, request in requests.items()
        }

        def aggregate_partition(index: int, blocks: KeyedArrays) -> Partials:
            _freeze_imports()
            return _sum_partials(
                (
                    (set_no, index),
                    _compute_histograms(
                        _update_residuals(trees.get(set_no, ()), *block), *specs[set_no]
                    ),
                )
                for set_no, block in blocks
                if set_no in specs
            )

        totals = self._blocks.mapPartitionsWithIndex(aggregate_partition)
        if self._is_spread:
            totals = _tree_reduce_by_set(totals, list(specs))
        results_rdd = totals.map(lambda kv: (kv[0][0], finish(kv[1])))
        results = results_rdd.collectAsMap()
        results_rdd.cleanShuffleDependencies()
        if previous_blocks is not self._blocks:
            previous_blocks.unpersist()
        return results

    def _carry_forward(self) -> None:
        trees, self._new_trees = self._new_trees, {}
        updated_blocks = self._blocks.map(
            lambda kv: (kv[0], _update_residuals(trees.get(kv[0], ()), *kv[1]))
        )
        self._blocks = updated_blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if self._n_passes % CHECKPOINT_PASSES == 0:
            self._blocks.checkpoint()


def _partition_blocks(chunks: RDD, sizes: Sequence[int], is_spread: bool) -> RDD:
    """Rebatch into full blocks and assign each set to contiguous partitions, so that a task handles few sets."""
    *offsets, total = accumulate(sizes, initial=0)
    n_cores = chunks.context.defaultParallelism
    if is_spread:
        n_partitions = min(
            chunks.getNumPartitions(),
            n_cores * math.ceil(total / n_cores / BINNED_PARTITION_ROWS),
        )
    else:
        n_partitions = min(len(sizes), n_cores, math.ceil(total / MIN_PARTITION_ROWS))

    def assign_partitions(
        records: KeyedArrays,
    ) -> Iterator[tuple[tuple[int, int], Arrays]]:
        for set_no, arrays in records:
            if is_spread:
                partition_ids = (
                    (offsets[set_no] + arrays[-1] % sizes[set_no])
                    * n_partitions
                    // total
                )
                for index in np.unique(partition_ids).tolist():
                    yield (set_no, index), tuple(
                        array.compress(partition_ids == index, axis=-1)
                        for array in arrays
                    )
            else:
                yield (set_no, set_no % n_partitions), arrays

    blocks = chunks.mapPartitions(
        lambda records: rebatch_blocks(assign_partitions(records))
    )
    return blocks.partitionBy(n_partitions, lambda key: key[1]).map(
        lambda kv: (kv[0][0], kv[1])
    )


def _tree_reduce_by_set(partials: RDD, set_nos: list[int]) -> RDD:
    """Tree-reduce the partial histograms to one total per set, assigning sets to tasks round-robin."""
    n_groups = partials.getNumPartitions()
    while n_groups > 1:
        # Sets are contiguous, so there is one histogram per group plus one per boundary between sets.
        n_tasks = math.ceil((n_groups + len(set_nos) - 1) / MERGED_AT_ONCE)
        n_groups = math.ceil(n_groups / MERGED_AT_ONCE)
        grouped = partials.map(
            lambda kv: ((kv[0][0], kv[0][1] // MERGED_AT_ONCE), kv[1])
        )
        shuffled = grouped.partitionBy(
            n_tasks, lambda key: key[1] + set_nos.index(key[0])
        )
        partials = shuffled.mapPartitions(_sum_partials)
    return partials


def _freeze_imports() -> None:
    """Exclude a worker's modules from post-task garbage collection, which can take longer than a short pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _sum_partials(partials: Partials) -> Partials:
    totals = {}
    for key, arrays in partials:
        totals[key] = add(totals[key], arrays) if key in totals else arrays
    yield from totals.items()


def _update_residuals(
    trees: Iterable[list], bins: np.ndarray, residuals: np.ndarray, *rest: np.ndarray
) -> Arrays:
    for (
        root_feature,
        child_feature,
        root_bin,
        child_bin,
        side,
        base_step,
        branch_step,
        leaf_step,
        *_,
    ) in trees:
        in_branch = (bins[root_feature] > root_bin) == side
        leaf = in_branch.view(np.uint8) + (
            in_branch & (bins[child_feature] > child_bin)
        )
        residuals = residuals - np.cumsum([base_step, branch_step, leaf_step]).take(
            leaf
        )
    return bins, residuals, *rest


def _compute_histograms(
    block: Arrays, sample: tuple, split: tuple[int, int], next_sample: tuple
) -> Arrays:
    bins, residuals, held_out, hashes = block
    errors = np.array(
        [int(error) for error in np.bincount(held_out, residuals**2, 2)], object
    )
    offsets = (bins[split[0]] > split[1]) * np.uint16(BIN_SLOTS)
    slots = np.empty(len(hashes), np.intp)
    weights = np.empty(len(hashes), np.complex128)
    histograms = []
    for features, multiplier, limit in (sample, next_sample):
        # One complex addition accumulates the row count (real) and residual sum (imaginary). Out-of-bag rows add zero.
        in_bag = ~held_out & (hashes * multiplier <= limit)
        totals = np.zeros((len(features), 2 * BIN_SLOTS), np.complex128)
        if in_bag.any():
            weights.real, weights.imag = in_bag, residuals * in_bag
            for feature_totals, feature in zip(totals, features):
                slots[:] = bins[feature] + offsets
                np.add.at(feature_totals, slots, weights)
        per_side = totals.reshape(len(features), 2, BIN_SLOTS).swapaxes(0, 1)
        histograms.append(
            np.stack([per_side.real, per_side.imag], axis=1).astype(np.int64)
        )
    return errors, *histograms
