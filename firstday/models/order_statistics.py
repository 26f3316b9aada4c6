"""Order statistics of every feature, computed without a global sort or collecting the values.

Each target rank has a bracket of values that is known to contain it. A pass counts the rows up to many
probe values inside the brackets and finds the observed values adjacent to each probe. This narrows a bracket
about a hundredfold, regardless of ties and outliers, so the search converges in a few passes.
"""

import math

import numpy as np

from firstday.models.training import TrainingSets
from firstday.operators.partials import Arrays, KeyedArrays

PROBES_PER_FEATURE = 768

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def quantiles(training: TrainingSets, probabilities: tuple[float, ...]) -> np.ndarray:
    """Return exact, linearly interpolated quantiles, indexed by set, feature and probability."""
    positions = np.outer(np.array(training.sizes) - 1, probabilities)
    ranks = np.hstack([np.floor(positions), np.ceil(positions)]).astype(np.int64)
    lower, upper = np.split(values_at_ranks(training, ranks), 2, axis=-1)
    return lower + (positions % 1)[:, None, :] * (upper - lower)


def values_at_ranks(
    training: TrainingSets, ranks: np.ndarray, rank_error: float = 0.0
) -> np.ndarray:
    """Return the values at the zero-based `ranks[set_no]`, indexed by set, feature and rank.

    A value's rank may be lower than requested by up to `rank_error` times its set's row count.
    """
    searches = {
        set_no: _Brackets(
            *training.extent(cells)[:2], ranks[set_no], size, rank_error * size
        )
        for set_no, (cells, size) in enumerate(zip(training.sets, training.sizes))
    }
    while pending := {
        set_no: search for set_no, search in searches.items() if search.is_open
    }:
        for set_no, bounds in _narrow_brackets(training, pending).items():
            searches[set_no].move_to(bounds)
    return np.stack([search.low for search in searches.values()])


class _Brackets:
    """Search bounds per feature and rank: two observed values, and the row counts below `low` and up to `high`."""

    def __init__(
        self,
        min_values: np.ndarray,
        max_values: np.ndarray,
        ranks: np.ndarray,
        size: int,
        tolerance: float,
    ):
        self.ranks, self.slack = ranks, tolerance
        self.low = np.repeat(min_values[:, None], len(ranks), axis=1)
        self.high = np.repeat(max_values[:, None], len(ranks), axis=1)
        self.below = np.zeros(self.low.shape, np.int64)
        self.up_to = np.full(self.low.shape, size, np.int64)

    @property
    def is_open(self) -> bool:
        return bool(
            ((self.low < self.high) & (self.up_to - self.below > self.slack)).any()
        )

    def move_to(self, bounds: Arrays) -> None:
        self.low, self.high, self.below, self.up_to = bounds

    def narrowed(self, probe_stats: Arrays) -> Arrays:
        """Return new bounds and row counts, using the values just inside the two probes that enclose each rank."""
        counts, predecessors, successors = probe_stats
        first_above = np.stack(
            [np.searchsorted(row, self.ranks, side="right") for row in counts]
        )

        def take_at_offset(values: np.ndarray, offset: int, fill_value) -> np.ndarray:
            padded = np.pad(values, ((0, 0), (1, 1)), constant_values=fill_value)
            return np.take_along_axis(padded, first_above + 1 + offset, axis=1)

        low = np.maximum(self.low, take_at_offset(successors, -1, -np.inf))
        high = np.minimum(self.high, take_at_offset(predecessors, 0, np.inf))
        below = np.maximum(self.below, take_at_offset(counts, -1, 0))
        up_to = np.minimum(self.up_to, take_at_offset(counts, 0, self.up_to.max()))
        return (
            np.where(up_to == self.ranks + 1, high, low),
            np.where(below == self.ranks, low, high),
            below,
            up_to,
        )


def _generate_probes(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return sorted probes per feature, staggered so that ranks sharing a bracket do not get duplicate probes."""
    n_ranks = low.shape[1]
    probes_per_rank = max(2, PROBES_PER_FEATURE // n_ranks)
    fractions = (
        np.arange(probes_per_rank) + (np.arange(n_ranks)[:, None] * _GOLDEN_RATIO) % 1
    ) / probes_per_rank
    low, high = low[..., None], high[..., None]
    probes = np.maximum(
        low,
        np.minimum(
            low * (1 - fractions) + high * fractions, np.nextafter(high, -np.inf)
        ),
    )
    return np.sort(probes.reshape(len(probes), -1))


def _narrow_brackets(
    training: TrainingSets, searches: dict[int, _Brackets]
) -> dict[int, Arrays]:
    """Narrow the brackets in one pass that finds each probe's cumulative row count, predecessor and successor."""
    sets = training.sets
    bounds = {set_no: (search.low, search.high) for set_no, search in searches.items()}

    def probe_block(cell: int, block: Arrays) -> KeyedArrays:
        ordered = np.pad(
            np.sort(block[0]), ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf)
        )
        for set_no, (low, high) in bounds.items():
            if cell in sets[set_no]:
                pairs = zip(ordered[:, 1:-1], _generate_probes(low, high))
                counts = np.stack(
                    [
                        np.searchsorted(values, probes, side="right")
                        for values, probes in pairs
                    ]
                )
                yield set_no, (
                    counts,
                    *(
                        np.take_along_axis(ordered, counts + offset, axis=1)
                        for offset in (0, 1)
                    ),
                )

    def merge(left: Arrays, right: Arrays) -> Arrays:
        return (
            left[0] + right[0],
            np.maximum(left[1], right[1]),
            np.minimum(left[2], right[2]),
        )

    # Probe statistics are far larger than the brackets, so with multiple partitions they are reduced on the executors.
    finalisers = {set_no: search.narrowed for set_no, search in searches.items()}
    if training.blocks.n_partitions > 1:
        return training.blocks.aggregate(probe_block, merge, finalisers)
    return {
        set_no: finalisers[set_no](stats)
        for set_no, stats in training.blocks.aggregate(probe_block, merge).items()
    }
