"""Compute a sequence packing plan from a histogram of piece lengths (Krell et al. 2021).

The cost depends only on the window size, not on the number of pieces.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The piece lengths in one sequence, and the number of sequences with that layout.
PackingPattern = tuple[tuple[int, ...], int]

# Repeat counts are rounded, so the solver stops once no combination's residual exceeds this many pieces.
_TOLERANCE = 0.5


class Placement(NamedTuple):
    """A run of equal-length pieces from `first_rank` on, spaced `stride` apart from global token offset `position`."""

    length: int
    first_rank: int
    n_pieces: int
    position: int
    stride: int


def plan_placements(histogram: np.ndarray, max_padding: int) -> list[Placement]:
    """Pack `histogram[n]` pieces of each length n into sequences of `len(histogram) - 1` tokens.

    Non-negative least squares gives the repeat count of each combination of up to three lengths that fills a
    sequence. Pieces left after rounding are packed with best-fit decreasing. Sequences that would still need more
    than `max_padding` padding tokens are concatenated instead, so only their pieces can cross a sequence boundary.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    patterns = [((window,), int(remaining[window]))]
    remaining[window] = 0
    combinations = exact_fit_combinations(remaining)
    repeats = non_negative_least_squares(
        combinations, remaining.astype(np.float64), _TOLERANCE
    )
    for combination_idx in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats)
    ]:
        lengths = combinations[combination_idx][combinations[combination_idx] > 0]
        unique_lengths, multiplicities = np.unique(lengths, return_counts=True)
        count = min(
            round(repeats[combination_idx]),
            int((remaining[unique_lengths] // multiplicities).min()),
        )
        remaining[unique_lengths] -= count * multiplicities
        patterns.append((tuple(lengths.tolist()), count))
    unpacked_counts = np.zeros_like(remaining)
    for lengths, count in _best_fit_decreasing(remaining):
        if window - sum(lengths) <= max_padding:
            patterns.append((lengths, count))
        else:
            np.add.at(unpacked_counts, list(lengths), count)
    return list(
        _generate_placements(
            [pattern for pattern in patterns if pattern[1]], unpacked_counts
        )
    )


def exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to the window, longest first and zero-padded."""
    window = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    short = np.flatnonzero(is_present[: window // 3 + 1])
    middle = np.flatnonzero(is_present[: window // 2 + 1])
    third, second = (axis.ravel() for axis in np.meshgrid(short, middle, indexing="ij"))
    first = window - second - third
    return np.column_stack([first, second, third])[
        (first >= second) & (second >= third) & is_present[first]
    ]


def non_negative_least_squares(
    combinations: np.ndarray, target: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the target histogram (Lawson and Hanson 1974).

    An active-set method uses at most one combination per length, so its solution is robust to rounding.
    """
    columns = np.ascontiguousarray(combinations.T)
    active = _ActiveSet(combinations, target)
    counts = np.zeros(0)
    tolerance = max(tolerance, 1e-7 * target.max())
    while len(combinations):
        residual_sums = active.residual(counts)[columns].sum(axis=0)
        entering = int(residual_sums.argmax())
        if residual_sums[entering] <= tolerance or not active.add(entering):
            break
        counts = np.append(counts, 0.0)
        while len(infeasible := np.flatnonzero(active.optimum < 0)):
            step_sizes = counts[infeasible] / (
                counts[infeasible] - active.optimum[infeasible]
            )
            counts = np.maximum(
                counts + step_sizes.min() * (active.optimum - counts), 0
            )
            leaving = infeasible[step_sizes.argmin()]
            active.drop(leaving)
            counts[leaving] = counts[-1]
            counts = counts[:-1]
        counts = active.optimum.copy()
    repeats = np.zeros(len(combinations))
    repeats[active.members] = counts
    return repeats


class _ActiveSet:
    """Linearly independent combinations and their unconstrained `optimum`, maintained via the inverse Gram matrix.

    Each change is a rank-one update to the inverse. Updates are buffered and applied in batches.
    """

    _HELD_BACK = 64

    def __init__(self, combinations: np.ndarray, target: np.ndarray):
        self.combinations = combinations
        self.target = target
        self.members = np.zeros(0, np.int64)
        self.optimum = np.zeros(0)
        self._inverse = np.zeros((len(target), len(target)))
        self._vectors, self._weights = np.zeros(
            (self._HELD_BACK, len(target))
        ), np.zeros(self._HELD_BACK)
        self._n_held = 0

    def residual(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of pieces of each length that remain, given the members' repeat counts."""
        remaining = self.target - np.bincount(
            self.combinations[self.members].ravel(), counts.repeat(3), len(self.target)
        )
        remaining[0] = 0
        return remaining

    def add(self, combination_idx: int) -> bool:
        """Add a combination unless its apparent gain is only rounding error. Return whether it was added."""
        column = np.bincount(
            self.combinations[combination_idx], minlength=len(self.target)
        ).astype(np.float64)
        column[0] = 0
        gram_column = column[self.combinations[self.members]].sum(axis=1)
        projection = self._times_inverse(gram_column)
        schur_complement = column @ column - gram_column @ projection
        gain = column @ self.residual(self.optimum)
        if schur_complement < 1e-9 or gain <= 0:
            return False
        self._update(np.append(projection, -1), 1 / schur_complement)
        self.optimum = np.append(
            self.optimum - projection * gain / schur_complement, gain / schur_complement
        )
        self.members = np.append(self.members, combination_idx)
        return True

    def drop(self, index: int) -> None:
        """Remove the member at `index`, replacing it with the last member."""
        last = len(self.members) - 1
        inverse_column = self._times_inverse(np.arange(last + 1) == index)
        self._update(inverse_column, -1 / inverse_column[index])
        self.optimum -= inverse_column * self.optimum[index] / inverse_column[index]
        for array in (
            self.members,
            self.optimum,
            self._inverse,
            self._inverse.T,
            self._vectors.T,
        ):
            array[index] = array[last]
            array[last] = 0
        self.members, self.optimum = self.members[:last], self.optimum[:last]

    def _times_inverse(self, sparse_vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(sparse_vector)
        size = len(sparse_vector)
        buffered_term = (
            self._vectors[:, nonzero] @ sparse_vector[nonzero] * self._weights
        ) @ self._vectors[:, :size]
        return sparse_vector[nonzero] @ self._inverse[nonzero, :size] + buffered_term

    def _update(self, vector: np.ndarray, weight: float) -> None:
        if self._n_held == self._HELD_BACK:
            self._inverse += (self._vectors.T * self._weights) @ self._vectors
            self._vectors[:], self._n_held = 0, 0
        self._vectors[self._n_held, : len(vector)], self._weights[self._n_held] = (
            vector,
            weight,
        )
        self._n_held += 1


def _best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the sequence with the smallest remaining capacity that fits it."""
    window = len(histogram) - 1
    by_capacity: list[list[PackingPattern]] = [[] for _ in histogram]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity[capacity]
                ),
                window,
            )
            lengths, count = (
                by_capacity[capacity].pop() if capacity < window else ((), remaining)
            )
            per_sequence = min(capacity // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                (lengths + (length,) * per_sequence, n_filled)
            )
            if lengths and n_filled < count:
                by_capacity[capacity].append((lengths, count - n_filled))
            remaining -= per_sequence * n_filled
    return [pattern for patterns in by_capacity for pattern in patterns]


def _generate_placements(
    patterns: list[PackingPattern], unpacked_counts: np.ndarray
) -> Iterator[Placement]:
    window = len(unpacked_counts) - 1
    position = 0
    next_rank = [0] * len(unpacked_counts)
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            yield Placement(length, next_rank[length], count, position + offset, window)
            next_rank[length] += count
            offset += length
        position += count * window
    for length in np.flatnonzero(unpacked_counts)[::-1].tolist():
        yield Placement(
            length, next_rank[length], int(unpacked_counts[length]), position, length
        )
        position += length * int(unpacked_counts[length])
