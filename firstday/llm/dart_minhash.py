"""DartMinHash (Christiani 2020): signatures for estimating the Jaccard similarity of weighted sets.

Each element has a weight-by-rank plane, tiled into unit areas. Hashing places a Poisson-distributed number of darts
(pseudorandom points) in each area, identically for every set. A dart hits a set if it lies below the set's weight for
that element. Each dart maps to one signature coordinate, and each coordinate keeps its lowest-rank hit. The
probability that two signatures match at a coordinate therefore equals the weighted Jaccard similarity.

Darts are generated only up to a rank that fills all coordinates, so k coordinates of n elements cost O(n + k log k).
"""

import math

import numpy as np

from firstday.llm.arrays import batch_slices, derive_hashes, expand_group_indices, mix64

DART_TYPE = np.dtype("<u4")

# Lookup table that maps a 16-bit hash to a Poisson(1)-distributed dart count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DARTS_PER_AREA = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

_AREAS_PER_BATCH = 1 << 14
_NO_HIT = np.iinfo(np.uint64).max
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def compute_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    size: int,
) -> np.ndarray:
    """Compute a signature of `size` darts per set from (set id, 64-bit element, positive weight) triples.

    The signature of an empty set is meaningless. Weights far below 1 waste most darts, so scale them up first.
    """
    total_weights = np.bincount(set_ids, weights, n_sets)
    min_darts = np.full((n_sets, size), _NO_HIT, np.uint64)
    is_incomplete = total_weights > 0
    expected_hits = size * (math.log(size) + 2)
    while is_incomplete.any():
        pending_idx = np.flatnonzero(is_incomplete[set_ids])
        max_ranks = expected_hits / total_weights[set_ids[pending_idx]]
        for batch in batch_slices(
            np.ceil(weights[pending_idx] * max_ranks).astype(np.int64), _AREAS_PER_BATCH
        ):
            batch_idx = pending_idx[batch]
            element_idx, ranks, darts = _generate_darts(
                elements[batch_idx], weights[batch_idx], max_ranks[batch]
            )
            coordinates = ((darts >> _HALF) * np.uint64(size) >> _HALF).astype(np.int64)
            # Bit patterns of positive floats preserve their order, so the minimum packed value is the lowest-rank dart.
            packed_darts = (
                ranks.view(np.uint32).astype(np.uint64) << _HALF | darts & _LOW_HALF
            )
            np.minimum.at(
                min_darts.ravel(),
                set_ids[batch_idx][element_idx] * size + coordinates,
                packed_darts,
            )
        is_incomplete &= (min_darts == _NO_HIT).any(axis=1)
        expected_hits *= 2
    return min_darts.astype(DART_TYPE)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and hash of every dart that hits an element at or below its maximum rank.

    Region v of an element covers weights from 2^v - 1 to 2^(v+1) - 1, so each area spans 2^-v on the rank axis.
    """
    element_idx, level = expand_group_indices(np.ceil(np.log1p(weights) / math.log(2)))
    width = np.exp2(level)
    coverage = (weights[element_idx] - (width - 1)) / width
    region_idx, row_idx = expand_group_indices(np.ceil(max_ranks[element_idx] * width))
    area_hashes = derive_hashes(
        derive_hashes(elements[element_idx], level)[region_idx], row_idx
    )
    area_idx, dart_idx = expand_group_indices(
        _DARTS_PER_AREA[area_hashes.astype(np.uint16)]
    )
    darts = derive_hashes(area_hashes[area_idx], dart_idx)
    region_idx = region_idx[area_idx]
    ranks = (
        (row_idx[area_idx] + (darts >> _HALF) / 2.0**32) / width[region_idx]
    ).astype(np.float32)
    hits = np.flatnonzero(
        ((darts & _LOW_HALF) / 2.0**32 < coverage[region_idx])
        & (ranks <= max_ranks[element_idx][region_idx])
    )
    return element_idx[region_idx[hits]], ranks[hits], mix64(darts[hits])
