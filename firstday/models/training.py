"""Multiple training sets over one DataFrame, so that their fits can share every pass over the data.

Each row belongs to exactly one group, called a cell, and a training set is a union of cells. Five-fold
cross-validation has five cells and five sets of four cells; a backtest has one cell per period and one
set per expanding window.
"""

import copy
import threading
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstday.functions.expressions import is_in, column_list_sql, with_expressions
from firstday.models.blocks import Blocks, feature_matrix
from firstday.operators.partials import Arrays, KeyedArrays, MergeFunction, add

T = TypeVar("T")


class Extent(NamedTuple):
    """The minimum and maximum of each feature and of the label, and the sum of the labels."""

    low: np.ndarray
    high: np.ndarray
    label_low: float
    label_high: float
    label_sum: float


class TrainingSets:
    """Training sets over a DataFrame with `features` (an array of doubles), `label` and unique `keys`.

    `cell` is a low-cardinality integer expression. The input is scanned more than once, so it should
    be materialized. Use the object as a context manager to release its cache on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        cell: str = "0",
        sets: Iterable[Iterable[int]] = ((0,),),
    ):
        self.keys = tuple(keys)
        self.sets = tuple(frozenset(cells) for cells in sets)
        self.rows = with_expressions(rows, {"cell": f"CAST({cell} AS INT)"}).filter(
            is_in("cell", self.cells)
        )
        self._results: dict = {}
        self._locks: dict = {}

    @classmethod
    def leaving_out(
        cls, rows: DataFrame, keys: Sequence[str], n_folds: int, fold_col: str = "fold"
    ) -> "TrainingSets":
        """Build k-fold training sets, where set f contains every fold except f."""
        folds = set(range(n_folds))
        return cls(
            rows, keys, fold_col, [folds - {held_out} for held_out in range(n_folds)]
        )

    def with_sets(self, sets: Iterable[Iterable[int]]) -> "TrainingSets":
        """Return a copy with different sets over the same cells, sharing this object's cache."""
        clone = copy.copy(self)
        clone.sets = tuple(frozenset(cells) for cells in sets)
        return clone

    def with_blocks(self, blocks: Blocks, cell_sizes: dict[int, int]) -> "TrainingSets":
        """Return a copy with the same sets, backed by precomputed blocks and row counts."""
        clone = copy.copy(self)
        clone._results, clone._locks = {"blocks": blocks, "cell_sizes": cell_sizes}, {}
        return clone

    def __enter__(self) -> "TrainingSets":
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        """Release the cached blocks, including those of derived training sets."""
        for key, cached in reversed(list(self._results.items())):
            if isinstance(cached, Blocks | TrainingSets):
                self._results.pop(key).release()

    def _once(self, key, compute: Callable[[], T]) -> T:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def shared(
        self, statistic: Callable[["TrainingSets"], T], cache_key: Hashable = None
    ) -> T:
        """Memoize a statistic of these sets across estimators and threads, keyed by `cache_key` or the function."""
        return self._once((cache_key or statistic, self.sets), lambda: statistic(self))

    @property
    def cells(self) -> frozenset[int]:
        """The union of the cells in all sets."""
        return frozenset().union(*self.sets)

    @property
    def cell_sizes(self) -> dict[int, int]:
        """The row count of each non-empty cell."""
        return self._once(
            "cell_sizes", lambda: dict(self.rows.groupBy("cell").count().collect())
        )

    @property
    def sizes(self) -> list[int]:
        """The row count of each set."""
        cell_sizes = self.cell_sizes
        return [sum(cell_sizes.get(cell, 0) for cell in cells) for cells in self.sets]

    @property
    def blocks(self) -> Blocks:
        """The rows as `(features, labels, row hashes)` blocks keyed by cell."""
        columns = (
            "cell AS key",
            "features",
            "label",
            f"xxhash64({column_list_sql(self.keys)}) AS row_hash",
        )
        return self._once(
            "blocks",
            lambda: Blocks.pack(
                self.rows.selectExpr(*columns), self.cell_sizes, _to_arrays
            ),
        )

    def extent(self, cells: Iterable[int]) -> Extent:
        """Return the combined `Extent` of the given cells. At least one must be non-empty."""
        extents = self._once(
            "extents", lambda: self.blocks.aggregate(_block_extent, _merge_extents)
        )
        low, high, *label_stats = reduce(
            _merge_extents, (extents[cell] for cell in sorted(cells) if cell in extents)
        )
        return Extent(low, high, *map(float, label_stats))

    def per_set(
        self,
        summarize: Callable[[int, np.ndarray, np.ndarray], Arrays],
        merge: MergeFunction = add,
    ) -> list[Arrays]:
        """Aggregate `summarize(set_no, features, labels)` over each set's blocks in one pass. Sets must be non-empty."""
        sets = self.sets

        def summarize_block(cell: int, block: Arrays) -> KeyedArrays:
            return (
                (set_no, summarize(set_no, *block[:2]))
                for set_no, cells in enumerate(sets)
                if cell in cells
            )

        totals = self.blocks.aggregate(summarize_block, merge)
        return [totals[set_no] for set_no in range(len(sets))]

    def rows_of(self, set_no: int) -> DataFrame:
        """Return the rows of one training set."""
        return self.rows.filter(is_in("cell", self.sets[set_no]))


def _to_arrays(batch: pa.RecordBatch) -> Arrays:
    features = feature_matrix(batch["features"])
    labels = batch["label"].to_numpy(zero_copy_only=False).astype(np.float64)
    if not (np.isfinite(features).all() and np.isfinite(labels).all()):
        raise ValueError(
            "cannot fit on a null or non-finite feature or label; drop or fill such rows first"
        )
    return features, labels, batch["row_hash"].to_numpy().view(np.uint64)


def _block_extent(cell: int, block: Arrays) -> KeyedArrays:
    features, labels, _ = block
    yield cell, (
        features.min(axis=1),
        features.max(axis=1),
        labels.min(),
        labels.max(),
        labels.sum(),
    )


def _merge_extents(left: Arrays, right: Arrays) -> Arrays:
    operations = (np.minimum, np.maximum, np.minimum, np.maximum, np.add)
    return tuple(operation(a, b) for operation, a, b in zip(operations, left, right))
