"""NumPy and Arrow helpers for processing text in size-bounded batches."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 6 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def derive_hashes(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the hash at the given index of each seed's SplitMix64 sequence."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    counts = counts.astype(np.int64, copy=False)
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def batch_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of roughly equal cost. A slice may exceed the limit by less than one item's cost."""
    offsets = counts_to_offsets(costs)
    n_batches = max(1, -(-offsets[-1] // limit))
    boundaries = np.unique(
        [
            *np.searchsorted(offsets, offsets[-1] * np.arange(n_batches) // n_batches),
            len(costs),
        ]
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and the value offsets into it."""
    _, offsets, data = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def map_arrow_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    run_bytes: int = 2 * MAX_BATCH_BYTES,
    row_bytes: int = 16,
    column: str = "text",
) -> DataFrame:
    """Run `mapInArrow` on batches of up to roughly `run_bytes`, sizing each row as its `column` plus `row_bytes`.

    Also sets the session's Arrow batch byte limit if it is unset. Batches are buffered several times
    off-heap on the executor, and Spark's default suits narrow rows rather than documents.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            batch[row_slice]
            for row_slice in batch_slices(
                np.diff(raw_bytes(batch[column])[1]) + row_bytes, run_bytes
            )
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(
            sub_batch for batch in batches for sub_batch in split_batch(batch)
        )
        _release_unused_memory()

    return rows.mapInArrow(map_partition, schema)


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise retain peak allocations."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array with one raw-bytes value per slice of `values` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def packed_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(packed: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    """Deserialize the output of `packed_rows` into a matrix."""
    return raw_bytes(packed.combine_chunks())[0].view(dtype).reshape(len(packed), width)
