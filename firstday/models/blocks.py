"""Cache training rows as blocks of NumPy arrays to avoid converting them on every pass."""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstday.operators.partials import (
    ENCODED_SCHEMA,
    Arrays,
    KeyedArrays,
    MergeFunction,
    Finalizers,
    add,
    aggregate_arrays,
    decode,
    encode,
    deserialize_arrays,
)

BLOCK_ROWS = 32_768

# Below the minimum, a task returns more data than it reads; above the maximum, it is too expensive to retry.
MIN_PARTITION_ROWS = 4_096
MAX_PARTITION_ROWS = 500_000


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count based on the number of training rows and the cluster's parallelism."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_PARTITION_ROWS)
    )
    return max(1, usable_cores, math.ceil(n_rows / MAX_PARTITION_ROWS))


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to an (n_features, n_rows) matrix, with NaN for null elements."""
    lengths = features.value_lengths().unique()
    if features.null_count or len(lengths) > 1:
        raise ValueError(
            f"every row needs a feature vector of the same length, found {lengths.to_pylist()}"
        )
    values = features.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(features), -1).T)


@dataclass(frozen=True)
class Blocks:
    """A cached DataFrame of keyed blocks. The last axis of each array in a block indexes its rows.

    Each key is assigned a contiguous range of partitions proportional to its row count. This spreads large keys
    evenly and limits the number of keys, and therefore partial results, per task. Lost blocks are recomputed
    from their lineage.
    """

    encoded: DataFrame
    n_partitions: int

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        sizes: Mapping[int, int],
        to_arrays: Callable[[pa.RecordBatch], Arrays],
    ) -> "Blocks":
        """Pack rows with a `key` and a uniform 64-bit `row_hash` into blocks. `sizes` is the row count per key."""
        keys = sorted(sizes)
        total_rows = sum(sizes.values())
        n_partitions = choose_num_partitions(rows.sparkSession, total_rows)
        starts = accumulate((sizes[key] for key in keys), initial=0)
        when_clauses = " ".join(
            f"WHEN {key} THEN {start} + pmod(row_hash, {sizes[key]})"
            for key, start in zip(keys, starts)
        )
        partition_expr = F.expr(
            f"CAST((CASE key {when_clauses} END) / {total_rows} * {n_partitions} AS INT)"
        )

        def split_by_key(batch: pa.RecordBatch) -> KeyedArrays:
            batch_keys, offsets, lengths = np.unique(
                batch["key"].to_numpy(), return_index=True, return_counts=True
            )
            for key, offset, length in zip(batch_keys.tolist(), offsets, lengths):
                yield key, to_arrays(batch.slice(offset, length))

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for key, arrays in rebatch_blocks(
                chunk for batch in batches for chunk in split_by_key(batch)
            ):
                yield encode(key, arrays, partition_id, partition_id)

        partitioned_df = rows.repartitionById(
            n_partitions, partition_expr
        ).sortWithinPartitions("key", "row_hash")
        return cls(
            partitioned_df.mapInArrow(build_blocks, ENCODED_SCHEMA).persist(
                StorageLevel.MEMORY_AND_DISK
            ),
            n_partitions,
        )

    def decoded(self) -> RDD:
        """Return an RDD of deserialized `(key, arrays)` blocks, preserving the partitioning."""
        return self.encoded.rdd.map(
            lambda block: (block.key, deserialize_arrays(block.arrays))
        )

    def mapped(self, convert: Callable[[int, Arrays], KeyedArrays]) -> "Blocks":
        """Apply `convert` to each block and cache the result, preserving the partitioning."""

        def convert_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for block in (block for batch in batches for block in decode(batch)):
                yield from (
                    encode(key, arrays, partition_id, partition_id)
                    for key, arrays in convert(*block)
                )

        converted_df = self.encoded.mapInArrow(convert_blocks, ENCODED_SCHEMA)
        return Blocks(
            converted_df.persist(StorageLevel.MEMORY_AND_DISK), self.n_partitions
        )

    def aggregate(
        self,
        summarize: Callable[[int, Arrays], KeyedArrays],
        merge: MergeFunction = add,
        finish: Finalizers | None = None,
    ) -> dict[int, Arrays]:
        """Apply `summarize` to each block and merge the partial aggregates by output key, in a single pass."""

        def summarize_batch(batch: pa.RecordBatch) -> KeyedArrays:
            return (partial for block in decode(batch) for partial in summarize(*block))

        return aggregate_arrays(
            self.encoded, summarize_batch, merge, finish, self.n_partitions
        )

    def release(self) -> None:
        self.encoded.unpersist()


def rebatch_blocks(chunks: KeyedArrays) -> KeyedArrays:
    """Concatenate and split each key's chunks into blocks of at most BLOCK_ROWS rows."""
    buffers: dict[int, list[Arrays]] = {}
    for key, arrays in chunks:
        for start in range(0, arrays[0].shape[-1], BLOCK_ROWS):
            chunk = tuple(array[..., start : start + BLOCK_ROWS] for array in arrays)
            if (
                sum(pending[0].shape[-1] for pending in [*buffers.get(key, ()), chunk])
                > BLOCK_ROWS
            ):
                yield key, _concat_blocks(buffers.pop(key))
            buffers.setdefault(key, []).append(chunk)
    yield from ((key, _concat_blocks(remaining)) for key, remaining in buffers.items())


def _concat_blocks(chunks: list[Arrays]) -> Arrays:
    return tuple(
        np.ascontiguousarray(np.concatenate(arrays, axis=-1)) for arrays in zip(*chunks)
    )
