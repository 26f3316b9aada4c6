"""Tree aggregation of NumPy arrays, such as a Gram matrix or a set of histograms.

Each task reduces its partition to one partial aggregate per key. Partials are then merged in a tree
reduction, so neither a task nor the driver ever holds more than FAN_IN partials per key.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from firstday.functions.expressions import lookup_expr
from firstday.sources.workspace import materialize

Arrays = tuple[np.ndarray, ...]
KeyedArrays = Iterable[tuple[int, Arrays]]
MergeFunction = Callable[[Arrays, Arrays], Arrays]
Finalizers = Mapping[int, Callable[[Arrays], Arrays]]

FAN_IN = 16

ENCODED_SCHEMA = StructType(
    [
        *(StructField(name, IntegerType()) for name in ("key", "origin", "part")),
        StructField("arrays", BinaryType()),
    ]
)


def add(left: Arrays, right: Arrays) -> Arrays:
    """Merge partial sums."""
    return tuple(a + b for a, b in zip(left, right))


def aggregate_arrays(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], KeyedArrays],
    merge: MergeFunction = add,
    finish: Finalizers | None = None,
    n_partitions: int | None = None,
) -> dict[int, Arrays]:
    """Apply `aggregate_batch` to each Arrow batch and merge the results by key.

    `finish` optionally maps each key to a finalizer for its merged result. Unless there is only one key and one
    partition, finalizers run in parallel on the executors and only their output is collected to the driver.
    Pass the input's `n_partitions`, if known, to avoid materializing the partials just to count partitions.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        partials = (partial for batch in batches for partial in aggregate_batch(batch))
        for key, arrays in _merge_by_key(partials, merge).items():
            yield encode(key, arrays, partition_id, partition_id // FAN_IN)

    def reduce_group(group: pa.Table) -> pa.Table:
        partition_id = group["part"][0].as_py()
        [(key, arrays)] = _merge_by_key(_in_order(group), merge).items()
        return pa.Table.from_batches(
            [encode(key, arrays, partition_id, partition_id // FAN_IN)]
        )

    def finalize_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key_batches := list(batches):
            [(key, arrays)] = _merge_by_key(
                _in_order(pa.Table.from_batches(key_batches)), merge
            ).items()
            yield encode(key, finish[key](arrays), 0, 0)

    partials_df = df.mapInArrow(reduce_partition, ENCODED_SCHEMA)
    if n_partitions is None:
        partials_df = materialize(partials_df)
        n_partitions = partials_df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        partials_df = partials_df.groupBy("key", "part").applyInArrow(
            reduce_group, ENCODED_SCHEMA
        )
        n_partitions = math.ceil(n_partitions / FAN_IN)
    if finish and len(finish) * n_partitions > 1:
        partition_id_expr = F.expr(
            lookup_expr("key", {key: index for index, key in enumerate(finish)})
        )
        finalized_df = partials_df.repartitionById(
            len(finish), partition_id_expr
        ).mapInArrow(finalize_key, ENCODED_SCHEMA)
        return dict(decode(finalized_df.toArrow()))
    totals = _merge_by_key(_in_order(partials_df.toArrow()), merge)
    return (
        {key: finish[key](arrays) for key, arrays in totals.items()}
        if finish
        else totals
    )


def _merge_by_key(partials: KeyedArrays, merge: MergeFunction) -> dict[int, Arrays]:
    totals: dict[int, Arrays] = {}
    for key, arrays in partials:
        totals[key] = merge(totals[key], arrays) if key in totals else arrays
    return totals


def _in_order(encoded: pa.Table) -> KeyedArrays:
    """Decode partials in source partition order so that floating-point sums are deterministic."""
    return decode(
        encoded, np.argsort(encoded["origin"].to_numpy(), kind="stable").tolist()
    )


def encode(
    key: int, arrays: Arrays, source_partition: int, target_partition: int
) -> pa.RecordBatch:
    """Serialize arrays into a single ENCODED_SCHEMA row with their key and source and target partition IDs."""
    downcast_arrays = [
        (array.dtype, _downcast_counts(array)) for array in map(np.asarray, arrays)
    ]
    id_columns = [
        pa.array([value], pa.int32())
        for value in (key, source_partition, target_partition)
    ]
    payload = pa.array(
        [pickle.dumps(downcast_arrays, pickle.HIGHEST_PROTOCOL)], pa.binary()
    )
    return pa.record_batch(
        [*id_columns, payload], names=["key", "origin", "part", "arrays"]
    )


def decode(
    encoded: pa.RecordBatch | pa.Table, row_order: Iterable[int] | None = None
) -> KeyedArrays:
    """Yield `(key, arrays)` pairs from ENCODED_SCHEMA rows."""
    for row_index in range(encoded.num_rows) if row_order is None else row_order:
        yield encoded["key"][row_index].as_py(), deserialize_arrays(
            encoded["arrays"][row_index].as_buffer()
        )


def deserialize_arrays(payload: bytes | pa.Buffer) -> Arrays:
    """Deserialize one value of the `arrays` column, restoring the original dtypes."""
    return tuple(
        array.astype(dtype, copy=False) for dtype, array in pickle.loads(payload)
    )


def _downcast_counts(array: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits, since they make up most of the transferred data."""
    if array.dtype == np.int64 and array.size and array.min() >= 0:
        return array.astype(np.min_scalar_type(array.max()))
    return array
