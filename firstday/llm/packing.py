"""Pack tokenised documents into fixed-length training sequences with little padding and few splits.

Documents are tokenised once and split into pieces: full windows plus a remainder. Only the histogram of piece
lengths is collected to the driver, where `packing_plan` decides which lengths share a sequence. Each piece's
position follows from its rank among pieces of the same length. That rank is its rank within its task plus the
counts of earlier tasks, so pieces of a frequent length are never globally sorted or moved to a single partition.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.llm.arrays import (
    to_binary_array,
    expand_group_indices,
    map_arrow_batches,
    counts_to_offsets,
)
from firstday.llm.corpus import select_texts
from firstday.llm.packing_plan import Placement, plan_placements
from firstday.llm.tokenizing import broadcast_encoder
from firstday.sources.workspace import Scratch, prepare_lookup, materialize

WINDOW = 1024

# Token ids are serialised as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 1 << 20
_PIECE_COLUMNS = ("doc_id", "doc_tokens", "start", "length", "task", "task_rank")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    window: int = WINDOW,
    end_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and pack the tokens into sequences of at most `window` tokens.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`, `ids` (ID_TYPE bytes),
    `doc_tokens`, `sequence_id` (contiguous from 0) and `offset` (within the sequence, from 0, without gaps).
    Every sequence except the last needs at most the fraction `max_padding` of padding. To guarantee this, a
    document's remainder may be split in two; with `max_padding=1` it never is.

    A null or empty text yields the single token `end_id`. Each row is packed independently, even if its id is null
    or duplicated. Pieces of equal length are placed in read order. Empty input returns no rows.
    """
    if window < 1 or not 0 <= max_padding <= 1:
        raise ValueError("the window must be positive, and max_padding between 0 and 1")
    spark = docs.sparkSession
    pieces = _tokenize_and_chunk(
        select_texts(docs), broadcast_encoder(spark, tokenizer_path), window, end_id
    )
    pieces = Scratch(spark).store(pieces)

    task_counts = materialize(pieces.groupBy("length", "task").count())
    histogram = np.zeros(window + 1, np.int64)
    for length, count in task_counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    placements = np.array(
        plan_placements(histogram, int(max_padding * window)), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = spark.createDataFrame(pa.table(list(placements.T), Placement._fields))

    rank_offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY task) - count AS earlier"
    )
    return _split_at_sequence_boundaries(
        pieces.join(
            prepare_lookup(task_counts.selectExpr("length", "task", rank_offset_expr)),
            ["length", "task"],
        )
        # The plan is safe to broadcast: it has a few rows per length, regardless of the number of pieces.
        .join(F.broadcast(plan), "length")
        .withColumn("step", F.expr("earlier + task_rank - first_rank"))
        .filter("step >= 0 AND step < n_pieces")
        .withColumn("position", F.expr("position + step * stride")),
        window,
    )


def _tokenize_and_chunk(
    rows: DataFrame, encode: Callable[[str], np.ndarray], window: int, end_id: int
) -> DataFrame:
    """Tokenise documents and split them into pieces, each ranked among its task's pieces of the same length."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen_counts = np.zeros(window + 1, np.int64)
        end_token = np.array([end_id], ID_TYPE)
        for batch in batches:
            encoded = [encode(text) for text in batch["text"].to_pylist()]
            ids = np.concatenate(
                [part for tokens in encoded for part in (tokens, end_token)],
                dtype=ID_TYPE,
            )
            doc_tokens = np.array([len(tokens) + 1 for tokens in encoded])
            doc_idx, piece_idx = expand_group_indices(-(-doc_tokens // window))
            lengths = np.minimum(doc_tokens[doc_idx] - piece_idx * window, window)
            batch_counts = np.bincount(lengths, minlength=window + 1)
            ranks = seen_counts[lengths]
            ranks[np.argsort(lengths, kind="stable")] += expand_group_indices(
                batch_counts
            )[1]
            seen_counts += batch_counts
            columns = [
                batch["doc_id"].take(doc_idx),
                doc_tokens[doc_idx],
                piece_idx * window,
                lengths,
                np.full(len(doc_idx), task),
                ranks,
            ]
            yield pa.record_batch(
                [*columns, to_binary_array(ids, counts_to_offsets(lengths))],
                [*_PIECE_COLUMNS, "ids"],
            )

    schema = ", ".join(f"{name} bigint" for name in _PIECE_COLUMNS) + ", ids binary"
    return map_arrow_batches(
        rows.select("doc_id", "text"), chunk_partition, schema, _BATCH_BYTES
    )


def _split_at_sequence_boundaries(pieces: DataFrame, window: int) -> DataFrame:
    head_length = f"least(length, {window} - position % {window})"
    split_expr = f"stack(2, 0L, {head_length}, {head_length}, length - {head_length}) AS (skipped, taken)"
    token_bytes = ID_TYPE.itemsize
    return (
        pieces.selectExpr("*", split_expr)
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, CAST({token_bytes} * skipped + 1 AS INT), CAST({token_bytes} * taken AS INT)) AS ids",
            "doc_tokens",
            f"(position + skipped) DIV {window} AS sequence_id",
            f"(position + skipped) % {window} AS offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, *, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into training sequences.

    Returns `sequence_id`, `n_tokens`, `ids` and `pieces`, the `(offset, length, doc_id, start)` structs needed to
    build an attention mask. The ids are padded to `window`, unless the token count is a power of two.
    """
    pad_literal = f"X'{np.array(pad_id, ID_TYPE).tobytes().hex()}'"
    padded_size = f"CAST(IF(bit_count(n_tokens) = 1, n_tokens, {window}) * {ID_TYPE.itemsize} AS INT)"
    parts_expr = "sort_array(collect_list(struct(struct(offset, length, doc_id, start) AS piece, ids))) AS parts"
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), F.expr(parts_expr))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad(aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)), {padded_size}, {pad_literal}) AS ids",
            "parts.piece AS pieces",
        )
    )
