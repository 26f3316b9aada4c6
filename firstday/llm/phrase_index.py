"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each task indexes its texts in segments of bounded size, so posting lists do
not grow with the corpus, even for frequent terms. It is stored as a Parquet table with one row per segment and term.

Query texts are indexed the same way, in blocks. A join on the term selects the postings they need, and one task
per segment and block intersects the posting lists, starting from the rarest term of each phrase.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstday.llm.arrays import (
    to_binary_array,
    batch_slices,
    expand_group_indices,
    map_arrow_batches,
    counts_to_offsets,
    raw_bytes,
)
from firstday.llm.corpus import TEXT_EXPR, select_texts
from firstday.llm.words import Words
from firstday.sources.workspace import materialize, write_new_table

SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 32 << 20

# Per-task batch sizes: bytes of text to tokenize, and candidate matches (occurrences of rarest terms) to verify.
_BATCH_BYTES = 1 << 18
_CANDIDATES_AT_ONCE = 1 << 16

# Sentinel term for a segment's metadata row, which lists its texts and their start positions.
_CONTENTS_TERM = ""

_POSITION_TYPE = np.dtype("<u4")
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index persisted as a table of `(segment, term, positions, members)`."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index all words and write to a new directory. Each row is a separate document, regardless of its id."""
        member_expr = "struct(monotonically_increasing_id() AS row_no, doc_id, text_hash) AS member"
        return cls(
            write_new_table(
                _build_inverted_index(
                    select_texts(docs).selectExpr(member_expr, "text"), segment_bytes
                ),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return `row_no`, `doc_id`, `text_hash` and `n_words` for every indexed row."""
        return self.postings.filter(F.col("term") == _CONTENTS_TERM).selectExpr(
            "inline(members)"
        )

    def search(
        self,
        items: DataFrame,
        *,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Search for each `(item_id, text)` item or, if `window` is set, for its word n-grams of that length.

        An item shorter than the window is a single phrase, and an item without words has no matches. A phrase matches
        where its words appear in order with at most `slop` intervening words in total. Overlapping matches of an item
        are merged into spans: `row_no`, `doc_id`, `item_id` (as a string), `start` and `end` (zero-based word offsets,
        end exclusive), and `exact`, which is true for matches with no intervening words.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError("the window must be positive, and the slop not negative")
        queries = items.selectExpr(
            "struct(CAST(item_id AS STRING) AS item_id) AS member",
            f"{TEXT_EXPR} AS text",
        )
        n_bytes = (
            queries.selectExpr(
                "sum(octet_length(concat_ws('', member.item_id, text)) + 32)"
            ).first()[0]
            or 0
        )
        blocks = materialize(
            _build_inverted_index(
                queries.repartition(n_bytes // block_bytes + 1), block_bytes
            )
        )
        blocks = blocks.selectExpr(
            "segment AS block", "term", "positions AS places", "members AS items"
        )

        def intersect_postings(posting_lists: pa.Table) -> pa.Table:
            return _search_segment(posting_lists, window, slop)

        # An inverted index can be up to about ten times the size of its source text.
        matched_postings = self.postings.join(
            F.broadcast(blocks) if 10 * n_bytes <= MAX_BROADCAST_BYTES else blocks,
            "term",
        )
        schema = "row_no bigint, doc_id bigint, item_id string, start bigint, end bigint, exact boolean"
        return matched_postings.groupBy("segment", "block").applyInArrow(
            intersect_postings, schema
        )


def _build_inverted_index(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Build posting lists from `(member, text)` rows. Positions are word offsets from the start of the segment."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_segment(segment_id, batch)
            for segment_id, batch in enumerate(
                batches, TaskContext.get().partitionId() << 32
            )
        )

    fields = ", ".join(field.simpleString() for field in rows.schema["member"].dataType)
    schema = f"segment bigint, term string, positions binary, members array<struct<{fields}, n_words: bigint>>"
    return map_arrow_batches(rows, index_partition, schema, segment_bytes, row_bytes=64)


def _build_segment(segment_id: int, run: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment from a record batch: a metadata row followed by one posting list per term."""
    words, n_words = _dictionary_encode_words(run["text"])
    term_ids = words.indices.to_numpy()
    sizes = np.concatenate([[len(run) + 1], np.bincount(term_ids)])
    posting_keys = _keys(term_ids, np.arange(len(term_ids), dtype=_POSITION_TYPE))
    posting_keys.sort()
    positions = np.concatenate(
        [counts_to_offsets(n_words), posting_keys],
        dtype=_POSITION_TYPE,
        casting="unsafe",
    )
    field_names = [*(field.name for field in run["member"].type), "n_words"]
    members = pa.StructArray.from_arrays(
        [*run["member"].flatten(), n_words], field_names
    )
    member_offsets = np.minimum(np.arange(len(sizes) + 1), 1) * len(members)
    return pa.record_batch(
        {
            "segment": np.full(len(sizes), segment_id),
            "term": pa.concat_arrays([pa.array([_CONTENTS_TERM]), words.dictionary]),
            "positions": to_binary_array(positions, counts_to_offsets(sizes)),
            "members": pa.ListArray.from_arrays(
                member_offsets, members, mask=pa.array(member_offsets[:-1] > 0)
            ),
        }
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and the word count of each text.

    Tokenization needs ten times the text size in memory, so it runs in batches.
    """
    word_arrays, counts = [], []
    for batch_slice in batch_slices(np.diff(raw_bytes(texts)[1]), _BATCH_BYTES):
        words = Words.split(texts[batch_slice])
        word_arrays.append(words.strings())
        counts.append(words.counts)
    return pa.concat_arrays(word_arrays).dictionary_encode(), np.concatenate(counts)


def _keys(term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    keys = np.left_shift(term_ids, _POSITION_BITS, dtype=np.int64)
    keys |= positions
    return keys


class _Postings:
    """Posting lists as one sorted array of keys, with the term id in the high bits and the position in the low bits."""

    def __init__(self, posting_lists: pa.ChunkedArray):
        data, offsets = raw_bytes(posting_lists.combine_chunks())
        self.firsts = offsets // _POSITION_TYPE.itemsize
        self.sizes = np.diff(self.firsts)
        self.terms = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.positions = data.view(_POSITION_TYPE)
        self._keys = np.append(
            _keys(self.terms, self.positions), np.iinfo(np.int64).max
        )

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence at or after the given position.

        If there is no such occurrence, the distance exceeds the length of any text.
        """
        search_keys = (terms << _POSITION_BITS) + positions
        return (
            np.minimum(
                self._keys[np.searchsorted(self._keys, search_keys)],
                search_keys + _POSITION_MASK,
            )
            - search_keys
        )

    def find(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase index, start and end of the shortest match at each position, given a matrix of term ids."""
        rarity_order = np.argsort(self.sizes[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        for batch_slice in batch_slices(
            self.sizes[rarest_terms] * (slop + 1), _CANDIDATES_AT_ONCE
        ):
            phrase_idx, occurrence_idx = expand_group_indices(
                self.sizes[rarest_terms[batch_slice]]
            )
            phrase_idx += batch_slice.start
            start = (
                self.positions[self.firsts[rarest_terms[phrase_idx]] + occurrence_idx]
                - rarity_order[phrase_idx, 0]
            )
            for offsets in rarity_order.T[1:]:
                offset = offsets[phrase_idx]
                is_near = (
                    self.distance(phrases[phrase_idx, offset], start + offset - slop)
                    <= 2 * slop
                )
                phrase_idx = phrase_idx[is_near]
                start = start[is_near]
            yield (
                self._in_order(phrases, phrase_idx, start, slop)
                if slop
                else (phrase_idx, start, start + phrases.shape[1])
            )

    def _in_order(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        latest_start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter proximity candidates to those whose terms appear in order and within the slop."""
        phrase_idx = phrase_idx.repeat(slop + 1)
        start = (latest_start[:, None] - np.arange(slop + 1)).ravel()
        end = start
        for n_matched, terms in enumerate(phrases.T, 1):
            end = end + self.distance(terms[phrase_idx], end) + 1
            within_slop = end - start - n_matched <= (slop if n_matched > 1 else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        return phrase_idx, start, end


def _candidate_phrases(
    query_postings: _Postings, item_bounds: np.ndarray, window: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length, yield the item indices and distinct phrases whose terms all occur in the segment."""
    term_ids = np.full(item_bounds[-1], -1)
    term_ids[query_postings.positions] = query_postings.terms
    n_words = np.diff(item_bounds)
    lengths = np.minimum(n_words, window) if window else n_words
    for length in np.unique(lengths[lengths > 0]):
        item_idx, offset = expand_group_indices(
            np.where(lengths == length, n_words - length + 1, 0)
        )
        phrases = term_ids[
            (item_bounds[item_idx] + offset)[:, None] + np.arange(length)
        ]
        candidates = np.unique(
            np.column_stack([item_idx, phrases])[phrases.min(axis=1) >= 0], axis=0
        )
        yield candidates[:, 0], candidates[:, 1:]


def _search_segment(posting_lists: pa.Table, window: int | None, slop: int) -> pa.Table:
    """Match one query block against one segment, given the posting lists of their shared terms."""
    is_metadata = pc.equal(posting_lists["term"], _CONTENTS_TERM)
    metadata = posting_lists.filter(is_metadata)
    posting_lists = posting_lists.filter(pc.invert(is_metadata))
    doc_bounds, item_bounds = (
        _Postings(metadata[column]).positions.astype(np.int64)
        for column in ("positions", "places")
    )
    postings = _Postings(posting_lists["positions"])

    # Encode matches as intervals with a group id in the high bits. Each item has two groups: inexact and exact matches.
    intervals = [np.zeros((2, 0), np.int64)]
    for item_idx, phrases in _candidate_phrases(
        _Postings(posting_lists["places"]), item_bounds, window
    ):
        for phrase_idx, start, end in postings.find(phrases, slop):
            group = (
                2 * item_idx[phrase_idx] + (end - start == phrases.shape[1])
            ) << _POSITION_BITS
            within_doc = (
                end <= doc_bounds[np.searchsorted(doc_bounds, start, side="right")]
            )
            intervals.append(
                _merge_intervals(np.stack([group + start, group + end])[:, within_doc])
            )
    intervals = _merge_intervals(np.concatenate(intervals, axis=1))
    group, (start, end) = intervals[0] >> _POSITION_BITS, intervals & _POSITION_MASK
    doc_idx = np.searchsorted(doc_bounds, start, side="right") - 1
    members = metadata["members"][0].values.take(doc_idx)
    return pa.table(
        {
            "row_no": members.field("row_no"),
            "doc_id": members.field("doc_id"),
            "item_id": metadata["items"][0].values.field("item_id").take(group // 2),
            "start": start - doc_bounds[doc_idx],
            "end": end - doc_bounds[doc_idx],
            "exact": group % 2 == 1,
        }
    )


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals, given as a row of starts and a row of ends."""
    start, end = intervals[:, np.argsort(intervals[0])]
    group_starts = np.flatnonzero(
        start >= np.concatenate([[0], np.maximum.accumulate(end)])[:-1]
    )
    return np.stack([start[group_starts], np.maximum.reduceat(end, group_starts)])
