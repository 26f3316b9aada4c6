"""Word tokenization, implemented both as SQL expressions and as vectorized operations on Arrow batches.

A word is a sequence of ASCII letters, ASCII digits and any non-ASCII characters. Only A-Z are lowercased.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firstday.functions.expressions import text as literal
from firstday.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    derive_hashes,
    expand_group_indices,
    mix64,
    counts_to_offsets,
    raw_bytes,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps each byte to its lowercase form, or to 0 if it is a word delimiter.
_CASE_FOLD_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else 0
    for byte in bytes(range(256)).lower()
)

# Masks for the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def ascii_lower(text: str) -> str:
    """Build a SQL expression that lowercases only A-Z, using `lower` as a fast path for pure ASCII text."""
    translate_expr = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translate_expr})"


def words_expr(text: str) -> str:
    """Build a SQL expression that tokenizes text into an array of words."""
    return f"regexp_extract_all({ascii_lower(text)}, {literal(WORD_PATTERN)}, 0)"


def split_phrase(phrase: str) -> list[str]:
    """Tokenize a single string into words."""
    return re.findall(WORD_PATTERN, phrase.encode().lower().decode())


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts: word w is `letters[offsets[w]:offsets[w + 1]]`; text t starts at word `bounds[t]`."""

    letters: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        data, text_offsets = raw_bytes(texts)
        lowercased = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        is_word_byte = lowercased != 0
        follows_word_byte = np.concatenate([[False], is_word_byte])
        follows_word_byte[text_offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        letters = lowercased[is_word_byte]
        offsets = np.append(np.flatnonzero(is_word_start[is_word_byte]), len(letters))
        return cls(
            letters,
            offsets,
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return to_binary_array(self.letters, self.offsets, pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        lengths = np.diff(self.offsets)
        n_chunks = (lengths + 7) // 8
        word_idx, chunk_idx = expand_group_indices(n_chunks)
        padded = np.concatenate([self.letters, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.letters), "<u8", padded, strides=(1,))
        chunks = (
            windows[self.offsets[word_idx] + 8 * chunk_idx]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
        )
        return np.add.reduceat(
            derive_hashes(chunks, chunk_idx), counts_to_offsets(n_chunks)[:-1]
        )


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle of `shingle_size` consecutive words.

    A shorter text produces a single shingle, or none if it has no words.
    """
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = counts_to_offsets(counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    text_idx, position = expand_group_indices(counts)
    padded[starts[text_idx] + position] = hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    text_idx, position = expand_group_indices(
        np.maximum(counts - shingle_size + 1, counts > 0)
    )
    return text_idx, mix64(rolling_hashes[starts[text_idx] + position])


def count_hashes_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, hash) pairs and their counts. Both inputs must be grouped by text."""
    is_group_start = np.diff(text_idx, prepend=-1) != 0
    sorted_hashes = hashes.copy()
    for text_hashes in np.split(sorted_hashes, np.flatnonzero(is_group_start)):
        text_hashes.sort()
    is_group_start[1:] |= sorted_hashes[1:] != sorted_hashes[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return (
        text_idx[group_starts],
        sorted_hashes[group_starts],
        np.diff(group_starts, append=len(text_idx)),
    )
