"""Text features for the quality ranker: character class bigrams, word lengths and n-gram repetition."""

import string

import numpy as np
import pyarrow as pa

from firstday.llm.arrays import raw_bytes
from firstday.llm.words import Words, hash_shingles, count_hashes_per_text

# Character classes. Non-ASCII bytes count as lowercase letters, and unlisted characters form a final catch-all class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|\t",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(128)
)
_BYTE_TO_CHAR_CLASS += bytes(128)

# Word length thresholds in bytes. Prose has many words up to the first and almost none longer than the second.
_SHORT_WORD, _LONG_WORD = 3, 24

_REPEAT_WIDTHS = (1, 2, 5)

N_FEATURES = _N_CHAR_CLASSES**2 + 2 + 2 * len(_REPEAT_WIDTHS) + 1


def describe(texts: pa.Array) -> np.ndarray:
    """Extract N_FEATURES features from each full text, ranging from 0 to about 1. Empty texts get all zeros.

    No feature identifies a specific word, so the ranker cannot learn to prefer a topic or a language.
    """
    n_texts, words = len(texts), Words.split(texts)
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    word_text_idx = np.repeat(np.arange(n_texts), words.counts)
    features = [_char_class_bigram_features(texts)]
    for length_mask in (lengths <= _SHORT_WORD, lengths > _LONG_WORD):
        features.append(
            np.bincount(word_text_idx, length_mask, n_texts)
            / np.maximum(words.counts, 1)
        )
    for width in _REPEAT_WIDTHS:
        text_idx, _, counts = count_hashes_per_text(
            *hash_shingles(hashes, words.counts, width)
        )
        totals = np.maximum(np.bincount(text_idx, counts, n_texts), 1)
        max_counts = np.ones(n_texts, np.int64)
        np.maximum.at(max_counts, text_idx, counts)
        features += [
            np.bincount(text_idx, counts - 1, n_texts) / totals,
            (max_counts - 1) / totals,
        ]
    return np.column_stack([*features, np.log1p(words.counts) / 10])


def _char_class_bigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each character class bigram's relative frequency.

    Each text is treated as if preceded by a newline.
    """
    data, offsets = raw_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    prev_classes = np.concatenate([np.zeros(1, np.uint8), classes])
    prev_classes[offsets] = _BYTE_TO_CHAR_CLASS[ord("\n")]
    bin_idx = np.repeat(
        np.arange(len(texts)) * _N_CHAR_CLASSES**2, np.diff(offsets)
    ) + (prev_classes[:-1] * _N_CHAR_CLASSES + classes)
    counts = np.bincount(bin_idx, minlength=len(texts) * _N_CHAR_CLASSES**2).reshape(
        len(texts), _N_CHAR_CLASSES**2
    )
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])
