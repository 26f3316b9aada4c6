"""Encode text with a `tokenizers` definition file on executors that cannot access the file."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[str], np.ndarray]:
    """Build an executor-side function that returns `Tokenizer.encode(text, add_special_tokens=False).ids` as uint32.

    `path` defaults to DEFAULT_TOKENIZER in the TOKENIZER_DIR directory. The vocabulary is broadcast, so each worker
    builds it once. Standard byte-level BPE uses `tiktoken`, which produces the same ids several times faster.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)
    tiktoken_broadcast = spark.sparkContext.broadcast(
        _to_tiktoken_encoding(json.loads(definition))
    )

    def encode_fallback(text: str) -> np.ndarray:
        return np.array(
            tokenizer_broadcast.value.encode(text, add_special_tokens=False).ids,
            np.uint32,
        )

    def encode(text: str) -> np.ndarray:
        if tiktoken_broadcast.value is None:
            return encode_fallback(text)
        try:
            return tiktoken_broadcast.value.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # The tiktoken regex overflows its stack on about a million consecutive whitespace characters.
            return encode_fallback(text)

    return encode


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer definition to a `tiktoken` encoding, or return None if it is not standard byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_standard_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and definition["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_standard_bpe:
        return None
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable_bytes)
    }
    vocab = model["vocab"]
    if not char_to_byte.keys() <= vocab.keys() or any(
        vocab[prev] >= vocab[curr]
        for prev, curr in zip(merged_tokens, merged_tokens[1:])
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
