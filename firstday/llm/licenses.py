"""License detection with an exact set-similarity join (PPJoin; Xiao et al. 2008), using only DataFrame operations.

Texts are split into overlapping blocks of words. A block matches a template if it contains a minimum fraction of
the template's distinct words, in any order, so notices are detected even when rewrapped, reordered or filled in
with names. With words sorted by ascending corpus frequency, three filters prune nearly all candidate
(block, template) pairs with no false negatives:

- prefix filter: the pair must share one of their rarest few words;
- length filter: the block must contain enough template words to reach the minimum overlap;
- positional filter: both sides must have enough words remaining after their first shared word.

The corpus is read once and never shuffled. The templates come from configuration, so their index is broadcast.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import text as literal
from firstday.llm.corpus import select_texts
from firstday.llm.words import split_phrase, words_expr
from firstday.sources.workspace import Scratch

# Maps license names to labels. A name matches wherever its words appear consecutively.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, text) pairs of notices and distinctive sentences from common licenses. Where two licenses differ by only
# one word, the template has fewer than ten words, so the default threshold requires all of them to match.
LICENSE_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    *,
    threshold: float = 0.9,
    stride: int = 24,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> DataFrame:
    """Find license name mentions and every text block that matches a `(label, text)` template.

    Blocks of `2 * stride` words start every `stride` words, so a notice of up to `stride` words always fits in
    one block. Returns `doc_id`, `n_words` and two sorted arrays per row, with zero-based word offsets:

    - `mentions`: `(word, label)` for each occurrence of one of the `phrases`;
    - `matches`: `(word, label, template, containment)` for each block and template with containment of at
      least `threshold`, where `word` is the block's start offset and `template` is the template's index.

    Null and empty texts have zero words and empty arrays. Rows are scanned and returned independently, including
    those with null or duplicate ids. Empty input returns an empty DataFrame.
    """
    word_sets = [set(split_phrase(text)) for _, text in templates]
    if (
        not 0 < threshold <= 1
        or not word_sets
        or not all(0 < len(words) <= stride for words in word_sets)
    ):
        raise ValueError(
            "the threshold must be in (0, 1], and there must be templates of 1 to `stride` distinct words"
        )
    vocabulary = sorted(set().union(*word_sets))
    vocab_words_expr = f"filter(slice(words, start + 1, {2 * stride}), word -> word IN ({_literal_list_sql(vocabulary)}))"
    doc_blocks = Scratch(docs.sparkSession).store(
        select_texts(docs)
        .selectExpr("doc_id", f"{words_expr('text')} AS words")
        .selectExpr(
            "monotonically_increasing_id() AS row_no",
            "doc_id",
            "CAST(size(words) AS BIGINT) AS n_words",
            f"{_phrase_positions_expr(phrases)} AS mentions",
            f"""transform(sequence(0, greatest(size(words) - {stride} - 1, 0), {stride}),
                          start -> array_distinct({vocab_words_expr})) AS blocks""",
        )
    )
    labels_expr = f"array({_literal_list_sql(label for label, _ in templates)})"
    match_expr = f"struct(CAST(block AS BIGINT) * {stride} AS word, {labels_expr}[template] AS label, template, containment)"
    matches = _containment_join(
        doc_blocks,
        word_sets,
        _rank_words_by_frequency(doc_blocks, vocabulary),
        threshold,
    )
    matches_by_row = matches.groupBy("row_no").agg(
        F.expr(f"sort_array(collect_list({match_expr})) AS matches")
    )
    joined = doc_blocks.join(matches_by_row, "row_no", "left")
    return joined.selectExpr(
        "doc_id", "n_words", "mentions", "coalesce(matches, array()) AS matches"
    )


def _literal_list_sql(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def _phrase_positions_expr(phrases: Mapping[str, str]) -> str:
    """Build a SQL expression for the offset and label of each phrase occurrence in the `words` column."""
    tokenized = [
        (words, label)
        for phrase, label in phrases.items()
        if (words := split_phrase(phrase))
    ]
    if not tokenized:
        return "CAST(array() AS ARRAY<STRUCT<word: BIGINT, label: STRING>>)"
    phrase_structs = ", ".join(
        f"(array({_literal_list_sql(words)}) AS words, {literal(label)} AS label)"
        for words, label in tokenized
    )
    is_first_word = f"word IN ({_literal_list_sql(words[0] for words, _ in tokenized)})"
    starts_expr = f"array_compact(transform(words, (word, place) -> IF({is_first_word}, place, NULL)))"
    matches_expr = f"filter(array({phrase_structs}), phrase -> slice(words, start + 1, size(phrase.words)) = phrase.words)"
    mention_expr = "struct(CAST(start AS BIGINT) AS word, phrase.label AS label)"
    return f"sort_array(flatten(transform({starts_expr}, start -> transform({matches_expr}, phrase -> {mention_expr}))))"


def _rank_words_by_frequency(
    doc_blocks: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort the template vocabulary by the number of corpus blocks containing each word, most frequent first."""
    counts = dict(
        doc_blocks.selectExpr("explode(flatten(blocks)) AS word")
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _containment_join(
    doc_blocks: DataFrame,
    word_sets: Sequence[set[str]],
    ranked_words: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return every `(row_no, block, template, containment)` with containment of at least `threshold`.

    Both sides are encoded as arrays of ranks in descending order, so the rarest word comes first.
    """
    rank_by_word = {word: rank for rank, word in enumerate(ranked_words, 1)}
    min_overlaps = [math.ceil(round(threshold * len(words), 9)) for words in word_sets]
    template_structs = ", ".join(
        f"struct({template_id} AS template, {min_overlaps[template_id]} AS needed, "
        f"sort_array(array({', '.join(f'{rank_by_word[word]}L' for word in sorted(words))}), false) AS wanted)"
        for template_id, words in enumerate(word_sets)
    )
    template_prefixes = (
        doc_blocks.sparkSession.range(1)
        .selectExpr(f"inline(array({template_structs}))")
        .selectExpr(
            "*",
            "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_place, token)",
        )
    )
    ranks_expr = f"sort_array(transform(known, word -> array_position(array({_literal_list_sql(ranked_words)}), word)), false)"
    block_prefixes = (
        doc_blocks.selectExpr(
            "row_no",
            f"posexplode(transform(blocks, known -> {ranks_expr})) AS (block, held)",
        )
        .filter(f"size(held) >= {min(min_overlaps)}")
        .selectExpr(
            "*",
            f"posexplode(slice(held, 1, size(held) - {min(min_overlaps)} + 1)) AS (held_place, token)",
        )
    )
    return (
        block_prefixes.join(F.broadcast(template_prefixes), "token")
        .filter("size(held) >= needed")
        .filter("least(size(held) - held_place, size(wanted) - wanted_place) >= needed")
        .withColumn("shared", F.array_intersect("wanted", "held"))
        # The join emits a pair once per shared prefix token. Deduplicate by keeping only the rarest token's row.
        .filter("size(shared) >= needed AND array_max(shared) = token")
        .selectExpr(
            "row_no", "block", "template", "size(shared) / size(wanted) AS containment"
        )
    )
