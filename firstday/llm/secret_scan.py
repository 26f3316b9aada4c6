"""Secret scanning with fixed regex rules, plus strength estimation for values found in a credential context.

Such a value may be a real secret or a placeholder like `changeme`. `guess_cost` distinguishes them by the minimum
cost of segmenting the value into words, dates, repeats, keyboard walks and brute force. Its dictionary is built
from word frequencies across the whole corpus, so it covers every language in the corpus.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.llm.arrays import map_arrow_batches
from firstday.llm.corpus import select_texts
from firstday.llm.guess_cost import MAX_WORD, MIN_WORD, min_cost_segmentation
from firstday.llm.words import Words
from firstday.sources.workspace import materialize

# Maps each secret kind to its regex and the minimum length of the regex's last capture group.
SECRET_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CREDENTIAL = "credential"
SECRET_KINDS = (*SECRET_RULES, CREDENTIAL)

# Contexts that precede a credential: an assignment, a sentence, a CLI option, an HTTP header or a URL username.
_CREDENTIAL_KEYWORDS = "pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key"
_CREDENTIAL_PREFIXES = (
    rf"""(?:{_CREDENTIAL_KEYWORDS})["']?[\x20\t]*(?::=|=>|[:=])[\x20\t]*""",
    r"pass(?:word|phrase|code)\x20is:?\x20+",
    rf"--(?:{_CREDENTIAL_KEYWORDS})\x20+",
    r"authorization:\x20*(?:bearer|basic)\x20+",
)
_CREDENTIAL_PATTERN = rf"""(?i:{"|".join(_CREDENTIAL_PREFIXES)})["'`]?([^\x00-\x20"'`,;]+)|://[^\x00-\x20/:@]+:([^\x00-\x20/@]+)@"""

# Well-known passwords and placeholder words, most likely first. They rank ahead of all corpus words.
COMMON_PASSWORDS = """
    password 123456 12345678 qwerty 123456789 12345 1234 abc123 admin secret letmein welcome changeme test root
    default example your here xxx none null true false todo redacted placeholder dummy sample token key api pass
    user guest login master dragon monkey iloveyou football baseball sunshine princess shadow superman hunter
    trustno1 summer winter spring autumn abc abcd abcdef abcdefgh foo bar string value required hidden insert
""".split()

SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint, log10_guesses: double, pattern: string>"


def frequent_words(
    docs: DataFrame, n_words: int = 30_000, min_count: int = 3
) -> list[str]:
    """Return up to `n_words` alphabetic words by descending corpus frequency, with ties in alphabetical order.

    Words with the same count are included or excluded together, so each task sends only its part of the final list
    to the driver. Values in a credential context are not counted, so frequently copied secrets stay out of the list.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = (
                Words.split(
                    pc.replace_substring_regex(batch["text"], _CREDENTIAL_PATTERN, " ")
                )
                .strings()
                .value_counts()
            )
            yield pa.record_batch(batch_counts.flatten(), ["word", "count"])

    counts = map_arrow_batches(
        select_texts(docs).select("text"), count_partition, "word string, count bigint"
    )
    valid_counts = counts.filter(
        F.col("word").rlike(rf"^\p{{L}}{{{MIN_WORD},{MAX_WORD}}}\z")
    )
    totals = materialize(
        valid_counts.groupBy("word")
        .agg(F.sum("count").alias("uses"))
        .filter(F.col("uses") >= min_count)
    )
    histogram = (
        totals.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(n_words + 1)
        .collect()
    )
    excluded_frequencies = (
        bucket.uses
        for bucket, n in zip(histogram, accumulate(row["count"] for row in histogram))
        if n > n_words
    )
    top_words = totals.filter(F.col("uses") > next(excluded_frequencies, 0)).collect()
    return [
        row.word for row in sorted(top_words, key=lambda row: (-row.uses, row.word))
    ]


def scan_secrets(
    docs: DataFrame,
    *,
    min_log10_guesses: float = 7.0,
    words: Sequence[str] | None = None,
) -> DataFrame:
    """Find matches of SECRET_RULES, and report hard-to-guess values in a credential context as CREDENTIAL.

    Returns `doc_id` and `spans` for every row. `spans` is an array of `(kind, start, end, log10_guesses, pattern)`
    sorted by start, then in SECRET_KINDS order. Offsets are in code points, end exclusive. A rule span covers the whole
    match; matches are leftmost and non-overlapping within each kind. A credential span covers the value and includes
    its guess cost and segment kinds. `words` is the dictionary, most frequent first; it defaults to `frequent_words(docs)`.

    Null and empty texts have no spans. Each row is scanned and returned independently, even if its id is null or
    duplicated. Runtime is linear in both text length and value length. Empty input returns no rows.
    """
    vocabulary = dict.fromkeys(
        [*COMMON_PASSWORDS, *(frequent_words(docs) if words is None else words)]
    )
    ranks = docs.sparkSession.sparkContext.broadcast(
        {word: rank for rank, word in enumerate(vocabulary, 1)}
    )
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in SECRET_RULES.values()), _CREDENTIAL_PATTERN]
    )
    fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
    span_list_type = pa.list_(
        pa.struct(fields | {"log10_guesses": pa.float64(), "pattern": pa.string()})
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[] for _ in range(len(batch))]
            for row_idx in np.flatnonzero(
                pc.match_substring_regex(batch["text"], prefilter_pattern)
            ):
                row_spans = _find_secret_spans(
                    batch["text"][row_idx].as_py(), ranks.value, min_log10_guesses
                )
                spans[row_idx] = sorted(row_spans, key=lambda span: span[1])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, span_list_type)}
            )

    return map_arrow_batches(
        select_texts(docs).select("doc_id", "text"),
        scan_partition,
        f"doc_id bigint, spans array<{SPAN_TYPE}>",
    )


def _find_secret_spans(
    text: str, ranks: Mapping[str, int], min_cost: float
) -> Iterator[tuple]:
    for kind, (pattern, min_length) in SECRET_RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span(), None, None
    for match in re.finditer(_CREDENTIAL_PATTERN, text, re.ASCII):
        cost, segments = min_cost_segmentation(match[match.lastindex], ranks)
        if cost >= min_cost:
            yield CREDENTIAL, *match.span(match.lastindex), cost, "+".join(
                segment.kind for segment in segments
            )
