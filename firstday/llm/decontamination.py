"""Detect benchmark contamination in training documents using the corpus's positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.llm.corpus import filter_by_verdicts
from firstday.llm.phrase_index import PhraseIndex
from firstday.sources.workspace import Scratch

WINDOW = 10


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, *, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with the `(item_id, text)` benchmark.

    An n-gram is `window` consecutive words of an item; a shorter item with at least one word is a single n-gram.
    A match may contain up to `slop` inserted words. For each row, returns `doc_id`, `text_hash`, `n_words`,
    `n_hit` (words covered by any match), `item_ids` (distinct, sorted as strings) and `contaminated`.

    Null and empty texts have no words in either input. Items with a null id count towards `n_hit` but are not listed.
    Rows with null or duplicate ids are returned separately. An empty benchmark flags no documents.
    """
    max_previous_end = "max(end) OVER (PARTITION BY row_no ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    hits = (
        index.search(benchmark, window=window, slop=slop)
        .selectExpr(
            "row_no",
            "item_id",
            f"greatest(end - greatest(start, {max_previous_end}), 0) AS n_new",
        )
        .groupBy("row_no")
        .agg(
            F.sum("n_new").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, "row_no", "left")
        .selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop the rows flagged by `measure_contamination`, preserving all columns."""
    with Scratch(docs.sparkSession) as scratch:
        contamination = measure_contamination(
            PhraseIndex.build(docs, scratch.new_path()),
            benchmark,
            window=window,
            slop=slop,
        )
        return filter_by_verdicts(
            docs, contamination.withColumn("kept", ~F.col("contaminated"))
        )
