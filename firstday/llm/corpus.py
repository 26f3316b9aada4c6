"""Helpers for normalizing operator input and applying keep/drop decisions to the original rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstday.sources.workspace import prepare_lookup

# Treat null text as empty and replace invalid UTF-8 with U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"

# Forms a composite key with `doc_id` to distinguish rows that share an id.
TEXT_HASH_EXPR = "xxhash64(coalesce(CAST(text AS STRING), ''))"


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text_hash` and a non-null `text`, followed by any extra SQL expressions."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{TEXT_HASH_EXPR} AS text_hash",
        f"{TEXT_EXPR} AS text",
        *extra_exprs,
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids match no fold."""
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {n_folds} <=> {fold}")


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter `docs` to the rows marked `kept` in `verdicts`, preserving all columns.

    `verdicts` has one `(doc_id, text_hash, kept)` row per row of `docs` and is evaluated eagerly.
    If rows with the same id and text have conflicting `kept` flags, exactly one is retained.
    """
    affected_keys = prepare_lookup(
        verdicts.groupBy(
            F.col("doc_id").alias("judged_id"), F.col("text_hash").alias("judged_hash")
        )
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    # Wrap the original row in a struct to avoid name collisions with the helper columns.
    keyed_docs = select_texts(docs, "struct(*) AS row").drop("text")
    join_condition = F.expr("doc_id <=> judged_id AND text_hash = judged_hash")
    retained_docs = keyed_docs.join(affected_keys, join_condition, "left_anti")
    if not (dedup_keys := affected_keys.filter("one_stays")).isEmpty():
        retained_docs = retained_docs.unionByName(
            keyed_docs.join(dedup_keys, join_condition, "left_semi").dropDuplicates(
                ["doc_id", "text_hash"]
            )
        )
    return retained_docs.select("row.*")
