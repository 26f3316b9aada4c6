"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality) and `benchmark` (item_id, text).
Each job reports on every document using a flat schema, with digests for cheap comparison between runs.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from firstday.llm.corpus import in_fold
from firstday.llm.decontamination import measure_contamination
from firstday.llm.exact_duplicates import find_exact_duplicates
from firstday.llm.language import LanguageModel
from firstday.llm.licenses import scan_licenses
from firstday.llm.near_duplicates import find_near_duplicates
from firstday.llm.packing import pack_documents
from firstday.llm.personal_data import find_personal_data
from firstday.llm.phrase_index import PhraseIndex
from firstday.llm.quality import score_quality
from firstday.llm.secret_scan import CREDENTIAL, SECRET_RULES, scan_secrets
from firstday.sources.tables import read_table
from firstday.sources.workspace import Scratch

# (fold, number of folds) held out from each classifier's training data to evaluate its accuracy.
LANGUAGE_HOLDOUT = (2, 4)
QUALITY_HOLDOUT = (1, 3)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. `score` is the highest template containment, or 0 if none matches."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS BIGINT) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(mentions.label, matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document with a model trained on all but the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*LANGUAGE_HOLDOUT)
    predictions = LanguageModel.fit(docs.filter(~is_holdout)).identify(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "family"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk with a checksum of its token ids."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"))
    checksum_expr = "crc32(ids) AS ids_crc32"
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which copy of each document's text is retained by exact deduplication."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document and count those matched by the fixed patterns."""
    findings = scan_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, SECRET_RULES, f"span.kind != '{CREDENTIAL}'")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count those confirmed by their pattern alone."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings, ("email", "ip", "card", "phone"), "span.certain"
    )


def _build_span_report(
    findings: DataFrame, base_kinds: Iterable[str], base_predicate: str
) -> DataFrame:
    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return findings.selectExpr(
        "*", f"filter(spans, span -> {base_predicate}) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram overlap with the benchmark."""
    index = PhraseIndex.build(
        read_table(spark, data_dir, "documents"), Scratch(spark).new_path()
    )
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document with a model trained on the labels outside the holdout fold."""
    labels = training_labels(read_table(spark, data_dir, "labels"))
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    is_holdout = in_fold(*QUALITY_HOLDOUT).alias("held_out")
    return scored.select(
        "doc_id", is_holdout, "score", scored["kept"].cast("int").alias("predicted")
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the quality labels outside the holdout fold."""
    return labels.filter(~in_fold(*QUALITY_HOLDOUT))
