"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last filter `docs`, preserving its schema and values.
See each stage's operator for how it handles nulls, duplicate rows, ties and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from firstday.llm.decontamination import drop_contaminated
from firstday.llm.exact_duplicates import drop_exact_duplicates
from firstday.llm.jobs import training_labels
from firstday.llm.near_duplicates import drop_near_duplicates
from firstday.llm.packing import pack_documents
from firstday.llm.quality import drop_low_quality
from firstday.sources.tables import read_table
from firstday.sources.workspace import Scratch


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a ranker trained on `labels`. Keep all rows unless `docs` has labels of both classes."""
    return drop_low_quality(docs, training_labels(read_table(spark, sf_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words match only exact copies."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a `benchmark` item, or the whole item if it is shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, with token ids and a checksum per piece. Empty text is one token."""
    columns = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    return pack_documents(docs).selectExpr(*columns)


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet to the shared scratch directory."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
