"""Small synthetic corpora for the tests."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = """
    body bucket count digest end features ids kept key labels length member node quality row row_no score signature
    size spans start steps text_hash value words judged_id
""".split()

# Nulls, empty texts, texts without words, duplicate rows, duplicate IDs with different texts, and special characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t ... "),
    (None, "a text without an id"),
    (None, None),
    (9004, "this very row comes twice"),
    (9004, "this very row comes twice"),
    (9005, "one of two texts with the same id"),
    (9005, "the other one is quite different"),
    (-(2**63), "İstanbul ẞ K É \U0001f600 \x00\x01\x02 a b <|endoftext|> z"),
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es or ti ou",
) -> str:
    """Generate sentences of random words built from `syllables`."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = "", n_partitions: int = 3
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with any `extra_ddl` columns. Always adds `CONFLICTING_COLUMN_NAMES`."""
    table = spark.createDataFrame(
        rows, f"doc_id bigint, text string{extra_ddl}"
    ).toArrow()
    conflicting_cols = [
        f"map('{name}', 1) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .selectExpr("*", *conflicting_cols)
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def normalize_rows(rows) -> list[str]:
    return sorted(
        repr(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{Path(data_dir) / name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()
