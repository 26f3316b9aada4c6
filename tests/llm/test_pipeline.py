"""End-to-end pipeline tests on a synthetic corpus with injected bad records."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def write_side_tables(data_dir, labels, benchmark_items):
    for name, rows, value_field in (
        ("labels", labels, ("quality", pa.int32())),
        ("benchmark", benchmark_items, ("text", pa.string())),
    ):
        schema = pa.schema(
            [("doc_id" if name == "labels" else "item_id", pa.int64()), value_field]
        )
        table = pa.table([[row[n] for row in rows] for n in range(2)], schema=schema)
        pq.write_table(table, data_dir / f"{name}.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # Simulate low-quality documents by corrupting clean text.
    clean_rows = [(n, generate_text(n, 4 * n + 2)) for n in range(60)]
    low_quality_rows = [
        (100 + n, generate_text(100 + n, 80).replace(" ", "$$$ ")) for n in range(12)
    ]
    benchmark_text = generate_text(999, 25)
    injected_rows = [
        (200, clean_rows[50][1]),
        (201, clean_rows[51][1] + " One more."),
        (202, f"{generate_text(202, 150)} {benchmark_text}"),
    ]
    write_side_tables(
        tmp_path,
        [(n, 1) for n in range(40)] + [(100 + n, 0) for n in range(8)],
        [(1, benchmark_text)],
    )
    docs_df = documents(
        spark, clean_rows + low_quality_rows + injected_rows + EDGE_CASE_ROWS
    )
    expected_ids = {
        doc_id for doc_id, _ in clean_rows + low_quality_rows + injected_rows
    }
    expected_dtypes = docs_df.dtypes
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(dict(low_quality_rows)), {50}, {201}, {202}]
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df, expected_ids = (
            spark.read.parquet(str(tmp_path / name)),
            expected_ids - removed_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert sorted(
            row.doc_id for row in docs_df.filter("doc_id BETWEEN 0 AND 999").collect()
        ) == sorted(expected_ids), name
    assert (
        docs_df.count() == docs_df.selectExpr("coalesce(text, '')").distinct().count()
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert pieces_df.filter("start = 0").count() == docs_df.count()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_side_tables(tmp_path, [], [])
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
