import pandas as pd

from firstday.llm.__main__ import main


def test_job_writes_one_row_per_document(spark, tiny_dir, tmp_path):
    main(["secret_report", "--data", tiny_dir, "--output", str(tmp_path / "report")])
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    assert sorted(pd.read_parquet(tmp_path / "report").doc_id) == sorted(docs.doc_id)
