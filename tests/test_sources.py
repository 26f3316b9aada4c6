"""Tests for CSV ingestion, versioned tables, idempotent reruns and the CLI."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from firstday import cli
from firstday.event_store import EventStore
from firstday.models import RegressionModel, presets
from firstday.operators.columns import nullify_non_finite
from firstday.plans import (
    exploration,
    features,
    ingest,
    ingest_sql,
    quality,
    refresh,
    refresh_sql,
)
from firstday.schema import CSV_NAMES
from firstday.sources import csv_files, versioned, workspace
from firstday.sources.csv_files import LINES_PER_PART, read_csv_readings
from firstday.sources.tables import SchemaError, read_train
from firstday.sources.versioned import KeyedTable
from tests.brute_force import matrix_of
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def short_splits(spark):
    """Configure Spark to read even a small file as multiple input splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.maxPartitionNum", "8")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.maxPartitionNum")


def write_csv(table, path):
    """Write a readings table to CSV with its columns in reverse order and return the path."""
    names = [name for name in reversed(table.column_names) if name != "line_no"]
    lines = [
        ",".join("" if row[name] is None else str(row[name]) for name in names)
        for row in table.to_pylist()
    ]
    path.write_text(
        "\n".join([",".join(CSV_NAMES.get(name, name) for name in names), *lines])
    )
    return str(path)


def test_csv_lines_are_parsed_or_rejected_with_reason(spark):
    # Synthetic CSV with one edge case or error per line.
    lines = [
        '\ufefftarget, "ID" ,note,Date,var0,target',
        '1e2,48000000001,"a, ""b""",2016-02-29,+7.0,ignored',
        "",
        ' .5 ,"-0",,NA,-inf,',
        "1,2,,2015-02-29,x,",
        "1e999,2,,,,",
        "1,2,,,2147483648,",
        "1,2,,,7.5,",
        "1,2,,,",
        " ",
    ]
    uploads_df = spark.createDataFrame(
        [(1, "\r\n".join(lines))], "upload_id bigint, content string"
    )
    parsed_df = csv_files.parse_lines(csv_files.explode_upload_lines(uploads_df))
    accepted_df = csv_files.get_accepted_rows(parsed_df).select(
        "target", "asset_id", "reading_date", "var0", "var1"
    )
    assert sorted(accepted_df.collect()) == [
        (0.5, 0, None, None, None),
        (100, 48000000001, date(2016, 2, 29), 7, None),
    ]
    assert sorted(
        csv_files.get_rejected_lines(parsed_df).drop("upload_id").collect()
    ) == [
        (5, "bad_value", "Date", lines[4]),
        (6, "bad_value", "target", lines[5]),
        (7, "bad_value", "var0", lines[6]),
        (8, "bad_value", "var0", lines[7]),
        (9, "field_count", None, lines[8]),
        (10, "field_count", None, lines[9]),
    ]


def test_large_upload_preserves_line_numbers_across_chunks(spark):
    n_lines = 2 * csv_files.RUN_LINES
    content = "\n".join(["", "ID", *map(str, range(3, n_lines + 3))])
    uploads_df = spark.createDataFrame(
        [(1, content)], "upload_id bigint, content string"
    )
    assert (
        csv_files.parse_lines(csv_files.explode_upload_lines(uploads_df))
        .where("asset_id = line_no")
        .count()
        == n_lines
    )


def test_folder_ingestion_matches_upload_ingestion(
    spark, dirty_dir, short_splits, tmp_path
):
    (tmp_path / "csv").mkdir()
    for upload in pq.read_table(Path(dirty_dir) / "csv_uploads.parquet").to_pylist():
        (tmp_path / "csv" / f"{upload['upload_id']}.csv").write_bytes(
            (upload["content"] or "").encode()
        )
    readings_df = ingest.ingest_folder(
        spark, str(tmp_path / "csv"), str(tmp_path / "output")
    )
    assert_same_rows(
        readings_df.drop("upload_id"),
        run_sql(ingest_sql.CSV_INGEST, dirty_dir).drop_columns("upload_id"),
    )
    quarantine_df = csv_files.get_rejected_lines(
        spark.read.parquet(str(tmp_path / "output/lines/verdict=quarantined"))
    )
    upload_id_expr = "bigint(regexp_extract(file_name, '([0-9]+).csv$')) AS upload_id"
    actual = quarantine_df.selectExpr(upload_id_expr, *quarantine_df.columns[2:])
    assert_same_rows(actual, run_sql(ingest_sql.CSV_QUARANTINE, dirty_dir))


def test_multipart_csv_round_trip_preserves_values_and_order(
    spark, dirty_dir, short_splits, tmp_path
):
    table = pq.read_table(Path(dirty_dir) / "readings_train.parquet")
    write_csv(table.slice(0, 1000), tmp_path / "part-0.csv")
    write_csv(table.slice(1000), tmp_path / "part-1.csv")
    readings_df, rejected_df = read_csv_readings(spark, str(tmp_path))
    line_no_expr = f"line_no - 1 - IF(line_no > {LINES_PER_PART}, {LINES_PER_PART} - 1000, 0) AS line_no"
    renumbered_df = readings_df.selectExpr(line_no_expr, *readings_df.columns[1:])
    assert rejected_df.isEmpty()
    assert_same_rows(
        renumbered_df, nullify_non_finite(read_train(spark, dirty_dir)), tolerance=0
    )


def test_schema_error_reports_missing_columns_and_type_mismatches(
    spark, dirty_dir, tmp_path
):
    table = pq.read_table(Path(dirty_dir) / "readings_train.parquet").drop_columns(
        "var7"
    )
    with pytest.raises(SchemaError, match="var7 is missing"):
        read_csv_readings(spark, write_csv(table, tmp_path / "train.csv"))
    shutil.copy(Path(dirty_dir) / "readings_test.parquet", tmp_path)
    pq.write_table(
        table.set_column(3, "var0", table["var0"].cast("string")),
        tmp_path / "readings_train.parquet",
    )
    with pytest.raises(
        SchemaError, match="readings_train .* var0 is string, not int; var7 is missing"
    ):
        quality.panel_validation(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_ignores_uncommitted_and_duplicate_merges(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id int, value string")

    monkeypatch.setattr(versioned, "COMPACTION_FAN_IN", 2)
    table = KeyedTable(spark, str(tmp_path), {"id": "int", "value": "string"}, ["id"])
    assert table.read().collect() == [] and table.latest_version() is None
    table.create(make_df((1, "a"), (2, "b")))
    table.merge(1, make_df((1, "cut off")))
    (tmp_path / "added=1" / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {1: "a", 2: "b"}
    table.merge(1, make_df((2, None), (3, "c")), delete_where="value IS NULL")
    table.merge(1, make_df((3, "repeated")))
    table.merge(2, make_df((1, "d")))
    table.merge(3, make_df((2, "e"), (3, None)), delete_where="value IS NULL")
    assert dict(table.read().collect()) == {1: "d", 2: "e"}
    assert dict(table.read(before=2).collect()) == {1: "a", 3: "c"}


@pytest.fixture
def growing_feed(dirty_dir, tmp_path):
    """Return a data directory with every second feed message, and a callback that writes the full feed."""
    data_dir = tmp_path / "data"
    shutil.copytree(dirty_dir, data_dir)
    feed = pq.read_table(data_dir / "reading_feed.parquet")
    pq.write_table(
        feed.take(list(range(0, feed.num_rows, 2))), data_dir / "reading_feed.parquet"
    )
    return str(data_dir), lambda: pq.write_table(
        feed, data_dir / "reading_feed.parquet"
    )


def test_panel_upsert_is_incremental_and_idempotent(spark, growing_feed, tmp_path):
    data_dir, write_full_feed = growing_feed
    refresh.panel_upsert(spark, data_dir, str(tmp_path / "output"))
    write_full_feed()
    for _ in range(2):
        merged_df = refresh.panel_upsert(spark, data_dir, str(tmp_path / "output"))
        assert_same_rows(merged_df, run_sql(refresh_sql.PANEL_UPSERT, data_dir))
    assert (
        refresh.open_daily_panel(spark, str(tmp_path / "output"))
        .changed_by(3)
        .isEmpty()
    )


def test_incremental_refresh_recovers_from_interrupted_run(
    spark, growing_feed, tmp_path
):
    (data_dir, write_full_feed), output_dir = growing_feed, tmp_path / "output"
    refresh.incremental_feature_refresh(spark, data_dir, str(output_dir))
    (output_dir / "events" / "added=1" / "_SUCCESS").unlink()
    write_full_feed()
    for _ in range(2):
        refreshed_df = refresh.incremental_feature_refresh(
            spark, data_dir, str(output_dir)
        )
        assert_same_rows(
            refreshed_df, run_sql(refresh_sql.INCREMENTAL_FEATURE_REFRESH, data_dir)
        )
    assert EventStore(spark, str(output_dir)).events.changed_by(3).isEmpty()


def test_cli_forecasts_from_csv_files(spark, tiny_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(
        presets,
        "base_models",
        lambda: {"lasso": presets.lasso(), "huber": presets.huber()},
    )
    readings = pq.read_table(Path(tiny_dir) / "readings_train.parquet").sort_by(
        "line_no"
    )
    train_path = write_csv(readings, tmp_path / "train.csv")
    corrections = pq.read_table(Path(tiny_dir) / "flag_corrections.parquet").to_pandas(
        integer_object_nulls=True
    )
    corrections.to_csv(tmp_path / "corrections.csv", index=False)
    input_args = ["--train", train_path, "--test", f"{tiny_dir}/readings_test.parquet"]
    input_args += ["--corrections", str(tmp_path / "corrections.csv")]
    cli.main(
        ["forecast", *input_args, "--output", str(tmp_path / "output"), "--compare"]
    )
    matrix = matrix_of(tiny_dir)
    stdout = capsys.readouterr().out
    submission = pd.concat(
        pd.read_csv(part) for part in tmp_path.glob("output/submission/*.csv")
    )
    assert sorted(submission.Id) == sorted(matrix.test.asset_id)
    assert f"train events: {len(matrix.train)}\n" in stdout and "|stack" in stdout


def test_cli_validates_feature_list_and_preserves_order_in_model(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        presets,
        "base_models",
        lambda: {"lasso": presets.lasso(), "kernel": presets.kernel_ridge()},
    )
    command = [
        "forecast",
        "--output",
        str(tmp_path),
        "--train",
        f"{tiny_dir}/readings_train.parquet",
    ]
    command += [
        "--test",
        f"{tiny_dir}/readings_test.parquet",
        "--features",
        "var2,log_target_1",
    ]
    cli.main([*command, "--add-features", "var1_median, var1_var"])
    model = RegressionModel.load(str(tmp_path / "model"))
    assert model.getOrDefault("featureCols") == [
        "var2",
        "log_target_1",
        "var1_median",
        "var1_var",
    ]
    assert len(model.inner.bases["lasso"].members[0].predictor.weights) == 4
    with pytest.raises(
        ValueError,
        match="nope is unknown; log_target is what gets forecast; var2 is repeated",
    ):
        cli.main([*command, "--add-features", "var2,log_target,nope"])


def test_plot_report_accepts_numeric_columns_and_overwrites_output(
    spark, dirty_dir, tmp_path
):
    multi_col_report = exploration.column_plot_report(
        spark, dirty_dir, str(tmp_path), ["var1_mean", "var25"]
    ).toPandas()
    assert set(multi_col_report.x_column) == {
        "var1_mean",
        "var25",
        "log_var1_mean",
        "log_var25",
    }
    assert set(multi_col_report["plot"]) == {"histogram", "density", "scatter", "pair"}
    single_col_report = exploration.column_plot_report(
        spark, dirty_dir, str(tmp_path), ["target"]
    ).toPandas()
    assert (
        set(single_col_report["plot"]) == {"histogram", "density"}
        and pq.read_table(tmp_path / "pair").num_rows == 0
    )
    with pytest.raises(ValueError, match="reading_date"):
        exploration.column_plot_report(
            spark, dirty_dir, columns=["var1", "reading_date"]
        )
