"""Streaming jobs must reach the same final state regardless of arrival order, batch boundaries and restarts."""

import os
import random
import shutil
from datetime import date, datetime
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException

from firstday.event_store import EventStore
from firstday.plans import ingest_sql, refresh_sql
from firstday.sources import versioned
from firstday.streaming import events, events_sql, loading, loading_sql, refitting
from firstday.streaming.runner import Pace
from tests import brute_force, fleet
from tests.brute_force import sort_by_key, extract_features, mape, matrix_of
from tests.comparing import assert_same_rows, run_sql

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def run_interrupted(spark, dirty_dir, tmp_path, monkeypatch):
    """Run a job on a table split randomly into three files, restarting after a clean stop and a simulated crash."""

    def run(job, table="reading_feed", crash_after_writes=1):
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "output")
        shutil.copytree(
            dirty_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        (data_dir / f"{table}.parquet").mkdir()
        source_table = pq.read_table(Path(dirty_dir) / f"{table}.parquet")
        row_order = random.Random(3).sample(
            range(source_table.num_rows), source_table.num_rows
        )

        def write_part_file(part):
            pq.write_table(
                source_table.take(row_order[part::3]),
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
            )

        def write_then_crash(*args):
            original_write(*args)
            if args[1] > 0 and next(write_counter) == crash_after_writes:
                raise OSError("a crash made up for the test")

        write_part_file(0)
        job(spark, str(data_dir), output_dir, ONE_FILE_PER_BATCH)
        write_part_file(1)
        write_part_file(2)
        original_write = versioned._VersionFolders.write
        write_counter = count(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(versioned._VersionFolders, "write", write_then_crash)
            job(spark, str(data_dir), output_dir, ONE_FILE_PER_BATCH)
        return job(spark, str(data_dir), output_dir, ONE_FILE_PER_BATCH)

    return run


def test_uploads_are_loaded_exactly_once(spark, run_interrupted, dirty_dir, tmp_path):
    load_log = run_interrupted(loading.stream_csv_ingest, "csv_uploads")
    tables = loading.UploadTables(spark, str(tmp_path / "output"))
    assert_same_rows(load_log, run_sql(loading_sql.STREAM_CSV_INGEST, dirty_dir))
    assert_same_rows(tables.readings.read(), run_sql(ingest_sql.CSV_INGEST, dirty_dir))
    assert_same_rows(
        tables.quarantine.read(), run_sql(ingest_sql.CSV_QUARANTINE, dirty_dir)
    )


def test_watch_csv_folder_loads_each_file_once_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text("ID,Date\n1,2016-01-02\n2,someday\n")
    loading.watch_csv_folder(spark, str(landing_dir), str(tmp_path / "output"))
    (landing_dir / "second.csv").write_text("Date,ID\n2015-03-04,3")
    os.utime(landing_dir / "second.csv", (1_000_000, 1_000_000))
    load_log = loading.watch_csv_folder(
        spark, str(landing_dir), str(tmp_path / "output")
    ).orderBy("file_name")
    assert [row[2:5] for row in load_log.collect()] == [
        (1, 1, date(2016, 1, 2)),
        (1, 0, date(2015, 3, 4)),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (loading.stream_panel_upsert, loading_sql.STREAM_PANEL_UPSERT),
        (loading.stream_feed_quality, loading_sql.STREAM_FEED_QUALITY),
        (events.stream_event_features, events_sql.STREAM_EVENT_FEATURES),
    ],
    ids=["panel", "quality", "features"],
)
def test_final_table_matches_full_rebuild(
    run_interrupted, dirty_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(versioned, "COMPACTION_FAN_IN", 2)
    assert_same_rows(run_interrupted(job), run_sql(sql, dirty_dir))


def forecast_feed_events(data_dir):
    matrix = matrix_of(data_dir)
    feed_events = sort_by_key(
        run_sql(
            f"FROM ({refresh_sql.INCREMENTAL_FEATURE_REFRESH}) WHERE file_no = 3",
            data_dir,
        ).to_pandas()
    )
    return feed_events.assign(
        prediction=np.expm1(
            brute_force.lasso(matrix.x, matrix.y)(extract_features(feed_events))
        )
    )


def test_late_readings_update_forecasts(run_interrupted, dirty_dir):
    actual = (
        run_interrupted(events.stream_event_scoring, crash_after_writes=2)
        .toPandas()
        .sort_values("message_no")
    )
    expected = forecast_feed_events(dirty_dir)
    assert list(actual.message_no) == list(expected.line_no)
    assert_allclose(actual.prediction, expected.prediction, rtol=1e-5)


def test_late_readings_update_monthly_error_metrics(run_interrupted, dirty_dir):
    actual = (
        run_interrupted(events.stream_error_monitor, crash_after_writes=3)
        .toPandas()
        .set_index("month_start")
    )
    forecasts = forecast_feed_events(dirty_dir)
    by_month = forecasts.groupby(
        forecasts.reading_date.map(lambda day: day.replace(day=1))
    )
    assert len(actual) == len(by_month)
    for month, month_df in by_month:
        scored = month_df.dropna(subset=["target", "prediction"]).query("target != 0")
        errors = mape(scored.target, scored.prediction), mape(
            scored.target, scored.target_1
        )
        assert_allclose(
            actual.loc[month],
            [len(scored), len(month_df) - len(scored), *errors],
            rtol=1e-5,
        )


def test_refreshed_model_matches_batch_fit_on_final_events(run_interrupted, dirty_dir):
    matrix = matrix_of(dirty_dir)
    feed_events = run_sql(events_sql.STREAM_EVENT_FEATURES, dirty_dir).to_pandas()
    train_df = pd.concat([matrix.train, feed_events.dropna().query("target > -1")])
    expected = brute_force.kernel_ridge(
        extract_features(train_df), np.log1p(train_df.target)
    )(extract_features(matrix.test))
    actual = sort_by_key(
        run_interrupted(refitting.stream_model_refresh, crash_after_writes=2)
    )
    assert set(actual.n_fit) == {len(train_df)}
    assert_allclose(np.log1p(actual.prediction), expected, atol=1e-6)


def to_feed_messages(readings, first_message_no):
    metadata = {"received_at": datetime(2018, 1, 1)}
    rows = [
        row | metadata | {"message_no": message_no}
        for message_no, row in enumerate(readings, first_message_no)
    ]
    return fleet.to_arrow_table("reading_feed", rows)


def test_outlier_displaced_by_late_readings_does_not_affect_model(
    spark, small_dir, tmp_path
):
    for table_name in fleet.TABLE_TYPES.keys() - {"reading_feed"}:
        shutil.copy(Path(small_dir) / f"{table_name}.parquet", tmp_path)
    feed_dir = tmp_path / "reading_feed.parquet"
    feed_dir.mkdir()
    shutil.copy(Path(small_dir) / "reading_feed.parquet", feed_dir / "0.parquet")
    outlier = fleet.make_reading(-1, date(2017, 8, 1), 20.0, var1=999_999.0)
    event = fleet.make_reading(-1, date(2017, 8, 20), 25.0)
    pq.write_table(
        to_feed_messages([outlier, event | {"var16": 1, "var27": 6}], 10**9),
        feed_dir / "1.parquet",
    )
    refitting.stream_model_refresh(spark, str(tmp_path), str(tmp_path / "in_steps"))
    late_readings = [
        fleet.make_reading(-1, date(2017, 8, day), 20.0) for day in range(2, 14)
    ]
    pq.write_table(to_feed_messages(late_readings, 10**9 + 2), feed_dir / "2.parquet")

    matrix = matrix_of(small_dir)
    final_events = run_sql(events_sql.STREAM_EVENT_FEATURES, str(tmp_path)).to_pandas()
    train_df = pd.concat([matrix.train, final_events.dropna().query("target > -1")])
    expected = brute_force.kernel_ridge(
        extract_features(train_df), np.log1p(train_df.target)
    )(extract_features(matrix.test))
    for output_name in ("in_steps", "at_once"):
        actual = sort_by_key(
            refitting.stream_model_refresh(
                spark, str(tmp_path), str(tmp_path / output_name)
            )
        )
        assert_allclose(np.log1p(actual.prediction), expected, atol=1e-6)


def test_very_late_message_reads_only_nearby_month_partitions(spark, tmp_path):
    def make_month_readings(month_index):
        days = [
            date(2015 + month_index // 12, 1 + month_index % 12, day)
            for day in range(2, 12)
        ]
        return [
            fleet.make_reading(
                asset_id, day, 1.0 + month_index + day.day, event=day.day == 4
            )
            for asset_id in (1, 2)
            for day in days
        ]

    batches = [
        to_feed_messages(make_month_readings(month_index), 100 * month_index)
        for month_index in range(20)
    ]
    batches.append(
        to_feed_messages([fleet.make_reading(1, date(2015, 5, 20), 500.0)], 5_000)
    )
    store = EventStore(spark, str(tmp_path / "store"))
    for version, batch in enumerate(batches[:-1], 1):
        store.absorb(version, spark.createDataFrame(batch))

    # Verify partition pruning: corrupt every file outside the nearby months so that reading one would fail.
    part_files = (tmp_path / "store" / "history").glob("*/*/*.parquet")
    backups = {
        part_file: part_file.read_bytes()
        for part_file in part_files
        if not "2015-03" < part_file.parent.name[-10:] < "2015-08"
    }
    for part_file in backups:
        part_file.write_bytes(b"not parquet")
    store.absorb(21, spark.createDataFrame(batches[-1]))
    for part_file, content in backups.items():
        part_file.write_bytes(content)

    data_dir = fleet.write_tables(
        tmp_path / "data", {"reading_feed": pa.concat_tables(batches).to_pylist()}
    )
    actual = store.events.read().selectExpr(
        "line_no AS message_no", "* EXCEPT (file_no, line_no)"
    )
    assert_same_rows(actual, run_sql(events_sql.STREAM_EVENT_FEATURES, data_dir))
    version_dirs = {path.split("/")[-3] for path in store.history.read().inputFiles()}
    assert version_dirs == {
        "compacted=8",
        "compacted=16",
        *(f"added={version}" for version in range(17, 22)),
    }


def test_error_monitor_drops_month_when_its_only_event_is_invalidated(spark, tmp_path):
    for table_name in ("readings_train", "readings_test", "flag_corrections"):
        pq.write_table(
            fleet.to_arrow_table(table_name, []), tmp_path / f"{table_name}.parquet"
        )
    (tmp_path / "reading_feed.parquet").mkdir()

    def append_and_run(messages):
        rows = [
            row | {"message_no": message_no, "received_at": datetime(2017, 8, 1)}
            for message_no, row in messages.items()
        ]
        part_file = tmp_path / "reading_feed.parquet" / f"{min(messages)}.parquet"
        pq.write_table(fleet.to_arrow_table("reading_feed", rows), part_file)
        return events.stream_error_monitor(
            spark, str(tmp_path), str(tmp_path / "output")
        ).collect()

    prior_reading = fleet.make_reading(1, date(2017, 7, 1), 5.0)
    event = fleet.make_reading(1, date(2017, 7, 9), 6.0, event=True)
    assert append_and_run({1: prior_reading, 2: event}) == [
        (date(2017, 7, 1), 0, 1, None, None)
    ]
    assert (
        append_and_run({3: fleet.make_reading(1, date(2017, 7, 5), None, var16=1)})
        == []
    )


@pytest.mark.parametrize(
    "job",
    [
        events.stream_event_scoring,
        events.stream_error_monitor,
        refitting.stream_model_refresh,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
