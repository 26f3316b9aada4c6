"""Tests for shuffle volume when storing and upserting a panel."""

from firstday.operators import combine
from firstday.plans import refresh
from firstday.schema import READING_TYPES
from tests.traffic import traffic


def test_upsert_shuffles_unchanged_readings_once(spark, tmp_path):
    key_exprs = {
        "asset_id": "id % 20",
        "reading_date": "date_from_unix_date(int(id DIV 20))",
    }
    column_exprs = [
        f"CAST({key_exprs.get(name, 1)} AS {data_type}) AS {name}"
        for name, data_type in READING_TYPES.items()
    ]
    id_ranges = {
        "readings_train": (0, 19_900),
        "readings_test": (19_800, 20_000),
        "reading_feed": (19_950, 20_030),
    }
    for name, id_range in id_ranges.items():
        sequence_expr = (
            "id AS message_no" if name == "reading_feed" else "id AS line_no"
        )
        spark.range(*id_range).selectExpr(sequence_expr, *column_exprs).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with traffic(spark) as metrics:
        merged = refresh.panel_upsert(spark, str(tmp_path)).toPandas()
    assert merged.origin.value_counts().to_dict() == {
        "kept": 19_950,
        "updated": 50,
        "inserted": 30,
    }
    assert 20_000 <= metrics["shuffled_rows"] < 25_000


def test_latest_per_key_sorts_output_and_deduplicates_hot_key_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(combine, "SORTED_ROWS", 2_000)
    skewed_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "IF(id < 1000, id DIV 2, NULL) AS key", "id"
    )
    with traffic(spark) as metrics:
        latest_rows = combine.get_latest_per_key_sorted(
            skewed_df, ["key"], ["id"]
        ).collect()
    assert latest_rows == [(None, 19_999), *((key, 2 * key + 1) for key in range(500))]
    assert metrics["shuffled_rows"] < 2_000
