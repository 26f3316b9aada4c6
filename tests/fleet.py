"""Synthetic input tables for the tests. No readings are real, and the data quality issues are intentional."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firstday.schema import (
    CORRECTION_TYPES,
    CSV_NAMES,
    FEED_TYPES,
    FILE_TYPES,
    READING_TYPES,
    UPLOAD_TYPES,
)

TABLE_TYPES = {
    "readings_train": FILE_TYPES,
    "readings_test": FILE_TYPES,
    "reading_feed": FEED_TYPES,
    "flag_corrections": CORRECTION_TYPES,
    "csv_uploads": UPLOAD_TYPES,
    "cell_patches": {
        "patch_no": "bigint",
        "asset_id": "bigint",
        "reading_date": "date",
        "column_name": "string",
        "new_value": "double",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAN, INF = float("nan"), float("inf")
SKEWED_ASSET_ID = 1


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_TYPES[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_reading(
    asset_id: int | None,
    day: date | None,
    target: float | None,
    *,
    event: bool = False,
    **values,
) -> dict:
    """Build a reading from valid defaults, overridden by the given values."""
    defaults = {
        name: 1.5 if dtype == "double" else 0 for name, dtype in READING_TYPES.items()
    }
    event_flags = {"var16": 1, "var27": 6} if event else {}
    return (
        defaults
        | {"asset_id": asset_id, "reading_date": day, "target": target}
        | event_flags
        | values
    )


def numbered(rows: list[dict], column: str = "line_no") -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def _generate_dirty_readings(
    rng: random.Random, n_rows: int, start_date: date, n_days: int
) -> list[dict]:
    rows = []
    for _ in range(n_rows):
        asset_id = (
            SKEWED_ASSET_ID
            if rng.random() < 1 / 3
            else rng.choice([*range(2, 12), 48_000_000_012])
        )
        is_hot_key = asset_id == SKEWED_ASSET_ID and rng.random() < 0.4
        day = start_date + timedelta(
            n_days // 2 if is_hot_key else rng.randrange(n_days)
        )
        values = {
            name: (
                round(rng.uniform(1, 30), 1) if dtype == "double" else rng.randrange(2)
            )
            for name, dtype in READING_TYPES.items()
            if name.startswith("var")
        }
        values |= {
            "var2": asset_id % 7 + 2.0,
            "var3": asset_id % 5 + 9.0,
            "var4": 0.1,
            "var20": rng.randrange(300),
        }
        values |= {
            "var16": int(rng.random() < 0.3),
            "var27": rng.choice([6, 6, 6, 6, 1, 1, 2, 0]),
        }
        target = (
            (10 + asset_id % 9 * 4)
            * (1 + values["var1"] / 30)
            * rng.uniform(0.95, 1.05)
        )
        row = make_reading(
            asset_id, day, 0.0 if rng.random() < 0.03 else round(target, 2), **values
        )
        for name, dtype in READING_TYPES.items():
            if rng.random() < 0.03:
                dirty_values = {
                    "double": [None, NAN, INF, -INF, 0.0, -0.0, -1.0, -0.5, -2.0],
                    "int": [None, -1, 2, 99],
                }
                row[name] = rng.choice(dirty_values.get(dtype, [None]))
        rows += [row] * (2 if rng.random() < 0.03 else 1)
    return rows


def _generate_dirty_csv(rng: random.Random, rows: list[dict]) -> str:
    columns = rng.sample(list(READING_TYPES), rng.choice([29, 29, 29, 20, 1]))
    header = [CSV_NAMES.get(name, name) for name in columns] + rng.choice(
        [[], ["remark"], ["var1"], ["Target", ""]]
    )
    dirty_values = [
        "NA",
        "nan",
        "inf",
        "-inf",
        "null",
        "NULL",
        "NaN",
        "-NaN",
        "Infinity",
        "abc",
        "1e3",
        "1E400",
        "0x1F",
    ]
    dirty_values += [
        "7.0",
        "7.00",
        "+7",
        "-0",
        "007",
        ".5",
        "5.",
        ".",
        "-",
        "1-2",
        "1.2.3",
        "9" * 400,
        "1d",
        "٣",
        "7\t",
    ]
    dirty_values += [
        "2147483648",
        "9223372036854775808",
        "2015-02-30",
        "2015-2-3",
        "0000-01-01",
        "0001-01-01",
    ]
    lines = [",".join(rng.choice([name, f'"{name}"', f" {name} "]) for name in header)]
    for row in rows:
        fields = ["" if row[name] is None else str(row[name]) for name in columns]
        fields += [
            rng.choice(["", "1", '"a, ""b"" 点検"']) for _ in header[len(columns) :]
        ]
        for _ in range(rng.choice([0, 0, 1, 2])):
            fields[rng.randrange(len(fields))] = rng.choice(dirty_values)
        field_formats = ["{}"] * 90 + [' "{}"', " {} "]
        line = ",".join(
            field if '"' in field else rng.choice(field_formats).format(field)
            for field in fields
        )
        lines.append(
            rng.choice(
                [line] * 20 + ["", " ", line + ",", line.partition(",")[2], lines[0]]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "\ufeff", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def generate_dirty_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    train = _generate_dirty_readings(rng, 2400, date(2015, 3, 1), 690)
    messages = numbered(
        _generate_dirty_readings(rng, 700, date(2017, 3, 1), 240), "message_no"
    )
    for message in messages:
        sent_at = datetime.combine(
            message["reading_date"] or date(2017, 7, 1), datetime.min.time()
        )
        message["received_at"] = sent_at + timedelta(hours=rng.randrange(70))

    def make_correction(row: dict) -> dict:
        other = rng.choice(
            [other for other in train if other["asset_id"] == row["asset_id"]] + [row]
        )
        return {
            "asset_id": row["asset_id"],
            "date_from": row["reading_date"],
            "date_to": other["reading_date"],
        }

    def make_patch(row: dict) -> dict:
        column_name = rng.choice(
            [
                "target",
                "target",
                "var1",
                "var16",
                "var27",
                " var1",
                "Target",
                "asset_id",
                None,
            ]
        )
        new_value = rng.choice([None, NAN, INF, 1.0, 2.5, -3.0, 2.0**31, -(2.0**31)])
        return row | {"column_name": column_name, "new_value": new_value}

    events = [
        {
            "event_id": rng.randrange(150),
            "ts": rng.choice(
                [
                    None,
                    *[
                        datetime(2024, 1, 20)
                        + timedelta(days=rng.randrange(10), microseconds=7)
                    ]
                    * 30,
                ]
            ),
            "user_id": rng.choice([None, 1, 1, 1, 1, 2, 3, 4]),
            "event_type": rng.choice(
                ["purchase", "purchase", "view", "Purchase", None]
            ),
            "value": rng.choice([None, NAN, 0.0, -2.0, *[rng.uniform(1, 50)] * 12]),
        }
        for _ in range(700)
    ]
    csv_contents = [
        _generate_dirty_csv(rng, rng.sample(train, rng.randrange(60)))
        for _ in range(40)
    ] + [None, "", "\n\r\n", "\ufeff"]
    return {
        "readings_train": numbered(train),
        "readings_test": numbered(
            _generate_dirty_readings(rng, 600, date(2016, 12, 15), 190)
        ),
        "reading_feed": messages + rng.sample(messages, 60),
        "flag_corrections": numbered(
            [make_correction(row) for row in rng.choices(train[:200], k=90)],
            "correction_no",
        ),
        "cell_patches": numbered(
            [make_patch(row) for row in rng.choices(train[:80], k=300)], "patch_no"
        ),
        "csv_uploads": numbered(
            [
                {"file_name": "upload.csv", "content": content}
                for content in csv_contents
            ],
            "upload_id",
        ),
        "events": [
            event for event in events for _ in range(rng.choice([1, 1, 1, 2, 4, 5, 9]))
        ],
    }
