"""DuckDB SQL equivalents of the data quality checks."""

from firstday.plans.preparation_sql import (
    ASSET_WINDOW,
    HAS_KEYS,
    REPAIRED_TRAIN_READINGS,
    TRAIN_READINGS,
    UNION_PANELS,
)
from firstday.schema import READING_COLUMNS, VALID_RANGES, VALUE_COLUMNS


def _invalid_counts_sql(file_no: int, table: str, name: str) -> str:
    is_finite = f"isfinite(CAST({name} AS DOUBLE))" if name in VALUE_COLUMNS else "true"
    in_range = f"{name} {VALID_RANGES[name]}" if name in VALUE_COLUMNS else "true"
    return f"""
    SELECT {file_no} AS file_no, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(*) FILTER (NOT {is_finite}) AS n_non_finite,
        count(*) FILTER ({is_finite} AND NOT {in_range}) AS n_out_of_range
    FROM {table}"""


PANEL_VALIDATION = " UNION ALL ".join(
    _invalid_counts_sql(file_no, table, name)
    for file_no, table in ((1, "readings_train"), (2, "readings_test"))
    for name in READING_COLUMNS
)


def _change_counts_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(now != before) AS n_pairs, count(*) FILTER (now != before) AS n_changes,
        100 * n_changes / nullif(n_pairs, 0) AS change_pct,
        count(DISTINCT asset_id) FILTER (now IS NOT NULL) AS n_assets,
        count(DISTINCT asset_id) FILTER (now != smallest) AS n_varying_assets
    FROM (SELECT asset_id, {name} AS now, lag({name}) OVER ({ASSET_WINDOW}) AS before,
              min({name}) OVER (PARTITION BY asset_id) AS smallest
          FROM readings)"""


COLUMN_CHANGE_PROFILE = f"""
WITH readings AS (SELECT * FROM ({TRAIN_READINGS}) WHERE {HAS_KEYS})
{" UNION ALL ".join(map(_change_counts_sql, VALUE_COLUMNS))}
"""

SERIES_ORDER_AUDIT = f"""
SELECT asset_id, count(*) AS n_rows, count(DISTINCT reading_date) AS n_days,
    min(reading_date) AS first_date, max(reading_date) AS last_date,
    count(DISTINCT reading_date) FILTER (same_day > 1) AS n_repeated_days,
    last_date - first_date + 1 - n_days AS n_missing_days,
    count(*) FILTER (reading_date < latest_before) AS n_late_rows
FROM (SELECT *, count(*) OVER (PARTITION BY asset_id, reading_date) AS same_day,
          max(reading_date) OVER (PARTITION BY asset_id ORDER BY file_no, line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM ({UNION_PANELS}) WHERE {HAS_KEYS})
GROUP BY asset_id
"""

MISLABELLED_EVENTS = f"""
SELECT *, CAST(date_to - date_from AS INT) AS days_moved
FROM (SELECT line_no, asset_id, reading_date AS date_from,
          (SELECT min(later.reading_date) FROM ({TRAIN_READINGS}) later
           WHERE later.asset_id = r.asset_id AND later.reading_date > r.reading_date AND later.target > 0) AS date_to
      FROM ({REPAIRED_TRAIN_READINGS}) r WHERE {HAS_KEYS} AND var16 = 1 AND var27 = 6 AND target = 0)
"""

CORRECTION_AUDIT = """
SELECT correction_no, asset_id,
    (SELECT count(*) FROM readings_train r WHERE r.asset_id = c.asset_id AND reading_date = date_from) AS n_from_rows,
    (SELECT count(*) FROM readings_train r WHERE r.asset_id = c.asset_id AND reading_date = date_to) AS n_to_rows,
    (SELECT count(*) FROM readings_train r WHERE r.asset_id = c.asset_id AND reading_date = date_from
        AND var16 = 1 AND var27 = 6 AND target = 0) AS n_mislabelled,
    EXISTS (SELECT 1 FROM flag_corrections later
        WHERE later.asset_id = c.asset_id AND later.correction_no > c.correction_no
        AND (later.date_from IN (c.date_from, c.date_to) OR later.date_to IN (c.date_from, c.date_to))) AS touched_later
FROM flag_corrections c
"""
