"""DuckDB SQL equivalents of the preparation jobs, plus SQL fragments shared with the other `*_sql` modules."""

from firstday.schema import READING_COLUMNS, READING_TYPES, VALUE_COLUMNS

FINITE_READING = ", ".join(
    (
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        if dtype == "double"
        else name
    )
    for name, dtype in READING_TYPES.items()
)
HAS_KEYS = "asset_id IS NOT NULL AND reading_date IS NOT NULL"
IS_ACTIVE = f"{HAS_KEYS} AND (target > 0 OR var16 = 1)"
ASSET_WINDOW = "PARTITION BY asset_id ORDER BY reading_date, file_no, line_no"
SPLIT = "CASE WHEN reading_date < DATE '2017-01-01' THEN 'train' ELSE 'test' END"

TRAIN_READINGS = f"SELECT 1 AS file_no, line_no, {FINITE_READING} FROM readings_train"
TEST_READINGS = f"SELECT 2 AS file_no, line_no, {FINITE_READING} FROM readings_test"
FEED_READINGS = f"SELECT DISTINCT 3 AS file_no, message_no AS line_no, {FINITE_READING} FROM reading_feed"

REPAIRED_TRAIN_READINGS = f"""
SELECT * EXCLUDE (last_cleared, last_set) REPLACE (
    CASE WHEN last_set >= coalesce(last_cleared, last_set) THEN 1
         WHEN last_cleared IS NOT NULL THEN 0 ELSE var16 END AS var16,
    CASE WHEN last_set IS NOT NULL THEN 6 ELSE var27 END AS var27)
FROM (
    SELECT r.*,
        (SELECT max(correction_no) FROM flag_corrections c
         WHERE c.asset_id = r.asset_id AND c.date_from = r.reading_date) AS last_cleared,
        (SELECT max(correction_no) FROM flag_corrections c
         WHERE c.asset_id = r.asset_id AND c.date_to = r.reading_date) AS last_set
    FROM ({TRAIN_READINGS}) r)
"""

RELOCATE_EVENT_FLAGS = f"""
SELECT line_no, r.asset_id, r.reading_date, r.var16, r.var27,
    r.var16 IS DISTINCT FROM raw.var16 OR r.var27 IS DISTINCT FROM raw.var27 AS changed
FROM ({REPAIRED_TRAIN_READINGS}) r JOIN readings_train raw USING (line_no)
"""

_INTEGER_COLUMNS = tuple(name for name in VALUE_COLUMNS if READING_TYPES[name] == "int")
_PATCHED_CELLS = ", ".join(
    f"CASE WHEN bool_or(column_name = '{name}') THEN "
    f"CAST(max(new_value) FILTER (column_name = '{name}') AS {READING_TYPES[name]}) ELSE max({name}) END AS {name}"
    for name in VALUE_COLUMNS
)

KEYED_UPDATE = f"""
WITH cleaned AS (SELECT * REPLACE (CASE WHEN isfinite(new_value) THEN new_value END AS new_value) FROM cell_patches),
winning AS (
    SELECT * FROM cleaned
    WHERE column_name IN {VALUE_COLUMNS} AND (column_name NOT IN {_INTEGER_COLUMNS} OR new_value IS NULL
        OR (new_value = floor(new_value) AND new_value BETWEEN -2147483648 AND 2147483647))
    QUALIFY patch_no = max(patch_no) OVER (PARTITION BY asset_id, reading_date, column_name))
SELECT line_no, asset_id, reading_date, {_PATCHED_CELLS}, CAST(count(patch_no) AS INT) AS n_patched
FROM ({TRAIN_READINGS}) LEFT JOIN winning USING (asset_id, reading_date)
GROUP BY line_no, asset_id, reading_date
"""

UNION_PANELS = f"{TRAIN_READINGS} UNION ALL {TEST_READINGS}"

ACTIVE_PANEL = f"""
SELECT file_no, line_no, {", ".join(READING_COLUMNS)}
FROM ({REPAIRED_TRAIN_READINGS} UNION ALL {TEST_READINGS}) WHERE {IS_ACTIVE}
"""

SELECT_EVENTS = f"""
SELECT file_no, line_no, asset_id, reading_date, {SPLIT} AS split, target, previous_date, target_1
FROM (SELECT *, lag(reading_date) OVER w AS previous_date, lag(target) OVER w AS target_1
      FROM ({ACTIVE_PANEL}) WINDOW w AS ({ASSET_WINDOW}))
WHERE var16 = 1 AND var27 = 6 AND target_1 IS NOT NULL
"""

UNLABELLED_EVENTS = f"""
WITH flagged AS (SELECT *, true AS found FROM ({TEST_READINGS}) WHERE var16 = 1 AND var27 = 6),
placeholders AS (SELECT *, true AS found FROM ({SELECT_EVENTS}) WHERE target = 0)
SELECT file_no, line_no, coalesce(f.asset_id, p.asset_id) AS asset_id,
    coalesce(f.reading_date, p.reading_date) AS reading_date,
    f.found IS NOT NULL AS flagged_in_test, p.found IS NOT NULL AS zero_target_event
FROM flagged f FULL JOIN placeholders p USING (file_no, line_no)
"""

SHARE_OF_TOTAL = f"""
SELECT asset_id, sum(target) AS total_target, 100 * sum(target) / sum(sum(target)) OVER () AS share_pct
FROM ({TRAIN_READINGS}) WHERE asset_id IS NOT NULL AND target > 0 GROUP BY asset_id
"""
