"""DuckDB SQL that computes the expected contents of the refreshed tables with a full rebuild."""

from firstday.plans.features_sql import FEATURES, event_features_sql
from firstday.plans.preparation_sql import (
    ACTIVE_PANEL,
    FEED_READINGS,
    IS_ACTIVE,
    HAS_KEYS,
    SELECT_EVENTS,
    UNION_PANELS,
)

PANEL_UPSERT = f"""
SELECT * EXCLUDE (file_no, line_no),
    CASE WHEN file_no < 3 THEN 'kept' WHEN min(file_no) OVER same_day < 3 THEN 'updated' ELSE 'inserted' END AS origin
FROM ({UNION_PANELS} UNION ALL {FEED_READINGS}) WHERE {HAS_KEYS}
WINDOW same_day AS (PARTITION BY asset_id, reading_date)
QUALIFY row_number() OVER (same_day ORDER BY file_no DESC, line_no DESC) = 1
"""

_ALL_ACTIVE = (
    f"{ACTIVE_PANEL} UNION ALL SELECT * FROM ({FEED_READINGS}) WHERE {IS_ACTIVE}"
)

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT file_no, line_no, asset_id, reading_date, was_stored IS NULL AS is_new, target, target_1, {FEATURES}
FROM ({event_features_sql(_ALL_ACTIVE)})
LEFT JOIN (SELECT file_no, line_no, true AS was_stored FROM ({SELECT_EVENTS})) USING (file_no, line_no)
"""
