"""DuckDB SQL that computes the final state of the streaming ingestion jobs from the full input."""

from firstday.plans.ingest_sql import VALIDATED_LINES
from firstday.plans.preparation_sql import FEED_READINGS, HAS_KEYS

STREAM_CSV_INGEST = f"""
WITH {VALIDATED_LINES}
SELECT upload_id, file_name, count(line_no) - count(reason) AS n_accepted, count(reason) AS n_rejected,
    min(as_date) FILTER (reason IS NULL) AS first_date, max(as_date) FILTER (reason IS NULL) AS last_date
FROM csv_uploads LEFT JOIN checked USING (upload_id)
LEFT JOIN (FROM cells WHERE name = 'Date' AND is_first) USING (upload_id, line_no)
GROUP BY upload_id, file_name
"""

STREAM_PANEL_UPSERT = f"""
SELECT * EXCLUDE (file_no, line_no), line_no AS message_no FROM ({FEED_READINGS}) WHERE {HAS_KEYS}
QUALIFY line_no = max(line_no) OVER (PARTITION BY asset_id, reading_date)
"""

STREAM_FEED_QUALITY = f"""
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS n_messages,
    count(*) FILTER (NOT ({HAS_KEYS})) AS n_unkeyed,
    count(*) FILTER (reading_date < CAST(received_at AS DATE) - 1) AS n_late,
    count(*) FILTER (target IS NULL OR NOT isfinite(target)) AS n_missing_target,
    count(*) FILTER (var16 = 1 AND var27 = 6) AS n_events,
    count(*) FILTER (var16 = 1 AND var27 = 6 AND target = 0) AS n_zero_target_events
FROM (SELECT DISTINCT * FROM reading_feed) GROUP BY received_date
"""
