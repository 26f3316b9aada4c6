"""DuckDB SQL that computes the final state of the streaming event table from the full input."""

from firstday.plans.features_sql import FEATURES, event_features_sql
from firstday.plans.preparation_sql import FEED_READINGS, IS_ACTIVE

_ACTIVE_FEED = f"SELECT * FROM ({FEED_READINGS}) WHERE {IS_ACTIVE}"

STREAM_EVENT_FEATURES = f"""
SELECT line_no AS message_no, asset_id, reading_date, target, target_1, {FEATURES} FROM ({event_features_sql(_ACTIVE_FEED)})
"""
