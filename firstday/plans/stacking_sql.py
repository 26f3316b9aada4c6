"""DuckDB SQL equivalent of the last-value forecast export."""

from firstday.plans.preparation_sql import SELECT_EVENTS

PREDICTION_EXPORT = f"SELECT asset_id AS id, target_1 AS target FROM ({SELECT_EVENTS}) WHERE split = 'test'"
