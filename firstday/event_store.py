"""Event feature store, updated incrementally from new and late-arriving readings by batch and streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.functions.expressions import aliased_columns, with_expressions
from firstday.operators.columns import MONTH_COLUMNS, nullify_non_finite
from firstday.operators.combine import union_all
from firstday.schema import ASSET, DAY, FEED_FILE, FILE_TYPES, IS_FLAGGED
from firstday.session import run_concurrently
from firstday.sources.files import join_path
from firstday.sources.versioned import AppendTable, KeyedTable, Layout
from firstday.sources.workspace import broadcast_if_small, materialize

HISTORY_TYPES = {
    name: ({"file_no": "int"} | FILE_TYPES)[name] for name in panel.FEATURE_SOURCES
}
EVENT_ID_TYPES = {name: HISTORY_TYPES[name] for name in panel.EVENT_ID}
EVENT_VALUE_COLUMNS = ("target", "target_1", *panel.FEATURES)
EVENT_TYPES = EVENT_ID_TYPES | {
    name: "int" if name in MONTH_COLUMNS else "double" for name in EVENT_VALUE_COLUMNS
}

MONTH_ASSET_LAYOUT = Layout(DAY, ASSET)

_MONTH_TYPES = {
    ASSET: "bigint",
    "month": "date",
    "n_rows": "bigint",
    "first_day": "date",
}
_MONTH_EXPR = {"month": f"trunc({DAY}, 'month')"}


class EventStore:
    """Maintains a `history` table of active readings and an `events` table of the features derived from them.

    History is kept in a table rather than in streaming state, so readings can arrive arbitrarily late and a
    skewed asset does not overload one task. A third table holds row counts by asset and month, which a refresh
    uses to prune the months it reads. With `feed_only`, only events from the feed are stored.
    """

    def __init__(self, spark: SparkSession, folder: str, *, feed_only: bool = False):
        self.spark, self.feed_only = spark, feed_only
        self.history = AppendTable(
            spark, join_path(folder, "history"), HISTORY_TYPES, MONTH_ASSET_LAYOUT
        )
        self.events = KeyedTable(
            spark, join_path(folder, "events"), EVENT_TYPES, panel.EVENT_ID, Layout(DAY)
        )
        self._months = AppendTable(
            spark,
            join_path(folder, "history_months"),
            _MONTH_TYPES,
            Layout(cluster=ASSET),
        )

    def start_from(self, active_readings: DataFrame) -> None:
        """Write the input files' active readings and their events as version 0, unless it already exists."""
        steps = [partial(self._extend_history, 0, active_readings)]
        if not (self.feed_only or self.events.has(0)):
            steps.append(
                lambda: self.events.create(
                    panel.build_event_features(
                        active_readings.select(*panel.FEATURE_SOURCES)
                    )
                )
            )
        run_concurrently(self.spark, steps)

    def refresh(self, messages: DataFrame) -> None:
        """Ingest messages as the next version, first completing any interrupted refresh."""
        latest_version = self.history.latest_version() or 0
        if latest_version and not self.events.has(latest_version):
            self.absorb(latest_version, messages)
        self.absorb(latest_version + 1, messages)

    def absorb(self, version: int, messages: DataFrame) -> None:
        """Append feed messages to the history and upsert the events whose lag features may depend on them.

        A late reading can change an event's lags, add the event by supplying its first prior reading, or
        delete it by inserting a null target before it. Messages that are already stored are ignored.
        """
        if self.events.has(version):
            return
        self._extend_history(version, self._unseen(messages, version))
        is_affected = f"{IS_FLAGGED} AND {DAY} >= since" + (
            f" AND file_no = {FEED_FILE}" if self.feed_only else ""
        )
        updated_events = panel.compute_features_where(
            self._readings_around(version), is_affected
        )
        self.events.merge(version, updated_events, delete_where="target_1 IS NULL")

    def _extend_history(self, version: int, readings: DataFrame) -> None:
        self.history.append(version, readings)
        by_month = self.history.added_by(version).groupBy(
            ASSET, *aliased_columns(_MONTH_EXPR)
        )
        self._months.append(
            version,
            by_month.agg(
                *aliased_columns({"n_rows": "count(*)", "first_day": f"min({DAY})"})
            ),
        )

    def _unseen(self, messages: DataFrame, version: int) -> DataFrame:
        """Return the deduplicated active readings in `messages` that are not stored in an earlier version."""
        feed_rows = with_expressions(
            messages, {"file_no": str(FEED_FILE), "line_no": "message_no"}
        )
        readings = panel.drop_downtime(
            nullify_non_finite(feed_rows.select(*panel.FEATURE_SOURCES))
        )
        existing_readings = self.history.read(before=version, near=readings).filter(
            f"file_no = {FEED_FILE}"
        )
        return readings.dropDuplicates(["line_no"]).join(
            existing_readings, "line_no", "left_anti"
        )

    def _readings_around(self, version: int) -> DataFrame:
        """Read each asset's history for the months this version can affect, plus enough lookback for the lags.

        `since` is the asset's earliest new day in affected months, and null in lookback months.
        """
        new_months = self._months.added_by(version)
        existing_months = (
            self._months.read(before=version, near=new_months)
            .join(new_months, ASSET, "left_semi")
            .drop("first_day")
        )
        asc_window, desc_window = (
            f"OVER (PARTITION BY {ASSET} ORDER BY month {direction})"
            for direction in ("ASC", "DESC")
        )
        # `passed` is the asset's cumulative row count at month end, so its differences count the rows between months.
        is_affected = f"passed - n_rows - max(nvl2(first_day, passed, NULL)) {asc_window} < {panel.MAX_LAG}"
        required_months = materialize(
            union_all([new_months, existing_months])
            .groupBy(ASSET, "month")
            .agg(
                *aliased_columns(
                    {"n_rows": "sum(n_rows)", "first_day": "min(first_day)"}
                )
            )
            .selectExpr("*", f"sum(n_rows) {asc_window} AS passed")
            .selectExpr(
                "*", f"IF({is_affected}, min(first_day) {asc_window}, NULL) AS since"
            )
            .selectExpr(
                "*",
                f"min(nvl2(since, passed - n_rows, NULL)) {desc_window} - passed AS rows_to_affected",
            )
            .filter(f"rows_to_affected < {panel.MAX_LAG}")
            .select(ASSET, "month", "since")
        )
        readings = self.history.read(
            before=version + 1, near=required_months.withColumnRenamed("month", DAY)
        )
        return (
            with_expressions(readings, _MONTH_EXPR)
            .join(broadcast_if_small(required_months), [ASSET, "month"])
            .drop("month")
        )
