"""Parquet tables with consecutively numbered versions and idempotent writes.

Each version is a single Spark write to its own folder, and only committed writes are read. An interrupted
write is therefore invisible until it is retried, and a committed one is never applied twice.
Files visible to readers are never overwritten. Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firstday.functions.expressions import aliased_columns, with_expressions
from firstday.operators.combine import (
    get_latest_per_key_sorted,
    get_latest_per_key,
    union_all,
)
from firstday.schema import to_ddl
from firstday.sources.files import join_path, is_complete
from firstday.sources.reports import create_report_table

DELETED = "_deleted"

# Tiered compaction: this many folders in one tier are compacted into a single folder in the next.
# Folders opened per read and write amplification both grow logarithmically with the number of versions.
COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class Layout:
    """File layout: optionally partitioned by month of the `day` column and sorted by the `cluster` column."""

    day: str | None = None
    cluster: str | None = None

    @property
    def partitioning(self) -> dict[str, str]:
        return {"_month": f"trunc({self.day}, 'month')"} if self.day else {}

    def near(self, rows: DataFrame | None) -> str:
        """Build a pruning predicate covering the months in `rows` and their `cluster` range within each month."""
        if rows is None:
            return "true"
        columns = [*filter(None, dict.fromkeys([self.day, self.cluster]))]
        bound_exprs = {
            f"{agg}_{name}": f"CAST({agg}({name}) AS STRING)"
            for name in columns
            for agg in ("min", "max")
        }
        predicates = []
        for bounds in (
            rows.groupBy(*aliased_columns(self.partitioning))
            .agg(*aliased_columns(bound_exprs))
            .dropna()
            .collect()
        ):
            ranges = {
                name: f"'{bounds[f'min_{name}']}' AND '{bounds[f'max_{name}']}'"
                for name in columns
            }
            if self.day:
                month = f"trunc('{bounds[f'min_{self.day}']}', 'month')"
                full_month_columns = (
                    ["_month"] if self.day == self.cluster else ["_month", self.day]
                )
                ranges |= dict.fromkeys(
                    full_month_columns, f"{month} AND last_day({month})"
                )
            predicates.append(
                " AND ".join(
                    f"{name} BETWEEN {range_sql}" for name, range_sql in ranges.items()
                )
            )
        return " OR ".join(predicates) or "false"


class _VersionFolders:
    """Reads and writes `path/<kind>=<version>` folders that share one schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kind: str,
        types: dict[str, str],
        layout: Layout,
    ):
        self.spark = spark
        self.path = path
        self.kind = kind
        self.types = types
        self.layout = layout

    def _folder(self, version: int) -> str:
        return join_path(self.path, f"{self.kind}={version}")

    def has(self, version: int) -> bool:
        return is_complete(self.spark, self._folder(version))

    def write(self, version: int, rows: DataFrame, is_placed: bool = False) -> None:
        """Write a version unless it is already committed.

        With `is_placed`, `rows` must already have the layout's partition columns and is not shuffled again.
        """
        if self.has(version):
            return
        partitioning = self.layout.partitioning
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        typed_df = rows.selectExpr(*casts, *(partitioning if is_placed else ()))
        if partitioning and not is_placed:
            typed_df = with_expressions(typed_df, partitioning).hint(
                "rebalance", *partitioning
            )
        if self.layout.cluster:
            typed_df = typed_df.sortWithinPartitions(*partitioning, self.layout.cluster)
        typed_df.write.parquet(
            self._folder(version), mode="overwrite", partitionBy=list(partitioning)
        )

    def read(self, versions: Sequence[int], predicate: str = "true") -> DataFrame:
        if not versions:
            return create_report_table(self.spark, [], to_ddl(self.types))
        reader = self.spark.read.schema(
            to_ddl(self.types | dict.fromkeys(self.layout.partitioning, "date"))
        )
        df = reader.option("basePath", self.path).parquet(*map(self._folder, versions))
        return df.filter(predicate).select(*self.types)


class AppendTable:
    """An append-only table whose versions start at 0 or 1."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: dict[str, str],
        layout: Layout = Layout(),
    ):
        self.layout = layout
        self._added, self._compacted = (
            _VersionFolders(spark, path, kind, types, layout)
            for kind in ("added", "compacted")
        )

    def has(self, version: int) -> bool:
        return self._added.has(version)

    def latest_version(self) -> int | None:
        """Return the latest committed version, if any, using exponential search to avoid listing the folder."""
        latest, step = 0, 1
        while step:
            latest, step = (
                (latest + step, 2 * step)
                if self.has(latest + step)
                else (latest, step // 2)
            )
        return latest if latest or self.has(0) else None

    def append(self, version: int, rows: DataFrame) -> None:
        """Append rows unless this version is already committed, then run any compaction that is due."""
        self._added.write(version, rows)
        if (span := _compaction_span(version)) > 1:
            self._compacted.write(
                version, self._reduced(self._between(version - span, version))
            )

    def added_by(self, version: int) -> DataFrame:
        return self._added.read([version])

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version `before`. `near` prunes the scan via `Layout.near`."""
        return self._between(-1, self._last(before), self.layout.near(near))

    def _last(self, before: int | None) -> int:
        return (self.latest_version() or 0) if before is None else before - 1

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return rows

    def _between(self, after: int, version: int, predicate: str = "true") -> DataFrame:
        """Read the versions in the range (`after`, `version`], preferring compacted folders to open fewer of them."""
        added_versions, compacted_versions = [], []
        while version > after:
            if _compaction_span(version) > 1 and self._compacted.has(version):
                compacted_versions.append(version)
                version -= _compaction_span(version)
            else:
                added_versions += [version] if version or self.has(0) else []
                version -= 1
        rows = self._added.read(added_versions, predicate)
        return (
            rows.union(self._compacted.read(compacted_versions, predicate))
            if compacted_versions
            else rows
        )


def _compaction_span(version: int) -> int:
    """Return the number of versions to compact once this version is written (1 means no compaction)."""
    span = 1
    while version and version % (span * COMPACTION_FAN_IN) == 0:
        span *= COMPACTION_FAN_IN
    return span


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, stored as a change log.

    Merge cost scales with the size of the changes rather than the table. Each key resolves to the row from the
    latest version or, with `newest_by`, to the row with the highest value in that column regardless of arrival
    order. The layout may only use key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: dict[str, str],
        keys: Sequence[str],
        layout: Layout = Layout(),
        newest_by: str | None = None,
    ):
        super().__init__(
            spark, path, types | {DELETED: "boolean", "_version": "bigint"}, layout
        )
        self.columns = list(types)
        self.keys = list(keys)
        self.newest_by = newest_by

    def create(self, rows: DataFrame) -> None:
        """Write rows as version 0 unless it is already committed. Keys must be unique."""
        self.merge(0, rows)

    def create_from_newest(self, rows: DataFrame, newest_by: Sequence[str]) -> None:
        """Like `create`, but keep the latest row per key. One shuffle handles both deduplication and file layout."""
        if self.has(0):
            return
        partitioning = self.layout.partitioning
        versioned_df = with_expressions(
            rows, partitioning | {DELETED: "false", "_version": "0"}
        )
        sort_columns = [
            *filter(
                None, dict.fromkeys([*partitioning, self.layout.cluster, *self.keys])
            )
        ]
        self._added.write(
            0,
            get_latest_per_key_sorted(versioned_df, sort_columns, newest_by),
            is_placed=True,
        )

    def merge(self, version: int, rows: DataFrame, delete_where: str = "false") -> None:
        """Upsert or delete one row per key, unless this version is already committed."""
        self.append(
            version,
            with_expressions(rows, {DELETED: delete_where, "_version": str(version)}),
        )

    def changed_by(self, version: int) -> DataFrame:
        """Return the changes in one version, with DELETED set to true on tombstones."""
        return self.added_by(version).drop("_version")

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        last_version = self._last(before)
        predicate = self.layout.near(near)
        base_df = self._between(-1, min(last_version, 0), predicate)
        changes = self._between(0, last_version, predicate)
        if self.newest_by:
            snapshot = self._reduced(base_df.union(changes))
        else:
            # Rows outside the changed ranges bypass the anti join to avoid a shuffle.
            in_changed_range = self.layout.near(
                changes if near is None and self.layout.day and self.has(0) else None
            )
            unchanged_df = base_df.filter(in_changed_range).join(
                changes, self.keys, "left_anti"
            )
            out_of_range_df = base_df.filter(f"({in_changed_range}) IS NOT TRUE")
            snapshot = union_all(
                [
                    self._reduced(changes) if last_version > 1 else changes,
                    unchanged_df,
                    out_of_range_df,
                ]
            )
        return snapshot.filter(f"{DELETED} IS NOT TRUE").select(*self.columns)

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(
            rows,
            self.keys,
            [self.newest_by, "_version"] if self.newest_by else ["_version"],
        )
