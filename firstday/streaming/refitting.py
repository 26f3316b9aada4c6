"""Incrementally refit the kernel ridge model without reprocessing the full event history.

The model is derived from a Gram matrix, which is a sum over events and is stored as one factor per month. Each batch
recomputes the factors of the affected months from their stored events, and Spark then merges all factors.
Contributions are never subtracted, so a revised event's old values have no effect, not even a rounding error.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.event_store import EventStore
from firstday.functions.expressions import all_not_null, with_expressions
from firstday.functions.scalars import to_log_scale
from firstday.models import presets
from firstday.models.base import RegressionModel
from firstday.models.blocks import feature_matrix
from firstday.models.kernel_ridge import CellGrams, condensed, merge_factors
from firstday.models.predictors import Scaling
from firstday.models.training import TrainingSets
from firstday.operators.partials import KeyedArrays, aggregate_arrays
from firstday.plans.matrix import ModelMatrix, build_forecaster, save_model
from firstday.schema import DAY, ROW_KEY
from firstday.sources.files import join_path
from firstday.sources.reports import create_report_table
from firstday.sources.versioned import AppendTable, KeyedTable
from firstday.sources.workspace import materialize, resolve_output_folder
from firstday.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_foreach_batch,
    stream_feed,
)

_IDENTITY_SCALING = Scaling.identity(len(panel.FEATURES))

# Feed events are bucketed by month. All training events from the files share a single bucket.
_MONTH_BUCKET = f"12 * year({DAY}) + month({DAY})"
_FILES_BUCKET = 0

_FACTOR_TYPES = {"bucket": "int", "row_no": "int", "terms": "array<double>"}


class StreamingKernelRidge:
    """Maintains per-bucket Gram factors and, for each version, the model fitted on the merged factors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.store = EventStore(spark, folder)
        self._factors = KeyedTable(
            spark, join_path(folder, "factors"), _FACTOR_TYPES, ["bucket", "row_no"]
        )
        self._fits = AppendTable(spark, join_path(folder, "fits"), {"n_fit": "bigint"})

    def start_from(self, train: DataFrame) -> None:
        """Fit version 0 on rows with `features` and `label`, unless it already exists."""
        if not self._fits.has(0):
            self._refit(0, train, str(_FILES_BUCKET), [_FILES_BUCKET])

    def advance(self, version: int, messages: DataFrame) -> None:
        """Apply a micro-batch to the event store and refit the model."""
        if self._fits.has(version):
            return
        self.store.absorb(version, messages)
        changed_df = self.store.events.changed_by(version)
        affected_buckets = [
            bucket
            for (bucket,) in changed_df.selectExpr(_MONTH_BUCKET).distinct().collect()
        ]
        events = self.store.events.read(before=version + 1, near=changed_df)
        labelled_df = with_expressions(events, {"label": to_log_scale("target")})
        valid_df = panel.with_feature_vector(
            labelled_df.filter(all_not_null(["label", *panel.FEATURES]))
        )
        self._refit(
            version,
            materialize(valid_df.select(*ROW_KEY, DAY, "features", "label")),
            _MONTH_BUCKET,
            affected_buckets,
        )

    def latest(self) -> tuple[RegressionModel, int]:
        """Return the latest saved model and the number of events it was fitted on."""
        version = self._fits.latest_version()
        (n_fit,) = self._fits.added_by(version).first()
        return (
            RegressionModel.load(join_path(self._model_folder(version), "model")),
            n_fit,
        )

    def _model_folder(self, version: int) -> str:
        return join_path(self.folder, "models", f"version-{version:010d}")

    def _refit(
        self, version: int, events: DataFrame, bucket: str, affected_buckets: list[int]
    ) -> None:
        """Recompute the affected buckets from `events` and refit the model.

        The fit is logged last, so every logged version has a saved model.
        """
        grams = CellGrams(_IDENTITY_SCALING, {})
        if affected_buckets:
            with TrainingSets(
                events, ROW_KEY, bucket, [affected_buckets]
            ) as training_sets:
                grams = CellGrams.compute(training_sets, _IDENTITY_SCALING)
        self._factors.merge(
            version,
            self._as_rows(grams, affected_buckets),
            delete_where="terms IS NULL",
        )
        merged = aggregate_arrays(
            self._factors.read(before=version + 1).select("terms"),
            _compute_batch_factor,
            merge_factors,
        )
        total_grams = CellGrams(
            _IDENTITY_SCALING, {key: factor for key, (factor,) in merged.items()}
        )
        [model] = presets.kernel_ridge().fit_grams(self.spark, total_grams)
        save_model(build_forecaster(model), self._model_folder(version))
        self._fits.append(
            version,
            create_report_table(
                self.spark, [[total_grams.of(merged).n_rows]], "n_fit bigint"
            ),
        )

    def _as_rows(self, grams: CellGrams, buckets: list[int]) -> DataFrame:
        """Return every possible factor row for each bucket, with null `terms` marking unused rows for deletion."""
        factors = {bucket: grams.of([bucket]).factor for bucket in buckets}
        row_keys = [
            (bucket, row_no)
            for bucket, factor in factors.items()
            for row_no in range(factor.shape[1])
        ]
        terms = [
            factors[bucket][row_no] if row_no < len(factors[bucket]) else None
            for bucket, row_no in row_keys
        ]
        columns = [
            *np.array(row_keys, np.int32).reshape(-1, 2).T,
            pa.array(terms, pa.list_(pa.float64())),
        ]
        return self.spark.createDataFrame(pa.table(columns, list(_FACTOR_TYPES)))


def _compute_batch_factor(batch: pa.RecordBatch) -> KeyedArrays:
    yield 0, (condensed(feature_matrix(batch["terms"]).T),)


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the kernel ridge model with the feed's labelled events, then forecast the test events with it."""
    folder = resolve_output_folder(spark, output_dir)
    matrix = ModelMatrix.read(spark, data_dir)
    trainer = StreamingKernelRidge(spark, folder)
    trainer.start_from(matrix.train)
    run_foreach_batch(stream_feed(spark, data_dir, pace), trainer.advance, folder, pace)
    model, n_fit = trainer.latest()
    forecasts = model.transform(matrix.test).selectExpr(
        *panel.EVENT_ID, f"{n_fit}L AS n_fit", "prediction"
    )
    return forecasts.filter("n_fit > 0")
