"""The materialized model matrix used as input by all training jobs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Row, SparkSession

from firstday import panel
from firstday.functions.expressions import aliased_columns, text
from firstday.functions.metrics import error_summary
from firstday.models.base import LogTargetModel, RegressionModel, fit_all
from firstday.models.training import TrainingSets
from firstday.operators.folds import N_FOLDS, with_contiguous_folds
from firstday.schema import ROW_KEY
from firstday.sources.files import join_path
from firstday.sources.sinks import write_table
from firstday.sources.tables import Inputs
from firstday.sources.workspace import materialize_as_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelMatrix:
    """Model-ready events, with features both as individual columns and as a `features` array."""

    rows: DataFrame
    incomplete: DataFrame
    n_train: int
    n_incomplete: int
    features: tuple[str, ...]

    @classmethod
    def of(
        cls,
        events: DataFrame,
        extra_columns: Sequence[str] = (),
        features: Sequence[str] = panel.FEATURES,
    ) -> "ModelMatrix":
        """Materialize a model matrix from an event table, separating out events with a missing feature or label."""
        columns = dict.fromkeys(
            [*panel.EVENT_ID, "split", "target", "label", *features, *extra_columns]
        )
        counts = {
            "n_train": "count_if(is_complete AND split = 'train')",
            "n_incomplete": "count_if(NOT is_complete)",
        }
        materialized = materialize_as_parquet(
            panel.with_label(events, features).select(*columns, "is_complete")
        )
        n_train, n_incomplete = materialized.select(*aliased_columns(counts)).first()
        log.info(
            "%d train events; %d events set aside for a missing feature or label",
            n_train,
            n_incomplete,
        )
        complete = panel.with_feature_vector(
            materialized.filter("is_complete").drop("is_complete"), features
        )
        incomplete = materialized.filter("NOT is_complete").drop("is_complete")
        return cls(complete, incomplete, n_train, n_incomplete, tuple(features))

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
    ) -> "ModelMatrix":
        return cls.of(
            panel.build_event_features(
                panel.get_active_readings(Inputs.read(spark, data_dir))
            ),
            extra_columns,
        )

    def if_fittable(self, min_train_rows: int = 1) -> "ModelMatrix":
        """Return this matrix if it has enough training rows, otherwise an empty one that yields empty results."""
        return (
            self
            if self.n_train >= min_train_rows
            else replace(self, rows=self.rows.filter("false"), n_train=0)
        )

    def if_foldable(self) -> "ModelMatrix":
        """Return this matrix if it has at least one training row per fold, otherwise an empty one."""
        return self.if_fittable(N_FOLDS)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    def folded(self) -> DataFrame:
        """Return the training rows assigned to contiguous folds in file order."""
        return with_contiguous_folds(self.train, ROW_KEY)

    def fit(self, estimators: Mapping[str, Estimator]) -> dict[str, RegressionModel]:
        """Fit the estimators to the log-transformed label on all training rows."""
        with TrainingSets(self.train, ROW_KEY) as training:
            return {
                name: models[0]
                for name, models in fit_all(estimators, training).items()
            }

    def fit_forecaster(self, estimator: Estimator) -> LogTargetModel:
        """Fit one estimator and return a model that maps the feature columns to an original-scale `prediction`."""
        return build_forecaster(self.fit({"model": estimator})["model"], self.features)

    def write_metrics(self, predictions: DataFrame, kind: str, folder: str) -> Row:
        """Write this matrix's row counts and the prediction errors to the single-row `metrics` table."""
        counts = {
            "kind": text(kind),
            "n_train": f"{self.n_train}L",
            "n_incomplete": f"{self.n_incomplete}L",
        }
        return write_table(
            predictions.select(*aliased_columns(counts | error_summary())),
            folder,
            "metrics",
        ).first()


def build_forecaster(
    model: RegressionModel, features: Sequence[str] = panel.FEATURES
) -> LogTargetModel:
    """Wrap a log-scale model to record its feature column order and predict on the original scale."""
    return LogTargetModel(model).setParams(featureCols=list(features))


def save_model(model: RegressionModel, folder: str) -> str:
    """Save a model to `folder/model`, overwriting any existing model, and return its path."""
    path = join_path(folder, "model")
    model.write().overwrite().save(path)
    return path
