"""Resumable cross-validation. Results are persisted per fit, so an interruption loses only unfinished fits."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby, product

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from firstday.functions.expressions import text
from firstday.models.base import RegressionModel, as_regressor, serialize_params
from firstday.models.training import TrainingSets
from firstday.operators.folds import N_FOLDS
from firstday.session import run_concurrently
from firstday.sources.files import join_path, list_complete_subfolders
from firstday.sources.sinks import write_table


class ResumableValidation:
    """Computes out-of-fold predictions for several estimators, writing one table per estimator and fold.

    Each table name includes a fingerprint of the data and the estimator's params, so results for other
    inputs are never reused. The input needs `features`, `label` and `fold`, and should be materialized.
    """

    def __init__(
        self,
        folded_df: DataFrame,
        estimators: Mapping[str, Estimator],
        keys: Sequence[str],
        folder: str,
        n_folds: int = N_FOLDS,
    ):
        self.folded = folded_df
        self.estimators = estimators
        self.keys = keys
        self.folder = folder
        self.n_folds = n_folds
        checksum = folded_df.selectExpr(
            "count(*)", "CAST(sum(CAST(xxhash64(*) AS DECIMAL(20))) AS STRING)"
        ).first()
        self._fingerprints = {
            name: _fingerprint(
                [
                    *checksum,
                    folded_df.dtypes,
                    keys,
                    n_folds,
                    serialize_params(estimator),
                ]
            )
            for name, estimator in estimators.items()
        }

    def _table(self, name: str, fold: int) -> str:
        return f"{name}-{fold}-{self._fingerprints[name]}"

    def pending(self) -> list[tuple[str, int]]:
        """Return the (estimator name, fold) pairs that have no fully written table yet."""
        completed = set(list_complete_subfolders(self.folded.sparkSession, self.folder))
        return [
            fit
            for fit in product(self.estimators, range(self.n_folds))
            if self._table(*fit) not in completed
        ]

    def run(self, max_fits: int | None = None) -> None:
        """Run the pending fits, or only the first `max_fits`. An estimator's folds share each pass over the data."""
        by_estimator = groupby(self.pending()[:max_fits], key=lambda fit: fit[0])
        with TrainingSets.leaving_out(self.folded, self.keys, self.n_folds) as training:
            tasks = [
                partial(self._fit, training, name, [fold for _, fold in fits])
                for name, fits in by_estimator
            ]
            run_concurrently(self.folded.sparkSession, tasks)

    def _fit(self, training: TrainingSets, name: str, folds: list[int]) -> None:
        def write_predictions(fold: int, model: RegressionModel) -> None:
            scored_df = model.score(
                self.folded.filter(f"fold = {fold}"), "features", "value"
            ).drop("features")
            write_table(
                scored_df.selectExpr(f"{text(name)} AS model", "*"),
                self.folder,
                self._table(name, fold),
            )

        models = as_regressor(self.estimators[name]).fit_sets(
            training.with_sets(training.sets[fold] for fold in folds)
        )
        run_concurrently(
            self.folded.sparkSession,
            [partial(write_predictions, *fit) for fit in zip(folds, models)],
        )

    def values(self) -> DataFrame:
        """Return each input row once per estimator, with the `model` name and its out-of-fold prediction in `value`."""
        if pending_fits := self.pending():
            raise RuntimeError(f"these fits have not been run yet: {pending_fits}")
        tables = (
            self._table(*fit) for fit in product(self.estimators, range(self.n_folds))
        )
        return self.folded.sparkSession.read.parquet(
            *(join_path(self.folder, table) for table in tables)
        )


def _fingerprint(payload) -> str:
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()[:20]
