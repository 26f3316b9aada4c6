"""Boosted tree diagnostics: feature importance, learning curves and early stopping."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.functions.expressions import aliased_columns
from firstday.functions.metrics import mape
from firstday.models import presets
from firstday.models.base import FunctionModel
from firstday.models.boosting import BoostingFit
from firstday.models.predictors import Trees
from firstday.models.scoring import with_predictions
from firstday.models.training import TrainingSets
from firstday.models.validation import on_original_scale
from firstday.operators.folds import N_FOLDS, with_shuffled_folds
from firstday.plans.matrix import ModelMatrix
from firstday.schema import ROW_KEY
from firstday.sources.reports import create_report_table
from firstday.sources.sinks import write_table
from firstday.sources.workspace import resolve_output_folder

TOP_FEATURES = 100

_IMPORTANCE_SCHEMA = "feature string, split_count bigint, gain_pct double, rank_no int"
_CURVE_SCHEMA = "fold int, round_no int, train_l2 double, valid_l2 double"
_STUDY_SCHEMA = (
    "fold int, n_valid bigint, best_round int, rounds_run int, "
    "train_l2 double, valid_l2 double, valid_mape double, all_mape double"
)


def _rank_feature_importances(trees: Trees) -> list[tuple]:
    split_mask = trees.gain > 0
    split_counts = np.bincount(trees.feature[split_mask], minlength=len(panel.FEATURES))
    gains = np.bincount(
        trees.feature[split_mask], trees.gain[split_mask], len(panel.FEATURES)
    )
    gain_pct = 100 * gains / (gains.sum() or 1.0)
    ranked = sorted(
        zip(panel.FEATURES, split_counts.tolist(), gain_pct.tolist()),
        key=lambda row: (-row[1], row[0]),
    )
    return [(*row, rank_no) for rank_no, row in enumerate(ranked[:TOP_FEATURES], 1)]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by split count in the boosted trees and report their percentage of total gain."""
    matrix = ModelMatrix.read(spark, data_dir)
    rows = (
        _rank_feature_importances(
            matrix.fit_forecaster(presets.boosted_trees()).inner.predictor
        )
        if matrix.n_train
        else []
    )
    return create_report_table(spark, rows, _IMPORTANCE_SCHEMA)


def _fit_boosting_folds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[BoostingFit]]:
    """Return the train events with shuffled folds, and one fit per fold with that fold held out for early stopping."""
    matrix = ModelMatrix.read(spark, data_dir).if_foldable()
    folds_df = with_shuffled_folds(matrix.train, ROW_KEY)
    if not matrix.n_train:
        return folds_df, []
    with TrainingSets.leaving_out(folds_df, ROW_KEY, N_FOLDS) as training:
        held_out = [{fold} for fold in range(N_FOLDS)]
        return folds_df, presets.boosted_trees(presets.STUDY_ROUNDS).boost(
            training, held_out, presets.STUDY_EARLY_STOPPING_ROUNDS
        )


def _build_learning_curves(spark: SparkSession, fits: list[BoostingFit]) -> DataFrame:
    points = [
        (fold, round_no, *losses)
        for fold, fit in enumerate(fits)
        for round_no, losses in enumerate(
            zip(fit.train_l2.tolist(), fit.valid_l2.tolist()), 1
        )
    ]
    return create_report_table(spark, points, _CURVE_SCHEMA)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation loss per fold and boosting round, to diagnose under- and overfitting."""
    return _build_learning_curves(spark, _fit_boosting_folds(spark, data_dir)[1])


def early_stopping_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the best boosting round for each fold and the error metrics at that round.

    Validation MAPE is reported alongside MAPE over all train events, which includes in-sample rows.
    Per-fold learning curves and feature importances are written as separate tables.
    """
    folds_df, fits = _fit_boosting_folds(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    write_table(_build_learning_curves(spark, fits), folder, "learning_curve")
    importances = [
        (fold, *row)
        for fold, fit in enumerate(fits)
        for row in _rank_feature_importances(fit.trees)
    ]
    write_table(
        create_report_table(spark, importances, f"fold int, {_IMPORTANCE_SCHEMA}"),
        folder,
        "feature_importance",
    )

    summary = []
    for fold, (fit, (n_valid, *mapes)) in enumerate(
        zip(fits, _compute_fold_errors(folds_df, fits))
    ):
        best_round_losses = (
            float(losses[fit.best_round - 1]) for losses in (fit.train_l2, fit.valid_l2)
        )
        summary.append(
            (
                fold,
                n_valid,
                fit.best_round,
                len(fit.valid_l2),
                *best_round_losses,
                *mapes,
            )
        )
    return create_report_table(spark, summary, _STUDY_SCHEMA)


def _compute_fold_errors(folds_df: DataFrame, fits: list[BoostingFit]) -> tuple:
    """Return each fit's validation row count, validation MAPE and MAPE over all rows."""
    if not fits:
        return ()
    models = {
        f"model_{fold}": FunctionModel(fit.trees) for fold, fit in enumerate(fits)
    }
    metrics = {}
    for fold, name in enumerate(models):
        mape_expr = mape("target", name)
        metrics[name] = (
            f"(count_if(fold = {fold}), {mape_expr} FILTER (WHERE fold = {fold}), {mape_expr})"
        )
    return (
        on_original_scale(with_predictions(folds_df, models), list(models))
        .select(*aliased_columns(metrics))
        .first()
    )
