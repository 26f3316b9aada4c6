"""Score a DataFrame with several models in one pass, without a shuffle."""

from collections.abc import Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import is_in, quoted, with_expressions
from firstday.models.blocks import feature_matrix
from firstday.models.predictors import Predictor
from firstday.operators.combine import union_all


class Scorer(Protocol):
    """A fitted model. `predictor` evaluates it on a feature matrix, or is None if that is not supported."""

    predictor: Predictor | None

    def score(self, df: DataFrame, features_col: str, output_col: str) -> DataFrame: ...


def with_predictions(
    df: DataFrame, models: Mapping[str, Scorer], features_col: str = "features"
) -> DataFrame:
    """Add a prediction column named after each model. Rows with a null feature get null predictions."""
    if len(models) > 1 and all(model.predictor for model in models.values()):
        return apply_predictors(
            df,
            {name: {0: model.predictor} for name, model in models.items()},
            features_col,
        )
    for name, model in models.items():
        df = model.score(df, features_col, name)
    return df


def with_selected_predictions(
    df: DataFrame,
    models: Mapping[str, Mapping[int, Scorer]],
    key_expr: str,
    features_col: str = "features",
) -> DataFrame:
    """Add a prediction column per name, using the model selected by the integer `key_expr` (null if none matches)."""
    predictors = {
        name: {key: model.predictor for key, model in by_key.items()}
        for name, by_key in models.items()
    }
    if all(all(by_key.values()) for by_key in predictors.values()):
        return apply_predictors(df, predictors, features_col, key_expr)
    keys = sorted({key for by_key in models.values() for key in by_key})
    result_dfs = [df.filter(f"{is_in(key_expr, keys)} IS NOT TRUE")]
    for key in keys:
        selected_models = {
            name: by_key[key] for name, by_key in models.items() if key in by_key
        }
        result_dfs.append(
            with_predictions(
                df.filter(f"{key_expr} = {key}"), selected_models, features_col
            )
        )
    return union_all(result_dfs)


def apply_predictors(
    df: DataFrame,
    predictors: Mapping[str, Mapping[int, Predictor]],
    features_col: str,
    key_expr: str = "0",
) -> DataFrame:
    """Evaluate all predictors in a single Arrow UDF, so the features are sent to Python only once."""
    predictors_per_output = list(predictors.values())
    field_names = [f"value_{index}" for index in range(len(predictors))]

    @F.arrow_udf(", ".join(f"{field} double" for field in field_names))
    def evaluate(vectors: pa.Array, model_keys: pa.Array) -> pa.Array:
        matrix = feature_matrix(vectors)
        keys = model_keys.to_numpy(zero_copy_only=False)
        is_finite = np.isfinite(matrix).all(axis=0)
        predictions = np.full((len(field_names), len(keys)), np.nan)
        for key in np.unique(keys[is_finite]).tolist():
            mask = is_finite & (keys == key)
            submatrix = matrix if mask.all() else matrix.compress(mask, axis=1)
            for index, by_key in enumerate(predictors_per_output):
                if key in by_key:
                    predictions[index, mask] = by_key[key](submatrix)
        return pa.StructArray.from_arrays(
            [pa.array(row, mask=np.isnan(row)) for row in predictions], field_names
        )

    scored_df = df.withColumn(
        "_values", evaluate(F.expr(quoted(features_col)), F.expr(key_expr))
    )
    return with_expressions(
        scored_df,
        {name: f"_values.{field}" for name, field in zip(predictors, field_names)},
    ).drop("_values")
