"""Base classes for regressors and their models, and adapters for other `pyspark.ml` estimators."""

import json
from abc import abstractmethod
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import (
    as_double_array,
    quoted,
    with_expressions,
    with_wide_projection,
)
from firstday.functions.scalars import from_log_scale, to_log_scale
from firstday.models.persistence import Stored, StoredModel
from firstday.models.predictors import (
    Linear,
    Predictor,
    Undefined,
    from_jsonable,
    to_jsonable,
)
from firstday.models.scoring import apply_predictors
from firstday.models.training import TrainingSets
from firstday.session import run_concurrently
from firstday.sources.files import join_path
from firstday.sources.workspace import materialize


def param(name: str, doc: str, converter: Callable = TypeConverters.toFloat) -> Param:
    """Declare a `Param` on a pipeline stage."""
    return Param(Params._dummy(), name, doc, converter)


def as_array(df: DataFrame, column: str) -> Column:
    """Convert an ML vector or numeric array column to an array of doubles."""
    if isinstance(df.schema[column].dataType, VectorUDT):
        return vector_to_array(F.col(quoted(column)))
    return F.expr(f"CAST({quoted(column)} AS ARRAY<DOUBLE>)")


class HasFeatures(HasFeaturesCol, HasPredictionCol):
    """Mixin that reads features from a single vector or array column, or from the numeric columns in `featureCols`."""

    featureCols = param(
        "featureCols",
        "feature columns in order, in place of featuresCol",
        TypeConverters.toListString,
    )

    def _features(self, df: DataFrame) -> Column:
        if self.isSet("featureCols"):
            return F.expr(as_double_array(self.getOrDefault("featureCols")))
        return as_array(df, self.getFeaturesCol())

    def setParams(self, **params):
        return self._set(**params)


class RegressionModel(StoredModel, HasFeatures):
    """Base class for fitted regressors. `RegressionModel.load` can load any subclass."""

    predictor: Predictor | None = None

    @abstractmethod
    def score(self, df: DataFrame, features_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the model's predictions for the array column `features_col`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = dataset.withColumn("_features", self._features(dataset))
        return self.score(features_df, "_features", self.getPredictionCol()).drop(
            "_features"
        )


class FunctionModel(RegressionModel):
    """A model backed by a single predictor. Linear predictors are scored in the JVM, others on Arrow batches."""

    def __init__(self, predictor: Predictor):
        super().__init__()
        self.predictor = predictor

    def score(self, df: DataFrame, features_col: str, output_col: str) -> DataFrame:
        if isinstance(self.predictor, Linear | Undefined):
            return with_wide_projection(
                df, {output_col: self.predictor.sql(quoted(features_col))}
            )
        return apply_predictors(df, {output_col: {0: self.predictor}}, features_col)

    def _state(self, path: str) -> dict:
        return to_jsonable(self.predictor)

    @classmethod
    def _from_state(cls, state: dict, path: str) -> "FunctionModel":
        return cls(from_jsonable(state))


class Regressor(Estimator, Stored, HasFeatures, HasLabelCol):
    """An estimator that can also fit multiple training sets in shared passes over the data.

    `members` holds its sub-estimators by name. Param maps propagate to them, and they are saved with the parent.
    Without `keyCols`, rows are identified by position, so random sampling depends on the partitioning.
    """

    keyCols = param(
        "keyCols",
        "columns that identify a row and seed its random draws",
        TypeConverters.toListString,
    )

    # False if fitting only reads the features and labels in the cached blocks.
    needs_keyed_rows = True

    def __init__(self, defaults: Mapping[str, object] | None = None, **params):
        super().__init__()
        self.members: dict[str, Estimator] = {}
        self._setDefault(keyCols=[], **(defaults or {}))
        self._set(**params)

    @abstractmethod
    def _fit_sets(self, training: TrainingSets) -> list[RegressionModel]:
        """Fit one model per training set. All sets are guaranteed to be non-empty."""

    def fit_sets(self, training: TrainingSets) -> list[RegressionModel]:
        """Fit one model per training set. The model for an empty set predicts null for every row.

        Copies with identical params share a cached fit, so a grid search over an ensemble fits each distinct
        member only once.
        """
        non_empty = training.with_sets(
            cells for cells, size in zip(training.sets, training.sizes) if size
        )
        models = iter(
            non_empty.shared(self._fit_sets, (self.uid, serialize_params(self)))
            if non_empty.sets
            else ()
        )
        return [next(models) if size else self._undefined() for size in training.sizes]

    def _undefined(self) -> RegressionModel:
        """Return the placeholder model for an empty set. For ensembles, it has the same members as a fitted model."""
        return FunctionModel(Undefined())

    def copy(self, extra: Mapping[Param, object] | None = None) -> "Regressor":
        other = super().copy(extra)
        other.members = {
            name: member.copy(extra) for name, member in self.members.items()
        }
        return other

    def setting(self, path: str) -> Param:
        """Resolve a dotted path, such as "huber.alpha", to a `Param` of this estimator or a nested member."""
        *member_names, param_name = path.split(".")
        owner = self
        for name in member_names:
            if (owner := getattr(owner, "members", {}).get(name)) is None:
                break
        if owner is None or not owner.hasParam(param_name):
            raise ValueError(f"{type(self).__name__} has no setting {path}")
        return owner.getParam(param_name)

    def _carried_columns(self) -> list[str]:
        """Return the columns required for fitting in addition to the features and label."""
        member_cols = (
            name
            for member in self.members.values()
            for name in as_regressor(member)._carried_columns()
        )
        return list(dict.fromkeys([*self.getOrDefault("keyCols"), *member_cols]))

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        label = F.expr(f"CAST({quoted(self.getLabelCol())} AS DOUBLE) AS label")
        df = dataset.select(
            *map(quoted, self._carried_columns()),
            self._features(dataset).alias("features"),
            label,
        )
        indexed_df = materialize(
            df.withColumn("_place", F.monotonically_increasing_id())
        )
        with TrainingSets(
            indexed_df, self.getOrDefault("keyCols") or ["_place"]
        ) as training:
            if not training.sizes[0]:
                raise ValueError("cannot fit on an empty table")
            return self._copyValues(self.fit_sets(training)[0])

    def _state(self, path: str) -> dict:
        if self.members:
            Pipeline(stages=list(self.members.values())).save(
                join_path(path, "members")
            )
        return {"members": list(self.members)}

    @classmethod
    def _from_state(cls, state: dict, path: str) -> "Regressor":
        stages = (
            Pipeline.load(join_path(path, "members")).getStages()
            if state["members"]
            else ()
        )
        return cls._made_of(dict(zip(state["members"], stages)))

    @classmethod
    def _made_of(cls, members: dict[str, Estimator]) -> "Regressor":
        return cls(**members)


def serialize_params(value: object) -> str:
    """Recursively serialize an estimator's class, params and members. Identical settings give identical strings."""
    if isinstance(value, Params):
        params = {
            param.name: serialize_params(param_value)
            for param, param_value in value.extractParamMap().items()
        }
        members = [
            [name, serialize_params(member)]
            for name, member in getattr(value, "members", {}).items()
        ]
        # Strip the stage's random UID, which appears in default output column names but does not affect the fit.
        return json.dumps(
            [type(value).__name__, params, members], sort_keys=True
        ).replace(value.uid, "")
    return (
        json.dumps([serialize_params(item) for item in value])
        if isinstance(value, list | tuple)
        else repr(value)
    )


def fit_all(
    estimators: Mapping[str, Estimator], training: TrainingSets
) -> dict[str, list[RegressionModel]]:
    """Fit every estimator on every training set. Estimators run concurrently and share common statistics."""
    fit_tasks = [
        partial(as_regressor(estimator).fit_sets, training)
        for estimator in estimators.values()
    ]
    return dict(
        zip(estimators, run_concurrently(training.rows.sparkSession, fit_tasks))
    )


def as_regressor(estimator: Estimator) -> Regressor:
    """Adapt any `pyspark.ml` estimator, including a pipeline, for use in ensembles and validation."""
    return (
        estimator if isinstance(estimator, Regressor) else _ExternalRegressor(estimator)
    )


def _get_stage_column(stage: Params, role: str) -> str:
    """Return the stage's features, label or prediction column name. Pipelines must use the default names."""
    return stage.getOrDefault(f"{role}Col") if stage.hasParam(f"{role}Col") else role


class _ExternalRegressor(Regressor):
    def __init__(self, estimator: Estimator):
        super().__init__()
        self.members = {"estimator": estimator}

    def _carried_columns(self) -> list[str]:
        return []

    def _fit_sets(self, training: TrainingSets) -> list[RegressionModel]:
        estimator = self.members["estimator"]
        features = array_to_vector(F.col("features")).alias(
            _get_stage_column(estimator, "features")
        )
        label = F.col("label").alias(_get_stage_column(estimator, "label"))
        training_dfs = (
            training.rows_of(set_idx).select(features, label)
            for set_idx in range(len(training.sets))
        )
        return [ExternalModel(estimator.copy().fit(df)) for df in training_dfs]


class ExternalModel(RegressionModel):
    """Adapter for using a model from another library as an ensemble member."""

    def __init__(self, model: Transformer):
        super().__init__()
        self.model = model

    def score(self, df: DataFrame, features_col: str, output_col: str) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with columns added by the model.
        vector = array_to_vector(F.col(quoted(features_col))).alias(
            _get_stage_column(self.model, "features")
        )
        scored_df = self.model.transform(df.select(F.expr("struct(*) AS _row"), vector))
        return scored_df.selectExpr(
            "_row.*",
            f"{quoted(_get_stage_column(self.model, 'prediction'))} AS {quoted(output_col)}",
        )

    def _state(self, path: str) -> dict:
        PipelineModel([self.model]).save(join_path(path, "external"))
        return {}

    @classmethod
    def _from_state(cls, state: dict, path: str) -> "ExternalModel":
        return cls(PipelineModel.load(join_path(path, "external")).stages[0])


class LogTarget(Regressor):
    """Fit another estimator to ln(1 + label) and predict exp(value) - 1, without bias correction."""

    def __init__(self, estimator: Estimator, **params):
        super().__init__(**params)
        self.members = {"estimator": estimator}

    def _fit_sets(self, training: TrainingSets) -> list[RegressionModel]:
        models = as_regressor(self.members["estimator"]).fit_sets(
            training.shared(_log_transform)
        )
        return [LogTargetModel(model) for model in models]


def _log_transform(training: TrainingSets) -> TrainingSets:
    log_label_df = with_expressions(training.rows, {"label": to_log_scale("label")})
    return TrainingSets(log_label_df, training.keys, "cell", training.sets)


class LogTargetModel(RegressionModel):
    """Apply the inverse log transform to the wrapped model's predictions."""

    def __init__(self, inner: RegressionModel):
        super().__init__()
        self.inner = inner

    def score(self, df: DataFrame, features_col: str, output_col: str) -> DataFrame:
        return with_expressions(
            self.inner.score(df, features_col, output_col),
            {output_col: from_log_scale(quoted(output_col))},
        )

    def _state(self, path: str) -> dict:
        return self.inner.describe(path)

    @classmethod
    def _from_state(cls, state: dict, path: str) -> "LogTargetModel":
        return cls(cls.restore(state, path))
