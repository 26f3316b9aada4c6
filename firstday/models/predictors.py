"""Fitted predictors as dataclasses. Each maps an (n_features, n_samples) matrix to one prediction per sample."""

from dataclasses import dataclass, fields
from functools import reduce

import numpy as np

from firstday.functions.scalars import double

# A row's leaf indices for this many trees pack into one byte, so a single lookup gives the sum of their values.
_TREES_PER_BYTE = 5


@dataclass(frozen=True, eq=False)
class Scaling:
    """Maps each feature x to (x - center) / divisor."""

    center: np.ndarray
    divisor: np.ndarray

    @classmethod
    def identity(cls, n_features: int) -> "Scaling":
        return cls(np.zeros(n_features), np.ones(n_features))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return (features - self.center[:, None]) / self.divisor[:, None]

    def with_ones(self, features: np.ndarray) -> np.ndarray:
        """Scale the features and prepend a row of ones for the intercept."""
        return np.vstack([np.ones(features.shape[1]), self(features)])

    def sql(self, index: int, value_expr: str) -> str:
        """Return a SQL expression that scales one feature."""
        return f"(({value_expr} - {double(self.center[index])}) / {double(self.divisor[index])})"


@dataclass(frozen=True, eq=False)
class Undefined:
    """Predictor for an empty training set. Always returns NaN, or null in SQL."""

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return np.full(features.shape[1], np.nan)

    def sql(self, features: str) -> str:
        return "CAST(NULL AS DOUBLE)"


@dataclass(frozen=True, eq=False)
class Linear:
    """Linear predictor: an intercept plus a weighted sum of the scaled features."""

    scaling: Scaling
    intercept: float
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + self.weights @ self.scaling(features)

    def sql(self, features: str) -> str:
        """Return the prediction as SQL over an array column. Zero weights are kept so that nulls propagate."""
        slopes = self.weights / self.scaling.divisor
        terms = (
            f"{double(slope)} * {features}[{index}]"
            for index, slope in enumerate(slopes)
        )
        return " + ".join(
            [double(self.intercept - slopes @ self.scaling.center), *terms]
        )


@dataclass(frozen=True, eq=False)
class Quadratic:
    """Quadratic predictor `u.T @ form @ u`, where u is 1 followed by the scaled features."""

    scaling: Scaling
    form: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        augmented = self.scaling.with_ones(features)
        return np.einsum("in,in->n", self.form @ augmented, augmented)


@dataclass(frozen=True, eq=False)
class Trees:
    """A base value plus an ensemble of trees with up to three leaves each. Every array has one row per tree.

    The root split tests `feature[0] > threshold[0]`. Rows whose result equals `side` go on to the second
    split, `feature[1] > threshold[1]`. `steps` holds three increments: one for all rows, one for rows that
    reach the second split, and one for rows that also satisfy it. `gain` is the reduction in squared
    error at each split, or 0 where the tree did not split.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    side: np.ndarray
    steps: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_table(cls, rows: list[np.ndarray]) -> "Trees":
        """Build trees over uint8 bins. Each row concatenates one tree's feature, threshold, side, steps and gain."""
        feature, threshold, side, steps, gain = np.split(
            np.array(rows).reshape(-1, 10), [2, 4, 5, 8], axis=1
        )
        return cls(
            0.0,
            feature.astype(np.int32),
            threshold.astype(np.uint8),
            side[:, 0] == 1,
            steps,
            gain,
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Steps are quantized to integer multiples of one small unit, so these sums are exact in any order.
        total = np.zeros(features.shape[1])
        leaf_values = self.steps.cumsum(axis=1)
        for start in range(0, len(self.side), _TREES_PER_BYTE):
            tree_slice = slice(start, start + _TREES_PER_BYTE)
            above_threshold = (
                features[self.feature[tree_slice]] > self.threshold[tree_slice, :, None]
            )
            in_branch = above_threshold[:, 0] == self.side[tree_slice, None]
            leaf_indices = in_branch.view(np.uint8) + (
                in_branch & above_threshold[:, 1]
            ).view(np.uint8)
            leaf_sums = reduce(np.add.outer, leaf_values[tree_slice]).ravel()
            total += leaf_sums.take(
                reduce(lambda acc, leaf: 3 * acc + leaf, leaf_indices), mode="clip"
            )
        return self.base + total


@dataclass(frozen=True, eq=False)
class Mean:
    """Ensemble that returns the unweighted mean of its members' predictions."""

    members: tuple

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sum(member(features) for member in self.members) / len(self.members)


@dataclass(frozen=True, eq=False)
class Stack:
    """Stacking ensemble that applies a meta-model to the base models' predictions."""

    bases: tuple
    meta: "Predictor"

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self.meta(np.stack([base(features) for base in self.bases]))


Predictor = Undefined | Linear | Quadratic | Trees | Mean | Stack

_SERIALIZABLE_TYPES = {
    cls.__name__: cls for cls in (Scaling, Undefined, Linear, Quadratic, Trees)
}


def to_jsonable(value):
    """Convert a scaling or a single predictor to JSON-serializable dicts, lists and numbers."""
    type_name = type(value).__name__
    if type_name in _SERIALIZABLE_TYPES:
        return {
            "kind": type_name,
            "fields": {
                field.name: to_jsonable(getattr(value, field.name))
                for field in fields(value)
            },
        }
    return np.asarray(value).tolist()


def from_jsonable(data):
    """Deserialize the output of `to_jsonable`."""
    if isinstance(data, dict):
        return _SERIALIZABLE_TYPES[data["kind"]](
            **{name: from_jsonable(value) for name, value in data["fields"].items()}
        )
    return np.array(data) if isinstance(data, list) else data
