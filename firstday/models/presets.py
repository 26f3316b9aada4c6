"""Tuned hyperparameters for the maintenance forecast. All of these models are fitted to ln(1 + target)."""

from firstday.models.base import Regressor
from firstday.models.boosting import BoostedTrees
from firstday.models.ensembles import Stacking
from firstday.models.huber import Huber
from firstday.models.kernel_ridge import KernelRidge
from firstday.models.linear import ElasticNet, Lasso

# Early-stopping study: maximum boosting rounds, and rounds allowed without an improvement in validation error.
STUDY_ROUNDS = 2000
STUDY_EARLY_STOPPING_ROUNDS = 100

# Hyperparameter grid for the scaled kernel ridge model.
COEF0_GRID = (
    10,
    100,
    150,
    200,
    300,
    400,
    500,
    600,
    800,
    1000,
    1200,
    1400,
    1600,
    1800,
    2000,
    2500,
    3000,
    3500,
    4000,
    5000,
    10000,
    20000,
    30000,
)
ALPHA_GRID = (
    10,
    100,
    200,
    300,
    1000,
    1500,
    2000,
    2500,
    3000,
    4000,
    5000,
    6000,
    7000,
    8000,
    9000,
    10000,
    15000,
    20000,
    25000,
    30000,
    40000,
    50000,
)


def lasso() -> Lasso:
    return Lasso(alpha=0.0005)


def elastic_net(**params) -> ElasticNet:
    return ElasticNet(alpha=0.0005, l1Ratio=0.99, **params)


def kernel_ridge() -> KernelRidge:
    return KernelRidge(alpha=60, coef0=2.5)


def scaled_kernel_ridge() -> KernelRidge:
    return KernelRidge(alpha=50000, coef0=30000, scaled=True)


def huber() -> Huber:
    return Huber(alpha=0.05, epsilon=0.1)


def boosted_trees(n_trees: int = 1000) -> BoostedTrees:
    return BoostedTrees(
        numRounds=n_trees,
        learningRate=0.01,
        minLeafRows=6,
        maxBins=255,
        rowShare=0.8,
        bagRounds=5,
        featureShare=0.2319,
        seed=0,
    )


def base_models() -> dict[str, Regressor]:
    """Return the five base models in the meta-model's input order."""
    return {
        "lasso": lasso(),
        "elastic_net": elastic_net(),
        "kernel_ridge": kernel_ridge(),
        "boosted_trees": boosted_trees(),
        "huber": huber(),
    }


def tree_free_models() -> dict[str, Regressor]:
    """Return the non-tree base models. Each is defined by its objective's optimum, so none depends on a seed."""
    return {
        name: model
        for name, model in base_models().items()
        if not isinstance(model, BoostedTrees)
    }


def stack(bases: dict[str, Regressor] | None = None, **params) -> Stacking:
    """Build a stacking ensemble with a kernel ridge meta-model. `bases` defaults to the five base models."""
    return Stacking(bases or base_models(), KernelRidge(alpha=0.1, coef0=2.5), **params)
