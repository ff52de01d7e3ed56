"""A linear support vector machine on unscaled term counts, with an optimality certificate.

The objective is half the squared L2 norm of the weights plus `cost` times the total hinge loss.
MLlib's LinearSVC minimises the same objective, but can stall where the hinge is not differentiable
and reports no optimality gap. A duality certificate bounds that gap for weights from any source.
The passes that compute it also improve the weights and need no dense vector, so they can fit a
vocabulary of any size.
"""

from contextlib import closing
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LinearSVC

from penprint.models.features import WordFeatures, to_ml_rows
from penprint.models.linear import LinearModel, SparseWeights
from penprint.models.passes import ConvergenceError
from penprint.models.svm_bounds import INTERCEPT_ID, Bounds, tighten_bounds
from penprint.sources.workspace import materialize

# MLlib keeps dozens of dense vectors on the driver, 8 MB each at this vocabulary size.
MLLIB_WORDS = 1 << 20
MLLIB_ITERATIONS = 100


class Certificate(NamedTuple):
    """A model's objective, with certified lower and upper bounds on the minimum."""

    objective: float
    lower_bound: float
    upper_bound: float


def fit_mllib_svm(
    features: WordFeatures, cost: float = 1.0, max_iterations: int = MLLIB_ITERATIONS
) -> LinearModel:
    """Fit LinearSVC on the training split of `features`, with no optimality guarantee."""
    if features.sizes.n_features > MLLIB_WORDS:
        raise ValueError(
            f"{features.sizes.n_features} words are too many for MLlib's driver"
        )
    features.require_both_classes()
    all_term_ids = np.arange(features.sizes.n_features)
    penalty = 1 / (cost * features.sizes.n_train)
    estimator = LinearSVC(
        regParam=penalty, maxIter=max_iterations, standardization=False
    )
    fitted = estimator.fit(
        materialize(to_ml_rows(features.training_vectors, all_term_ids))
    )
    return SparseWeights.of(fitted, all_term_ids).to_model(features)


def certify_svm(
    features: WordFeatures,
    model: LinearModel,
    cost: float = 1.0,
    tolerance: float = 0.08,
    max_passes: int = 1_000,
) -> Certificate:
    """Compute a linear model's objective on `features` and bound the minimum within `tolerance`."""
    initial, best = _bound_minimum(features, model, cost, tolerance, max_passes)
    return Certificate(initial.objective, best.lower_bound, best.objective)


def fit_svm(
    features: WordFeatures,
    cost: float = 1.0,
    tolerance: float = 0.08,
    max_passes: int = 1_000,
    start: LinearModel | None = None,
) -> LinearModel:
    """Fit on the training split until the objective is within `tolerance` of the minimum.

    `start` is an optional warm start, such as an MLlib model, whose weights are kept unless better
    ones are found. Raises `ConvergenceError` if the fit is not certified after `max_passes`.
    """
    start = start or SparseWeights.empty(np.sign(features.prior_log_odds)).to_model(
        features
    )
    weights = _bound_minimum(features, start, cost, tolerance, max_passes)[1].weights
    intercept = weights.filter(weights.term_id == INTERCEPT_ID).first().weight
    return LinearModel(features.preparation, features.with_weights(weights), intercept)


def _bound_minimum(
    features: WordFeatures,
    model: LinearModel,
    cost: float,
    tolerance: float,
    max_passes: int,
) -> tuple[Bounds, Bounds]:
    """Return the bounds for `model`, and the best weights paired with the highest lower bound."""
    features.require_both_classes()
    term_weights = model.weights.rows.filter("weight != 0").select("term_id", "weight")
    intercept_row = term_weights.sparkSession.range(INTERCEPT_ID, 0, numPartitions=1)
    start = term_weights.union(intercept_row.selectExpr("id", f"{model.intercept!r}D"))
    initial = best = None
    with closing(tighten_bounds(features, start, cost)) as bounds_iter:
        for bounds in islice(bounds_iter, max_passes):
            initial, best = initial or bounds, best or bounds
            lower_bound = max(best.lower_bound, bounds.lower_bound, 0.0)
            best = min(best, bounds, key=lambda b: b.objective)._replace(
                lower_bound=lower_bound
            )
            if best.objective <= (1 + tolerance) * lower_bound:
                return initial, best
    raise ConvergenceError(
        f"the objective is {best.objective:.6g}, but its minimum may be as low as "
        f"{best.lower_bound:.6g}; allow more passes or a larger tolerance"
    )
