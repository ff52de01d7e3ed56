"""L1-penalised logistic regression over a regularisation path, fitted with MLlib.

A fine-grained path only needs to be fitted at some steps. The optimal objective is concave in the
penalty, so linearly interpolating two fits' lower bounds also gives a lower bound. A step uses
weights interpolated from its neighbours if that bound proves them to be within tolerance, and is
fitted directly otherwise.
"""

import math
from bisect import bisect
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, posexplode_outer

from penprint.functions.arrays import literal_array
from penprint.functions.numeric import logistic, logistic_loss
from penprint.models.features import VECTOR_COLUMNS, WordFeatures
from penprint.models.linear import LinearModel, SparseWeights, sparse_margins
from penprint.models.screening import CheckedFit
from penprint.operators.ranking import union_with_labels
from penprint.session import run_concurrently

N_STEPS = 5
LAST_PENALTY_SHARE = 0.01

# Penalties down to this fraction of the last fit's use it for screening and are fitted concurrently.
_MAX_INTERPOLATION_DISTANCE = 0.09
# Steps are interpolated between fits whose penalties differ by roughly this factor.
_MAX_INTERPOLATION_RATIO = 1.33


class PathStep(NamedTuple):
    """One model on the path, with bounds on its objective and on the optimum at its penalty."""

    number: int
    penalty: float
    weights: SparseWeights
    upper_bound: float
    lower_bound: float


class LassoPath:
    """Models fitted to the same features. Each stores only its non-zero weights."""

    def __init__(self, features: WordFeatures, steps: Iterable[PathStep]):
        self.features = features
        self.steps = {step.number: step for step in steps}

    def model(self, step_number: int) -> LinearModel:
        """Return one step as a standalone model for saving, scoring or explaining."""
        return self.steps[step_number].weights.to_model(self.features)

    def coefficients(self) -> DataFrame:
        """Return the penalty and the `weight` of every term and the intercept for each `step`."""
        dfs_by_step = {
            step_number: self.model(step_number)
            .coefficients()
            .withColumn("penalty", lit(step.penalty))
            for step_number, step in self.steps.items()
        }
        return union_with_labels("step", dfs_by_step)

    def summary(self) -> DataFrame:
        """Return the penalty, non-zero weight count (n_words) and objective bounds per `step`."""
        rows = [
            (step_number, penalty, len(weights.term_ids), *bounds)
            for step_number, penalty, weights, *bounds in self.steps.values()
        ]
        schema = "step int, penalty double, n_words long, upper_bound double, lower_bound double"
        return self.features.vectors.sparkSession.createDataFrame(rows, schema)

    def predict_vectors(self, vectors: DataFrame) -> DataFrame:
        """Return one row per vector and `step`, with its penalty, p_true and predict_label."""
        margins = sparse_margins([step.weights for step in self.steps.values()])
        step_metadata = (
            {"step": step.number, "penalty": step.penalty}
            for step in self.steps.values()
        )
        step = literal_array(step_metadata, "struct<step: int, penalty: double>")[
            col("place")
        ]
        return (
            vectors.select("*", posexplode_outer(margins).alias("place", "margin"))
            .withColumns({"step": step["step"], "penalty": step["penalty"]})
            .drop("place", *VECTOR_COLUMNS)
            .withColumn("p_true", logistic(col("margin")))
            .withColumn("predict_label", col("p_true") > 0.5)
        )

    def losses(self, vectors: DataFrame) -> DataFrame:
        """Return the mean logistic `loss` on labelled vectors for each `step`."""
        loss = avg(logistic_loss(col("label"), col("margin"))).alias("loss")
        return self.predict_vectors(vectors).groupBy("step").agg(loss)


def _interpolate_steps(
    features: WordFeatures,
    penalties: Mapping[int, float],
    fits: Mapping[int, CheckedFit],
) -> list[PathStep]:
    """Interpolate each unfitted step from the nearest fits on either side."""
    fitted_steps, steps = sorted(fits), []
    for step_number in penalties.keys() - fits.keys():
        prev_fit, next_fit = (
            fits[fitted_steps[bisect(fitted_steps, step_number) + offset]]
            for offset in (-1, 0)
        )
        penalty = penalties[step_number]
        fraction = (prev_fit.penalty - penalty) / (prev_fit.penalty - next_fit.penalty)
        weights = prev_fit.weights.towards(next_fit.weights, fraction)
        l1_norm = (1 - fraction) * prev_fit.size + fraction * next_fit.size
        lower_bound = (
            1 - fraction
        ) * prev_fit.lower_bound + fraction * next_fit.lower_bound
        steps.append(
            PathStep(step_number, penalty, weights, penalty * l1_norm, lower_bound)
        )
    losses = steps and dict(
        LassoPath(features, steps).losses(features.training_vectors).collect()
    )
    return [
        step._replace(upper_bound=losses[step.number] + step.upper_bound)
        for step in steps
    ]


def fit_lasso_path(
    features: WordFeatures,
    n_steps: int = N_STEPS,
    only: Sequence[int] | None = None,
    tolerance: float = 0.01,
    max_iterations: int = 10_000,
) -> LassoPath:
    """Fit the path to the training set of `features`, at all steps or at those listed in `only`.

    Penalties apply to standardised counts. They decay geometrically from the smallest penalty that
    zeroes all weights (step 1) to 1% of that value. Every step's objective is guaranteed to be
    within `tolerance` of its optimum. MLlib's vectors scale with the active set, not the vocabulary.

    Raises `ConvergenceError` if a fit needs more than `max_iterations`.
    """
    if n_steps < 2:
        raise ValueError(f"a path has at least two steps: {n_steps}")
    fits, requested = {1: CheckedFit.without_words(features)}, sorted(
        only or range(1, n_steps + 1)
    )
    max_penalty = fits[1].penalty
    log_decay = math.log(LAST_PENALTY_SHARE) / (n_steps - 1)
    penalties = {
        k: max_penalty * LAST_PENALTY_SHARE ** ((k - 1) / (n_steps - 1))
        for k in requested
    }
    if not max_penalty:
        fits = dict.fromkeys(requested, fits[1])

    def fit_concurrently(step_numbers: Sequence[int], fit_tolerance: float) -> None:
        def fit_step(step_number: int) -> CheckedFit:
            prev_fit = fits[
                max(fitted_step for fitted_step in fits if fitted_step < step_number)
            ]
            return prev_fit.descend(
                features, penalties[step_number], fit_tolerance, max_iterations
            )

        spark = features.vectors.sparkSession
        fits.update(
            zip(
                step_numbers,
                run_concurrently(spark, *(partial(fit_step, k) for k in step_numbers)),
            )
        )

    stride = 1 if only else max(int(math.log(_MAX_INTERPOLATION_RATIO) / -log_decay), 1)
    while pending := sorted({*requested[::stride], requested[-1]} - fits.keys()):
        eligible = [
            k
            for k in pending
            if penalties[k] >= _MAX_INTERPOLATION_DISTANCE * fits[max(fits)].penalty
        ]
        fit_concurrently(
            eligible or pending[:1], tolerance if stride == 1 else 0.6 * tolerance
        )

    interpolated = _interpolate_steps(features, penalties, fits)
    steps = {
        s.number: s
        for s in interpolated
        if s.upper_bound <= (1 + tolerance) * s.lower_bound
    }
    fit_concurrently(
        [step.number for step in interpolated if step.number not in steps], tolerance
    )
    steps |= {
        k: PathStep(k, f.penalty, f.weights, f.objective, f.lower_bound)
        for k, f in fits.items()
    }
    return LassoPath(features, (steps[step_number] for step_number in requested))
