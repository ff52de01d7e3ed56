"""Working-set lasso fit with a KKT check over all terms and a duality gap certificate.

A term's `slope` is the absolute gradient of the loss with respect to its standardised weight. At
the optimum, a weight is nonzero only if its slope equals the penalty, and no slope exceeds the
penalty (the KKT conditions). The algorithm is:

1. Screen for terms likely to become active, using the slopes of a fit at a higher penalty
   (Tibshirani et al., Strong rules for discarding predictors in lasso-type problems, 2012).
2. Fit only those terms with MLlib, reindexed to contiguous ids.
3. Recompute the slopes of all terms in one aggregation and add the KKT violators.
4. Bound the objective from below. Residuals for which no slope exceeds the penalty are dual
   feasible, so their entropy is a lower bound. A fit's own residuals are nearly feasible, and
   become feasible once they are shrunk (trimmed) on the rows that contain a violating term.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, sqrt

from penprint.models.features import WordFeatures, to_ml_rows
from penprint.models.linear import SparseWeights
from penprint.models.passes import (
    ConvergenceError,
    sum_by_key,
    flatten_vectors,
    factorize_keys,
    lookup_term_values,
    partial_sums,
)
from penprint.sources.workspace import materialize

# Maximum terms added to the working set at once, unless the number of active terms is larger.
ENTRANTS = 8_192

# Below this fraction of a fit's penalty, its slopes only rank the terms and discard none.
_NO_SCREENING = 0.1
_MIN_TOLERANCE = 1e-18
_MAX_TRIMS = 12
_TRIMMED_SLOPE = 0.998
_NEGLIGIBLE_SLOPE = 1e-12
_ALL_ROWS_ID = -1
_SUM_COLUMNS = ["on_true", "on_false", "total", "squares", "loss", "entropy"]


class _Trim(NamedTuple):
    """Per-class scale factors, and the fraction by which to shrink residuals on each term's rows.

    Positive `cuts` apply to rows labelled true, and negative ones to rows labelled false.
    """

    balance: tuple[float, float]
    term_ids: np.ndarray
    cuts: np.ndarray


class _Residuals(NamedTuple):
    """A model's mean `loss`, and the mean `entropy` of its trimmed residuals.

    The intercept is unpenalised, so the classes' residuals must cancel; `balance` rescales them.
    `slopes` is a materialized table of the term_id, standard deviation (`spread`), per-class
    residual sums and slope of every term with nonzero variance.
    """

    loss: float
    entropy: float
    balance: tuple[float, float]
    slopes: DataFrame


@dataclass(frozen=True)
class CheckedFit:
    """Weights at one penalty, with their mean `loss`, standardised L1 norm (`size`) and slopes."""

    penalty: float
    weights: SparseWeights
    loss: float
    size: float
    slopes: DataFrame
    lower_bound: float

    @property
    def objective(self) -> float:
        """The mean loss plus the L1 penalty on the standardised weights."""
        return self.loss + self.penalty * self.size

    @classmethod
    def without_words(cls, features: WordFeatures) -> Self:
        """Return the intercept-only fit, at the smallest penalty that zeroes every weight."""
        intercept_only = SparseWeights.empty(features.prior_log_odds)
        residuals = _compute_residuals(features, intercept_only, trims=[])
        max_slope = (
            residuals.slopes.filter(f"slope > {_NEGLIGIBLE_SLOPE}")
            .agg(F.max("slope"))
            .first()[0]
        )
        return cls(
            max_slope or 0.0,
            intercept_only,
            residuals.loss,
            0.0,
            residuals.slopes,
            lower_bound=residuals.loss,
        )

    def descend(
        self,
        features: WordFeatures,
        penalty: float,
        tolerance: float,
        max_iterations: int,
    ) -> Self:
        """Return a fit at a lower penalty, certified to be within `tolerance` of the minimum."""
        # Matches the strong rule for small penalty steps but, unlike it, still screens larger ones.
        min_slope = (
            penalty * (penalty / self.penalty - _NO_SCREENING) / (1 - _NO_SCREENING)
        )
        candidates = _select_steepest_terms(self.slopes, min_slope, self.weights)[
            "term_id"
        ]
        working_set = np.union1d(self.weights.term_ids, candidates)
        # MLlib's tolerance sets the accuracy of the slopes; trimming absorbs some of the error.
        solver_tol = 2.5 * tolerance * penalty
        while solver_tol >= _MIN_TOLERANCE:
            weights = _fit_working_set(
                features, working_set, penalty, solver_tol, max_iterations
            )
            residuals = _compute_residuals(features, weights, trims=[])
            term_stats = _with_weights(residuals.slopes, weights, working_set)
            l1_norm = term_stats.selectExpr(
                "coalesce(sum(abs(weight) * spread), 0)"
            ).first()[0]
            target = (residuals.loss + penalty * l1_norm) / (1 + tolerance)
            if (
                bound := _compute_lower_bound(
                    features, weights, penalty, residuals, target
                )
            ) >= target:
                return type(self)(
                    penalty, weights, residuals.loss, l1_norm, residuals.slopes, bound
                )
            violators = _select_steepest_terms(
                term_stats.filter("weight IS NULL"), penalty, weights
            )["term_id"]
            working_set = np.union1d(working_set, violators)
            solver_tol /= 1 if len(violators) else 30
        raise ConvergenceError(
            f"at penalty {penalty:.3g} the minimum may be as low as {bound:.6g}"
        )


def _select_steepest_terms(
    slopes: DataFrame, min_slope: float, weights: SparseWeights
) -> dict[str, np.ndarray]:
    """Collect the top k terms above `min_slope`, sorted by term_id. k grows with the active set."""
    n_active = len(weights.term_ids)
    ranked = slopes.filter(col("slope") > min_slope).orderBy(desc("slope"), "term_id")
    top_terms = (
        ranked.limit(n_active + max(n_active, ENTRANTS)).toArrow().sort_by("term_id")
    )
    return {name: top_terms[name].to_numpy() for name in top_terms.column_names}


def _fit_working_set(
    features: WordFeatures,
    working_set: np.ndarray,
    penalty: float,
    solver_tol: float,
    max_iterations: int,
) -> SparseWeights:
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, tol=solver_tol, maxIter=max_iterations
    )
    fitted = lasso.fit(materialize(to_ml_rows(features.training_vectors, working_set)))
    if fitted.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"at penalty {penalty:.3g}, {max_iterations} iterations were too few"
        )
    return SparseWeights.of(fitted, working_set)


def _with_weights(
    slopes: DataFrame, weights: SparseWeights, working_set: np.ndarray
) -> DataFrame:
    lookup = pa.table(
        {
            "term_id": working_set,
            "weight": lookup_term_values(*weights[:2], working_set),
        }
    )
    return slopes.join(
        broadcast(slopes.sparkSession.createDataFrame(lookup)), "term_id", "left"
    )


def _compute_lower_bound(
    features: WordFeatures,
    weights: SparseWeights,
    penalty: float,
    residuals: _Residuals,
    target: float,
) -> float:
    """Trim the residuals until the dual lower bound reaches `target` or no longer can."""
    trims = []
    while True:
        top_terms = _select_steepest_terms(
            residuals.slopes, _TRIMMED_SLOPE * penalty, weights
        )
        # Entropy is concave, so scaling all residuals down lowers it at most proportionally.
        bound = (
            residuals.entropy
            * min(residuals.balance)
            * penalty
            / top_terms["slope"].max(initial=penalty)
        )
        if bound >= target or residuals.entropy < target or len(trims) == _MAX_TRIMS:
            return float(bound)
        class_sums = top_terms["on_true"], top_terms["on_false"]
        excess = np.subtract(*class_sums) * (
            1 - _TRIMMED_SLOPE * penalty / top_terms["slope"]
        )
        trims.append(
            _Trim(
                residuals.balance,
                top_terms["term_id"],
                excess / np.maximum(*class_sums),
            )
        )
        residuals = _compute_residuals(features, weights, trims)


def _compute_residuals(
    features: WordFeatures, weights: SparseWeights, trims: Sequence[_Trim]
) -> _Residuals:
    schema = ", ".join(["term_id long", *(f"{name} double" for name in _SUM_COLUMNS)])
    summarize = partial(_residual_sums, *weights, trims)
    n = features.sizes.n_train
    sums = partial_sums(features.training_vectors, summarize, schema)
    sums = materialize(sum_by_key(sums, ["term_id"]))
    totals = sums.filter(sums.term_id == _ALL_ROWS_ID).collect()[0]
    min_class_sum = min(totals.on_true, totals.on_false)
    class_scales = {
        name: min_class_sum / totals[name] for name in ("on_true", "on_false")
    }

    variance = (sums.squares - sums.total * (sums.total / n)) / (n - 1)
    class_sums = [
        (factor * sums[name]).alias(name) for name, factor in class_scales.items()
    ]
    term_stats = sums.filter(variance > 0).select(
        "term_id", sqrt(variance).alias("spread"), *class_sums
    )
    slopes = term_stats.withColumn(
        "slope", expr(f"abs(on_true - on_false) / ({n} * spread)")
    )
    return _Residuals(
        totals.loss / n, totals.entropy / n, tuple(class_scales.values()), slopes
    )


def _residual_sums(
    weighted: np.ndarray,
    values: np.ndarray,
    intercept: float,
    trims: Sequence[_Trim],
    block: pa.RecordBatch,
) -> pa.RecordBatch:
    labels = np.asarray(block["label"])
    rows, term_ids, counts = flatten_vectors(block["term_ids"], block["counts"])
    distinct_ids, columns = factorize_keys(term_ids)
    margins = intercept + np.bincount(
        rows, counts * lookup_term_values(weighted, values, distinct_ids)[columns]
    )
    losses = np.logaddexp(0, np.where(labels, -margins, margins))
    residuals = -np.expm1(-losses)
    for class_scales, trimmed_ids, shrinkage in trims:
        cell_shrinkage = lookup_term_values(trimmed_ids, shrinkage, distinct_ids)[
            columns
        ]
        row_shrinkage = np.zeros(len(block))
        np.maximum.at(
            row_shrinkage, rows, np.where(labels[rows], cell_shrinkage, -cell_shrinkage)
        )
        residuals *= np.where(labels, *class_scales) * (1 - row_shrinkage)

    entropy = -sum(
        prob @ np.log(prob + (prob == 0)) for prob in (residuals, 1 - residuals)
    )
    by_class = residuals * labels, residuals * ~labels
    by_cell = [
        *(array[rows] for array in by_class),
        1.0,
        counts.astype(float),
        0.0,
        0.0,
    ]
    block_totals = [*(array.sum() for array in by_class), 0, 0, losses.sum(), entropy]
    sums = [
        np.append(np.bincount(columns, counts * a), b)
        for a, b in zip(by_cell, block_totals)
    ]
    return pa.record_batch(
        [np.append(distinct_ids, _ALL_ROWS_ID), *sums], ["term_id", *_SUM_COLUMNS]
    )
