"""Numeric expressions for scoring."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, log1p, rint, when

MIN_PROBABILITY = 1e-300


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability, returning 0 when it is too small to represent precisely."""
    probability = 1.0 / (1.0 + exp(-log_odds))
    return when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def logistic_loss(label: Column, log_odds: Column) -> Column:
    """Compute the negative log-likelihood (natural log) of the label given the log-odds."""
    neg_margin = when(label, -log_odds).otherwise(log_odds)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def stable_sum(value: Column, divisor: Column | int = 1) -> Column:
    """Compute an order-independent sum of moderate-magnitude doubles, or 0 if all are null.

    Each value is split into coarse and fine fixed-point parts, both of which sum without rounding
    error. Identical texts therefore get identical scores regardless of row order after a shuffle.
    Summing n copies of a text with n as `divisor` gives exactly the sum for a single copy.
    """
    coarse = rint(value * 2.0**24) / 2.0**24
    fine = rint((value - coarse) * 2.0**52) / 2.0**52
    return coalesce(F.sum(coarse) / divisor + F.sum(fine) / divisor, lit(0.0))


def grouped_stable_sum(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Compute `stable_sum` in NumPy within a task, for each group id from 0 to `n_groups` - 1."""
    coarse = np.rint(values * 2.0**24) / 2.0**24
    fine = np.rint((values - coarse) * 2.0**52) / 2.0**52
    return sum((np.bincount(group_ids, part, n_groups) for part in (coarse, fine)), 0.0)


def total(count_col: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(count_col), lit(0))
