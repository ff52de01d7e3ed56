"""Metrics comparing predict_label with the true `label`, and helpers for inspecting predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from penprint.functions.numeric import total
from penprint.operators.numbering import running_totals
from penprint.operators.ranking import top_per_group
from penprint.sources.workspace import materialize

_METRICS = {
    "n_test": "count(*)",
    "true_pos": "count_if(label AND predict_label)",
    "true_neg": "count_if(NOT label AND NOT predict_label)",
    "false_pos": "count_if(NOT label AND predict_label)",
    "false_neg": "count_if(label AND NOT predict_label)",
    "n_correct": "count_if(label = predict_label)",
    "accuracy": "try_divide(count_if(label = predict_label), count(*))",
    "majority_share": "try_divide(greatest(count_if(label), count_if(NOT label)), count(*))",
}
_CONFIDENCE_DECIMALS = 6


def evaluate(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, n_correct, accuracy and majority_share, overall or per group."""
    metrics = [expr(f"{sql} AS {name}") for name, sql in _METRICS.items()]
    return predictions.groupBy(*group_cols).agg(*metrics)


def threshold_curve(margins: DataFrame, decimals: int = 3) -> DataFrame:
    """Compute precision, recall and accuracy at each rounded `margin` threshold (inclusive)."""
    # Adding zero normalizes -0.0 to 0.0.
    threshold = (F.round("margin", decimals) + 0.0).alias("threshold")
    count_exprs = [
        expr("count_if(label) AS n_true"),
        expr("count_if(NOT label) AS n_false"),
    ]
    threshold_counts = materialize(margins.groupBy(threshold).agg(*count_exprs))
    n_true, n_false = threshold_counts.agg(total("n_true"), total("n_false")).first()
    increments = {
        "rank": lit(1),
        "true_pos": col("n_true"),
        "false_pos": col("n_false"),
    }
    return running_totals(threshold_counts, [desc("threshold")], increments).selectExpr(
        "rank",
        "threshold",
        "true_pos",
        "false_pos",
        "true_pos / (true_pos + false_pos) AS precision",
        f"try_divide(true_pos, {n_true}) AS recall",
        f"try_divide(false_pos, {n_false}) AS false_pos_rate",
        f"try_divide(true_pos + {n_false} - false_pos, {n_true + n_false}) AS accuracy",
    )


def correct_predictions(predictions: DataFrame) -> DataFrame:
    """Return the correctly classified rows."""
    return predictions.filter(col("label") == col("predict_label"))


def first_correct_predictions(predictions: DataFrame, key: str, k: int) -> DataFrame:
    """Return the first `k` correctly classified rows, ordered by `key`."""
    return correct_predictions(predictions).orderBy(key).limit(k)


def most_confident_errors(predictions: DataFrame, key: str, k: int) -> DataFrame:
    """Return the `k` false positives and `k` false negatives with the largest absolute margin."""
    errors = predictions.filter(col("label") != col("predict_label"))
    confidence = F.round(F.abs("margin"), _CONFIDENCE_DECIMALS)
    return top_per_group(errors, ["label"], [confidence.desc(), key], k)
