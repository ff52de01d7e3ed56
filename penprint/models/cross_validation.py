"""Cross-validation of Naive Bayes.

The models for all folds are stored as columns of one count table, so the texts are read once to
fit and once to score, regardless of the number of folds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, log, try_divide, when

from penprint.functions.arrays import literal_array
from penprint.functions.numeric import stable_sum
from penprint.functions.preparation import TextPreprocessor
from penprint.models.base import SCORE_TIE, other_columns
from penprint.models.bayes import SMOOTHING
from penprint.models.evaluation import evaluate
from penprint.models.linear import occurrences
from penprint.operators.frequencies import term_counts
from penprint.operators.term_table import TermTable
from penprint.sources.workspace import materialize


def _fit_all_folds(
    documents: DataFrame, preparation: TextPreprocessor, folds: range
) -> TermTable:
    """Count each term outside fold k as true_k and false_k. known_k flags any such occurrence."""
    agg_exprs = {}
    for k in folds:
        agg_exprs[f"true_{k}"] = f"sum(if(fold != {k} AND label, n, 0))"
        agg_exprs[f"false_{k}"] = f"sum(if(fold != {k} AND NOT label, n, 0))"
        agg_exprs[f"known_{k}"] = f"max(int(fold != {k}))"
    counts = (
        term_counts(documents, preparation, ["fold", "label"])
        .groupBy("term")
        .agg(
            F.sum("n").alias("n"),
            *[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()],
        )
    )
    return TermTable(materialize(counts), summed=list(agg_exprs))


def _fold_weight(models: TermTable, k: int) -> Column:
    def likelihood(count_col: str) -> Column:
        smoothed_total = (
            models.totals[count_col] + SMOOTHING * models.totals[f"known_{k}"]
        )
        return try_divide(col(count_col) + SMOOTHING, lit(smoothed_total))

    weight = log(likelihood(f"true_{k}") / likelihood(f"false_{k}"))
    return when(col(f"known_{k}") == 1, weight).alias(f"weight_{k}")


def cross_validate(
    documents: DataFrame, preparation: TextPreprocessor, n_folds: int
) -> DataFrame:
    """Evaluate each `fold` with a model fitted on the other folds, adding n_train and n_terms."""
    documents = materialize(documents)
    folds = range(1, n_folds + 1)
    group_cols = other_columns(documents)
    models = _fit_all_folds(documents, preparation, folds)
    out_of_fold_weight = coalesce(
        *[when(col("fold") == k, col(f"weight_{k}")) for k in folds]
    )
    terms = occurrences(documents, preparation, group_cols)
    predictions = (
        models.attach(
            terms, *[_fold_weight(models, k) for k in folds], together=group_cols
        )
        .groupBy(*group_cols)
        .agg((stable_sum(out_of_fold_weight) > SCORE_TIE).alias("predict_label"))
    )
    n_terms = literal_array([models.totals[f"known_{k}"] for k in folds], "long")
    size_cols = {
        "n_train": documents.agg(count("*")).scalar() - col("n_test"),
        "n_terms": n_terms[col("fold") - 1],
    }
    return evaluate(predictions, ["fold"]).withColumns(size_cols)
