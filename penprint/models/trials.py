"""Compare text preprocessors with Naive Bayes, using one pass to fit and one to score.

The models of all trials share one table, in which each term is prefixed with its trial name.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    lit,
    log,
)

from penprint.functions.numeric import stable_sum
from penprint.functions.preparation import TextPreprocessor
from penprint.models.base import SCORE_TIE
from penprint.models.bayes import SMOOTHING
from penprint.models.evaluation import evaluate
from penprint.operators.matrix import apply_preparations
from penprint.operators.ranking import fill_missing_names
from penprint.operators.term_table import TermTable
from penprint.sources.workspace import materialize


def compare_preparations(
    documents: DataFrame,
    key: str,
    preprocessors: Mapping[str, TextPreprocessor],
    filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return n_terms, n_test, n_correct and accuracy per `trial`, given a train/test split.

    A trial named in `filters` uses only the documents that match its condition.
    """
    label, trial = col("label"), col("trial")
    preprocessed = apply_preparations(documents, preprocessors, "trial")
    for name, condition in (filters or {}).items():
        preprocessed = preprocessed.filter((trial != name) | condition)
    terms = preprocessed.select(
        key, "is_train", label, trial, explode_outer("terms").alias("term")
    )
    terms = terms.withColumn("term", concat(trial, lit(" "), "term"))

    counts = materialize(
        terms.filter(col("is_train") & col("term").isNotNull())
        .groupBy(trial, "term")
        .agg(count("*").alias("n"), count_if(label).alias("n_true"))
    )
    smoothed_true = col("n_true") + SMOOTHING
    smoothed_false = col("n") - col("n_true") + SMOOTHING
    trial_stats = materialize(
        counts.groupBy(trial).agg(
            count("*").alias("n_terms"),
            (F.sum(smoothed_false) / F.sum(smoothed_true)).alias("mass_ratio"),
        )
    )
    models = TermTable(counts.join(broadcast(trial_stats), "trial"))
    weight = log(smoothed_true / smoothed_false * col("mass_ratio")).alias("weight")
    predictions = (
        models.attach(terms.filter(~col("is_train")), weight)
        .groupBy(key, trial, label)
        .agg((stable_sum(col("weight")) > SCORE_TIE).alias("predict_label"))
    )
    report = fill_missing_names(
        evaluate(predictions, ["trial"]), "trial", preprocessors
    )
    count_columns = ["n_terms", "n_test", "n_correct"]
    summary = report.join(broadcast(trial_stats), "trial", "left").fillna(
        0, count_columns
    )
    return summary.select("trial", *count_columns, "accuracy")
