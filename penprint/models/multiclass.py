"""Multinomial Naive Bayes with uniform priors over any number of classes.

Most terms occur in few classes, so only non-zero counts are stored. A class's score is a baseline,
which assumes it contains none of a document's in-vocabulary terms, plus a bonus for each one it
does contain. The baseline depends only on class size, so classes with no matching terms are
handled in groups of equal size and never enumerated.
"""

from functools import cached_property
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    expm1,
    expr,
    lit,
    log,
    nvl,
    posexplode_outer,
    to_json,
    when,
)

from penprint.functions.arrays import count_terms, literal_array
from penprint.functions.numeric import stable_sum, total
from penprint.functions.preparation import TextPreprocessor
from penprint.models.base import (
    SCORE_TIE,
    Inputs,
    Responder,
    TextModel,
    with_aggregation_key,
    other_columns,
    score_with_safe_column_names,
    expand_duplicates,
)
from penprint.models.bayes import SMOOTHING
from penprint.models.linear import occurrences
from penprint.operators.numbering import number_rows
from penprint.operators.term_table import TermTable
from penprint.sources.workspace import materialize

# Sentinel class index with a bonus of 1 per term, used to count a document's in-vocabulary terms.
_KNOWN = -1


def most_frequent_values(documents: DataFrame, column: str, k: int) -> list:
    """Return the top `k` non-null values of a column, by descending document count."""
    counts_df = documents.select(column).dropna().groupBy(column).count()
    return [row[column] for row in counts_df.orderBy(desc("count"), column).take(k)]


class _ClassSizeLevels(NamedTuple):
    """Distinct class sizes in ascending order. For n terms there are fewer than sqrt(2n) + 1."""

    sizes: np.ndarray
    n_classes: np.ndarray
    first_places: np.ndarray
    floors: np.ndarray


class MulticlassBayes(TextModel):
    """A Naive Bayes model stored as one table with a row per class, term and (term, class) pair.

    Class rows hold the label, its index in sorted order (`place`) and the `size` in terms.
    (term, class) rows hold the `count`. `n` is a term's frequency, divided evenly among its rows.
    """

    kind = "multiclass_bayes"

    def __init__(self, preparation: TextPreprocessor, rows: DataFrame):
        self.preparation = preparation
        self.classes = rows.filter("term IS NULL").select("label", "place", "size")
        self._rows = rows
        bonus = expr(f"if(place = {_KNOWN}, 1D, log1p(count / {SMOOTHING}D))")
        self._terms = TermTable(
            rows.filter("term IS NOT NULL").withColumn("bonus", bonus)
        )

    @classmethod
    def fit(cls, documents: DataFrame, preparation: TextPreprocessor) -> Self:
        """Fit to (text, label) rows. Every label becomes a class, even if all its texts are null."""
        terms_df = occurrences(
            documents.filter("label IS NOT NULL"), preparation, ["label"]
        )
        counts_df = materialize(
            terms_df.groupBy("label", "term").agg(count("term").alias("count"))
        )
        sizes_df = counts_df.groupBy("label").agg(total("count").alias("size"))
        classes_df = number_rows(sizes_df, ["label"], "place", start=0)

        counts_df = counts_df.filter("term IS NOT NULL")
        vocabulary_df = counts_df.groupBy("term").agg(
            expr("sum(count) div (count(*) + 1) AS n")
        )
        term_class_df = (
            counts_df.join(classes_df, "label")
            .drop("label")
            .join(vocabulary_df, "term")
        )
        sentinel_df = vocabulary_df.withColumn("place", lit(_KNOWN))
        model_df = term_class_df.unionByName(sentinel_df, True).unionByName(
            classes_df, True
        )
        return cls(preparation, materialize(model_df))

    @cached_property
    def _n_terms(self) -> int:
        return max(self._rows.filter(col("place") == _KNOWN).count(), 1)

    @cached_property
    def _levels(self) -> _ClassSizeLevels:
        size_stats_df = self.classes.groupBy("size").agg(count("*"), F.min("place"))
        sizes, *rest = (
            column.to_numpy()
            for column in size_stats_df.toArrow().sort_by("size").columns
        )
        return _ClassSizeLevels(
            sizes, *rest, floors=-np.log(sizes / SMOOTHING + self._n_terms)
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with predict_label and its `probability`. Empty if there are no classes."""
        return score_with_safe_column_names(self._predict, documents)

    def _predict(self, documents: DataFrame) -> DataFrame:
        keyed_df = with_aggregation_key(documents)
        key_columns = other_columns(keyed_df)
        term_counts = count_terms(self.preparation.terms())
        terms_df = keyed_df.select(*key_columns, posexplode_outer(term_counts)).select(
            *key_columns, "pos", "col.*"
        )
        # Windows sort by their partition keys and maps are not orderable, so convert maps to JSON.
        dtypes = dict(keyed_df.dtypes)
        document_window = Window.partitionBy(
            *(to_json(k) if "map<" in dtypes[k] else k for k in key_columns)
        )
        sums_df = (
            self._terms.attach(terms_df, "place", "size", "bonus", together=["_copies"])
            .groupBy(
                *key_columns, coalesce("place", lit(_KNOWN)).alias("place"), "size"
            )
            .agg(
                stable_sum(col("n") * col("bonus")).alias("bonus"),
                count_if(nvl("pos", lit(0)) == 0).alias("n_copies"),
            )
            .withColumn("n_copies", F.max("n_copies").over(document_window))
            .withColumn("bonus", col("bonus") / col("n_copies"))
        )
        n_known = F.max(when(col("place") == _KNOWN, col("bonus"))).over(
            document_window
        )
        candidates_df = self._candidates(sums_df.withColumn("n_known", n_known))
        relative_score = col("score") - F.max("score").over(document_window)
        predictions_df = (
            candidates_df.withColumn("lead", relative_score)
            .groupBy(*key_columns, "n_copies")
            .agg(
                expr(
                    f"min(if(lead >= -{SCORE_TIE}, struct(place, lead), NULL)) AS winner"
                ),
                stable_sum(col("share") * exp("lead")).alias("evidence"),
            )
            .selectExpr(
                "*", "winner.place", "exp(winner.lead) / evidence AS probability"
            )
        )
        labels_df = self.classes.select("place", col("label").alias("predict_label"))
        labelled_df = predictions_df.join(labels_df, "place")
        return expand_duplicates(
            labelled_df.select(*key_columns, "n_copies", "predict_label", "probability")
        )

    def _candidates(self, sums_df: DataFrame) -> DataFrame:
        """Score each class with matching terms, using the sentinel row to represent all baselines.

        `share` times a candidate's likelihood is its contribution to the total over all classes.
        """
        _, n_classes, class_indices, baselines = (
            array.tolist() for array in self._levels
        )
        max_baseline = max(baselines, default=0.0)
        n_known = col("n_known")
        level_stats = zip(n_classes, class_indices, baselines)
        levels = literal_array(
            (
                {"n": n, "place": index, "gap": max_baseline - baseline}
                for n, index, baseline in level_stats
            ),
            "struct<n: long, place: long, gap: double>",
        )
        tied_levels = F.filter(levels, lambda level: n_known * level.gap <= SCORE_TIE)
        baseline_columns = {
            "place": array_min(tied_levels["place"]),
            "score": n_known * max_baseline,
            "share": aggregate(
                levels,
                lit(0.0),
                lambda acc, level: acc + level.n * exp(-n_known * level.gap),
            ),
        }
        class_columns = {
            "place": col("place"),
            "score": col("bonus")
            - n_known * log(col("size") / SMOOTHING + self._n_terms),
            "share": -expm1(-col("bonus")),
        }
        is_baseline = col("place") == _KNOWN
        columns = {
            k: when(is_baseline, baseline_columns[k]).otherwise(class_columns[k])
            for k in class_columns
        }
        return sums_df.withColumns(columns)

    def term_inputs(self, terms: DataFrame) -> DataFrame:
        """Look up each term's bonuses, with a slot that encodes the class index and size level."""
        sizes = self._levels.sizes.tolist()
        level = array_position(literal_array(sizes, "long"), col("size")) - 1
        slot = coalesce(col("place") * len(sizes) + level, lit(_KNOWN))
        inputs_df = self._terms.attach(
            terms, slot.alias("slot"), col("bonus").alias("value")
        )
        return inputs_df.filter("value IS NOT NULL")

    def responder(self) -> Responder:
        _, n_classes, first_class_indices, baselines = self._levels
        if not len(baselines):
            raise ValueError(
                "a model without classes predicts nothing that could be explained"
            )

        def score_inputs(inputs: Inputs, n_texts: int) -> tuple[int, np.ndarray]:
            matched_slots = np.array(
                [slot for slot in inputs if slot != _KNOWN], np.int64
            )
            class_indices = np.append(
                matched_slots // len(baselines), first_class_indices
            )
            levels = np.append(
                matched_slots % len(baselines), np.arange(len(baselines))
            )
            bonuses = np.array([inputs[slot] for slot in matched_slots]).reshape(
                -1, n_texts
            )
            scores = np.outer(baselines[levels], inputs.get(_KNOWN, np.zeros(n_texts)))
            scores[: len(matched_slots)] += bonuses
            likelihoods = np.exp(scores - scores.max(axis=0))
            evidence = n_classes @ likelihoods[len(matched_slots) :]
            evidence -= (np.expm1(-bonuses) * likelihoods[: len(matched_slots)]).sum(
                axis=0
            )
            predicted_class = class_indices[
                scores[:, 0] >= scores[:, 0].max() - SCORE_TIE
            ].min()
            return (
                int(predicted_class),
                likelihoods[np.argmax(class_indices == predicted_class)] / evidence,
            )

        return score_inputs

    def name_classes(self, rows: DataFrame) -> DataFrame:
        labels_df = self.classes.select("place", "label")
        return (
            rows.withColumnRenamed("label", "place")
            .join(labels_df, "place")
            .select(rows.columns)
        )

    def contents(self) -> tuple[DataFrame, dict[str, Any]]:
        return self._rows, {}
