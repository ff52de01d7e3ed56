"""Binary multinomial Naive Bayes. The model is a table of counts, fitted in one aggregation."""

import math
from typing import Any, Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, lit, log, try_divide

from penprint.functions.preparation import TextPreprocessor
from penprint.models.base import SCORE_TIE
from penprint.models.linear import AdditiveModel
from penprint.operators.ranking import union_with_labels, top_rows
from penprint.operators.term_table import TermTable
from penprint.sources.workspace import materialize

SMOOTHING = 1.0


def count_terms_by_class(
    documents: DataFrame, preparation: TextPreprocessor
) -> DataFrame:
    """Count each term by `label` as n_true and n_false, weighting each document by its `sign`."""
    terms = documents.select(
        "label", "sign", explode(preparation.terms()).alias("term")
    )
    return terms.groupBy("term").agg(
        expr("sum(if(label, sign, 0)) AS n_true"),
        expr("sum(if(NOT label, sign, 0)) AS n_false"),
    )


class NaiveBayes(AdditiveModel):
    """Naive Bayes over a materialized table of (term, n_true, n_false).

    The margin is the posterior log-odds of the true class.
    """

    kind = "naive_bayes"
    threshold = SCORE_TIE

    def __init__(
        self,
        preparation: TextPreprocessor,
        counts: DataFrame,
        smoothing: float = SMOOTHING,
        intercept: float = 0.0,
    ):
        self.preparation = preparation
        observed_counts = counts.selectExpr("*", "n_true + n_false AS n").filter(
            "n > 0"
        )
        self.counts = TermTable(observed_counts, summed=["n_true", "n_false"])
        self.smoothing = smoothing
        self.intercept = intercept

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        preparation: TextPreprocessor,
        smoothing: float = SMOOTHING,
        prior: Literal["uniform", "documents"] = "uniform",
    ) -> Self:
        """Fit to (text, label). The prior is uniform, or each class's share of the documents."""
        if prior not in ("uniform", "documents"):
            raise ValueError(f"prior must be 'uniform' or 'documents': {prior!r}")
        log_odds = 0.0
        if prior == "documents":
            label = col("label")
            n_true, n_false = documents.agg(count_if(label), count_if(~label)).first()
            if not (n_true and n_false):
                raise ValueError("a prior by documents needs documents of both classes")
            log_odds = math.log(n_true / n_false)
        counts = materialize(
            count_terms_by_class(documents.withColumn("sign", lit(1)), preparation)
        )
        return cls(preparation, counts, smoothing, log_odds)

    def _mass(self, count_col: str) -> Column:
        totals = self.counts.totals
        return lit(totals[count_col] + self.smoothing * totals.n_terms)

    def _given(self, count_col: str) -> Column:
        return try_divide(col(count_col) + self.smoothing, self._mass(count_col))

    def likelihoods(self) -> DataFrame:
        """Return every term with its counts and its smoothed probability in each class."""
        return self.counts.rows.select(
            "term",
            "n_true",
            "n_false",
            self._given("n_true").alias("p_given_true"),
            self._given("n_false").alias("p_given_false"),
        )

    def telling_terms(self, k: int) -> DataFrame:
        """Return the top `k` terms by likelihood_ratio for each `label`."""

        def get_top_terms(class_col: str, other_col: str) -> DataFrame:
            odds = (col(class_col) + self.smoothing) / (col(other_col) + self.smoothing)
            ratio = odds * try_divide(self._mass(other_col), self._mass(class_col))
            top_df = top_rows(self.counts.rows, [odds.desc(), "term"], k)
            return top_df.select(
                "rank", "term", "n_true", "n_false", ratio.alias("likelihood_ratio")
            )

        return union_with_labels(
            "label",
            {
                True: get_top_terms("n_true", "n_false"),
                False: get_top_terms("n_false", "n_true"),
            },
        )

    @property
    def is_broadcast(self) -> bool:
        return self.counts.fits_broadcast()

    def weigh(self, terms: DataFrame) -> DataFrame:
        weight = log(self._given("n_true") / self._given("n_false"))
        return self.counts.attach(terms, weight.alias("weight"))

    def contents(self) -> tuple[DataFrame, dict[str, Any]]:
        parameters = {"smoothing": self.smoothing, "intercept": self.intercept}
        return self.counts.rows.drop("n"), parameters
