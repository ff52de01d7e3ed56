"""Models whose margin is an intercept plus a weight for every occurrence of a term."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    nvl,
    posexplode_outer,
)

from penprint.functions.numeric import stable_sum
from penprint.functions.preparation import TextPreprocessor
from penprint.models.base import (
    Classifier,
    Combiner,
    with_aggregation_key,
    other_columns,
    expand_duplicates,
)
from penprint.models.features import VECTOR_COLUMNS, WordFeatures, explode_vectors
from penprint.models.passes import flatten_vectors, lookup_term_values
from penprint.operators.term_blocks import sum_weights
from penprint.operators.term_table import TermTable

INTERCEPT_NAME = "(intercept)"


def occurrences(
    documents: DataFrame, preparation: TextPreprocessor, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode documents into one row per `term`. A document without terms yields one null term."""
    return documents.select(
        *keep_columns, explode_outer(preparation.terms()).alias("term")
    )


class AdditiveModel(Classifier):
    """Scores by joining terms to a table of weights, so the vocabulary can have any size."""

    intercept: float

    @property
    @abstractmethod
    def is_broadcast(self) -> bool:
        """Whether the weights are small enough to broadcast, so that `weigh` needs no shuffle."""

    @abstractmethod
    def weigh(self, terms: DataFrame) -> DataFrame:
        """Add the `weight` of each row's `term`, or null for out-of-vocabulary terms."""

    def _margins(self, documents: DataFrame) -> DataFrame:
        """Compute each document's margin and n_known, its count of in-vocabulary occurrences."""
        if not self.is_broadcast:
            sums_df = sum_weights(documents, self.preparation.terms(), self.weigh)
            return sums_df.withColumn("margin", col("total") + self.intercept).drop(
                "total"
            )
        keyed_df = with_aggregation_key(documents)
        terms = posexplode_outer(self.preparation.terms()).alias("pos", "term")
        weighted_df = self.weigh(keyed_df.select(*other_columns(keyed_df), terms))
        n_copies = count_if(nvl("pos", lit(0)) == 0)
        sums_df = weighted_df.groupBy(*other_columns(keyed_df)).agg(
            n_copies.alias("n_copies"),
            (count("weight") / n_copies).cast("long").alias("n_known"),
            (stable_sum(col("weight"), n_copies) + self.intercept).alias("margin"),
        )
        return expand_duplicates(sums_df)

    def term_inputs(self, terms: DataFrame) -> DataFrame:
        weighted_df = self.weigh(terms).filter(col("weight") != 0)
        return weighted_df.withColumnRenamed("weight", "value").withColumn(
            "slot", lit(0)
        )

    def combiner(self) -> Combiner:
        intercept = self.intercept
        return lambda inputs, n_texts: intercept + inputs.get(0, np.zeros(n_texts))


class LinearModel(AdditiveModel):
    """A fitted lasso or support vector machine, stored as a table of (term, term_id, n, weight)."""

    kind = "linear"

    def __init__(
        self, preparation: TextPreprocessor, weights: DataFrame, intercept: float
    ):
        self.preparation = preparation
        self.weights = TermTable(weights)
        self.intercept = intercept

    @property
    def is_broadcast(self) -> bool:
        return self.weights.fits_broadcast()

    def weigh(self, terms: DataFrame) -> DataFrame:
        return self.weights.attach(terms, "weight")

    def predict_vectors(self, vectors: DataFrame) -> DataFrame:
        """Like `predict`, but for vectors from the feature set that the model was fitted to."""
        weights_by_id = TermTable(self.weights.rows.withColumn("term", col("term_id")))
        weighted_df = weights_by_id.attach(
            explode_vectors(vectors).withColumnRenamed("term_id", "term"), "weight"
        )
        margin = (stable_sum(col("n") * col("weight")) + self.intercept).alias("margin")
        return self.decide(
            weighted_df.groupBy(*vectors.drop(*VECTOR_COLUMNS).columns).agg(margin)
        )

    def coefficients(self) -> DataFrame:
        """Return the `weight` of every `term`, plus one row for the intercept."""
        weights_df = self.weights.rows.select("term", "weight")
        single_row_df = weights_df.sparkSession.range(1, numPartitions=1)
        return weights_df.union(
            single_row_df.select(lit(INTERCEPT_NAME), lit(self.intercept))
        )

    def contents(self) -> tuple[DataFrame, dict[str, Any]]:
        return self.weights.rows, {"intercept": self.intercept}


class SparseWeights(NamedTuple):
    """A sparse weight vector (sorted `term_ids` and their `values`) and an intercept."""

    term_ids: np.ndarray
    values: np.ndarray
    intercept: float

    @classmethod
    def empty(cls, intercept: float) -> Self:
        """Create intercept-only weights."""
        return cls(np.zeros(0, np.int64), np.zeros(0), float(intercept))

    @classmethod
    def of(
        cls, model: LinearSVCModel | LogisticRegressionModel, term_ids: np.ndarray
    ) -> Self:
        """Extract the non-zero weights from an MLlib model fitted to `term_ids`."""
        values = model.coefficients.toArray()
        return cls(term_ids[values != 0], values[values != 0], model.intercept)

    def towards(self, other: Self, fraction: float) -> Self:
        """Linearly interpolate from these weights to `other` by `fraction`."""
        term_ids, indices = np.unique(
            np.append(self.term_ids, other.term_ids), return_inverse=True
        )
        values = np.bincount(
            indices, np.append((1 - fraction) * self.values, fraction * other.values)
        )
        return type(self)(
            term_ids,
            values,
            (1 - fraction) * self.intercept + fraction * other.intercept,
        )

    def to_model(self, features: WordFeatures) -> LinearModel:
        """Build a model over the full vocabulary for saving, scoring or explaining."""
        table = pa.table(
            {"term_id": self.term_ids, "weight": self.values.astype(float)}
        )
        weights_df = features.with_weights(
            features.vectors.sparkSession.createDataFrame(table)
        )
        return LinearModel(features.preparation, weights_df, self.intercept)


def sparse_margins(models: Sequence[SparseWeights]) -> Column:
    """Compute each model's margin from a row's term_ids and counts, without a shuffle."""
    model_tuples = [tuple(model) for model in models]

    @arrow_udf("array<double>")
    def margins(vectors: pa.Array, counts: pa.Array) -> pa.Array:
        rows, term_ids, counts = flatten_vectors(vectors, counts)
        unique_term_ids, columns = np.unique(term_ids, return_inverse=True)
        result = np.empty((len(vectors), len(model_tuples)))
        for i, (model_term_ids, values, intercept) in enumerate(model_tuples):
            weights = lookup_term_values(model_term_ids, values, unique_term_ids)
            result[:, i] = intercept + np.bincount(
                rows, counts * weights[columns], len(result)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1) * len(model_tuples), result.ravel()
        )

    return margins(*VECTOR_COLUMNS)
