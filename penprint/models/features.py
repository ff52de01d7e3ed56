"""Word-count vectors: the common input of the lasso, tree and support vector models."""

import copy
import threading
from fractions import Fraction
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    sort_array,
)

from penprint.functions.arrays import run_lengths
from penprint.functions.preparation import TextPreprocessor
from penprint.operators import frequencies, matrix
from penprint.operators.splits import TRAIN_SHARE, random_split
from penprint.sources.workspace import materialize, scratch_tables

VECTOR_COLUMNS = ["term_ids", "counts"]

_MIN_TASKS = 4
_MIN_CELLS_PER_TASK = 100_000
_MAX_CELLS_PER_TASK = 20_000_000
# The `type` that marks an MLlib vector as sparse.
_SPARSE = 0


class EmptyClassError(ValueError):
    """Raised when one of the two classes has no training documents."""


class _IdentityPreparation(TextPreprocessor):
    """A no-op preprocessor for text that is already tokenized into an array of terms."""

    def terms(self, text: Column | str = "text") -> Column:
        return col(text) if isinstance(text, str) else text


class WordFeatures:
    """Materialized sparse vectors over one vocabulary, for documents (key, is_train, label, text).

    `vocabulary` has term, its training count n, and term_id, assigned by descending frequency. It
    holds the terms in both the training and test sets, or all training terms if not `shared_only`.
    `vectors` has the key, is_train, label, the ascending term_ids and their counts.
    Documents with no vocabulary terms are dropped.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: str,
        preparation: TextPreprocessor,
        shared_only: bool = True,
    ):
        self.key = key
        self.preparation = preparation
        doc_cols = [key, "is_train", "label"]
        spark = documents.sparkSession
        with scratch_tables(spark, "terms", release_shuffles=False) as store:
            # Tokenizing costs far more than reading the terms back, and they are needed twice.
            tokenized = store(
                documents.select(*doc_cols, preparation.terms().alias("text"))
            )
            if shared_only:
                terms = matrix.shared_terms(tokenized, _IdentityPreparation())
            else:
                terms = frequencies.term_counts(
                    tokenized.filter("is_train"), _IdentityPreparation()
                )
            self.vocabulary = matrix.assign_term_ids(terms)
            occurrences = tokenized.select(*doc_cols, explode("text").alias("term"))
            indexed = matrix.align(occurrences, self.vocabulary).cells
            bags = indexed.groupBy(*doc_cols).agg(
                sort_array(collect_list("term_id")).alias("bag")
            )
            term_ids = array_distinct("bag")
            counts = run_lengths(col("bag"))
            vectors = bags.select(
                *doc_cols, term_ids.alias("term_ids"), counts.alias("counts")
            )
            self._hold(materialize(vectors))

    def _hold(self, vectors: DataFrame) -> None:
        self.vectors = vectors
        self._training, self._storing = None, threading.Lock()
        vars(self).pop("sizes", None)

    def for_validation(self, train_fraction: Fraction | float = TRAIN_SHARE) -> Self:
        """Return a copy with only the training set, re-split into training and validation sets."""
        features = copy.copy(self)
        features._hold(
            random_split(self.vectors.filter("is_train"), self.key, train_fraction)
        )
        return features

    @cached_property
    def sizes(self) -> Row:
        """n_features, n_test, n_train, and the training set's n_true, n_cells and n_occurrences."""
        return self.vectors.selectExpr(
            "coalesce(max(array_max(term_ids)) + 1, 0) AS n_features",
            "count_if(NOT is_train) AS n_test",
            "count_if(is_train) AS n_train",
            "count_if(is_train AND label) AS n_true",
            "coalesce(sum(if(is_train, size(term_ids), 0)), 0) AS n_cells",
            "sum(if(is_train, aggregate(counts, 0L, (a, b) -> a + b), 0)) AS n_occurrences",
        ).first()

    def require_both_classes(self) -> None:
        """Raise `EmptyClassError` unless each class has a training document."""
        if not 0 < self.sizes.n_true < self.sizes.n_train:
            raise EmptyClassError("training needs documents of both classes")

    @property
    def prior_log_odds(self) -> float:
        """The training set's log-odds of true, which is the margin of an intercept-only model."""
        self.require_both_classes()
        return float(
            np.log(self.sizes.n_true / (self.sizes.n_train - self.sizes.n_true))
        )

    @property
    def n_tasks(self) -> int:
        """The number of tasks per pass over the training set."""
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, self.sizes.n_cells // _MIN_CELLS_PER_TASK)
        return max(_MIN_TASKS, usable_cores, self.sizes.n_cells // _MAX_CELLS_PER_TASK)

    @property
    def training_vectors(self) -> DataFrame:
        """The training set's key, label and vector, materialized in `n_tasks` balanced partitions.

        Concurrent fits share one copy.
        """
        with self._storing:
            if self._training is None:
                train_df = self.vectors.filter("is_train").drop("is_train")
                self._training = materialize(
                    train_df.repartition(self.n_tasks, self.key)
                )
            return self._training

    @property
    def test_vectors(self) -> DataFrame:
        """The test set's key, label and vector."""
        return self.vectors.filter("NOT is_train").drop("is_train")

    def with_weights(self, weights: DataFrame) -> DataFrame:
        """Left-join the vocabulary to a materialized (term_id, weight) table, defaulting to 0."""
        return self.vocabulary.join(weights, "term_id", "left").fillna(0.0, "weight")


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode each vector into one row per term_id, with its count `n`."""
    entry = inline(arrays_zip(*VECTOR_COLUMNS)).alias("term_id", "n")
    return vectors.select("*", entry).drop(*VECTOR_COLUMNS)


def to_ml_rows(vectors: DataFrame, term_ids: np.ndarray) -> DataFrame:
    """Convert to MLlib (label, features) rows. Feature i is `term_ids[i]`, sorted ascending."""
    field_names = VectorUDT.sqlType().names

    @arrow_udf(VectorUDT())
    def to_sparse_vectors(vectors: pa.Array, counts: pa.Array) -> pa.Array:
        indices = pc.index_in(vectors.flatten(), pa.array(term_ids))
        row_ids = vectors.value_parent_indices().filter(indices.is_valid()).to_numpy()
        n_rows = len(vectors)
        offsets = np.append(0, np.bincount(row_ids, minlength=n_rows).cumsum())
        flat_arrays = indices.drop_null(), counts.flatten().filter(
            indices.is_valid()
        ).cast(pa.float64())
        scalar_fields = np.full(n_rows, _SPARSE, np.int8), np.full(
            n_rows, len(term_ids), np.int32
        )
        list_fields = (
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        )
        return pa.StructArray.from_arrays([*scalar_fields, *list_fields], field_names)

    return vectors.select(
        col("label").cast("double"),
        to_sparse_vectors(*VECTOR_COLUMNS).alias("features"),
    )
