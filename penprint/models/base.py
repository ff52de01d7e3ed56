"""Base classes that give all text models a common interface for saving, scoring and explaining."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lit,
    spark_partition_id,
    xxhash64,
)

from penprint.functions.numeric import MIN_PROBABILITY, logistic
from penprint.functions.preparation import TextPreprocessor
from penprint.sources.store import write_table

# Class scores within this tolerance are tied. Ties resolve to the smaller class label.
SCORE_TIE = 1e-9

# Summed model inputs for a batch of texts, keyed by slot. Slots that no text uses may be missing.
Inputs = Mapping[int, np.ndarray]
# Maps (inputs, number of texts) to the margin of each text.
Combiner = Callable[[Inputs, int], np.ndarray]
# Maps the same arguments to the first text's predicted class index and its probability per text.
Responder = Callable[[Inputs, int], tuple[int, np.ndarray]]


class Explainable(ABC):
    """A model that scores in two stages: a DataFrame transform to inputs, then a local function.

    If `inputs_add_up` is true, thousands of variants of a text can reuse the inputs computed for
    its whitespace-delimited tokens. Otherwise each variant is scored as a full text.
    """

    @property
    @abstractmethod
    def inputs_add_up(self) -> bool:
        """Whether a text's inputs are additive over its whitespace-delimited tokens."""

    @abstractmethod
    def text_inputs(self, texts: DataFrame) -> DataFrame:
        """Explode each `text` into rows with an input `slot` and the `value` contributed to it."""

    @abstractmethod
    def responder(self) -> Responder:
        """Return a function from summed inputs to a prediction, small enough to send to tasks."""

    @abstractmethod
    def name_classes(self, df: DataFrame) -> DataFrame:
        """Replace the class index in `label` with the class label."""


class TextModel(Explainable):
    """A model over the terms produced by `preparation`, with its fitted state stored in a table."""

    kind: ClassVar[str]
    preparation: TextPreprocessor

    @abstractmethod
    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace each row's `text` with predict_label and score columns.

        All other columns pass through unless they have the same name as an output column.
        Duplicate rows are preserved.
        """

    @abstractmethod
    def term_inputs(self, terms: DataFrame) -> DataFrame:
        """For each row whose `term` the model uses, return the `value` it adds per input `slot`."""

    @abstractmethod
    def contents(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the term table and the keyword arguments needed to reconstruct the model."""

    @property
    def inputs_add_up(self) -> bool:
        return self.preparation.stops_at_white_space

    def text_inputs(self, texts: DataFrame) -> DataFrame:
        term = explode(self.preparation.terms()).alias("term")
        return self.term_inputs(texts.select(*other_columns(texts), term))

    def save(self, path: str) -> None:
        """Save the model with its vocabulary and preprocessing settings, for `load_model`."""
        terms, parameters = self.contents()
        properties = {
            "kind": self.kind,
            "preparation": self.preparation.to_dict(),
            "parameters": parameters,
        }
        write_table(terms, path, properties)


class Classifier(TextModel):
    """A binary classifier that predicts true when a text's margin exceeds `threshold`."""

    threshold: ClassVar[float] = 0.0

    def margins(self, documents: DataFrame) -> DataFrame:
        """Replace each row's `text` with its `margin`, handling other columns as in `predict`."""
        return score_with_safe_column_names(self._margins, documents)

    @abstractmethod
    def _margins(self, documents: DataFrame) -> DataFrame: ...

    @abstractmethod
    def combiner(self) -> Combiner:
        """Return a function that computes margins from summed inputs."""

    def decide(self, margins: DataFrame) -> DataFrame:
        """Add predict_label, p_true and p_false to rows with a `margin`."""
        margin = col("margin")
        return margins.withColumns(
            {
                "predict_label": margin > self.threshold,
                "p_true": logistic(margin),
                "p_false": logistic(-margin),
            }
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        return score_with_safe_column_names(
            lambda df: self.decide(self._margins(df)), documents
        )

    def responder(self) -> Responder:
        compute_margins = self.combiner()
        threshold = self.threshold

        def predict_from_inputs(inputs: Inputs, n_texts: int) -> tuple[int, np.ndarray]:
            margins = compute_margins(inputs, n_texts)
            is_true = margins[0] > threshold
            return int(is_true), to_probabilities(margins if is_true else -margins)

        return predict_from_inputs

    def name_classes(self, df: DataFrame) -> DataFrame:
        return df.withColumn("label", col("label") == 1)


def to_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities. The NumPy equivalent of `logistic`, for use in tasks."""
    probabilities = np.exp(-np.logaddexp(0, -log_odds))
    return np.where(probabilities < MIN_PROBABILITY, 0.0, probabilities)


def other_columns(documents: DataFrame) -> list[str]:
    """Return the columns that pass through scoring: all except `text`."""
    return [name for name in documents.columns if name != "text"]


def score_with_safe_column_names(
    score_fn: Callable[[DataFrame], DataFrame], documents: DataFrame
) -> DataFrame:
    """Apply `score_fn` with all columns except `text` temporarily renamed to avoid collisions."""
    alias_to_name = {f"_column_{i}": name for i, name in enumerate(documents.columns)}
    safe_names = (
        "text" if name.lower() == "text" else alias
        for alias, name in alias_to_name.items()
    )
    scored_df = score_fn(documents.toDF(*safe_names))
    output_cols = set(scored_df.columns) - alias_to_name.keys()
    result_df = scored_df.drop(
        *(alias for alias, name in alias_to_name.items() if name.lower() in output_cols)
    )
    return result_df.toDF(
        *(alias_to_name.get(name, name) for name in result_df.columns)
    )


def with_aggregation_key(documents: DataFrame) -> DataFrame:
    """Add a key so that grouping by the non-text columns only merges duplicates in a partition.

    The terms of these duplicates are aggregated together, and `expand_duplicates` restores the
    individual rows. Unlike a row number, the key is stable across task retries.
    """
    return documents.withColumn("_copies", xxhash64("text", spark_partition_id()))


def expand_duplicates(scores: DataFrame) -> DataFrame:
    """Repeat each row n_copies times, and drop the key added by `with_aggregation_key`."""
    repeats = explode(array_repeat(lit(True), col("n_copies").cast("int")))
    return scores.withColumn("_copies", repeats).drop("_copies", "n_copies")
