"""Adapter for explaining black-box models that expose only class probabilities."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from penprint.models.base import (
    SCORE_TIE,
    Explainable,
    Inputs,
    Responder,
    other_columns,
)

# Takes a DataFrame with a `text` column, preserves the other columns, and adds either `p_true` or
# `probability` (an array or MLlib vector, one entry per class), e.g. an MLlib pipeline's `transform`.
Scorer = Callable[[DataFrame], DataFrame]


class PlainScorer(Explainable):
    """Wraps a scorer, using its class probabilities as inputs. Labels are booleans or class indices."""

    inputs_add_up = False

    def __init__(self, score: Scorer):
        self._score = score
        self._label_type = "int"

    def text_inputs(self, texts_df: DataFrame) -> DataFrame:
        scored_df = self._score(texts_df)
        dtypes = dict(scored_df.dtypes)
        if "p_true" in dtypes:
            self._label_type = "boolean"
            probabilities = array(1 - col("p_true"), "p_true")
        elif "probability" in dtypes:
            is_vector = dtypes["probability"] == "vector"
            probabilities = (
                vector_to_array("probability") if is_vector else col("probability")
            )
        else:
            raise ValueError(
                f"a scorer must return p_true or probability, not only {list(dtypes)}"
            )
        entries = posexplode(probabilities.cast("array<double>")).alias("slot", "value")
        return scored_df.select(*other_columns(texts_df), entries)

    def responder(self) -> Responder:
        return _predict_class

    def name_classes(self, df: DataFrame) -> DataFrame:
        return df.withColumn("label", col("label").cast(self._label_type))


def _predict_class(probabilities: Inputs, n_texts: int) -> tuple[int, np.ndarray]:
    """Return the original text's predicted class and that class's probability for each variant.

    Ties go to the lowest class index, so a binary prediction is true only above 0.5 + `SCORE_TIE`.
    """
    threshold = (
        max(class_probs[0] for class_probs in probabilities.values()) - 2 * SCORE_TIE
    )
    label = min(
        index
        for index, class_probs in probabilities.items()
        if class_probs[0] >= threshold
    )
    return label, probabilities[label]
