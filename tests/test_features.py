"""Test the cost of converting documents to word-count vectors."""

import pytest
from pyspark.sql.functions import udf

from penprint.functions.preparation import TextPreprocessor
from penprint.models.features import WordFeatures


@pytest.mark.parametrize("shared_only", [True, False])
def test_every_text_is_tokenized_once(spark, shared_only):
    n_calls = spark.sparkContext.accumulator(0)

    @udf("array<string>")
    def tokenize(text):
        n_calls.add(1)
        return None if text is None else text.split()

    texts = ["a b a", "b a c", None, "", "a a a"]
    rows = [(i, i % 2 == 0, i < 2, text) for i, text in enumerate(texts)]
    documents_df = spark.createDataFrame(
        rows, "id long, is_train boolean, label boolean, text string"
    )
    features = WordFeatures(
        documents_df, "id", TextPreprocessor(tokenizer=tokenize), shared_only
    )
    actual = {row.id: (row.term_ids, row.counts) for row in features.vectors.collect()}
    assert actual == {0: ([0, 1], [2, 1]), 1: ([0, 1], [1, 1]), 4: ([0], [3])}
    assert dict(features.vocabulary.select("term", "term_id").collect()) == {
        "a": 0,
        "b": 1,
    }
    assert n_calls.value == len(texts)
