"""Tests for scoring many similar texts with a model that is too large to broadcast."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from penprint.explain.explainer import explain
from penprint.explain.sampling import Sampling, Variants
from penprint.functions.preparation import TextPreprocessor
from penprint.models.bayes import NaiveBayes
from penprint.operators import term_table
from tests import by_hand
from tests.archives import EDGE_CASE_TEXTS
from tests.compare import collect_sorted_rows
from tests.measure import measuring

WORDS = [f"w{i}" for i in range(14)]


def test_explain_avoids_shuffling_one_row_per_variant_token(
    spark, textbook, monkeypatch
):
    model = NaiveBayes.fit(textbook.training, TextPreprocessor.bigrams())
    text = " ".join(["Chinese", *WORDS, "Tokyo", "Japan"] * 5)
    texts_df = spark.createDataFrame([(1, text)], "id long, text string")
    expected = collect_sorted_rows(explain(model.predict, texts_df, "id"))
    monkeypatch.setattr(term_table, "BROADCAST_BYTES", 0)
    with measuring(spark) as metrics:
        assert collect_sorted_rows(explain(model.predict, texts_df, "id")) == expected
    assert metrics.shuffled_rows < 4 * Sampling().n_variants


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_block_scoring_preserves_rows_columns_and_scores(
    spark, textbook, monkeypatch, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    model = NaiveBayes.fit(textbook.training, TextPreprocessor.raw(), prior="documents")
    texts = [*EDGE_CASE_TEXTS, "Chinese Tokyo Chinese", "unknown Japan"] * 2
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    extra_columns = {
        "total": "length(text)",
        "tags": "map(1, 2)",
        "block": "timestamp_seconds(1)",
    }
    input_dfs = (
        texts_df,
        texts_df.limit(0),
        texts_df.withColumns({name: expr(sql) for name, sql in extra_columns.items()}),
    )

    def collect_scores():
        return [sorted(map(repr, model.predict(df).collect())) for df in input_dfs]

    expected = collect_scores()
    monkeypatch.setattr(term_table, "BROADCAST_BYTES", 0)
    assert collect_scores() == expected


def test_duplicate_variants_are_rendered_once():
    case = {
        "case_id": 1,
        "features": WORDS,
        "stretches": [by_hand.pieces(" ".join(WORDS))],
    }
    variants = Variants(case, Sampling())
    batches = [batch for shard in range(3) for batch in variants.fragments(shard, 3)]
    text_by_fragment = {
        fragment_id: text
        for batch in batches
        for fragment_id, text in zip(batch["fragment"], batch["text"])
    }
    assert len(text_by_fragment) == len(np.unique(variants.masks, axis=0)) < 3_500
    actual = [
        text_by_fragment[fragment_id].split()
        for fragment_id in variants.choices(batches[0]["stretch"][0])
    ]
    assert actual == [np.compress(mask, WORDS).tolist() for mask in variants.masks]
