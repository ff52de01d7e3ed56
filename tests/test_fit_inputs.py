"""Test how training data is passed to the lasso and SVM solvers."""

from contextlib import closing

import numpy as np
from pyspark.ml.linalg import Vectors

from penprint.functions.preparation import TextPreprocessor
from penprint.models import svm_bounds
from penprint.models.features import WordFeatures, to_ml_rows


def test_mllib_vector_conversion_avoids_json_serialization(spark):
    rows = [(True, [1, 4, 9], [2, 1, 3]), (False, [4], [1]), (False, [9], [5])]
    vectors_df = spark.createDataFrame(
        rows, "label boolean, term_ids array<long>, counts array<int>"
    )
    result_df = to_ml_rows(vectors_df.coalesce(1), np.array([1, 7, 9]))
    assert [tuple(row) for row in result_df.collect()] == [
        (1.0, Vectors.sparse(3, {0: 2, 2: 3})),
        (0.0, Vectors.sparse(3, {})),
        (0.0, Vectors.sparse(3, {2: 5})),
    ]
    assert "json" not in result_df._jdf.queryExecution().simpleString().lower()


def test_svm_pass_sends_one_row_per_block_to_python(spark, monkeypatch):
    columns = (
        "id",
        "true is_train",
        "id % 3 = 0 label",
        "concat('a', id % 6, ' b', id % 5) text",
    )
    documents_df = spark.range(500).selectExpr(*columns)
    features = WordFeatures(
        documents_df, "id", TextPreprocessor.tweet_words(), shared_only=False
    )
    original_solve_blocks = svm_bounds._solve_blocks
    row_counts = []

    def spy_solve_blocks(blocks_df, *args):
        row_counts.append(blocks_df.count())
        return original_solve_blocks(blocks_df, *args)

    monkeypatch.setattr(svm_bounds, "_solve_blocks", spy_solve_blocks)
    initial_weights_df = spark.createDataFrame([], "term_id long, weight double")
    with closing(
        svm_bounds.tighten_bounds(features, initial_weights_df, cost=1.0)
    ) as bounds_iter:
        assert next(bounds_iter).objective == 500
    assert row_counts == [features.n_tasks]
