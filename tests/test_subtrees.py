"""Tests that speculative splits and collected subtrees save passes without changing the trees."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from penprint.functions.preparation import TextPreprocessor
from penprint.models import histograms
from penprint.models.boosting import BoostingSettings, fit_boosted_trees
from penprint.models.features import WordFeatures
from penprint.models.histograms import IndexedRows
from penprint.models.trees import COUNT_RANGE
from tests.measure import measuring

SETTINGS = BoostingSettings(n_trees=3)


@pytest.fixture(scope="module")
def features(spark):
    """Build features that mix rare predictive words with frequent and rare noise words."""
    rng, n_rows = np.random.default_rng(0), 8_000
    counts = rng.poisson([0.03] * 12 + [0.5] * 4 + [0.05] * 40, (n_rows, 56))
    labels = rng.random(n_rows) < np.where(counts[:, :12].any(axis=1), 0.7, 0.1)
    words = [f"w{i}" for i in range(counts.shape[1])]
    texts = [" ".join(np.repeat(words, row)) for row in counts]
    table = pa.table({"id": range(n_rows), "label": labels, "text": texts})
    documents_df = spark.createDataFrame(table).selectExpr("*", "true AS is_train")
    return WordFeatures(
        documents_df, "id", TextPreprocessor.tweet_words(), shared_only=False
    )


@pytest.fixture(scope="module")
def by_level(features):
    return fit_boosted_trees(features, replace(SETTINGS, guessed_nodes=0)).trees


def test_each_additional_tree_runs_two_spark_jobs(spark, features, by_level):
    with measuring(spark) as one_tree_metrics:
        fit_boosted_trees(features, replace(SETTINGS, n_trees=1))
    with measuring(spark) as three_tree_metrics:
        trees = fit_boosted_trees(features, SETTINGS).trees
    assert trees == by_level and min(len(tree.splits) for tree in trees) > 20
    assert three_tree_metrics.n_jobs - one_tree_metrics.n_jobs == 2 * 2


@pytest.mark.parametrize(
    ("limit", "value"), [("_SMALL_CELLS", 1_300), ("_COMBINATIONS_REPORTED", 8)]
)
def test_memory_limits_do_not_change_trees(
    features, by_level, monkeypatch, limit, value
):
    monkeypatch.setattr(histograms, limit, value)
    assert (
        fit_boosted_trees(features, replace(SETTINGS, n_trees=2)).trees == by_level[:2]
    )


def test_split_condition_is_common_when_matching_rows_exceed_task_cell_limit(
    features, monkeypatch
):
    monkeypatch.setattr(histograms, "_SMALL_CELLS", 1_300)
    cell_counts = {}
    for row in features.training_vectors.collect():
        for term_id, count in zip(row.term_ids, row.counts):
            for condition in range(
                term_id * COUNT_RANGE + 1, term_id * COUNT_RANGE + count + 1
            ):
                cell_counts[condition] = cell_counts.get(condition, 0) + sum(row.counts)
    expected = {condition for condition, n in cell_counts.items() if n > 1_300}
    assert IndexedRows(features).common_questions == expected < cell_counts.keys()
