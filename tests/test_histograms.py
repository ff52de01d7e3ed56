"""Test how much data a boosting pass reads and shuffles."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from penprint.functions.preparation import TextPreprocessor
from penprint.models import histograms, passes
from penprint.models.features import VECTOR_COLUMNS, WordFeatures
from penprint.models.histograms import IndexedRows, HistogramRequest, SplitRules
from penprint.models.trees import COUNT_RANGE
from tests.measure import measuring

RULES = SplitRules(l2_penalty=1.0, min_leaf_weight=1.0, seed=1)
BRANCHES = [(0, 1), (1, 3 * COUNT_RANGE + 1), (4, 4 * COUNT_RANGE + 1)]


def make_indexed_rows(spark, text_expr: str) -> IndexedRows:
    documents_df = spark.range(6_000).selectExpr(
        "id", "true is_train", "id % 10 < 3 label", f"{text_expr} text"
    )
    return IndexedRows(
        WordFeatures(
            documents_df, "id", TextPreprocessor.tweet_words(), shared_only=False
        )
    )


def test_ancestors_of_requested_nodes_are_not_aggregated():
    assert HistogramRequest(BRANCHES, wanted=range(7)).summed() == [0, 1, 3, 5]
    assert HistogramRequest(BRANCHES, wanted=[4, 6]).summed() == [4, 5]


def test_pass_does_not_shuffle_one_row_per_term(spark, monkeypatch):
    monkeypatch.setattr(histograms, "_WORDS_PER_PART", 100)
    rows = make_indexed_rows(
        spark, "format_string('a%d b%d c%d', id % 3, id % 5, id % 500)"
    )
    all_nodes = rows.rank_splits([], HistogramRequest(BRANCHES, range(7)), RULES)
    monkeypatch.setattr(passes, "UNSHUFFLED_ROWS", 0)
    with measuring(spark) as metrics:
        actual = rows.rank_splits([], HistogramRequest(BRANCHES, [4, 6]), RULES)
    assert actual == [all_nodes[4], all_nodes[6]] and actual[0].splits
    assert 0 < metrics.shuffled_rows < 50


def test_rank_splits_handles_empty_term_partitions_and_nodes(spark, monkeypatch):
    rows = make_indexed_rows(spark, "'same'")
    histogram_request = HistogramRequest(BRANCHES, range(7))
    expected = rows.rank_splits([], histogram_request, RULES)
    monkeypatch.setattr(passes, "UNSHUFFLED_ROWS", 0)
    assert rows.rank_splits([], histogram_request, RULES) == expected
    assert expected[2] == (0, 0, [])


def make_modulo_features(spark, n_rows: int, moduli: list[int]) -> WordFeatures:
    word_exprs = ", ".join(
        f"concat('w{modulus}x', id % {modulus})" for modulus in moduli
    )
    columns = (
        "id",
        "true is_train",
        "id % 10 < 3 label",
        f"concat_ws(' ', {word_exprs}) text",
    )
    documents_df = spark.range(n_rows).selectExpr(*columns)
    return WordFeatures(
        documents_df, "id", TextPreprocessor.tweet_words(), shared_only=False
    )


def test_pass_reads_under_three_bytes_per_cell(spark):
    features = make_modulo_features(spark, 6_000, list(range(2, 14)))
    assert IndexedRows(features).blocks.toArrow().nbytes < 3 * features.sizes.n_cells


def test_pass_config_is_isolated_from_other_jobs(spark, configure):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure("spark.sql.shuffle.partitions", "5")
    original_value = spark.conf.get(conf_key)
    pass_session = make_indexed_rows(spark, "'same'").blocks.sparkSession
    assert spark.conf.get(conf_key) == original_value != pass_session.conf.get(conf_key)
    assert pass_session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert not spark.catalog.listTables("global_temp", "penprint_*")


@pytest.mark.parametrize(("sums_held", "n_parcels"), [(1_000_000, 1), (1, 3)])
def test_partial_histograms_match_exact_sums(monkeypatch, sums_held, n_parcels):
    monkeypatch.setattr(histograms, "_SUMS_HELD", sums_held)
    rng = np.random.default_rng(0)
    counts = rng.poisson([1.5, 0.5, 0.01, 0.3, 0.1], (140_000, 5))
    labels, (row_indices, term_ids) = rng.random(len(counts)) < 0.3, counts.nonzero()
    offsets = row_indices.searchsorted(np.arange(len(counts) + 1))
    vector_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (term_ids, counts[counts > 0])
    ]
    blocks = histograms._index(
        0.0, pa.record_batch([labels, *vector_arrays], ["label", *VECTOR_COLUMNS])
    )
    batches = histograms._build_partial_histograms(
        [], HistogramRequest(BRANCHES, range(7)), 1, iter([blocks])
    )
    partial_histograms = pa.Table.from_batches(batches)
    actual = Counter()
    for split_key, node_index, gradient, hessian in zip(
        *histograms._decode_histograms(partial_histograms)
    ):
        actual[node_index, split_key] += complex(gradient, hessian)

    present, expected = counts.T > 0, {}
    for node_index, in_node in enumerate(
        [
            True,
            present[0],
            present[0] & present[3],
            present[0] & ~present[3] & present[4],
        ]
    ):
        for term_id, threshold in product(range(5), range(1, counts.max() + 1)):
            if len(split_labels := labels[in_node & (counts[:, term_id] >= threshold)]):
                sums = complex((0.5 - split_labels).sum(), len(split_labels) / 4)
                expected[node_index, term_id * COUNT_RANGE + threshold] = sums
    assert dict(actual) == expected
    assert len(partial_histograms) == n_parcels
