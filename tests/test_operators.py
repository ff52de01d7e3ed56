"""Test row numbering, train/test splits, term joins and sketches, including large-input code paths."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, least, lit, sqrt, when

from penprint.functions.preparation import TextPreprocessor
from penprint.operators import (
    concordance,
    numbering,
    patterns,
    profile,
    sketches,
    splits,
    term_table,
)
from penprint.operators.term_table import TermTable
from penprint.plans import (
    bayes,
    bayes_sql,
    corpus_sql,
    estimates,
    live,
    live_sql,
    matrices,
    matrices_sql,
    terms,
    terms_sql,
)
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.shapes import collect_validated_rows

ARCHIVES = pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])


def sort_by_split_hash(ids):
    return sorted(ids, key=lambda i: hashlib.md5(f"32984:{i}".encode()).hexdigest())


def get_training_ids(split_df):
    return {i for (i,) in collect_sorted_rows(split_df.filter("is_train"), "id")}


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3_000).withColumn("n", least(col("id") % 9, lit(3)))
    numbered_df = numbering.number_rows(df, [desc("n"), "id"], "place", start=0)
    expected = sorted(range(3_000), key=lambda i: (-min(i % 9, 3), i))
    assert collect_sorted_rows(numbered_df, "place", "id") == list(enumerate(expected))


def test_numbering_orders_keys_beyond_double_precision(spark):
    keys = [-5, 3, *range(2**62, 2**62 + 2_000)]
    numbered_df = numbering.number_by_key(
        spark.createDataFrame(keys[::-1], "long"), "value", "place"
    )
    assert collect_sorted_rows(numbered_df, "place", "value") == list(
        enumerate(keys, start=1)
    )


@pytest.mark.parametrize(
    ("n", "share", "size"), [(10, 0.8, 8), (100, 0.29, 29), (1, 0.8, 0), (5, 1, 5)]
)
def test_random_split_has_exact_size(spark, n, share, size):
    split_df = splits.random_split(spark.range(1, n + 1), "id", share)
    assert get_training_ids(split_df) == set(sort_by_split_hash(range(1, n + 1))[:size])


def test_large_random_split_refines_cutoff_iteratively(spark, monkeypatch):
    monkeypatch.setattr(splits, "MAX_ROWS_SORTED", 1)
    split_df = splits.random_split(spark.range(50_001).repartition(5), "id")
    assert get_training_ids(split_df) == set(sort_by_split_hash(range(50_001))[:40_000])


def test_random_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.random_split(spark.range(3), "id", 80)


def test_stratified_split_handles_skewed_strata(spark):
    df = spark.range(3_000).withColumn("author", least(sqrt("id").cast("int"), lit(20)))
    strata = defaultdict(list)
    for i, author in collect_sorted_rows(df):
        strata[author].append(i)
    expected = {
        i
        for ids in strata.values()
        for i in sort_by_split_hash(ids)[: -(-7 * len(ids) // 10)]
    }
    assert get_training_ids(splits.stratified_split(df, "id", "author")) == expected


def test_high_cardinality_crosstab_includes_all_cells(spark, monkeypatch):
    monkeypatch.setattr(profile, "LEVELS_PER_PAGE", 3)
    crosstab_df = profile.frequency_tables(
        spark.range(60), {"x": [col("id") % 4, col("id") % 10]}
    )
    cells_df = crosstab_df.select("value_a", "value_b", "n")
    counts = Counter((i % 4, i % 10) for i in range(60))
    assert collect_sorted_rows(cells_df) == [
        (str(a), str(b), counts[a, b]) for a in range(4) for b in range(10)
    ]


def test_wildcard_search_avoids_catastrophic_backtracking(spark):
    rows = [(1, "a" * 2_000), (2, "x " + "a" * 20 + "b y z")]
    texts_df = spark.createDataFrame(rows, "id long, text string")
    matches_df = concordance.keywords_in_context(
        texts_df, ["*a" * 12 + "*?b", "*a" * 12 + "*c"], window=1
    )
    assert collect_sorted_rows(matches_df, "id", "pos", "pre", "post") == [
        (2, 2, "x", "y")
    ]


def test_large_term_table_broadcasts_only_frequent_terms(spark, monkeypatch):
    monkeypatch.setattr(term_table, "BROADCAST_BYTES", 1_000)
    counts = [("hot", 900), ("x" * 100, 900), *[(f"rare{i}", 1) for i in range(50)]]
    table = TermTable(spark.createDataFrame(counts, "term string, n long"))
    lookup_terms = ["hot", "hot", "rare7", "unknown", "x" * 100, None]
    occurrences_df = spark.createDataFrame(
        [(term,) for term in lookup_terms], "term string"
    )
    assert collect_sorted_rows(table.attach(occurrences_df, "n")) == [
        (t, dict(counts).get(t)) for t in lookup_terms
    ]


@pytest.mark.parametrize(
    ("analysis", "statement"),
    [
        (bayes.bayes_predict, bayes_sql.PREDICTIONS),
        (bayes.bayes_leading_authors, bayes_sql.TOP_AUTHOR_PREDICTIONS),
        (matrices.sparse_vectors, matrices_sql.SPARSE_VECTORS),
        (terms.watchlist_hits_by_author, terms_sql.WATCHLIST_HITS_BY_AUTHOR),
        (live.stream_keyword_contexts, live_sql.FEED_KEYWORD_CONTEXTS),
    ],
    ids=["two classes", "many classes", "vectors", "keywords", "streamed keywords"],
)
def test_results_match_sql_when_broadcast_limits_are_exceeded(
    spark, sample_dir, configure, monkeypatch, analysis, statement
):
    monkeypatch.setattr(term_table, "BROADCAST_BYTES", 50_000)
    monkeypatch.setattr(patterns, "BROADCAST_BYTES", 3_000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(analysis(spark, sample_dir), statement, sample_dir)


@pytest.mark.side_by_side
@ARCHIVES
def test_vocabulary_estimates_by_author(spark, data_dirs, archive):
    data_dir = data_dirs[archive]
    query = f"""
        SELECT handle, count(DISTINCT tweet_id), count(word), count(DISTINCT word)
        FROM tweets LEFT JOIN ({corpus_sql.TWEET_WORD_TABLE}) USING (tweet_id) GROUP BY handle"""
    expected = {author: counts for author, *counts in run_sql(query, data_dir)[1]}
    actual = collect_validated_rows(
        estimates.approx_vocabulary_by_author, spark, data_dir
    )
    assert len(actual) == len(expected)
    for author, n_tweets, n_words, estimate in actual:
        assert [n_tweets, n_words, pytest.approx(estimate, rel=0.04)] == expected[
            author
        ]


@pytest.mark.side_by_side
@ARCHIVES
def test_vocabulary_overlap_estimates(spark, data_dirs, archive):
    data_dir = data_dirs[archive]
    split_counts = Counter(
        row[1] for row in run_sql(matrices_sql.TRAIN_TEST_SPLIT, data_dir)[1]
    )
    n_train, n_test, *actual = collect_validated_rows(
        estimates.approx_vocabulary_overlap, spark, data_dir
    )[0]
    assert (n_train, n_test) == (split_counts[True], split_counts[False])
    (expected,) = run_sql(matrices_sql.VOCABULARY_OVERLAP, data_dir)[1]
    assert actual == pytest.approx(expected, rel=0.03)


@pytest.mark.side_by_side
def test_estimates_remain_accurate_beyond_sketch_capacity(spark):
    texts_df = spark.range(700_000).selectExpr(
        "id < 400000 is_train", "string(id % 500000) text"
    )
    overlap = sketches.vocabulary_overlap(
        texts_df, TextPreprocessor.tweet_words()
    ).first()
    assert overlap[2:] == pytest.approx((400_000, 300_000, 200_000), rel=0.03)
    sizes_df = sketches.vocabulary_sizes(
        texts_df, TextPreprocessor.tweet_words(), ["is_train"]
    )
    assert [row[-1] for row in collect_sorted_rows(sizes_df)] == pytest.approx(
        [300_000, 400_000], rel=0.05
    )


def assert_frequent_terms_within_bounds(rows, exact_counts):
    n_total = sum(exact_counts.values())
    assert {term for term, n in exact_counts.items() if n * 5_000 >= n_total} <= {
        row[0] for row in rows
    }
    for term, estimate, reported_total in rows:
        assert reported_total == n_total
        assert (
            exact_counts[term] >= n_total / 10_000 >= abs(estimate - exact_counts[term])
        )


@pytest.mark.side_by_side
@ARCHIVES
def test_frequent_bigrams(spark, data_dirs, archive):
    data_dir = data_dirs[archive]
    query = f"SELECT term, sum(n) FROM ({matrices_sql.BIGRAM_MATRIX}) GROUP BY term"
    actual = collect_validated_rows(estimates.approx_frequent_bigrams, spark, data_dir)
    assert_frequent_terms_within_bounds(actual, dict(run_sql(query, data_dir)[1]))


@pytest.mark.side_by_side
def test_frequent_terms_are_detected_in_long_tail_distribution(spark):
    term_col = when(col("id") < 90_000, floor(sqrt("id"))).otherwise(col("id"))
    texts_df = spark.range(900_000, numPartitions=3).select(
        term_col.cast("string").alias("text")
    )
    exact_counts = Counter(
        str(math.isqrt(i) if i < 90_000 else i) for i in range(900_000)
    )
    actual = collect_sorted_rows(
        sketches.frequent_terms(texts_df, TextPreprocessor.raw(), one_in=5_000)
    )
    assert_frequent_terms_within_bounds(actual, exact_counts)


@pytest.mark.side_by_side
@ARCHIVES
def test_length_quantiles(spark, data_dirs, archive):
    data_dir = data_dirs[archive]
    query = f"SELECT author, list(n_tokens) FROM ({corpus_sql.CORPUS_SUMMARY}) GROUP BY author"
    lengths_by_author = dict(run_sql(query, data_dir)[1])
    actual = collect_validated_rows(estimates.approx_length_quantiles, spark, data_dir)
    assert len(actual) == len(lengths_by_author)
    for author, n_tweets, *quantiles, max_length in actual:
        lengths = np.array(lengths_by_author[author])
        assert (n_tweets, max_length) == (len(lengths), lengths.max())
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            assert value in lengths
            assert (
                (lengths < value).mean() - 0.01
                <= probability
                <= (lengths <= value).mean() + 0.01
            )
