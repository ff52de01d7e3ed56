"""Physical plan checks for properties that determine how the analyses scale on a large cluster."""

import re

import pytest

from penprint.operators import patterns, term_table
from penprint.plans import bayes, corpus, explanations, loading, matrices, terms
from penprint.sources import tables

# The lowercasing tokenizer checks for a capital sigma, so this character marks each use in a plan.
LOWERCASE_PLAN_MARKER = "Σ"


@pytest.fixture
def all_plans_of(spark, sample_dir, monkeypatch, configure):
    """Return a function that gets the plans of all checkpoints and the result for a large input."""
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 0)
    configure("spark.sql.adaptive.enabled", "false")
    df_class, captured_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )

    def get_executed_plans(analysis):
        captured_dfs.append(analysis(spark, sample_dir))
        return [df._jdf.queryExecution().executedPlan() for df in captured_dfs]

    return get_executed_plans


@pytest.fixture
def plan_of(spark, sample_dir, monkeypatch, configure):
    """Return a function that gets the plan for an input too large to repartition or broadcast."""
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "10000")
    configure("spark.sql.maxMetadataStringLength", "1000")
    return (
        lambda analysis: analysis(spark, sample_dir)
        ._jdf.queryExecution()
        .simpleString()
    )


@pytest.mark.parametrize(
    "analysis",
    [corpus.tokens_full, matrices.dtm_bigrams, matrices.dtm_stemmed, terms.kwic_glob],
    ids=lambda analysis: analysis.__name__,
)
def test_per_document_analyses_avoid_shuffles_and_prune_columns(plan_of, analysis):
    plan = plan_of(analysis)
    assert not re.search(r"\bExchange", plan)
    assert "ReadSchema: struct<tweet_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "analysis",
    [corpus.token_bigrams, corpus.corpus_summary, terms.watchlist_hits_by_author],
    ids=lambda analysis: analysis.__name__,
)
def test_tokenizes_once_without_python_udfs(plan_of, analysis):
    plan = plan_of(analysis)
    assert plan.count("(?i:https?)") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "analysis",
    [
        corpus.original_tweets_corpus,
        corpus.first_look_report,
        terms.frequent_words,
        matrices.stratified_split,
        explanations.explanation_spans,
    ],
    ids=lambda analysis: analysis.__name__,
)
def test_avoids_single_partitions_and_cross_joins(plan_of, analysis):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin", plan_of(analysis)
    )


def test_scoring_shuffles_only_partial_sums(plan_of):
    plan = plan_of(bayes.bayes_predict)
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert re.search(
        r"\bExchange hashpartitioning.*\n.*HashAggregate.*partial_sum", plan
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of(terms.top_terms_per_author))


def test_small_exports_are_parsed_without_shuffle(plan_of):
    assert "Exchange" not in plan_of(loading.read_tweets_csv)


def test_retweet_filter_is_pushed_down(plan_of):
    plan = plan_of(corpus.original_tweets_corpus)
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(is_retweet", plan)


def test_scoring_scans_texts_once_when_model_exceeds_broadcast_limit(
    plan_of, monkeypatch
):
    monkeypatch.setattr(term_table, "BROADCAST_BYTES", 50_000)
    plan = plan_of(bayes.bayes_predict)
    assert "hashpartitioning(_key" in plan
    assert plan.count("FileScan") == plan.count(LOWERCASE_PLAN_MARKER) == 1


@pytest.mark.parametrize(
    "limit", [1 << 20, 6_000], ids=["few keywords", "too many keywords"]
)
def test_tokens_are_not_shuffled_by_ngram(plan_of, configure, monkeypatch, limit):
    monkeypatch.setattr(patterns, "BROADCAST_BYTES", limit)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    partition_keys = re.findall(
        r"hashpartitioning\((\w+)", plan_of(terms.watchlist_hits_by_author)
    )
    assert set(partition_keys) == (
        {"pattern_id", "form"} if limit == 6_000 else {"pattern_id"}
    )


def get_shuffled_columns(node) -> set[str]:
    children, output = node.children(), node.output()
    descendant_columns = set().union(
        *(get_shuffled_columns(children.apply(i)) for i in range(children.size()))
    )
    if node.nodeName() != "Exchange":
        return descendant_columns
    return descendant_columns | {output.apply(i).name() for i in range(output.size())}


@pytest.mark.parametrize(
    ("analysis", "moves_texts"),
    [
        (corpus.document_lookup, False),
        (corpus.table_profile, False),
        (corpus.corpus_subset_summary, False),
        (corpus.original_tweets_corpus, True),
    ],
)
def test_text_column_is_shuffled_only_for_full_corpus(
    all_plans_of, analysis, moves_texts
):
    shuffled_columns = set().union(
        *(get_shuffled_columns(plan) for plan in all_plans_of(analysis))
    )
    assert ("text" in shuffled_columns) == moves_texts


@pytest.mark.parametrize(
    ("analysis", "n_tokenizers"),
    [
        (matrices.dtm_block, 1),
        (matrices.dtm_shapes, 2),
        (terms.top_terms_per_author, 1),
    ],
)
def test_corpus_is_scanned_and_tokenized_once_per_tokenizer(
    all_plans_of, analysis, n_tokenizers
):
    plans = "".join(plan.toString() for plan in all_plans_of(analysis))
    assert len(re.findall("ReadSchema: [^>]*text:", plans)) == n_tokenizers
    assert plans.count(LOWERCASE_PLAN_MARKER) == 1


def test_lookup_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [In(tweet_id" in plan_of(corpus.document_lookup)
