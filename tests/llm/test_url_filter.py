"""Tests for URL rules, name segmentation and the spam model. All URLs are synthetic test data."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest

from penprint.llm import queries
from penprint.llm.segmentation import count_words, segment_names
from penprint.llm.url_filter import (
    BLOCK_WORDS,
    UrlModel,
    evaluate_on_held_out_hosts,
    filter_urls,
    label_by_rules,
    tokenize_urls,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, make_dataframe, read_stored_rows

pytestmark = pytest.mark.side_by_side

RULES = [(rule["host"], rule["path"], rule["verdict"]) for rule in queries.SITE_RULES]
LEXICON = {
    "alpha": 5,
    "alphabets": 20,
    "best": 50,
    "bonus": 9,
    "garden": 30,
    "lucky": 9,
    "news": 80,
    "a": 500,
    "be": 90,
    "st": 1,
}
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "https://EXAMPLE.Org/es/Page?x=1#y",
    "https://example.org/ES/",
    "https://example.org",
    "https://example.org?q=/es/",
    "https://example.org:8080/es/",
    "https://notexample.org/es/",
    "https://a.b.example.org/en/12#/x",
    "https://org/",
    "https://xorg/",
    "ftp://É.com/de/\n?u=http://b.com/fr/",
    "x?y://shop.com/fr/",
    "http://" + "a." * 5_000 + "com/de/" + "b" * 5_000,
]


def match_url_rule(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def make_lexicon_df(spark):
    return spark.createDataFrame(list(LEXICON.items()), "word string, n long")


def run_url_filter(spark, urls, rules=RULES):
    pages_df = make_dataframe(spark, "pages", enumerate(urls))
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return filter_urls(pages_df, rules_df, make_lexicon_df(spark))


def assert_rules_apply(result_df, urls):
    rule_matches_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert collect_sorted_rows(rule_matches_df) == [
        (i, *match_url_rule(url)) for i, url in sorted(urls)
    ]


def test_corpus_verdicts_apply_rules_and_block_spam(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_rules_apply(
        result_df, read_stored_rows(sample_dir, "pages", "page_id", "url")
    )
    unmatched_rows = collect_sorted_rows(
        result_df.filter("rule IS NULL"), "host", "verdict"
    )
    outcomes = {
        (bool(re.search("casino|bets|pills", host)), verdict)
        for host, verdict in unmatched_rows
    }
    assert outcomes == {(True, "block"), (False, "allow")}


def test_handles_edge_case_urls(spark):
    result_df = run_url_filter(spark, EDGE_CASE_URLS)
    assert_rules_apply(result_df, list(enumerate(EDGE_CASE_URLS)))
    assert (
        collect_sorted_rows(result_df.filter("page_id < 4"), "words", "verdict")
        == [([], "allow")] * 4
    )


def test_block_rule_wins_ties_and_null_rule_fields_are_handled(spark):
    rules = [("a.net", "/", "allow"), ("net", "/xy", "block"), (None, "/", "block")]
    rules.append(("IO", None, "block"))
    result_df = run_url_filter(spark, ["http://a.net/xyz", "http://b.io"], rules * 2)
    assert collect_sorted_rows(result_df, "page_id", "rule", "verdict") == [
        (0, "net/xy", "block"),
        (1, "io", "block"),
    ]


def test_name_segmentation_maximizes_likelihood(spark):
    n_words = sum(LEXICON.values()) + 1

    def likelihood(words):
        return math.prod(
            LEXICON.get(word, 0.1 ** len(word)) / n_words for word in words
        )

    def iter_segmentations(name):
        for boundary_mask in product([False, True], repeat=len(name) - 1):
            bounds = [
                0,
                *(i + 1 for i, is_boundary in enumerate(boundary_mask) if is_boundary),
                len(name),
            ]
            yield [name[start:end] for start, end in pairwise(bounds)]

    names = ["bestnews", "alphabets", "xqzgardenqq", "q", "aaa", "éénewsé", "beabest"]
    names_df = spark.createDataFrame([(name,) for name in names * 2], "name string")
    actual = dict(collect_sorted_rows(segment_names(names_df, make_lexicon_df(spark))))
    assert actual == {
        name: max(iter_segmentations(name), key=likelihood) for name in names
    }
    assert actual["xqzgardenqq"] == ["xqz", "garden", "qq"]


def test_naive_bayes_model_learns_words_cooccurring_with_block_words(spark):
    urls = [
        f"http://luckybonus{word}.biz/{i}"
        for word in ("casino", "poker")
        for i in range(9)
    ]
    urls += [
        f"http://{name}.net/{i}"
        for name in ("gardennews", "alphabets")
        for i in range(20)
    ]
    urls += ["http://luckybonus.biz/", "http://bestgarden.net/"]
    rows = collect_sorted_rows(
        run_url_filter(spark, urls, []), "page_id", "words", "score", "verdict"
    )
    assert rows[0][1] == ["lucky", "bonus", "casino", "biz"]
    assert [row[3] for row in rows] == ["block"] * 18 + ["allow"] * 40 + [
        "block",
        "allow",
    ]

    counts_by_label = {True: Counter(), False: Counter()}
    for _, words, _, _ in rows:
        feature_words = [word for word in words if word not in BLOCK_WORDS]
        counts_by_label[feature_words != words].update(feature_words)
    total_counts = counts_by_label[True] + counts_by_label[False]

    def joint_score(words, is_spam):
        class_counts, words = counts_by_label[is_spam], [
            word for word in words if word in total_counts
        ]
        likelihoods = [
            (class_counts[w] + 10 * total_counts[w] / total_counts.total())
            / (class_counts.total() + 10)
            for w in words
        ]
        return math.prod(likelihoods) * (19 if is_spam else 43)

    expected = [
        joint_score(row[1], True)
        / (joint_score(row[1], True) + joint_score(row[1], False))
        for row in rows
    ]
    assert [row[2] for row in rows] == pytest.approx(expected)


def test_block_word_alone_does_not_block_url(spark):
    urls = [f"http://luckybonuscasino.biz/{i}" for i in range(20)]
    urls += [
        *(f"http://gardennews.net/{i}" for i in range(40)),
        "http://gardennews.net/poker",
    ]
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            run_url_filter(spark, urls, []), "page_id", "verdict"
        )
    ]
    assert verdicts == ["block"] * 20 + ["allow"] * 41


def test_model_trained_on_labelled_hosts_classifies_unseen_hosts(
    spark, tmp_path_factory
):
    rng, host_labels = random.Random(1), {}
    words_by_label = {
        True: ["lucky", "bonus"] * 4 + ["best"],
        False: ["garden", "news"] * 4 + ["best"],
    }
    for i in range(400):
        is_spam = i % 4 == 0
        host_labels[f"{''.join(rng.choices(words_by_label[is_spam], k=3))}{i}.net"] = (
            is_spam
        )
    pages_df = make_dataframe(
        spark, "pages", enumerate(f"http://{host}/" for host in host_labels)
    )
    labels_df = spark.createDataFrame(
        [*host_labels.items(), ("odd", None)], "host string, is_spam boolean"
    )
    tokenized_df = tokenize_urls(pages_df, make_lexicon_df(spark))
    n_urls, precision, recall = evaluate_on_held_out_hosts(
        tokenized_df, labels_df
    ).first()
    assert 50 < n_urls < 110 and min(precision, recall) > 0.95

    UrlModel.fit(tokenized_df, labels_df).save(
        path := str(tmp_path_factory.mktemp("urls"))
    )
    unseen_df = make_dataframe(
        spark, "pages", enumerate(["http://xxbonuslucky.io/", "http://qqgarden.io/"])
    )
    empty_rules_df = spark.createDataFrame(
        [], "host string, path string, verdict string"
    )
    result_df = filter_urls(
        unseen_df, empty_rules_df, make_lexicon_df(spark), UrlModel.load(spark, path)
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]


def test_rules_label_only_matching_urls(spark):
    pages_df = make_dataframe(
        spark, "pages", enumerate(["x://a.com/de/", "x://a.com/fr/", "x://a.com/en/"])
    )
    rules_df = spark.createDataFrame(RULES, "host string, path string, verdict string")
    labels_df = label_by_rules(
        tokenize_urls(pages_df, make_lexicon_df(spark)), rules_df
    )
    assert collect_sorted_rows(labels_df) == [
        ("a.com", "/de/", True),
        ("a.com", "/fr/", False),
    ]


def test_counts_and_segments_words_of_any_length(spark):
    long_word = "supercalifragilisticexpialidocious"
    longer_word = "supercalifragilisticé" * 20
    texts = [
        "Café café-au 2lait",
        None,
        f"{long_word} {longer_word} " * 50,
        "super cali fragilistic",
    ]
    word_counts_df = count_words(documents(spark, texts))
    assert collect_sorted_rows(word_counts_df.filter("n > 1")) == [
        ("café", 2),
        (long_word, 50),
        (longer_word, 50),
    ]
    names_df = spark.createDataFrame(
        [(f"au{long_word}{longer_word}lait{long_word[:20]}",)], "name string"
    )
    expected = ["au", long_word, longer_word, "lait", "super", "cali", "fragilistic"]
    assert segment_names(names_df, word_counts_df).first().words == expected
