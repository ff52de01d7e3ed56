"""Tests for tokenizers, n-grams, stemming and text preprocessing."""

import datetime
import json
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, sin, split

from penprint.functions import tokens
from penprint.functions.arrays import count_terms, ngrams, remove_words
from penprint.functions.numeric import stable_sum
from penprint.functions.preparation import TextPreprocessor
from penprint.functions.stemming import stem
from penprint.functions.times import parse_posting_date, parse_posting_hour
from penprint.plans import inputs, matrices
from tests import by_hand
from tests.archives import EDGE_CASE_TEXTS
from tests.compare import assert_same_rows, collect_sorted_rows

TEXT_FRAGMENTS = [*"aZ9___--#@.'’!?\")”,$Σİ東🙂\u0301", *"  \t\n\r\v\xa0\x85\u2028"]
TEXT_FRAGMENTS += ["http://", "HTTPS://", "ab", "\U00010100", "\U00010400"]
texts_strategy = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3).map("".join), min_size=150
)


def evaluate_expression(spark, expression, *texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(expression).toArrow()[0].to_pylist()


@pytest.mark.parametrize(
    ("tokenize", "text", "expected"),
    [
        (
            tokens.full_tokens,
            "Hi, #Jobs https://t.example/A1!",
            "Hi|,|#Jobs|https://t.example/A1!",
        ),
        (
            tokens.full_tokens,
            "well-run a--b 3.5 don’t.",
            "well-run|a|-|-|b|3.5|don’t|.",
        ),
        (tokens.plain_words, "Don't well-run 3.5 🙂", "don't|well|run|3.5"),
        (tokens.plain_words, "https://t.example/Ab1", "https|t.example|ab1"),
        (
            tokens.tweet_words,
            "Don't 3.5 #Jobs! (@sam) $ !! http://x",
            "dont|35|#jobs|sam|$",
        ),
        (
            tokens.sentences,
            'Mr. Lee left." 3.5 times\n\n!!!',
            'Mr.|Lee left."|3.5 times|!!!',
        ),
    ],
)
def test_tokenizers_return_expected_tokens(spark, tokenize, text, expected):
    assert evaluate_expression(spark, tokenize("text"), text, None, " ") == [
        expected.split("|"),
        [],
        [],
    ]


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=texts_strategy)
@example(texts=EDGE_CASE_TEXTS)
def test_regex_tokenizers_match_reference_implementation(spark, texts):
    tokenizers = [tokens.full_tokens, tokens.tweet_words, tokens.sentences]
    tokenizers += [tokens.text_pieces, tokens.spaced_runs]
    tokenizers += [TextPreprocessor.raw().terms, TextPreprocessor.clean(["ab"]).terms]
    results = evaluate_expression(
        spark, array(*[tokenize("text") for tokenize in tokenizers]), *texts
    )
    for text, (
        full_tokens,
        words,
        sentences,
        pieces,
        runs,
        raw_terms,
        clean_terms,
    ) in zip(texts, results):
        assert full_tokens == by_hand.full_tokens(text)
        assert words == by_hand.tweet_words(text)
        assert sentences == by_hand.split_sentences(text)
        assert "".join(pieces) == "".join(runs) == (text or "")
        assert raw_terms == [token.lower() for token in full_tokens]
        assert clean_terms == by_hand.extract_clean_terms(text, ["ab"])


def test_lower_case_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert evaluate_expression(spark, tokens.lower_case("text"), "IT É İ ΟΣ") == [
            "IT É İ ΟΣ".lower()
        ]
    finally:
        locale.setDefault(original_locale)


def test_ngrams_of_short_texts(spark):
    actual = evaluate_expression(
        spark, ngrams(tokens.full_tokens("text"), (1, 3)), "a b c d", "a b", None
    )
    assert actual == [["a", "b", "c", "d", "a_b_c", "b_c_d"], ["a", "b"], []]


def test_counts_terms_per_row(spark):
    actual = evaluate_expression(
        spark, count_terms(tokens.full_tokens("text")), "b a b b c", ""
    )
    assert [
        [tuple(entry.values()) for entry in term_counts] for term_counts in actual
    ] == [
        [("a", 1), ("b", 3), ("c", 1)],
        [],
    ]


def test_remove_words_handles_special_characters(spark):
    stop_words = ["it's", "a\\", "${x}", '")', "é"]
    actual = evaluate_expression(
        spark,
        remove_words(split("text", " "), stop_words),
        " ".join(["x", *stop_words, "x"]),
    )
    assert actual == [["x", "x"]]


@pytest.mark.parametrize(
    "pairs",
    [
        "caresses caress ponies poni ties ti caress caress cats cat",
        "feed feed agreed agre plastered plaster bled bled motoring motor sing sing",
        "conflated conflat troubled troubl sized size hopping hop falling fall hissing hiss",
        "fizzed fizz failing fail filing file happy happi sky sky toying toi syzygy syzygi",
        "relational relat conditional condit rational ration digitizer digit vileli vile",
        "conformabli conform vietnamization vietnam sensibiliti sensibl hopefulness hope",
        "triplicate triplic formative form electrical electr goodness good revival reviv",
        "replacement replac cement cement adoption adopt opinion opinion ion ion effective effect",
        "probate probat rate rate cease ceas controll control roll roll oscillators oscil",
        "generalizations gener families famili voting vote organization organ",
        "possibly possibli analogy analogi is is Cats Cats cafés cafés it's it's 100s 100s",
    ],
)
def test_stemmer_returns_expected_stems(pairs):
    words = pairs.split()
    assert [stem(word) for word in words[::2]] == words[1::2]


@pytest.mark.side_by_side
@pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])
def test_stemmed_matrix_matches_reference_implementation(spark, data_dirs, archive):
    data_dir = data_dirs[archive]
    stop_words = {"will", *inputs.stop_words(spark, data_dir)}
    expected = []
    for tweet_id, text in collect_sorted_rows(
        inputs.tweets(spark, data_dir), "tweet_id", "text"
    ):
        lowercase_tokens = [token.lower() for token in by_hand.full_tokens(text)]
        stems = [stem(token) for token in lowercase_tokens if token not in stop_words]
        counts = Counter([*stems, *map("_".join, pairwise(stems))])
        expected += [(tweet_id, term, n) for term, n in counts.items()]
    assert_same_rows(
        collect_sorted_rows(matrices.dtm_stemmed(spark, data_dir)), expected
    )


def test_preprocessor_round_trips_through_json():
    preprocessor = TextPreprocessor.stemmed(["the"])
    assert (
        TextPreprocessor.from_dict(json.loads(json.dumps(preprocessor.to_dict())))
        == preprocessor
    )


@pytest.mark.parametrize(
    "wrong", [{"tokenizer": "lines"}, {"ngram_sizes": ()}, {"ngram_sizes": (0,)}]
)
def test_preprocessor_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        TextPreprocessor(**wrong)


def test_date_and_hour_are_parsed_independently(spark):
    timestamps = [
        "2016-07-02 08:15:00Z",
        "2016-02-30T23:59:59",
        "2016-02-29T24:00:00",
        "",
        None,
    ]
    expected_dates = [
        datetime.date(2016, 7, 2),
        None,
        datetime.date(2016, 2, 29),
        None,
        None,
    ]
    assert (
        evaluate_expression(spark, parse_posting_date("text"), *timestamps)
        == expected_dates
    )
    assert evaluate_expression(spark, parse_posting_hour("text"), *timestamps) == [
        8,
        23,
        None,
        None,
        None,
    ]


def test_stable_sum_is_order_independent(spark):
    values_df = spark.range(5_000).select((sin("id") * 9).alias("value"))
    sums = {
        values_df.repartition(n).agg(stable_sum(values_df.value)).first()[0]
        for n in (1, 3, 7)
    }
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(
        values_df.agg(F.sum("value")).first()[0], abs=1e-11
    )
