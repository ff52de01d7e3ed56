"""Test Naive Bayes on a textbook example and across text preprocessors."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import array, substring

from penprint.functions.preparation import TextPreprocessor
from penprint.functions.stemming import stem
from penprint.jobs.attribution import explain_correct_bayes_predictions
from penprint.models.bayes import NaiveBayes
from penprint.models.multiclass import MulticlassBayes
from penprint.models.saved import load_model
from penprint.plans import bayes, inputs
from penprint.sources.store import Table, write_table
from penprint.sources.tables import read_table
from penprint.sources.workspace import make_unique_path
from tests import by_hand
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.shapes import collect_validated_rows


@pytest.mark.parametrize(
    ("prior", "p_true"), [("uniform", 0.425650), ("documents", 0.689759)]
)
def test_saved_model_matches_textbook_posterior(
    spark, tmp_path, textbook, prior, p_true
):
    NaiveBayes.fit(textbook.training, TextPreprocessor.raw(), prior=prior).save(
        str(tmp_path)
    )
    prediction = load_model(spark, str(tmp_path)).predict(textbook.unseen).first()
    assert prediction.p_true == pytest.approx(p_true, abs=1e-6)
    assert (prediction.n_known, prediction.predict_label) == (5, p_true > 0.5)


@pytest.mark.side_by_side
def test_textbook_likelihoods(textbook):
    model = NaiveBayes.fit(textbook.training, TextPreprocessor.raw())
    likelihoods = {
        term: stats for term, *stats in collect_sorted_rows(model.likelihoods())
    }
    assert likelihoods["chinese"] == pytest.approx([5, 1, 3 / 7, 2 / 9])
    assert likelihoods["tokyo"] == pytest.approx([0, 1, 1 / 14, 2 / 9])


def test_empty_class_has_uniform_likelihoods(textbook):
    model = NaiveBayes.fit(textbook.training.filter("label"), TextPreprocessor.raw())
    assert {
        p for (p,) in collect_sorted_rows(model.likelihoods(), "p_given_false")
    } == {1 / 4}


@pytest.mark.side_by_side
def test_multiclass_supports_over_100k_classes(spark):
    documents = spark.range(120_000).selectExpr(
        "id", "id AS label", "concat('all w', id) AS text"
    )
    path = make_unique_path(spark, "classes")
    MulticlassBayes.fit(documents, TextPreprocessor.raw()).save(path)
    expected = [(i, i, i, 2 / 120_001) for i in range(3)]
    assert_same_rows(
        collect_sorted_rows(
            load_model(spark, path).predict(documents.filter("id < 3"))
        ),
        expected,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])
def test_character_trigram_model_matches_reference(spark, data_dirs, archive):
    def extract_trigrams(text):
        return [text[i : i + 3] for i in range(len(text or "") - 2)]

    tweets = inputs.load_train_test_tweets(spark, data_dirs[archive]).collect()
    expected = []
    weights = by_hand.compute_bayes_weights(
        (extract_trigrams(r.text), r.label) for r in tweets if r.is_train
    )
    for row in (row for row in tweets if not row.is_train):
        known_weights = [
            weights[term] for term in extract_trigrams(row.text) if term in weights
        ]
        p_true = float(by_hand.logistic(sum(known_weights)))
        prediction = sum(known_weights) > 1e-9, p_true if p_true >= 1e-300 else 0.0
        expected.append((row.tweet_id, row.label, len(known_weights), *prediction))
    n_correct = sum(row[1] == row[3] for row in expected)
    actual = collect_validated_rows(
        bayes.classify_with_own_preparation, spark, data_dirs[archive]
    )
    assert_same_rows(actual, [(*row, n_correct / len(expected)) for row in expected])


@pytest.mark.side_by_side
def test_custom_tokenizer_is_used_to_train_predict_and_explain(spark, awkward_dir):
    def tokenize_prefix(text):
        return array(substring(text, 1, 2))

    tweets = read_table(spark, awkward_dir, "tweets")
    output_dir = make_unique_path(spark, "own")
    preprocessor = TextPreprocessor(tokenize_prefix)
    run = explain_correct_bayes_predictions(
        tweets, output_dir, inputs.TARGET_AUTHOR, preprocessor
    )
    explanations = Table(spark, f"{output_dir}/explanations").read()
    label_probs = run.predictions.selectExpr("tweet_id", "greatest(p_true, p_false)")
    expected = collect_sorted_rows(label_probs.join(explanations, "tweet_id", "semi"))
    assert_same_rows(
        set(collect_sorted_rows(explanations, "tweet_id", "label_prob")), expected
    )
    assert len(expected) > 2

    assert (
        load_model(spark, f"{output_dir}/models/bayes", tokenize_prefix).preparation
        == preprocessor
    )
    with pytest.raises(ValueError, match="pass a tokenizer"):
        load_model(spark, f"{output_dir}/models/bayes")


def test_load_model_rejects_plain_table(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="not a saved model"):
        load_model(spark, str(tmp_path))


@pytest.mark.side_by_side
@pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])
def test_feature_comparison_matches_reference(spark, data_dirs, archive):
    data_dir = data_dirs[archive]
    stop_words = set(inputs.stop_words(spark, data_dir))
    tweets = inputs.load_train_test_tweets(spark, data_dir).collect()

    def tokenize_raw(text):
        return [token.lower() for token in by_hand.full_tokens(text)]

    def tokenize_clean(text):
        return by_hand.extract_clean_terms(text, stop_words)

    def tokenize_stemmed(text):
        stems = [
            stem(token)
            for token in tokenize_raw(text)
            if token not in stop_words and token != "will"
        ]
        return [*stems, *map("_".join, pairwise(stems))]

    def evaluate(name, tokenize, rows=tweets):
        weights = by_hand.compute_bayes_weights(
            (tokenize(r.text), r.label) for r in rows if r.is_train
        )
        test_rows = [row for row in rows if not row.is_train]
        margins = [
            sum(weights.get(term, 0) for term in tokenize(row.text))
            for row in test_rows
        ]
        n_correct = sum(
            (margin > 1e-9) == row.label for margin, row in zip(margins, test_rows)
        )
        return (
            name,
            len(weights),
            len(test_rows),
            n_correct,
            n_correct / len(test_rows) if test_rows else None,
        )

    expected = [
        evaluate("raw", tokenize_raw),
        evaluate(
            "bigrams", lambda text: list(map("_".join, pairwise(tokenize_raw(text))))
        ),
        evaluate("clean", tokenize_clean),
        evaluate("stemmed", tokenize_stemmed),
        evaluate(
            "clean_originals",
            tokenize_clean,
            [row for row in tweets if row.is_retweet is False],
        ),
    ]
    assert_same_rows(
        collect_validated_rows(bayes.bayes_feature_comparison, spark, data_dir),
        expected,
    )
