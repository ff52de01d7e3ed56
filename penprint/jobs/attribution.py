"""Jobs that score texts of unknown authorship with saved models and explain the predictions."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from penprint.explain.explainer import explain
from penprint.explain.scorers import Scorer
from penprint.functions.preparation import TextPreprocessor, Tokenizer
from penprint.jobs.training import held_out, label_and_split, save_models
from penprint.models import evaluation
from penprint.models.bayes import NaiveBayes
from penprint.models.boosting import fit_boosted_trees
from penprint.models.features import WordFeatures
from penprint.models.saved import load_model
from penprint.session import run_concurrently
from penprint.sources.store import write_table
from penprint.sources.workspace import materialize


def score_texts(
    model_path: str,
    texts: DataFrame,
    output_path: str,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Score the `text` column with any saved model and write the scores with the other columns.

    `tokenizer` is only required if the model was fitted with a custom Python tokenizer.
    """
    model = load_model(texts.sparkSession, model_path, tokenizer)
    return write_table(model.predict(texts), output_path)


def score_with_models(
    model_paths: Mapping[str, str], texts: DataFrame, key: str, output_dir: str
) -> DataFrame:
    """Write `scores/<name>` for each model. Return one struct column per model, plus `votes`."""

    def score(name: str) -> DataFrame:
        scores = score_texts(model_paths[name], texts, f"{output_dir}/scores/{name}")
        return scores.select(
            key, struct("margin", "p_true", "predict_label").alias(name)
        )

    tables = run_concurrently(
        texts.sparkSession, *[partial(score, name) for name in model_paths]
    )
    votes = sum(col(name)["predict_label"].cast("int") for name in model_paths)
    return reduce(lambda left, right: left.join(right, key), tables).withColumn(
        "votes", votes
    )


def explain_texts(
    model: str | Scorer,
    texts: DataFrame,
    key: str,
    output_path: str,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Explain the model's prediction for each (key, text) row and write the explanations.

    `model` is the path to any saved model, or a function that maps texts to probabilities.
    See `score_texts` for `tokenizer`.
    """
    scorer = (
        load_model(texts.sparkSession, model, tokenizer)
        if isinstance(model, str)
        else model
    )
    return write_table(explain(scorer, texts, key), output_path)


def lookup_tweet_texts(selected: DataFrame, tweets: DataFrame) -> DataFrame:
    """Look up and materialize (tweet_id, text) for the distinct tweet IDs in `selected`."""
    ids = selected.select("tweet_id").distinct()
    return materialize(
        tweets.select("tweet_id", "text").join(ids, "tweet_id", "left_semi")
    )


class EvaluationResult(NamedTuple):
    """A model's held-out predictions, their accuracy, and explanations for a subset of them."""

    predictions: DataFrame
    accuracy: float | None
    explanations: DataFrame


def explain_correct_bayes_predictions(
    tweets: DataFrame,
    output_dir: str,
    target: str,
    preprocessor: TextPreprocessor,
    n_cases: int = 6,
) -> EvaluationResult:
    """Train and test Naive Bayes, and write `explanations` of its first correct predictions.

    All three steps use the same `preprocessor`, which may have a custom tokenizer.
    """
    spark = tweets.sparkSession
    documents = label_and_split(tweets, target)
    model = NaiveBayes.fit(documents.filter("is_train"), preprocessor)
    _, predictions = run_concurrently(
        spark,
        lambda: save_models({"bayes": model}, spark, output_dir),
        lambda: materialize(model.predict(held_out(documents))),
    )
    accuracy, cases = run_concurrently(
        spark,
        lambda: _compute_validated_accuracy(predictions),
        lambda: lookup_tweet_texts(
            evaluation.first_correct_predictions(predictions, "tweet_id", n_cases),
            tweets,
        ),
    )
    explanations = write_table(
        explain(model, cases, "tweet_id"), f"{output_dir}/explanations"
    )
    return EvaluationResult(predictions, accuracy, explanations)


def attribute_with_saved_model(
    model_path: str,
    test_df: DataFrame,
    new_texts: DataFrame,
    output_dir: str,
    n_cases: int = 6,
) -> DataFrame:
    """Score new texts with the model saved at `model_path`, then write and return the `scores`.

    Also write `explanations` of its first correct predictions on `test_df` (tweet_id, label, text).
    """
    spark = test_df.sparkSession

    def explain_correct_predictions() -> None:
        predictions = load_model(spark, model_path).predict(test_df)
        cases = lookup_tweet_texts(
            evaluation.first_correct_predictions(predictions, "tweet_id", n_cases),
            test_df,
        )
        explain_texts(model_path, cases, "tweet_id", f"{output_dir}/explanations")

    score = partial(score_texts, model_path, new_texts, f"{output_dir}/scores")
    return run_concurrently(spark, score, explain_correct_predictions)[0]


def _compute_validated_accuracy(predictions: DataFrame) -> float | None:
    """Compute accuracy and check that it matches the fraction of rows in `correct_predictions`."""
    metrics = evaluation.evaluate(predictions).first()
    n_correct = evaluation.correct_predictions(predictions).count()
    if metrics.n_test and not math.isclose(
        n_correct / metrics.n_test, metrics.accuracy
    ):
        raise RuntimeError(
            f"{n_correct} correct predictions do not agree with {metrics}"
        )
    return metrics.accuracy


def explain_correct_boosted_predictions(
    tweets: DataFrame,
    output_dir: str,
    target: str,
    stop_words: Sequence[str],
    n_cases: int = 4,
) -> DataFrame:
    """Train and test boosted trees, and write `explanations` of their first correct predictions."""
    spark = tweets.sparkSession
    preprocessor = TextPreprocessor.tweet_words(stop_words)
    features = WordFeatures(label_and_split(tweets, target), "tweet_id", preprocessor)
    model = fit_boosted_trees(features)
    predictions = model.predict_vectors(features.test_vectors)
    paths, cases = run_concurrently(
        spark,
        lambda: save_models({"boosted_trees": model}, spark, output_dir),
        lambda: lookup_tweet_texts(
            evaluation.first_correct_predictions(predictions, "tweet_id", n_cases),
            tweets,
        ),
    )
    return explain_texts(
        paths["boosted_trees"], cases, "tweet_id", f"{output_dir}/explanations"
    )
