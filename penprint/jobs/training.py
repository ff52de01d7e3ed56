"""Jobs that train author classifiers and evaluate them on held-out tweets."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from penprint.functions.preparation import TextPreprocessor
from penprint.jobs.ingest import load_exports
from penprint.models.base import TextModel
from penprint.models.bayes import NaiveBayes
from penprint.models.boosting import fit_boosted_trees
from penprint.models.evaluation import evaluate
from penprint.models.features import WordFeatures
from penprint.models.lasso import LassoPath, fit_lasso_path
from penprint.models.linear import LinearModel
from penprint.models.saved import load_model
from penprint.models.svm import fit_svm
from penprint.models.trees import BoostedTrees
from penprint.operators.frequencies import term_counts
from penprint.operators.ranking import union_with_labels
from penprint.operators.splits import random_split
from penprint.session import run_concurrently
from penprint.sources.store import write_table
from penprint.sources.tables import spread

# The regularization path step to use when a single lasso model is needed.
LASSO_STEP = 4


def label_and_split(
    tweets: DataFrame, target: str, key: str = "tweet_id", author: str = "handle"
) -> DataFrame:
    """Drop tweets with no author, then add `label` (author equals `target`) and `is_train`."""
    labelled = tweets.filter(col(author).isNotNull()).withColumn(
        "label", col(author) == target
    )
    return spread(random_split(labelled, key), key)


def held_out(documents: DataFrame, key: str = "tweet_id") -> DataFrame:
    """Return the key, label and text columns of the test set."""
    return documents.filter(~col("is_train")).select(key, "label", "text")


def save_models(
    models: Mapping[str, TextModel], spark: SparkSession, output_dir: str
) -> dict:
    """Save models under `models/<name>`, and return their paths by name."""
    paths = {name: f"{output_dir}/models/{name}" for name in models}
    run_concurrently(
        spark, *[partial(model.save, paths[name]) for name, model in models.items()]
    )
    return paths


def save_lasso_path(path: LassoPath, output_dir: str) -> None:
    """Save each step of a lasso path as the model `lasso_<step>`."""
    models = {f"lasso_{step}": path.model(step) for step in path.steps}
    save_models(models, path.features.vectors.sparkSession, output_dir)


def train_bayes(
    documents: DataFrame, stop_words: Sequence[str], output_dir: str
) -> str:
    """Fit Naive Bayes on the cleaned training set, save the model, and return its path."""
    model = NaiveBayes.fit(
        documents.filter("is_train"), TextPreprocessor.clean(stop_words)
    )
    return save_models({"bayes": model}, documents.sparkSession, output_dir)["bayes"]


def train_word_models(features: WordFeatures, output_dir: str) -> dict[str, str]:
    """Fit and save the lasso, boosted-tree and SVM models, and return their paths."""
    spark = features.vectors.sparkSession
    trainers = {
        "lasso": lambda: fit_lasso_path(features, only=[LASSO_STEP]).model(LASSO_STEP),
        "boosted_trees": lambda: fit_boosted_trees(features),
        "svm": lambda: fit_svm(features),
    }
    return save_models(
        dict(zip(trainers, run_concurrently(spark, *trainers.values()))),
        spark,
        output_dir,
    )


class LassoSelection(NamedTuple):
    """The saved model for the best step of a lasso path, with its evaluation metrics."""

    model: LinearModel
    step: int
    penalty: float
    validation_loss: float
    test_accuracy: float | None


def select_best_lasso(
    tweets: DataFrame,
    output_dir: str,
    target: str,
    stop_words: Sequence[str],
    n_steps: int = 100,
) -> LassoSelection:
    """Fit a lasso path on 80% of the training set and select the best step on the other 20%.

    Write each step's loss to `validation` and save the model with the lowest loss as `lasso`. Test
    labels are used only to report accuracy.
    """
    spark = tweets.sparkSession
    preprocessor = TextPreprocessor.tweet_words(stop_words)
    features = WordFeatures(label_and_split(tweets, target), "tweet_id", preprocessor)
    tuning_features = features.for_validation()
    path = fit_lasso_path(tuning_features, n_steps)

    losses = path.losses(tuning_features.test_vectors).withColumnRenamed(
        "loss", "validation_loss"
    )
    validation = write_table(
        path.summary().join(losses, "step"), f"{output_dir}/validation"
    )
    best = validation.orderBy("validation_loss", "step").first()

    model_paths = save_models({"lasso": path.model(best.step)}, spark, output_dir)
    model = load_model(spark, model_paths["lasso"])
    accuracy = evaluate(model.predict_vectors(features.test_vectors)).first().accuracy
    return LassoSelection(
        model, best.step, best.penalty, best.validation_loss, accuracy
    )


def classify_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    target: str,
    stop_words: Sequence[str],
) -> DataFrame:
    """Ingest CSV exports, then train, save and evaluate a Naive Bayes classifier for `target`.

    Write `predictions` and `accuracy`, and return the held-out predictions with an accuracy column.
    """
    tweets = load_exports(spark, input_dir, output_dir)
    documents = label_and_split(tweets, target, "tweet_num", "author")
    fitted = NaiveBayes.fit(
        documents.filter("is_train"), TextPreprocessor.clean(stop_words)
    )
    model = load_model(
        spark, save_models({"bayes": fitted}, spark, output_dir)["bayes"]
    )
    test_df = held_out(documents, "tweet_num")
    _check_test_features(test_df, fitted, model)

    predictions = write_table(model.predict(test_df), f"{output_dir}/predictions")
    accuracy = (
        write_table(evaluate(predictions), f"{output_dir}/accuracy").first().accuracy
    )
    return predictions.withColumn("accuracy", lit(accuracy).cast("double"))


def _check_test_features(
    test_df: DataFrame, fitted: NaiveBayes, loaded: NaiveBayes
) -> None:
    """Check that the fitted and loaded models agree on preprocessing and test term weights."""
    if fitted.preparation != loaded.preparation:
        raise RuntimeError(
            "training and test features differ: the texts are prepared differently"
        )
    loaded_weights = loaded.weigh(term_counts(test_df, loaded.preparation))
    joined_weights = fitted.weigh(loaded_weights.withColumnRenamed("weight", "used"))
    if n_mismatches := joined_weights.filter("NOT weight <=> used").count():
        raise RuntimeError(f"training and test features differ in {n_mismatches} terms")


def compare_word_models(
    tweets: DataFrame, output_dir: str, target: str, stop_words: Sequence[str]
) -> DataFrame:
    """Fit the lasso path, boosted trees and an SVM on the same term counts, and save the models.

    Write and return their `accuracy` on held-out tweets.
    """
    spark = tweets.sparkSession
    preprocessor = TextPreprocessor.tweet_words(stop_words)
    features = WordFeatures(label_and_split(tweets, target), "tweet_id", preprocessor)
    _check_labels(features, tweets, target)
    test_df = features.test_vectors

    def train_and_evaluate_lasso() -> DataFrame:
        path = fit_lasso_path(features)
        save_lasso_path(path, output_dir)
        predictions = path.predict_vectors(test_df).withColumn(
            "model", format_string("lasso_%d", "step")
        )
        return evaluate(predictions, ["model"])

    def save_and_evaluate(name: str, model: BoostedTrees | LinearModel) -> DataFrame:
        save_models({name: model}, spark, output_dir)
        return union_with_labels(
            "model", {name: evaluate(model.predict_vectors(test_df))}
        )

    lasso_metrics, tree_metrics, svm_metrics = run_concurrently(
        spark,
        train_and_evaluate_lasso,
        lambda: save_and_evaluate("boosted_trees", fit_boosted_trees(features)),
        lambda: save_and_evaluate("svm", fit_svm(features)),
    )
    sizes = {
        name: lit(features.sizes[name]).cast("long")
        for name in ("n_train", "n_features")
    }
    metrics = (
        lasso_metrics.unionByName(tree_metrics)
        .unionByName(svm_metrics)
        .withColumns(sizes)
    )
    report = metrics.select(
        "model",
        "n_train",
        "n_test",
        "n_features",
        "majority_share",
        "n_correct",
        "accuracy",
    )
    return write_table(report, f"{output_dir}/accuracy")


def _check_labels(features: WordFeatures, tweets: DataFrame, target: str) -> None:
    expected = tweets.select("tweet_id", (col("handle") == target).alias("label"))
    if n_mismatches := features.vectors.join(
        expected, ["tweet_id", "label"], "left_anti"
    ).count():
        raise RuntimeError(
            f"{n_mismatches} matrix rows do not have their own tweet's label"
        )
