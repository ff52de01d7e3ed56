"""Lasso, gradient-boosted tree and SVM classifiers for the target author."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, try_divide

from penprint.jobs import attribution, training
from penprint.models.boosting import fit_boosted_trees
from penprint.models.lasso import fit_lasso_path
from penprint.models.svm import certify_svm, fit_mllib_svm, fit_svm
from penprint.plans import inputs
from penprint.plans.inputs import empty_on_missing_class
from penprint.session import run_concurrently
from penprint.sources.tables import read_table
from penprint.sources.workspace import make_unique_path

_CERTIFICATES_SCHEMA = (
    "model string, objective double, lower_bound double, upper_bound double"
)


def _actual_label() -> Column:
    return col("label").alias("actual_label")


@empty_on_missing_class("step int, word string, penalty double, coefficient double")
def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save lasso models at five decreasing penalties and return their word coefficients."""
    path = fit_lasso_path(inputs.build_word_features(spark, data_dir))
    training.save_lasso_path(path, make_unique_path(spark, "lasso"))
    coefficients = path.coefficients().withColumnsRenamed(
        {"term": "word", "weight": "coefficient"}
    )
    return coefficients.select("step", "word", "penalty", "coefficient")


@empty_on_missing_class(
    "tweet_id long, step int, penalty double, actual_label boolean, p_true double, "
    "predict_label boolean"
)
def lasso_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test tweets at each penalty on the lasso regularization path."""
    features = inputs.build_word_features(spark, data_dir)
    predictions = fit_lasso_path(features).predict_vectors(features.test_vectors)
    return predictions.select(
        "tweet_id", "step", "penalty", _actual_label(), "p_true", "predict_label"
    )


@empty_on_missing_class(
    "word string, coefficient double, step int, penalty double, validation_loss double, "
    "test_accuracy double"
)
def choose_lasso_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of 100 lasso penalties on a validation split and save that model."""
    best = training.select_best_lasso(
        read_table(spark, data_dir, "tweets"),
        make_unique_path(spark, "chosen-lasso"),
        inputs.TARGET_AUTHOR,
        inputs.stop_words(spark, data_dir),
    )
    summary_columns = {
        name: lit(value) for name, value in zip(best._fields[1:], best[1:])
    }
    return (
        best.model.coefficients()
        .toDF("word", "coefficient")
        .withColumns(summary_columns)
    )


@empty_on_missing_class(
    "step int, penalty double, n_words long, upper_bound double, lower_bound double"
)
def lasso_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lasso step's active word count, objective and lower bound on the optimum."""
    return fit_lasso_path(inputs.build_word_features(spark, data_dir)).summary()


@empty_on_missing_class(
    "tweet_id long, actual_label boolean, p_true double, predict_label boolean"
)
def boosted_trees_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 50-tree boosted model, then score the test tweets."""
    features = inputs.build_word_features(spark, data_dir)
    model = fit_boosted_trees(features)
    model.save(make_unique_path(spark, "boosted-trees"))
    predictions = model.predict_vectors(features.test_vectors)
    return predictions.select("tweet_id", _actual_label(), "p_true", "predict_label")


@empty_on_missing_class(
    "tree int, node int, word string, threshold double, leaf_value double, n_tweets long, "
    "n_true long, base_margin double"
)
def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 boosted trees and return each split and leaf with its training tweet counts."""
    features = inputs.build_word_features(spark, data_dir)
    model = fit_boosted_trees(features)
    nodes = model.describe(features.training_vectors)
    renamed_nodes = nodes.withColumnsRenamed({"term": "word", "n_rows": "n_tweets"})
    return renamed_nodes.withColumn("base_margin", lit(model.intercept))


@empty_on_missing_class(
    "n_trees int, n_train long, n_test long, train_error double, test_error double"
)
def boosted_error_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error per boosting iteration to show whether more trees help."""
    features = inputs.build_word_features(spark, data_dir)
    is_train = col("is_train")
    is_error = col("label") != col("predict_label")
    n_train = count_if(is_train)
    n_test = count_if(~is_train)
    return (
        fit_boosted_trees(features)
        .staged_predictions(features.vectors)
        .groupBy("n_trees")
        .agg(
            n_train.alias("n_train"),
            n_test.alias("n_test"),
            try_divide(count_if(is_train & is_error), n_train).alias("train_error"),
            try_divide(count_if(~is_train & is_error), n_test).alias("test_error"),
        )
    )


@empty_on_missing_class("word string, weight double")
def svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear SVM and return its word weights."""
    model = fit_svm(inputs.build_word_features(spark, data_dir))
    model.save(make_unique_path(spark, "svm"))
    return model.coefficients().withColumnRenamed("term", "word")


@empty_on_missing_class(_CERTIFICATES_SCHEMA)
def svm_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective and bounds on the optimum for the MLlib and refined SVMs."""
    features = inputs.build_word_features(spark, data_dir)
    models = {"mllib": fit_mllib_svm(features)}
    models["refined"] = fit_svm(features, start=models["mllib"])
    certificates = run_concurrently(
        spark, *[partial(certify_svm, features, m) for m in models.values()]
    )
    return spark.createDataFrame(
        [(name, *c) for name, c in zip(models, certificates)], _CERTIFICATES_SCHEMA
    )


@empty_on_missing_class(
    "tweet_id long, actual_label boolean, margin double, predict_label boolean"
)
def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVM margin and predicted label for each test tweet."""
    features = inputs.build_word_features(spark, data_dir)
    predictions = fit_svm(features).predict_vectors(features.test_vectors)
    return predictions.select("tweet_id", _actual_label(), "margin", "predict_label")


@empty_on_missing_class(
    "model string, n_train long, n_test long, n_features long, majority_share double, "
    "n_correct long, accuracy double"
)
def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the holdout accuracy of all three classifiers on the same word counts."""
    return training.compare_word_models(
        read_table(spark, data_dir, "tweets"),
        make_unique_path(spark, "comparison"),
        inputs.TARGET_AUTHOR,
        inputs.stop_words(spark, data_dir),
    )


@empty_on_missing_class(
    "text_id long, p_bayes double, p_lasso double, p_boosted double, svm_margin double, votes int"
)
def score_new_texts_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all four models, score the unlabeled texts and count positive votes."""
    output_dir = make_unique_path(spark, "all-models")
    word_model_paths, bayes_path = run_concurrently(
        spark,
        lambda: training.train_word_models(
            inputs.build_word_features(spark, data_dir), output_dir
        ),
        lambda: inputs.fit_and_save_author_model(spark, data_dir, output_dir),
    )
    texts = inputs.new_texts(spark, data_dir)
    scores = attribution.score_with_models(
        {"bayes": bayes_path} | word_model_paths, texts, "text_id", output_dir
    )
    return scores.select(
        "text_id",
        col("bayes.p_true").alias("p_bayes"),
        col("lasso.p_true").alias("p_lasso"),
        col("boosted_trees.p_true").alias("p_boosted"),
        col("svm.margin").alias("svm_margin"),
        "votes",
    )
