"""Word-level explanations of model predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, size

from penprint.explain import explainer, reports
from penprint.explain.sampling import Sampling
from penprint.functions.preparation import TextPreprocessor
from penprint.jobs import attribution
from penprint.jobs.training import held_out, train_word_models
from penprint.models.base import other_columns
from penprint.models.bayes import NaiveBayes
from penprint.models.evaluation import most_confident_errors
from penprint.operators.ranking import union_with_labels
from penprint.plans import inputs
from penprint.plans.inputs import empty_on_missing_class
from penprint.session import run_concurrently
from penprint.sources.store import write_table
from penprint.sources.tables import read_table
from penprint.sources.workspace import make_unique_path

_EXPLANATION_SCHEMA = (
    "tweet_id long, rank int, label boolean, label_prob double, feature string, "
    "feature_weight double, supports boolean, model_intercept double, model_prediction double, "
    "model_r2 double"
)


def _load_requested_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "explain_requests")
    return attribution.lookup_tweet_texts(
        requests, read_table(spark, data_dir, "tweets")
    )


def _explain_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    (model, _), texts = inputs.fit_author_model(spark, data_dir), _load_requested_texts(
        spark, data_dir
    )
    return texts, explainer.explain(model, texts, "tweet_id")


def explanation_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, weight and score 5,000 word-removal perturbations of each requested tweet."""
    model, _ = inputs.fit_author_model(spark, data_dir)
    return explainer.score_variants(
        model, _load_requested_texts(spark, data_dir), "tweet_id"
    )


def explain_requested_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top six features for each requested tweet's Naive Bayes prediction."""
    _, explanations = _explain_requests(spark, data_dir)
    return write_table(explanations, make_unique_path(spark, "explanations"))


def explanation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested tweet's tokens with their positions and weights for highlighting."""
    return reports.highlight(*_explain_requests(spark, data_dir), "tweet_id")


def explanation_word_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate word importance across the Naive Bayes explanations of all requested tweets."""
    return reports.summarize_words(*_explain_requests(spark, data_dir), "tweet_id")


def explain_correct_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test Naive Bayes, and explain its first six correct predictions."""
    return attribution.explain_correct_bayes_predictions(
        read_table(spark, data_dir, "tweets"),
        make_unique_path(spark, "bayes"),
        inputs.TARGET_AUTHOR,
        inputs.build_clean_term_config(spark, data_dir),
    ).explanations


@empty_on_missing_class(_EXPLANATION_SCHEMA)
def explain_correct_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test boosted trees, and explain their first four correct predictions."""
    return attribution.explain_correct_boosted_predictions(
        read_table(spark, data_dir, "tweets"),
        make_unique_path(spark, "boosted-trees"),
        inputs.TARGET_AUTHOR,
        inputs.stop_words(spark, data_dir),
    )


def explain_worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the most confident Naive Bayes false positives and false negatives, six of each."""
    model, documents = inputs.fit_author_model(spark, data_dir)
    top_errors = most_confident_errors(
        model.predict(held_out(documents)), "tweet_id", k=6
    )
    texts = attribution.lookup_tweet_texts(
        broadcast(top_errors), read_table(spark, data_dir, "tweets")
    )
    return explainer.explain(model, texts, "tweet_id")


@empty_on_missing_class(f"model string, {_EXPLANATION_SCHEMA}")
def explain_across_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the saved lasso, boosted-tree and SVM models' predictions for requested tweets."""
    output_dir = make_unique_path(spark, "word-models")
    texts = _load_requested_texts(spark, data_dir)
    model_paths = train_word_models(
        inputs.build_word_features(spark, data_dir), output_dir
    )
    jobs = [
        partial(
            attribution.explain_texts,
            path,
            texts,
            "tweet_id",
            f"{output_dir}/explanations/{name}",
        )
        for name, path in model_paths.items()
    ]
    return union_with_labels(
        "model", dict(zip(model_paths, run_concurrently(spark, *jobs)))
    )


def explain_leading_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the top-ten-authors model and explain its predictions for requested tweets."""
    output_dir = make_unique_path(spark, "leading-authors")
    texts = _load_requested_texts(spark, data_dir)
    model, _ = inputs.fit_top_authors_model(spark, data_dir)
    model.save(f"{output_dir}/model")
    explanations = attribution.explain_texts(
        f"{output_dir}/model", texts, "tweet_id", f"{output_dir}/explanations"
    )
    label_exprs = ["label.number AS predict_class", "label.author AS predict_author"]
    return explanations.selectExpr(
        "tweet_id", "rank", *label_exprs, "* EXCEPT (tweet_id, rank, label)"
    )


def explain_any_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each requested tweet using a scoring function that averages two models' outputs."""
    train_df = inputs.load_train_test_tweets(spark, data_dir).filter("is_train")
    preprocessors = (
        inputs.build_clean_term_config(spark, data_dir),
        TextPreprocessor.bigrams(),
    )
    models = run_concurrently(
        spark, *[partial(NaiveBayes.fit, train_df, p) for p in preprocessors]
    )

    def predict_mean_probability(texts: DataFrame) -> DataFrame:
        unigram_scores, bigram_scores = (model.predict(texts) for model in models)
        scores = unigram_scores.unionByName(bigram_scores)
        return scores.groupBy(*other_columns(texts)).agg(avg("p_true").alias("p_true"))

    texts = _load_requested_texts(spark, data_dir)
    output_dir = make_unique_path(spark, "explanations")
    return attribution.explain_texts(
        predict_mean_probability, texts, "tweet_id", output_dir
    )


def explain_short_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact explanations from all perturbations of new texts with up to six features."""
    model, _ = inputs.fit_author_model(spark, data_dir)
    is_short = size(explainer.extract_features("text")) <= explainer.N_FEATURES
    texts = inputs.new_texts(spark, data_dir).filter(is_short)
    return explainer.explain(
        model, texts, "text_id", sampling=Sampling(exhaustive=True)
    ).select(
        "text_id",
        "feature",
        "label",
        "label_prob",
        "feature_weight",
        "model_intercept",
        "model_prediction",
        "model_r2",
    )


def word_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how ablating one word at a time changes each test tweet's prediction."""
    model, documents = inputs.fit_author_model(spark, data_dir)
    return reports.compute_ablation_effects(model, held_out(documents), "tweet_id")
