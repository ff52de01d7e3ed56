"""Naive Bayes authorship attribution: training, prediction and evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from penprint.functions.arrays import ngrams
from penprint.functions.preparation import TextPreprocessor, SqlTokenizer
from penprint.functions.tokens import split_characters
from penprint.jobs.attribution import (
    attribute_with_saved_model,
    explain_correct_bayes_predictions,
    score_texts,
)
from penprint.jobs.training import classify_exports, held_out, save_models
from penprint.models.bayes import NaiveBayes
from penprint.models.cross_validation import cross_validate
from penprint.models.evaluation import correct_predictions, evaluate, threshold_curve
from penprint.models.multiclass import MulticlassBayes
from penprint.models.saved import load_model
from penprint.models.trials import compare_preparations
from penprint.operators.splits import assign_folds, random_split
from penprint.plans import inputs
from penprint.plans.corpus import CUT_OFF_DATE
from penprint.sources.tables import read_table, spread
from penprint.sources.workspace import make_unique_path

N_FOLDS = 5
CHARACTER_TRIGRAMS = SqlTokenizer(
    """transform(array(split(text, '')), letters -> array_compact(
        transform(letters, (letter, i) -> letter || get(letters, i + 1) || get(letters, i + 2))
    ))[0]"""
)


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model, documents = inputs.fit_author_model(spark, data_dir)
    return model.predict(held_out(documents))


def _character_trigrams(text: Column) -> Column:
    return ngrams(split_characters(text), sizes=[3], between="")


def bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the target author's model. Return term counts and probabilities by class."""
    model_path = inputs.fit_and_save_author_model(
        spark, data_dir, make_unique_path(spark, "bayes")
    )
    return load_model(spark, model_path).likelihoods()


def bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual label, predicted label and class probabilities for each test tweet."""
    return _predictions(spark, data_dir).select(
        "tweet_id",
        col("label").alias("actual_label"),
        "predict_label",
        "p_true",
        "p_false",
    )


def bayes_correct_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correctly classified test tweets with their text, as candidates for explanation."""
    model, documents = inputs.fit_author_model(spark, data_dir)
    correct = correct_predictions(model.predict(held_out(documents)))
    texts = held_out(documents).drop("label")
    return correct.join(texts, "tweet_id").select("tweet_id", "label", "p_true", "text")


def bayes_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold-out accuracy, confusion matrix counts and majority-class baseline."""
    return evaluate(_predictions(spark, data_dir)).drop("n_correct")


def bayes_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and accuracy by log-odds threshold, to tune for a rare author."""
    return threshold_curve(_predictions(spark, data_dir))


def bayes_telling_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most informative terms for each class: the target author and all others."""
    model, _ = inputs.fit_author_model(spark, data_dir)
    return model.telling_terms(k=50)


def score_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabeled texts using only the saved model, then write and return the scores."""
    output_dir = make_unique_path(spark, "bayes")
    model_path = inputs.fit_and_save_author_model(spark, data_dir, output_dir)
    scores = score_texts(
        model_path, inputs.new_texts(spark, data_dir), f"{output_dir}/scores"
    )
    return scores.select("text_id", "n_known", "predict_label", "p_true", "p_false")


def classify_authors_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save Naive Bayes on CSV exports. Return hold-out predictions and accuracy."""
    predictions = classify_exports(
        spark,
        inputs.create_export_folder(spark, data_dir),
        make_unique_path(spark, "classify"),
        inputs.TARGET_AUTHOR,
        inputs.stop_words(spark, data_dir),
    )
    return predictions.select(
        "tweet_num",
        col("label").alias("actual_label"),
        "predict_label",
        "p_true",
        "accuracy",
    )


def classify_with_own_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and explain the model with a custom character trigram tokenizer."""
    run = explain_correct_bayes_predictions(
        read_table(spark, data_dir, "tweets"),
        make_unique_path(spark, "own-preparation"),
        inputs.TARGET_AUTHOR,
        TextPreprocessor(tokenizer=_character_trigrams),
    )
    accuracy = lit(run.accuracy).cast("double").alias("accuracy")
    predictions = run.predictions.withColumnRenamed("label", "actual_label")
    return predictions.select(
        "tweet_id", "actual_label", "n_known", "predict_label", "p_true", accuracy
    )


def attribute_with_saved_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new texts with a model that was saved together with its custom tokenizer."""
    documents = inputs.load_train_test_tweets(spark, data_dir)
    output_dir = make_unique_path(spark, "saved-preparation")
    model = NaiveBayes.fit(
        documents.filter("is_train"), TextPreprocessor(CHARACTER_TRIGRAMS)
    )
    model_path = save_models({"bayes": model}, spark, output_dir)["bayes"]
    test_df = held_out(documents)
    scores = attribute_with_saved_model(
        model_path, test_df, inputs.new_texts(spark, data_dir), output_dir
    )
    return scores.select("text_id", "n_known", "predict_label", "p_true", "p_false")


def bayes_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hold-out accuracy of five preprocessing configurations on the same split."""
    tweets = inputs.load_train_test_tweets(spark, data_dir)
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    preprocessors = {
        "raw": TextPreprocessor.raw(),
        "bigrams": TextPreprocessor.bigrams(),
        "clean": clean_config,
        "stemmed": inputs.build_stemmed_term_config(spark, data_dir),
        "clean_originals": clean_config,
    }
    row_filters = {"clean_originals": ~col("is_retweet")}
    report = compare_preparations(tweets, "tweet_id", preprocessors, row_filters)
    return report.withColumnRenamed("trial", "features")


def bayes_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return per-fold accuracy to assess its stability."""
    label = (col("handle") == inputs.TARGET_AUTHOR).alias("label")
    tweets = read_table(spark, data_dir, "tweets").select("tweet_id", label, "text")
    documents = assign_folds(tweets.dropna(subset="label"), "tweet_id", N_FOLDS)
    report = cross_validate(
        documents, inputs.build_clean_term_config(spark, data_dir), N_FOLDS
    )
    return report.select(
        "fold", "n_train", "n_terms", "n_test", "n_correct", "accuracy"
    )


def bayes_accuracy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on tweets through the cut-off date and return daily accuracy on later tweets."""
    label = (col("author") == inputs.TARGET_AUTHOR).alias("label")
    tweets = inputs.load_authored_tweets(spark, data_dir).select(
        "tweet_id", "date", label, "text"
    )
    is_test = col("date") > CUT_OFF_DATE
    model = NaiveBayes.fit(
        tweets.filter(~is_test), inputs.build_clean_term_config(spark, data_dir)
    )
    return evaluate(model.predict(tweets.filter(is_test)), ["date"]).select(
        "date",
        "n_test",
        (col("true_pos") + col("false_neg")).alias("n_actual_true"),
        (col("true_pos") + col("false_pos")).alias("n_predicted_true"),
        "n_correct",
        "accuracy",
    )


def bayes_leading_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each test tweet to one of the ten most active authors, or to class 0 (other)."""
    model, documents = inputs.fit_top_authors_model(spark, data_dir)
    test_df = held_out(documents).select(
        "tweet_id", expr("label.number AS actual_class"), "text"
    )
    return model.predict(test_df).selectExpr(
        "tweet_id",
        "actual_class",
        "predict_label.number AS predict_class",
        "predict_label.author AS predict_author",
        "probability",
    )


def bayes_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the long-document corpus and predict the language of each held-out document."""
    corpus = read_table(spark, data_dir, "documents").withColumnRenamed("lang", "label")
    documents = random_split(corpus.dropna(subset="label"), "doc_id")
    documents = spread(documents, "doc_id")
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    model = MulticlassBayes.fit(documents.filter("is_train"), clean_config)
    predictions = model.predict(held_out(documents, "doc_id"))
    return predictions.withColumnsRenamed(
        {"label": "actual_lang", "predict_label": "predict_lang"}
    )
