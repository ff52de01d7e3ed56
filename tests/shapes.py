"""Expected output schema and unique key for each analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from penprint.plans.inputs import Analysis
from tests.compare import collect_sorted_rows

# An asterisk marks a key column. Results without a key have a single row.
OUTPUT_SCHEMAS = {
    "read_tweets_csv": (
        "*file_id bigint, *record_num bigint, tweet_id bigint, handle string, text string, "
        "is_retweet boolean, original_author string, time string, lang string, "
        "retweet_count bigint, favorite_count bigint, source_url string"
    ),
    "csv_problems": (
        "*file_id bigint, *record_num bigint, *problem string, *column_name string, found string"
    ),
    "csv_column_types": (
        "*column_name string, n_files bigint, n_values bigint, n_boolean bigint, "
        "n_integer bigint, n_number bigint, inferred_type string"
    ),
    "load_clean_tweets": (
        "*tweet_num bigint, author string, text string, retweet_count bigint, "
        "favorite_count bigint, source_url string, date date, hour int"
    ),
    "load_csv_all_columns": (
        "*file_id bigint, *record_num bigint, *column_name string, data_type string, "
        "as_boolean boolean, as_bigint bigint, as_double double, as_string string"
    ),
    "csv_dates_and_times": (
        "*file_id bigint, *record_num bigint, *column_name string, data_type string, "
        "as_date date, as_timestamp timestamp_ntz"
    ),
    "merge_feed_into_tweets": (
        "*tweet_id bigint, handle string, text string, is_retweet boolean, "
        "original_author string, time string, lang string, retweet_count bigint, "
        "favorite_count bigint, source_url string, outcome string"
    ),
    "refresh_author_matrix": "*author string, *term string, n bigint, n_before bigint",
    "table_profile": (
        "*table_name string, position int, *column_name string, data_type string, n_rows bigint, "
        "n_null bigint"
    ),
    "first_look_report": "*report string, *rank bigint, value_a string, value_b string, n bigint",
    "build_corpus": (
        "*tweet_id bigint, tweet_num bigint, doc_name string, author string, text string, "
        "retweet_count bigint, favorite_count bigint, source_url string, date date, hour int"
    ),
    "original_tweets_corpus": (
        "*tweet_id bigint, tweet_num bigint, author string, text string, date date, hour int"
    ),
    "corpus_summary": (
        "*tweet_id bigint, author string, date date, hour int, n_types int, n_tokens int, "
        "n_sentences int"
    ),
    "corpus_subset_summary": (
        "*tweet_id bigint, doc_name string, author string, date date, n_types int, n_tokens int, "
        "n_sentences int"
    ),
    "document_lookup": (
        "*lookup string, *tweet_num bigint, doc_name string, tweet_id bigint, author string, "
        "text string"
    ),
    "corpus_milestones": (
        "*percent int, tweet_num bigint, tweet_id bigint, author string, date date, text string"
    ),
    "tokens_full": "*tweet_id bigint, *pos int, token string",
    "tokens_words": "*tweet_id bigint, *pos int, word string",
    "tokens_tweets": "*tweet_id bigint, *pos int, word string",
    "token_bigrams": "*tweet_id bigint, *pos int, bigram string",
    "split_sentences": "*tweet_id bigint, *pos int, sentence string, sentence_lower string",
    "distinct_counts_per_tweet": "*tweet_id bigint, n_sentences int, n_words int",
    "activity_by_date": (
        "*author string, *date date, no_tweets bigint, avg_words double, avg_sentences double"
    ),
    "activity_by_hour": (
        "*author string, *hour int, no_tweets bigint, avg_words double, avg_sentences double"
    ),
    "distinct_length_by_date": "*author string, *date date, avg_sentences double, avg_words double",
    "kwic_exact": (
        "*keyword string, *tweet_id bigint, *pos int, pre string, hit string, post string"
    ),
    "kwic_glob": "*keyword string, *tweet_id bigint, *pos int, pre string, hit string, post string",
    "keyword_context_terms": (
        "*keyword string, *rank int, term string, n bigint, n_before bigint, n_after bigint"
    ),
    "watchlist_hits_by_author": (
        "*pattern_id bigint, *author string, n_hits bigint, n_tweets bigint, n_forms bigint"
    ),
    "hashtag_echoes": "*tag string, n_uses bigint, n_hits bigint, n_tweets bigint, n_forms bigint",
    "top_features_report": "*matrix string, *rank int, term string, n bigint",
    "content_words": "*tweet_id bigint, author string, date date, hour int, *pos int, word string",
    "frequent_words": "*word string, n bigint, rank bigint",
    "word_counts_by_author": "*author string, *word string, n bigint",
    "top_terms_per_author": "*author string, *rank int, term string, n bigint, share double",
    "top_bigrams_by_month": "*month date, *rank int, bigram string, n bigint, n_tweets bigint",
    "cloud_terms": "*term string, n bigint, rel_size double, rank bigint",
    "cloud_top_words": "*word string, n bigint, rel_size double, rank int",
    "cloud_words_by_author": "*rank int, author string, word string, n bigint, colour string",
    "comparison_terms": (
        "*term string, author string, n bigint, n_total bigint, rate double, weight double"
    ),
    "dtm_raw": "*tweet_id bigint, *term string, n bigint",
    "dtm_bigrams": "*tweet_id bigint, *term string, n bigint",
    "dtm_stemmed": "*tweet_id bigint, *term string, n bigint",
    "dtm_clean": "*tweet_id bigint, *term string, n bigint",
    "dtm_by_author": "*author string, *term string, n bigint",
    "dtm_block": (
        "*matrix string, *row_num int, *col_num int, row_name string, term string, n bigint"
    ),
    "wide_tables": (
        "*table_name string, *row_num bigint, row_name string, header string, cells string"
    ),
    "dtm_shapes": (
        "*matrix string, n_rows bigint, n_filled_rows bigint, n_terms bigint, n_cells bigint, "
        "total bigint, density double"
    ),
    "train_test_split": "*tweet_id bigint, is_train boolean, label boolean",
    "stratified_split": "*tweet_id bigint, author string, is_train boolean",
    "split_vocabulary": "*word string, in_train boolean, in_test boolean, is_shared boolean",
    "vocabulary_overlap": "n_train_words bigint, n_test_words bigint, n_shared bigint",
    "training_vocabulary": "*term string, term_id bigint, n bigint, n_tweets bigint",
    "dtm_aligned_test": "*tweet_id bigint, *term_id bigint, term string, n bigint",
    "features_match": (
        "*stage string, n_train bigint, n_test bigint, n_only_train bigint, n_only_test bigint, "
        "n_same_position bigint, is_match boolean"
    ),
    "dtm_shared_words": "*tweet_id bigint, *word string, is_train boolean, n bigint",
    "dtm_shared_block": "*row_num int, *col_num int, tweet_id bigint, word string, n bigint",
    "tweets_kept_in_matrix": (
        "*tweet_id bigint, is_train boolean, label boolean, author string, text string"
    ),
    "sparse_vectors": (
        "*tweet_id bigint, is_train boolean, label boolean, n_features bigint, n_nonzero int, "
        "entries string"
    ),
    "approx_vocabulary_by_author": (
        "*author string, n_tweets bigint, n_words bigint, approx_distinct_words bigint"
    ),
    "approx_vocabulary_overlap": (
        "n_train bigint, n_test bigint, approx_train_words bigint, approx_test_words bigint, "
        "approx_shared bigint"
    ),
    "approx_frequent_bigrams": "*term string, approx_n bigint, n_total bigint",
    "approx_length_quantiles": (
        "*author string, n_tweets bigint, p25 int, p50 int, p75 int, p95 int, max_tokens int"
    ),
    "bayes_fit": (
        "*term string, n_true bigint, n_false bigint, p_given_true double, p_given_false double"
    ),
    "bayes_predict": (
        "*tweet_id bigint, actual_label boolean, predict_label boolean, p_true double, "
        "p_false double"
    ),
    "bayes_correct_tweets": "*tweet_id bigint, label boolean, p_true double, text string",
    "bayes_accuracy": (
        "n_test bigint, true_pos bigint, true_neg bigint, false_pos bigint, false_neg bigint, "
        "accuracy double, majority_share double"
    ),
    "bayes_threshold_curve": (
        "*rank bigint, threshold double, true_pos bigint, false_pos bigint, precision double, "
        "recall double, false_pos_rate double, accuracy double"
    ),
    "bayes_telling_terms": (
        "*label boolean, *rank int, term string, n_true bigint, n_false bigint, "
        "likelihood_ratio double"
    ),
    "score_new_texts": (
        "*text_id bigint, n_known bigint, predict_label boolean, p_true double, p_false double"
    ),
    "classify_authors_from_csv": (
        "*tweet_num bigint, actual_label boolean, predict_label boolean, p_true double, "
        "accuracy double"
    ),
    "classify_with_own_preparation": (
        "*tweet_id bigint, actual_label boolean, n_known bigint, predict_label boolean, "
        "p_true double, accuracy double"
    ),
    "bayes_feature_comparison": (
        "*features string, n_terms bigint, n_test bigint, n_correct bigint, accuracy double"
    ),
    "bayes_cross_validation": (
        "*fold int, n_train bigint, n_terms bigint, n_test bigint, n_correct bigint, "
        "accuracy double"
    ),
    "bayes_accuracy_over_time": (
        "*date date, n_test bigint, n_actual_true bigint, n_predicted_true bigint, "
        "n_correct bigint, accuracy double"
    ),
    "bayes_leading_authors": (
        "*tweet_id bigint, actual_class int, predict_class int, predict_author string, "
        "probability double"
    ),
    "bayes_long_documents": (
        "*doc_id bigint, actual_lang string, predict_lang string, probability double"
    ),
    "attribute_with_saved_preparation": (
        "*text_id bigint, n_known bigint, predict_label boolean, p_true double, p_false double"
    ),
    "choose_lasso_model": (
        "*word string, coefficient double, step int, penalty double, validation_loss double, "
        "test_accuracy double"
    ),
    "lasso_certificates": (
        "*step int, penalty double, n_words bigint, upper_bound double, lower_bound double"
    ),
    "svm_certificates": "*model string, objective double, lower_bound double, upper_bound double",
    "lasso_path": "*step int, *word string, penalty double, coefficient double",
    "lasso_predict": (
        "*tweet_id bigint, *step int, penalty double, actual_label boolean, p_true double, "
        "predict_label boolean"
    ),
    "boosted_trees_predict": (
        "*tweet_id bigint, actual_label boolean, p_true double, predict_label boolean"
    ),
    "boosted_trees_fit": (
        "*tree int, *node int, word string, threshold double, leaf_value double, n_tweets bigint, "
        "n_true bigint, base_margin double"
    ),
    "boosted_error_by_tree_count": (
        "*n_trees int, n_train bigint, n_test bigint, train_error double, test_error double"
    ),
    "svm_fit": "*word string, weight double",
    "svm_predict": "*tweet_id bigint, actual_label boolean, margin double, predict_label boolean",
    "compare_classifiers": (
        "*model string, n_train bigint, n_test bigint, n_features bigint, majority_share double, "
        "n_correct bigint, accuracy double"
    ),
    "score_new_texts_all_models": (
        "*text_id bigint, p_bayes double, p_lasso double, p_boosted double, svm_margin double, "
        "votes int"
    ),
    "explanation_variants": (
        "*tweet_id bigint, *variant int, n_features int, n_kept int, variant_text string, "
        "weight double, p_true double"
    ),
    "explain_requested_tweets": (
        "*tweet_id bigint, *rank int, label boolean, label_prob double, feature string, "
        "feature_weight double, supports boolean, model_intercept double, "
        "model_prediction double, model_r2 double"
    ),
    "explanation_spans": (
        "*tweet_id bigint, *pos int, token string, char_start int, char_length int, "
        "feature_weight double, supports boolean"
    ),
    "explanation_word_summary": (
        "*label boolean, *feature string, n_cases bigint, n_chosen bigint, n_supports bigint, "
        "mean_weight double"
    ),
    "explain_correct_bayes": (
        "*tweet_id bigint, *rank int, label boolean, label_prob double, feature string, "
        "feature_weight double, supports boolean, model_intercept double, "
        "model_prediction double, model_r2 double"
    ),
    "explain_correct_boosted": (
        "*tweet_id bigint, *rank int, label boolean, label_prob double, feature string, "
        "feature_weight double, supports boolean, model_intercept double, "
        "model_prediction double, model_r2 double"
    ),
    "explain_worst_errors": (
        "*tweet_id bigint, *rank int, label boolean, label_prob double, feature string, "
        "feature_weight double, supports boolean, model_intercept double, "
        "model_prediction double, model_r2 double"
    ),
    "explain_across_models": (
        "*model string, *tweet_id bigint, *rank int, label boolean, label_prob double, "
        "feature string, feature_weight double, supports boolean, model_intercept double, "
        "model_prediction double, model_r2 double"
    ),
    "explain_leading_authors": (
        "*tweet_id bigint, *rank int, predict_class int, predict_author string, "
        "label_prob double, feature string, feature_weight double, supports boolean, "
        "model_intercept double, model_prediction double, model_r2 double"
    ),
    "explain_any_scorer": (
        "*tweet_id bigint, *rank int, label boolean, label_prob double, feature string, "
        "feature_weight double, supports boolean, model_intercept double, "
        "model_prediction double, model_r2 double"
    ),
    "explain_short_texts": (
        "*text_id bigint, *feature string, label boolean, label_prob double, "
        "feature_weight double, model_intercept double, model_prediction double, model_r2 double"
    ),
    "word_removal_effects": (
        "*tweet_id bigint, *feature string, label boolean, label_prob double, "
        "prob_without double, flips boolean"
    ),
    "stream_load_csv_files": (
        "*file_id bigint, *record_num bigint, tweet_id bigint, author string, text string, "
        "retweet_count bigint, favorite_count bigint, source_url string, date date, hour int"
    ),
    "stream_latest_tweets": (
        "*tweet_id bigint, delivery_id bigint, received_at timestamp_ntz, author string, "
        "text string, retweet_count bigint, favorite_count bigint, source_url string, date date, "
        "hour int"
    ),
    "stream_activity_by_date": (
        "*author string, *date date, no_tweets bigint, avg_words double, avg_sentences double"
    ),
    "stream_keyword_contexts": (
        "*pattern_id bigint, *tweet_id bigint, *pos int, *pre string, *hit string, *post string"
    ),
    "stream_daily_top_terms": "*date date, *rank int, term string, n bigint",
    "stream_score_tweets": (
        "*delivery_id bigint, tweet_id bigint, predict_label boolean, p_true double, "
        "actual_label boolean, is_correct boolean"
    ),
    "stream_update_bayes": (
        "*term string, n_true bigint, n_false bigint, p_given_true double, p_given_false double"
    ),
}
OUTPUT_SCHEMAS["read_tweets_csv_by_splits"] = OUTPUT_SCHEMAS["read_tweets_csv"]


def assert_schema_and_unique_keys(
    analysis: Analysis, result_df: DataFrame, rows: Sequence[tuple]
) -> None:
    """Assert that `result_df` has the expected schema and `rows` has no duplicate keys."""
    columns = OUTPUT_SCHEMAS[analysis.__name__].split(", ")
    assert result_df.dtypes == [
        tuple(column.removeprefix("*").split()) for column in columns
    ]
    key_indices = [
        index for index, column in enumerate(columns) if column.startswith("*")
    ]
    assert len({tuple(row[index] for index in key_indices) for row in rows}) == len(
        rows
    )


def collect_validated_rows(
    analysis: Analysis, spark: SparkSession, data_dir: str
) -> list[tuple]:
    """Run an analysis, validate its schema and key uniqueness, and return its sorted rows."""
    result_df = analysis(spark, data_dir)
    rows = collect_sorted_rows(result_df)
    assert_schema_and_unique_keys(analysis, result_df, rows)
    return rows
