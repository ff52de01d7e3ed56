"""Check that every analysis expressible in SQL matches its reference query in DuckDB."""

import pytest

from penprint.plans import (
    bayes,
    bayes_sql,
    corpus,
    corpus_sql,
    explanations,
    explanations_sql,
    live,
    live_sql,
    loading,
    loading_sql,
    matrices,
    matrices_sql,
    terms,
    terms_sql,
)
from tests.compare import assert_matches_sql
from tests.shapes import assert_schema_and_unique_keys

STATEMENTS = {
    loading.read_tweets_csv: loading_sql.EXPORTED_TWEETS,
    loading.read_tweets_csv_by_splits: loading_sql.EXPORTED_TWEETS,
    loading.csv_problems: loading_sql.EXPORT_VALIDATION_ERRORS,
    loading.csv_column_types: loading_sql.EXPORT_COLUMN_TYPES,
    loading.load_clean_tweets: loading_sql.CLEAN_EXPORTED_TWEETS,
    loading.load_csv_all_columns: loading_sql.EXPORTED_CELLS,
    loading.csv_dates_and_times: loading_sql.EXPORTED_TIMES,
    loading.merge_feed_into_tweets: loading_sql.MERGED_TWEETS,
    loading.refresh_author_matrix: loading_sql.REFRESHED_AUTHOR_MATRIX,
    corpus.table_profile: corpus_sql.TABLE_PROFILE,
    corpus.first_look_report: corpus_sql.EXPLORATORY_REPORT,
    corpus.build_corpus: corpus_sql.CORPUS,
    corpus.original_tweets_corpus: corpus_sql.ORIGINAL_TWEETS_CORPUS,
    corpus.corpus_summary: corpus_sql.CORPUS_SUMMARY,
    corpus.corpus_subset_summary: corpus_sql.CORPUS_SUBSET_SUMMARY,
    corpus.document_lookup: corpus_sql.DOCUMENT_LOOKUP,
    corpus.corpus_milestones: corpus_sql.CORPUS_PERCENTILE_TWEETS,
    corpus.tokens_full: corpus_sql.TOKEN_TABLE,
    corpus.tokens_words: corpus_sql.WORD_TABLE,
    corpus.tokens_tweets: corpus_sql.TWEET_WORD_TABLE,
    corpus.token_bigrams: corpus_sql.BIGRAM_TABLE,
    corpus.split_sentences: corpus_sql.SENTENCE_TABLE,
    corpus.distinct_counts_per_tweet: corpus_sql.DISTINCT_COUNTS_PER_TWEET,
    corpus.activity_by_date: corpus_sql.ACTIVITY_BY_DATE,
    corpus.activity_by_hour: corpus_sql.ACTIVITY_BY_HOUR,
    corpus.distinct_length_by_date: corpus_sql.DISTINCT_LENGTH_BY_DATE,
    terms.kwic_exact: terms_sql.EXACT_CONCORDANCE,
    terms.kwic_glob: terms_sql.WILDCARD_CONCORDANCE,
    terms.keyword_context_terms: terms_sql.KEYWORD_CONTEXT_TERMS,
    terms.watchlist_hits_by_author: terms_sql.WATCHLIST_HITS_BY_AUTHOR,
    terms.hashtag_echoes: terms_sql.HASHTAG_ECHOES,
    terms.top_features_report: terms_sql.TOP_FEATURES,
    terms.content_words: terms_sql.CONTENT_WORDS,
    terms.frequent_words: terms_sql.FREQUENT_WORDS,
    terms.word_counts_by_author: terms_sql.WORD_COUNTS_BY_AUTHOR,
    terms.top_terms_per_author: terms_sql.TOP_TERMS_PER_AUTHOR,
    terms.top_bigrams_by_month: terms_sql.TOP_BIGRAMS_BY_MONTH,
    terms.cloud_terms: terms_sql.CLOUD_TERMS,
    terms.cloud_top_words: terms_sql.CLOUD_TOP_WORDS,
    terms.cloud_words_by_author: terms_sql.CLOUD_WORDS_BY_AUTHOR,
    terms.comparison_terms: terms_sql.COMPARISON_TERMS,
    matrices.dtm_raw: matrices_sql.RAW_MATRIX,
    matrices.dtm_bigrams: matrices_sql.BIGRAM_MATRIX,
    matrices.dtm_clean: matrices_sql.CLEAN_MATRIX,
    matrices.dtm_by_author: matrices_sql.AUTHOR_MATRIX,
    matrices.dtm_block: matrices_sql.MATRIX_BLOCKS,
    matrices.wide_tables: matrices_sql.WIDE_TABLES,
    matrices.dtm_shapes: matrices_sql.MATRIX_SHAPES,
    matrices.train_test_split: matrices_sql.TRAIN_TEST_SPLIT,
    matrices.stratified_split: matrices_sql.STRATIFIED_SPLIT,
    matrices.split_vocabulary: matrices_sql.SPLIT_VOCABULARY,
    matrices.vocabulary_overlap: matrices_sql.VOCABULARY_OVERLAP,
    matrices.training_vocabulary: matrices_sql.TRAINING_VOCABULARY,
    matrices.dtm_aligned_test: matrices_sql.ALIGNED_TEST_MATRIX,
    matrices.features_match: matrices_sql.FEATURES_MATCH,
    matrices.dtm_shared_words: matrices_sql.SHARED_WORD_MATRIX,
    matrices.dtm_shared_block: matrices_sql.SHARED_WORD_BLOCK,
    matrices.tweets_kept_in_matrix: matrices_sql.TWEETS_IN_MATRIX,
    matrices.sparse_vectors: matrices_sql.SPARSE_VECTORS,
    bayes.bayes_fit: bayes_sql.MODEL,
    bayes.bayes_predict: bayes_sql.PREDICTIONS,
    bayes.bayes_correct_tweets: bayes_sql.CORRECT_TWEETS,
    bayes.bayes_accuracy: bayes_sql.ACCURACY,
    bayes.bayes_threshold_curve: bayes_sql.THRESHOLD_CURVE,
    bayes.bayes_telling_terms: bayes_sql.INFORMATIVE_TERMS,
    bayes.score_new_texts: bayes_sql.NEW_TEXT_SCORES,
    bayes.attribute_with_saved_preparation: bayes_sql.NEW_TEXT_SCORES_BY_TRIGRAMS,
    bayes.classify_authors_from_csv: bayes_sql.EXPORT_PREDICTIONS,
    bayes.bayes_cross_validation: bayes_sql.CROSS_VALIDATION,
    bayes.bayes_accuracy_over_time: bayes_sql.ACCURACY_OVER_TIME,
    bayes.bayes_leading_authors: bayes_sql.TOP_AUTHOR_PREDICTIONS,
    bayes.bayes_long_documents: bayes_sql.LANGUAGE_PREDICTIONS,
    explanations.word_removal_effects: explanations_sql.WORD_REMOVAL_EFFECTS,
    live.stream_load_csv_files: live_sql.LOADED_EXPORTS,
    live.stream_latest_tweets: live_sql.LATEST_TWEETS,
    live.stream_activity_by_date: live_sql.FEED_ACTIVITY_BY_DATE,
    live.stream_keyword_contexts: live_sql.FEED_KEYWORD_CONTEXTS,
    live.stream_daily_top_terms: live_sql.DAILY_TOP_TERMS,
    live.stream_score_tweets: live_sql.FEED_SCORES,
    live.stream_update_bayes: live_sql.UPDATED_MODEL,
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("analysis", STATEMENTS, ids=lambda analysis: analysis.__name__)
def test_analysis_matches_reference_sql(spark, data_dirs, analysis, archive):
    data_dir = data_dirs[archive]
    result_df = analysis(spark, data_dir)
    assert_schema_and_unique_keys(
        analysis,
        result_df,
        assert_matches_sql(result_df, STATEMENTS[analysis], data_dir),
    )
