"""Document-term matrices, train/test splits, and the vocabularies and vectors built on them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    when,
    zip_with,
)

from penprint.functions.preparation import TextPreprocessor
from penprint.operators import frequencies, matrix, profile, splits, wide
from penprint.operators.corpus import document_name
from penprint.operators.ranking import union_with_labels
from penprint.operators.term_table import TermTable
from penprint.plans import inputs
from penprint.session import run_concurrently
from penprint.sources.store import write_table
from penprint.sources.tables import counting_tasks, read_table
from penprint.sources.workspace import materialize, make_unique_path

_SHARED_MATRICES = ["shared_train", "shared_test"]


def _build_document_term_matrix(
    spark: SparkSession, data_dir: str, preparation: TextPreprocessor
) -> DataFrame:
    return matrix.document_terms(
        inputs.tweets(spark, data_dir), preparation, ["tweet_id"]
    )


def _get_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    handles = read_table(spark, data_dir, "tweets").select(
        col("handle").alias("author")
    )
    return handles.dropna().distinct()


def _build_shared_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TextPreprocessor, TermTable]:
    documents = inputs.load_train_test_tweets(spark, data_dir)
    word_config = inputs.build_model_word_config(spark, data_dir)
    return (
        documents,
        word_config,
        TermTable(materialize(matrix.shared_terms(documents, word_config))),
    )


def _build_shared_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    documents, word_config, shared_vocab = _build_shared_vocabulary(spark, data_dir)
    return shared_vocab.restrict(
        matrix.document_terms(documents, word_config, ["tweet_id", "is_train"])
    )


def dtm_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document-term matrix of all lowercased tokens."""
    return _build_document_term_matrix(spark, data_dir, TextPreprocessor.raw())


def dtm_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document-term matrix of bigrams."""
    return _build_document_term_matrix(spark, data_dir, TextPreprocessor.bigrams())


def dtm_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document-term matrix of stemmed unigrams and bigrams."""
    return _build_document_term_matrix(
        spark, data_dir, inputs.build_stemmed_term_config(spark, data_dir)
    )


def dtm_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix without URLs, punctuation or stop words, and write it and its vocabulary."""
    output_dir = make_unique_path(spark, "clean-matrix")
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    cells = write_table(
        _build_document_term_matrix(spark, data_dir, clean_config),
        f"{output_dir}/cells",
    )
    write_table(frequencies.term_totals(cells), f"{output_dir}/vocabulary")
    return cells


def dtm_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author-term matrix of clean terms."""
    tweets = inputs.load_authored_tweets(spark, data_dir)
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    return frequencies.term_counts(tweets, clean_config, ["author"])


def dtm_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense, zero-filled top-left blocks of the raw, bigram and author matrices."""
    tweet_ids = matrix.smallest_keys(
        read_table(spark, data_dir, "tweets"), "tweet_id", 10
    )
    authors = matrix.smallest_keys(_get_distinct_authors(spark, data_dir), "author", 2)

    def null_if_not_in(key: str, row_keys: list) -> Column:
        return when(col(key).isin(*row_keys), col(key)).alias(key)

    preprocessors = {
        "raw": TextPreprocessor.raw(),
        "bigrams": TextPreprocessor.bigrams(),
    }
    terms = matrix.apply_preparations(
        inputs.tweets(spark, data_dir), preprocessors, "matrix"
    ).select(
        "matrix",
        null_if_not_in("tweet_id", tweet_ids),
        null_if_not_in("author", authors),
        col("author").isNotNull().alias("has_author"),
        explode("terms").alias("term"),
    )
    cells = materialize(terms.groupBy(terms.columns).agg(count("*").alias("n")))
    raw_cells, bigram_cells = (
        cells.filter(col("matrix") == name) for name in preprocessors
    )
    is_clean = (
        size(inputs.build_clean_term_config(spark, data_dir).terms_among(array("term")))
        > 0
    )
    author_cells = raw_cells.filter(col("has_author") & is_clean)
    row_name = document_name(col("row_num"))

    def build_tweet_block(matrix_cells: DataFrame, n_columns: int) -> DataFrame:
        return matrix.dense_block(
            matrix_cells, "tweet_id", tweet_ids, n_columns
        ).withColumn("row_name", row_name)

    author_block = matrix.dense_block(author_cells, "author", authors, 10)
    blocks = {
        "raw": build_tweet_block(raw_cells, 10),
        "bigrams": build_tweet_block(bigram_cells, 20),
        "by_author": author_block.withColumnRenamed("author", "row_name"),
    }
    output_columns = ["row_num", "col_num", "row_name", "term", "n"]
    return union_with_labels(
        "matrix", {name: block.select(output_columns) for name, block in blocks.items()}
    )


def wide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crosstabs and matrix blocks in wide format and return their rows as CSV lines."""
    output_dir = make_unique_path(spark, "wide-tables")
    reports = inputs.get_crosstab_columns()
    counts, blocks = run_concurrently(
        spark,
        lambda: profile.count_cells(read_table(spark, data_dir, "tweets"), reports),
        lambda: materialize(dtm_block(spark, data_dir)),
    )

    def write_report(name: str) -> list[DataFrame]:
        cells = counts.filter(col("report") == name)
        return wide.write_wide(cells, f"{output_dir}/{name}", "value_a", "value_b")

    def write_block(name: str) -> list[DataFrame]:
        cells = blocks.filter(col("matrix") == name)
        path = f"{output_dir}/{name}"
        sort_options = {"row_order": "row_num", "column_order": "col_num"}
        return wide.write_wide(cells, path, "row_name", "term", **sort_options)

    write_jobs = {name: partial(write_report, name) for name in reports}
    write_jobs |= {
        name: partial(write_block, name) for name in ("raw", "bigrams", "by_author")
    }
    written_tables = zip(write_jobs, run_concurrently(spark, *write_jobs.values()))
    return union_with_labels(
        "table_name",
        {name: wide.to_csv_lines(spark, pages) for name, pages in written_tables},
    )


def dtm_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and density of each matrix."""
    with counting_tasks(read_table(spark, data_dir, "tweets")) as n_tasks:
        return materialize(_shapes(spark, data_dir, n_tasks))


def _shapes(spark: SparkSession, data_dir: str, n_tasks: int) -> DataFrame:
    tweets = inputs.tweets(spark, data_dir).repartition(n_tasks, "tweet_id")
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    preprocessors = {
        "raw": TextPreprocessor.raw(),
        "bigrams": TextPreprocessor.bigrams(),
        "clean": clean_config,
    }
    preprocessed = matrix.apply_preparations(tweets, preprocessors, "matrix")
    tweet_terms = preprocessed.selectExpr(
        "matrix", "if(matrix = 'clean', author, NULL) AS author", "terms"
    )
    documents = inputs.load_train_test_tweets(spark, data_dir).repartition(
        n_tasks, "tweet_id"
    )
    word_config = inputs.build_model_word_config(spark, data_dir)
    tweet_stats, cells = run_concurrently(
        spark,
        lambda: materialize(matrix.sums_of_rows(tweet_terms)),
        lambda: materialize(
            matrix.document_terms(documents, word_config, ["tweet_id", "is_train"])
        ),
    )

    author_cells = tweet_stats.filter("author IS NOT NULL").withColumn(
        "matrix", lit("by_author")
    )
    in_both_splits = expr("min(is_train) != max(is_train) AS is_shared")
    shared_terms = (
        cells.groupBy("term")
        .agg(F.sum("n").alias("n"), in_both_splits)
        .filter("is_shared")
    )
    matrix_name = when(col("is_train"), "shared_train").otherwise("shared_test")
    shared_cells = (
        TermTable(materialize(shared_terms))
        .restrict(cells)
        .withColumn("matrix", matrix_name)
    )

    n_tweets = read_table(spark, data_dir, "tweets").agg(count("*")).scalar()
    n_authors = _get_distinct_authors(spark, data_dir).agg(count("*")).scalar()
    return (
        matrix.summarize_matrices(tweet_stats, preprocessors, n_tweets)
        .union(
            matrix.summarize_matrices(
                matrix.aggregate_cells(author_cells, "author"), ["by_author"], n_authors
            )
        )
        .union(
            matrix.summarize_matrices(
                matrix.aggregate_cells(shared_cells, "tweet_id"), _SHARED_MATRICES
            )
        )
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact 80/20 train/test split of the labelled tweets and return the assignments."""
    documents, output_dir = inputs.load_train_test_tweets(
        spark, data_dir
    ), make_unique_path(spark, "split")
    documents = documents.select("tweet_id", "is_train", "label", "text")
    train, test = run_concurrently(
        spark,
        lambda: write_table(documents.filter(col("is_train")), f"{output_dir}/train"),
        lambda: write_table(documents.filter(~col("is_train")), f"{output_dir}/test"),
    )
    return train.unionByName(test).drop("text")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tweets 70/30 into training and test sets, stratified by author."""
    tweets = read_table(spark, data_dir, "tweets")
    authored_tweets = tweets.select("tweet_id", col("handle").alias("author")).dropna()
    return splits.stratified_split(authored_tweets, "tweet_id", "author")


def split_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each tweet word occurs in the training set, the test set or both."""
    term_flags = matrix.terms_by_split(
        inputs.load_train_test_tweets(spark, data_dir), TextPreprocessor.tweet_words()
    )
    return term_flags.select(
        col("term").alias("word"), "in_train", "in_test", "is_shared"
    )


def vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sizes of the training and test vocabularies and their intersection."""
    return split_vocabulary(spark, data_dir).agg(
        count_if("in_train").alias("n_train_words"),
        count_if("in_test").alias("n_test_words"),
        count_if("is_shared").alias("n_shared"),
    )


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature vocabulary: the indexed clean terms of the training set."""
    train = inputs.load_train_test_tweets(spark, data_dir).filter("is_train")
    vocabulary = matrix.build_vocabulary(
        train, inputs.build_clean_term_config(spark, data_dir)
    )
    features = vocabulary.select(
        "term", "term_id", "n", col("n_documents").alias("n_tweets")
    )
    return write_table(features, make_unique_path(spark, "vocabulary"))


def dtm_aligned_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test matrix aligned to the training vocabulary."""
    documents = inputs.load_train_test_tweets(spark, data_dir)
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    train_vocab = matrix.assign_term_ids(
        frequencies.term_counts(documents.filter("is_train"), clean_config)
    )
    test_cells = matrix.document_terms(
        documents.filter(~col("is_train")), clean_config, ["tweet_id"]
    )
    return matrix.align(test_cells, train_vocab).cells.select(
        "tweet_id", "term_id", "term", "n"
    )


def features_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the test and training features match, before and after alignment."""
    documents = inputs.load_train_test_tweets(spark, data_dir)
    clean_config = inputs.build_clean_term_config(spark, data_dir)
    train = documents.filter(col("is_train"))
    test = documents.filter(~col("is_train"))
    train_vocab, test_vocab = run_concurrently(
        spark,
        lambda: matrix.assign_term_ids(frequencies.term_counts(train, clean_config)),
        lambda: matrix.assign_term_ids(frequencies.term_counts(test, clean_config)),
    )
    aligned = matrix.align(
        matrix.document_terms(test, clean_config, ["tweet_id"]), train_vocab
    )
    stages = {
        "before": matrix.compare_vocabularies(train_vocab, test_vocab),
        "after": matrix.compare_vocabularies(train_vocab, aligned.columns()),
    }
    return union_with_labels("stage", stages)


def dtm_shared_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training and test matrices restricted to their shared vocabulary."""
    cells = _build_shared_term_matrix(spark, data_dir)
    return cells.select("tweet_id", col("term").alias("word"), "is_train", "n")


def dtm_shared_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense top-left 6x6 block of the word models' training matrix."""
    cells = materialize(_build_shared_term_matrix(spark, data_dir).filter("is_train"))
    tweet_ids = matrix.smallest_keys(cells.select("tweet_id").distinct(), "tweet_id", 6)
    block = matrix.dense_block(cells, "tweet_id", tweet_ids, 6)
    return block.select(
        "row_num", "col_num", "tweet_id", col("term").alias("word"), "n"
    )


def tweets_kept_in_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled tweets with at least one word in the shared vocabulary."""
    documents, word_config, shared_vocab = _build_shared_vocabulary(spark, data_dir)
    matching_tweets = matrix.documents_with_terms(
        documents, "tweet_id", word_config, shared_vocab
    )
    return matching_tweets.select(
        "tweet_id", "is_train", "label", col("handle").alias("author"), "text"
    )


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one labelled sparse vector per tweet and return each as `term_id:count` entries."""
    features = inputs.build_word_features(spark, data_dir)
    output_dir = make_unique_path(spark, "vectors")
    vectors, _ = run_concurrently(
        spark,
        lambda: write_table(features.vectors, f"{output_dir}/vectors"),
        lambda: write_table(features.vocabulary, f"{output_dir}/vocabulary"),
    )
    entries = zip_with(
        "term_ids", "counts", lambda term_id, n: concat(term_id, lit(":"), n)
    )
    return vectors.select(
        "tweet_id",
        "is_train",
        "label",
        lit(features.sizes.n_features).cast("long").alias("n_features"),
        size("term_ids").alias("n_nonzero"),
        array_join(entries, " ").alias("entries"),
    )
