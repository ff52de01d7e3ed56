"""DuckDB SQL for document-term matrices, train/test splits and vocabularies."""

from penprint.operators.splits import SEED
from penprint.plans.corpus_sql import (
    EXPLORATORY_REPORT,
    TWEET_WORD_TABLE,
    is_url_or_punctuation,
    lower,
    bigrams_sql,
    tokens,
)
from penprint.plans.inputs import TARGET_AUTHOR

STOP_WORDS = "(SELECT word FROM stop_words WHERE lexicon = 'english')"
_LOWER_TOKENS = f"list_transform({tokens()}, lambda token: {lower('token')})"


def is_clean_term(term: str) -> str:
    """Return a SQL predicate that a lowercased token is not a URL, punctuation or a stop word."""
    return f"NOT {is_url_or_punctuation(term)} AND {term} NOT IN {STOP_WORDS}"


def _term_counts_sql(source: str, key: str, terms: str = _LOWER_TOKENS) -> str:
    return f"""
SELECT {key}, term, count(*) AS n FROM (SELECT *, unnest({terms}) AS term FROM {source})
GROUP BY ALL"""


def clean_cells(source: str, key: str) -> str:
    """Return SQL that counts the clean terms in `source` by `key`."""
    return (
        f"SELECT * FROM ({_term_counts_sql(source, key)}) WHERE {is_clean_term('term')}"
    )


def triple_cells(source: str, key: str) -> str:
    """Return SQL that counts the character (code point) trigrams in `source` by `key`."""
    return _term_counts_sql(
        source, key, "list_transform(range(3, length(text) + 1), lambda i: text[i-2:i])"
    )


def split_order_sql(key: str) -> str:
    """Return the ORDER BY clause that sorts rows by a seeded hash of `key` for splitting."""
    return f"ORDER BY md5('{SEED}:' || {key}), {key}"


def split(source: str, key: str, author_column: str) -> str:
    """Return SQL that adds `is_train` and `label` to `source`, dropping rows with no author."""
    return f"""
SELECT *, row_number() OVER ({split_order_sql(key)}) <= 4 * count(*) OVER () // 5 AS is_train,
       {author_column} = '{TARGET_AUTHOR}' AS label
FROM {source} WHERE {author_column} IS NOT NULL"""


def _vocabulary_sql(source: str) -> str:
    return f"""
SELECT term, row_number() OVER (ORDER BY sum(n) DESC, term) - 1 AS term_id, sum(n)::BIGINT AS n,
       count(*) AS n_tweets
FROM ({clean_cells(source, "tweet_id")}) GROUP BY term"""


def _block(
    name: str,
    cells_sql: str,
    key: str,
    key_table: str,
    row_name: str,
    shape: tuple[int, int],
) -> str:
    return f"""
SELECT '{name}' AS matrix, row_num::INTEGER AS row_num, col_num::INTEGER AS col_num,
       {row_name} AS row_name, term, coalesce(n, 0) AS n
FROM (SELECT {key}, row_num, generate_subscripts(terms, 1) AS col_num, unnest(terms) AS term
      FROM (SELECT {key}, row_number() OVER (ORDER BY {key}) AS row_num,
                   (SELECT list(term ORDER BY n DESC, term)[:{shape[1]}]
                    FROM (SELECT term, sum(n) AS n FROM ({cells_sql}) GROUP BY term)) AS terms
            FROM {key_table} QUALIFY row_num <= {shape[0]}))
LEFT JOIN ({cells_sql}) USING ({key}, term)"""


def _matrix_shape_sql(
    name: str, cells_sql: str, key: str, key_table: str | None = None
) -> str:
    n_rows = (
        f"(SELECT count(*) FROM {key_table})" if key_table else f"count(DISTINCT {key})"
    )
    return f"""
SELECT *, n_cells / nullif(n_rows * n_terms, 0) AS density
FROM (SELECT '{name}' AS matrix, {n_rows} AS n_rows, count(DISTINCT {key}) AS n_filled_rows,
             count(DISTINCT term) AS n_terms, count(*) AS n_cells,
             coalesce(sum(n), 0)::BIGINT AS total
      FROM ({cells_sql}))"""


def _vocabulary_comparison_sql(stage: str, test_vocabulary: str) -> str:
    return f"""
SELECT *, n_same_position = n_train AND n_same_position = n_test AS is_match
FROM (SELECT '{stage}' AS stage, count(a.term) AS n_train, count(b.term) AS n_test,
             count(*) - count(b.term) AS n_only_train, count(*) - count(a.term) AS n_only_test,
             count(*) FILTER (a.term_id = b.term_id) AS n_same_position
      FROM ({TRAINING_VOCABULARY}) a FULL JOIN ({test_vocabulary}) b ON a.term = b.term)"""


RAW_MATRIX = _term_counts_sql("tweets", "tweet_id")
BIGRAM_MATRIX = _term_counts_sql("tweets", "tweet_id", bigrams_sql(_LOWER_TOKENS))
CLEAN_MATRIX = clean_cells("tweets", "tweet_id")
AUTHOR_MATRIX = clean_cells("tweets WHERE handle IS NOT NULL", "handle AS author")
_AUTHORS = "(SELECT DISTINCT handle AS author FROM tweets WHERE handle IS NOT NULL)"

SPLIT_TWEETS = f"({split('tweets', 'tweet_id', 'handle')})"
TRAINING_TWEETS = f"(SELECT * FROM {SPLIT_TWEETS} WHERE is_train)"
TEST_TWEETS = f"(SELECT * FROM {SPLIT_TWEETS} WHERE NOT is_train)"
TRAIN_TEST_SPLIT = f"SELECT tweet_id, is_train, label FROM {SPLIT_TWEETS}"

STRATIFIED_SPLIT = f"""
SELECT tweet_id, handle AS author,
       row_number() OVER (PARTITION BY handle {split_order_sql("tweet_id")})
           <= (7 * count(*) OVER (PARTITION BY handle) + 9) // 10 AS is_train
FROM tweets WHERE handle IS NOT NULL"""

SPLIT_VOCABULARY = f"""
SELECT word, bool_or(is_train) AS in_train, bool_or(NOT is_train) AS in_test,
       count(DISTINCT is_train) = 2 AS is_shared
FROM ({TWEET_WORD_TABLE}) JOIN {SPLIT_TWEETS} USING (tweet_id) GROUP BY word"""

VOCABULARY_OVERLAP = f"""
SELECT count(*) FILTER (in_train) AS n_train_words, count(*) FILTER (in_test) AS n_test_words,
       count(*) FILTER (is_shared) AS n_shared
FROM ({SPLIT_VOCABULARY})"""

TRAINING_VOCABULARY = _vocabulary_sql(TRAINING_TWEETS)

ALIGNED_TEST_MATRIX = f"""
SELECT tweet_id, term_id, term, cells.n
FROM ({clean_cells(TEST_TWEETS, "tweet_id")}) cells JOIN ({TRAINING_VOCABULARY}) USING (term)"""

FEATURES_MATCH = f"""
{_vocabulary_comparison_sql("before", _vocabulary_sql(TEST_TWEETS))}
UNION ALL {_vocabulary_comparison_sql("after", TRAINING_VOCABULARY)}"""

SHARED_WORD_MATRIX = f"""
SELECT tweet_id, word, is_train, count(*) AS n
FROM ({TWEET_WORD_TABLE}) JOIN {SPLIT_TWEETS} USING (tweet_id)
WHERE word NOT IN {STOP_WORDS} GROUP BY tweet_id, word, is_train
QUALIFY count(DISTINCT is_train) OVER (PARTITION BY word) = 2"""

TWEETS_IN_MATRIX = f"""
SELECT tweet_id, is_train, label, handle AS author, text FROM {SPLIT_TWEETS}
WHERE tweet_id IN (SELECT tweet_id FROM ({SHARED_WORD_MATRIX}))"""

SPARSE_VECTORS = f"""
WITH cells AS ({SHARED_WORD_MATRIX}),
words AS (SELECT word, row_number() OVER (ORDER BY sum(n) DESC, word) - 1 AS id
          FROM cells WHERE is_train GROUP BY word)
SELECT tweet_id, is_train, label, (SELECT count(*) FROM words) AS n_features,
       count(*)::INTEGER AS n_nonzero, string_agg(id || ':' || n, ' ' ORDER BY id) AS entries
FROM cells JOIN words USING (word) JOIN ({TRAIN_TEST_SPLIT}) USING (tweet_id, is_train)
GROUP BY tweet_id, is_train, label"""

MATRIX_BLOCKS = f"""
{_block("raw", RAW_MATRIX, "tweet_id", "tweets", "'text' || row_num", (10, 10))}
UNION ALL {_block("bigrams", BIGRAM_MATRIX, "tweet_id", "tweets", "'text' || row_num", (10, 20))}
UNION ALL {_block("by_author", AUTHOR_MATRIX, "author", _AUTHORS, "author", (2, 10))}"""

WIDE_TABLES = f"""
SELECT table_name, row_num::BIGINT AS row_num, row_name,
       string_agg('"' || replace(term, '"', '""') || '"', ',' ORDER BY col_num) AS header,
       string_agg(n, ',' ORDER BY col_num) AS cells
FROM (SELECT matrix AS table_name, row_num, col_num, row_name, term, n FROM ({MATRIX_BLOCKS})
      UNION ALL
      SELECT report, dense_rank() OVER (PARTITION BY report ORDER BY value_a),
             dense_rank() OVER (PARTITION BY report ORDER BY value_b), value_a, value_b, n
      FROM ({EXPLORATORY_REPORT}) WHERE value_b IS NOT NULL)
GROUP BY ALL"""

_SHARED_CELLS = f"SELECT tweet_id, word AS term, n FROM ({SHARED_WORD_MATRIX})"
MATRIX_SHAPES = f"""
{_matrix_shape_sql("raw", RAW_MATRIX, "tweet_id", "tweets")}
UNION ALL {_matrix_shape_sql("bigrams", BIGRAM_MATRIX, "tweet_id", "tweets")}
UNION ALL {_matrix_shape_sql("clean", CLEAN_MATRIX, "tweet_id", "tweets")}
UNION ALL {_matrix_shape_sql("by_author", AUTHOR_MATRIX, "author", _AUTHORS)}
UNION ALL {_matrix_shape_sql("shared_train", f"{_SHARED_CELLS} WHERE is_train", "tweet_id")}
UNION ALL {_matrix_shape_sql("shared_test", f"{_SHARED_CELLS} WHERE NOT is_train", "tweet_id")}"""

_TRAINING_CELLS = f"{_SHARED_CELLS} WHERE is_train"
_TRAINING_ROWS = f"(SELECT DISTINCT tweet_id FROM ({_TRAINING_CELLS}))"
SHARED_WORD_BLOCK = f"""
SELECT row_num, col_num, row_name AS tweet_id, term AS word, n
FROM ({_block("shared", _TRAINING_CELLS, "tweet_id", _TRAINING_ROWS, "tweet_id", (6, 6))})"""
