"""DuckDB SQL for the corpus analyses, plus expressions shared with other queries."""

from penprint.plans.corpus import CUT_OFF_DATE
from penprint.plans.inputs import TARGET_AUTHOR

_SPACE = r"\x09-\x0D\pZ"
_WORD = r"[\pL\pN_][\pL\pM\pN_]*(?:[\x27\x{2019}.][\pL\pN][\pL\pM\pN_]*)*"
_TOKEN = rf"[hH][tT][tT][pP][sS]?://[^{_SPACE}]+|[#@]?{_WORD}(?:-{_WORD})*|[^{_SPACE}]"
_SENTENCE_END = r"([.!?]+[\x22\x27)\x{201D}\x{2019}]*)[ \t]"


def lower(text: str) -> str:
    """Build SQL to lowercase text, handling the dotted I and final sigma that DuckDB misses."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def tokens(text: str = "text") -> str:
    """Build SQL to split text into an unfiltered list of tokens."""
    return f"regexp_extract_all(coalesce({text}, ''), '{_TOKEN}')"


def is_url_or_punctuation(token: str) -> str:
    """Build a SQL predicate that matches lowercase URL and punctuation-only tokens."""
    return rf"regexp_matches({token}, '^https?://|^\pP+$')"


def bigrams_sql(list_expr: str) -> str:
    """Build SQL to generate bigrams from a list of tokens."""
    return f"list_transform(list_zip({list_expr}, {list_expr}[2:], true), lambda p: p[1] || '_' || p[2])"


WORDS = f"regexp_extract_all({lower('text')}, '{_WORD}')"
TWEET_WORDS = rf"""list_transform(
    list_filter(regexp_extract_all({lower("text")}, '[^{_SPACE}]+'),
                lambda piece: NOT {is_url_or_punctuation("piece")}),
    lambda piece: regexp_extract(piece, '^[#@]') || regexp_replace(piece, '\pP', '', 'g'))"""
SENTENCES = rf"""list_filter(
    list_transform(
        regexp_split_to_array(
            regexp_replace(coalesce(text, ''), '{_SENTENCE_END}', '\1' || chr(10), 'g'), '[\r\n]'),
        lambda piece: regexp_replace(piece, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')),
    lambda piece: piece <> '')"""
DATE = r"""CASE WHEN regexp_full_match(time[1:10], '\d{4}-\d\d-\d\d') AND time[1:4] <> '0000'
    THEN try_cast(time[1:10] AS DATE) END"""
HOUR = r"""CASE WHEN regexp_full_match(time[12:19], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN try_cast(time[12:13] AS INTEGER) END"""
CLEAN_COLUMNS = f"""handle AS author, text, retweet_count, favorite_count, source_url,
    {DATE} AS date, {HOUR} AS hour"""


def _explode_sql(list_expr: str, alias: str) -> str:
    return f"""
SELECT tweet_id, generate_subscripts(items, 1)::INTEGER AS pos, unnest(items) AS {alias}
FROM (SELECT tweet_id, {list_expr} AS items FROM tweets)"""


def activity_sql(source: str, period: str) -> str:
    """Build a query for tweet counts and average lengths in `source` by author and period."""
    return f"""
SELECT author, {period}, count(*) AS no_tweets, avg(len({tokens()})) AS avg_words,
       avg(len({SENTENCES})) AS avg_sentences
FROM (SELECT {CLEAN_COLUMNS} FROM {source}) GROUP BY ALL"""


def _table_profile_sql(table_name: str, source: str, schema: str) -> str:
    columns = [column.split() for column in schema.split(", ")]
    rows = ", ".join(
        f"{{position: {i}, column_name: '{column}', data_type: '{data_type}', "
        f"n_rows: count(*), n_null: count(*) - count({column})}}"
        for i, (column, data_type) in enumerate(columns, start=1)
    )
    return f"SELECT '{table_name}' AS table_name, unnest([{rows}], recursive := true) FROM {source}"


def _value_counts_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS report, {column} AS value_a, NULL::VARCHAR AS value_b, count(*) AS n
FROM tweets WHERE {column} IS NOT NULL GROUP BY {column}"""


def _crosstab_sql(report: str, row_expr: str, col_expr: str) -> str:
    pairs = f"(SELECT ({row_expr})::VARCHAR AS a, ({col_expr})::VARCHAR AS b, 1 AS one FROM tweets)"
    return f"""
SELECT '{report}', a, b, count(one)
FROM (SELECT a, unnest((SELECT list(DISTINCT b) FROM {pairs})) AS b
      FROM (SELECT DISTINCT a FROM {pairs}))
LEFT JOIN {pairs} USING (a, b)
WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b"""


CORPUS = f"""
SELECT tweet_id, row_number() OVER (ORDER BY tweet_id) AS tweet_num,
       'text' || tweet_num AS doc_name, {CLEAN_COLUMNS}
FROM tweets"""

ORIGINAL_TWEETS_CORPUS = f"""
SELECT tweet_id, row_number() OVER (ORDER BY tweet_id) AS tweet_num, handle AS author, text,
       {DATE} AS date, {HOUR} AS hour
FROM tweets WHERE NOT is_retweet"""

_RAW_SCHEMA = (
    "tweet_id bigint, handle string, text string, is_retweet boolean, original_author string, "
    "time string, lang string, retweet_count bigint, favorite_count bigint, source_url string"
)
_CORPUS_SCHEMA = (
    "tweet_id bigint, tweet_num bigint, doc_name string, author string, text string, "
    "retweet_count bigint, favorite_count bigint, source_url string, date date, hour int"
)
TABLE_PROFILE = f"""
{_table_profile_sql("raw", "tweets", _RAW_SCHEMA)}
UNION ALL {_table_profile_sql("clean", f"({CORPUS})", _CORPUS_SCHEMA)}"""

EXPLORATORY_REPORT = f"""
SELECT report, row_number() OVER (PARTITION BY report ORDER BY n DESC, value_a, value_b) AS rank,
       value_a, value_b, n
FROM ({_value_counts_sql("original_author")}
      UNION ALL {_value_counts_sql("handle")}
      UNION ALL {_value_counts_sql("lang")}
      UNION ALL {_crosstab_sql("handle_by_retweet", "handle", "is_retweet")}
      UNION ALL {_crosstab_sql("handle_by_lang", "handle", "lang")}
      UNION ALL {_crosstab_sql("retweet_by_missing_author", "is_retweet", "original_author IS NULL")})"""

CORPUS_SUMMARY = f"""
SELECT tweet_id, author, date, hour, len(list_distinct({tokens()}))::INTEGER AS n_types,
       len({tokens()})::INTEGER AS n_tokens, len({SENTENCES})::INTEGER AS n_sentences
FROM ({CORPUS})"""

CORPUS_SUBSET_SUMMARY = f"""
SELECT tweet_id, doc_name, author, date, n_types, n_tokens, n_sentences
FROM ({CORPUS_SUMMARY}) JOIN (SELECT tweet_id, doc_name FROM ({CORPUS})) USING (tweet_id)
WHERE date > DATE '{CUT_OFF_DATE}'"""

DOCUMENT_LOOKUP = f"""
WITH documents AS (SELECT tweet_num, doc_name, tweet_id, author, text FROM ({CORPUS}))
SELECT 'name' AS lookup, * FROM documents WHERE doc_name = 'text340'
UNION ALL
SELECT 'name_in_author', * FROM documents WHERE doc_name = 'text340' AND author = '{TARGET_AUTHOR}'
UNION ALL
SELECT 'head', * FROM documents WHERE tweet_num <= 6
UNION ALL
SELECT 'ranges', * FROM documents WHERE tweet_num BETWEEN 9 AND 12 OR tweet_num BETWEEN 21 AND 24"""

CORPUS_PERCENTILE_TWEETS = f"""
SELECT share::INTEGER AS percent, tweet_num, tweet_id, author, date, text
FROM ({CORPUS}) JOIN range(0, 101, 10) shares(share)
ON tweet_num = 1 + ((SELECT count(*) FROM tweets) - 1) * share // 100"""

TOKEN_TABLE = _explode_sql(tokens(), "token")
WORD_TABLE = _explode_sql(WORDS, "word")
TWEET_WORD_TABLE = _explode_sql(TWEET_WORDS, "word")
BIGRAM_TABLE = _explode_sql(bigrams_sql(tokens()), "bigram")
SENTENCE_TABLE = f"""
SELECT *, {lower("sentence")} AS sentence_lower FROM ({_explode_sql(SENTENCES, "sentence")})"""

DISTINCT_COUNTS_PER_TWEET = f"""
SELECT tweet_id, n_sentences::INTEGER AS n_sentences, coalesce(n_words, 0)::INTEGER AS n_words
FROM (SELECT tweet_id, count(DISTINCT sentence_lower) AS n_sentences
      FROM ({SENTENCE_TABLE}) GROUP BY ALL)
LEFT JOIN (SELECT tweet_id, count(DISTINCT word) AS n_words FROM ({WORD_TABLE}) GROUP BY ALL)
USING (tweet_id)"""

ACTIVITY_BY_DATE = activity_sql("tweets", "date")
ACTIVITY_BY_HOUR = activity_sql("tweets", "hour")

DISTINCT_LENGTH_BY_DATE = f"""
SELECT author, date, avg(n_sentences) AS avg_sentences, avg(nullif(n_words, 0)) AS avg_words
FROM ({DISTINCT_COUNTS_PER_TWEET}) JOIN ({CORPUS}) USING (tweet_id) GROUP BY ALL"""
