"""DuckDB SQL for concordances, term rankings and word clouds."""

from collections.abc import Sequence

from penprint.plans.corpus_sql import DATE, HOUR, TOKEN_TABLE, WORD_TABLE, lower, tokens
from penprint.plans.inputs import HIGHLIGHTED_AUTHOR
from penprint.plans.matrices_sql import (
    AUTHOR_MATRIX,
    CLEAN_MATRIX,
    RAW_MATRIX,
    STOP_WORDS,
    is_clean_term,
)
from penprint.plans.terms import EXACT_KEYWORDS, LINK_HOST, WILDCARD_KEYWORDS


def keyword_matches_sql(source: str, keyword_table: str) -> str:
    """Return SQL that selects every token in `source` matching a keyword, with its context."""
    pattern = rf"translate(regexp_replace({lower('keyword')}, '[%_!]', '!\0', 'g'), '*?', '%_')"
    return f"""
SELECT *, coalesce(array_to_string(items[greatest(pos - 5, 1):pos - 1], ' '), '') AS pre,
       coalesce(array_to_string(items[pos + 1:pos + 5], ' '), '') AS post
FROM (SELECT *, {lower("hit")} AS form
      FROM (SELECT *, generate_subscripts(items, 1)::INTEGER AS pos, unnest(items) AS hit
            FROM (SELECT tweet_id, handle, {tokens()} AS items FROM {source})))
JOIN (SELECT *, {pattern} AS wanted FROM {keyword_table}) ON form LIKE wanted ESCAPE '!'"""


def _concordance_sql(keywords: Sequence[str]) -> str:
    keyword_table = f"(SELECT unnest({list(keywords)}) AS keyword)"
    return f"SELECT keyword, tweet_id, pos, pre, hit, post FROM ({keyword_matches_sql('tweets', keyword_table)})"


def _top_terms_sql(name: str, cells_sql: str, k: int) -> str:
    return f"""
SELECT '{name}' AS matrix, row_number() OVER (ORDER BY sum(n) DESC, term)::INTEGER AS rank, term,
       sum(n)::BIGINT AS n
FROM ({cells_sql}) GROUP BY term QUALIFY rank <= {k}"""


EXACT_CONCORDANCE = _concordance_sql(EXACT_KEYWORDS)
WILDCARD_CONCORDANCE = _concordance_sql(WILDCARD_KEYWORDS)

HASHTAG_ECHOES = f"""
WITH cells AS ({RAW_MATRIX}),
terms AS (SELECT term, sum(n)::BIGINT AS total FROM cells GROUP BY term),
echoes AS (SELECT tags.term AS tag, tags.total AS n_uses, terms.term
           FROM terms tags JOIN terms ON contains(terms.term, tags.term[2:])
           WHERE tags.term LIKE '#_%')
SELECT tag, n_uses, sum(n)::BIGINT AS n_hits, count(DISTINCT tweet_id) AS n_tweets,
       count(DISTINCT term) AS n_forms
FROM echoes JOIN cells USING (term) GROUP BY ALL"""

KEYWORD_CONTEXT_TERMS = f"""
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, term)::INTEGER AS rank,
       term, count(*) AS n, count(*) FILTER (distance < 0) AS n_before,
       count(*) FILTER (distance > 0) AS n_after
FROM (SELECT keyword, {lower("token")} AS term, around.pos - found.pos AS distance
      FROM ({_concordance_sql(EXACT_KEYWORDS + WILDCARD_KEYWORDS)}) found
      JOIN ({TOKEN_TABLE}) around USING (tweet_id))
WHERE abs(distance) BETWEEN 1 AND 5 AND {is_clean_term("term")}
GROUP BY keyword, term QUALIFY rank <= 20"""

WATCHLIST_HITS_BY_AUTHOR = f"""
SELECT pattern_id, handle AS author, count(*) AS n_hits, count(DISTINCT tweet_id) AS n_tweets,
       count(DISTINCT form) AS n_forms
FROM ({keyword_matches_sql("tweets", "keyword_patterns")}) GROUP BY ALL"""

TOP_FEATURES = f"""
{_top_terms_sql("raw", RAW_MATRIX, 50)} UNION ALL {_top_terms_sql("clean", CLEAN_MATRIX, 20)}"""

_WORD_COUNTS = f"""
SELECT word, count(*) AS n FROM ({WORD_TABLE}) WHERE word NOT IN {STOP_WORDS} GROUP BY word"""

CONTENT_WORDS = f"""
SELECT tweet_id, handle AS author, {DATE} AS date, {HOUR} AS hour, pos, word
FROM ({WORD_TABLE}) JOIN tweets USING (tweet_id) WHERE word NOT IN {STOP_WORDS}"""

FREQUENT_WORDS = f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
FROM ({_WORD_COUNTS}) WHERE word <> '{LINK_HOST}'"""

WORD_COUNTS_BY_AUTHOR = f"""
SELECT handle AS author, word, count(*) AS n FROM ({WORD_TABLE}) JOIN tweets USING (tweet_id)
WHERE word NOT IN {STOP_WORDS} GROUP BY ALL"""

TOP_TERMS_PER_AUTHOR = f"""
SELECT author, row_number() OVER (PARTITION BY author ORDER BY n DESC, term)::INTEGER AS rank,
       term, n, n / sum(n) OVER (PARTITION BY author) AS share
FROM ({AUTHOR_MATRIX}) QUALIFY rank <= 20"""

TOP_BIGRAMS_BY_MONTH = f"""
WITH bigrams AS (
    SELECT tweet_id, term || '_' || lead(term) OVER (PARTITION BY tweet_id ORDER BY pos) AS bigram
    FROM (SELECT tweet_id, pos, {lower("token")} AS term FROM ({TOKEN_TABLE}))
    WHERE {is_clean_term("term")})
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, bigram)::INTEGER AS rank,
       bigram, count(*) AS n, count(DISTINCT tweet_id) AS n_tweets
FROM bigrams
JOIN (SELECT tweet_id, date_trunc('month', {DATE})::DATE AS month FROM tweets) USING (tweet_id)
WHERE bigram IS NOT NULL AND month IS NOT NULL GROUP BY month, bigram QUALIFY rank <= 20"""

CLOUD_TERMS = f"""
SELECT term, n, n / max(n) OVER () AS rel_size, row_number() OVER (ORDER BY n DESC, term) AS rank
FROM (SELECT term, sum(n)::BIGINT AS n FROM ({CLEAN_MATRIX}) GROUP BY term) WHERE n >= 40"""

CLOUD_TOP_WORDS = f"""
SELECT word, n, n / max(n) OVER () AS rel_size,
       row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank
FROM ({_WORD_COUNTS}) QUALIFY rank <= 100"""

CLOUD_WORDS_BY_AUTHOR = f"""
SELECT row_number() OVER (ORDER BY n DESC, author NULLS LAST, word)::INTEGER AS rank, *,
       CASE author = '{HIGHLIGHTED_AUTHOR}' WHEN true THEN 'blue' WHEN false THEN 'red'
       END AS colour
FROM ({WORD_COUNTS_BY_AUTHOR}) QUALIFY rank <= 100"""

COMPARISON_TERMS = f"""
WITH kept AS (SELECT *, sum(n) OVER (PARTITION BY term)::BIGINT AS n_total
              FROM ({AUTHOR_MATRIX}) QUALIFY n_total >= 50),
rates AS (SELECT *, n / sum(n) OVER (PARTITION BY author) AS rate FROM kept),
leads AS (SELECT *, rate - sum(rate) OVER (PARTITION BY term)
                           / (SELECT count(DISTINCT author) FROM kept) AS excess
          FROM rates)
SELECT term, author, n, n_total, rate, if(excess < 1e-12, 0, excess) AS weight
FROM leads QUALIFY row_number() OVER (PARTITION BY term ORDER BY rate DESC, author) = 1"""
