"""DuckDB batch queries that define the expected final output of the streaming jobs."""

from penprint.plans.bayes_sql import MODEL, fit, predict
from penprint.plans.corpus_sql import CLEAN_COLUMNS, DATE, activity_sql
from penprint.plans.inputs import TARGET_AUTHOR
from penprint.plans.loading_sql import EXPORTED_TWEETS, LATEST_DELIVERIES
from penprint.plans.matrices_sql import TRAINING_TWEETS, clean_cells
from penprint.plans.terms_sql import keyword_matches_sql

LOADED_EXPORTS = (
    f"SELECT file_id, record_num, tweet_id, {CLEAN_COLUMNS} FROM ({EXPORTED_TWEETS})"
)

LATEST_TWEETS = f"""
SELECT tweet_id, delivery_id, received_at, {CLEAN_COLUMNS} FROM {LATEST_DELIVERIES}"""

FEED_ACTIVITY_BY_DATE = activity_sql(LATEST_DELIVERIES, "date")

FEED_KEYWORD_CONTEXTS = f"""
SELECT DISTINCT pattern_id, tweet_id, pos, pre, hit, post
FROM ({keyword_matches_sql("tweet_feed WHERE tweet_id IS NOT NULL", "keyword_patterns")})"""

DAILY_TOP_TERMS = f"""
SELECT date, row_number() OVER (PARTITION BY date ORDER BY n DESC, term)::INTEGER AS rank, term, n
FROM ({clean_cells(f"(SELECT {DATE} AS date, text FROM tweets)", "date")})
WHERE date IS NOT NULL QUALIFY rank <= 20"""

FEED_SCORES = f"""
SELECT delivery_id, tweet_id, predict_label, p_true, handle = '{TARGET_AUTHOR}' AS actual_label,
       actual_label = predict_label AS is_correct
FROM {predict(MODEL, "(SELECT DISTINCT * FROM tweet_feed)", "delivery_id")}"""

UPDATED_MODEL = fit(f"""(
SELECT text, label FROM {TRAINING_TWEETS}
UNION ALL
SELECT text, handle = '{TARGET_AUTHOR}' FROM {LATEST_DELIVERIES}
WHERE handle IS NOT NULL AND tweet_id NOT IN (SELECT tweet_id FROM tweets))""")
