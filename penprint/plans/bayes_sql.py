"""DuckDB reference queries for the Naive Bayes analyses."""

from collections.abc import Callable

from penprint.plans.corpus import CUT_OFF_DATE
from penprint.plans.corpus_sql import DATE
from penprint.plans.loading_sql import CLEAN_EXPORTED_TWEETS
from penprint.plans.matrices_sql import (
    SPLIT_TWEETS,
    TEST_TWEETS,
    TRAINING_TWEETS,
    clean_cells,
    split,
    split_order_sql,
    triple_cells,
)

# Takes a source relation and a key, and returns SQL that counts the source's terms by that key.
Cells = Callable[[str, str], str]


def probability(log_odds: str) -> str:
    """Build SQL for the logistic function, flushing results below 1e-300 to 0."""
    return f"if({log_odds} < ln(1e-300), 0, 1 / (1 + exp(-greatest({log_odds}, -700))))"


def fit(training: str, cells: Cells = clean_cells) -> str:
    """Build SQL that fits the model on `training`, a relation with text and label columns."""
    return f"""
SELECT *, (n_true + 1) / sum(n_true + 1) OVER () AS p_given_true,
       (n_false + 1) / sum(n_false + 1) OVER () AS p_given_false
FROM (SELECT term, sum(if(label, n, 0))::BIGINT AS n_true, sum(if(label, 0, n))::BIGINT AS n_false
      FROM ({cells(training, "label")}) GROUP BY term)"""


def predict(model: str, texts: str, key: str, cells: Cells = clean_cells) -> str:
    """Build SQL that adds n_known, margin, predict_label, p_true and p_false to `texts`."""
    return f"""(
SELECT *, margin > 1e-9 AS predict_label, {probability("margin")} AS p_true,
       {probability("-margin")} AS p_false
FROM (SELECT texts.*, coalesce(known, 0)::BIGINT AS n_known, coalesce(lead, 0) AS margin
      FROM {texts} texts
      LEFT JOIN (SELECT {key}, sum(n) AS known,
                        fsum(n * ln(p_given_true)) - fsum(n * ln(p_given_false)) AS lead
                 FROM ({cells(texts, key)}) JOIN ({model}) USING (term) GROUP BY {key})
      USING ({key})))"""


def _predict_classes(documents: str, classes: str) -> str:
    """Build SQL that predicts one of `classes` for each test row of (id, is_train, class, text)."""
    return f"""(
WITH corpus AS ({documents}),
cells AS ({clean_cells("corpus", "id, is_train, class")}),
counts AS (SELECT class, term, sum(n) AS seen FROM cells WHERE is_train GROUP BY ALL),
classes AS (SELECT class, coalesce(sum(seen), 0) + (SELECT count(DISTINCT term) FROM counts) AS mass
            FROM ({classes}) LEFT JOIN counts USING (class) GROUP BY class),
scores AS (
    SELECT id, actual, class, coalesce(fsum(n * ln((coalesce(seen, 0) + 1) / mass)), 0) AS score
    FROM (SELECT id, class AS actual, unnest((SELECT list(class) FROM classes)) AS class
          FROM corpus WHERE NOT is_train)
    JOIN classes USING (class)
    LEFT JOIN (SELECT id, term, n FROM cells SEMI JOIN counts USING (term)) USING (id)
    LEFT JOIN counts USING (class, term)
    GROUP BY ALL),
gaps AS (SELECT *, score - max(score) OVER (PARTITION BY id) AS gap FROM scores)
SELECT id, actual, min(class) FILTER (gap >= -1e-9) AS winner,
       arg_min(exp(gap), class) FILTER (gap >= -1e-9) / sum(exp(gap)) AS probability
FROM gaps GROUP BY ALL)"""


def _informative_terms_sql(label: str, target: str, other: str) -> str:
    return f"""
SELECT {label} AS label,
       row_number() OVER (ORDER BY (n_{target} + 1) / (n_{other} + 1) DESC, term)::INTEGER AS rank,
       term, n_true, n_false, p_given_{target} / p_given_{other} AS likelihood_ratio
FROM ({MODEL}) QUALIFY rank <= 50"""


def _evaluate_fold_sql(fold: int) -> str:
    training, test = (
        f"(SELECT * FROM folded WHERE fold {op} {fold})" for op in ("<>", "=")
    )
    return f"""
SELECT fold, (SELECT count(*) FROM {training}) AS n_train,
       (SELECT count(*) FROM ({fit(training)})) AS n_terms, count(*) AS n_test, {_ACCURACY}
FROM {predict(fit(training), test, "tweet_id")} GROUP BY fold"""


_ACCURACY = """count(*) FILTER (label = predict_label) AS n_correct,
    avg((label = predict_label)::INTEGER) AS accuracy"""

MODEL = fit(TRAINING_TWEETS)
SCORED_TEST_TWEETS = predict(MODEL, TEST_TWEETS, "tweet_id")

PREDICTIONS = f"""
SELECT tweet_id, label AS actual_label, predict_label, p_true, p_false FROM {SCORED_TEST_TWEETS}"""

CORRECT_TWEETS = f"""
SELECT tweet_id, label, p_true, text FROM {SCORED_TEST_TWEETS} WHERE label = predict_label"""

ACCURACY = f"""
SELECT count(*) AS n_test,
       count(*) FILTER (label AND predict_label) AS true_pos,
       count(*) FILTER (NOT label AND NOT predict_label) AS true_neg,
       count(*) FILTER (NOT label AND predict_label) AS false_pos,
       count(*) FILTER (label AND NOT predict_label) AS false_neg,
       avg((label = predict_label)::INTEGER) AS accuracy,
       greatest(avg(label::INTEGER), 1 - avg(label::INTEGER)) AS majority_share
FROM {SCORED_TEST_TWEETS}"""

THRESHOLD_CURVE = f"""
SELECT row_number() OVER (ORDER BY threshold DESC) AS rank, threshold, true_pos, false_pos,
       true_pos / (true_pos + false_pos) AS "precision", true_pos / nullif(n_true, 0) AS recall,
       false_pos / nullif(n_false, 0) AS false_pos_rate,
       (true_pos + n_false - false_pos) / (n_true + n_false) AS accuracy
FROM (SELECT DISTINCT threshold,
             count(*) FILTER (label) OVER (ORDER BY threshold DESC) AS true_pos,
             count(*) FILTER (NOT label) OVER (ORDER BY threshold DESC) AS false_pos,
             count(*) FILTER (label) OVER () AS n_true,
             count(*) FILTER (NOT label) OVER () AS n_false
      FROM (SELECT label, round(margin, 3) AS threshold FROM {SCORED_TEST_TWEETS}))"""

INFORMATIVE_TERMS = f"""
{_informative_terms_sql("true", "true", "false")} UNION ALL {_informative_terms_sql("false", "false", "true")}"""

_NEW_TEXTS = "(SELECT DISTINCT * FROM new_texts)"
SCORED_NEW_TEXTS = predict(MODEL, _NEW_TEXTS, "text_id")
NEW_TEXT_SCORES = (
    f"SELECT text_id, n_known, predict_label, p_true, p_false FROM {SCORED_NEW_TEXTS}"
)
NEW_TEXT_SCORES_BY_TRIGRAMS = f"""
SELECT text_id, n_known, predict_label, p_true, p_false
FROM {predict(fit(TRAINING_TWEETS, triple_cells), _NEW_TEXTS, "text_id", triple_cells)}"""

CROSS_VALIDATION = f"""
WITH folded AS (
    SELECT *, (1 + (row_number() OVER ({split_order_sql("tweet_id")}) - 1) % 5)::INTEGER AS fold
    FROM {SPLIT_TWEETS})
{" UNION ALL ".join(_evaluate_fold_sql(fold) for fold in range(1, 6))}"""

_DATED_TWEETS = f"(SELECT *, {DATE} AS date FROM {SPLIT_TWEETS})"
_TWEETS_THROUGH_CUT_OFF = (
    f"(SELECT * FROM {_DATED_TWEETS} WHERE date <= DATE '{CUT_OFF_DATE}')"
)
_TWEETS_AFTER_CUT_OFF = (
    f"(SELECT * FROM {_DATED_TWEETS} WHERE date > DATE '{CUT_OFF_DATE}')"
)
ACCURACY_OVER_TIME = f"""
SELECT date, count(*) AS n_test, count(*) FILTER (label) AS n_actual_true,
       count(*) FILTER (predict_label) AS n_predicted_true, {_ACCURACY}
FROM {predict(fit(_TWEETS_THROUGH_CUT_OFF), _TWEETS_AFTER_CUT_OFF, "tweet_id")} GROUP BY date"""

_BY_TOP_AUTHOR = f"""
SELECT tweet_id AS id, is_train, coalesce(class, 0) AS class, text
FROM {SPLIT_TWEETS} LEFT JOIN leaders USING (handle)"""
TOP_AUTHOR_PREDICTIONS = f"""
WITH leaders AS (
    SELECT handle, row_number() OVER (ORDER BY count(*) DESC, handle)::INTEGER AS class
    FROM {TRAINING_TWEETS} GROUP BY handle QUALIFY class <= 10)
SELECT id AS tweet_id, actual AS actual_class, winner AS predict_class, handle AS predict_author,
       probability
FROM {_predict_classes(_BY_TOP_AUTHOR, "SELECT class FROM leaders UNION ALL SELECT 0")}
LEFT JOIN leaders ON winner = class"""

_BY_LANGUAGE = f"""
SELECT doc_id AS id, is_train, lang AS class, text FROM ({split("documents", "doc_id", "lang")})"""
LANGUAGE_PREDICTIONS = f"""
SELECT id AS doc_id, actual AS actual_lang, winner AS predict_lang, probability
FROM {_predict_classes(_BY_LANGUAGE, "SELECT DISTINCT class FROM corpus WHERE is_train")}"""

_EXPORT_MODEL = fit("(SELECT * FROM exported WHERE is_train)")
EXPORT_PREDICTIONS = f"""
WITH exported AS ({split(f"({CLEAN_EXPORTED_TWEETS})", "tweet_num", "author")})
SELECT tweet_num, label AS actual_label, predict_label, p_true,
       avg((label = predict_label)::INTEGER) OVER () AS accuracy
FROM {predict(_EXPORT_MODEL, "(SELECT * FROM exported WHERE NOT is_train)", "tweet_num")}"""
