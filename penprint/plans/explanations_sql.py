"""DuckDB SQL for word ablation, which rescores each text and needs no surrogate regression."""

from penprint.plans.bayes_sql import MODEL, SCORED_TEST_TWEETS, predict
from penprint.plans.corpus_sql import tokens

WORD_REMOVAL_EFFECTS = rf"""
WITH shortened AS (
    SELECT tweet_id, feature, verdict, verdict_prob,
           array_to_string(list_filter(items, lambda token: token <> feature), ' ') AS text
    FROM (SELECT *, unnest(list_distinct(items)) AS feature
          FROM (SELECT tweet_id, predict_label AS verdict,
                       if(predict_label, p_true, p_false) AS verdict_prob, {tokens()} AS items
                FROM {SCORED_TEST_TWEETS}))
    WHERE NOT regexp_full_match(feature, '\pP+'))
SELECT tweet_id, feature, verdict AS label, verdict_prob AS label_prob,
       if(verdict, p_true, p_false) AS prob_without, verdict <> predict_label AS flips
FROM {predict(MODEL, "shortened", "tweet_id, feature")}"""
