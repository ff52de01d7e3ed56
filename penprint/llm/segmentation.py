"""Segment concatenated names such as `cheapflights` into words with a unigram Viterbi search.

The lexicon stays distributed, so it can be any size: every short substring of every distinct name
is joined to it, and the search then runs over each name's matches. Longer substrings are looked up
only where they share a prefix with a long word in the lexicon.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    ln,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    substring,
)

from penprint.functions.numeric import total
from penprint.llm.hot_keys import skew_aware_join
from penprint.llm.rows import bind
from penprint.sources.workspace import materialize

_ALWAYS_PROBED_LENGTH = 16
# Each letter of an out-of-vocabulary (OOV) word makes it ten times less likely.
_UNKNOWN_LETTER_LOG_PROB = math.log(0.1)


def letter_runs(text: Column | str) -> Column:
    """Extract the lowercased runs of consecutive letters from `text`."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Build a lexicon of word counts (word, n) from the `text` column."""
    words = texts.select(explode(letter_runs("text")).alias("word"))
    return words.groupBy("word").agg(expr("count(*) n"))


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the most likely segmentation of each distinct `name` as (name, words).

    `lexicon` is a materialized table (word, n). Ties go to the segmentation with the longer last
    word. Consecutive letters not covered by a known word form a single word.
    """
    base_log_prob = -math.log(lexicon.agg(total("n")).first()[0] + 1)
    distinct_names = names.select("name").dropna().distinct()
    distinct_names = materialize(
        distinct_names.withColumn("number", monotonically_increasing_id())
    )
    candidates = _generate_candidate_substrings(distinct_names, lexicon)
    scores = lexicon.filter("n > 0").select(
        "word", (ln("n") + base_log_prob).alias("score")
    )
    known_words = scores.join(
        candidates.groupBy("word").agg(count("*").alias("n")), "word"
    )
    known_words = materialize(
        known_words.groupBy("word", "n").agg(F.max("score").alias("score"))
    )

    edges = expr(
        "collect_list(struct(start + length(word) AS end, start, score)) AS edges"
    )
    matches = (
        skew_aware_join(candidates, known_words, ["word"], "inner")
        .groupBy("number")
        .agg(edges)
    )
    lattices = distinct_names.join(matches, "number", "left")

    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, edges: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), edges.to_pylist())
        return pa.array(
            [_find_best_segmentation(*pair, base_log_prob) for pair in pairs],
            pa.list_(pa.string()),
        )

    return lattices.select("name", segment_batch("name", "edges").alias("words"))


def _generate_candidate_substrings(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return (number, start, word) for substrings of `names` that may be in the lexicon."""
    substring_sql = f"array_join(slice(letters, i + 1, {_ALWAYS_PROBED_LENGTH}), '')"
    substrings_sql = bind(
        "letters", "split(name, '')", f"transform(letters, (_, i) -> {substring_sql})"
    )
    substrings = names.selectExpr(
        "number", f"posexplode({substrings_sql}) AS (start, stretch)"
    )
    short_candidates = substrings.selectExpr(
        "*", "explode(sequence(1, length(stretch))) AS n_letters"
    )

    long_words = lexicon.filter(length("word") > _ALWAYS_PROBED_LENGTH)
    prefixes = long_words.groupBy(
        substring("word", 1, _ALWAYS_PROBED_LENGTH).alias("stretch")
    )
    prefixes = prefixes.agg(collect_set(length("word")).alias("lengths"))
    prefix_matches = substrings.filter(length("stretch") == _ALWAYS_PROBED_LENGTH).join(
        prefixes, "stretch"
    )
    long_candidates = (
        prefix_matches.groupBy("number")
        .agg(collect_list(struct("start", "lengths")).alias("places"))
        .join(names, "number")
        .selectExpr("number", "name", "inline(places)")
        .selectExpr("*", "explode(lengths) AS n_letters")
    )
    return short_candidates.selectExpr(
        "number", "start", "left(stretch, n_letters) AS word"
    ).union(
        long_candidates.selectExpr(
            "number", "start", "substr(name, start + 1, n_letters)"
        )
    )


def _find_best_segmentation(
    name: str, edges: list[dict] | None, base_log_prob: float
) -> list[str]:
    """Segment `name` with a Viterbi search over `edges`, its lexicon matches.

    `base_log_prob` is the log probability of starting an out-of-vocabulary word.
    """
    edges_by_end = [[] for _ in range(len(name) + 1)]
    for edge in edges or []:
        edges_by_end[edge["end"]].append((edge["start"], edge["score"]))

    # Each state is (score, -start of the last word), so max() prefers the longer word on ties.
    best_states = [(0.0, 0)]
    oov_state = (-math.inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(oov_state, (best_states[-1][0] + base_log_prob, 1 - end))
        oov_state = (score + _UNKNOWN_LETTER_LOG_PROB, start)
        known_word_states = [
            (best_states[start][0] + score, -start)
            for start, score in edges_by_end[end]
        ]
        best_states.append(max([oov_state, *known_word_states]))

    words, end = [], len(name)
    while end:
        start = -best_states[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
