"""Keyword-in-context (KWIC) search.

Keywords match whole tokens, case-insensitively. The wildcard * matches any sequence of characters
and ? matches exactly one.

Keywords are indexed by n-gram, so each token is checked against only a few candidates. If the
index is small enough, it is broadcast and no tokens are shuffled. Otherwise it is first matched
against the corpus's distinct token forms, and the matches are joined back to the tokens on form.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    posexplode_outer,
)

from penprint.functions.preparation import TextPreprocessor
from penprint.functions.tokens import full_tokens, lower_case
from penprint.operators.patterns import PatternIndex, longest_literal
from penprint.operators.ranking import top_per_group
from penprint.operators.term_table import TermTable
from penprint.sources.workspace import materialize

CONTEXT_TOKENS = 5


class Watchlist:
    """A table with a `keyword` column, indexed once for reuse across document batches."""

    def __init__(self, keywords: DataFrame):
        self._columns = keywords.columns
        self._index = PatternIndex(keywords, lower_case("keyword"))
        self.is_broadcast = self._index.is_broadcast

    def find(self, documents: DataFrame, window: int = CONTEXT_TOKENS) -> DataFrame:
        """Return one row per matching token and keyword. Streaming input requires `is_broadcast`.

        The result has the columns of both tables except text, plus pos (1-based), hit (the original
        token), form (the lowercased token), and pre and post (up to `window` tokens on each side).
        """
        passthrough_cols = [name for name in documents.columns if name != "text"]
        tokenized = documents.select(
            *passthrough_cols, full_tokens("text").alias("_tokens")
        )
        # An outer explode stops Spark from adding a size filter, which would tokenize twice.
        tokens = tokenized.select(
            "*", posexplode_outer("_tokens").alias("_before", "hit")
        )
        pos = col("_before") + 1
        n_pre = least("_before", lit(window))
        context_cols = {
            "form": lower_case("hit"),
            "pos": pos,
            "pre": array_join(F.slice("_tokens", pos - n_pre, n_pre), " "),
            "post": array_join(F.slice("_tokens", pos + 1, window), " "),
        }
        tokens = tokens.withColumns(context_cols).drop("_tokens")
        hits = (
            self._index.match(tokens, "form")
            if self.is_broadcast
            else self._by_form(tokens)
        )
        return hits.select(
            *self._columns, *passthrough_cols, "pos", "pre", "hit", "post", "form"
        )

    def _by_form(self, tokens: DataFrame) -> DataFrame:
        """Match each distinct form once, and shuffle only the tokens that match a keyword."""
        form_counts = materialize(
            tokens.filter("form IS NOT NULL").groupBy("form").count()
        )
        matches = materialize(self._index.match(form_counts.select("form"), "form"))
        matched_forms = form_counts.join(matches, "form", "semi").toDF("term", "n")
        matched_tokens = TermTable(materialize(matched_forms)).restrict(
            tokens.withColumnRenamed("form", "term")
        )
        return matched_tokens.withColumnRenamed("term", "form").join(matches, "form")


def keywords_in_context(
    documents: DataFrame, keywords: Sequence[str], window: int = CONTEXT_TOKENS
) -> DataFrame:
    """Run `Watchlist.find` for a few keywords, filtering texts by substring before tokenizing."""
    # Sigma lowercases differently at the end of a token, so the prefilter excludes it.
    literal_exprs = [
        longest_literal(lower_case(lit(keyword)), "[*?σς]") for keyword in keywords
    ]
    keywords_df = documents.sparkSession.createDataFrame(
        pa.table({"keyword": list(keywords)})
    )
    substrings = keywords_df.select(*literal_exprs).first()
    text = lower_case("text")
    may_match = reduce(or_, [text.contains(substring) for substring in substrings])
    return (
        Watchlist(keywords_df.coalesce(1))
        .find(documents.filter(may_match), window)
        .drop("form")
    )


def count_hits(hits: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Count the hits, distinct documents and distinct matched forms in each group."""
    return hits.groupBy(*group_cols).agg(
        count("*").alias("n_hits"),
        count_distinct(key).alias("n_documents"),
        count_distinct("form").alias("n_forms"),
    )


def context_terms(hits: DataFrame, preprocessor: TextPreprocessor, k: int) -> DataFrame:
    """Return the `k` most frequent terms in each keyword's context windows."""
    contexts = hits.select(
        "keyword", posexplode(array("pre", "post")).alias("side", "context")
    )
    terms = contexts.select(
        "keyword", "side", explode(preprocessor.terms("context")).alias("term")
    )
    counts = terms.groupBy("keyword", "term").agg(
        count("*").alias("n"),
        count_if(col("side") == 0).alias("n_before"),
        count_if(col("side") == 1).alias("n_after"),
    )
    return top_per_group(counts, ["keyword"], [desc("n"), "term"], k)
