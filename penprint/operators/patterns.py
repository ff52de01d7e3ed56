"""Match many wildcard patterns against many words using an n-gram index.

In a pattern, * matches any sequence of characters and ? matches exactly one. A matching word
contains all of the pattern's literal segments, so one n-gram from them is enough for an index key.
Each pattern is indexed by the n-gram expected to produce the fewest false positives, and each word
probes the index with its own n-grams. Words contain no spaces, so spaces mark word boundaries.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    left,
    lit,
    octet_length,
    regexp_replace,
    replace,
    right,
    rlike,
    sequence,
    split,
    struct,
    substring,
    to_json,
    transform,
    trim,
    when,
)

from penprint.functions.arrays import let
from penprint.functions.numeric import total
from penprint.sources.workspace import materialize

NGRAM_LENGTH = 4
BROADCAST_BYTES = 32 << 20
# With at least this many unanchored patterns, per-word caching outweighs the Python UDF overhead.
OPEN_PATTERN_THRESHOLD = 500

_WORD_CACHE_SIZE = 1 << 16
_BYTES_PER_ROW = 64
# Each additional letter makes an n-gram roughly this many times more selective.
_RARITY_PER_LETTER = 12


def longest_literal(pattern: Column, separators: str = "[*?]") -> Column:
    """Return the longest substring of a pattern that contains no wildcards."""
    parts = split(pattern, separators)
    parts_with_length = transform(
        parts, lambda part: struct(F.length(part), part.alias("part"))
    )
    return array_max(parts_with_length)["part"]


def _regex(pattern: Column) -> Column:
    """Convert a pattern to a regex, using atomic groups to prevent catastrophic backtracking."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0")
    with_dots = replace(escaped, lit("?"), lit("."))
    with_atomic_groups = regexp_replace(with_dots, r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)")
    return concat(
        lit("(?s)^"), replace(with_atomic_groups, lit("*"), lit(".*")), lit(r"\z")
    )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _char_ngrams(text: Column, length: int) -> Column:
    """Return all character n-grams of the given length, or the whole text if it is shorter."""
    starts = sequence(lit(1), greatest(F.length(text) - length + 1, lit(1)))
    return transform(starts, lambda start: substring(text, start, length))


def _choose_index_ngrams(patterns: DataFrame) -> DataFrame:
    """Choose an index key `_gram` per distinct `_pattern`. Literal patterns use their full text."""
    padded = _pad_with_spaces(col("_pattern"))
    parts = array_remove(split(padded, "[*?]"), "")
    ngrams = array_distinct(
        flatten(transform(parts, lambda part: _char_ngrams(part, NGRAM_LENGTH)))
    )
    candidates = explode(when(padded.rlike("[*?]"), ngrams).otherwise(array(padded)))
    candidates = patterns.select("_pattern").distinct().withColumn("_gram", candidates)
    rarity = F.pow(_RARITY_PER_LETTER, F.length(trim("_gram")))
    cost = struct(col("count") / rarity, -F.length("_gram"), "_gram")
    with_counts = candidates.join(candidates.groupBy("_gram").count(), "_gram")
    return with_counts.groupBy("_pattern").agg(F.min(cost)["_gram"].alias("_gram"))


def _build_ngram_filter(
    literals_by_ngram: Mapping[str, Sequence[str]],
) -> Callable[[Column], Column]:
    """Build a UDF that returns a word's indexed n-grams that map to a literal found in the word.

    Results are cached per task, so frequent words are evaluated only once.
    """
    lengths = {len(ngram) for ngram in literals_by_ngram if len(ngram) <= NGRAM_LENGTH}

    @arrow_udf("array<string>")
    def find_candidate_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_WORD_CACHE_SIZE)
        def filter_ngrams(word: str) -> list[str]:
            padded = f" {word} "
            ngrams = {
                padded[i : i + n] for n in lengths for i in range(len(padded) - n + 1)
            }
            indexed_ngrams = literals_by_ngram.keys() & {padded, *ngrams}
            return [
                ngram
                for ngram in indexed_ngrams
                if any(map(word.__contains__, literals_by_ngram[ngram]))
            ]

        for words in batches:
            encoded = words.dictionary_encode()
            ngrams_per_word = [
                filter_ngrams(word) for word in encoded.dictionary.to_pylist()
            ]
            yield pa.array(ngrams_per_word, pa.list_(pa.string())).take(encoded.indices)

    return find_candidate_ngrams


class PatternIndex:
    """A materialized index that keys each row by one n-gram of its `pattern`, with size stats."""

    def __init__(self, rows: DataFrame, pattern: Column):
        # Materialize first so that the filter and the join below do not recompute the input.
        rows = materialize(rows.withColumn("_pattern", pattern)).filter(
            "_pattern RLIKE '^[^ ]+$'"
        )
        pattern, ngram = col("_pattern"), col("_gram")
        match_cols = {
            "_literal": longest_literal(pattern),
            "_regex": when(~pattern.rlike(r"^([^*?]+|\*[^*?]*\*)\z"), _regex(pattern)),
        }
        indexed = rows.join(_choose_index_ngrams(rows), "_pattern").withColumns(
            match_cols
        )
        self._entries = materialize(indexed.drop("_pattern"))

        length = when(~ngram.rlike(r"(?s)^ .* \z"), F.length(ngram))
        by_ngram_type = self._entries.groupBy(
            ngram.startswith(" "), ngram.endswith(" "), length
        )
        size_bytes = total(octet_length(to_json(struct("*"))) + _BYTES_PER_ROW)
        self._shapes = by_ngram_type.agg(count("*"), size_bytes).collect()
        self.is_broadcast = sum(stats[-1] for stats in self._shapes) <= BROADCAST_BYTES

    @cached_property
    def _sift(self) -> Callable[[Column], Column] | None:
        """The n-gram filter UDF for a broadcast index with many unanchored patterns, else None."""
        n_unanchored = sum(
            n
            for is_prefix, is_suffix, _, n, _ in self._shapes
            if not (is_prefix or is_suffix)
        )
        if n_unanchored < OPEN_PATTERN_THRESHOLD or not self.is_broadcast:
            return None
        return _build_ngram_filter(
            dict(self._entries.groupBy("_gram").agg(collect_set("_literal")).collect())
        )

    def candidates(self, words: DataFrame, column: str) -> DataFrame:
        """Join each row of `words` to the index entries keyed by one of its word's n-grams."""

        def build_probe_keys(padded: Column) -> Column:
            """Generate only the n-gram types that are present in the index."""
            key_arrays = [array().cast("array<string>")]
            for is_prefix, is_suffix, length, *_ in self._shapes:
                if length is None:
                    key_arrays.append(array(padded))
                elif is_prefix or is_suffix:
                    key_arrays.append(
                        array((left if is_prefix else right)(padded, lit(length)))
                    )
                else:
                    key_arrays.append(_char_ngrams(padded, length))
            return array_distinct(concat(*key_arrays))

        word = col(column)
        ngrams = (
            self._sift(word)
            if self._sift
            else let(_pad_with_spaces(word), build_probe_keys)
        )
        word_ngrams = words.withColumn("_gram", explode_outer(ngrams))
        entries = broadcast(self._entries) if self.is_broadcast else self._entries
        return word_ngrams.join(entries, "_gram").drop("_gram")

    def match(self, words: DataFrame, column: str) -> DataFrame:
        """Join each row of `words` to every indexed row whose pattern matches the entire word."""
        word, regex = col(column), col("_regex")
        is_match = word.contains(col("_literal")) & (
            regex.isNull() | rlike(word, regex)
        )
        return (
            self.candidates(words, column).filter(is_match).drop("_literal", "_regex")
        )
