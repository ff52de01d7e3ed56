"""Array expressions for per-row token filtering, n-gram generation and term counting."""

import json
import zlib
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    arrays_zip,
    call_function,
    concat,
    crc32,
    expr,
    from_json,
    get,
    lit,
    sequence,
    sort_array,
    transform,
)

NGRAM_SEPARATOR = "_"
# Each IN list item adds a node to the query plan, so longer lists use a single literal instead.
MAX_IN_LIST_SIZE = 2_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark otherwise re-evaluates an outer expression for every element an array lambda processes.
    """
    return transform(array(value), body)[0]


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def remove_words(words: Column, excluded: Collection[str]) -> Column:
    """Filter out the words in `excluded`, preserving order and duplicates."""
    if not excluded:
        return words
    if len(excluded) > MAX_IN_LIST_SIZE:
        buckets = [[] for _ in excluded]
        for word in excluded:
            buckets[zlib.crc32(word.encode()) % len(buckets)].append(word)
        hash_table = literal_array(buckets, "array<string>")

        def is_allowed(word: Column) -> Column:
            bucket = (crc32(word.cast("binary")) % len(buckets)).cast("int")
            return ~array_contains(hash_table[bucket], word)

        return F.filter(words, is_allowed)
    # Hex literals avoid having to escape special characters.
    in_list_sql = ", ".join(f"string(X'{word.encode().hex()}')" for word in excluded)
    return call_function("filter", words, expr(f"word -> word NOT IN ({in_list_sql})"))


def _tabulate(length: Column, element_fn: Callable[[Column], Column]) -> Column:
    """Build the array [element_fn(0), element_fn(1), ...]; empty if `length` is not positive."""
    return transform(array_repeat(lit(0), length), lambda _, i: element_fn(i))


def ngrams(
    tokens: Column, sizes: Sequence[int] = (2,), between: str = NGRAM_SEPARATOR
) -> Column:
    """Return the n-grams of each size in `sizes`, using `between` as the separator."""
    separator = lit(between)

    def build_ngrams(items: Column, size: int) -> Column:
        def join_tokens(start: Column) -> Column:
            rest = [
                part for k in range(1, size) for part in (separator, items[start + k])
            ]
            return concat(items[start], *rest)

        return (
            items if size == 1 else _tabulate(F.size(items) - (size - 1), join_tokens)
        )

    return let(
        tokens,
        lambda items: reduce(concat, [build_ngrams(items, size) for size in sizes]),
    )


def run_lengths(sorted_array: Column) -> Column:
    """Count occurrences of each distinct element. `sorted_array` is evaluated many times."""
    boundaries = F.filter(
        sequence(lit(0), F.size(sorted_array)),
        lambda i: ~get(sorted_array, i - 1).eqNullSafe(get(sorted_array, i)),
    )
    return let(
        boundaries,
        lambda bounds: _tabulate(
            F.size(bounds) - 1, lambda k: bounds[k + 1] - bounds[k]
        ),
    )


def count_terms(terms: Column) -> Column:
    """Compute term frequencies as an array of (term, n) structs in O(n log n) time."""

    def count_sorted(sorted_terms: Column) -> Column:
        counts = run_lengths(sorted_terms).cast("array<long>")
        return arrays_zip(array_distinct(sorted_terms).alias("term"), counts.alias("n"))

    return let(sort_array(terms), count_sorted)
