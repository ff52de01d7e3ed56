"""Detect credentials in text using known regex patterns and Shannon entropy.

The scan is a single row-level SQL expression and requires no shuffle.
"""

import math
from collections.abc import Sequence
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import DataFrame

from penprint.llm.rows import (
    append_struct_fields,
    bind,
    bind_columns,
    sql_string_literal,
)


class SecretPattern(NamedTuple):
    """A regex whose matches are flagged if capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An `alphabet` whose runs are flagged if any sliding `window` has entropy above `min_bits`."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# A random window has about 3.5 bits of entropy per character for hex and 4.25 for base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=24, min_bits=4.0
    ),
)
# High-entropy false positives: words and paths, constant names, numbers,
# UUIDs, and placeholders.
ALLOWLIST_PATTERNS = (
    r"^(?:[A-Z]?[a-z]{2,}+|[/_+-]\d*+)++$",
    r"^[A-Z/_-]++$",
    r"^\d++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|placeholder|changeme|abcdefgh|01234567)",
)
# Entropy sums use fixed-point integers in this unit to avoid floating-point drift.
_FIXED_POINT_UNIT = 2**-30


def find_secrets(
    documents: DataFrame,
    shapes: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Scan the `text` column and add `secrets`, an array of (kind, start, end) spans.

    Offsets are zero-based code point positions, and ends are exclusive. Each pattern in `shapes`
    yields its full, leftmost, non-overlapping matches. Each character class yields its
    high-entropy runs, except those containing a match for a pattern in `allowed`. Spans of
    different kinds may overlap. They are sorted by start, with ties broken by the order of
    `shapes` and then `classes`.

    Null and empty texts have no secrets. Each row is scanned independently, without truncation.
    Empty input returns no rows. Other columns pass through; an existing `secrets` is replaced.
    """
    span_exprs = [
        *map(_secret_spans_sql, shapes),
        *(_high_entropy_spans_sql(char_class, allowed) for char_class in classes),
    ]
    ranked_spans = ", ".join(
        f"transform({spans}, span -> struct(span.start, {rank} AS rank, span.end))"
        for rank, spans in enumerate(span_exprs)
    )
    kinds = ", ".join(sql_string_literal(rule.kind) for rule in (*shapes, *classes))
    labeled_span = f"struct(array({kinds})[span.rank] AS kind, span.start, span.end)"
    secrets = (
        f"struct(transform(sort_array(concat({ranked_spans})), span -> {labeled_span}))"
    )
    scan_sql = bind("text", "coalesce(given, '')", secrets)
    return append_struct_fields(
        documents, bind_columns(scan_sql, given="text"), ["secrets"]
    )


def _match_spans_sql(pattern: str) -> str:
    """Build SQL for the (value, start, end) of each match in `text`."""
    gaps = f"slice(split(text, {sql_string_literal(pattern)}), 1, size(found))"
    offset_deltas = (
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))"
    )
    # Compute prefix sums in log n passes, each doubling the range that every sum covers.
    prefix_sum_step = "transform(sums, (own, i) -> own + coalesce(get(sums, i - shiftleft(1, step)), 0))"
    end_offsets = f"aggregate(sequence(0, int(log2(size(found)))), {offset_deltas}, (sums, step) -> {prefix_sum_step})"
    span = "struct(value AS value, stop - length(value) AS start, stop AS end)"
    spans = f"if(size(found) = 0, array(), zip_with(found, {end_offsets}, (value, stop) -> {span}))"
    return bind(
        "found", f"regexp_extract_all(text, {sql_string_literal(pattern)}, 0)", spans
    )


def _secret_spans_sql(shape: SecretPattern) -> str:
    secret = f"regexp_extract(span.value, {sql_string_literal(shape.pattern)}, {shape.group})"
    return f"filter({_match_spans_sql(shape.pattern)}, span -> length({secret}) >= {shape.min_length})"


def _high_entropy_spans_sql(char_class: CharacterClass, allowed: Sequence[str]) -> str:
    escaped_chars = "".join(
        f"\\x{{{ord(character):x}}}" for character in char_class.alphabet
    )
    candidates = _match_spans_sql(
        f"(?<![{escaped_chars}])[{escaped_chars}]{{{char_class.window},}}"
    )
    predicates = [
        f"NOT rlike(span.value, {sql_string_literal(pattern)})" for pattern in allowed
    ]
    entropy = max_entropy_sql("span.value", char_class.alphabet, char_class.window)
    predicates.append(f"round({entropy}, 6) > {char_class.min_bits}")
    return f"filter({candidates}, span -> {' AND '.join(predicates)})"


def max_entropy_sql(value: str, alphabet: str, window: int) -> str:
    """Build SQL for the maximum entropy, in bits per character, of any `window` of `value`.

    `value` must be a string over `alphabet`. A window's entropy is log2(window) - load / window,
    where `load` is the sum of c log2 c over its character counts. Sliding the window changes two
    counts, and therefore two terms of that sum. The counts are stored as the character codes of
    a string, so `overlay` can update one at a time.
    """
    if not 2 <= window <= 255:
        raise ValueError("a window has 2 to 255 characters")
    terms = [
        0,
        *(round(n * math.log2(n) / _FIXED_POINT_UNIT) for n in range(1, window + 1)),
    ]
    term_lookup = f"array({', '.join(f'{term}L' for term in terms)})"

    def update_count_sql(state: str, symbol: str, delta: int) -> str:
        counts = f"overlay({state}.counts PLACING chr(n + {delta}) FROM {symbol})"
        term_sum = f"{state}.load + {term_lookup}[n + {delta}] - {term_lookup}[n]"
        updated_state = (
            f"struct({counts} AS counts, {term_sum} AS load, {state}.lowest)"
        )
        return bind("n", f"ascii(substr({state}.counts, {symbol}, 1))", updated_state)

    after_eviction = f"if(i < {window}, state, {update_count_sql('state', f'symbols[i - {window}]', -1)})"
    min_term_sum = (
        f"if(i + 1 < {window}, state.lowest, least(state.lowest, entered.load))"
    )
    next_state = f"struct(entered.counts, entered.load, {min_term_sum} AS lowest)"
    slide_step = bind(
        "shrunk",
        after_eviction,
        bind("entered", update_count_sql("shrunk", "symbols[i]", 1), next_state),
    )
    initial_state = f"struct(repeat(chr(0), {len(alphabet)}) AS counts, 0L AS load, {terms[-1]}L AS lowest)"
    final_state = f"aggregate(sequence(0, size(symbols) - 1), {initial_state}, (state, i) -> {slide_step})"
    symbols = f"transform(split({value}, ''), letter -> instr({sql_string_literal(alphabet)}, letter))"
    return f"(log2({window}) - {bind('symbols', symbols, final_state)}.lowest * {_FIXED_POINT_UNIT}D / {window})"
