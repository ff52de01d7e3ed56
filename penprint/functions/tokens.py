"""Tokenizers that convert a text column to an array column. Null text yields an empty array.

Repeated groups in the patterns use possessive quantifiers so that Java matches them iteratively.
It would otherwise recurse and overflow the stack on long tokens.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    collate,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

SPACE = r"\p{Z}\t-\r"

_WORD_CHAR = r"[\p{L}\p{M}\p{N}_]"
_WORD = rf"[\p{{L}}\p{{N}}_]{_WORD_CHAR}*(?:['’.][\p{{L}}\p{{N}}]{_WORD_CHAR}*)*+"
_LINK = rf"(?i:https?)://[^{SPACE}]+"
_COMPOUND = rf"[#@]?{_WORD}(?:-{_WORD})*+"
_TOKEN = rf"{_LINK}|{_COMPOUND}|[^{SPACE}]"
# Underscores are punctuation, so an underscore-only compound also counts as punctuation.
_UNDERSCORES = r"[#@]?_++(?:-_++)*+(?![\p{L}\p{M}\p{N}]|['’.-][\p{L}\p{N}])"

# Matches the links and punctuation that `tweet_words` strips. Group 1 captures a leading # or @
# to preserve it. The initial lookahead is only an optimization to skip ordinary letters quickly.
_TWEET_NOISE = (
    r"(?=[\p{P}h])(?:"
    rf"(?<![^{SPACE}])(?:https?://[^{SPACE}]*|([#@])(?=\p{{P}}*+[^{SPACE}]))"
    r"|\p{P})"
)

# A sentence spans words, inner spaces and any terminators not followed by a space or tab.
_SENTENCE_END = r"""[.!?]++["')”’]*+"""
_INNER_SPACE = rf"[\p{{Z}}\t\x0B\f]++(?=[^{SPACE}])"
_SENTENCE = (
    rf"(?=[^{SPACE}])"
    rf"(?:[^.!?{SPACE}]+|{_INNER_SPACE}|{_SENTENCE_END}(?![ \t]))*+"
    rf"(?:{_SENTENCE_END})?"
)


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), group)


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode default rules. Without the collation, Spark uses the JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def full_tokens(text: Column | str) -> Column:
    """Extract links, words, #hashtags, @mentions and single symbols, preserving case."""
    # Consume the trailing space to avoid one failed match attempt per token.
    return _extract_matches(text, f"({_TOKEN}) ?", 1)


def lower_tokens(
    text: Column | str, drop_links: bool, drop_punctuation: bool
) -> Column:
    """Extract lowercase `full_tokens`, optionally dropping links and punctuation in the same pass."""
    # Only capital sigma lowercases differently depending on what follows, so space-separate the
    # tokens first if the text contains one.
    spaced = when(contains(text, lit("Σ")), array_join(full_tokens(text), " "))
    lowered = lower_case(coalesce(spaced, text))
    skip_patterns, keep_patterns = ([_LINK], []) if drop_links else ([], [_LINK])
    if drop_punctuation:
        skip_patterns += [_UNDERSCORES]
        keep_patterns += [_COMPOUND, rf"[^{SPACE}\p{{P}}]"]
    else:
        keep_patterns += [_COMPOUND, f"[^{SPACE}]"]
    # Skipped tokens match outside group 1, so they are extracted as empty strings.
    matches = _extract_matches(
        lowered, "|".join([*skip_patterns, f"({'|'.join(keep_patterns)}) ?"]), 1
    )
    return array_remove(matches, "") if skip_patterns else matches


def plain_words(text: Column | str) -> Column:
    """Extract lowercase words without punctuation, splitting links and hyphenated words."""
    return _extract_matches(lower_case(text), _WORD)


def tweet_words(text: Column | str) -> Column:
    """Lowercase, strip links and punctuation except a leading # or @, and split on whitespace."""
    return _extract_matches(
        regexp_replace(lower_case(text), _TWEET_NOISE, "$1"), f"[^{SPACE}]+"
    )


def sentences(text: Column | str) -> Column:
    """Split text into trimmed sentences at line breaks, or at . ! ? followed by a space or tab."""
    return _extract_matches(text, _SENTENCE)


def text_pieces(text: Column | str) -> Column:
    """Split text losslessly into full tokens and the whitespace between them."""
    return _extract_matches(text, f"{_TOKEN}|[{SPACE}]+")


def spaced_runs(text: Column | str) -> Column:
    """Split text losslessly after each run of whitespace."""
    return _extract_matches(text, f"[^{SPACE}]+[{SPACE}]*|[{SPACE}]+")


def has_tokens(text: Column) -> Column:
    """Check whether the text contains any non-whitespace character."""
    return text.rlike(f"[^{SPACE}]")


def split_characters(text: Column | str) -> Column:
    """Split text into Unicode code points."""
    return array_remove(split(coalesce(text, lit("")), ""), "")


def is_link(token: Column) -> Column:
    """Check whether a lowercased token from `full_tokens` is a link."""
    return token.startswith("http://") | token.startswith("https://")


def is_punctuation(token: Column) -> Column:
    """Check whether a token contains only Unicode punctuation. Symbols and emoji do not count."""
    return token.rlike(r"^\p{P}+\z")
