"""English stemming based on Porter, "An algorithm for suffix stripping" (1980)."""

from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Suffix rules from steps 1a, 2, 3 and 4 of the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_STEM_CACHE_SIZE = 200_000


def _consonant_vowel_pattern(word: str) -> str:
    """Map each letter to v (vowel) or c (consonant). A y after a consonant counts as a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_longest_suffix(
    word: str, rules: Mapping[str, str], min_measure: int
) -> str:
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(base) < min_measure
        or (suffix == "ion" and base[-1] not in "st")
    ):
        return word
    return base + rules[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(base[-1] * 2) and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if base.endswith(("at", "bl", "iz")) or _is_short(base) else base


def stem(word: str) -> str:
    """Stem a word of three or more lowercase ASCII letters. Return other tokens unchanged."""
    if len(word) < 3 or not (word.isascii() and word.isalpha() and word.islower()):
        return word
    word = _strip_participle(_replace_longest_suffix(word, PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_longest_suffix(word, DOUBLE_SUFFIXES, 1)
    word = _replace_longest_suffix(word, DERIVATIONAL_SUFFIXES, 1)
    word = _replace_longest_suffix(word, FINAL_SUFFIXES, 2)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_tokens(tokens: Column) -> Column:
    """Stem every token in an array column, caching stems per task. Requires no shuffle."""

    @arrow_udf("array<string>")
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem)
        for batch in batches:
            encoded = batch.flatten().dictionary_encode()
            stems = pa.array(
                map(cached_stem, encoded.dictionary.to_pylist()), pa.string()
            )
            offsets = pc.subtract(batch.offsets, batch.offsets[0])
            yield pa.ListArray.from_arrays(offsets, stems.take(encoded.indices))

    return stem_batches(tokens)
