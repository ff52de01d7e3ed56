"""Word shingling, b-bit MinHash signatures, and join keys for a multi-index Hamming join."""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from penprint.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    normalize_texts,
    make_normalization_table,
    mix64,
    counts_to_offsets,
    ranges,
)

_WHITESPACE_NORMALIZATION_TABLE = make_normalization_table(rb"[\x20\x09-\x0D]")


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and per-text offsets.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `size`
    words has one shingle, and a text with no words has none.
    """
    words = Words(normalize_texts(texts, _WHITESPACE_NORMALIZATION_TABLE))
    # Zero-pad short texts to the length of one shingle.
    padded_offsets = counts_to_offsets(np.maximum(words.counts, size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for pos in range(size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[pos : pos + len(rolling_hashes)]
        )

    counts = np.where(words.counts > 0, np.diff(padded_offsets) - size + 1, 0)
    shingles = mix64(rolling_hashes[ranges(padded_offsets[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of a signature: `chunks` integers, each packing `width` MinHash values of `bits` bits.

    The Hamming distance between two signatures is the number of MinHash values that differ. By the
    pigeonhole principle, signatures within `radius` have a chunk with at most `errors` mismatches,
    so masking out every combination of `errors` values in every chunk finds all such pairs.

    For sets with Jaccard similarity J, each value differs with probability 1 - J. With the default
    80 values and radius 39, about one pair in a million at J = 0.75 falls outside the radius.
    """

    chunks: int = 20
    width: int = 4
    errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.bits * self.width > 64:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and a chunk holds at most 64 bits"
            )
        if self.chunks < 1 or not 0 <= self.errors < self.width:
            raise ValueError(
                "a signature needs a chunk, and fewer errors than a chunk's width"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def compute(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one signature (a row of chunks) per non-empty shingle set starting at `starts`."""
        values = shingles.astype(np.uint32)
        seeds = np.arange(1, self.chunks * self.width + 1, dtype=np.uint64)
        permutations = (mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1).reshape(
            self.chunks, -1
        )
        packed = np.zeros((len(starts), self.chunks), np.uint64)
        for (chunk, pos), multiplier in np.ndenumerate(permutations):
            min_hashes = np.minimum.reduceat(values * multiplier, starts) & (
                (1 << self.bits) - 1
            )
            packed[:, chunk] |= min_hashes.astype(np.uint64) << pos * self.bits
        return packed

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether corresponding rows of two signature matrices are within `radius`."""
        diff_bits = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = np.uint64(sum(1 << pos * self.bits for pos in range(self.width)))
        return np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) <= self.radius

    def index_keys(self, df: DataFrame) -> DataFrame:
        """Explode each row's `signature` into one `key` per chunk and combination of masked values."""
        masks = [
            sum(((1 << self.bits) - 1) << pos * self.bits for pos in positions)
            for positions in combinations(range(self.width), self.width - self.errors)
        ]
        signed_masks = np.array(masks, np.uint64).view(np.int64)
        key_exprs = [
            f"xxhash64(number, {mask}L, chunk & {mask}L)" for mask in signed_masks
        ]
        chunks = df.selectExpr("*", "posexplode(signature) AS (number, chunk)")
        keyed = chunks.selectExpr("*", f"explode(array({', '.join(key_exprs)})) AS key")
        return keyed.drop("signature", "number", "chunk")
