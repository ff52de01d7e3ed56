"""Vectorized text processing within a task: bytes, words, n-grams and their hashes."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 19
SPACE = ord(" ")
# 2^64 divided by the golden ratio: an odd multiplier that distributes hashes well.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_weight`. Heavier elements get their own slice."""
    cumulative = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(cumulative, cumulative[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = 16
) -> Iterator[pa.Array]:
    """Yield slices of whole texts of about `max_bytes`, counting `row_bytes` overhead per text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes
    return (texts[row_slice] for row_slice in split_by_weight(sizes, max_bytes))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, **slice_options: int
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies `func` to each slice from `slice_texts` to bound memory."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(batch) for batch in slice_texts(texts, **slice_options)]
        )
        # Workers are reused across tasks and would otherwise retain peak memory in later stages.
        pa.default_memory_pool().release_unused()
        return results

    return apply_in_slices


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_bytes(
    data_type: pa.DataType, data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a string or binary array by splitting `data` at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine arrays of equal length into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def make_normalization_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separator bytes to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


class NormalizedTexts(NamedTuple):
    """The concatenated bytes of a batch of texts, each padded with a space on both sides."""

    data: np.ndarray
    offsets: np.ndarray


def normalize_texts(texts: pa.Array, table: bytes) -> NormalizedTexts:
    """Translate UTF-8 bytes with a table from `make_normalization_table`. Nulls become empty."""
    padded = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    # Trailing padding makes an eight-byte read safe at any position in a text.
    data = padded.buffers()[2][: offsets[-1]].to_pybytes().translate(table) + b" " * 8
    return NormalizedTexts(np.frombuffer(data, np.uint8), offsets)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """View each sliding window of eight bytes as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def ngram_buckets(
    normalized: NormalizedTexts, size: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the byte n-grams of all words, and each text's offsets into them.

    A word includes the space on either side. `size` is 3 to 8, and there are 2^`bits` buckets.
    """
    end = normalized.offsets[-1]
    in_word = normalized.data != SPACE
    is_ngram_start = in_word[1 : end + 1]
    for shift in range(2, size - 1):
        is_ngram_start = is_ngram_start & in_word[shift : end + shift]
    positions = np.flatnonzero(is_ngram_start)
    ngrams = (_uint64_windows(normalized.data) & np.uint64((1 << 8 * size) - 1)).take(
        positions
    )
    ngrams *= GOLDEN_GAMMA
    ngrams >>= 64 - bits
    return ngrams.view(np.int64), np.searchsorted(positions, normalized.offsets)


class Words:
    """Words of normalized texts, indexed across the batch. `offsets` delimits each text's words."""

    def __init__(self, normalized: NormalizedTexts):
        in_word = normalized.data != SPACE
        self._data = normalized.data
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.offsets = np.searchsorted(self._edges, normalized.offsets) // 2
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        starts = self._edges[0::2]
        ends = self._edges[1::2]
        hashes = self._chunk_hashes(starts, ends - starts)
        long_words = np.flatnonzero(ends - starts > 8)
        n_extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
        positions = np.repeat(starts[long_words], n_extra_chunks) + 8 * ranges(
            np.ones_like(n_extra_chunks), n_extra_chunks
        )
        chunk_hashes = self._chunk_hashes(
            positions, np.repeat(ends[long_words], n_extra_chunks) - positions
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes

    def _chunk_hashes(self, positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes together with their distance from the end of the word."""
        excess_bits = 8 * np.maximum(8 - remaining, 0).view(np.uint64)
        chunks = _uint64_windows(self._data)[positions] << excess_bits
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `indices`."""
        offsets = np.append(self._edges, len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_gaps.take(2 * indices)
