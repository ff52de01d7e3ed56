"""Multi-pattern search for large sets of word sequences.

See Wu and Manber, A fast algorithm for multi-pattern searching, 1994. This implementation uses
words as the alphabet. Text is split into lanes whose cursors advance together, so each step
takes only a few vectorized operations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from penprint.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    split_by_weight,
    normalize_texts,
    make_normalization_table,
    counts_to_parent_indices,
    ranges,
    to_lists,
    to_struct,
)

BLOCK_WORDS = 3
_LANE_WORDS = 64
_SLOTS_PER_WINDOW = 8
_CHUNK_SIZE = 1 << 20
_NOT_ALPHANUMERIC = make_normalization_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def _run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the combined hash of the `length` words beginning at each start position."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined = combined * GOLDEN_GAMMA + hashes[starts + offset]
    return combined


def _word_runs_equal(
    left: Words,
    left_starts: np.ndarray,
    right: Words,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Compare pairs of word sequences byte by byte."""
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        pair = left.spellings(left_starts + offset), right.spellings(
            right_starts + offset
        )
        is_equal &= np.asarray(pc.equal(*pair))
    return is_equal


class _WindowTables:
    """Shift table and suffix buckets for all windows of a given length."""

    def __init__(
        self, words: Words, hashes: np.ndarray, items: np.ndarray, length: int
    ):
        self.length = length
        self._block = min(BLOCK_WORDS, length)
        self._words = words
        counts = words.counts[items] - length + 1
        starts = ranges(words.offsets[items], counts)

        # Shift table: how far a cursor can safely advance, given the hash slot of its last block.
        self._slot_bits = (_SLOTS_PER_WINDOW * len(starts)).bit_length()
        suffix_offset = length - self._block
        self._shifts = np.full(
            1 << self._slot_bits, suffix_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(suffix_offset + 1):
            self._shifts[self._slots(hashes, starts + offset)] = suffix_offset - offset

        # Deduplicate windows shared by several items so each is stored and compared only once.
        keys = self._bucket_keys(hashes, starts)
        order = np.argsort(keys)
        keys = keys[order]
        starts = starts[order]
        self._items = np.repeat(items, counts)[order]
        is_new = np.concatenate([[True], keys[1:] != keys[:-1]])
        repeated_idx = np.flatnonzero(~is_new)
        is_new[repeated_idx] = ~_word_runs_equal(
            words, starts[repeated_idx], words, starts[repeated_idx - 1], length
        )
        self._keys = keys[is_new]
        self._starts = starts[is_new]
        self._item_offsets = np.append(np.flatnonzero(is_new), len(keys))

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (_run_hashes(hashes, starts, self._block) >> 64 - self._slot_bits).view(
            np.int64
        )

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix block hash (the bucket) and the prefix hash into one key per window."""
        suffix_offset = self.length - self._block
        suffix_hashes = _run_hashes(hashes, starts + suffix_offset, self._block)
        return suffix_hashes << 32 | _run_hashes(hashes, starts, suffix_offset) >> 32

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        n_starts = len(hashes) - self.length + 1
        cursors = np.arange(0, n_starts, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(hashes, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def occurrences(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, start position and window index of every match."""
        starts = self._stops(hashes)
        keys = self._bucket_keys(hashes, starts)
        key_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - key_starts
        starts = np.repeat(starts, counts)
        windows = ranges(key_starts, counts)
        texts = np.searchsorted(words.offsets, starts, "right") - 1
        is_match = starts + self.length <= words.offsets[texts + 1]
        is_match &= _word_runs_equal(
            words, starts, self._words, self._starts[windows], self.length
        )
        return texts[is_match], starts[is_match], windows[is_match]

    def items_of(self, texts: np.ndarray, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield chunks of the items containing each window, packed as text << 32 | item."""
        texts, windows = np.divmod(np.unique(texts << 32 | windows), 1 << 32)
        item_starts = self._item_offsets[windows]
        counts = self._item_offsets[windows + 1] - item_starts
        for chunk in split_by_weight(counts, _CHUNK_SIZE):
            items = self._items[ranges(item_starts[chunk], counts[chunk])]
            yield np.repeat(texts[chunk], counts[chunk]) << 32 | items


class WindowSearch:
    """Searches for any `window` consecutive words of an item. Shorter items must match in full.

    Each window length has its own tables, so a few short items do not reduce shifts for the rest.
    """

    def __init__(self, item_ids: pa.Array, item_texts: pa.Array, window: int):
        words = Words(normalize_texts(item_texts, _NOT_ALPHANUMERIC))
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        self._item_ids = item_ids
        self._by_length = [
            _WindowTables(words, hashes, np.flatnonzero(lengths == length), length)
            for length in np.unique(lengths[lengths > 0]).tolist()
        ]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's n_words, hit_words (matched word positions) and matched item_ids."""
        words = Words(normalize_texts(texts, _NOT_ALPHANUMERIC))
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        text_item_pairs = np.zeros(0, np.int64)
        for tables in self._by_length:
            text_indices, starts, window_indices = tables.occurrences(words, hashes)
            for offset in range(tables.length):
                is_hit[starts + offset] = True
            for chunk in tables.items_of(text_indices, window_indices):
                text_item_pairs = np.union1d(text_item_pairs, chunk)

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        hits -= words.offsets[counts_to_parent_indices(np.diff(hit_offsets))]
        item_offsets = np.searchsorted(text_item_pairs, np.arange(len(texts) + 1) << 32)
        return to_struct(
            n_words=words.counts,
            hit_words=to_lists(hit_offsets, hits.astype(np.int32)),
            item_ids=to_lists(
                item_offsets, self._item_ids.take(text_item_pairs & 0xFFFFFFFF)
            ),
        )
