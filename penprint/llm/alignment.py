"""Align two tokenizations of each text so that labels or logits can be transferred between models.

Both tokenizers split the same bytes. In each batch, an as-of join keyed by document matches every
token to the token in the other tokenization that contains its first byte. Two tokens overlap if
and only if one contains the other's start, so joining in both directions finds all overlaps. A
group ends where two overlapping tokens end at the same byte.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_validate_utf8

from penprint.llm.batches import split_bytes, counts_to_offsets, slice_texts, to_lists
from penprint.llm.byte_tokenizers import ByteTokenizer, tokenize

COUNT_COLUMNS = ["n_a", "n_b", "n_groups"]
ARRAY_COLUMNS = ["ids_a", "sizes_a", "ids_b", "sizes_b", "overlaps_a", "overlaps_b"]
PACKED_COLUMNS = ["groups_a", "groups_b"]
ID_BITS = 21

_PACKED_BYTES = 3
# Use large slices so that each word repeats many times within a slice.
_SLICE_BYTES = 10 << 20


def align_tokens(
    documents: DataFrame,
    tokenizer_a: ByteTokenizer,
    tokenizer_b: ByteTokenizer,
    packed: bool = False,
) -> DataFrame:
    """Compute `COUNT_COLUMNS` and `ARRAY_COLUMNS` for each (doc_id, text) row, without a shuffle.

    ids_a and ids_b are the token IDs of the text with a space prepended. Tokens are grouped at the
    byte boundaries shared by both tokenizations, and group i has sizes_a[i] and sizes_b[i] tokens.
    The tokens at zero-based positions overlaps_a[j] and overlaps_b[j] share at least one byte.

    If `packed` is true, the arrays are replaced by two binary columns from `pack_token_groups`,
    which are much cheaper to store.

    A text yields no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip
    exactly through both tokenizers. Texts are never truncated, and rows are aligned independently
    regardless of doc_id. Empty input yields no rows, and other columns are ignored.
    """
    output_types = dict.fromkeys(COUNT_COLUMNS, "long")
    output_types |= (
        dict.fromkeys(PACKED_COLUMNS, "binary")
        if packed
        else dict.fromkeys(ARRAY_COLUMNS, "array<int>")
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in slice_texts(batch["text"], _SLICE_BYTES):
                for ids_a, ids_b in tokenize(texts, [tokenizer_a, tokenizer_b]):
                    aligned = _align(
                        _Tokenization(ids_a, tokenizer_a),
                        _Tokenization(ids_b, tokenizer_b),
                    )
                    counts = [
                        arr.value_lengths().cast(pa.int64())
                        for arr in (ids_a, ids_b, aligned[1])
                    ]
                    columns = (
                        [
                            pack_token_groups(*aligned[:2]),
                            pack_token_groups(*aligned[2:4]),
                        ]
                        if packed
                        else aligned
                    )
                    slice_doc_ids = doc_ids[: len(ids_a)]
                    doc_ids = doc_ids[len(ids_a) :]
                    yield pa.record_batch(
                        [slice_doc_ids, *counts, *columns], ["doc_id", *output_types]
                    )
                pa.default_memory_pool().release_unused()

    texts = documents.select("doc_id", try_validate_utf8("text").alias("text"))
    typed_nulls = {name: lit(None).cast(dtype) for name, dtype in output_types.items()}
    return texts.mapInArrow(
        align_batches, texts.drop("text").withColumns(typed_nulls).schema
    )


def pack_token_groups(ids: pa.ListArray, sizes: pa.ListArray) -> pa.Array:
    """Encode each token in three little-endian bytes as `id << 1`, plus 1 if it ends a group."""
    codes = ids.flatten().to_numpy().astype("<u4") << 1
    if codes.max(initial=0) >> ID_BITS + 1:
        raise ValueError(f"token ids must fit into {ID_BITS} bits")
    codes[sizes.flatten().to_numpy().cumsum() - 1] |= 1
    data = np.ndarray(
        len(codes), f"V{_PACKED_BYTES}", codes, strides=codes.strides
    ).tobytes()
    return split_bytes(
        pa.binary(),
        data,
        _PACKED_BYTES * counts_to_offsets(ids.value_lengths().to_numpy()),
    )


def unpack_token_groups(packed: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Decode the output of `pack_token_groups` into token IDs and group sizes."""
    offsets = counts_to_offsets(pc.binary_length(packed).to_numpy() // _PACKED_BYTES)
    data = b"".join([*packed.to_pylist(), bytes(4)])
    codes = (
        np.ndarray(offsets[-1], "<i4", data, strides=[_PACKED_BYTES])
        & (2 << ID_BITS) - 1
    )
    group_ends = np.flatnonzero((codes & 1).astype(bool))
    sizes = to_lists(group_ends.searchsorted(offsets), np.diff(group_ends, prepend=-1))
    return to_lists(offsets, codes >> 1), sizes


class _Tokenization:
    """A tokenized batch of texts. Token indices and byte offsets are global to the batch."""

    def __init__(self, ids: pa.ListArray, tokenizer: ByteTokenizer):
        bounds = counts_to_offsets(tokenizer.lengths[ids.flatten().to_numpy()])
        self.ids, self.ends = ids, bounds[1:]
        self.offsets = counts_to_offsets(ids.value_lengths().to_numpy())
        self.documents = ids.value_parent_indices().to_numpy()
        self.starts = pd.DataFrame(
            {"document": self.documents, "start": bounds[:-1]}, copy=False
        )

    def covering(self, starts: pd.DataFrame) -> np.ndarray:
        """Return the index of the token that contains each (document, start) byte offset."""
        tokens = self.starts.assign(token=np.arange(len(self.ends)))
        return pd.merge_asof(starts, tokens, on="start", by="document")[
            "token"
        ].to_numpy()

    def places(self, token_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level token indices to positions within their documents."""
        return token_indices - self.offsets[self.documents[token_indices]]

    def by_document(
        self, token_indices: np.ndarray, values: np.ndarray
    ) -> pa.ListArray:
        """Group `values` into one list per document. Their `token_indices` must be ascending."""
        return to_lists(
            token_indices.searchsorted(self.offsets), values.astype(np.int32)
        )


def _align(a: _Tokenization, b: _Tokenization) -> list[pa.Array]:
    matches_a = np.concatenate([np.arange(len(a.ends)), a.covering(b.starts)])
    matches_b = np.concatenate([b.covering(a.starts), np.arange(len(b.ends))])
    # The sum of the two indices increases with each overlap, so use it as the deduplication key.
    union = np.full(len(matches_a), -1)
    union[matches_a + matches_b] = matches_a
    index_sums = np.flatnonzero(union >= 0)
    indices_a = union[index_sums]
    sides = [(a, indices_a), (b, index_sums - indices_a)]

    boundary_overlaps = np.flatnonzero(
        a.ends[indices_a] == b.ends[index_sums - indices_a]
    )
    group_ends = [(side, indices[boundary_overlaps]) for side, indices in sides]
    sizes = [
        side.by_document(ends, np.diff(ends, prepend=-1)) for side, ends in group_ends
    ]
    overlaps = [
        side.by_document(indices, side.places(indices)) for side, indices in sides
    ]
    return [a.ids, sizes[0], b.ids, sizes[1], *overlaps]
