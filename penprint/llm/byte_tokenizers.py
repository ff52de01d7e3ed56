"""A common interface to public tokenizers, exposing token ids and the bytes of each token."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from penprint.llm.batches import (
    SPACE,
    split_bytes,
    counts_to_offsets,
    slice_texts,
    to_lists,
)
from penprint.llm.tables import read_vocabulary

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_MARK = "▁"
# A library call costs more than encoding one word, and returns a Python object for every token.
_WORDS_PER_CALL = 32
_TEXT_BYTES_PER_BATCH = 1 << 18
# Every non-ASCII whitespace character begins with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_WORD_START = np.array(
    [byte > SPACE and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_CROSS_WORD_PATTERN = re.compile(
    rb"[^\x00- ] (?![\x00- " + _WHITESPACE_LEAD_BYTES + rb"])"
)


class ByteTokenizer(ABC):
    """Wraps a tokenizer file. Only the file content is serialized, and each task loads it once."""

    def __init__(self, content: bytes):
        self._content = content

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    @abstractmethod
    def _spell_vocabulary(self) -> list[bytes]: ...

    @abstractmethod
    def _encode(self, texts: list[str]) -> list[list[int]]: ...

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return pa.array(self._spell_vocabulary(), pa.binary())

    @cached_property
    def lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.spellings).to_numpy()

    @cached_property
    def stays_within_words(self) -> bool:
        """True if no token spans the space between two words."""
        return not any(map(_CROSS_WORD_PATTERN.search, self.spellings.to_pylist()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode space-prefixed byte strings to ids, treating special tokens as plain text."""
        return pa.array(
            self._encode(texts.cast(pa.string()).to_pylist()), _TOKEN_IDS_TYPE
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many short words by concatenating them, then splitting the ids by word."""
        data, offsets = _get_bytes_and_offsets(words)
        is_split_point = np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        is_split_point |= ~_word_boundary_mask(data)[offsets] | (
            not self.stays_within_words
        )
        joined = split_bytes(pa.binary(), data, offsets[is_split_point])
        ids = self.encode(joined)
        if not self.decode(ids).equals(joined):
            return self.encode(words)
        token_offsets = counts_to_offsets(self.lengths[ids.values.to_numpy()])
        return to_lists(token_offsets.searchsorted(offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a byte string."""
        return pc.binary_join(
            to_lists(ids.offsets, self.spellings.take(ids.values)), b""
        )


class ByteLevelTokenizer(ByteTokenizer):
    """Wraps a byte-level `.json` file from the `tokenizers` library."""

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _spell_vocabulary(self) -> list[bytes]:
        # Visible Latin-1 characters map to their own byte; code points from U+0100 encode the rest.
        remapped_bytes = [
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        ]
        code_point_to_byte = dict(enumerate(remapped_bytes, start=256))
        tokens = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return [
            (token or "").translate(code_point_to_byte).encode("latin-1", "ignore")
            for token in tokens
        ]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class PieceTokenizer(ByteTokenizer):
    """Wraps a SentencePiece `.model` file. SentencePiece adds the leading space itself."""

    @cached_property
    def _library(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._content)

    def _spell_vocabulary(self) -> list[bytes]:
        def get_token_bytes(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            if self._library.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_WORD_MARK, " ").encode()

        return [get_token_bytes(token_id) for token_id in range(len(self._library))]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode([text[1:] for text in texts], num_threads=1)


def load_tokenizer(spark: SparkSession, path: str) -> ByteTokenizer:
    """Load a `.json` or `.model` tokenizer. A bare file name is resolved against TOKENIZER_DIR."""
    tokenizer_cls = ByteLevelTokenizer if path.endswith(".json") else PieceTokenizer
    return tokenizer_cls(read_vocabulary(spark, path))


def tokenize(
    texts: pa.Array, tokenizers: Sequence[ByteTokenizer]
) -> Iterator[list[pa.ListArray]]:
    """Yield each tokenizer's ids for the space-prefixed texts, one small batch at a time.

    Each distinct word across all texts is encoded once. A text gets no ids if it is null or empty,
    or if it fails the encode/decode round trip with any tokenizer.
    """
    split_words = all(tokenizer.stays_within_words for tokenizer in tokenizers)
    words, offsets_by_batch = zip(
        *(
            _split_texts(batch, split_words)
            for batch in slice_texts(texts, _TEXT_BYTES_PER_BATCH)
        )
    )
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    encoded, lossy_masks = zip(
        *(_encode_and_check(words.dictionary, tokenizer) for tokenizer in tokenizers)
    )
    is_lossy = np.any(lossy_masks, axis=0)

    indices_by_batch = np.split(
        words.indices.to_numpy(),
        np.cumsum([offsets[-1] for offsets in offsets_by_batch]),
    )
    for word_indices, offsets in zip(indices_by_batch, offsets_by_batch):
        n_words = np.diff(offsets)
        is_valid_text = (
            np.diff(np.flatnonzero(is_lossy[word_indices]).searchsorted(offsets)) == 0
        )
        valid_indices, starts = word_indices[
            np.repeat(is_valid_text, n_words)
        ], counts_to_offsets(n_words * is_valid_text)
        ids_by_word = (ids.take(valid_indices) for ids in encoded)
        yield [to_lists(ids.offsets.take(starts), ids.values) for ids in ids_by_word]


def _encode_and_check(
    words: pa.Array, tokenizer: ByteTokenizer
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each word's token ids and a mask of the words that fail to round-trip."""
    id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
    lossy_masks = [np.zeros(0, bool)]
    for batch in slice_texts(words, _TEXT_BYTES_PER_BATCH):
        id_batches.append(tokenizer.encode_words(batch))
        lossy_masks.append(
            np.asarray(pc.not_equal(tokenizer.decode(id_batches[-1]), batch))
        )
    return pa.concat_arrays(id_batches), np.concatenate(lossy_masks)


def _split_texts(texts: pa.Array, split_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Return space-prefixed segments (words or whole texts) and each text's offsets into them."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    prefixed = pc.if_else(
        pc.equal(texts, b""), b"", pc.binary_join_element_wise(b"", texts, b" ")
    )
    data, offsets = _get_bytes_and_offsets(prefixed)
    is_boundary = _word_boundary_mask(data) & split_words
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(pa.binary(), data, boundaries), boundaries.searchsorted(offsets)


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets(pc.binary_length(strings).to_numpy())
    data = pc.binary_join(to_lists([0, len(strings)], strings), b"")[0].as_buffer()
    return np.frombuffer(data, np.uint8), offsets


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to len(data) that marks single spaces between two words."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    is_boundary[spaces] = (data[spaces - 1] > SPACE) & _IS_WORD_START[data[spaces + 1]]
    return is_boundary
