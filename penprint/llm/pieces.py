"""SentencePiece encoding and decoding of corpora using a batched Viterbi search.

Each task splits a few megabytes of text into words at boundaries that no piece can span, then
segments each distinct word once. Words of equal length are batched together. Unigram models use
the highest-scoring path; BPE models use the unique path whose adjacent pieces are all compatible.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from penprint.llm.batches import (
    split_by_weight,
    counts_to_offsets,
    ranges,
    make_text_udf,
    to_lists,
    to_struct,
)
from penprint.llm.piece_model import EMPTY_HASH, NO_PIECE, PieceModel, extend_hashes
from penprint.llm.rows import append_struct_fields
from penprint.llm.tables import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
# Large slices contain more repeated words, which only need to be segmented once.
_SLICE_BYTES = 6 << 20
_CHARS_PER_BATCH = 1 << 17
# Longer words are rare, so they are padded to a power of two to be batched together.
_MAX_UNPADDED_LENGTH = 16
# Even longer words, such as gene sequences, are too rare to batch and are segmented individually.
_LONGEST_BATCHED = 256
_PAIR_CACHE_SIZE = 1 << 16


def load_piece_model(spark: SparkSession, path: str = DEFAULT_MODEL) -> PieceModel:
    """Load a `.model` file. A bare file name is resolved against TOKENIZER_DIR."""
    return PieceModel(read_vocabulary(spark, path))


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize `text` and add token_ids, n_tokens and is_lossless columns, without a shuffle.

    The ids match those of the SentencePiece library. is_lossless is true if they decode back to
    the exact text; normalization or a literal word boundary marker in the text can prevent this.

    Null and empty texts have no tokens and are lossless. Rows are encoded independently and never
    truncated. Ties between paths are broken in favor of the longer last piece. Empty input returns
    no rows. Other columns pass through unless they share a name with an output column.
    """

    def encode_and_check(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        ids = encode(texts, model)
        return to_struct(
            ids=ids,
            n=ids.value_lengths().cast(pa.int64()),
            lossless=pc.equal(decode(ids, model), texts.cast(pa.binary())),
        )

    schema = "ids array<int>, n long, lossless boolean"
    encode_udf = make_text_udf(encode_and_check, schema, max_bytes=_SLICE_BYTES)
    output_columns = ["token_ids", "n_tokens", "is_lossless"]
    return append_struct_fields(
        documents, encode_udf(make_valid_utf8("text")), output_columns
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token_ids into `text`. Null token_ids produce a null text.

    Out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return pc.if_else(ids.is_valid(), decode(ids, model), None)

    return encoded.withColumn(
        "text", make_valid_utf8(decode_udf("token_ids").cast("string"))
    )


def encode(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode each text as a list of piece ids."""
    words, word_offsets = _split_words(texts, model)
    encoded_words = _encode_words(words.dictionary, model).take(words.indices)
    ids = encoded_words.flatten().to_numpy()
    offsets = encoded_words.offsets.to_numpy()[word_offsets]
    if not len(model.byte_pieces):
        # Collapse consecutive unknown characters into a single unknown piece.
        keep_mask = (ids != model.unknown) | (np.roll(ids, 1) != model.unknown)
        keep_mask[offsets[offsets < len(ids)]] = True
        ids = ids[keep_mask]
        offsets = counts_to_offsets(keep_mask)[offsets]
    return to_lists(offsets, ids)


def decode(ids: pa.ListArray, model: PieceModel) -> pa.BinaryArray:
    """Decode each list of piece ids to UTF-8 bytes."""
    flat_ids = ids.flatten().fill_null(model.unknown).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown
    )
    offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(to_lists(offsets, model.surfaces.take(valid_ids)), b"")
    if not model.adds_leading_mark:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _split_words(
    texts: pa.Array, model: PieceModel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Normalize and split the texts, returning UTF-32 words and per-text word offsets."""
    normalized = [model.normalizer.normalize(text) for text in texts.to_pylist()]
    text_offsets = counts_to_offsets([len(text) for text in normalized])
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)

    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~model.may_join(code_points)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    buffers = [
        None,
        pa.py_buffer(boundaries * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def _encode_words(words: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode each UTF-32 word as a list of piece ids."""
    lengths = pc.binary_length(words).to_numpy() // 4
    offsets = counts_to_offsets(lengths)
    code_points = np.frombuffer(words.buffers()[2], np.uint32, offsets[-1])
    padded_lengths = np.where(
        lengths > _MAX_UNPADDED_LENGTH, 2 ** np.ceil(np.log2(lengths)), lengths
    )

    # Id of the piece ending at each character, or NO_PIECE if none ends there.
    end_pieces = np.full(len(code_points), NO_PIECE, np.int32)
    for word in np.flatnonzero(padded_lengths > _LONGEST_BATCHED):
        span = slice(offsets[word], offsets[word + 1])
        end_pieces[span] = _viterbi_single_word(code_points[span], model)
    for length in np.unique(padded_lengths[padded_lengths <= _LONGEST_BATCHED]).astype(
        int
    ):
        bucket = np.flatnonzero(padded_lengths == length)
        for batch_slice in split_by_weight(lengths[bucket], _CHARS_PER_BATCH):
            positions = offsets[bucket[batch_slice]] + np.arange(length)[:, None]
            pieces = _viterbi(
                code_points.take(positions, mode="clip"),
                lengths[bucket[batch_slice]],
                model,
            )
            end_pieces[positions[pieces != NO_PIECE]] = pieces[pieces != NO_PIECE]

    counts = (end_pieces != NO_PIECE).astype(np.int64)
    fallback_indices = np.flatnonzero(
        (end_pieces == model.unknown) & bool(len(model.byte_pieces))
    )
    counts[fallback_indices] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[fallback_indices], "right"
    )
    ids = np.repeat(end_pieces, counts)
    id_offsets = counts_to_offsets(counts)
    utf8 = np.frombuffer(
        code_points[fallback_indices].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ranges(id_offsets[fallback_indices], counts[fallback_indices])] = (
        model.byte_pieces[utf8]
    )
    return to_lists(id_offsets[offsets], ids)


def _viterbi(
    code_points: np.ndarray, lengths: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Segment one word per column, returning the best-path piece ending at each row, or NO_PIECE."""
    n_rows, n_words = code_points.shape
    columns = np.arange(n_words)
    best_scores = np.zeros((n_rows + 1, n_words))
    last_piece = np.full((n_rows + 1, n_words), model.unknown, np.int32)
    backpointers = np.zeros((n_rows + 1, n_words), np.int64)
    empty_hashes = np.full((1, n_words), EMPTY_HASH)
    hashes = empty_hashes[:0]
    for end in range(1, n_rows + 1):
        # Row k holds the hashes of the substrings from `min_start + k` to `end`.
        min_start = max(end - model.longest, 0)
        hashes = extend_hashes(
            np.vstack([hashes, empty_hashes])[min_start - end :], code_points[end - 1]
        )
        pieces = model.pieces[hashes]
        if model.merges:
            matches = np.flatnonzero(pieces != NO_PIECE)
            is_compatible = model.merges.stay_apart(
                last_piece[min_start:end].take(matches), pieces.take(matches)
            )
            pieces.put(matches[~is_compatible], NO_PIECE)
            is_unknown = (pieces == NO_PIECE).all(axis=0)
        else:
            is_unknown = pieces[-1] == NO_PIECE
        pieces[-1, is_unknown] = model.unknown
        path_scores = best_scores[min_start:end] + model.scores[pieces]
        best_rows = path_scores.argmax(axis=0)
        best_scores[end], last_piece[end] = (
            path_scores[best_rows, columns],
            pieces[best_rows, columns],
        )
        backpointers[end] = min_start + best_rows

    end_pieces = np.full(code_points.shape, NO_PIECE, np.int32)
    ends = lengths
    while len(ends):
        end_pieces[ends - 1, columns] = last_piece[ends, columns]
        ends = backpointers[ends, columns]
        ends, columns = ends[ends > 0], columns[ends > 0]
    return end_pieces


def _viterbi_single_word(code_points: np.ndarray, model: PieceModel) -> np.ndarray:
    """Single-word version of `_viterbi` that runs in linear time and uses 20 bytes per character."""
    n_positions = len(code_points) + 1
    best_scores = array("d", [0.0]) + array("d", [-np.inf]) * len(code_points)
    last_piece = array("i", [model.unknown]) * n_positions
    backpointers = array("i", [0]) * n_positions
    is_compatible = model.merges and lru_cache(_PAIR_CACHE_SIZE)(
        model.merges.pair_stays_apart
    )
    for start, end, piece, score in _iter_candidate_pieces(code_points, model):
        path_score = best_scores[start] + score
        if path_score > best_scores[end] and (
            not is_compatible or is_compatible(last_piece[start], piece)
        ):
            best_scores[end], last_piece[end], backpointers[end] = (
                path_score,
                piece,
                start,
            )

    end_pieces = np.full(len(code_points), NO_PIECE, np.int32)
    end = len(code_points)
    while end:
        end_pieces[end - 1], end = last_piece[end], backpointers[end]
    return end_pieces


def _iter_candidate_pieces(
    code_points: np.ndarray, model: PieceModel
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (start, end, id, score) for every piece in a word, ordered by start. Lookups are batched."""
    stride = _CHARS_PER_BATCH // model.longest
    for batch_start in range(0, len(code_points), stride):
        starts = np.arange(batch_start, min(batch_start + stride, len(code_points)))
        positions = starts[:, None] + np.arange(model.longest)
        lookahead = code_points.take(positions.T, mode="clip")
        _, *hashes = accumulate(lookahead, extend_hashes, initial=EMPTY_HASH)
        pieces = np.where(
            positions < len(code_points),
            model.pieces[np.column_stack(hashes)],
            NO_PIECE,
        )
        pieces[pieces[:, 0] == NO_PIECE, 0] = model.unknown
        matches = np.nonzero(pieces != NO_PIECE)
        fields = (
            starts[matches[0]],
            positions[matches] + 1,
            pieces[matches],
            model.scores[pieces[matches]],
        )
        yield from zip(*(field.tolist() for field in fields))
