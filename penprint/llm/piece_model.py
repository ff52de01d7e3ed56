"""Parse a SentencePiece model file into arrays for vectorized substring lookups."""

import struct
from collections.abc import Iterator
from functools import cached_property
from io import BytesIO
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from penprint.llm.batches import GOLDEN_GAMMA

WORD_MARK = "▁"
NO_PIECE = -1
EMPTY_HASH = np.uint64(1)

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND = 3
_MARK_IS_SUFFIX = 24
_ADDS_LEADING_MARK = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "
_FILTER_BITS = 20
_SLOTS_PER_KEY = 8


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return the rolling hashes after appending one code point to each string."""
    return (hashes + code_points) * GOLDEN_GAMMA


class SortedKeyIndex:
    """A map from uniformly distributed 64-bit keys to piece ids.

    A key's high bits select where to start a linear probe of the sorted keys. Most lookups
    finish at the first position, whereas a binary search would take fifteen steps.
    """

    def __init__(self, keys: np.ndarray, pieces: np.ndarray):
        order = np.argsort(keys)
        # Append the maximum key as a sentinel so that every probe terminates.
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._pieces = np.append(pieces[order], NO_PIECE).astype(np.int32)
        bits = (_SLOTS_PER_KEY * len(self._keys)).bit_length()
        self._shift = 64 - bits
        slot_min_keys = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._starts = np.searchsorted(self._keys, slot_min_keys).astype(np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        flat_keys = keys.ravel()
        positions = self._starts.take((flat_keys >> self._shift).view(np.int64)).astype(
            np.intp
        )
        pending = np.flatnonzero(self._keys.take(positions) < flat_keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys.take(positions[pending]) < flat_keys[pending]]
        pieces = np.where(
            self._keys.take(positions) == flat_keys,
            self._pieces.take(positions),
            NO_PIECE,
        )
        return pieces.reshape(keys.shape)


class BpeMerges:
    """BPE merge rules, used to check whether two pieces are compatible (can remain adjacent).

    Exactly one segmentation of a word has only compatible adjacent pieces, and it is the one
    that BPE produces. See Berglund and van der Merwe, Formalizing BPE tokenization, 2023.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_text = {text: ranks[piece] for text, piece in ids.items()}
        splits = {
            piece: _last_merge(text, rank_by_text)
            for text, piece in ids.items()
            if len(text) > 1
        }
        self.unreachable = {piece for piece, parts in splits.items() if len(parts) > 2}
        merged = np.array(sorted(splits.keys() - self.unreachable), int)

        # Merge rank and left/right child of each piece. Single characters need no merge and keep -1.
        self._formed, self._left, self._right = np.full((3, len(scores)), -1)
        self._formed[merged] = np.take(ranks, merged)
        self._left[merged] = [ids[splits[piece][0]] for piece in merged.tolist()]
        self._right[merged] = [ids[splits[piece][1]] for piece in merged.tolist()]
        left = self._left[merged]
        right = self._right[merged]
        if np.any(
            np.maximum(self._formed[left], self._formed[right]) > self._formed[merged]
        ):
            raise ValueError("the model ranks a piece before one of its own parts")
        self._merged = SortedKeyIndex(self._pair_keys(left, right), merged)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32 | right).view(np.uint64) * GOLDEN_GAMMA

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible.

        Undoes each pair's merges in reverse order, checking for an earlier merge across the boundary.
        """
        pairs, inverse = np.unique(
            left.astype(np.int64) << 32 | right, return_inverse=True
        )
        left, right = np.divmod(pairs, 1 << 32)
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        rank_limit = np.full(len(pairs), len(self._formed))
        while len(pending):
            merged = self._merged[self._pair_keys(left, right)]
            has_conflict = (merged != NO_PIECE) & (self._formed[merged] < rank_limit)
            is_compatible[pending[has_conflict]] = False
            is_active = ~has_conflict & (
                np.maximum(self._formed[left], self._formed[right]) >= 0
            )
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            # Merges with equal rank are applied left to right.
            is_left_later = self._formed[left] > self._formed[right]
            rank_limit = np.where(
                is_left_later, self._formed[left], self._formed[right] + 1
            )
            left = np.where(is_left_later, self._right[left], left)
            right = np.where(is_left_later, right, self._left[right])
        return is_compatible[inverse]

    def pair_stays_apart(self, left: int, right: int) -> bool:
        """Scalar version of `stay_apart` that avoids the overhead of array operations."""
        merge_ranks = self._formed
        rank_limit = len(self._formed)
        while self._formed_from.get((left, right), rank_limit) >= rank_limit:
            if max(merge_ranks[left], merge_ranks[right]) < 0:
                return True
            if merge_ranks[left] > merge_ranks[right]:
                rank_limit = merge_ranks[left]
                left = self._right[left]
            else:
                rank_limit = merge_ranks[right] + 1
                right = self._left[right]
        return False

    @cached_property
    def _formed_from(self) -> dict[tuple[int, int], int]:
        return dict(
            zip(zip(self._left.tolist(), self._right.tolist()), self._formed.tolist())
        )


def _last_merge(text: str, rank_by_text: dict[str, int]) -> list[str]:
    """Apply BPE merges to the characters of `text` until two parts remain or no merge applies."""
    parts = list(text)
    while len(parts) > 2:
        ranks = [rank_by_text.get(a + b, np.inf) for a, b in pairwise(parts)]
        if (min_rank := min(ranks)) == np.inf:
            break
        pos = ranks.index(min_rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


class PieceModel:
    """A unigram or BPE vocabulary parsed from the bytes of a `.model` file."""

    def __init__(self, model_bytes: bytes):
        from sentencepiece import SentencePieceProcessor

        fields = list(_fields(model_bytes))
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECE]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        texts = [piece[_PIECE_TEXT].decode() for piece in pieces]
        kinds = [piece.get(_PIECE_KIND, _NORMAL) for piece in pieces]
        model_kind = trainer.get(_MODEL_KIND, _UNIGRAM)
        if (
            model_kind > _BPE
            or trainer.get(_MARK_IS_SUFFIX)
            or {_USER_DEFINED, _UNUSED} & {*kinds}
        ):
            raise ValueError(
                "only unigram and byte-pair models of ordinary pieces are supported"
            )

        self.normalizer = SentencePieceProcessor(model_proto=model_bytes)
        self.adds_leading_mark = bool(normalizer.get(_ADDS_LEADING_MARK, True))
        self.unknown = kinds.index(_UNKNOWN)
        self.byte_pieces = np.flatnonzero(np.equal(kinds, _BYTE))
        self.surfaces = pa.array(map(_decode_piece, texts, kinds), pa.binary())

        scores = [
            struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
            for piece in pieces
        ]
        # The trailing -inf is the score for NO_PIECE (index -1).
        self.scores = np.append(scores, -np.inf)
        self.scores[self.unknown] = min(scores) - _UNKNOWN_PENALTY

        ids = {
            text: piece for piece, text in enumerate(texts) if kinds[piece] == _NORMAL
        }
        self.merges = BpeMerges(ids, self.scores) if model_kind == _BPE else None
        if self.merges:
            ids = {
                texts[piece]: piece
                for piece in set(ids.values()) - self.merges.unreachable
            }
        self._index(ids)

    def _index(self, ids: dict[str, int]) -> None:
        lengths = np.array([len(text) for text in ids])
        self.longest = int(lengths.max())
        code_points = (
            np.array(list(ids), f"<U{self.longest}")
            .view(np.uint32)
            .reshape(len(ids), -1)
        )
        hashes = np.full(len(ids), EMPTY_HASH)
        self._inner_pairs = np.zeros(1 << _FILTER_BITS, bool)
        for pos in range(self.longest):
            hashes = np.where(
                pos < lengths, extend_hashes(hashes, code_points[:, pos]), hashes
            )
            bigrams = code_points[pos + 1 < lengths, pos : pos + 2]
            self._inner_pairs[_pair_slots(bigrams[:, 0], bigrams[:, -1])] = True
        self.pieces = SortedKeyIndex(hashes, np.array(list(ids.values())))

    def may_join(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether each adjacent pair may occur within a piece. False positives are possible."""
        return self._inner_pairs[_pair_slots(code_points[:-1], code_points[1:])]


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    slots = first * np.uint32(1021)
    slots += second
    slots &= (1 << _FILTER_BITS) - 1
    return slots


def _decode_piece(text: str, kind: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    if kind == _BYTE:
        return bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
    surface = {_CONTROL: "", _UNKNOWN: _UNKNOWN_SURFACE}.get(kind, text)
    return surface.replace(WORD_MARK, " ").encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        value = 0
        for shift in count(0, 7):
            byte = stream.read(1)[0]
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            yield field, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
