"""Tests for encoding parity with the SentencePiece library and for round-trip decoding."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from penprint.llm import pieces, queries
from penprint.llm.piece_model import PieceModel
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    read_stored_rows,
)

# Protobuf fields appended to a serialized model override the original values.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
WORD_MODEL_OVERRIDE = b"\x12\x02\x18\x03"
REMOVE_EXTRA_WHITESPACE_OVERRIDE = b"\x1a\x02\x20\x01"
TEXTS = st.lists(
    st.text(max_size=30) | st.text("aab  -=.the\n", max_size=60), min_size=1
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@settings(max_examples=40, deadline=None, database=None)
@given(TEXTS)
def test_bpe_token_ids_match_sentencepiece(model, library, texts):
    assert pieces.encode(pa.array(texts), model).to_pylist() == library.encode(texts)


def test_vocabulary_pieces_and_pairs_match_sentencepiece(model, library):
    piece_texts = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000)]
    texts = piece_texts + [
        a + b for a, b in zip(piece_texts, piece_texts[7_919:] + piece_texts)
    ]
    assert pieces.encode(pa.array(texts), model).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "-", "ACGT", "-=_*", "etaoinshr", "оеаинт"]
)
def test_long_character_runs_match_sentencepiece(model, library, alphabet):
    run = "".join(random.Random(0).choices(alphabet, k=20_001))
    texts = [run, f"the {run[:257]}🙂{run[:4_097]} end", run[:255], run[:256]]
    assert pieces.encode(pa.array(texts), model).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    "kind", [b"", UNIGRAM_MODEL_OVERRIDE], ids=["byte_pair", "unigram"]
)
def test_batched_and_unbatched_encodings_match(model_file, monkeypatch, kind):
    model = PieceModel(model_file + kind)
    rng = random.Random(1)
    texts = pa.array(
        ["".join(rng.choices("aab  -=.the\n🙂\U000e0041", k=n)) for n in range(120)]
    )
    batched = pieces.encode(texts, model)
    monkeypatch.setattr(pieces, "_LONGEST_BATCHED", 0)
    assert pieces.encode(texts, model) == batched


def test_unigram_model_selects_highest_scoring_segmentation(model_file, sample_dir):
    unigram = SentencePieceProcessor(model_proto=model_file + UNIGRAM_MODEL_OVERRIDE)
    words = {
        w
        for (text,) in read_stored_rows(sample_dir, "documents", "text")[:20]
        for w in text.split()
    }
    texts = sorted(word for word in words if word.isalpha() and word.isascii())
    token_ids = pieces.encode(
        pa.array(texts), PieceModel(model_file + UNIGRAM_MODEL_OVERRIDE)
    ).to_pylist()

    @cache
    def best_score(text):
        suffix_id_by_prefix = {
            text[:split]: unigram.piece_to_id(text[split:])
            for split in range(len(text))
        }
        scores = [
            best_score(prefix) + unigram.get_score(i)
            for prefix, i in suffix_id_by_prefix.items()
            if i
        ]
        return max(scores, default=0)

    assert unigram.decode(token_ids) == texts
    assert [sum(unigram.get_score(ids)) for ids in token_ids] == [
        best_score(f"▁{t}") for t in texts
    ]


def test_consecutive_unknown_characters_map_to_one_unk_without_byte_fallback():
    def serialize_piece(text, piece_type):
        fields = (
            b"\x0a"
            + bytes([len(text.encode())])
            + text.encode()
            + b"\x18"
            + bytes([piece_type])
        )
        return b"\x0a" + bytes([len(fields) + 5]) + fields + b"\x15\x00\x00\x80\xbf"

    model_proto = serialize_piece("<unk>", 2) + b"".join(
        serialize_piece(text, 1) for text in ["▁", "a", "b", "▁ab"]
    )
    texts = ["ab éé🙂a", "é", "", "ba"]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert (
        pieces.encode(pa.array(texts), PieceModel(model_proto)).to_pylist() == expected
    )
    assert expected[0] == [4, 1, 0, 2]


def test_rejects_unsupported_model_type(model_file):
    with pytest.raises(ValueError, match="only unigram and byte-pair"):
        PieceModel(model_file + WORD_MODEL_OVERRIDE)


@pytest.mark.side_by_side
def test_corpus_encoding_matches_sentencepiece(spark, sample_dir, library):
    encoded_df = queries.document_tokens(spark, sample_dir)
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    expected = {i: library.encode(text) for i, text in texts.items()}
    assert collect_sorted_rows(encoded_df) == [
        (i, expected[i], len(expected[i]), True) for i in sorted(texts)
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


@pytest.mark.side_by_side
def test_edge_case_texts_round_trip(spark, model):
    encoded_df = pieces.encode_documents(documents(spark, EDGE_CASE_TEXTS), model)
    decoded_df = pieces.decode_documents(encoded_df.drop("text"), model)
    expected = [(i, text or "", True) for i, text in enumerate(EDGE_CASE_TEXTS)]
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "is_lossless") == expected


@pytest.mark.side_by_side
def test_flags_lossy_encodings(spark, model_file):
    normalizing_model = PieceModel(model_file + REMOVE_EXTRA_WHITESPACE_OVERRIDE)
    encoded_df = pieces.encode_documents(
        documents(spark, ["a b", "a  b", "a▁b"]), normalizing_model
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "is_lossless") == [
        (0, True),
        (1, False),
        (2, False),
    ]


@pytest.mark.side_by_side
def test_invalid_token_ids_decode_to_placeholders(spark, model):
    rows = [(0, None), (1, [1, 272, 2]), (2, [272, -5, None, 99_999]), (3, [3 + 0xFF])]
    encoded_df = spark.createDataFrame(rows, "i int, token_ids array<int>")
    decoded_df = pieces.decode_documents(encoded_df, model)
    expected = [None, "the", "the ⁇  ⁇  ⁇ ", "\ufffd"]
    assert collect_sorted_rows(decoded_df, "i", "text") == list(enumerate(expected))
