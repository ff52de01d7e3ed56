"""Test token alignment and link counts against the tokenizer libraries and a Python reference."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from penprint.llm import queries, token_links
from penprint.llm.alignment import align_tokens, pack_token_groups
from penprint.llm.byte_tokenizers import load_tokenizer, tokenize
from penprint.sources.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    table,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "  two  spaces, it's we'll 12345 and a tail  ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a word ▁mark does not come back",
    "a    b \n c　 　d  e «привет мир» \x1c \x85 f",
    *["the same text twice"] * 2,
]


@pytest.fixture(scope="module")
def tokenizers(spark):
    return [load_tokenizer(spark, name) for name in queries.ALIGNED_TOKENIZERS]


@pytest.fixture(scope="module")
def by_libraries():
    """Return a function that encodes a whole text as (id, start, end) tokens with each library."""
    paths = [
        os.path.join(os.environ["TOKENIZER_DIR"], n) for n in queries.ALIGNED_TOKENIZERS
    ]
    hf_tokenizer = Tokenizer.from_file(paths[0])
    sp_tokenizer = SentencePieceProcessor(paths[1])
    hf_tokenizer.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        is_byte = sp_tokenizer.is_byte(token_id)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def build_spans(ids, lengths):
        return [
            (i, *span) for i, span in zip(ids, pairwise(accumulate(lengths, initial=0)))
        ]

    def tokenize_with_both(text):
        pieces = list(map(get_piece_bytes, sp_tokenizer.encode(text or "")))
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], []
        encoded = hf_tokenizer.encode(f" {text}", add_special_tokens=False)
        hf_spans = build_spans(encoded.ids, map(len, encoded.tokens))
        return hf_spans, build_spans(sp_tokenizer.encode(text), map(len, pieces))

    return tokenize_with_both


def get_aligned_groups(*tokenizations):
    shared_ends = set.intersection(
        *({end for _, _, end in tokens} for tokens in tokenizations)
    )

    def split_into_groups(tokens):
        boundaries = [
            i + 1 for i, (_, _, end) in enumerate(tokens) if end in shared_ends
        ]
        return [
            [token[0] for token in tokens[a:b]] for a, b in pairwise([0, *boundaries])
        ]

    return list(zip(*map(split_into_groups, tokenizations), strict=True))


def build_expected_report(rows, reference_tokenize):
    groups_by_doc = [get_aligned_groups(*reference_tokenize(text)) for _, text in rows]
    links_by_doc = [Counter() for _ in rows]
    for links, groups in zip(links_by_doc, groups_by_doc):
        for (ids_a, ids_b), n in Counter(
            (tuple(a), tuple(b)) for a, b in groups
        ).items():
            for a, n_a in Counter(ids_a).items():
                links.update(
                    {(a, b): n * n_a * n_b for b, n_b in Counter(ids_b).items()}
                )
    doc_freqs = Counter(pair for links in links_by_doc for pair in links)
    max_doc_freqs = {a: n for (a, _), n in reversed(doc_freqs.most_common())}
    for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(n * doc_freqs[pair] for pair, n in links.items()),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@pytest.mark.side_by_side
def test_groups_and_overlaps_match_reference_on_edge_cases(
    spark, tokenizers, by_libraries
):
    aligned = align_tokens(documents(spark, TEXTS), *tokenizers)
    assert "Exchange" not in get_physical_plan(aligned)
    for row in aligned.toArrow().to_pylist():
        tokenizations = by_libraries(TEXTS[row["doc_id"]])
        assert [row["ids_a"], row["ids_b"]] == [
            [token[0] for token in tokens] for tokens in tokenizations
        ]
        sizes = [(len(a), len(b)) for a, b in get_aligned_groups(*tokenizations)]
        assert list(zip(row["sizes_a"], row["sizes_b"])) == sizes
        byte_to_token = [
            [k for k, (_, a, b) in enumerate(tokens) for _ in range(a, b)]
            for tokens in tokenizations
        ]
        assert list(zip(row["overlaps_a"], row["overlaps_b"])) == sorted(
            set(zip(*byte_to_token))
        )


@pytest.mark.side_by_side
def test_alignment_report_matches_reference(spark, sample_dir, by_libraries):
    rows = sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    actual = collect_sorted_rows(queries.token_alignment_report(spark, sample_dir))
    assert actual == list(build_expected_report(rows, by_libraries))


@pytest.mark.parametrize("n_common", [0, 40, 10**6])
def test_broadcast_and_joined_pairs_produce_same_scores(
    spark, tmp_path, monkeypatch, by_libraries, n_common
):
    monkeypatch.setattr(token_links, "COMMON_PAIRS", n_common)
    rows = list(
        enumerate(
            [*TEXTS[:11], *TEXTS[12:], *(generate_text(i, 30) for i in range(20))]
        )
    )
    rows += [rows[-1], (None, "no id")]
    pq.write_table(table("documents", rows), tmp_path / "documents.parquet")
    actual = collect_sorted_rows(queries.token_alignment_report(spark, str(tmp_path)))
    assert actual == list(build_expected_report(rows, by_libraries))


@pytest.mark.side_by_side
def test_counts_large_group_without_enumerating_links(spark):
    token_ids = [[1] * 100_000], [[2] * 99_999 + [3]]
    packed = [
        pack_token_groups(pa.array(ids), pa.array([[100_000]])) for ids in token_ids
    ]
    columns = ["sco.res", "n_links", "groups_a", "groups_b"]
    aligned = spark.createDataFrame(
        pa.table([["kept"], ["replaced"], *packed], columns)
    )
    counts = materialize(token_links.count_links(aligned))
    assert collect_sorted_rows(counts) == [(1, 2, 1, True), (1, 3, 1, True)]
    assert collect_sorted_rows(token_links.score_links(aligned, counts)) == [
        ("kept", *[10**10] * 3)
    ]


@pytest.mark.side_by_side
def test_unseen_pairs_score_zero(spark, tokenizers):
    corpora = (documents(spark, [text]) for text in ("the", "the cat"))
    seen, unseen = (align_tokens(docs, *tokenizers, packed=True) for docs in corpora)
    scored = token_links.score_links(unseen, token_links.count_links(seen))
    assert collect_sorted_rows(scored, "n_links", "n_best", "count_sum") == [(2, 1, 1)]


@pytest.mark.side_by_side
def test_invalid_utf8_produces_no_tokens(spark, tokenizers):
    invalid_docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF62') AS text"
    )
    assert collect_sorted_rows(
        align_tokens(invalid_docs, *tokenizers), "ids_a", "sizes_b"
    ) == [([], [])]


def test_multiword_vocabulary_falls_back_to_whole_text_tokenization(spark, tokenizers):
    texts = pa.array(TEXTS[12:])
    multiword = load_tokenizer(spark, queries.ALIGNED_TOKENIZERS[1])
    multiword.spellings = pa.concat_arrays([multiword.spellings, pa.array([b"of the"])])
    assert (
        all(t.stays_within_words for t in tokenizers)
        and not multiword.stays_within_words
    )
    assert list(tokenize(texts, [tokenizers[0], multiword])) == list(
        tokenize(texts, tokenizers)
    )


def test_bare_file_name_requires_tokenizer_dir(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        load_tokenizer(spark, queries.ALIGNED_TOKENIZERS[0])
