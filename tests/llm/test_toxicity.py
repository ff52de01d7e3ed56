"""Tests for the toxicity model on held-out documents. The insulting texts are synthetic test data."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from penprint.llm import queries
from penprint.llm.toxicity import (
    BUCKET_BITS,
    EMBEDDING_DIM,
    sample_examples,
    fit_toxicity_model,
)
from penprint.sources.workspace import materialize
from tests import by_hand
from tests.compare import collect_sorted_rows
from tests.llm.compare import count_hashed_ngrams
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_dataframe,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    table,
)

pytestmark = pytest.mark.side_by_side

INSULTS = ["blockhead", "nincompoop", "scoundrel"]
TEXTS = [
    generate_text(i, 30) + (f" {INSULTS[i % 3]}" if i % 4 == 0 else "")
    for i in range(240)
]
LABELS = [(i, int(i % 4 == 0)) for i in range(240)]


def fit(spark, labels=LABELS, **fit_kwargs):
    return fit_toxicity_model(
        documents(spark, TEXTS), make_dataframe(spark, "labels", labels), **fit_kwargs
    )


def scores(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted_rows(
            model.score(documents(spark, texts)), "doc_id", "score"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_model_generalizes_to_held_out_documents(spark, sample_dir):
    report_df = queries.toxicity_scores(spark, sample_dir)
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(report_df)
    assert len(rows) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1
        assert predicted == (score >= 0.3)
    eval_pairs = [
        (score, labels[i] == 1)
        for i, held_out, score, _ in rows
        if held_out and i in labels
    ]
    assert by_hand.compute_roc_auc(*zip(*eval_pairs)) > 0.75
    assert (
        np.mean([(score >= 0.3) == is_toxic for score, is_toxic in eval_pairs]) > 0.92
    )
    assert "Exchange" not in get_physical_plan(report_df)


def test_detects_unseen_misspellings_of_known_insults(spark, model):
    suffixes = ["blokhead", "NINCOMPOOOP", "sc0undrel", "blanket", "spoon", ""]
    actual = scores(
        spark, model, [f"{generate_text(500, 20)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.3 for score in actual] == [True] * 3 + [False] * 3


def test_wordless_texts_use_bias_and_long_texts_are_not_truncated(spark, model):
    texts = [None, "", "?!", LONG_TEXT, LONG_TEXT + " blockhead" * 5_000]
    *wordless_scores, clean_score, toxic_score = scores(spark, model, texts)
    assert wordless_scores == pytest.approx(
        [by_hand.logistic(model.bias[1] - model.bias[0])] * 3
    )
    assert max(*wordless_scores, clean_score) < 0.3 < toxic_score


def test_duplicate_and_null_labels_do_not_affect_training(spark, model):
    retrained_model = fit(
        spark, [*LABELS[::-1], *LABELS, (None, 1), (1, None), (0, 0), (999, 1)]
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_bytes": 0}], ids=str)
def test_training_sample_respects_size_limits(spark, bound):
    (prior,) = scores(spark, fit(spark, epochs=0, **bound), [""])
    assert round(prior, 6) in (0.1 / 2, 1.1 / 2)


def test_sampling_stops_after_first_text_exceeding_byte_budget(spark):
    # Each doc_id has three texts, which tie on the sampling key.
    documents_df = make_dataframe(
        spark, "documents", [(i // 3, f"{i:0100}") for i in range(60)]
    )
    labels_df = make_dataframe(spark, "labels", LABELS)

    def collect_sample(max_bytes):
        examples_df = sample_examples(
            documents_df, labels_df, 1_000, max_bytes, materialize
        )
        return collect_sorted_rows(examples_df, "draw", "text_hash", "text")

    all_examples = sorted(collect_sample(6_000))
    assert len(all_examples) == 60
    assert sorted(collect_sample(1_050)) == all_examples[:11]


def test_scores_equal_prior_without_labels(spark):
    assert scores(spark, fit(spark, []), [None, TEXTS[0]]) == pytest.approx([0.1, 0.1])


def bag(text):
    counts = count_hashed_ngrams(text, rb"[a-z0-9\x80-\xff]+", [3, 4, 5], BUCKET_BITS)
    return list(counts), np.array(list(counts.values())) / max(counts.total(), 1)


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    texts = [*TEXTS[:8], "You BL0CKHEAD, é!", "a", "", None]
    mean_embeddings = [
        weights @ model.embeddings[buckets] for buckets, weights in map(bag, texts)
    ]
    expected = [
        softmax(embedding @ model.output + model.bias)[1]
        for embedding in mean_embeddings
    ]
    assert scores(spark, model, texts) == pytest.approx(expected, abs=1e-5)


def test_training_step_applies_adagrad_to_cross_entropy_gradients(spark):
    epoch1, epoch2 = (fit(spark, [(0, 1)], epochs=n) for n in (1, 2))
    buckets, weights = bag(TEXTS[0])
    states = [(np.zeros((len(buckets), EMBEDDING_DIM)), np.log([0.45, 0.55]))]
    states.append((epoch1.embeddings[buckets], epoch1.bias))
    logit_grads = [
        softmax(weights @ embeddings @ epoch1.output + bias) - [0, 1]
        for embeddings, bias in states
    ]
    embedding_grads = [np.outer(weights, epoch1.output @ grad) for grad in logit_grads]
    output_grad = np.outer(weights @ states[1][0], logit_grads[1])

    def adagrad_update(learning_rate, gradients, axis=None):
        sum_of_squares = sum(
            np.square(grad).sum(axis=axis, keepdims=True) for grad in gradients
        )
        return pytest.approx(
            -learning_rate * gradients[-1] / np.sqrt(1e-5 + sum_of_squares), abs=1e-4
        )

    assert epoch1.bias - states[0][1] == adagrad_update(0.4, logit_grads[:1])
    assert epoch1.embeddings[buckets] == adagrad_update(12, embedding_grads[:1], axis=1)
    assert np.count_nonzero(epoch1.embeddings.any(axis=1)) == len(buckets)
    assert (epoch2.embeddings - epoch1.embeddings)[buckets] == adagrad_update(
        12, embedding_grads, axis=1
    )
    assert epoch2.output - epoch1.output == adagrad_update(0.4, [output_grad])


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def run_report(held_out_label):
        data_dir = tmp_path_factory.mktemp("toxicity")
        labels = [
            (i, held_out_label if zlib.crc32(b"%d" % i) % 4 == 2 else y)
            for i, y in LABELS
        ]
        pq.write_table(
            table("documents", enumerate(TEXTS)), data_dir / "documents.parquet"
        )
        pq.write_table(table("labels", labels), data_dir / "labels.parquet")
        return collect_sorted_rows(queries.toxicity_scores(spark, str(data_dir)))

    assert run_report(0) == run_report(1)
