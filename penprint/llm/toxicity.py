"""Toxicity scoring with a bag of subword embeddings and a linear softmax classifier.

See Joulin, Grave, Bojanowski and Mikolov, Bag of tricks for efficient text classification, 2017.
A text is represented by the mean embedding of its words' character n-grams, so an unseen
misspelling of an insult still shares most of its embeddings with the correct spelling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from penprint.llm.batches import (
    normalize_texts,
    make_normalization_table,
    ngram_buckets,
    counts_to_offsets,
    counts_to_parent_indices,
    slice_texts,
    make_text_udf,
)
from penprint.llm.rows import append_struct_fields
from penprint.sources.workspace import Materializer, scratch_tables

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 18
EMBEDDING_DIM = 8
_NOT_ALPHANUMERIC = make_normalization_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_PRIOR_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 12.0
_LAYER_LEARNING_RATE = 0.4
_ADAGRAD_INITIAL_ACCUMULATOR = 1e-5
# Smooth each n-gram's chi-squared score as if it also occurred in this many uninformative texts.
_SMOOTHING_TEXTS = 5
_SAMPLE_ORDER = ["draw", "text_hash"]

NgramBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-gram embeddings and a two-class softmax layer applied to their mean."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each row's `text` is toxic.

        Requires no shuffle. Null texts and texts without words map to the zero vector, so their
        score depends only on the bias. Texts are never truncated and rows are scored independently,
        so identical texts get identical scores. Empty input returns no rows. An existing `score`
        column is replaced, and other columns pass through.
        """
        # The layer is linear, so it can be applied to each embedding before averaging.
        bucket_logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            normalized = normalize_texts(texts, _NOT_ALPHANUMERIC)
            sums, counts = np.zeros((2, len(texts)))
            for size in NGRAM_SIZES:
                buckets, offsets = ngram_buckets(normalized, size, BUCKET_BITS)
                has_ngrams = np.diff(offsets) > 0
                sums[has_ngrams] += np.add.reduceat(
                    bucket_logits[buckets], offsets[:-1][has_ngrams]
                )
                counts += np.diff(offsets)
            return pa.array(_logistic(sums / np.maximum(counts, 1) + bias))

        score_struct = struct(make_text_udf(predict_proba, "double")("text"))
        return append_struct_fields(documents, score_struct, ["score"])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    epochs: int = 4,
) -> ToxicityModel:
    """Train a model on `documents` (doc_id, text) with 0/1 `labels` (doc_id, toxic).

    Training uses a sample: labelled documents are taken in order of their id hashes until there
    are `max_examples`, or until their untruncated texts exceed `max_bytes`. Null labels and ids are
    ignored. Texts are deduplicated, and a text is toxic if any of its labels is 1.
    With no training examples, every text scores 0.1.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, targets = [], []
        for batch in batches:
            bags += _build_ngram_bags(batch["text"])
            targets += batch["toxic"].to_pylist()
        weights = _train(bags, targets, epochs)
        yield pa.record_batch({"weights": [array.tobytes() for array in weights]})

    with scratch_tables(documents.sparkSession, "toxicity-sample") as materializer:
        examples = sample_examples(
            documents, labels, max_examples, max_bytes, materializer
        )
        sorted_examples = examples.repartition(1).sortWithinPartitions(*_SAMPLE_ORDER)
        weight_rows = sorted_examples.mapInArrow(
            train_partition, "weights binary"
        ).collect()
    weights = [np.frombuffer(row.weights, np.float32) for row in weight_rows]
    # Spark runs no task if it knows the sample is empty, so fall back to the initial weights.
    embeddings, output, bias = weights or _train([], [], epochs)
    return ToxicityModel(
        embeddings.reshape(-1, EMBEDDING_DIM), output.reshape(EMBEDDING_DIM, -1), bias
    )


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the training sample for `fit_toxicity_model` as (text, toxic, draw, text_hash).

    The cutoff is computed from text sizes alone, so texts past it never reach the training task.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int") == 1).alias("toxic"))
    sampled_labels = (
        doc_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = sampled_docs.groupBy("text").agg(
        expr("max(toxic) toxic"), expr("min(draw) draw")
    )
    examples = materializer(deduplicated.withColumn("text_hash", xxhash64("text")))

    text_sizes = examples.selectExpr(
        *_SAMPLE_ORDER, "coalesce(octet_length(text), 0) AS n_bytes"
    )
    size_rows = text_sizes.orderBy(_SAMPLE_ORDER).take(max_examples)
    n_selected = np.count_nonzero(
        counts_to_offsets([row.n_bytes for row in size_rows])[:-1] <= max_bytes
    )
    if not n_selected:
        return examples.limit(0)
    cutoff = size_rows[n_selected - 1]
    return examples.filter(
        f"(draw, text_hash) <= ({cutoff.draw}L, {cutoff.text_hash}L)"
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_ngram_bags(texts: pa.Array) -> list[NgramBag]:
    """Return each text's distinct n-gram buckets and their relative frequencies."""
    bags = []
    for chunk in slice_texts(texts):
        normalized = normalize_texts(chunk, _NOT_ALPHANUMERIC)
        ngrams = [ngram_buckets(normalized, size, BUCKET_BITS) for size in NGRAM_SIZES]
        keys = [
            counts_to_parent_indices(np.diff(offsets)) << BUCKET_BITS | buckets
            for buckets, offsets in ngrams
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        buckets = (keys & (1 << BUCKET_BITS) - 1).astype(np.int32)
        offsets = np.searchsorted(keys, np.arange(len(chunk) + 1) << BUCKET_BITS)
        for start, stop in pairwise(offsets):
            bag_counts = counts[start:stop].astype(np.float32)
            bags.append((buckets[start:stop], bag_counts / max(bag_counts.sum(), 1)))
    return bags


def _chi_squared_relevance(
    bags: list[NgramBag], is_toxic: list[bool], base_rate: float
) -> np.ndarray:
    """Score the association between each n-gram's presence and the label (chi-squared, 0 to 1)."""
    n_texts, n_toxic = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for (buckets, _), label in zip(bags, is_toxic):
        n_texts[buckets] += 1
        n_toxic[buckets] += label
    variance = n_texts * (1 - n_texts / max(len(bags), 1)) + _SMOOTHING_TEXTS
    chi_squared = (n_toxic - n_texts * base_rate) ** 2 / variance
    return (chi_squared / (chi_squared.max() or 1)) ** 2


def _train(
    bags: list[NgramBag], is_toxic: list[bool], epochs: int
) -> tuple[np.ndarray, ...]:
    """Jointly train the embeddings, output layer and bias with AdaGrad on cross-entropy loss.

    A few insults among thousands of words barely affect the mean, and the many benign n-grams
    would fit label noise first. Each embedding's learning rate is therefore scaled by its relevance.
    """
    rng = np.random.default_rng(0)
    base_rate = (sum(is_toxic) + _PRIOR_RATE) / (len(bags) + 1)
    learning_rates = _EMBEDDING_LEARNING_RATE * _chi_squared_relevance(
        bags, is_toxic, base_rate
    )
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output = rng.standard_normal((EMBEDDING_DIM, 2), np.float32)
    bias = np.log([1 - base_rate, base_rate], dtype=np.float32)

    embedding_accum = np.full(len(embeddings), _ADAGRAD_INITIAL_ACCUMULATOR, np.float32)
    output_accum = bias_accum = _ADAGRAD_INITIAL_ACCUMULATOR
    for _ in range(epochs):
        for example_idx in rng.permutation(len(bags)):
            buckets = bags[example_idx][0].astype(np.intp)
            frequencies = bags[example_idx][1]
            vectors = embeddings.take(buckets, axis=0)
            mean = frequencies @ vectors
            logits = mean @ output + bias
            error = _logistic(logits[1] - logits[0]) - is_toxic[example_idx]
            grad_logits = np.array([-error, error], np.float32)
            grad_mean = output @ grad_logits
            grad_output = np.outer(mean, grad_logits)

            bucket_accum = embedding_accum.take(buckets) + frequencies**2 * (
                grad_mean @ grad_mean
            )
            embedding_accum[buckets] = bucket_accum
            step_sizes = (
                learning_rates.take(buckets) * frequencies / np.sqrt(bucket_accum)
            )
            embeddings[buckets] = vectors - np.outer(step_sizes, grad_mean)
            output_accum += np.square(grad_output).sum()
            output -= _LAYER_LEARNING_RATE * grad_output / np.sqrt(output_accum)
            bias_accum += grad_logits @ grad_logits
            bias -= _LAYER_LEARNING_RATE * grad_logits / np.sqrt(bias_accum)
    return embeddings, output, bias
