"""Identify languages with a nearest-centroid classifier over TF-IDF character trigram vectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    row_number,
    when,
    xxhash64,
)

from penprint.llm.batches import (
    normalize_texts,
    make_normalization_table,
    ngram_buckets,
    slice_texts,
    make_text_udf,
    to_struct,
)
from penprint.llm.rows import append_struct_fields, unnest_rows, nest_rows

UNDETERMINED_LANGUAGE = "und"
BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
_LETTER_NORMALIZATION_TABLE = make_normalization_table(rb"[\x00-\x60\x7B-\x7F]")
# Every text needs a dense count vector regardless of its length, so cap the texts per slice.
_SLICE_OPTIONS = {"row_bytes": BUCKETS // 4}
_KMEANS_ITERATIONS = 10
_EXAMPLES_PER_CENTROID = 20


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids, each with its language and the `noise` of that language's examples.

    A typical text of n trigrams has cosine similarity sqrt(n / (n + noise)) to its nearest centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    noise: np.ndarray

    def identify(self, documents: DataFrame, margin: float = 0.45) -> DataFrame:
        """Classify the `text` column and add lang_pred, score and rejected, without a shuffle.

        lang_pred is the language of the nearest centroid, and score is the cosine similarity to it.
        Ties go to the language that sorts first. A text is rejected if its cosine distance exceeds
        that of a typical text of the same length by more than `margin`, so the threshold is more
        lenient for short texts.

        Null texts and texts without letters are labelled `und` with score 0 and are rejected. An
        empty model labels all other texts `und` too, but does not reject them. Texts are never
        truncated, and rows are classified independently. Empty input returns no rows. Other
        columns are preserved unless they share a name with an output column.
        """
        classify_udf = make_text_udf(
            partial(self._judge, margin=margin),
            "lang string, score double, rejected boolean",
            **_SLICE_OPTIONS,
        )
        valid_text = when(col("text").rlike(r"\p{L}"), col("text"))
        return append_struct_fields(
            documents, classify_udf(valid_text), ["lang_pred", "score", "rejected"]
        )

    def drop_rejected(self, documents: DataFrame, **kwargs) -> DataFrame:
        """Drop the rows of `documents` that `identify` rejects, leaving the rest unchanged."""
        return unnest_rows(
            self.identify(nest_rows(documents, "text"), **kwargs).filter("NOT rejected")
        )

    def _judge(self, texts: pa.Array, margin: float) -> pa.Array:
        counts = _count_trigrams(texts)
        # Append a zero-similarity column to represent the undetermined language.
        similarities = np.pad(
            _l2_normalize(counts * self.idf) @ self.centroids.T, ((0, 0), (0, 1))
        )
        nearest = np.where(
            texts.is_valid(), similarities.argmax(axis=1), len(self.languages)
        )
        scores = similarities.max(axis=1).astype(float).clip(0, 1)
        n_trigrams = counts.sum(axis=1)
        expected_scores = np.sqrt(
            n_trigrams / (n_trigrams + np.append(self.noise, np.inf)[nearest])
        )
        return to_struct(
            lang=pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(nearest),
            score=scores,
            rejected=(expected_scores - scores > margin) | np.asarray(texts.is_null()),
        )


def fit_language_model(
    examples: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on (text, lang) rows, ignoring rows with a null language or no letters.

    Document frequencies are counted over all valid rows. The centroids are fitted on a hash-based
    sample of up to `sample_per_language` distinct texts from each of the `max_languages` languages
    with the most texts. This also bounds the model size.
    """
    valid_examples = examples.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(valid_examples.select("text"))

    def fit_language_centroids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sort_keys = [], []
        for batch in batches:
            language = batch["lang"][0].as_py()
            counts += map(_count_trigrams, slice_texts(batch["text"], **_SLICE_OPTIONS))
            sort_keys += batch["draw"].to_pylist()
        sorted_counts = np.concatenate(counts)[np.argsort(sort_keys)]
        yield _fit_centroids(language, sorted_counts, idf, centroids_per_language)

    sample = _sample_per_language(valid_examples, sample_per_language, max_languages)
    schema = "lang string, centroid array<float>, size long, noise double"
    centroid_table = (
        sample.groupBy("lang")
        .applyInArrow(fit_language_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, BUCKETS)
    )
    languages = np.array(centroid_table["lang"].to_pylist(), object)
    is_valid = _valid_centroid_mask(
        centroids, languages, centroid_table["size"].to_numpy()
    )
    noise = centroid_table["noise"].to_numpy()
    return LanguageModel(
        idf, centroids[is_valid], tuple(languages[is_valid]), noise[is_valid]
    )


def _count_trigrams(texts: pa.Array) -> np.ndarray:
    """Return a matrix of hashed trigram counts with one row per text."""
    buckets, offsets = ngram_buckets(
        normalize_texts(texts, _LETTER_NORMALIZATION_TABLE), 3, BUCKET_BITS
    )
    buckets += np.repeat(np.arange(len(texts)) * BUCKETS, np.diff(offsets))
    counts = np.bincount(buckets, minlength=len(texts) * BUCKETS)
    return counts.astype(np.float32).reshape(-1, BUCKETS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra bucket at the end holds the total document count.
        totals = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text_slice in slice_texts(batch["text"], **_SLICE_OPTIONS):
                totals += np.append(
                    np.count_nonzero(_count_trigrams(text_slice), axis=0),
                    len(text_slice),
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    bucket_counts = (
        texts.mapInArrow(count_document_frequencies, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(BUCKETS + 1)
    totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the texts with the smallest hashes per language, prefiltering before any text is shuffled."""
    hashed = examples.select(
        col("lang").cast("string"),
        "text",
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    language_counts = hashed.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    top_languages = language_counts.orderBy(desc("n_texts"), "lang").limit(
        max_languages
    )
    is_candidate = col("draw") * col("n_texts") <= 1.25 * sample_size + 25
    candidates = (
        hashed.join(broadcast(top_languages), "lang").filter(is_candidate).distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= sample_size)


def _fit_centroids(
    language: str, counts: np.ndarray, idf: np.ndarray, max_centroids: int
) -> pa.RecordBatch:
    """Run spherical k-means on one language's sample."""
    vectors = _l2_normalize(counts * idf)
    centroids = vectors[
        : np.clip(len(vectors) // _EXAMPLES_PER_CENTROID, 1, max_centroids)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        membership = (np.unique(nearest)[:, None] == nearest).astype(np.float32)
        centroids = _l2_normalize(membership @ vectors)
    similarities = (vectors @ centroids.T).max(axis=1).clip(1e-3, 1)
    noise = float(np.median(counts.sum(axis=1) * (similarities**-2 - 1)))
    return pa.record_batch(
        {
            "lang": [language] * len(centroids),
            "centroid": list(centroids),
            "size": membership.sum(axis=1).astype(np.int64),
            "noise": [noise] * len(centroids),
        }
    )


def _valid_centroid_mask(
    centroids: np.ndarray, languages: np.ndarray, cluster_sizes: np.ndarray
) -> np.ndarray:
    """Flag centroids that have their language's largest cluster or are nearest to that language's mean.

    Mislabelled examples form separate clusters, which fail this check.
    """
    is_same_language = languages[:, None] == languages
    similarities = (
        centroids @ _l2_normalize(is_same_language * cluster_sizes @ centroids).T
    )
    is_nearest = similarities.diagonal() >= similarities.max(
        axis=1, where=~is_same_language, initial=0
    )
    return is_nearest | (
        cluster_sizes == (is_same_language * cluster_sizes).max(axis=1, initial=0)
    )
