"""Report queries that apply each operator to a full table, with one row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from penprint.functions.arrays import literal_array
from penprint.llm.alignment import COUNT_COLUMNS, align_tokens
from penprint.llm.byte_tokenizers import load_tokenizer
from penprint.llm.decontamination import find_contamination
from penprint.llm.embedding_dedup import find_similar_vectors
from penprint.llm.language_id import fit_language_model
from penprint.llm.license_scan import KEY_PHRASES, NOTICES, find_licenses
from penprint.llm.line_dedup import remove_repeated_lines
from penprint.llm.manifest import Manifest
from penprint.llm.near_dedup import find_near_duplicates
from penprint.llm.pieces import encode_documents, load_piece_model
from penprint.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from penprint.llm.segmentation import count_words
from penprint.llm.tables import read_table
from penprint.llm.token_links import count_links, groups_digest, score_links
from penprint.llm.toxicity import fit_toxicity_model
from penprint.llm.url_filter import filter_urls
from penprint.session import overriding
from penprint.sources.workspace import materialize, scratch_tables

SITE_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)
TOXICITY_THRESHOLD = 0.3
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "9m"}


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip to its text."""
    return encode_documents(_read_texts(spark, data_dir), load_piece_model(spark)).drop(
        "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, segmenting names with a lexicon built from the page texts."""
    pages = read_table(spark, data_dir, "pages")
    rules_array = literal_array(
        SITE_RULES, "struct<verdict: string, host: string, path: string>"
    )
    rules = spark.range(1, numPartitions=1).select(inline(rules_array))
    lexicon = count_words(
        pages.select(regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    )
    return filter_urls(pages.select("page_id", "url"), rules, lexicon).drop("url")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within two edits of an earlier line in the corpus."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest of known-pattern matches."""
    known_kinds = [pattern.kind for pattern in KNOWN_SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the word positions of its key phrase matches."""
    matches = find_licenses(_read_texts(spark, data_dir), KEY_PHRASES + NOTICES)
    phrases = F.filter("notices", lambda notice: notice["template"] < len(KEY_PHRASES))
    return matches.withColumn("phrases", phrases).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.first_word)) AS first_word",
        "bigint(array_max(phrases.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.share), 0D) AS score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    with_holdout = documents.select(
        "doc_id", "text", "lang", _is_in_fold(0, 5).alias("held_out")
    )
    model = fit_language_model(with_holdout.filter("NOT held_out"))
    return model.identify(with_holdout.drop("lang")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    held_out = _is_in_fold(2, 4)
    texts = _read_texts(spark, data_dir)
    model = fit_toxicity_model(
        texts, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(texts).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    matches = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicates(_read_texts(spark, data_dir)).drop("text_hash")


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the token links by corpus frequency."""
    tokenizers = [load_tokenizer(spark, name) for name in ALIGNED_TOKENIZERS]
    with scratch_tables(spark, "alignments") as materializer, overriding(
        spark, _SMALL_BATCH_CONF
    ):
        aligned = materializer(
            align_tokens(_read_texts(spark, data_dir), *tokenizers, packed=True)
        )
        with_digest = aligned.withColumn("groups_sha256", groups_digest())
        scored = score_links(with_digest, materialize(count_links(aligned)))
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def audit_report(documents: DataFrame, replica: DataFrame) -> DataFrame:
    """Build a manifest of `documents` and report whether each row is unchanged in `replica`."""
    manifest = Manifest.build(documents)
    sibling_hashes = transform(
        "proof", lambda step: concat(step["before"], step["after"])
    )
    return manifest.audit(replica).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(array_join(sibling_hashes, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's near duplicates among those with its label, and whether it is the one kept."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
