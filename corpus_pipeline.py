"""From raw documents to deduplicated, decontaminated token ids for language-model training.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
and extra columns pass through regardless of their names. Every stage treats identical rows the
same way, processes texts of any length without truncation, and returns empty output for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from penprint.llm.decontamination import drop_contaminated
from penprint.llm.language_id import fit_language_model
from penprint.llm.line_dedup import remove_repeated_lines, restore_original_texts
from penprint.llm.near_dedup import drop_near_duplicates
from penprint.llm.pieces import encode_documents, load_piece_model
from penprint.llm.rows import unnest_rows, nest_rows
from penprint.llm.tables import read_table
from penprint.session import start_session
from penprint.sources.workspace import make_unique_path, scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the `lang` labels and drop texts that match no known language.

    Null texts and texts without letters are also dropped. Documents with a null `lang` are scored
    like any other. If no document is labeled, there is nothing to fit and all texts are kept.
    """
    return fit_language_model(docs).drop_rejected(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, recompute n_chars, and drop documents whose lines were all removed.

    Null, empty and blank texts have no lines to remove and are kept. Ties on doc_id are broken by
    text hash.
    """
    deduped_df = remove_repeated_lines(nest_rows(docs, "doc_id", rewritten=["text"]))
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return unnest_rows(
        filtered_df.withColumn("n_chars", length("text").cast("long")),
        "text",
        "n_chars",
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the smallest doc_id.

    The stage before has cut out the very lines that a near copy shared with its source. So the
    documents are first judged as the corpus has them, and those that remain as they are now. Null
    and wordless texts stay, as do rows with a null doc_id or tied for the smallest.
    """
    original_df = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, earlier_versions=restore_original_texts(docs, original_df)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Rows are checked independently, regardless of doc_id. Null texts and texts without words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, decoding them as a round-trip check.

    Rows are encoded independently, regardless of doc_id. Null and empty texts get no ids. Existing
    token_ids, n_tokens and is_lossless columns are overwritten.
    """
    return encode_documents(docs, load_piece_model(spark)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory.

    Intermediate results are cleaned up; only the final output remains.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    output_path = make_unique_path(spark, "training-corpus")
    with scratch_tables(spark, "corpus-stages") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
