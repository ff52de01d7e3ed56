"""Sparse document-term matrices, stored as tables with one row per non-zero cell."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from penprint.functions.arrays import count_terms, literal_array
from penprint.functions.preparation import TextPreprocessor
from penprint.operators import frequencies
from penprint.operators.numbering import number_rows
from penprint.operators.ranking import fill_missing_names
from penprint.operators.term_table import TermTable
from penprint.sources.workspace import materialize


class AlignedMatrix(NamedTuple):
    """Matrix cells with a term_id, plus the full vocabulary, including all-zero columns."""

    cells: DataFrame
    vocabulary: DataFrame

    def columns(self) -> DataFrame:
        """Return the (term, term_id) pairs found in the cells, plus those of all-zero columns."""
        nonzero_terms = materialize(self.cells.select("term", "term_id").distinct())
        return nonzero_terms.union(
            self.vocabulary.join(nonzero_terms, "term_id", "anti").select(
                nonzero_terms.columns
            )
        )


def document_terms(
    documents: DataFrame, preparation: TextPreprocessor, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return cells (`passthrough_cols`, term, n), counting terms per document without a shuffle."""
    return documents.select(*passthrough_cols, inline(count_terms(preparation.terms())))


def apply_preparations(
    documents: DataFrame, preprocessors: Mapping[str, TextPreprocessor], name_col: str
) -> DataFrame:
    """Return one row with a `terms` array per document and named preprocessor, in a single scan."""
    by_tokenizer = {
        preprocessor.tokenizer: preprocessor for preprocessor in preprocessors.values()
    }
    token_cols = {tokenizer: f"_tokens_{i}" for i, tokenizer in enumerate(by_tokenizer)}
    tokenized = documents.withColumns(
        {
            column: by_tokenizer[tokenizer].all_tokens()
            for tokenizer, column in token_cols.items()
        }
    )
    term_structs = [
        struct(
            lit(name).alias(name_col),
            preprocessor.terms_among(col(token_cols[preprocessor.tokenizer])).alias(
                "terms"
            ),
        )
        for name, preprocessor in preprocessors.items()
    ]
    return tokenized.select(*documents.columns, inline(array(*term_structs)))


def assign_term_ids(counts: DataFrame) -> DataFrame:
    """Add term_id, a gapless column index starting at 0 for the most frequent term."""
    return number_rows(counts, frequencies.by_frequency(), "term_id", start=0)


def build_vocabulary(documents: DataFrame, preparation: TextPreprocessor) -> DataFrame:
    """Return every term in the documents with its n, n_documents and term_id."""
    return assign_term_ids(frequencies.term_and_document_counts(documents, preparation))


def align(cells: DataFrame, vocabulary: DataFrame) -> AlignedMatrix:
    """Align a matrix's columns to `vocabulary`, dropping out-of-vocabulary terms."""
    aligned_cells = (
        TermTable(vocabulary)
        .attach(cells, "term_id")
        .filter(col("term_id").isNotNull())
    )
    return AlignedMatrix(aligned_cells, vocabulary)


def compare_vocabularies(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return a one-row summary of whether two vocabularies map the same terms to the same ids."""
    train_id = col("train_id")
    test_id = col("test_id")
    joined = train.select("term", col("term_id").alias("train_id")).join(
        test.select("term", col("term_id").alias("test_id")), "term", "full"
    )
    n_same_position = count_if(train_id == test_id)
    return joined.agg(
        count(train_id).alias("n_train"),
        count(test_id).alias("n_test"),
        count_if(test_id.isNull()).alias("n_only_train"),
        count_if(train_id.isNull()).alias("n_only_test"),
        n_same_position.alias("n_same_position"),
        (n_same_position == count("*")).alias("is_match"),
    )


def terms_by_split(documents: DataFrame, preparation: TextPreprocessor) -> DataFrame:
    """Return each term with its training count `n` and in_train, in_test and is_shared flags."""
    terms = documents.select("is_train", explode(preparation.terms()).alias("term"))
    term_stats = terms.groupBy("term").agg(
        count_if("is_train").alias("n"),
        bool_or("is_train").alias("in_train"),
        bool_or(~col("is_train")).alias("in_test"),
    )
    return term_stats.withColumn("is_shared", col("in_train") & col("in_test"))


def shared_terms(documents: DataFrame, preparation: TextPreprocessor) -> DataFrame:
    """Return the terms found in both the train and test sets, with their training count `n`."""
    return (
        terms_by_split(documents, preparation).filter("is_shared").select("term", "n")
    )


def documents_with_terms(
    documents: DataFrame, key: str, preparation: TextPreprocessor, terms: TermTable
) -> DataFrame:
    """Return the documents that contain at least one of `terms`."""
    occurrences = documents.select(key, explode(preparation.terms()).alias("term"))
    return documents.join(
        terms.restrict(occurrences).select(key).distinct(), key, "left_semi"
    )


def smallest_keys(rows: DataFrame, key: str, n: int) -> list:
    """Return the `n` smallest non-null values of a column."""
    return [row[0] for row in rows.select(key).dropna().orderBy(key).take(n)]


def dense_block(
    cells: DataFrame, key: str, row_keys: Sequence, n_columns: int
) -> DataFrame:
    """Return a dense submatrix, zeros included, as (`key`, term, row_num, col_num, n).

    The rows are `row_keys` and the columns are the most frequent terms in the full matrix. `cells`
    should be materialized, and may have all other rows aggregated under a null key.
    """
    grid = frequencies.top_terms(frequencies.term_totals(cells), n_columns).select(
        posexplode(literal_array(row_keys, dict(cells.dtypes)[key])).alias(
            "row_num", key
        ),
        col("rank").alias("col_num"),
        "term",
    )
    selected_cells = (
        cells.filter(col(key).isin(*row_keys))
        .groupBy(key, "term")
        .agg(F.sum("n").alias("n"))
    )
    block = grid.join(selected_cells, [key, "term"], "left")
    return block.withColumn("row_num", col("row_num") + 1).fillna(0, "n")


def summarize_matrices(
    sums: DataFrame, names: Iterable[str], n_rows: Column | None = None
) -> DataFrame:
    """Return the dimensions and density of each named `matrix`.

    Each row of `sums` aggregates n_cells cells of a `term`: `n` is their total count, and
    n_openers is how many of them are the first cell in their matrix row. `n_rows` is the row
    count including empty rows, and defaults to the number of non-empty rows.
    """
    matrix_stats = sums.groupBy("matrix").agg(
        F.sum("n_openers").alias("n_filled_rows"),
        count_distinct("term").alias("n_terms"),
        F.sum("n_cells").alias("n_cells"),
        F.sum("n").alias("total"),
    )
    n_rows = col("n_filled_rows") if n_rows is None else n_rows
    return (
        fill_missing_names(matrix_stats, "matrix", names)
        .fillna(0)
        .select("matrix", n_rows.alias("n_rows"), *matrix_stats.columns[1:])
        .withColumn("density", expr("try_divide(n_cells, double(n_rows) * n_terms)"))
    )


def sums_of_rows(prepared: DataFrame) -> DataFrame:
    """Aggregate `terms` arrays for `summarize_matrices`, grouping by term and all other columns."""
    group_cols = prepared.drop("terms").columns
    cells = prepared.select(
        *group_cols, posexplode(count_terms(col("terms"))).alias("at", "cell")
    )
    return cells.groupBy(*group_cols, "cell.term").agg(
        expr("sum(cell.n) AS n"),
        expr("count(*) AS n_cells"),
        expr("count_if(at = 0) AS n_openers"),
    )


def aggregate_cells(cells: DataFrame, key: str) -> DataFrame:
    """Aggregate cells for `summarize_matrices`, where `key` identifies the matrix row."""
    is_row_group = f"grouping({key}) = 0"
    return cells.groupingSets(
        [["matrix", key], ["matrix", "term"]], "matrix", key, "term"
    ).agg(
        expr(f"if({is_row_group}, 0, sum(n)) AS n"),
        expr(f"if({is_row_group}, 0, count(*)) AS n_cells"),
        expr(f"int({is_row_group}) AS n_openers"),
    )
