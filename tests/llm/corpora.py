"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from penprint.sources.workspace import make_unique_path

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    address arguments block buckets clique component_id digest document draw first given group
    hit_words host ids_a is_lossless item_ids kept key lang_pred leaf line line_nos lines n n_lines
    n_links n_removed n_shingles n_tokens n_words node notices page parts path place position proof
    rank rejected root row rule scope score secrets signature table text_hash token_ids toxic tree
    verdict width word words
""".split()
NORTHERN_SYLLABLES = "ka ri to ne su la mi po te ku".split()
SOUTHERN_SYLLABLES = "zho bry wag qua fex gud dji chy".split()


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = NORTHERN_SYLLABLES
) -> str:
    """Generate `n_words` random words in a synthetic language built from `syllables`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(1_000 + line, 100) for line in range(1_200))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "?! 12 ...",
    "x",
    "one two three",
    "ONE  two\nThree",
    "Élan ÉLAN élan \u212a İ ß 🙂🙂 e\u0301 東京\u00a0大阪\u2028\x85",
    "nul\x00in\x00side \x7f",
    "ab " * 300,
    "z" * 70_000,
    LONG_TEXT,
]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Write `table(name, rows)` to Parquet and read it back as a DataFrame."""
    path = f"{make_unique_path(spark, name)}.parquet"
    pq.write_table(table(name, rows), path)
    return spark.read.parquet(path)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return make_dataframe(spark, "documents", enumerate(texts)).select("doc_id", "text")


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().simpleString()
