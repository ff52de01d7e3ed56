"""Parse a large CSV file into numbered records in parallel, without shuffling the whole file.

A quoted field may contain newlines, so a task cannot tell where its first record starts. That
depends on quote parity: whether the file has an odd number of quotes before the task's split. Each
task therefore counts its records for both cases, and a prefix scan over these small summaries gives
every split its parity and first record number. See Ge, Li, Eilebrecht, Chandramouli and Kossmann,
Speculative distributed CSV data parsing for big data analytics, 2019.

Records are then parsed within their partition. Only those that span a chunk boundary are
reassembled by a shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    nullif,
    nvl,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    when,
)

from penprint.functions.numeric import total
from penprint.sources.csv_syntax import RECORD_PATTERN, split_fields
from penprint.sources.workspace import materialize

CHUNK_BYTES = 1 << 20
LONGEST_RECORD_BYTES = 64 << 20
BROADCAST_BYTES = 32 << 20

_SPLIT_KEY = ["file_name", "split"]
_CHUNK_SCHEMA = (
    "file_name string, split long, chunk long, text string, quotes_before long, quotes long, "
    "starts_before array<long>, starts array<long>"
)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Parse (file_name, file_block_start, value) lines into (file_name, record_num, header, fields).

    A record longer than `LONGEST_RECORD_BYTES`, for example after an unclosed quote, is not
    reassembled. It keeps its record number and has no fields.
    """
    scanned = lines.selectExpr("file_name", "file_block_start AS split", "value")
    # A second scan might use different split boundaries, so checkpoint the chunks with their counts.
    chunks = materialize(scanned.mapInArrow(_build_chunks, _CHUNK_SCHEMA))
    splits = materialize(_compute_split_offsets(chunks))
    first_records = _split_chunks_into_records(
        _join_split_offsets(chunks, splits.filter("n_before <= 1")), only_headers=True
    )
    headers = first_records.filter("record_num = 0").selectExpr(
        "file_name", "fields AS header"
    )
    return _split_chunks_into_records(
        _join_split_offsets(chunks, materialize(splits.join(headers, "file_name")))
    )


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into chunks, with running counts of quotes and record starts per split.

    Counts are taken before and after each chunk. Element 0 of the record start counts applies if
    the split begins outside quotes, and element 1 if it begins inside.
    """
    split_key = None
    n_chunks = 0
    n_quotes = 0
    start_counts = np.zeros(2, np.int64)
    for lines in (
        chunk
        for batch in filter(len, batches)
        for chunk in _batch_lines_by_split(batch)
    ):
        if split_key != (split_key := [lines[name][0].as_py() for name in _SPLIT_KEY]):
            n_chunks = 0
            n_quotes = 0
            start_counts = 0 * start_counts
        quotes_per_line = pc.count_substring(lines["value"], '"').to_numpy()
        is_nonempty = ~np.asarray(pc.is_in(lines["value"], pa.array(["", "\r"])))
        parities = (n_quotes + quotes_per_line.cumsum() - quotes_per_line)[
            is_nonempty
        ] % 2
        end_counts = n_quotes + int(quotes_per_line.sum()), start_counts + np.bincount(
            parities, minlength=2
        )

        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines["value"]), "\n"
        )
        chunk_key = dict(zip(_SPLIT_KEY, split_key)) | {"chunk": n_chunks}
        counts = {"quotes_before": n_quotes, "quotes": end_counts[0]}
        counts |= {"starts_before": start_counts, "starts": end_counts[1]}
        yield pa.RecordBatch.from_pylist([chunk_key | counts]).add_column(
            3, "text", text
        )
        n_chunks, (n_quotes, start_counts) = n_chunks + 1, end_counts


def _batch_lines_by_split(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slice lines into batches of about `CHUNK_BYTES`, each from a single split."""
    chunk_ids = (
        pc.binary_length(lines["value"]).to_numpy() + 1
    ).cumsum() // CHUNK_BYTES
    keys = np.array(
        [lines["file_name"].dictionary_encode().indices, lines["split"], chunk_ids]
    )
    boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
    return (lines[start:stop] for start, stop in pairwise([0, *boundaries, len(lines)]))


def _compute_split_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the quote `parity` and number of record starts (`n_before`) preceding each split."""
    split_totals = chunks.groupBy(*_SPLIT_KEY).agg(
        F.max("quotes").alias("quotes"),
        array(expr("max(starts[0])"), expr("max(starts[1])")).alias("starts"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    with_parity = split_totals.withColumn(
        "parity", nvl(F.sum("quotes").over(preceding_window), lit(0)) % 2
    )
    n_before = nvl(expr("sum(starts[parity])").over(preceding_window), lit(0))
    return with_parity.select(*_SPLIT_KEY, "parity", n_before.alias("n_before"))


def _join_split_offsets(chunks: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each chunk's record offset and whether it starts or ends inside a quoted field.

    `splits` is broadcast if its measured size is at most `BROADCAST_BYTES`.
    """
    n_bytes = splits.agg(total(octet_length(to_json(struct("*"))))).first()[0]
    joined = chunks.join(
        broadcast(splits) if n_bytes <= BROADCAST_BYTES else splits, _SPLIT_KEY
    )
    return joined.withColumns(
        {
            "continues": expr("(parity + quotes_before) % 2 = 1"),
            "stays_open": expr("(parity + quotes) % 2 = 1"),
            "n_before": expr("n_before + starts_before[parity]"),
        }
    )


def _split_chunks_into_records(
    chunks: DataFrame, only_headers: bool = False
) -> DataFrame:
    if only_headers:
        chunks = chunks.filter("n_before <= int(continues)").withColumn(
            "header", lit(True)
        )
    # Prepend a quote to a chunk that starts inside a quoted field; it is stripped after matching.
    text = expr(r"""concat(if(continues, '"', ''), text, '\n')""")

    def explode_chunks(df: DataFrame) -> DataFrame:
        extracted = df.withColumn(
            "pieces", regexp_extract_all(text, lit(RECORD_PATTERN), 0)
        ).drop("text")
        with_count = extracted.selectExpr("*", "size(pieces) AS n_pieces")
        return with_count.selectExpr(
            "*", "posexplode_outer(pieces) AS (pos, piece)"
        ).selectExpr(
            *(*_SPLIT_KEY, "chunk", "header"),
            "n_before + pos - int(continues) AS record_num",
            "if(continues AND pos = 0, substr(piece, 2), piece) AS piece",
            "continues AND pos = 0 OR stays_open AND pos = n_pieces - 1 AS is_part",
        )

    complete_records = explode_chunks(chunks).filter(
        "NOT is_part AND piece IS NOT NULL"
    )
    fragments = explode_chunks(chunks.filter("continues OR stays_open")).filter(
        "is_part"
    )
    records = complete_records.select(
        "file_name", "record_num", "header", "piece"
    ).union(_merge_record_fragments(fragments))
    return records.withColumn("fields", nvl(split_fields(col("piece")), array())).drop(
        "piece"
    )


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span chunks, without collecting an oversized record in one task."""
    record_key = ["file_name", "record_num"]
    fragment_key = [*_SPLIT_KEY, "chunk", "record_num"]
    record_sizes = fragments.groupBy(*record_key).agg(
        F.sum(octet_length("piece")).alias("n_bytes")
    )
    with_size = fragments.join(
        fragments.select(fragment_key).join(record_sizes, record_key), fragment_key
    )
    valid_fragment = when(
        col("n_bytes") <= LONGEST_RECORD_BYTES, struct("split", "chunk", "piece")
    )
    record_text = array_join(sort_array(collect_list(valid_fragment))["piece"], "")
    return with_size.groupBy(*record_key, "header").agg(nullif(record_text, lit("")))
