"""Sum term weights per row without shuffling one row per term occurrence.

Adjacent rows share most of their terms, and variants of the same text share nearly all. Each task
therefore serializes its rows into compressed, dictionary-encoded blocks. Only a block's distinct
terms are joined to the weights, and a second shuffle regroups those weights with their block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from penprint.functions.numeric import grouped_stable_sum
from penprint.functions.packing import serialize_table, deserialize_table
from penprint.operators.numbering import range_count

# Per block: one entry with serialized `rows` and `places`, and one per `term` with its ID, `place`.
_ENTRIES_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "term": pa.string(),
        "place": pa.int32(),
        "rows": pa.binary(),
        "places": pa.binary(),
    }
)


def sum_weights(
    documents: DataFrame,
    terms: Column,
    attach_weights: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace `text` with the count of weighted `terms` (n_known) and their weight sum (total).

    `attach_weights` adds the `weight` of each row's `term`, or null if it has none. The texts are
    scanned once, and the total matches `stable_sum`.
    """
    passthrough = documents.drop("text").schema
    schema = StructType(list(passthrough)).add("n_known", "long").add("total", "double")
    arrow_schema = to_arrow_schema(schema)
    dtypes = dict(documents.dtypes)

    def aggregate_block(entries: pa.Table) -> pa.Table:
        return _sum_block_weights(entries).cast(arrow_schema)

    # Sort so that a retried task produces the same blocks. Maps are not sortable, so use JSON.
    sort_cols = [
        to_json(name) if "map<" in dtypes[name] else name for name in passthrough.names
    ]
    tokenized = documents.sortWithinPartitions(*sort_cols, "text").withColumn(
        "text", terms
    )
    entries = attach_weights(
        tokenized.mapInArrow(_encode_blocks, from_arrow_schema(_ENTRIES_SCHEMA))
    )
    filtered = entries.where("weight IS NOT NULL OR rows IS NOT NULL").drop("term")
    # Blocks are small in bytes but hold many rows, so their size must not determine parallelism.
    repartitioned = filtered.repartition(range_count(documents.sparkSession), "block")
    return repartitioned.groupBy("block").applyInArrow(aggregate_block, schema)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate(
        batches, start=TaskContext.get().partitionId() << 32
    ):
        encoded = batch["text"].flatten().dictionary_encode()
        n_terms = len(encoded.dictionary)
        lengths = batch["text"].value_lengths().fill_null(0)
        rows = batch.drop_columns("text").append_column("text", lengths)
        term_ids = encoded.indices.to_numpy().astype(np.min_scalar_type(n_terms))
        yield _entries(
            block_id,
            rows=[serialize_table(rows)],
            places=[serialize_table(pa.record_batch({"at": term_ids}))],
        )
        yield _entries(block_id, term=encoded.dictionary, place=np.arange(n_terms))


def _entries(block_id: int, **columns) -> pa.RecordBatch:
    n_rows = max(map(len, columns.values()))
    nulls = {field.name: pa.nulls(n_rows, field.type) for field in _ENTRIES_SCHEMA}
    return pa.RecordBatch.from_pydict(
        nulls | columns | {"block": np.full(n_rows, block_id)}, _ENTRIES_SCHEMA
    )


def _unpack(column: pa.ChunkedArray) -> pa.Table:
    (payload,) = column.drop_null().to_pylist()
    return deserialize_table(payload)


def _sum_block_weights(entries: pa.Table) -> pa.Table:
    rows = _unpack(entries["rows"])
    term_ids = _unpack(entries["places"])["at"].to_numpy()
    weights = entries.select(["place", "weight"]).drop_null()
    weight_idx_by_term = np.full(int(term_ids.max(initial=0)) + 1, -1)
    weight_idx_by_term[weights["place"].to_numpy()] = np.arange(len(weights))
    weight_idx = weight_idx_by_term[term_ids]
    row_idx = np.repeat(np.arange(len(rows)), rows["text"].to_numpy())[weight_idx >= 0]
    totals = grouped_stable_sum(
        row_idx, weights["weight"].to_numpy()[weight_idx[weight_idx >= 0]], len(rows)
    )
    result = rows.append_column(
        "n_known", pa.array(np.bincount(row_idx, minlength=len(rows)))
    )
    return result.append_column("total", pa.array(totals)).drop_columns("text")
