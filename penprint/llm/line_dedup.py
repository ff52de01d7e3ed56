"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Near-duplicates are found with a segment-partition join. Initially only line and segment hashes are
shuffled; a line's text is fetched only if it shares a segment with a different line of similar length.

A line is resolved as soon as it matches one earlier line, so a large group of near-duplicates takes
linear work. When many dissimilar lines share a segment, as in templated sentences, the remainder
of each line is partitioned again.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
)

from penprint.llm import groups, segments
from penprint.llm.batches import GOLDEN_GAMMA, counts_to_offsets
from penprint.llm.components import estimate_file_count
from penprint.llm.copies import (
    DIGEST_COLUMNS,
    collapse_exact_duplicates,
    select_hashed_texts,
    document_join_condition,
)
from penprint.llm.edit_distance import is_within_edit_distance
from penprint.llm.hot_keys import skew_aware_join
from penprint.llm.rows import append_struct_fields, bind, unnest_rows, nest_rows
from penprint.llm.tiles import (
    block_id_sql,
    assign_to_tiles,
    assign_unresolved_pair_tiles,
    map_tiles,
    iter_candidate_pairs,
)
from penprint.sources.workspace import Materializer, materialize, scratch_tables

MAX_EDITS = 8
# A group whose unresolved lines fill more blocks than this is partitioned again.
_MAX_UNRESOLVED_BLOCKS = 2
_LINES = r"split(text, '\n')"
_HAS_CONTENT = r"rlike({}, r'\S')"


def remove_repeated_lines(documents: DataFrame, max_edits: int = 2) -> DataFrame:
    """Remove duplicate lines from `text` in each (doc_id, text, ...) row and add n_lines and n_removed.

    Lines are split on line feeds and ordered by doc_id and line number. A line of any length is
    removed if an earlier line, whether kept or not, is within `max_edits` code point insertions,
    deletions or substitutions. Blank lines are always kept and are not counted.

    Null and empty texts are returned unchanged, and texts are never truncated. A null doc_id sorts
    first. Rows with the same doc_id and text count as one document and get the same result;
    different texts with the same doc_id are ordered by hash. Empty input returns no rows.
    Other columns are preserved unless they are named n_lines or n_removed.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    texts = select_hashed_texts(documents)
    lines = _explode_lines(texts)
    segment_keys = segments.line_keys_sql("line", max_edits)
    keyed_lines = lines.selectExpr(
        "*", "octet_length(line) AS n_bytes", f"{segment_keys} AS keys"
    )
    with scratch_tables(documents.sparkSession, "repeated-lines") as store:
        nodes = store(collapse_exact_duplicates(keyed_lines, "n_bytes", "keys"))
        members = store(
            groups.build_candidate_groups(nodes.withColumn("key", explode("keys")))
        )
        payloads = store(_fetch_lines(texts, nodes, members))
        matched_nodes = reduce(
            DataFrame.union,
            _find_near_duplicate_lines(members, payloads, max_edits, store),
        )
        near_duplicates = (
            matched_nodes.distinct()
            .withColumn("is_echo", lit(True))
            .hint("shuffle_hash")
        )
        duplicate_nodes = nodes.join(near_duplicates, "node", "left").filter(
            "n > 1 OR is_echo"
        )
        duplicate_nodes = store(
            duplicate_nodes.select(*DIGEST_COLUMNS, "n", "first", "is_echo")
        ).hint("shuffle_hash")
        duplicate_lines = skew_aware_join(
            lines, duplicate_nodes, DIGEST_COLUMNS, "inner"
        ).filter("is_echo OR place > first")
        by_document = duplicate_lines.groupBy("place.doc_id", "place.text_hash")
        lines_to_remove = materialize(
            by_document.agg(collect_set("place.line_no").alias("line_nos"))
        )

    nested = nest_rows(documents, "doc_id", rewritten=["text"])
    output_columns = ["text", "n_lines", "n_removed"]
    joined = nested.join(
        lines_to_remove.hint("shuffle_hash"),
        document_join_condition(nested, lines_to_remove),
        "left",
    )
    return unnest_rows(
        append_struct_fields(
            joined.drop("doc_id"), expr(_remove_lines_sql()), output_columns
        ),
        *output_columns,
    )


def restore_original_texts(documents: DataFrame, originals: DataFrame) -> DataFrame:
    """Return (doc_id, text_hash, text) with each document's text from before line removal.

    A row of `originals` matches only if it has the document's doc_id and contains all of its lines.
    text_hash is the hash of the document's current text.
    """
    line_hashes = f"transform({_LINES}, line -> xxhash64(line))"
    remaining_hashes = select_hashed_texts(documents).selectExpr(
        "doc_id", "text_hash", f"{line_hashes} AS remains"
    )
    remaining_hashes = remaining_hashes.distinct().hint("shuffle_hash")
    joined = originals.select("doc_id", "text").join(remaining_hashes, "doc_id")
    has_all_lines = f"array_size(array_except(remains, {line_hashes})) = 0"
    return joined.filter(has_all_lines).select("doc_id", "text_hash", "text")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and a 128-bit digest."""
    lines = texts.selectExpr(
        "doc_id", "text_hash", f"posexplode({_LINES}) AS (line_no, line)"
    )
    return lines.filter(_HAS_CONTENT.format("line")).selectExpr(
        "line",
        "xxhash64(line) AS digest_high",
        "xxhash64(1, line) AS digest_low",
        "struct(doc_id, text_hash, line_no) AS place",
    )


def _fetch_lines(texts: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return (node, n_bytes, first, line) for nodes that belong to a candidate group."""
    candidates = nodes.join(members.hint("shuffle_hash"), "node", "left_semi")
    lines_to_fetch = candidates.groupBy("first.doc_id", "first.text_hash").agg(
        collect_list(struct("node", "n_bytes", "first")).alias("wanted")
    )
    payloads_sql = "transform(wanted, w -> struct(w.node, w.n_bytes, w.first, lines[w.first.line_no]))"
    payloads = texts.join(
        lines_to_fetch.hint("shuffle_hash"),
        document_join_condition(texts, lines_to_fetch),
    ).selectExpr(
        f"inline({bind('lines', _LINES, payloads_sql)}) AS (node, n_bytes, first, line)"
    )
    return payloads.distinct()


def _find_near_duplicate_lines(
    members: DataFrame, payloads: DataFrame, max_edits: int, store: Materializer
) -> Iterator[DataFrame]:
    """Yield materialized tables that together list every node within `max_edits` of an earlier one."""
    n_files = estimate_file_count(members)

    def find_duplicates(tiled: DataFrame) -> DataFrame:
        matched_nodes = map_tiles(
            tiled, partial(_find_duplicates_in_tiles, max_edits), "node long", "node"
        )
        return store(matched_nodes.distinct().coalesce(n_files))

    states = segments.init_segment_states(payloads, max_edits)
    while True:
        members = members.drop("is_anchor")
        primary_block = f"array({block_id_sql('n_blocks')})"
        yield (
            near_duplicates := find_duplicates(
                assign_to_tiles(groups.join_payloads(members, payloads), primary_block)
            )
        )
        multi_block_members = members.filter("n_blocks > 1")
        if multi_block_members.isEmpty():
            return

        flagged = _mark_unresolved(multi_block_members, near_duplicates, store)
        oversized_members = flagged.filter(
            col("n_loose_blocks") > _MAX_UNRESOLVED_BLOCKS
        )
        if not (is_last_iteration := oversized_members.isEmpty()):
            # Lines with no parts left differ by only a few characters, so nearly all are resolved.
            splittable = segments.expand_segment_states(states, max_edits).filter(
                "size(parts) > 0"
            )
            states = store(
                splittable.join(oversized_members, ["node", "key"], "semi").distinct()
            )
            is_last_iteration = states.isEmpty()
            flagged = flagged.join(states, ["node", "key"], "anti")
        yield find_duplicates(
            assign_unresolved_pair_tiles(groups.join_payloads(flagged, payloads))
        )
        if is_last_iteration:
            return
        states = store(segments.trim_common_affixes(states, store))
        node_keys = store(
            segments.expand_segment_states(states, max_edits).drop("parts").distinct()
        )
        members = store(groups.build_candidate_groups(node_keys))


def _mark_unresolved(
    members: DataFrame, near_duplicates: DataFrame, store: Materializer
) -> DataFrame:
    """Add `is_loose` (not yet a known near-duplicate) and the group's `n_loose_blocks` to each member."""
    resolved = near_duplicates.withColumn("is_loose", lit(False))
    flagged = members.join(resolved, "node", "left").fillna(True, "is_loose")
    n_unresolved_blocks = expr(
        "int(ceil(max(n_blocks) * avg(int(is_loose)))) AS n_loose_blocks"
    )
    key_stats = flagged.groupBy("key").agg(count("*").alias("n"), n_unresolved_blocks)
    key_stats = store(key_stats.coalesce(estimate_file_count(near_duplicates)))
    return store(skew_aware_join(flagged, key_stats, ["key"], "inner").drop("n"))


def _find_duplicates_in_tiles(limit: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    lines = rows["line"].to_pylist()
    lengths = np.array([len(line) for line in lines])
    sort_keys = [(field.name, "ascending") for field in rows["first"].type]
    ranks = (
        pc.sort_indices(rows["first"], sort_keys, null_placement="at_start")
        .to_numpy()
        .argsort()
    )
    # Prefilter with a signature in which each bit is the parity of a hashed character bigram's count.
    # An edit removes at most two bigrams and adds at most two.
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    bigrams = code_points[:-1].astype(np.uint64) << 21 | code_points[1:]
    bits = np.uint64(1) << (bigrams * GOLDEN_GAMMA >> 58)
    signatures = np.bitwise_xor.reduceat(bits, counts_to_offsets(lengths + 1)[:-1])

    is_duplicate = np.zeros(len(rows), bool)
    for left, right in iter_candidate_pairs(rows):
        is_candidate = np.abs(lengths[left] - lengths[right]) <= limit
        is_candidate &= (
            np.bitwise_count(signatures[left] ^ signatures[right]) <= 4 * limit
        )
        left = left[is_candidate]
        right = right[is_candidate]
        earlier, later = np.where(
            ranks[left] < ranks[right], [left, right], [right, left]
        )
        is_unresolved = ~is_duplicate[later]
        for a, b in zip(earlier[is_unresolved].tolist(), later[is_unresolved].tolist()):
            is_duplicate[b] = is_duplicate[b] or is_within_edit_distance(
                lines[a], lines[b], limit
            )
    return rows.select(["node"]).filter(is_duplicate)


def _remove_lines_sql() -> str:
    retained_indices = "array_except(sequence(0, size(lines) - 1), line_nos)"
    deduplicated_text = rf"if(line_nos IS NULL, text, array_join(transform({retained_indices}, i -> lines[i]), '\n'))"
    n_lines = f"array_size(filter(lines, line -> {_HAS_CONTENT.format('line')}))"
    count_fields = f"coalesce({n_lines}, 0L) AS n_lines, coalesce(array_size(line_nos), 0L) AS n_removed"
    return bind("lines", _LINES, f"struct({deduplicated_text} AS text, {count_fields})")
