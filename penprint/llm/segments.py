"""Segment-based join keys: strings within a given edit distance share at least one key.

k edits cannot affect all of k + 1 disjoint segments, so one segment of the shorter string appears
in the longer one, near its original position (Li, Deng, Wang and Feng, Pass-Join, 2011). More
precisely, some unchanged segment i has at most i edits before it and k - i after it.

Strings that share a key can therefore be partitioned recursively: the text on each side of the
segment is a part with its own, smaller edit budget. A string's state is its `key` and its queue of
`parts`. Each split replaces the first part with the remainders on either side of its segment.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from penprint.llm.hot_keys import skew_aware_join
from penprint.llm.rows import bind
from penprint.sources.workspace import Materializer

# Segment widths above this are rounded down to a multiple of 4, so more lengths share an index.
_MAX_EXACT_WIDTH = 8


def line_keys_sql(line: str, max_edits: int) -> str:
    """Build SQL for the distinct join keys produced by the first split of a line."""
    if not max_edits:
        return "array()::array<long>"
    keys = _segment_entries_sql(
        line, max_edits, lambda key_fields, _: f"xxhash64(0L, {key_fields})"
    )
    return f"array_distinct({keys})"


def init_segment_states(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the initial state (node, n_bytes, key, parts) of each unsplit line."""
    parts = f"array(struct(line AS text, {max_edits} AS edits)) AS parts"
    return lines.selectExpr("node", "n_bytes", "0L AS key", parts)


def expand_segment_states(states: DataFrame, max_edits: int) -> DataFrame:
    """Split the first part of each state and return all successor states."""

    def build_state_sql(key_fields: str, remainders: list[str]) -> str:
        parts = f"concat(slice(parts, 2, {max_edits}), array({', '.join(remainders)}))"
        return f"struct(xxhash64(key, {key_fields}) AS key, {parts} AS parts)"

    cases = (
        f"WHEN {k} THEN {_segment_entries_sql('parts[0].text', k, build_state_sql)}"
        for k in range(1, max_edits + 1)
    )
    next_states = f"CASE parts[0].edits {' '.join(cases)} END"
    return states.selectExpr("node", "n_bytes", f"inline({next_states})")


def trim_common_affixes(states: DataFrame, materializer: Materializer) -> DataFrame:
    """Strip each part's common prefix and suffix within a key, and order the parts longest first.

    Common affixes do not affect edit distance, so a shared template is removed in one step.
    """
    parts = states.selectExpr("key", "posexplode(parts.text) AS (pos, text)")
    affix_stats = parts.groupBy("key", "pos").agg(
        expr("count(*) AS n"),
        expr("min(length(text)) AS shortest"),
        expr("avg(length(text)) AS mean"),
        expr(f"{_common_prefix_length_sql('min(text)', 'max(text)')} AS head"),
        expr(
            f"{_common_prefix_length_sql('min(reverse(text))', 'max(reverse(text))')} AS tail"
        ),
    )
    affix_stats = affix_stats.withColumn("head", least("head", "shortest"))
    affix_stats = affix_stats.withColumn("n_cut", expr("least(head + tail, shortest)"))
    trim_plan = expr(
        "sort_array(collect_list(struct(n_cut - mean, pos, head, n_cut))) AS plan"
    )
    with_plan = skew_aware_join(
        states,
        materializer(affix_stats.groupBy("key", "n").agg(trim_plan)),
        ["key"],
        "inner",
    )
    trimmed_text = (
        "substr(parts[p.pos].text, p.head + 1, length(parts[p.pos].text) - p.n_cut)"
    )
    trimmed_parts = f"transform(plan, p -> struct({trimmed_text} AS text, parts[p.pos].edits AS edits))"
    return with_plan.selectExpr("node", "n_bytes", "key", f"{trimmed_parts} AS parts")


def _common_prefix_length_sql(a: str, b: str) -> str:
    char_matches = f"zip_with(split({a}, ''), split({b}, ''), (a, b) -> a <=> b)"
    return f"int(array_position(array_append({char_matches}, false), false)) - 1"


def _segment_entries_sql(
    text: str, max_edits: int, build_entry: Callable[[str, list[str]], str]
) -> str:
    """Build SQL for an array of entries, passing each key's fields and remainders to `build_entry`.

    There is one index per segment width and number. A string indexes its own segments, and probes
    with the width of the shortest string it could match. Each segment is positioned relative to the
    nearer end of the string, and probed at every offset that edits could have shifted it to.
    """
    entries = []
    for segment_idx in range(max_edits + 1):
        max_shift = min(segment_idx, max_edits - segment_idx)
        start = (
            f"{segment_idx} * width"
            if max_shift == segment_idx
            else f"n - {max_shift + 1} * width"
        )
        for offset in (
            f"{start} + {shift}" for shift in range(-max_shift, max_shift + 1)
        ):
            edit_budgets = {
                f"left(s, {offset})": segment_idx,
                f"substr(s, {offset} + width + 1)": max_edits - segment_idx,
            }
            remainders = [
                f"struct({side} AS text, {k} AS edits)"
                for side, k in edit_budgets.items()
                if k
            ]
            entries.append(
                build_entry(
                    f"width, {segment_idx}, substr(s, {offset} + 1, width)", remainders
                )
            )

    # A string too short to segment equals any of its matches after at most `max_edits` deletions
    # from each.
    masks = "sequence(0, shiftleft(1, n) - 1)"
    valid_masks = f"filter({masks}, mask -> bit_count(mask) BETWEEN n - {max_edits} AND {max_edits})"
    subsequence = "array_join(filter(split(s, ''), (_, i) -> getbit(mask, i) = 1), '')"
    deletion_entries = (
        f"transform({valid_masks}, mask -> {build_entry(f'width, {subsequence}', [])})"
    )

    exact_widths = (
        f"array(int((n - {max_edits}) / {max_edits + 1}), int(n / {max_edits + 1}))"
    )
    widths = f"array_distinct(transform({exact_widths}, w -> if(w < {_MAX_EXACT_WIDTH}, w, w - w % 4)))"
    entries_per_width = (
        f"if(width > 0, array({', '.join(entries)}), {deletion_entries})"
    )
    all_entries = f"flatten(transform({widths}, width -> {entries_per_width}))"
    return bind("s", text, bind("n", "length(s)", all_entries))
