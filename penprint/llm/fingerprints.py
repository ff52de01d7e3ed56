"""Subtractable document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Each digest is inserted into one cell in each of three rows, and a cell
stores a count, the XOR of its digests and the XOR of their checksums. Shared paragraphs cancel
out when two tables are subtracted. The result is decoded by peeling: a pure cell (one holding a
single digest) yields that digest, and removing it can make other cells pure.

Widths are powers of two, so a table's width can be halved by adding the two halves of each row.

A paragraph is a non-empty string between line breaks; order and duplicates are ignored. Null and
empty texts have no paragraphs. All functions here build row-level SQL expressions that process
full texts of any length, so they work on any DataFrame regardless of its other rows and columns.
"""

from pyspark.sql import Column

from penprint.llm.rows import bind, bind_columns

ROWS = 3
WIDTH = 4
_MAX_WIDTH_BITS = 29
_HEX_DIGITS_PER_CELL = 32
_EMPTY_CELL_HEX = repr("0" * _HEX_DIGITS_PER_CELL)
_LOW_32_BITS_MASK = (1 << 32) - 1
_EMPTY_CELL = "struct(0 AS n, 0L AS digests, 0 AS checks)"
_EMPTY_DIGEST_ARRAY = "cast(array() AS array<long>)"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct `xxhash64` digests of a text's paragraphs."""
    return bind_columns(_paragraph_digests_sql("text"), text=text)


def fingerprint(text: Column | str) -> Column:
    """Return a text's IBLT as a hex string with 32 digits per cell.

    The table has at least three cells per paragraph, and its width is doubled until it can be
    decoded on its own. Any two fingerprints can therefore be compared without the original texts.
    """
    is_decodable = f"size({_recover_digests_sql('built', 'size(held)')}) = size(held)"
    table_or_null = bind(
        "built", _build_table_sql("held", "width"), f"if({is_decodable}, built, NULL)"
    )
    widths = _doubling_widths_sql(_next_power_of_two_sql("size(held)"))
    null_table = f"if(false, array({_EMPTY_CELL}), NULL)"
    table = f"aggregate({widths}, {null_table}, (found, width) -> coalesce(found, {table_or_null}))"

    fields = (("n", 8), ("digests", 16), ("checks", 8))
    hex_fields = ", ".join(
        f"right(lpad(hex(cell.{name}), 16, '0'), {size})" for name, size in fields
    )
    hex_cells = f"transform({table}, cell -> if(cell.n = 0, {_EMPTY_CELL_HEX}, concat({hex_fields})))"
    return bind_columns(
        bind("held", _paragraph_digests_sql("text"), f"array_join({hex_cells}, '')"),
        text=text,
    )


def subtract_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute the `compare_versions` result from two fingerprints, or null if either is null.

    The difference table is shrunk to a width based on its number of non-empty cells, and the width
    is doubled whenever peeling stalls. If peeling still fails at the narrower fingerprint's width,
    each fingerprint is decoded separately at its own width.
    """
    non_empty_cells = (
        f"filter(slice(apart, 1, common), c -> NOT ({_is_empty_cell_sql('c')}))"
    )
    initial_width = (
        f"least({_next_power_of_two_sql(f'size({non_empty_cells})')}, common)"
    )
    widths = f"filter({_doubling_widths_sql(initial_width)}, width -> width <= common)"
    digest_lists = f"array({_recover_digests_sql('ours', 'n_ours')}, {_recover_digests_sql('theirs', 'n_theirs')})"
    set_differences = (
        "array_except(lists[0], lists[1])",
        "array_except(lists[1], lists[0])",
    )
    max_width = f"int(greatest(size(ours), size(theirs)) div {ROWS})"
    fallback = bind(
        "lists",
        digest_lists,
        bind("width", max_width, _peel_result_sql("true", *set_differences)),
    )

    peel_result = _peel_with_retries_sql(widths, _shrink_table_sql("apart", "width"))
    changes = bind("tried", peel_result, f"if(tried.is_complete, tried, {fallback})")
    comparison = bind("last", changes, _summary_sql())
    for name, value in reversed(
        [
            ("ours", _parse_fingerprint_sql("old")),
            ("theirs", _parse_fingerprint_sql("new")),
            ("n_ours", _count_entries_sql("ours")),
            ("n_theirs", _count_entries_sql("theirs")),
            ("common", f"int(least(size(ours), size(theirs)) div {ROWS})"),
            (
                "apart",
                _subtract_tables_sql(
                    _shrink_table_sql("ours", "common"),
                    _shrink_table_sql("theirs", "common"),
                ),
            ),
        ]
    ):
        comparison = bind(name, value, comparison)
    return bind_columns(
        f"if(old IS NULL OR new IS NULL, NULL, {comparison})", old=old, new=new
    )


def compare_versions(
    old: Column | str, new: Column | str, width: int = WIDTH
) -> Column:
    """Return (removed, added, likeness, width) for two texts by subtracting their IBLTs.

    The tables start at `width` and are rebuilt at double the width whenever peeling stalls, so
    their size scales with the number of changes rather than text length. `likeness` is the Jaccard
    similarity of the two paragraph sets, or 1 if both are empty.
    """
    difference = _subtract_tables_sql(
        _build_table_sql("ours", "width"), _build_table_sql("theirs", "width")
    )
    comparison = bind(
        "last",
        _peel_with_retries_sql(_doubling_widths_sql(str(width)), difference),
        _summary_sql(),
    )
    with_counts = bind(
        "n_ours", "size(ours)", bind("n_theirs", "size(theirs)", comparison)
    )
    with_digests = bind(
        "ours",
        _paragraph_digests_sql("old"),
        bind("theirs", _paragraph_digests_sql("new"), with_counts),
    )
    return bind_columns(with_digests, old=old, new=new)


def _peel_with_retries_sql(widths: str, difference: str) -> str:
    """Build SQL that peels `difference` at each of `widths` in turn until it fully decodes."""
    # A table cannot decode more digests than it has cells.
    exceeds_capacity = f"abs(n_ours - n_theirs) > {ROWS} * width"
    result = _peel_result_sql("found.is_complete", "found.removed", "found.added")
    attempt = bind("found", _peel_sql(difference), result)
    retry = f"if(last.is_complete OR {exceeds_capacity}, last, {attempt})"
    initial_result = bind(
        "width",
        "0",
        _peel_result_sql("false", _EMPTY_DIGEST_ARRAY, _EMPTY_DIGEST_ARRAY),
    )
    return f"aggregate({widths}, {initial_result}, (last, width) -> {retry})"


def _summary_sql() -> str:
    jaccard = "try_divide(n_ours - size(last.removed), n_ours + size(last.added))"
    return f"struct(last.removed, last.added, coalesce({jaccard}, 1D) AS likeness, last.width)"


def _next_power_of_two_sql(minimum: str) -> str:
    return f"shiftleft(1, length(bin(ceil(greatest({minimum}, {WIDTH})) - 1)))"


def _doubling_widths_sql(initial_width: str) -> str:
    steps = f"sequence(0, {_MAX_WIDTH_BITS} - length(bin(start)))"
    return bind("start", initial_width, f"transform({steps}, k -> shiftleft(start, k))")


def _count_entries_sql(cells: str) -> str:
    return f"aggregate({cells}.n, 0L, (total, n) -> total + n) div {ROWS}"


def _is_empty_cell_sql(cell: str) -> str:
    return f"{cell}.n = 0 AND {cell}.digests = 0 AND {cell}.checks = 0"


def _shrink_table_sql(cells: str, width: str) -> str:
    """Build SQL that merges `cells` into the equivalent table of a smaller `width`."""
    row_offset = f"c div {width} * own"
    source_indices = (
        f"sequence({row_offset} + c % {width}, {row_offset} + own - 1, {width})"
    )
    merged_cell = f"aggregate({source_indices}, {_EMPTY_CELL}, (t, i) -> {_combine('t', '+', f'{cells}[i]')})"
    shrunk_table = f"transform(sequence(0, {ROWS} * {width} - 1), c -> {merged_cell})"
    return bind(
        "own",
        f"size({cells}) div {ROWS}",
        f"if(own = {width}, {cells}, {shrunk_table})",
    )


def _peel_result_sql(is_complete: str, removed: str, added: str) -> str:
    fields = {
        "is_complete": is_complete,
        "removed": removed,
        "added": added,
        "width": "width",
    }
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _paragraph_digests_sql(text: str) -> str:
    lines = rf"split(replace(coalesce({text}, ''), '\r', '\n'), '\n')"
    return (
        f"array_distinct(transform(array_remove({lines}, ''), line -> xxhash64(line)))"
    )


def _entries(digests: str, count: int) -> str:
    """Build SQL that converts each digest to a single-entry cell with the given `count`."""
    return f"transform({digests}, one -> struct({count} AS n, one AS digests, hash(one) AS checks))"


def _combine(a: str, sign: str, b: str) -> str:
    xor_fields = (
        f"{a}.digests ^ {b}.digests AS digests, {a}.checks ^ {b}.checks AS checks"
    )
    return f"struct({a}.n {sign} {b}.n AS n, {xor_fields})"


def _insert_entries_sql(cells: str, entries: str) -> str:
    """Build SQL that inserts each entry into its cell in every row, in O(n log n) time.

    Sorting packed keys of the form `cell << 32 | entry` groups the entries by cell, with each group
    preceded by a sentinel whose entry number is 0.
    """
    width = f"size(before) div {ROWS}"
    packed_keys = [
        f"transform(entries, (entry, i) -> shiftleft({row} * ({width}) + "
        f"pmod(xxhash64(entry.digests, {row}), {width}), 32) + i + 1)"
        for row in range(ROWS)
    ]
    sentinels = (
        f"sequence(0L, shiftleft(bigint(size(before)), 32), {_LOW_32_BITS_MASK + 1}L)"
    )
    sorted_keys = f"sort_array(concat({sentinels}, {', '.join(packed_keys)}))"
    sentinel_indices = f"filter(sequence(0, size(queue) - 1), i -> queue[i] & {_LOW_32_BITS_MASK}L = 0)"
    cell_keys = "slice(queue, marks[c] + 2, marks[c + 1] - marks[c] - 1)"
    add_entry = _combine("total", "+", f"entries[int(item & {_LOW_32_BITS_MASK}L) - 1]")
    updated_cell = f"aggregate({cell_keys}, cell, (total, item) -> {add_entry})"
    updated_table = f"transform(before, (cell, c) -> if(marks[c + 1] = marks[c] + 1, cell, {updated_cell}))"
    insertion = bind(
        "queue", sorted_keys, bind("marks", sentinel_indices, updated_table)
    )
    return bind("before", cells, bind("entries", entries, insertion))


def _build_table_sql(digests: str, width: str) -> str:
    return _insert_entries_sql(
        f"array_repeat({_EMPTY_CELL}, {ROWS} * {width})", _entries(digests, 1)
    )


def _subtract_tables_sql(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> {_combine('a', '-', 'b')})"


def _parse_fingerprint_sql(hex_string: str) -> str:
    def parse_hex_sql(start: int, length: int) -> str:
        return f"bigint(conv(rpad(substr(cell, {start}, {length}), 16, '0'), 16, -10))"

    count, checksum = (
        f"int(shiftright({parse_hex_sql(start, 8)}, 32))" for start in (1, 25)
    )
    parsed_cell = (
        f"struct({count} AS n, {parse_hex_sql(9, 16)} AS digests, {checksum} AS checks)"
    )
    cell = f"if(cell = {_EMPTY_CELL_HEX}, {_EMPTY_CELL}, {parsed_cell})"
    return f"transform(regexp_extract_all({hex_string}, '.{{{_HEX_DIGITS_PER_CELL}}}', 0), cell -> {cell})"


def _recover_digests_sql(table: str, n_digests: str) -> str:
    """Build SQL that decodes the digests of one text's table, skipping the unneeded last removal."""
    return f"{_peel_sql(table, f'size(state.removed) + size(lone.gone) = {n_digests}')}.removed"


def _peel_sql(difference: str, stop_condition: str = "false") -> str:
    """Build SQL that peels pure cells until none remain, returning (is_complete, removed, added)."""

    def pure_digests_sql(count: int) -> str:
        pure_cells = (
            f"filter(state.cells, c -> c.n = {count} AND c.checks = hash(c.digests))"
        )
        return f"array_distinct({pure_cells}.digests)"

    def state_sql(cells: str, removed: str, added: str, should_stop: str) -> str:
        return f"struct({cells} cells, {removed} removed, {added} added, {should_stop} is_stuck)"

    remaining_cells = _insert_entries_sql(
        "state.cells",
        f"concat({_entries('lone.gone', -1)}, {_entries('lone.come', 1)})",
    )
    should_stop = f"(size(lone.gone) + size(lone.come) = 0 OR {stop_condition})"
    next_state = state_sql(
        f"if({should_stop}, state.cells, {remaining_cells})",
        "concat(state.removed, lone.gone)",
        "concat(state.added, lone.come)",
        should_stop,
    )
    step = bind(
        "lone",
        f"struct({pure_digests_sql(1)} AS gone, {pure_digests_sql(-1)} AS come)",
        next_state,
    )
    initial_state = state_sql(
        "difference", _EMPTY_DIGEST_ARRAY, _EMPTY_DIGEST_ARRAY, "false"
    )
    is_complete = f"forall(state.cells, c -> {_is_empty_cell_sql('c')})"
    result_fields = (
        "sort_array(state.removed) AS removed, sort_array(state.added) AS added"
    )
    peel_result = (
        f"aggregate(difference, {initial_state}, (state, _) -> if(state.is_stuck, state, {step}), "
        f"state -> struct({is_complete} AS is_complete, {result_fields}))"
    )
    return bind("difference", difference, peel_result)
