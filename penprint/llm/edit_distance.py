"""Levenshtein distance up to a small threshold, using a banded bit-parallel algorithm.

See Hyyrö, A bit-vector algorithm for computing Levenshtein and Damerau edit distances, 2003.
"""

from bisect import bisect_left


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(min(len(a), len(b))), True, key=lambda i: a[: i + 1] != b[: i + 1]
    )


def is_within_edit_distance(a: str, b: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most `max_distance`."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(longer, shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]

    # Bit t is row `column - max_distance + t` of the DP matrix, so the band shifts down per column.
    # vp/vn and hp/hn mark the positive/negative vertical and horizontal deltas.
    band_mask = (1 << 2 * max_distance + 1) - 1
    last_diagonal = 1 << max_distance + distance
    vp = band_mask >> max_distance << max_distance
    vn = 0
    for column, character in enumerate(shorter):
        band_chars = longer[max(column - max_distance, 0) : column + max_distance + 1]
        indexed_chars = enumerate(band_chars, max(max_distance - column, 0))
        match_mask = sum(1 << bit for bit, other in indexed_chars if other == character)
        diagonal_zero = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not diagonal_zero & last_diagonal:
            distance += 1
            if distance > max_distance:
                return False
        hp = vn | ~(diagonal_zero | vp)
        hn = diagonal_zero & vp
        vp = (hn | ~(diagonal_zero >> 1 | hp)) & band_mask
        vn = diagonal_zero >> 1 & hp
    return True
