"""Bounded Levenshtein distance checks on Unicode code points."""

from bisect import bisect_left

import numpy as np

from tablewash.llm.arrays import code_points, parity_sketches


def bigram_sketches(lines: list[str]) -> np.ndarray:
    """Return one bit vector per line, holding the parity of the character bigram count in each hash bucket."""
    codes = code_points("\n".join(["", *lines, ""]))
    buckets = (codes[:-1] * 0x01000193 + codes[1:]) * 0x9E3779B1 >> 24
    line_indices = np.repeat(np.arange(len(lines)), [len(line) + 1 for line in lines])
    return parity_sketches(line_indices, buckets, len(lines), bits=256)


def may_be_within_distance(
    left_sketches: np.ndarray,
    right_sketches: np.ndarray,
    max_distance: int | np.ndarray,
) -> np.ndarray:
    """Return False for pairs whose sketches prove they exceed ``max_distance``. An edit flips at most four bits."""
    return (
        np.bitwise_count(left_sketches ^ right_sketches).sum(axis=1) <= 4 * max_distance
    )


def is_within_distance(left: str, right: str, max_distance: int) -> bool:
    """Check whether two strings differ by at most ``max_distance`` insertions, deletions and substitutions.

    Only the central ``2 * max_distance + 1`` diagonals of the distance matrix matter. Their vertical
    deltas are stored as bit vectors and advanced one column at a time with a few bitwise operations
    (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    As in the paper, ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal
    deltas, and ``d0`` marks zero diagonal deltas.
    """
    shorter, longer = _strip_common_affixes(*sorted((left, right), key=len))
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return False
    band_mask = (1 << 2 * max_distance + 1) - 1
    high_bit = 1 << 2 * max_distance
    final_diagonal = 1 << max_distance + distance
    vn = (1 << max_distance) - 1
    vp = band_mask ^ vn
    # For each character of the longer string: the column where it was last seen, and its match mask at that column.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_distance, len(shorter)):
        if column + max_distance < len(longer):
            last_column, mask = char_masks.get(
                longer[column + max_distance], (column, 0)
            )
            char_masks[longer[column + max_distance]] = (
                column,
                mask >> column - last_column | high_bit,
            )
        if column < 0:
            continue
        last_column, mask = char_masks.get(shorter[column], (column, 0))
        matches = mask >> column - last_column
        d0 = ((matches & vp) + vp ^ vp | matches | vn) & band_mask
        if not d0 & final_diagonal:
            distance += 1
            if distance > max_distance:
                return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def _strip_common_affixes(shorter: str, longer: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    prefix_length = bisect_left(
        range(len(shorter)), True, key=lambda i: not longer.startswith(shorter[: i + 1])
    )
    suffix_length = bisect_left(
        range(len(shorter) - prefix_length),
        True,
        key=lambda i: not longer.endswith(shorter[-i - 1 :]),
    )
    return (
        shorter[prefix_length : len(shorter) - suffix_length],
        longer[prefix_length : len(longer) - suffix_length],
    )
