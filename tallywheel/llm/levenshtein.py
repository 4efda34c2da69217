"""Exact edit distance between two texts of any length, in linear memory."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np

from tallywheel.llm.arrays import code_points

# These three constants affect performance only, not results. Above one edit per CHARS_PER_EDIT characters, computing
# the full DP matrix is cheaper.
CHARS_PER_EDIT = 64
CELLS_PER_BATCH = 1 << 18
STRIPE_ROWS = 1 << 14


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points. Roughly linear time for near duplicates, quadratic otherwise."""
    common_len = len(commonprefix([left, right]))
    left = left[common_len:][::-1]
    right = right[common_len:][::-1]
    common_len = len(commonprefix([left, right]))
    shorter, longer = sorted((left[common_len:], right[common_len:]), key=len)
    if not shorter:
        return len(longer)
    distance = diagonal_edit_distance(shorter, longer, len(shorter) // CHARS_PER_EDIT)
    return bit_parallel_edit_distance(shorter, longer) if distance is None else distance


def diagonal_edit_distance(shorter: str, longer: str, max_edits: int) -> int | None:
    """Return the distance if it is at most ``max_edits``, else None. ``max_edits`` must not exceed ``len(shorter)``.

    Each additional edit extends the furthest-reaching path on every diagonal of the DP matrix (Ukkonen, 1985).
    """
    len_diff = len(longer) - len(shorter)
    if len_diff > max_edits:
        return None
    # Terminate each text with a distinct sentinel that never matches.
    row_symbols = np.append(code_points(shorter), [-1])
    col_symbols = np.append(code_points(longer), [-2])
    frontier = np.zeros(1, np.int64)
    for edits in range(max_edits + 1):
        diagonals = np.arange(-edits, edits + 1)
        frontier = np.minimum(
            frontier, np.minimum(len(shorter), len(longer) - diagonals)
        )
        _extend_diagonals(frontier, diagonals, row_symbols, col_symbols)
        if edits >= len_diff and frontier[edits + len_diff] == len(shorter):
            return edits
        previous = np.concatenate([[-1, -1], frontier, [-1, -1]])
        frontier = np.maximum(
            previous[:-2], np.maximum(previous[1:-1], previous[2:]) + 1
        )
    return None


def bit_parallel_edit_distance(
    shorter: str, longer: str, stripe_rows: int = STRIPE_ROWS
) -> int:
    """Compute the distance over the full DP matrix, one stripe of rows at a time (Myers, 1999).

    Each column is encoded as two bit vectors, ``vp`` and ``vn``, which flag its positive and negative vertical
    deltas. ``hp`` and ``hn`` do the same for the horizontal deltas.
    """
    # Horizontal deltas of the last computed row: each cell minus the cell to its left.
    deltas = [1] * len(shorter)
    for start in range(0, len(longer), stripe_rows):
        stripe = code_points(longer[start : start + stripe_rows])
        match_masks = {
            chr(code_point): _to_bitmask(stripe == code_point)
            for code_point in np.unique(stripe).tolist()
        }
        last_row = len(stripe) - 1
        stripe_mask = (1 << len(stripe)) - 1
        vp, vn = stripe_mask, 0
        for column, (char, delta) in enumerate(zip(shorter, deltas)):
            matches = match_masks.get(char, 0) | vn | (delta < 0)
            diag_zero = (((matches & vp) + vp) ^ vp) | matches
            hp = vn | ((diag_zero | vp) ^ stripe_mask)
            hn = vp & diag_zero
            deltas[column] = (hp >> last_row & 1) - (hn >> last_row)
            hp = hp << 1 | (delta > 0)
            hn = hn << 1 | (delta < 0)
            vp = (hn | ((diag_zero | hp) ^ stripe_mask)) & stripe_mask
            vn = hp & diag_zero & stripe_mask
    return len(longer) + sum(deltas)


def _extend_diagonals(
    frontier: np.ndarray,
    diagonals: np.ndarray,
    row_symbols: np.ndarray,
    col_symbols: np.ndarray,
) -> None:
    """Advance each diagonal's frontier in place to its next mismatch, growing the lookahead while it keeps matching."""
    active, lookahead = np.arange(len(frontier)), 2
    while len(active):
        rows = frontier[active, None] + np.arange(lookahead)
        matches = row_symbols.take(rows, mode="clip") == col_symbols.take(
            rows + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        frontier[active] += np.where(all_match, lookahead, matches.argmin(axis=1))
        active = active[all_match]
        lookahead = min(8 * lookahead, 1 + CELLS_PER_BATCH // (1 + len(active)))


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
