"""Exact edit distance threshold checks for batches of text pairs."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np

from tallywheel.llm.arrays import code_points
from tallywheel.llm.levenshtein import edit_distance

WORD_BITS = 64
# These constants affect performance only, not results.
PIECE_CHARS, LOOK_AHEAD = 12, 128
MIN_PAIRS_PER_BATCH = 12
LONG_TEXT_CHARS = 1 << 14
CHARS_PER_BATCH = 1 << 20
TABLE_WORDS = 1 << 22


def within_edit_distance(
    pairs: Sequence[tuple[str, str]], limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's Levenshtein distance is at most its limit. Pairs are batched by similar length."""
    sorted_pairs = [sorted(pair, key=len) for pair in pairs]
    len_diffs = np.array(
        [len(longer) - len(shorter) for shorter, longer in sorted_pairs], np.int64
    )
    len_buckets = np.array(
        [len(longer).bit_length() for _, longer in sorted_pairs], np.int64
    )
    within_limit = len_diffs <= limits
    unresolved = within_limit & ~np.array(
        list(map(_within_limit_greedy, sorted_pairs, limits.tolist())), bool
    )
    for bucket in np.unique(len_buckets).tolist():
        indices = np.flatnonzero(unresolved & (len_buckets == bucket))
        batch_size = max(CHARS_PER_BATCH >> bucket, 1)
        for start in range(0, len(indices), batch_size):
            batch = indices[start : start + batch_size]
            within_limit[batch] = _batch_within_limits(
                [sorted_pairs[i] for i in batch], len_diffs[batch], limits[batch]
            )
    return within_limit


def _within_limit_greedy(pair: list[str], limit: int) -> bool:
    """Return whether a greedy alignment (match chunks in order, replace the gaps) is already within the limit."""
    shorter, longer = pair
    edits = short_pos = long_pos = 0
    for start in range(0, len(shorter) - PIECE_CHARS + 1, PIECE_CHARS):
        match = longer.find(
            shorter[start : start + PIECE_CHARS],
            long_pos,
            long_pos + 2 * (start - short_pos) + LOOK_AHEAD,
        )
        if match >= 0:
            if start > short_pos or match > long_pos:
                edits += _rewritten(shorter[short_pos:start], longer[long_pos:match])
            short_pos = start + PIECE_CHARS
            long_pos = match + PIECE_CHARS
        elif edits + start - short_pos > limit:
            return False
    return edits + _rewritten(shorter[short_pos:], longer[long_pos:]) <= limit


def _rewritten(left: str, right: str) -> int:
    """Count the edits needed to replace everything between the common prefix and the common suffix."""
    start = len(commonprefix([left, right]))
    return (
        max(len(left), len(right))
        - start
        - len(commonprefix([left[start:][::-1], right[start:][::-1]]))
    )


def _batch_within_limits(
    pairs: list[list[str]], len_diffs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    shorter, longer = zip(*pairs)
    num_cols = max(map(len, shorter))
    if len(pairs) < MIN_PAIRS_PER_BATCH and num_cols < LONG_TEXT_CHARS:
        return np.array([edit_distance(*pair) for pair in pairs]) <= limits
    num_words = (num_cols + int(len_diffs.max())) // WORD_BITS + 1
    # Zero-pad both texts of each pair; a common suffix does not change their distance.
    padded = np.zeros((2 * len(pairs), num_words * WORD_BITS), np.int32)
    for row, text in zip(padded, shorter + longer):
        row[: len(text)] = code_points(text)
    symbol_ids = np.cumsum(np.bincount(padded.ravel()) > 0, dtype=np.int32) - 1
    alphabet_size = int(symbol_ids[-1]) + 1
    if num_words * len(pairs) * alphabet_size > TABLE_WORDS:
        if len(pairs) == 1:
            return edit_distance(*pairs[0]) <= limits
        halves = slice(len(pairs) // 2), slice(len(pairs) // 2, None)
        return np.concatenate(
            [
                _batch_within_limits(pairs[half], len_diffs[half], limits[half])
                for half in halves
            ]
        )

    col_symbols, row_symbols = (
        np.ascontiguousarray(side.T) for side in np.split(symbol_ids.take(padded), 2)
    )
    offsets = np.arange(num_words * len(pairs)).reshape(num_words, -1) * alphabet_size
    match_masks = np.zeros(offsets.size * alphabet_size, np.uint64)
    for bit in range(WORD_BITS):
        match_masks[offsets + row_symbols[bit::WORD_BITS]] |= np.uint64(1 << bit)
    return _banded_myers(col_symbols, match_masks, offsets, len_diffs, limits)


def _banded_myers(
    col_symbols: np.ndarray,
    match_masks: np.ndarray,
    offsets: np.ndarray,
    len_diffs: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Check each pair against its limit with the banded bit-parallel algorithm (Myers, 1999).

    Only the band of the DP matrix reachable within the limit is computed, one machine word of rows at a time. Each
    word lags the word above by one column, so all words can be updated together. Distances never decrease along the
    diagonal that ends in the last cell, so a pair is pruned once that diagonal exceeds the limit.
    """
    num_words, num_pairs = offsets.shape
    slack = (limits - len_diffs) // 2 + 1
    upper_width = int(slack.max())
    lower_width = int((slack + len_diffs).max())
    vp = ~np.zeros((num_words, num_pairs), np.uint64)
    vn = np.zeros((num_words, num_pairs), np.uint64)
    # vp/vn and hp/hn flag the positive/negative vertical and horizontal deltas. hp_in/hn_in carry in the horizontal
    # delta from the last cell of the word above.
    hp_in = np.ones((num_words + 1, num_pairs), np.uint64)
    hn_in = np.zeros((num_words + 1, num_pairs), np.uint64)
    active = np.arange(num_pairs)
    distances = len_diffs.copy()

    for step in range(num_words * (WORD_BITS + 1)):
        start = max((step - upper_width) // (WORD_BITS + 1), 0)
        end = min((step + lower_width) // (WORD_BITS + 1), step, num_words - 1) + 1
        band = slice(start, end)
        carry_band = slice(start + 1, end + 1)
        symbols = col_symbols.take(
            step - np.arange(start, end), axis=0, mode="clip"
        ).take(active, axis=1)
        matches = match_masks.take(offsets[band] + symbols) | vn[band] | hn_in[band]
        diag_zero = (((matches & vp[band]) + vp[band]) ^ vp[band]) | matches
        hp = vn[band] | ~(diag_zero | vp[band])
        hn = vp[band] & diag_zero
        carry_out = hp >> (WORD_BITS - 1), hn >> (WORD_BITS - 1)
        hp = hp << 1 | hp_in[band]
        hn = hn << 1 | hn_in[band]
        vp[band], vn[band] = hn | ~(diag_zero | hp), hp & diag_zero
        hp_in[carry_band], hn_in[carry_band] = carry_out
        hp_in[start], hn_in[start] = 1, 0

        word, bit = np.divmod(step + len_diffs, WORD_BITS + 1)
        diag_words = diag_zero.view(np.int64)[
            np.minimum(word, end - 1) - start, np.arange(len(active))
        ]
        distances += ~diag_words >> bit & ((bit < WORD_BITS) & (word < end))
        if step % WORD_BITS == 0:
            keep_mask = distances <= limits[active]
            state = active, distances, len_diffs, offsets, vp, vn, hp_in, hn_in
            active, distances, len_diffs, offsets, vp, vn, hp_in, hn_in = (
                arr.compress(keep_mask, -1) for arr in state
            )
            if not len(active):
                break
    return np.isin(np.arange(num_pairs), active[distances <= limits[active]])
