"""Vectorized finite-state automata used to build the SentencePiece transducer."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

NUM_CODE_POINTS = 0x110000
NO_PIECE = -1


class TransitionTable:
    """Sparse lookup table keyed by (state, symbol). Absent keys map to ``missing``."""

    def __init__(self, entries: Mapping[tuple[int, int], float], missing: float):
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        self._keys = pd.Index(pairs[:, 0] * NUM_CODE_POINTS + pairs[:, 1])
        self._values = np.array([*entries.values(), missing])

    def __call__(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._values[
            self._keys.get_indexer(
                states.astype(np.int64, copy=False) * NUM_CODE_POINTS + symbols
            )
        ]


class Lexicon:
    """Trie-based transducer that maps strings to ids."""

    def __init__(self, ids: Mapping[str, int]):
        arcs: dict[tuple[int, int], int] = {}
        outputs = {}
        for string, string_id in ids.items():
            state = 0
            for character in string:
                state = arcs.setdefault((state, ord(character)), len(arcs) + 1)
            outputs[state] = string_id
        self._next = TransitionTable(arcs, missing=-1)
        self._outputs = np.array(
            [outputs.get(state, NO_PIECE) for state in range(len(arcs) + 1)], np.int32
        )

    def matches(
        self, symbols: np.ndarray, remaining: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find all lexicon entries in the input, yielding (length, start positions, ids) for each length.

        ``remaining`` is the number of symbols from each position to the end of its input.
        """
        starts = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        length = 0
        while len(starts):
            states = self._next(states, symbols[starts + length])
            length += 1
            active = np.flatnonzero(states >= 0)
            starts, states = starts[active], states[active]
            outputs = self._outputs[states]
            accepting = np.flatnonzero(outputs != NO_PIECE)
            yield length, starts[accepting], outputs[accepting]
            extendable = np.flatnonzero(remaining[starts] > length)
            starts = starts[extendable]
            states = states[extendable]


class BpeSequenceAcceptor:
    """Acceptor for exactly the piece sequences that BPE produces. Its state is the previous piece.

    The lowest-cost segmentation can differ from the greedy BPE result. A sequence is the BPE result if and only if
    running BPE on each adjacent pair in isolation reproduces that pair (Berglund and van der Merwe, "Formalizing BPE
    tokenization", 2023). Transitions are computed lazily from each piece's merge history.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        splits = (
            (piece[:i], piece[i:], piece_id)
            for piece, piece_id in ids.items()
            for i in range(1, len(piece))
        )
        merges = {
            (ids[a], ids[b]): scores[piece_id]
            for a, b, piece_id in splits
            if a in ids and b in ids
        }
        self._merge_score = TransitionTable(merges, missing=-np.inf)

        # Merge history, indexed by (piece, merge step): first part, last part and score of the next merge.
        shape = (len(scores), max(map(len, ids), default=1))
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._first[:, 0] = self._last[:, 0] = np.arange(len(scores))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self.reachable = {
            piece: piece_id
            for piece, piece_id in ids.items()
            if self._trace(piece, ids, scores)
        }

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in which the right piece may follow the left piece."""
        codes, pairs = pd.factorize(left.astype(np.int64) * NUM_CODE_POINTS + right)
        return self._stay_apart(*np.divmod(pairs, NUM_CODE_POINTS))[codes]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges (highest score first, leftmost on ties) and check none crosses the boundary."""
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(pending):
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            boundary_score = self._merge_score(
                self._last[left, left_step], self._first[right, right_step]
            )
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[crosses_boundary]] = False
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return allowed

    def _trace(
        self, piece: str, ids: Mapping[str, int], scores: Sequence[float]
    ) -> bool:
        """Record a piece's merge history and return whether its characters merge into that piece."""
        piece_id, parts = ids[piece], list(piece)
        if not all(part in ids for part in parts):
            raise ValueError(
                f"The piece {piece!r} has a character that is not a piece itself."
            )
        for step in range(len(piece)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            pairs = map(str.__add__, parts, parts[1:])
            candidates = [
                (scores[ids[pair]], -index)
                for index, pair in enumerate(pairs)
                if pair in ids
            ]
            if not candidates:
                break
            self._next_score[piece_id, step], neg_index = max(candidates)
            parts[-neg_index : 2 - neg_index] = [
                parts[-neg_index] + parts[1 - neg_index]
            ]
        return len(parts) == 1
