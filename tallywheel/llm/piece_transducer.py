"""SentencePiece tokenizer implemented as a weighted finite-state transducer.

The model compiles to a cascade: the normaliser rewrites characters, the lexicon maps characters to pieces weighted
by their negated scores, and fallback arcs map out-of-vocabulary characters to bytes. BPE models add an acceptor that
enforces merge order. Composing a text with the cascade gives an acyclic lattice whose states are text positions.
The encoding is the shortest path in the tropical semiring, i.e. the path with the lowest total weight. Composition
is lazy, so only arcs reachable from the input are built.

User-defined pieces, such as chat turn markers, are never split: each match is the only path through its span.
"""

from __future__ import annotations

import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywheel.llm.arrays import (
    to_byte_buffers,
    code_points,
    from_byte_buffers,
    lengths_to_offsets,
    indices_within_segments,
    iter_text_slices,
)
from tallywheel.llm.piece_automata import NO_PIECE, Lexicon, BpeSequenceAcceptor
from tallywheel.llm.piece_model import SPACE_MARK, PieceType, PieceModel

TOKEN_LIST_TYPE = pa.list_(pa.int32())
# Extra cost of an unknown character relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
# Batch sizes in bytes: text per word deduplication pass, and distinct words per lattice.
TEXT_BYTES, LATTICE_BYTES = 12 << 20, 1 << 17
# Surrogates that the "surrogateescape" error handler emits for invalid UTF-8 bytes.
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Normaliser:
    """Applies the model's normalisation rules with leftmost-longest matching, then its whitespace settings.

    User-defined pieces act as identity rules and take precedence over all other rules.
    """

    def __init__(self, model: PieceModel):
        self._rules = Lexicon(
            {source: rule_id for rule_id, source in enumerate(model.rewrites)}
        )
        reserved = [
            piece.replace(" ", SPACE_MARK)
            for piece in model.ids_of(PieceType.USER_DEFINED)
        ]
        self._reserved = Lexicon(
            {
                piece: rule_id
                for rule_id, piece in enumerate(reserved, len(model.rewrites))
            }
        )
        self._replacements = (
            [*model.rewrites.values(), *reserved] if model.rewrites else []
        )
        self._squeeze_spaces = model.squeeze_spaces
        self._dummy_prefix = model.dummy_prefix

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._replacements:
            texts = pa.array(map(self._rewritten, texts.to_pylist()), pa.string())
        if self._squeeze_spaces:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), " " + SPACE_MARK), "  +", " "
            )
        if self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                pc.binary_replace_slice(texts, 0, 0, " "),
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _rewritten(self, text: str) -> str:
        symbols = code_points(text)
        remaining = np.arange(len(text), 0, -1)
        best_matches = {}
        for length, starts, rules in chain(
            self._rules.matches(symbols, remaining),
            self._reserved.matches(symbols, remaining),
        ):
            best_matches.update(
                (start, (length, rule))
                for start, rule in zip(starts.tolist(), rules.tolist())
            )
        parts, position = [], 0
        for start, (length, rule) in sorted(best_matches.items()):
            if start >= position:
                parts += [text[position:start], self._replacements[rule]]
                position = start + length
        return "".join([*parts, text[position:]])


class UserDefinedPieces:
    """Matches a model's user-defined pieces, resolving overlaps with leftmost-longest matching."""

    def __init__(self, ids: dict[str, int]):
        longest_first = sorted(ids, key=len, reverse=True)
        self._pattern = re.compile(
            b"|".join(re.escape(piece.encode()) for piece in longest_first)
        )
        self._pieces = pa.array(longest_first, pa.large_binary())
        self._ids = np.array([*map(ids.get, longest_first), NO_PIECE], np.int32)

    def cut_out(
        self, data: np.ndarray, text_offsets: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Update ``is_boundary`` in place so that each match becomes a separate word."""
        if not len(self._pieces):
            return
        for start, end in pairwise(text_offsets.tolist()):
            for match in self._pattern.finditer(data.data, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[match.start()] = is_boundary[match.end()] = True

    def ids_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's user-defined piece id, or ``NO_PIECE`` if it has none."""
        return self._ids[pc.index_in(words, self._pieces).fill_null(-1).to_numpy()]


class PieceTransducer:
    """Encodes and decodes Arrow arrays. The transducer's size depends only on the vocabulary."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(PieceType.NORMAL)
        reserved_ids = model.ids_of(PieceType.USER_DEFINED)
        byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in model.ids_of(PieceType.BYTE).items()
        }

        self._normalise = Normaliser(model)
        self._reserved = UserDefinedPieces(reserved_ids)
        self._merge_order = (
            BpeSequenceAcceptor(ids, model.scores) if model.is_bpe else None
        )
        self._lexicon = Lexicon(
            self._merge_order.reachable if self._merge_order else ids
        )
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if model.byte_fallback
            else None
        )
        self._weights = -np.array(model.scores)
        self._weights[self._unknown] = (
            self._weights[list(ids.values())].max(initial=0) + UNKNOWN_PENALTY
        )
        # Words can be encoded independently if no piece spans the end of a word and the following space.
        self._words_stand_alone = not any(re.search("[^ ] ", piece) for piece in ids)

        surfaces = {
            piece_id: piece.encode() for piece, piece_id in (ids | reserved_ids).items()
        }
        self._squeeze_spaces = model.squeeze_spaces
        self._has_spare_space = np.zeros(len(model.pieces), bool)
        if model.dummy_prefix or model.squeeze_spaces:
            self._has_spare_space[
                [
                    piece_id
                    for piece_id, surface in surfaces.items()
                    if surface.startswith(b" ")
                ]
            ] = True
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        surfaces[self._unknown] = model.unknown_surface
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model.pieces))], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids. Texts must not be null."""
        return _release_arrow_memory(
            pa.concat_arrays(
                [self._encode(batch) for batch in iter_text_slices(texts, TEXT_BYTES)]
            )
        )

    def decode(self, token_lists: pa.Array) -> pa.Array:
        """Decode each id list to text, skipping control pieces and treating null or out-of-range ids as unknown."""
        return _release_arrow_memory(
            pa.array(map(self._decode, token_lists), pa.string())
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffers(self._normalise(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        self._reserved.cut_out(data, text_offsets, is_boundary)
        boundaries = np.flatnonzero(is_boundary)

        words = pc.dictionary_encode(from_byte_buffers(data, boundaries))
        encoded = pa.concat_arrays(
            [
                self._encode_words(batch)
                for batch in iter_text_slices(words.dictionary, LATTICE_BYTES)
            ]
        )
        word_tokens = encoded.take(words.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(np.searchsorted(boundaries, text_offsets)),
            word_tokens.values,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], TOKEN_LIST_TYPE)
        data, byte_offsets = to_byte_buffers(words)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        lengths = np.diff(np.searchsorted(char_offsets, byte_offsets))
        piece_ids = self._shortest_paths(code_points(data.tobytes().decode()), lengths)
        reserved = np.repeat(self._reserved.ids_of(words), lengths)
        np.copyto(
            piece_ids,
            np.where(indices_within_segments(lengths) == 0, reserved, NO_PIECE),
            where=reserved != NO_PIECE,
        )

        is_unknown = piece_ids == self._unknown
        if self._byte_ids is None:
            # Collapse consecutive unknown characters into a single unknown piece.
            piece_ids[
                is_unknown
                & np.roll(is_unknown, 1)
                & (indices_within_segments(lengths) > 0)
            ] = NO_PIECE
        ids_by_offset = np.full(len(data), NO_PIECE, np.int32)
        ids_by_offset[char_offsets[:-1]] = piece_ids
        if self._byte_ids is not None:
            needs_fallback = np.repeat(is_unknown, np.diff(char_offsets))
            ids_by_offset[needs_fallback] = self._byte_ids[data[needs_fallback]]
        starts = np.flatnonzero(ids_by_offset != NO_PIECE)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, byte_offsets).astype(np.int32),
            ids_by_offset[starts],
        )

    def _arcs(
        self, symbols: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first character index, last character index and piece id of each lattice arc, shortest first."""
        single_char_ids = np.full(len(symbols), self._unknown, np.int32)
        positions = np.arange(len(symbols))
        arcs = [(positions, positions, single_char_ids)]
        for length, starts, pieces in self._lexicon.matches(symbols, remaining):
            if length == 1:
                single_char_ids[starts] = pieces
            else:
                arcs.append((starts, starts + length - 1, pieces))
        return tuple(map(np.concatenate, zip(*arcs)))

    def _may_follow(
        self,
        origins: np.ndarray,
        targets: np.ndarray,
        pieces: np.ndarray,
        extents: np.ndarray,
        num_states: int,
    ) -> np.ndarray:
        """Return a mask of transitions the merge order allows, indexed by (previous arc's length - 1, arc)."""
        allowed = np.ones((extents[-1] + 1, len(pieces)), bool)
        if self._merge_order:
            extent_offsets = lengths_to_offsets(np.bincount(extents))
            for row, start, end in zip(allowed, extent_offsets, extent_offsets[1:]):
                incoming_pieces = np.full(num_states, NO_PIECE, np.int32)
                incoming_pieces[targets[start:end]] = pieces[start:end]
                prev_pieces = incoming_pieces[origins]
                successors = np.flatnonzero(prev_pieces != NO_PIECE)
                row[successors] = self._merge_order.allows(
                    prev_pieces[successors], pieces[successors]
                )
        return allowed

    def _shortest_paths(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run Viterbi on all words at once and return the piece id starting at each character, or ``NO_PIECE``."""
        positions = indices_within_segments(lengths)
        first_chars, last_chars, pieces = self._arcs(
            symbols, np.repeat(lengths, lengths) - positions
        )
        depths = positions[last_chars].astype(np.min_scalar_type(lengths.max()))
        arcs_by_depth = np.argsort(depths, kind="stable")
        depth_offsets = lengths_to_offsets(np.bincount(depths))

        # A state is the index of the last character consumed. All words share an extra start state at index -1.
        origins = np.where(positions[first_chars] > 0, first_chars - 1, -1)
        distance = np.append(np.full(len(symbols), np.inf), 0.0)
        best_arc = np.zeros(len(symbols), np.int64)
        extents = last_chars - first_chars
        allowed = self._may_follow(origins, last_chars, pieces, extents, len(distance))
        for start, end in zip(depth_offsets, depth_offsets[1:]):
            arcs = arcs_by_depth[start:end]
            # BPE gives each prefix a unique segmentation, so a state's best incoming arc is its only valid one.
            arcs = arcs[allowed[extents[best_arc[origins[arcs]]], arcs]]
            costs = distance[origins[arcs]] + self._weights[pieces[arcs]]
            targets = last_chars[arcs]
            np.minimum.at(distance, targets, costs)
            # Break ties by the highest arc index, which corresponds to the longest piece.
            best_indices = np.flatnonzero(costs == distance[targets])
            np.maximum.at(best_arc, targets[best_indices], arcs[best_indices])

        piece_ids = np.full(len(symbols), NO_PIECE, np.int32)
        states = np.cumsum(lengths) - 1
        while len(states):
            arcs = best_arc[states]
            piece_ids[first_chars[arcs]] = pieces[arcs]
            states = origins[arcs]
            states = states[states >= 0]
        return piece_ids

    def _decode(self, tokens: pa.ListScalar) -> str:
        if not tokens.is_valid:
            return ""
        ids = tokens.values.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, offsets = to_byte_buffers(self._surfaces.take(ids))
        # Strip the dummy prefix space. Models that collapse whitespace also drop standalone spaces that follow it.
        prefix_len = 0
        for piece, end in zip(ids, offsets[1:]):
            prefix_len += int(self._has_spare_space[piece])
            if end > (prefix_len if self._squeeze_spaces else 0):
                break
        return INVALID_BYTE_PATTERN.sub(
            "�", data[prefix_len:].tobytes().decode(errors="surrogateescape")
        )


def _release_arrow_memory(result: pa.Array) -> pa.Array:
    """Release unused Arrow pool memory. Python workers are reused across tasks, and later jobs need the memory."""
    pa.default_memory_pool().release_unused()
    return result
