"""MinHash LSH bands that match near-duplicates regardless of text length or shifts caused by insertions.

An anchor is the shingle (character window) with the minimum hash in a text, so it is position-independent. The
probability that two texts share an anchor equals the Jaccard similarity of their shingle sets. This depends on the edit
rate rather than the edit count, so the number of bands required for a given similarity can be calculated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywheel.llm.arrays import code_points, lengths_to_offsets, splitmix64

TARGET_RECALL = 0.95
USUAL_WINDOW, WIDEST_WINDOW = 12, 18
WORD_CHARS = 5
MOST_ANCHORS, MOST_BANDS = 3, 96
HASH_BITS = 40
EMPTY_BIN = np.iinfo(np.uint64).max
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorBands:
    """An LSH banding scheme. A band with no anchors matches all texts of similar length."""

    min_similarity: float
    bands: int
    anchors_per_band: int

    @classmethod
    def for_similarity(cls, min_similarity: float) -> AnchorBands:
        """Return the most selective banding scheme that reaches ``TARGET_RECALL`` for pairs at ``min_similarity``.

        The recall target assumes word- or passage-level edits. Scattered single-character edits change more shingles,
        so extra bands are added for them, up to ``MOST_BANDS``. Long texts get further bands to compensate for their
        wider shingles.
        """
        similarity = min(max(min_similarity, 0.0), 1.0)
        for n_anchors in range(MOST_ANCHORS, 0, -1):
            if _bands_needed(similarity, n_anchors, WORD_CHARS) <= MOST_BANDS:
                return cls(
                    similarity,
                    math.ceil(min(_bands_needed(similarity, n_anchors, 1), MOST_BANDS)),
                    n_anchors,
                )
        return cls(similarity, 1, 0)

    def buckets(self, text: Column) -> Column:
        """Return an ``array<long>`` with one bucket ID per band. Null text is treated as empty."""

        @F.arrow_udf("array<long>")
        def compute_buckets(texts: pa.Array) -> pa.Array:
            bucket_arrays = [self.buckets_of(text.as_py()) for text in texts]
            offsets = lengths_to_offsets(
                np.array([len(buckets) for buckets in bucket_arrays], np.int64)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.concatenate([np.empty(0, np.int64), *bucket_arrays])
            )

        return compute_buckets(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def buckets_of(self, text: str) -> np.ndarray:
        """Return bucket IDs at the text's own shingle width and at those of shorter texts that could match it."""
        char_codes = code_points(text).astype(np.uint64) + np.uint64(1)
        bucket_arrays = []
        for width in range(
            _window_width(int(len(text) * self.min_similarity)),
            _window_width(len(text)) + 1,
            2,
        ):
            n_bands = self._bands_at(width)
            buckets = splitmix64(np.arange(n_bands) + (width << 32))
            signature = _compute_minhashes(
                _hash_windows(char_codes, width), n_bands * self.anchors_per_band
            )
            for minhashes in signature.reshape(self.anchors_per_band, n_bands):
                buckets = (buckets ^ minhashes) * HASH_MULTIPLIER
            bucket_arrays.append(buckets.view(np.int64))
        return np.concatenate(bucket_arrays)

    def _bands_at(self, width: int) -> int:
        """Return the number of bands this shingle width needs to tolerate the same edits as ``USUAL_WINDOW``."""
        band_params = self.min_similarity, self.anchors_per_band
        edit_chars = 1 if _bands_needed(*band_params, 1) <= self.bands else WORD_CHARS
        return max(
            self.bands, math.ceil(_bands_needed(*band_params, edit_chars, width))
        )


def _bands_needed(
    similarity: float, n_anchors: int, edit_chars: int, width: int = USUAL_WINDOW
) -> float:
    """Return the band count needed for ``TARGET_RECALL``, assuming random edits of ``edit_chars`` characters each."""
    intact_fraction = similarity ** ((width + edit_chars - 1) / edit_chars)
    collision_prob = (intact_fraction / (2 - intact_fraction)) ** n_anchors
    if collision_prob >= TARGET_RECALL:
        return 1
    return (
        math.log1p(-TARGET_RECALL) / math.log1p(-collision_prob)
        if collision_prob
        else math.inf
    )


def _window_width(text_length: int) -> int:
    """Return an even shingle width that grows with the text length.

    In a short text, one edit changes every wide shingle, while long texts share narrow shingles by chance.
    """
    return min(
        2 * max((text_length.bit_length() - 1) // 2, 1) + 2 * (text_length >= 256),
        WIDEST_WINDOW,
    )


def _hash_windows(char_codes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle, including the zero-padded partial shingles at both ends of the text."""
    padding = np.zeros(width - 1, np.uint64)
    padded = np.concatenate([padding, char_codes, padding])
    hashes = np.zeros(len(char_codes) + width - 1, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _compute_minhashes(shingle_hashes: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values for roughly the cost of one.

    Shingles are hashed into ``n_hashes`` bins in rounds until no bin is empty. Each bin keeps the minimum hash from the
    first round that fills it (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).
    """
    minhashes = np.full(n_hashes, EMPTY_BIN, np.uint64)
    n_rounds = 0
    while (minhashes == EMPTY_BIN).any():
        shingle_hashes = np.unique(shingle_hashes) if n_rounds else shingle_hashes
        round_ids = np.arange(
            n_rounds,
            n_rounds + math.ceil(8 * n_hashes / len(shingle_hashes)),
            dtype=np.uint64,
        )[:, None]
        hashes = splitmix64(shingle_hashes + round_ids)
        bins = (hashes >> HASH_BITS) * np.uint64(n_hashes) >> (64 - HASH_BITS)
        ranks = round_ids << HASH_BITS | hashes & np.uint64((1 << HASH_BITS) - 1)
        np.minimum.at(minhashes, bins.view(np.int64).ravel(), ranks.ravel())
        n_rounds += len(round_ids)
    return minhashes
