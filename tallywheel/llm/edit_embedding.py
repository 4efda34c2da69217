"""Document fingerprints that embed edit distance into Hamming distance (CGK embedding).

A random walk scans a text from its first character to its last. At each step it emits the current character, and a
random bit, which depends only on the step and that character, decides whether it advances. Two texts that share the
random bits emit the same output until an edit misaligns them, and soon realign (Chakraborty, Goldenberg and Koucký,
"Streaming algorithms for embedding and computing edit distance in the low distance regime", 2016). As a result,
k edits change about k² of the steps.

A fingerprint stores four bits per sampled step across several walks. Steps are chosen by reservoir sampling with
shared random draws, so samples are uniform over a text of any length and texts of similar length sample the same steps.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywheel.llm.arrays import (
    code_points,
    from_byte_buffers,
    lengths_to_offsets,
    splitmix64,
)

# Code points are mapped to symbols 1 to 255. Symbol 0 is the end-of-text sentinel, which no walk advances past.
SYMBOLS, END = 256, 0
STEPS_PER_BATCH = 128
HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@dataclass(frozen=True)
class EditEmbedding:
    """Random walk and sampling settings. Fingerprints are comparable only if computed with the same settings."""

    walks: int = 8
    bands_per_walk: int = 2
    samples_per_band: int = 15
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.walks, self.bands_per_walk) < 1
            or not 1 <= self.samples_per_band <= 15
        ):
            raise ValueError(
                "An embedding needs a walk, a band, and 1 to 15 samples in a band."
            )

    @property
    def samples(self) -> int:
        return self.walks * self.bands_per_walk * self.samples_per_band

    def fingerprints(self, *texts: Column) -> Column:
        """Return an array with each text's fingerprint: one hex digit per sample, all zeros for null or empty text."""

        @F.arrow_udf("array<string>")
        def embed_udf(text_lists: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(text_lists.value_lengths().to_numpy()).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, self.embed(text_lists.flatten()))

        return embed_udf(
            F.array(*(F.make_valid_utf8(F.coalesce(text, F.lit(""))) for text in texts))
        )

    def bands(self, fingerprint: Column) -> Column:
        """Return each LSH band as a long. A band comes from a single walk, so a collision in one walk is a match."""
        width = self.samples_per_band
        hex_bands = (
            F.substring(fingerprint, start + 1, width)
            for start in range(0, self.samples, width)
        )
        return F.array(*(F.conv(band, 16, 10).cast("long") for band in hex_bands))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching fingerprint samples: 1 for identical texts, about 0.1 for unrelated ones."""

        def count_mismatches(left_band: Column, right_band: Column) -> Column:
            bits = left_band.bitwiseXOR(right_band)
            bits = bits.bitwiseOR(F.shiftright(bits, 2))
            return F.bit_count(
                bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(0x111111111111111)
            )

        band_mismatches = F.zip_with(
            self.bands(left), self.bands(right), count_mismatches
        )
        total_mismatches = F.aggregate(
            band_mismatches, F.lit(0), lambda acc, count: acc + count
        )
        return (self.samples - total_mismatches) / self.samples

    def embed(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for non-null texts. Each step is vectorized across all walks and texts."""
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(lengths + 1)
        symbol_buffer = np.full(offsets[-1], END, np.uint8)
        for offset, length, text in zip(offsets, lengths, texts):
            symbol_buffer[offset : offset + length] = (
                code_points(text.as_py()) % (SYMBOLS - 1) + 1
            )

        # Sort by descending length so that the active texts always form a prefix of the batch.
        longest_first = np.argsort(-lengths)
        samples = self._walk(symbol_buffer, offsets[longest_first])[
            np.argsort(longest_first)
        ]
        return from_byte_buffers(
            HEX_DIGITS[samples].ravel(), np.arange(len(texts) + 1) * self.samples
        ).cast(pa.string())

    def _walk(self, symbol_buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        samples_per_walk = self.bands_per_walk * self.samples_per_band
        samples = np.zeros((self.samples, len(offsets)), np.uint8)
        sampler = _ReservoirSampler(len(samples), self.seed)
        rng = np.random.PCG64(self.seed)
        pointers = np.repeat(offsets, self.walks)
        walk_offsets = np.tile(np.arange(self.walks) * SYMBOLS, len(offsets))

        step = 0
        while len(active_walks := np.flatnonzero(symbol_buffer[pointers] != END)):
            num_active = active_walks[-1] // self.walks + 1
            pointers = pointers[: num_active * self.walks]
            walk_offsets = walk_offsets[: num_active * self.walks]
            random_words = rng.random_raw(
                STEPS_PER_BATCH * self.walks * SYMBOLS // 64
            ).astype("<u8")
            random_bits = np.unpackbits(random_words.view(np.uint8)).reshape(
                STEPS_PER_BATCH, -1
            )
            random_bits[:, END::SYMBOLS] = 0
            for advance_bits in random_bits:
                symbols = symbol_buffer.take(pointers)
                for sample_idx, digit_lookup in sampler.replaced_at(step):
                    emitted = symbols[sample_idx // samples_per_walk :: self.walks]
                    np.copyto(
                        samples[sample_idx, :num_active],
                        digit_lookup.take(emitted),
                        where=emitted != END,
                    )
                pointers += advance_bits.take(walk_offsets + symbols)
                step += 1
        return samples.T


class _ReservoirSampler:
    """Reservoirs of one step each. Step s replaces a sample with probability 1 / (s + 1); all texts share the draws."""

    def __init__(self, count: int, seed: int):
        self._seed = seed
        self._due = defaultdict(list, {0: list(range(count))})

    def replaced_at(self, step: int) -> list[tuple[int, np.ndarray]]:
        """Return the index and symbol-to-digit lookup table of each sample replaced at this step."""
        replacements = []
        for sample_idx in self._due.pop(step, ()):
            key = splitmix64(
                splitmix64(np.array([self._seed])) + np.uint64(step << 16 | sample_idx)
            )
            draws = splitmix64(key + np.arange(SYMBOLS, dtype=np.uint64))
            self._due[((step + 1) << 64) // (int(draws[END]) + 1)].append(sample_idx)
            replacements.append((sample_idx, (draws % 16).astype(np.uint8)))
        return replacements
