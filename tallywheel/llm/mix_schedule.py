"""Sampling schedule that assigns a source block to each slot of a data mixture.

The schedule is determined by the seed and a few values per source, so tasks can compute any range of it
independently and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallywheel.llm.arrays import indices_within_segments, splitmix64

SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, block_tokens long"
)
SHARDS_PER_RUN = 16
FEISTEL_ROUNDS = 4


def allocate_capped_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` times its size and reallocating the excess."""
    targets = [0.0] * len(sizes)
    # Sources reach their caps in ascending order of size-to-weight ratio.
    sources = sorted(
        (source for source, weight in enumerate(weights) if weight),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weights = np.cumsum([weights[source] for source in reversed(sources)])[
        ::-1
    ].tolist()
    for source, remaining_weight in zip(sources, remaining_weights):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            float(max_epochs * sizes[source]),
        )
        budget -= targets[source]
    return targets


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    The full permutation is never materialized.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ splitmix64(right ^ key) & mask
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class SamplingSchedule:
    """Schedule for sampling ``tokens[i]`` tokens from each source ``i`` of ``sizes[i]`` tokens.

    A source's blocks are reshuffled every epoch, with the trailing partial block always last.
    The final sampled block is truncated so that each source contributes exactly its target token count.
    """

    sizes: np.ndarray
    tokens: np.ndarray
    block_size: int
    blocks_per_shard: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_size)

    @property
    def quotas(self) -> np.ndarray:
        """Number of blocks to sample from each source."""
        epochs, remainder = np.divmod(self.tokens, np.maximum(self.sizes, 1))
        return epochs * self.blocks + -(-remainder // self.block_size)

    @property
    def shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.blocks_per_shard)

    @property
    def runs(self) -> int:
        """Number of runs (shard ranges). Each gets a proportional share of every quota, so runs are independent."""
        return math.ceil(self.shards / SHARDS_PER_RUN)

    def slots(self, run: int) -> pa.RecordBatch:
        """Return the slot assignments for one run as a batch matching ``SLOT_SCHEMA``."""
        shards = range(
            run * SHARDS_PER_RUN, min((run + 1) * SHARDS_PER_RUN, self.shards)
        )
        sampled, target = (
            self.quotas * shard // self.shards for shard in (shards.start, shards.stop)
        )
        rng = np.random.default_rng([self.seed, run])
        columns = []
        for shard in shards:
            size = int((target - sampled).sum()) // (shards.stop - shard)
            counts = _sample_capped_multinomial(rng, size, target - sampled)
            sources = np.repeat(np.arange(len(counts)), counts)
            sample_indices = sampled[sources] + indices_within_segments(counts)
            columns.append(
                (np.full(size, shard), rng.permutation(size), sources, sample_indices)
            )
            sampled = sampled + counts
        shard_ids, slots, sources, sample_indices = map(np.concatenate, zip(*columns))
        assignments = {"shard": shard_ids, "slot": slots, "source_no": sources}
        return pa.record_batch(assignments | self._resolve(sources, sample_indices))

    def _resolve(
        self, sources: np.ndarray, sample_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(sample_indices, self.blocks[sources])
        remaining_tokens = (
            np.minimum(sizes, self.tokens[sources] - epochs * sizes)
            - positions * self.block_size
        )
        keys = splitmix64(
            splitmix64(splitmix64(np.array([self.seed])) ^ splitmix64(sources))
            ^ splitmix64(epochs)
        )
        blocks = positions.copy()
        is_full = positions < sizes // self.block_size
        blocks[is_full] = permute_indices(
            positions[is_full], sizes[is_full] // self.block_size, keys[is_full]
        )
        return {
            "epoch": epochs,
            "block": blocks,
            "block_tokens": np.minimum(remaining_tokens, self.block_size),
        }


def _sample_capped_multinomial(
    rng: np.random.Generator, size: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to the remaining quotas, resampling any draws that exceed a quota."""
    counts = np.zeros_like(remaining)
    while shortfall := size - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(shortfall, capacity / capacity.sum()), capacity
        )
    return counts
