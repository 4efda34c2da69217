"""Exact Hamming distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are close in Gray order share most of their leading bits, so a run of them can be summarized by a
mask and a pattern and pruned as a whole (Tang et al., "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce", 2015). Spark sorts the fingerprints and splits them into pages, which form
the top level of the index; ``gray_tree`` builds the levels within a page.

With a single sort order, each page would have to be compared with thousands of others. Instead, the bits are split
into blocks, some of which must match exactly between near duplicates, and each combination of such blocks gets a
permutation with those blocks as its prefix. Two pages are then compared only when a run of equal prefixes spans both.
A run that spans many pages is compared one page pair at a time, which distributes the work across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.llm.gray_tree import find_spanning_edges
from tallywheel.operators.frames import explode_rows
from tallywheel.session import materialize_as_table

# A page is keyed by its permutation's prefix mask (exact) and its first fingerprint (page).
PAGE_SCHEMA = "exact long, page long, ends array<long>, mask long, pattern long, fingerprints array<long>"


@dataclass(frozen=True)
class GrayIndex:
    """Index that connects fingerprints within a Hamming distance of ``max_distance``.

    The other settings affect performance only. More ``exact_blocks`` mean shorter runs but more permutations: at
    distance 4, one block gives 5 permutations with a 13-bit prefix, and two give 15 with a 21-bit prefix.
    """

    max_distance: int
    exact_blocks: int = 2
    page_size: int = 32_768

    def __post_init__(self):
        if (
            self.max_distance < 0
            or self.exact_blocks < 1
            or self.max_distance + self.exact_blocks > 64
        ):
            raise ValueError(
                "The distance must not be negative, and must leave one exact block or more in 64 bits."
            )

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return ``left``/``right`` edges with the same connected components as the near-duplicate pairs.

        The ``fingerprint`` column must contain distinct longs.
        """
        pages_df = materialize_as_table(self._pages(fingerprints_df))
        left_df = pages_df.select("exact", "page", "fingerprints")
        right_df = left_df.toDF("exact", "other_page", "others")
        pairs_df = (
            self._meetings(pages_df)
            .join(left_df, ["exact", "page"])
            .join(right_df, ["exact", "other_page"])
        )
        search_df = left_df.unionByName(pairs_df, allowMissingColumns=True).select(
            "exact", "fingerprints", "others"
        )
        return search_df.mapInArrow(
            partial(_search_pages, self.max_distance), "left long, right long"
        )

    def _pages(self, fingerprints_df: DataFrame) -> DataFrame:
        num_blocks = self.max_distance + self.exact_blocks
        blocks = [
            range(64 * block // num_blocks, 64 * (block + 1) // num_blocks)
            for block in range(num_blocks)
        ]
        permutations = (
            {
                "exact": _signed_long_literal(
                    sum(1 << bit for block in prefix for bit in block)
                ),
                "rank": _permute_bit_blocks(
                    F.col("fingerprint"),
                    [*prefix, *(b for b in blocks if b not in prefix)],
                ),
            }
            for prefix in combinations(blocks, self.exact_blocks)
        )
        ranked_df = fingerprints_df.select("fingerprint", explode_rows(permutations))
        # Decode the Gray code: each bit of the rank is the prefix XOR of the code, starting at its highest bit.
        for shift in (1, 2, 4, 8, 16, 32):
            ranked_df = ranked_df.withColumn(
                "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
            )
        sorted_df = ranked_df.repartitionByRange("exact", "rank").sortWithinPartitions(
            "exact", "rank"
        )
        return sorted_df.mapInArrow(
            partial(_split_into_pages, self.page_size), PAGE_SCHEMA
        )

    def _meetings(self, pages_df: DataFrame) -> DataFrame:
        """Return page pairs that share a prefix, pruning those whose masked patterns are over ``max_distance`` apart."""
        bounds_df = pages_df.select(
            "exact", F.explode("ends").alias("run"), "page", "mask", "pattern"
        )
        pairs_df = bounds_df.join(
            bounds_df.toDF("exact", "run", "other_page", "other_mask", "other_pattern"),
            ["exact", "run"],
        )
        is_candidate = (
            F.expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
            <= self.max_distance
        )
        return (
            pairs_df.filter("page < other_page")
            .filter(is_candidate)
            .select("exact", "page", "other_page")
        )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _permute_bit_blocks(fingerprint: Column, blocks: list[range]) -> Column:
    """Rearrange the fingerprint's bit blocks into the given order, most significant first."""
    result = _signed_long_literal(0)
    for block in blocks:
        bits = F.shiftrightunsigned(fingerprint, block.start).bitwiseAND(
            _signed_long_literal((1 << len(block)) - 1)
        )
        result = F.shiftleft(result, len(block)).bitwiseOR(bits)
    return result


def _split_into_pages(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for exact_mask, runs in groupby(_iter_runs_by_permutation(batches), itemgetter(0)):
        buffer = np.empty(0, np.int64)
        for _, run in runs:
            buffer = np.concatenate([buffer, run])
            while len(buffer) > page_size:
                yield _build_page(exact_mask, buffer[:page_size])
                buffer = buffer[page_size:]
        yield _build_page(exact_mask, buffer)


def _iter_runs_by_permutation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        exact_masks, offsets = np.unique(batch["exact"].to_numpy(), return_index=True)
        yield from zip(
            exact_masks.tolist(), np.split(batch["fingerprint"].to_numpy(), offsets[1:])
        )


def _build_page(exact_mask: int, fingerprints: np.ndarray) -> pa.RecordBatch:
    set_in_all = np.bitwise_and.reduce(fingerprints)
    set_in_any = np.bitwise_or.reduce(fingerprints)
    row = {
        "exact": exact_mask,
        "page": fingerprints[0],
        "ends": np.unique(fingerprints[[0, -1]] & exact_mask),
        "mask": ~(set_in_all ^ set_in_any),
        "pattern": set_in_all,
        "fingerprints": fingerprints,
    }
    return pa.RecordBatch.from_pylist([row])


def _search_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for exact_mask, *pages in zip(
            batch["exact"].to_numpy().view(np.uint64),
            batch["fingerprints"],
            batch["others"],
        ):
            page, other_page = (
                p.values.to_numpy().view(np.uint64) if p.is_valid else None
                for p in pages
            )
            left, right = find_spanning_edges(
                page, other_page, max_distance, exact_mask
            )
            yield pa.record_batch(
                {"left": left.view(np.int64), "right": right.view(np.int64)}
            )
