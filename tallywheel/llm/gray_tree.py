"""The in-memory levels of the Gray-order index: a tree over one page of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
# Maximum (query, node) pairs evaluated per batch. Bounds memory use without dropping any pairs.
MAX_FRONTIER_SIZE = 1 << 15


class GrayTree:
    """Search tree built bottom-up by grouping adjacent fingerprints until a single root remains.

    Each node stores the mask and pattern of the bits shared by all fingerprints in its subtree, with the bits already
    covered by an ancestor masked out. Each bit is therefore covered exactly once on a root-to-leaf path, and the
    distance accumulated down to a node is a lower bound for its whole subtree.
    """

    def __init__(self, fingerprints: np.ndarray):
        patterns = [fingerprints]
        masks = [~np.zeros_like(fingerprints)]
        set_in_any = fingerprints
        while len(patterns[-1]) > 1:
            group_starts = np.arange(0, len(patterns[-1]), FAN_OUT)
            set_in_all = np.bitwise_and.reduceat(patterns[-1], group_starts)
            set_in_any = np.bitwise_or.reduceat(set_in_any, group_starts)
            shared_mask = ~(set_in_all ^ set_in_any)
            masks[-1] = masks[-1] & ~np.repeat(shared_mask, FAN_OUT)[: len(masks[-1])]
            patterns.append(set_in_all)
            masks.append(shared_mask)
        self._patterns, self._masks = patterns, masks

    def search(
        self, queries: np.ndarray, max_distance: int, exact_mask: np.uint64
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, fingerprint) indices that are within ``max_distance`` and agree on ``exact_mask``."""
        all_query_ids = np.arange(len(queries))
        stack = [
            (
                len(self._masks) - 1,
                all_query_ids,
                np.zeros_like(all_query_ids),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            level, query_ids, nodes, distances = stack.pop()
            diff_bits = (
                queries[query_ids] ^ self._patterns[level][nodes]
            ) & self._masks[level][nodes]
            distances = distances + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distances <= max_distance) & (diff_bits & exact_mask == 0)
            )
            if level == 0:
                yield query_ids[matches], nodes[matches]
                continue
            children = (nodes[matches, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            in_bounds = children < len(self._masks[level - 1])
            parents = np.repeat(matches, FAN_OUT)[in_bounds]
            children = children[in_bounds]
            for start in range(0, len(children), MAX_FRONTIER_SIZE):
                batch = parents[start : start + MAX_FRONTIER_SIZE]
                stack.append(
                    (
                        level - 1,
                        query_ids[batch],
                        children[start : start + MAX_FRONTIER_SIZE],
                        distances[batch],
                    )
                )


def find_spanning_edges(
    page: np.ndarray,
    other_page: np.ndarray | None,
    max_distance: int,
    exact_mask: np.uint64,
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges spanning the connected components of near-duplicate pairs within a page or between two pages.

    The result has at most one edge per fingerprint, regardless of the number of pairs.
    """
    queries, vertices = (
        (page, page)
        if other_page is None
        else (other_page, np.concatenate([page, other_page]))
    )
    roots = np.arange(len(vertices))
    for query_ids, match_ids in GrayTree(page).search(
        queries, max_distance, exact_mask
    ):
        _union_sets(roots, query_ids + len(vertices) - len(queries), match_ids)
    non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
    return vertices[roots[non_roots]], vertices[non_roots]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every element points to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
