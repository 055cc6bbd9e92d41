"""A hierarchical index for Hamming-distance self-joins on 64-bit codes sorted in Gray order.

See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (EDBT 2015). Adjacent codes in Gray order share most of their leading bits. Each node
stores the bits common to its descendants, so the distance between two nodes is a lower bound on
the distance between any pair of their descendants.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)
_FAN_OUT = 4
_PAIRS_PER_BATCH = 1 << 14


class IndexLevel(NamedTuple):
    """One level of the index: each node's mask of fixed bits and the values of those bits."""

    mask: np.ndarray
    pattern: np.ndarray

    @classmethod
    def of_codes(cls, codes: np.ndarray) -> IndexLevel:
        """Build the leaf level, where every bit is fixed."""
        return cls(np.full(len(codes), ALL_BITS), codes)

    def parents(self, fan_out: int) -> IndexLevel:
        """Build the parent level from the bits shared by each group of ``fan_out`` nodes."""
        group_starts = np.arange(0, len(self.mask), fan_out)
        ones = np.bitwise_and.reduceat(self.mask & self.pattern, group_starts)
        zeros = np.bitwise_and.reduceat(self.mask & ~self.pattern, group_starts)
        return IndexLevel(ones | zeros, ones)


def find_candidate_pairs(
    leaves: IndexLevel, max_distance: int, equal_bits: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf index pairs (``left < right``) that may be within ``max_distance``.

    Pairs that differ in any bit of the ``equal_bits`` mask are excluded. Traversal is depth-first,
    so memory use stays bounded regardless of the number of pairs.
    """
    levels = [leaves]
    while len(levels[-1].mask) > 1:
        levels.append(levels[-1].parents(_FAN_OUT))
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    root = np.zeros(1, dtype=np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, left, right = stack.pop()
        if height == 0:
            yield left[left < right], right[left < right]
            continue
        mask, pattern = levels[height - 1]
        left = (left[:, None] * _FAN_OUT + left_child).ravel()
        right = (right[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (left <= right) & (right < len(mask))
        left, right = left[is_valid], right[is_valid]
        diff_bits = (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= diff_bits & np.uint64(equal_bits) == 0
        left = left[is_candidate]
        right = right[is_candidate]
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((height - 1, left[batch_slice], right[batch_slice]))


def find_component_roots(
    codes: np.ndarray, max_distance: int, equal_bits: int = 0
) -> np.ndarray:
    """Return the smallest index in each code's connected component of the similarity graph."""
    roots = np.arange(len(codes))
    for left, right in find_candidate_pairs(
        IndexLevel.of_codes(codes), max_distance, equal_bits
    ):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
