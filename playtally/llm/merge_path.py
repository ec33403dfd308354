"""Merge-path partitioning (Odeh et al., 2012) for aligning two tokenizations of the same bytes.

Merging the two lists of end offsets traces a path through the grid of A and B tokens. A binary search along a
diagonal locates the path after any number of steps, without running the merge. The path can therefore be split
into equal-work partitions, regardless of text or token length, and all partitions are merged in lockstep.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEPS_PER_PIECE = 64


class TokenOverlaps(NamedTuple):
    """Indices of overlapping A and B tokens, in order. ``closes`` marks pairs that end together, ending a group."""

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray


def find_diagonal_intersections(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Return how many A offsets the merge has consumed at each diagonal (step count). Ties consume A first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_consumed = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[is_consumed]], high[active[~is_consumed]] = (
            mid[is_consumed] + 1,
            mid[~is_consumed],
        )
    return low


def find_token_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = STEPS_PER_PIECE
) -> TokenOverlaps:
    """Find overlapping token pairs. Both offset arrays must be strictly increasing and end at the same offset."""
    num_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, num_steps, partition_size)
    a_cursors = find_diagonal_intersections(a_ends, b_ends, diagonals)
    a_ends, b_ends = (
        np.append(ends, np.iinfo(np.int64).max) for ends in (a_ends, b_ends)
    )

    a_indices, is_tie = (
        np.empty((partition_size, len(diagonals)), dtype) for dtype in (np.int32, bool)
    )
    for step in range(partition_size):
        a_end = a_ends.take(a_cursors, mode="clip")
        b_end = b_ends.take(diagonals + step - a_cursors, mode="clip")
        a_indices[step], is_tie[step] = a_cursors, a_end == b_end
        a_cursors += a_end <= b_end

    # Concatenate first, since groups and ties can span partitions. Skip a tie's second step: its tokens don't overlap.
    a_indices = a_indices.T.ravel()[:num_steps]
    is_tie = is_tie.T.ravel()[:num_steps]
    overlap_steps = np.flatnonzero(~np.roll(is_tie, 1))
    a_overlapping = a_indices[overlap_steps]
    return TokenOverlaps(
        a_overlapping, overlap_steps - a_overlapping, is_tie[overlap_steps]
    )
