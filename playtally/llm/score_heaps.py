"""Batched top-k selection over many score ranges."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, ranges


class TopKHeaps:
    """One heap per score window ``low <= score <= high``, holding its top ``size`` scores. Smaller ids win ties.

    Consecutive windows may belong to the same query and share its scores. ``windows_per_query`` gives each query's
    window count, which must be at least one. Results don't depend on insertion order, so heaps built on separate
    partitions of the candidates can be merged by taking the top k of their entries.
    """

    def __init__(
        self,
        low: np.ndarray,
        high: np.ndarray,
        size: int,
        windows_per_query: np.ndarray | None = None,
    ) -> None:
        self._floor = low.copy()
        self._high = high
        self._size = size
        self._offsets = (
            np.arange(len(low) + 1)
            if windows_per_query is None
            else lengths_to_offsets(windows_per_query)
        )
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in low]

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update the heaps from a score matrix with one row per query and one column per candidate id.

        Each row is prefiltered once against the overall bounds of its windows. Only each window's top k entries are
        then pushed, and only if they score at least the heap's minimum when it is full.
        """
        counts = self._offsets[query_indices + 1] - self._offsets[query_indices]
        windows = ranges(self._offsets[query_indices], counts)
        starts = lengths_to_offsets(counts)[:-1]
        low = self._floor[windows]
        high = self._high[windows]
        row_low = np.minimum.reduceat(low, starts)[:, None]
        row_high = np.maximum.reduceat(high, starts)[:, None]
        rows, columns = np.divmod(
            np.flatnonzero(is_eligible & (scores >= row_low) & (scores <= row_high)),
            len(ids),
        )

        slots = ranges(starts[rows], counts[rows])
        hit_scores, hit_ids = (
            np.repeat(values, counts[rows])
            for values in (scores[rows, columns], ids[columns])
        )
        in_window = (hit_scores >= low[slots]) & (hit_scores <= high[slots])
        slots = slots[in_window]
        hit_scores = hit_scores[in_window]
        hit_ids = hit_ids[in_window]
        top_k = np.lexsort((hit_ids, ~hit_scores, slots))[
            ranges(0, np.bincount(slots)) < self._size
        ]
        for window, score, hit_id in zip(
            windows[slots[top_k]].tolist(),
            hit_scores[top_k].tolist(),
            hit_ids[top_k].tolist(),
        ):
            heap = self._heaps[window]
            (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                heap, (score, -hit_id)
            )
            if len(heap) == self._size:
                self._floor[window] = heap[0][0]

    def entries(self) -> Iterator[tuple[int, int, int]]:
        """Iterate over all heap entries as ``(window, id, score)`` tuples."""
        return (
            (window, -negated_id, score)
            for window, heap in enumerate(self._heaps)
            for score, negated_id in heap
        )
