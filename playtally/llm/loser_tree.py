"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs, buffering one item per run. Items must not be None.

    Each internal node stores the run that lost the comparison at that node. After an item is emitted, only the
    path from its leaf to the root is replayed, so each item costs one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def has_smaller_head(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if has_smaller_head(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
