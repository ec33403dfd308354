"""Locally consistent parsing by recompression (Jeż, 2015).

Identical passages are parsed into identical symbols, except near their boundaries. The initial symbols are words.
Each round replaces every run of one symbol with a new symbol (block compression), partitions the alphabet into
left and right sets, and replaces every adjacent left-right pair (pair compression). A symbol's ``name`` is a hash
of what it replaces, and its side comes from hashing that with the round number. Symbol hashes are therefore
consistent across tasks, and no dictionary has to be shared between rounds.

Each symbol also has a *context* (``reach_start:reach_end``), the span of words that determined its creation.
Wherever those words recur, so does the symbol. A window's *core* is a long symbol whose context lies inside the
window; identical windows have identical cores.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from playtally.llm.arrays import lengths_to_offsets, ranges, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_CORE_LENGTH_DIVISOR = 6


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of word hashes and each text's word count."""
    words = [
        (text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = np.array([len(text_words) for text_words in words], np.int64)
    return (
        np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, counts.sum()
        ),
        counts,
    )


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * _HASH_MULTIPLIER + right)


def hash_windows(words: np.ndarray, window: int) -> np.ndarray:
    """Hash each sliding window of ``window`` words by combining the hashes of two possibly overlapping halves."""
    hashes, length = words, 1
    while length < window:
        step = min(length, window - length)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        length = length + step
    return hashes


class Symbols(NamedTuple):
    """A sequence of symbols, each with a hash ``name``, word span ``start:end`` and context ``reach_start:reach_end``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray

    @classmethod
    def of_words(cls, words: np.ndarray) -> Symbols:
        offsets = np.arange(len(words) + 1, dtype=np.int32)
        return cls(words, offsets[:-1], offsets[1:], offsets[:-1], offsets[1:])

    def take(self, selection: np.ndarray) -> Symbols:
        return Symbols(*(column[selection] for column in self))

    def with_runs_named(self, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
        """Apply block compression, returning the next level and the indices of its new symbols.

        One adjacent word is usually enough context to confirm a run boundary. Otherwise, the context is extended
        to include that of the neighbouring symbol.
        """
        first, last = _segment_bounds(self.name[1:] != self.name[:-1])
        merged = self._merged(first, last)
        context_start = merged.start - 1
        context_end = merged.end + 1
        ambiguous = np.flatnonzero(words[context_start] == words[merged.end - 1])
        context_start[ambiguous] = np.append(-1, self.reach_start)[first[ambiguous]]
        ambiguous = np.flatnonzero(
            words.take(merged.end, mode="clip") == words[merged.start]
        )
        context_end[ambiguous] = np.append(self.reach_end, len(words) + 1)[
            last[ambiguous] + 1
        ]

        runs = np.flatnonzero(last > first)
        merged.name[runs] = hash_pairs(
            merged.name[runs], mix64(last[runs] - first[runs])
        )
        context = np.minimum(merged.reach_start, context_start), np.maximum(
            merged.reach_end, context_end
        )
        return Symbols(merged.name, merged.start, merged.end, *context), runs

    def with_pairs_named(self, round_no: int) -> tuple[Symbols, np.ndarray]:
        """Apply pair compression, returning the next level and the indices of its new symbols.

        An unpaired symbol's context includes the neighbour that it failed to pair with.
        """
        is_left = mix64(self.name + np.uint64(round_no)).view(np.int64) < 0
        first, last = _segment_bounds(~is_left[:-1] | is_left[1:])
        context_start = np.append(np.int32(-1), self.reach_start)[
            first + is_left[first]
        ]
        context_end = np.append(self.reach_end, self.end[-1] + 1)[last + is_left[last]]

        hashes = self.name[first]
        pairs = np.flatnonzero(last > first)
        hashes[pairs] = hash_pairs(hashes[pairs], self.name[last[pairs]])
        return (
            Symbols(
                hashes, self.start[first], self.end[last], context_start, context_end
            ),
            pairs,
        )

    def _merged(self, first: np.ndarray, last: np.ndarray) -> Symbols:
        context = self.reach_start[first], self.reach_end[last]
        return Symbols(self.name[first], self.start[first], self.end[last], *context)


class WindowCores(NamedTuple):
    """Core hashes, each with the start offsets of the ``first`` and ``last`` consecutive windows that share it."""

    name: np.ndarray
    first: np.ndarray
    last: np.ndarray


def iter_recompression_rounds(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the symbols created by each compression step, until no new symbol's context can fit in a window."""
    level = Symbols.of_words(words)
    for round_no in count(1):
        if not np.any(level.reach_end[1:] - level.reach_start[:-1] <= window):
            return
        level, new_indices = level.with_runs_named(words)
        yield level.take(new_indices)
        level, new_indices = level.with_pairs_named(round_no)
        yield level.take(new_indices)


def find_window_cores(
    words: np.ndarray, words_per_text: np.ndarray, window: int
) -> WindowCores:
    """Find the core of every sliding window in a batch of texts.

    Each window selects its longest symbol, with length capped at just over a sixth of the window, which is enough
    to be rare. Ties go to the shortest context, which the most subsequent windows can share, then to the last symbol.
    The texts are concatenated for parsing. This can't affect a core, which depends only on its own window.
    """
    window_starts = ranges(
        lengths_to_offsets(words_per_text)[:-1],
        np.maximum(words_per_text - window + 1, 0),
    )
    if not len(window_starts):
        return WindowCores(words[:0], window_starts, window_starts)
    candidates = [
        level.take(level.reach_end - level.reach_start <= window)
        for level in iter_recompression_rounds(words, window)
    ]
    symbols = Symbols(
        *map(np.concatenate, zip(Symbols.of_words(words[:0]), *candidates))
    )
    capped_lengths = np.minimum(
        symbols.end - symbols.start, window // _MIN_CORE_LENGTH_DIVISOR + 1
    )
    ranked = symbols.take(
        np.lexsort(
            (symbols.start, symbols.reach_start - symbols.reach_end, capped_lengths)
        )
    )
    ranks = np.arange(1, len(ranked.name) + 1)
    best_ranks = _max_over_covering_intervals(
        ranks, ranked.reach_end, ranked.reach_start + window, len(words) + window
    )[window_starts + window]

    # Inside a long run, no symbol's context fits in the window, so fall back to the window's first word.
    first, last = _segment_bounds(
        (best_ranks[1:] != best_ranks[:-1]) | (best_ranks[1:] == 0)
    )
    hashes = words[window_starts[first]]
    has_symbol = best_ranks[first] > 0
    hashes[has_symbol] = ranked.name[best_ranks[first][has_symbol] - 1]
    return WindowCores(hashes, window_starts[first], window_starts[last])


def _segment_bounds(is_boundary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each segment, given a mask of boundaries between adjacent items."""
    boundaries = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    return boundaries[:-1], boundaries[1:] - 1


def _max_over_covering_intervals(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, num_positions: int
) -> np.ndarray:
    """Return the maximum value among the intervals covering each position, or 0 if there are none.

    Uses a reverse sparse table: two power-of-two blocks cover each interval, and each block propagates its value
    down to its halves.
    """
    powers = np.log2(last - first + 1).astype(np.int8)
    maxima = np.zeros(num_positions, np.int64)
    for power in range(int(powers.max(initial=0)), -1, -1):
        block_size = 2**power
        indices = np.flatnonzero(powers == power)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, first[indices], values[indices])
        np.maximum.at(maxima, last[indices] - block_size + 1, values[indices])
    return maxima
