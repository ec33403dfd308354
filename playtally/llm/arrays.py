"""Vectorized NumPy and Arrow helpers for processing strings and ragged arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 finalizer: two (shift, multiplier) rounds followed by a final shift.
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_MIX_LAST_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed unsigned 64-bit values. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _MIX_ROUNDS:
        mixed = (mixed ^ (mixed >> shift)) * np.uint64(multiplier)
    return mixed ^ (mixed >> _MIX_LAST_SHIFT)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. Empty segments sum to zero."""
    non_empty = np.flatnonzero(lengths)
    non_empty_sums = np.add.reduceat(values, lengths_to_offsets(lengths)[non_empty])
    sums = np.zeros(len(lengths), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices of similar total size, each exceeding ``limit`` by at most one row."""
    offsets = lengths_to_offsets(sizes)
    num_chunks = max(1, -(-int(offsets[-1]) // limit))
    split_points = np.searchsorted(
        offsets, np.arange(num_chunks) * (offsets[-1] / num_chunks)
    )
    return (
        slice(*bounds)
        for bounds in pairwise(np.unique([*split_points, len(sizes)]).tolist())
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``texts_to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def add_affixes(words: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(text, words.type) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix_scalar, words, suffix_scalar, separator)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and per-text counts (0 for null)."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches by an integer column, yielding ``(key, batches)``. The input must be sorted by that column."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts, counts = np.unique(
                batch[column].to_numpy(), return_index=True, return_counts=True
            )
            for key, start, count in zip(
                keys.tolist(), starts.tolist(), counts.tolist()
            ):
                yield key, batch.slice(start, count)

    for key, group in groupby(split_by_key(), lambda item: item[0]):
        yield key, (batch for _, batch in group)
