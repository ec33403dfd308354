"""Align two tokenizations of a batch of texts by grouping tokens at their shared token boundaries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.arrays import (
    byte_lengths,
    texts_to_buffers,
    lengths_to_offsets,
    ranges,
    segment_sums,
    split_by_size,
    buffers_to_texts,
    add_affixes,
)
from playtally.llm.merge_path import find_token_overlaps
from playtally.llm.tokenizing import PiecewiseEncoder

ID_BITS = 24
_CODE_DTYPE = np.dtype("<u4")
_LONG_GROUP_THRESHOLD = 16
_BYTES_AT_ONCE = 2**21
_GROUPS_AT_ONCE = 2**18


class TokenBatch(NamedTuple):
    """Tokens of a batch of texts, delimited by ``offsets``. Each code is ``2 * id``, plus 1 if it ends a group."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpacked(cls, column: pa.Array) -> TokenBatch:
        data, offsets = texts_to_buffers(column)
        return cls(data.view(_CODE_DTYPE), offsets // _CODE_DTYPE.itemsize)

    def packed(self) -> pa.Array:
        """Serialize each text's codes as little-endian unsigned 32-bit integers."""
        values = buffers_to_texts(
            self.codes.astype(_CODE_DTYPE, copy=False),
            self.offsets * _CODE_DTYPE.itemsize,
        )
        return values.view(pa.large_binary()).cast(pa.binary())

    @property
    def ids(self) -> np.ndarray:
        return self.codes >> 1

    def group_offsets(self) -> np.ndarray:
        return np.flatnonzero(np.append(True, (self.codes & 1).astype(bool)))

    def portions(self) -> Iterator[TokenBatch]:
        for start, end in pairwise(
            [
                0,
                *self.group_offsets()[_GROUPS_AT_ONCE:-1:_GROUPS_AT_ONCE],
                len(self.codes),
            ]
        ):
            yield TokenBatch(
                self.codes[start:end], self.offsets.clip(start, end) - start
            )

    def tallied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, the count for each entry, and the group offsets into both arrays.

        Ids are deduplicated within long groups (e.g. a line of dashes), whose links would otherwise not fit in memory.
        """
        ids = self.ids
        offsets = self.group_offsets()
        counts = np.ones(len(self.codes), np.int64)
        sizes = np.diff(offsets)
        if not len(long_groups := np.flatnonzero(sizes > _LONG_GROUP_THRESHOLD)):
            return ids, counts, offsets
        positions = ranges(offsets[long_groups], sizes[long_groups])
        keys = np.repeat(long_groups, sizes[long_groups]) << ID_BITS | ids[positions]
        _, first_indices, key_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        counts[positions] = 0
        counts[positions[first_indices]] = key_counts
        return (
            ids[counts > 0],
            counts[counts > 0],
            lengths_to_offsets(counts > 0)[offsets],
        )


class TokenLinks(NamedTuple):
    """Links per text, delimited by ``offsets``: id pairs packed as ``a << ID_BITS | b``, with counts in ``copies``."""

    pairs: np.ndarray
    copies: np.ndarray
    offsets: np.ndarray


class AlignedTokens(NamedTuple):
    a: TokenBatch
    b: TokenBatch

    @classmethod
    def unpacked(cls, rows: pa.RecordBatch) -> AlignedTokens:
        return cls(
            TokenBatch.unpacked(rows["a_tokens"]), TokenBatch.unpacked(rows["b_tokens"])
        )

    def first_groups(self) -> np.ndarray:
        """Return the offset of each text in the batch's sequence of groups."""
        return np.searchsorted(self.a.group_offsets(), self.a.offsets)

    def portions(self) -> Iterator[AlignedTokens]:
        """Split the batch into chunks of at most ``_GROUPS_AT_ONCE`` groups, each keeping an entry for every text."""
        return map(AlignedTokens, self.a.portions(), self.b.portions())

    def links(self) -> TokenLinks:
        """Return the Cartesian product of the A and B tokens within each group."""
        (a_ids, a_counts, a_offsets), (b_ids, b_counts, b_offsets) = (
            self.a.tallied(),
            self.b.tallied(),
        )
        a_sizes = np.diff(a_offsets)
        b_sizes = np.diff(b_offsets)
        group_idx = np.repeat(np.arange(len(a_sizes)), a_sizes)
        fanout = b_sizes[group_idx]
        a_idx = np.repeat(np.arange(len(a_ids)), fanout)
        b_idx = ranges(b_offsets[group_idx], fanout)
        pairs = a_ids.astype(np.int64)[a_idx] << ID_BITS | b_ids[b_idx]
        return TokenLinks(
            pairs,
            a_counts[a_idx] * b_counts[b_idx],
            lengths_to_offsets(a_sizes * b_sizes)[self.first_groups()],
        )


class TokenAligner:
    """Encodes each text, prefixed with a space, with both tokenizers and aligns the tokens into groups."""

    def __init__(self, a: PiecewiseEncoder, b: PiecewiseEncoder) -> None:
        self._sides = [(encoder, encoder.spellings()) for encoder in (a, b)]

    def group(self, texts: pa.Array) -> AlignedTokens:
        """Tokenize and align the texts.

        A text gets no tokens if it is null, empty, or does not round-trip through both tokenizers.
        Long texts are processed in chunks, split at token boundaries that both tokenizers are guaranteed to share.
        """
        prefixed = add_affixes(
            _null_unless(byte_lengths(texts) > 0, texts).cast(pa.large_string()),
            " ",
            "",
        )
        data, offsets = texts_to_buffers(prefixed)
        a_ends, b_ends = (
            set(encoder.word_ends(data, _BYTES_AT_ONCE // 8))
            for encoder, _ in self._sides
        )
        split_points = np.unique([*offsets, *a_ends & b_ends])
        chunks = buffers_to_texts(data, split_points)
        chunks_per_text = np.diff(np.searchsorted(split_points, offsets))
        parts = [
            self._group_stretches(chunks[rows])
            for rows in split_by_size(np.diff(split_points), _BYTES_AT_ONCE)
        ]
        return AlignedTokens(
            *(
                _concat_chunks([part[side] for part in parts], chunks_per_text)
                for side in (0, 1)
            )
        )

    def _group_stretches(self, chunks: pa.Array) -> AlignedTokens:
        encoded = []
        is_lossless = np.ones(len(chunks), bool)
        for encoder, id_to_bytes in self._sides:
            ids, offsets = encoder.encode(chunks)
            data, ends = texts_to_buffers(id_to_bytes.take(ids))
            is_lossless &= pc.equal(
                buffers_to_texts(data, ends[offsets]), chunks
            ).to_numpy(zero_copy_only=False)
            encoded.append((TokenBatch(ids << 1, offsets), ends[1:]))
        if not is_lossless.all():
            return self._group_stretches(
                _null_unless(is_lossless, chunks).fill_null("")
            )

        # Both tokenizations share a boundary at the end of every chunk, so all chunks can be merged in one pass.
        (a, a_ends), (b, b_ends) = encoded
        overlaps = find_token_overlaps(a_ends, b_ends)
        group_ends = np.flatnonzero(overlaps.closes)
        a.codes[overlaps.a[group_ends]] += 1
        b.codes[overlaps.b[group_ends]] += 1
        return AlignedTokens(a, b)


class AlignmentFormatter:
    """Formats groups as text. For example, ``1,2|7;3|8,9`` aligns A ids 1 and 2 with B id 7, then 3 with 8 and 9."""

    def __init__(self) -> None:
        self._written = pa.array([], pa.large_string())

    def write(self, aligned: AlignedTokens) -> pa.Array:
        joined = pc.binary_join_element_wise(
            *map(self._portion, aligned.portions()), pa.scalar("", pa.large_string())
        )
        return pc.ascii_rtrim(joined, ";").cast(pa.string())

    def _portion(self, aligned: AlignedTokens) -> pa.Array:
        a, b = aligned
        sizes = np.column_stack(
            [np.diff(a.group_offsets()), np.diff(b.group_offsets())]
        )
        is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
        entries = np.empty(len(is_b), np.uint32)
        entries[np.flatnonzero(~is_b)], entries[np.flatnonzero(is_b)] = (
            a.codes * 2,
            b.codes * 2 + 1,
        )

        uncached = range(len(self._written), int(entries.max(initial=0)) + 1)
        formatted = pa.array(
            [f"{entry // 4}{',,|;'[entry % 4]}" for entry in uncached],
            pa.large_string(),
        )
        self._written = pa.concat_arrays([self._written, formatted])
        data, offsets = texts_to_buffers(self._written.take(entries))
        return buffers_to_texts(data, offsets[a.offsets + b.offsets])


def _concat_chunks(parts: list[TokenBatch], chunks_per_text: np.ndarray) -> TokenBatch:
    """Concatenate the tokens of each text's chunks. A text gets no tokens if any of its chunks has none."""
    codes = np.concatenate([np.empty(0, _CODE_DTYPE), *(part.codes for part in parts)])
    counts = np.concatenate(
        [np.empty(0, np.int64), *(np.diff(part.offsets) for part in parts)]
    )
    tokens_per_text = segment_sums(counts, chunks_per_text)
    is_complete = segment_sums(counts == 0, chunks_per_text) == 0
    return TokenBatch(
        codes[np.repeat(is_complete, tokens_per_text)],
        lengths_to_offsets(tokens_per_text * is_complete),
    )


def _null_unless(condition: np.ndarray, texts: pa.Array) -> pa.Array:
    return texts.take(pa.array(np.arange(len(texts)), mask=~condition))
