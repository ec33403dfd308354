"""Dictionary-encode documents into blocks of word ids, with a separate dictionary per block.

No global vocabulary has to be built in advance or fit in memory, and even a word that makes up a third of the
corpus takes only one entry per block. Each dictionary is hash-partitioned by word, so that contiguous
segments can be sent to the matching partition of the corpus vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import (
    byte_lengths,
    texts_to_buffers,
    lengths_to_offsets,
    ranges,
    mix64,
    segment_sums,
    split_by_size,
    split_words,
    add_affixes,
)
from playtally.llm.hmm import sequence_indices, batch_sizes_per_step

NUM_SHAPES = 2**14
END_SHAPE = 0
BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary, shapes array<short>, "
    "dictionary array<struct<part: long, words: string, counts: array<int>>>"
)
_BLOCK_BYTES = 8 * 2**20
_DICTIONARY_TYPE = pa.list_(
    pa.struct(
        {"part": pa.int64(), "words": pa.string(), "counts": pa.list_(pa.int32())}
    )
)


def word_shapes(words: pa.Array) -> pa.Array:
    """Hash each word's length and first and last two bytes into a shape class. The empty word is the end token.

    This distinguishes short words, which are the most frequent, and groups long ones by their affixes.
    """
    data, offsets = texts_to_buffers(words)
    padded = np.append(data, np.uint8(0))
    starts = offsets[:-1]
    ends = offsets[1:]
    shape_keys = np.minimum(ends - starts, 5)
    for byte_idx in (
        starts,
        np.minimum(starts + 1, ends - 1),
        np.maximum(ends - 2, starts),
        ends - 1,
    ):
        shape_keys = shape_keys * 256 + padded[byte_idx]
    return pa.array(
        np.where(
            ends > starts, 1 + mix64(shape_keys) % (NUM_SHAPES - 1), END_SHAPE
        ).astype(np.int16)
    )


def encode_blocks(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Encode batches of ``doc_id``, ``held_out`` and ``text`` as rows of ``BLOCK_SCHEMA``."""
    for batch in batches:
        for rows in split_by_size(byte_lengths(batch["text"]), _BLOCK_BYTES):
            yield _encode_block(batch[rows], parts)


class TokenBlock(NamedTuple):
    """A decoded block: ``tokens`` holds interleaved dictionary indices, and ``document`` each token's document index."""

    held_out: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray
    tokens: np.ndarray
    document: np.ndarray

    @classmethod
    def decode(cls, batch: pa.RecordBatch, row: int) -> TokenBlock:
        held_out, lengths, shapes = (
            batch[name][row].values.to_numpy(zero_copy_only=False)
            for name in cls._fields[:3]
        )
        byte_planes = pa.decompress(
            batch["tokens"][row].as_buffer(), 4 * lengths.sum(), "zstd"
        )
        tokens = np.stack(
            np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1
        ).view("<i4")[:, 0]
        return cls(
            held_out,
            lengths,
            shapes.astype(np.intp),
            tokens,
            sequence_indices(batch_sizes_per_step(lengths)),
        )

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.document, token_values)


def _encode_block(documents: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    words, word_counts = split_words(documents["text"])
    encoded = words.dictionary_encode()
    dictionary = pa.concat_arrays([encoded.dictionary, pa.array([""], words.type)])
    partition_ids = _parts(dictionary, parts)
    partition_order = np.argsort(partition_ids, kind="stable")
    dictionary, id_mapping = dictionary.take(partition_order), np.argsort(
        partition_order
    ).astype("<i4")
    tokens = id_mapping[
        np.insert(
            encoded.indices.to_numpy(), np.cumsum(word_counts), len(dictionary) - 1
        )
    ]

    lengths = word_counts + 1
    is_training = np.repeat(
        ~documents["held_out"].to_numpy(zero_copy_only=False), lengths
    )
    counts = np.bincount(tokens[is_training], minlength=len(dictionary)).astype(
        np.int32
    )
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = batch_sizes_per_step(lengths)
    tokens = tokens[
        lengths_to_offsets(lengths)[longest_first][sequence_indices(batch_sizes)]
        + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    ]

    word_bytes, offsets = texts_to_buffers(add_affixes(dictionary, "", " "))
    nonempty_partitions, partition_starts = np.unique(
        partition_ids[partition_order], return_index=True
    )
    segments = [
        {
            "part": partition_id,
            "words": word_bytes[offsets[start] : offsets[end] - 1].tobytes(),
            "counts": counts[start:end],
        }
        for partition_id, (start, end) in zip(
            nonempty_partitions.tolist(), pairwise([*partition_starts, len(dictionary)])
        )
    ]
    columns = {
        "doc_ids": documents["doc_id"].take(longest_first),
        "held_out": documents["held_out"].take(longest_first),
        "lengths": pa.array(lengths[longest_first]),
    }
    # Byte stream split: integers compress better when their bytes are grouped by position.
    byte_planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch(
        {
            **{name: _wrap_in_list_array(values) for name, values in columns.items()},
            "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
            "shapes": _wrap_in_list_array(word_shapes(dictionary)),
            "dictionary": pa.array([segments], _DICTIONARY_TYPE),
        }
    )


def _parts(words: pa.Array, parts: int) -> np.ndarray:
    data, offsets = texts_to_buffers(words)
    lengths = np.diff(offsets)
    multipliers = mix64(np.arange(1, lengths.max() + 1))
    return (
        mix64(segment_sums(multipliers[ranges(0, lengths)] * data, lengths)) % parts
    ).astype(np.int64)


def _wrap_in_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
