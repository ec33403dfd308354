"""Token store file format, with key lookups for Spark tasks and training processes.

A shard contains only little-endian token ids, with documents concatenated. The index is hash-partitioned by
key. Each partition is a file of perfect-hash pilots, followed by one ``INDEX_ENTRY_DTYPE`` record per key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from playtally.llm.arrays import byte_lengths, groups, lengths_to_offsets, split_by_size
from playtally.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    bucket_index,
    find_pilots,
    slot_index,
)
from playtally.llm.task_files import make_attempt_file_name, create_file, open_file
from playtally.llm.tokenizing import HuggingFaceEncoder

MANIFEST_FILE = "manifest.json"
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

# Each of a key's two hashes is the XXH64 of "<column name>/<doc_id>/<occurrence>", using Spark's seed.
KEY_HASH_COLUMNS = ("key_hash", "fingerprint")
_SEED = 42

_TEXT_BYTES_PER_BATCH = 12 * 2**20
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class TokenFiles:
    """Reads a token store described by its manifest.

    Each shard has a ``file`` and a ``start`` offset. Each index partition has a ``file`` and a ``keys`` count.
    """

    uri: str
    id_type: str
    shards: list[dict | None]
    parts: list[dict | None]

    @classmethod
    def open(cls, uri: str) -> TokenFiles:
        with open_file(f"{uri}/{MANIFEST_FILE}") as manifest:
            return cls(uri, **json.loads(manifest.read()))

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None for an unknown key. Takes three small reads regardless of store size."""
        key = f"{occurrence}" if doc_id is None else f"{doc_id}/{occurrence}"
        hashes = [
            [xxh64_intdigest(f"{name}/{key}".encode(), _SEED)]
            for name in KEY_HASH_COLUMNS
        ]
        key_hash, fingerprint = np.array(hashes, np.uint64).view(np.int64)
        if (partition := self.parts[key_hash[0] % len(self.parts)]) is None:
            return None
        with open_file(f"{self.uri}/{partition['file']}") as index:
            pilot = _read(
                index, PILOT_DTYPE, bucket_index(key_hash, partition["keys"])[0], 1
            )
            (slot,) = slot_index(fingerprint, pilot, partition["keys"])
            (entry,) = _read(
                index,
                INDEX_ENTRY_DTYPE,
                slot,
                1,
                skip=bucket_count(partition["keys"]) * PILOT_DTYPE.itemsize,
            )
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with open_file(f"{self.uri}/{self.shards[entry['shard']]['file']}") as shard:
            return _read(
                shard, np.dtype(self.id_type), entry["offset"], entry["n_tokens"]
            )

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the ``shard``, ``offset`` and ``n_tokens`` of hashed keys. Input must be sorted by ``part``."""
        for partition_id, partition_batches in groups(batches, "part"):
            if (partition := self.parts[partition_id]) is None:
                continue
            with open_file(f"{self.uri}/{partition['file']}") as index:
                pilots = _read(index, PILOT_DTYPE, 0, bucket_count(partition["keys"]))
                entries = _read(
                    index, INDEX_ENTRY_DTYPE, 0, partition["keys"], skip=pilots.nbytes
                )
            for keys in partition_batches:
                hashes, fingerprints = (
                    keys[name].to_numpy() for name in KEY_HASH_COLUMNS
                )
                candidates = entries[
                    slot_index(
                        fingerprints,
                        pilots[bucket_index(hashes, len(entries))],
                        len(entries),
                    )
                ]
                location_columns = {
                    name: candidates[name].copy()
                    for name in INDEX_ENTRY_DTYPE.names[1:]
                }
                locations = pa.record_batch(
                    {
                        "doc_id": keys["doc_id"],
                        "occurrence": keys["occurrence"],
                        **location_columns,
                    }
                )
                yield locations.filter(candidates["fingerprint"] == fingerprints)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the token ids at each location, coalescing adjacent reads. Input must be sorted by shard and offset."""
        for shard_id, shard_batches in groups(batches, "shard"):
            with open_file(f"{self.uri}/{self.shards[shard_id]['file']}") as shard:
                for read_batch in (
                    read_batch
                    for locations in shard_batches
                    for read_batch in _batch_contiguous_reads(locations)
                ):
                    offsets, lengths = (
                        read_batch["offset"].to_numpy(),
                        read_batch["n_tokens"].to_numpy(),
                    )
                    ids = _read(
                        shard, np.dtype(self.id_type), offsets[0], lengths.sum()
                    ).astype("<u4")
                    buffers = [
                        None,
                        pa.py_buffer(
                            (4 * lengths_to_offsets(lengths)).astype(np.int32)
                        ),
                        pa.py_buffer(ids),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": read_batch["doc_id"],
                            "occurrence": read_batch["occurrence"],
                            "start": offsets + self.shards[shard_id]["start"],
                            "n_tokens": lengths,
                            "ids": pa.Array.from_buffers(
                                pa.binary(), len(read_batch), buffers
                            ),
                        }
                    )


def write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: str,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Tokenize sorted documents, write one file per ``shard``, and yield each document's location."""
    encoder = HuggingFaceEncoder(tokenizer)
    for shard_id, shard_batches in groups(batches, "shard"):
        file_name = make_attempt_file_name(f"shards/{shard_id:06d}", ".bin")
        tokens_written = 0
        with create_file(f"{uri}/{file_name}") as shard:
            for batch in shard_batches:
                for rows in split_by_size(
                    byte_lengths(batch["text"]), _TEXT_BYTES_PER_BATCH
                ):
                    ids, offsets = encoder.encode(batch["text"][rows])
                    shard.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                    lengths = np.diff(offsets) + 1
                    keys = {
                        column: batch[column][rows]
                        for column in ("doc_id", "occurrence", "shard")
                    }
                    location_columns = {
                        "offset": tokens_written + lengths_to_offsets(lengths)[:-1],
                        "n_tokens": lengths,
                    }
                    tokens_written += int(lengths.sum())
                    yield pa.record_batch(
                        {
                            **keys,
                            **location_columns,
                            "file": pa.repeat(file_name, len(lengths)),
                        }
                    )


def write_index_part(keys: pa.Table, uri: str) -> pa.Table:
    hashes, fingerprints = (keys[name].to_numpy() for name in KEY_HASH_COLUMNS)
    pilots = find_pilots(hashes, fingerprints)
    slots = slot_index(fingerprints, pilots[bucket_index(hashes, len(keys))], len(keys))
    entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
    for field in INDEX_ENTRY_DTYPE.names:
        entries[field][slots] = keys[field].to_numpy()
    file_name = make_attempt_file_name(f"index/{keys['part'][0].as_py():06d}", ".idx")
    with create_file(f"{uri}/{file_name}") as index:
        index.write(pilots.tobytes() + entries.tobytes())
    return pa.table(
        {"part": keys["part"][:1], "file": [file_name], "keys": [len(keys)]}
    )


def _batch_contiguous_reads(locations: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    offsets = locations["offset"].to_numpy()
    lengths = locations["n_tokens"].to_numpy()
    gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
    for start, end in pairwise([0, *gaps.tolist(), len(locations)]):
        yield from (
            locations[start:end][rows]
            for rows in split_by_size(lengths[start:end], _TOKENS_PER_READ)
        )


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    data = file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize)
    return np.frombuffer(data, dtype, count)
