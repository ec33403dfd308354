"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of about two. Each bucket stores a pilot: a seed that maps its keys to free slots or,
for a singleton bucket, the bitwise complement of its slot. The n keys fill exactly n slots, and a lookup reads
one pilot. Each key is represented by two independent 64-bit hashes, the second of which is its fingerprint.
"""

from __future__ import annotations

import numpy as np

from playtally.llm.arrays import mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def bucket_index(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    return (mix64(hashes) % bucket_count(num_keys)).astype(np.int64)


def slot_index(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to some other key's slot."""
    displaced = mix64(mix64(fingerprints) + mix64(pilots)) % num_keys
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for each bucket.

    The largest buckets are placed first, while most slots are free. Each candidate pilot is tested against all
    pending buckets of the same size at once.
    """
    num_keys = len(hashes)
    buckets = bucket_index(hashes, num_keys)
    order = np.lexsort((fingerprints, buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    if ((buckets[1:] == buckets[:-1]) & (fingerprints[1:] == fingerprints[:-1])).any():
        raise ValueError("The keys of a perfect hash must be distinct.")

    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(num_keys), PILOT_DTYPE)
    is_occupied = np.zeros(num_keys, bool)
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending = np.flatnonzero(bucket_sizes == bucket_size).reshape(-1, bucket_size)
        pilot = np.zeros(1, PILOT_DTYPE)
        while len(pending):
            slots = slot_index(fingerprints[pending], pilot, num_keys)
            candidates = np.flatnonzero(~is_occupied[slots].any(axis=1))
            is_first_in_slot = np.zeros(len(candidates) * bucket_size, bool)
            is_first_in_slot[np.unique(slots[candidates], return_index=True)[1]] = True
            placed = candidates[is_first_in_slot.reshape(-1, bucket_size).all(axis=1)]
            is_occupied[slots[placed]], pilots[buckets[pending[placed, 0]]] = (
                True,
                pilot,
            )
            pending = np.delete(pending, placed, axis=0)
            pilot = pilot + 1
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots
