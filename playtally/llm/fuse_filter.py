"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys in about nine bits per key.

Each key hashes to three cells in consecutive segments, whose bytes XOR to its fingerprint. There are no
false negatives, and the false positive rate is 1/256.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import mix64

_MAX_SEGMENT_BITS = 18


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from the keys. Duplicates and key order do not affect the result."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        segment_length = 2 ** min(
            int(log_size / math.log(3.33) + 2.25), _MAX_SEGMENT_BITS
        )
        cells_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(3, math.ceil(len(keys) * cells_per_key / segment_length))
        for seed in count():
            fuse_filter = cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed) * segment_length, np.uint8),
            )
            if fuse_filter._fill(keys):
                return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape ``(3, len(keys))``, and their fingerprints."""
        key_hash = mix64(mix64(keys) + np.uint64(self.seed))
        offset_hash = mix64(key_hash)
        segment = (key_hash >> 8) % (len(self.cells) // self.segment_length - 2)
        steps = np.arange(3, dtype=np.uint64)[:, None]
        offsets = (offset_hash >> steps * _MAX_SEGMENT_BITS) % self.segment_length
        return ((segment + steps) * self.segment_length + offsets).astype(
            np.int64
        ), key_hash.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse order. Return False if peeling fails."""
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.tile(np.arange(len(keys)), 3)
        )
        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, target_cells in reversed(layers):
            self.cells[target_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[cell_indices[:, peeled]]
            )
        return True
