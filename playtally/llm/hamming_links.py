"""Exact linking of 64-bit fingerprints within a small Hamming distance, using sharded BK-trees.

If the bits are split into radius + 1 blocks, two fingerprints within the radius match on at least one block, so
a fingerprint only needs to be looked up in trees of fingerprints that share one of its blocks. Oversized trees
are split again on the remaining bits until every tree is small. No fingerprint is dropped to limit tree size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, create_map, explode, expr, lit

from playtally.functions.sql import aggregate
from playtally.llm.bk_tree import BKForest
from playtally.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from playtally.runtime import reliable_checkpoint

DEFAULT_TREE_SIZE = 4096
MAX_BROADCAST_BYTES = 32 * 2**20
_SHARD_SIZE = 65_536
_FOREST_SCHEMA = ", ".join(
    ["shard int", *(f"`{name}` array<long>" for name in BKForest._fields)]
)


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = DEFAULT_TREE_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``fingerprint`` pairs that form the same connected components as all pairs within the radius.

    Each shard's trees are stored in one row. They are broadcast up to ``max_broadcast_bytes``, and otherwise
    joined by shard.
    """
    if not 0 <= radius < 16:
        raise ValueError("The radius must be from 0 to 15 bits.")
    members = _assign_to_trees(
        fingerprints.select("fingerprint").distinct(), radius, max(tree_size, 2**radius)
    )
    num_shards = max(
        members.sparkSession.sparkContext.defaultParallelism,
        members.count() // _SHARD_SIZE,
    )
    sharded = members.selectExpr(
        "*", f"int(pmod(tree, {num_shards})) AS shard"
    ).repartitionById(num_shards, "shard")
    shards = reliable_checkpoint(
        aggregate(
            sharded, ["shard"], {"members": "collect_list(struct(tree, fingerprint))"}
        )
    )
    forests = broadcast_if_small(
        shards.mapInArrow(_build_forests, _FOREST_SCHEMA), max_broadcast_bytes
    )
    return shards.join(forests, "shard").mapInArrow(
        partial(_search_forests, radius=radius), "fingerprint long, linked long"
    )


def _assign_to_trees(distinct: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return one row per fingerprint and assigned ``tree``, omitting trees with a single member."""
    oversized, masks, assignments = (
        distinct.selectExpr("fingerprint", "0L AS mask", "0L AS tree"),
        [0],
        [],
    )
    while masks:
        refined_masks = create_map(
            *(
                lit(value)
                for mask in masks
                for value in (np.int64(mask), _refine_masks(mask, radius))
            )
        )
        exploded = oversized.select(
            "fingerprint", "tree", explode(refined_masks[col("mask")]).alias("mask")
        )
        exploded = exploded.withColumn(
            "tree", expr("xxhash64(tree, mask, fingerprint & mask)")
        )
        sizes = aggregate(exploded, ["tree"], {"size": "count(*)"}).filter("size > 1")
        members = reliable_checkpoint(null_safe_join(exploded, sizes, ["tree"]))
        assignments.append(
            members.filter(f"size <= {tree_size}").select("tree", "fingerprint")
        )
        oversized = members.filter(f"size > {tree_size}")
        (masks,) = oversized.agg(collect_set("mask")).first()
    return union_by_name(assignments)


def _refine_masks(mask: int, radius: int) -> np.ndarray:
    """Split the mask's unset bits into radius + 1 blocks and return the mask extended with each block."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return (
        np.array(
            [sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)],
            np.uint64,
        ).view(np.int64)
        | mask
    )


def _members(batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
    return [field.to_numpy() for field in batch["members"][row].values.flatten()]


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            forest = BKForest.grow(*_members(batch, row))
            arrays = {
                name: pa.array([array]) for name, array in forest._asdict().items()
            }
            yield pa.record_batch({"shard": batch["shard"].slice(row, 1), **arrays})


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Query each shard's forest with its members and reduce the matches to at most one edge per fingerprint."""
    for batch in batches:
        for row in range(len(batch)):
            forest = BKForest(
                *(batch[name][row].values.to_numpy() for name in BKForest._fields)
            )
            values = np.unique(forest.values)
            roots = np.arange(len(values))
            for queries, matches in forest.search(*_members(batch, row), radius):
                _union_sets(
                    roots,
                    np.searchsorted(values, queries),
                    np.searchsorted(values, matches),
                )
            is_child = roots != np.arange(len(values))
            yield pa.record_batch(
                {"fingerprint": values[is_child], "linked": values[roots[is_child]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets. On entry and exit, ``roots`` maps every element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
