"""Hard negative mining for retrieval models: triplets of an anchor, a positive, and a negative that scores almost as high.

The search is exact. Anchors and candidates are partitioned into blocks of bounded size, and a task takes one block of
each. It multiplies them tile by tile with Strassen's algorithm, and keeps only small top-k heaps, which Spark then
merges. One search finds the positives; a second one fills a heap for each positive's score window.
Blocks are sorted by label, and tiles with no pair that meets the label condition are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from playtally.llm.arrays import lengths_to_offsets, ranges
from playtally.llm.score_heaps import TopKHeaps
from playtally.llm.strassen import multiply
from playtally.runtime import reliable_checkpoint, get_shuffle_partitions

_TILE_ANCHORS, _TILE_CANDIDATES = 256, 1024
# Per-row overhead in a task, excluding the vector, measured in vector components.
_ROW_OVERHEAD = 64
_MATCH_SCHEMA = pa.schema(
    {
        "anchor_id": pa.int64(),
        "window": pa.int64(),
        "found_id": pa.int64(),
        "score": pa.int64(),
    }
)


@dataclass(frozen=True)
class Mining:
    """Configuration for hard negative mining.

    A component ``x`` is quantised to ``floor(scale * x)``, so scores are integer inner products and are
    reproducible across machines.

    A negative's score must lie between ``lowest_percent`` and ``highest_percent`` of its positive's. Rows that
    score higher than that are likely to be mislabelled positives. A block holds about ``block_components`` numbers.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100
    block_components: int = 2**22

    def __post_init__(self) -> None:
        if (
            not 0 <= self.lowest_percent <= self.highest_percent <= 100
            or min(self.positives, self.negatives) < 1
        ):
            raise ValueError(
                "Mining needs percentages in order from 0 to 100, a positive and a negative."
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: Mining = Mining()
) -> DataFrame:
    """Find each anchor's top positives, and the top negatives within each positive's score window.

    Positives are other rows with the anchor's ``label``; negatives have a different label.

    Takes ``vec_id``, ``embedding`` and ``label``. Returns ``anchor_id``, ``positive_id``, the negative's 1-based
    ``rank``, ``negative_id`` and both scores. Ranks are by descending score, then ascending id.

    - A row is excluded if its id, label or vector is null, or if a component is null or not finite.
    - Rows are deduplicated by id, keeping the one with the greatest label and vector.
    - Shorter vectors are zero-padded, so an empty one scores 0. Raises ``OverflowError`` if scores might exceed 64 bits.
    - An anchor without positives produces no rows, nor does a positive whose window is empty, as it normally is
      for a score below zero. Empty input gives empty output. Other columns are used only by ``is_anchor``.
    """
    grid = _BlockGrid(
        _quantise_embeddings(embeddings, is_anchor, config.scale),
        config.block_components,
    )
    unbounded_window = array(
        struct(lit(-(2**63)).alias("low"), lit(2**63 - 1).alias("high"))
    )
    positives = grid.search(
        grid.anchors.withColumn("windows", unbounded_window),
        config.positives,
        same_label=True,
    )
    positives = reliable_checkpoint(
        positives.selectExpr(
            "anchor_id",
            "rank - 1 AS window",
            "found_id AS positive_id",
            "score AS positive_score",
        )
    )

    decimal_score = "CAST(positive_score AS decimal(19, 0))"
    low = f"ceil({decimal_score} * {config.lowest_percent} / 100)"
    high = f"floor({decimal_score} * {config.highest_percent} / 100)"
    windows_expr = f"sort_array(collect_list(struct(window, bigint({low}) AS low, bigint({high}) AS high))) AS windows"
    windows = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        expr(windows_expr)
    )
    negatives = grid.search(
        grid.anchors.join(windows, "vec_id"), config.negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('infinity'))"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    vector = expr(f"transform(embedding, x -> floor({scale} * double(x))) AS vector")
    row = F.max(struct("label", vector, is_anchor.alias("is_anchor"))).alias("row")
    return reliable_checkpoint(
        valid_df.groupBy(expr("bigint(vec_id) AS vec_id"))
        .agg(row)
        .select("vec_id", "row.*")
    )


class _BlockGrid:
    """The Cartesian product of anchor and candidate blocks. Rows are hash-partitioned by id to avoid label skew."""

    def __init__(self, rows: DataFrame, block_components: int) -> None:
        weight = f"size(vector) + {_ROW_OVERHEAD}"
        norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))"
        num_rows, anchor_weight, candidate_weight, may_overflow = rows.selectExpr(
            "count(*)",
            f"coalesce(sum(IF(is_anchor, {weight}, 0)), 0)",
            f"coalesce(sum({weight}), 0)",
            f"max(IF(is_anchor, {norm}, 0)) * max({norm}) >= pow(2, 62)",
        ).first()
        if may_overflow:
            raise OverflowError(
                "These vectors are so long that their scores may not fit into 64 bits."
            )

        min_parallelism = min(
            get_shuffle_partitions(rows.sparkSession), num_rows // _TILE_CANDIDATES
        )
        self._anchor_blocks = anchor_weight // block_components + 1
        self._candidate_blocks = max(
            candidate_weight // block_components + 1, min_parallelism
        )
        self._candidates = rows.drop("is_anchor")
        self.anchors = rows.filter("is_anchor").drop("is_anchor")

    def search(self, anchors: DataFrame, size: int, same_label: bool) -> DataFrame:
        """Return the top ``size`` candidates and their ``rank`` for each of the anchors' ``windows``, indexed from 0."""

        def search_cell(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _search_blocks(anchor_block, candidate_block, size, same_label)

        cells = self._in_cells(anchors, "anchor_block").cogroup(
            self._in_cells(self._candidates, "candidate_block")
        )
        matches = cells.applyInArrow(
            search_cell, ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)
        )
        # Spark also applies the rank limit before the shuffle, so each task merges its own heaps first.
        rank = "row_number() OVER (PARTITION BY anchor_id, window ORDER BY score DESC, found_id) AS rank"
        return matches.selectExpr("*", rank).filter(f"rank <= {size}")

    def _in_cells(self, rows: DataFrame, block_column: str) -> GroupedData:
        """Group rows by grid cell, hashing them into ``block_column`` and replicating them across the other axis."""
        blocks = {
            "anchor_block": self._anchor_blocks,
            "candidate_block": self._candidate_blocks,
        }
        for name, count in blocks.items():
            block_expr = (
                f"int(pmod(xxhash64(vec_id), {count}))"
                if name == block_column
                else f"explode(sequence(0, {count - 1}))"
            )
            rows = rows.withColumn(name, expr(block_expr))
        # Both sides of the cogroup come from one DataFrame, so re-alias the columns to avoid ambiguous references.
        aliased = rows.toDF(*rows.columns)
        return aliased.repartition(
            self._anchor_blocks * self._candidate_blocks, *blocks
        ).groupBy(*blocks)


def _search_blocks(
    anchors: pa.Table, candidates: pa.Table, size: int, same_label: bool
) -> pa.Table:
    if not len(anchors) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    anchors = anchors.sort_by("label")
    candidates = candidates.sort_by("label")
    anchor_ids = anchors["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    labels = pa.concat_arrays(
        [*anchors["label"].chunks, *candidates["label"].chunks]
    ).dictionary_encode()
    anchor_labels, candidate_labels = np.split(
        labels.indices.to_numpy(), [len(anchors)]
    )
    windows = anchors["windows"].combine_chunks()
    window_counts = windows.value_lengths().to_numpy()
    anchor_indices = np.repeat(np.arange(len(anchors)), window_counts)
    window_offsets = lengths_to_offsets(window_counts)
    heaps = TopKHeaps(
        *(windows.flatten().field(bound).to_numpy() for bound in ("low", "high")),
        size,
        window_counts,
    )

    for columns in _tile_slices(len(candidates), _TILE_CANDIDATES):
        for rows in _tile_slices(len(anchors), _TILE_ANCHORS):
            is_eligible = (
                anchor_labels[rows, None] == candidate_labels[columns]
            ) == same_label
            if not is_eligible.any():
                continue
            is_eligible &= anchor_ids[rows, None] != candidate_ids[columns]
            scores = _inner_products(
                anchors["vector"][rows].combine_chunks(),
                candidates["vector"][columns].combine_chunks(),
            )
            heaps.offer(
                np.arange(rows.start, rows.stop),
                scores,
                is_eligible,
                candidate_ids[columns],
            )

    window, found_id, score = np.array(list(heaps.entries()), np.int64).reshape(-1, 3).T
    return pa.table(
        [
            anchor_ids[anchor_indices[window]],
            window - window_offsets[anchor_indices[window]],
            found_id,
            score,
        ],
        _MATCH_SCHEMA,
    )


def _tile_slices(count: int, size: int) -> list[slice]:
    return [slice(start, min(start + size, count)) for start in range(0, count, size)]


def _inner_products(anchors: pa.ListArray, candidates: pa.ListArray) -> np.ndarray:
    """Compute pairwise inner products. Dimensions present on only one side contribute zero, so they are skipped."""
    width = min(
        vectors.value_lengths().to_numpy().max() for vectors in (anchors, candidates)
    )
    return multiply(
        _to_matrix(anchors, int(width)), _to_matrix(candidates, int(width)).T
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < clipped_lengths[:, None]] = vectors.flatten().to_numpy()[
        ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return matrix
