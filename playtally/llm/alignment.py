"""Alignment of two tokenizers over a corpus, for model distillation or embedding transfer.

Each text is encoded, aligned and persisted once. Corpus statistics are then computed from the stored tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from playtally.functions.sql import aggregate
from playtally.llm.arrays import byte_lengths, ranges, segment_sums, split_by_size
from playtally.llm.token_groups import (
    ID_BITS,
    AlignedTokens,
    TokenAligner,
    AlignmentFormatter,
)
from playtally.llm.tokenizing import HuggingFaceEncoder, SentencePieceEncoder
from playtally.operators.joins import null_safe_join
from playtally.runtime import reliable_checkpoint

MAX_BROADCAST_PAIRS = 2**20
_DOC_KEY_SCHEMA = "row_id long, doc_id long"
_TOKENS_SCHEMA = "a_tokens binary, b_tokens binary"
_STAT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_BYTES_AT_ONCE = {"text": 2**21, "a_tokens": 2**19}
_MAX_ROWS_PER_BATCH = 2 ** (62 - 2 * ID_BITS)
_MAX_BUFFERED_PAIRS = 2**21
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**24),
}


@dataclass(frozen=True)
class Alignment:
    """Documents encoded by a byte-level BPE tokenizer (A) and a SentencePiece model (B), both with a prefix space.

    Each text is split into *groups* at the byte offsets where both tokenizers end a token. Every A token is *linked*
    to every B token in its group. Special token strings are treated as plain text.

    - A text has no tokens and all-zero counts if it is null, empty or doesn't round-trip through both tokenizers.
    - Every row is a separate document identified by ``row_id``, including duplicate rows and null or duplicate ids.
    - Texts are never truncated. A task keeps a text and its tokens in memory and processes them in fixed-size
      chunks. Only a span with no word boundary must be encoded in one call, regardless of its length.
    - Other columns are dropped. Empty input produces empty output.
    """

    rows: DataFrame

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_a: str | Path,
        tokenizer_b: str | Path,
    ) -> Alignment:
        """Align the documents and write the result to a new directory, without a shuffle."""
        spark = documents.sparkSession
        tokenizers_bc = spark.sparkContext.broadcast(
            (Path(tokenizer_a).read_text("utf-8"), Path(tokenizer_b).read_bytes())
        )

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = None
            for batch in _parts(batches, "text"):
                hf_json, sp_model = tokenizers_bc.value
                aligner = aligner or TokenAligner(
                    HuggingFaceEncoder(hf_json, plain_specials=True),
                    SentencePieceEncoder(sp_model),
                )
                a, b = aligner.group(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "a_tokens": a.packed(),
                        "b_tokens": b.packed(),
                    }
                )

        texts_df = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "try_validate_utf8(text) AS text"
        )
        aligned_df = texts_df.mapInArrow(align, f"doc_id long, {_TOKENS_SCHEMA}")
        aligned_df.withColumn("row_id", monotonically_increasing_id()).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Alignment:
        return cls(
            spark.read.schema(f"{_DOC_KEY_SCHEMA}, {_TOKENS_SCHEMA}").parquet(path)
        )

    def groups(self) -> DataFrame:
        """Return one row per group with its ``a_ids`` and ``b_ids``, numbered from 0 within each document."""

        def explode_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _parts(batches, "a_tokens"):
                aligned = AlignedTokens.unpacked(batch)
                counts = np.diff(aligned.first_groups())
                doc_keys = batch.select(["row_id", "doc_id"]).take(
                    np.repeat(np.arange(len(batch)), counts)
                )
                ids = (
                    pa.ListArray.from_arrays(
                        side.group_offsets(), side.ids.astype(np.int32)
                    )
                    for side in aligned
                )
                names = [*doc_keys.column_names, "group_no", "a_ids", "b_ids"]
                yield pa.record_batch(
                    [*doc_keys.columns, ranges(0, counts), *ids], names
                )

        return self.rows.mapInArrow(
            explode_groups,
            f"{_DOC_KEY_SCHEMA}, group_no long, a_ids array<int>, b_ids array<int>",
        )

    def notation(self) -> DataFrame:
        """Format each document's ``groups`` like ``a1,a2|b1;a3|b2,b3``, or as an empty string if it has no tokens."""

        def format_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            formatter = AlignmentFormatter()
            for batch in _parts(batches, "a_tokens"):
                yield batch.select(["row_id", "doc_id"]).append_column(
                    "groups", formatter.write(AlignedTokens.unpacked(batch))
                )

        return self.rows.mapInArrow(format_groups, f"{_DOC_KEY_SCHEMA}, groups string")

    def pair_counts(self) -> DataFrame:
        """Count the ``documents`` linking each ``a_id`` and ``b_id``. ``is_best`` flags the top count per ``a_id``."""
        partial_counts_df = self.rows.mapInArrow(
            _count_documents_per_pair, "pair long, documents long"
        )
        id_exprs = [
            f"int(shiftright(pair, {ID_BITS})) AS a_id",
            f"int(pair % {2**ID_BITS}) AS b_id",
        ]
        # Each window partition is bounded by the size of B's vocabulary.
        is_best = "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
        return aggregate(
            partial_counts_df, id_exprs, {"documents": "sum(documents)"}
        ).selectExpr("*", is_best)

    def agreement(self, broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Measure how well each document's links agree with the corpus-wide pair counts.

        Returns ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the best for its A id)
        and ``count_sum`` (the pairs' document counts, summed over links). Up to ``broadcast_pairs`` of the most
        frequent pairs are broadcast, which keeps hot keys out of the join used for the rest.
        """
        pair_expr = f"shiftleft(bigint(a_id), {ID_BITS}) + b_id AS pair"
        counts_df = reliable_checkpoint(
            self.pair_counts().selectExpr(
                pair_expr, "documents", "tinyint(is_best) AS is_best"
            )
        )
        frequent_pairs = (
            _most_frequent_pairs(counts_df, broadcast_pairs).toArrow().sort_by("pair")
        )
        lookup_bc = self.rows.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent_pairs.columns]
        )

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = [np.append(column, 0) for column in lookup_bc.value]
            for batch in _parts(batches, "a_tokens"):
                for chunk in AlignedTokens.unpacked(batch).portions():
                    yield from _compute_link_stats(
                        batch.select(["row_id", "doc_id"]), chunk, *lookup
                    )

        schema = ", ".join(
            [_DOC_KEY_SCHEMA, *(f"{name} long" for name in ("pair", *_STAT_COLUMNS))]
        )
        stats_df = null_safe_join(
            self.rows.mapInArrow(compute_stats, schema), counts_df, ["pair"], "left"
        )
        rare_pair_exprs = {
            "n_best": "n_links * is_best",
            "count_sum": "n_links * documents",
        }
        aggregations = {
            name: f"sum(coalesce({rare_pair_exprs.get(name, 'NULL')}, {name}))"
            for name in _STAT_COLUMNS
        }
        return aggregate(stats_df, ["row_id", "doc_id"], aggregations)


def _most_frequent_pairs(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent pairs, taking whole power-of-two buckets of document count."""
    bucket_col = expr("length(bin(documents))")
    min_bucket, total_pairs = 64, 0
    for bucket, count in sorted(
        counts_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (total_pairs := total_pairs + count) <= limit:
            min_bucket = bucket
    return counts_df.filter(bucket_col >= min_bucket)


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches by byte size, capping the row count so a row index and two token ids pack into one integer."""
    max_bytes = _BYTES_AT_ONCE[column]
    for batch in batches:
        yield from (
            batch[rows]
            for rows in split_by_size(
                byte_lengths(batch[column]) + max_bytes // _MAX_ROWS_PER_BATCH,
                max_bytes,
            )
        )


def _count_documents_per_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_pairs(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            pa.chunked_array(buffer, pa.int64()).value_counts().flatten(),
            ["pair", "documents"],
        )

    buffer: list[np.ndarray] = []
    for batch in _parts(batches, "a_tokens"):
        row_prefixes = np.arange(len(batch)) << 2 * ID_BITS
        distinct_keys = np.empty(0, np.int64)
        for pairs, _, offsets in map(
            AlignedTokens.links, AlignedTokens.unpacked(batch).portions()
        ):
            keys = np.sort(
                np.append(
                    distinct_keys, np.repeat(row_prefixes, np.diff(offsets)) | pairs
                )
            )
            distinct_keys = keys[np.diff(keys, prepend=-1) > 0]
        buffer.append(distinct_keys & (2 ** (2 * ID_BITS) - 1))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_PAIRS:
            yield count_pairs(buffer)
            buffer = []
    yield count_pairs(buffer)


def _compute_link_stats(
    doc_keys: pa.RecordBatch,
    aligned: AlignedTokens,
    frequent_pairs: np.ndarray,
    doc_counts: np.ndarray,
    is_best: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per document for its links in ``frequent_pairs``, and one row per remaining link.

    The three lookup arrays end with a zero sentinel for missing pairs. Summary rows use a negative ``pair``
    so that they never match in the join.
    """
    pairs, link_counts, offsets = aligned.links()
    encoded = pa.array(pairs).dictionary_encode()
    distinct_pairs = encoded.dictionary.to_numpy()
    indices = np.searchsorted(frequent_pairs[:-1], distinct_pairs)
    indices = np.where(frequent_pairs[indices] == distinct_pairs, indices, -1)[
        encoded.indices.to_numpy()
    ]
    matched_counts = doc_counts[indices]

    names = [*doc_keys.column_names, "pair", *_STAT_COLUMNS]
    sizes = (
        np.diff(bounds)
        for bounds in (aligned.a.offsets, aligned.b.offsets, aligned.first_groups())
    )
    sums = (
        segment_sums(link_counts * values, np.diff(offsets))
        for values in (matched_counts > 0, is_best[indices], matched_counts)
    )
    yield pa.record_batch(
        [*doc_keys.columns, ~doc_keys["row_id"].to_numpy(), *sizes, *sums], names
    )

    unmatched = np.flatnonzero(matched_counts == 0)
    zeros = np.zeros(len(unmatched), np.int64)
    doc_keys = doc_keys.take(np.searchsorted(offsets, unmatched, "right") - 1)
    yield pa.record_batch(
        [
            *doc_keys.columns,
            pairs[unmatched],
            zeros,
            zeros,
            zeros,
            link_counts[unmatched],
            zeros,
            zeros,
        ],
        names,
    )
