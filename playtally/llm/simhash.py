"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints at a small Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr
from xxhash import xxh64_intdigest

from playtally.functions.sql import aggregate, to_aliased_columns
from playtally.llm.arrays import (
    byte_lengths,
    texts_to_buffers,
    lengths_to_offsets,
    ranges,
    split_by_size,
    split_words,
    add_affixes,
)
from playtally.llm.columns import DOC_KEY_EXPRS, TEXT_OR_EMPTY
from playtally.llm.hamming_links import find_hamming_edges
from playtally.llm.surplus import drop_surplus
from playtally.operators.components import find_connected_components
from playtally.operators.joins import null_safe_join
from playtally.runtime import reliable_checkpoint

_BYTES_AT_ONCE = 2**20
_SHINGLE_BATCH_SIZE = 2**18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """Computes fingerprints from shingles of ``shingle`` words. Fingerprints match within Hamming distance ``radius``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle, including repeats, is joined with
    spaces and hashed with XXH64; a text with fewer than ``shingle`` words forms a single shingle. A fingerprint
    bit is set if it is set in more than half of the hashes.
    """

    shingle: int = 3
    radius: int = 2
    seed: int = 42

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        result = np.zeros(len(texts), np.int64)
        for rows in split_by_size(byte_lengths(texts), _BYTES_AT_ONCE):
            result[rows] = _compute_majority_bits(*self._shingle_hashes(texts[rows]))
        return pa.array(result)

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, lengths = split_words(texts)
        data, offsets = texts_to_buffers(add_affixes(words, "", " "))
        widths = np.minimum(lengths, self.shingle)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        first_word_idx = ranges(lengths_to_offsets(lengths)[:-1], counts)
        starts = offsets[first_word_idx]
        ends = offsets[first_word_idx + np.repeat(widths, counts)] - 1
        text_bytes = data.tobytes()
        seed = self.seed
        hashes = np.empty(len(first_word_idx), "<u8")
        for batch_start in range(0, len(first_word_idx), _SHINGLE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
            spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
            hashes[batch_slice] = [
                xxh64_intdigest(text_bytes[start:end], seed) for start, end in spans
            ]
        return hashes, counts


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes.

    Builds a histogram for each of the eight bytes, which is far cheaper than counting 64 bits separately.
    """
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    majority = np.empty((len(counts), 8, 8), bool)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=len(counts) * 256
        ).reshape(-1, 256)
        majority[:, byte_idx] = 2 * (histogram @ _BYTE_TO_BITS) > counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


class NearDuplicates:
    """Clusters documents into connected components of matching fingerprints. Clustering never shuffles the text.

    - Null and empty texts have fingerprint 0, which is matched like any other. Long texts are not truncated.
    - Exact duplicates share a fingerprint, which is searched only once.
    - Rows with a duplicate ``doc_id`` are each clustered by their own text. Null ids sort last.
    - Empty input produces empty output. Other columns never affect the result.
    """

    def __init__(self, documents: DataFrame, simhash: SimHash = SimHash()) -> None:
        self._documents = documents
        fingerprints = reliable_checkpoint(
            documents.select(
                *to_aliased_columns(DOC_KEY_EXPRS),
                _fingerprint_column(simhash).alias("fingerprint"),
            )
        )
        roots = find_connected_components(
            find_hamming_edges(fingerprints, simhash.radius)
        ).withColumnRenamed("node", "fingerprint")
        clustered = null_safe_join(
            fingerprints, roots, ["fingerprint"], "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
        canonical_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash))"
        duplicate_clusters = aggregate(
            clustered, ["root"], {"first": canonical_expr, "size": "count(*)"}
        ).filter("size > 1")
        self._members = null_safe_join(clustered, duplicate_clusters, ["root"], "left")

    def groups(self) -> DataFrame:
        """Return one row per document with its ``fingerprint`` and its cluster's smallest id as ``component_id``."""
        return self._members.selectExpr(
            "doc_id", "fingerprint", "coalesce(first.doc_id, doc_id) AS component_id"
        )

    def one_of_each(self) -> DataFrame:
        """Return the input row with the smallest id in each cluster, unchanged. On ties, exactly one row is kept."""
        keep_expr = "first.doc_id <=> doc_id AND first.text_hash = text_hash AS stays"
        return drop_surplus(
            self._documents,
            DOC_KEY_EXPRS,
            self._members.filter("size > 1").selectExpr(*DOC_KEY_EXPRS, keep_expr),
        )


def _fingerprint_column(simhash: SimHash) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return simhash.fingerprints(texts)

    return arrow_udf(compute_fingerprints, "long")(expr(TEXT_OR_EMPTY))
