"""Substring deduplication: remove passages that occur more than once in a corpus, using recompression symbols.

1. Recompression assigns each window a core symbol, about one per dozen words, and Spark groups equal cores. A
   unique core means that all of its windows are unique. If the whole span covered by a core's windows also
   repeats, they are all duplicates. This resolves exact copies and the interior of long passages.
2. A shared core with different surrounding words is either the boundary of a repeat or a coincidence. Only these
   candidate windows are compared individually.

Passages count as equal when two 64-bit hashes match. Text is shuffled only to join it with the match results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from playtally.functions.sql import aggregate, with_columns
from playtally.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    ranges,
    mix64,
    split_by_size,
)
from playtally.llm.columns import DOC_KEY_EXPRS, PassthroughColumns
from playtally.llm.recompression import (
    find_window_cores,
    hash_pairs,
    hash_windows,
    hash_words,
)
from playtally.operators.joins import null_safe_join
from playtally.runtime import reliable_checkpoint

_BYTES_AT_ONCE = 2**19
# A signature covers a range of windows in one text. ``windows`` packs the first window's index into the high bits
# and the number of following windows into the low bits.
_SIGNATURE_SCHEMA = "doc_id long, text_hash long, windows long, name long, detail long, copied boolean, varied boolean"
_LOW_BITS = 32
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_substrings(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every word in a repeated sequence of ``window`` consecutive words, keeping all rows.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats within
    one text. Windows are matched against the original input, not the remaining text. Each word is removed with
    its trailing whitespace. Adds ``n_words``, ``n_removed`` and ``removed``, a list of half-open
    [``start``, ``end``) spans of word indices.

    - Texts shorter than a window, including null and empty ones, are unchanged.
    - Duplicate rows count as repeats too, so each loses all its words. Ids may be null or non-unique.
    - Other columns pass through unless a result column overwrites them. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    passthrough = PassthroughColumns(documents)
    keyed_docs = passthrough.beside(
        doc_id="bigint(doc_id)", text_hash=DOC_KEY_EXPRS["text_hash"]
    )
    doc_id, text = (col(passthrough.neutral_name(name)) for name in ("doc_id", "text"))
    input_columns = [
        doc_id.cast("long").alias("doc_id"),
        "text_hash",
        text.alias("text"),
    ]

    core_signatures = _compare_signatures(
        keyed_docs.select(input_columns).mapInArrow(
            partial(_compute_core_signatures, window=window), _SIGNATURE_SCHEMA
        )
    )
    with_core_matches = _join_matches(
        keyed_docs,
        reliable_checkpoint(
            _collect_window_ranges(
                core_signatures, repeated="copied", doubtful="varied"
            )
        ),
    )
    candidates = with_core_matches.filter("size(doubtful) > 0").select(
        *input_columns, "doubtful"
    )
    window_signatures = _compare_signatures(
        candidates.mapInArrow(
            partial(_compute_window_signatures, window=window), _SIGNATURE_SCHEMA
        )
    )
    with_all_matches = _join_matches(
        with_core_matches, _collect_window_ranges(window_signatures, verified="copied")
    )

    def remove_windows(texts: pa.Array, window_ranges: pa.Array) -> pa.Array:
        return _cut(texts, window_ranges, window)

    dedup_column = arrow_udf(remove_windows, _DEDUP_RESULT_SCHEMA)(
        text, expr("flatten(array_compact(array(repeated, verified)))")
    )
    result_exprs = {
        name: f"cut.{name}" for name in ("text", "n_words", "n_removed", "removed")
    }
    return passthrough.restore(
        with_all_matches.withColumn("cut", dedup_column), **result_exprs
    )


def _join_matches(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Left-join match results onto the documents.

    A shuffle hash join avoids sorting the text and leaves it partitioned for the next join on the same keys.
    """
    return null_safe_join(
        documents, matches.hint("shuffle_hash"), list(DOC_KEY_EXPRS), "left"
    )


def _collect_window_ranges(signatures: DataFrame, **conditions: str) -> DataFrame:
    """Collect each document's set of window ranges for each condition.

    Duplicate rows add no new elements, so the size of a set is bounded by the length of its text.
    """
    agg_exprs = {
        name: f"collect_set(IF({condition}, windows, NULL))"
        for name, condition in conditions.items()
    }
    return aggregate(
        signatures.filter(" OR ".join(conditions.values())),
        list(DOC_KEY_EXPRS),
        agg_exprs,
    )


def _compare_signatures(signatures: DataFrame) -> DataFrame:
    """Compare each signature with the adjacent rows, partitioned by ``name`` and ordered by ``detail``.

    Sets ``copied`` if an adjacent row has the same ``detail``, and ``varied`` if one has a different ``detail``.
    When a ``name`` has several ``detail`` values, at least one signature per value is therefore flagged ``varied``.
    """
    prev_detail, next_detail = (
        f"{func}(detail) OVER (PARTITION BY name ORDER BY detail)"
        for func in ("lag", "lead")
    )
    flags = {
        "copied": f"detail IN ({prev_detail}, {next_detail})",
        "varied": f"detail <> {prev_detail} OR detail <> {next_detail}",
    }
    return with_columns(
        signatures,
        {name: f"{name} OR ({condition}) IS TRUE" for name, condition in flags.items()},
    )


def _compute_core_signatures(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Compute one signature per core, with ``detail`` hashing all the words covered by its windows."""

    def compute_signatures(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        word_hashes, word_counts = hash_words(chunk["text"])
        core_hashes, first, last = find_window_cores(word_hashes, word_counts, window)
        window_hashes = hash_windows(word_hashes, window)
        text_offsets = lengths_to_offsets(word_counts)
        detail_hashes = hash_pairs(
            hash_pairs(window_hashes[first], window_hashes[last]), mix64(last - first)
        )
        row_idx = np.searchsorted(text_offsets, first, "right") - 1
        return (
            row_idx,
            first - text_offsets[row_idx],
            last - text_offsets[row_idx],
            core_hashes,
            detail_hashes,
        )

    return (
        _compare_signatures_in_batch(batch, compute_signatures)
        for batch in batches
        if len(batch)
    )


def _compute_window_signatures(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Compute one signature per candidate window, using two independent hashes of its words."""

    def compute_signatures(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        word_hashes, word_counts = hash_words(chunk["text"])
        row_idx, first, last = _flatten_window_ranges(chunk["doubtful"])
        row_idx = np.repeat(row_idx, last - first + 1)
        first = ranges(first, last - first + 1)
        positions = lengths_to_offsets(word_counts)[row_idx] + first
        return (
            row_idx,
            first,
            first,
            hash_windows(word_hashes, window)[positions],
            hash_windows(mix64(word_hashes), window)[positions],
        )

    return (
        _compare_signatures_in_batch(batch, compute_signatures)
        for batch in batches
        if len(batch)
    )


def _compare_signatures_in_batch(
    batch: pa.RecordBatch, compute_signatures: Callable[[pa.RecordBatch], tuple]
) -> pa.RecordBatch:
    """Compute a batch's signatures and compare them locally, with the same logic as ``_compare_signatures``.

    Only the first and last signature per ``name`` need to be compared across batches. The rest get a salted
    ``name`` to avoid skew: however common a passage is, a batch sends only two of its signatures to the same task.
    """
    chunks = [
        (rows.start, compute_signatures(batch[rows]))
        for rows in split_by_size(byte_lengths(batch["text"]), _BYTES_AT_ONCE)
    ]
    columns = [
        np.concatenate(column)
        for column in zip(
            *((row_idx + start, *rest) for start, (row_idx, *rest) in chunks)
        )
    ]
    row_idx, first, last, key_hashes, detail_hashes = columns
    order = np.lexsort((detail_hashes, key_hashes))
    same_key, same_detail = (
        values[order[1:]] == values[order[:-1]]
        for values in (key_hashes, detail_hashes)
    )

    def count_neighbours(pair_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.append(order[1:][pair_mask], order[:-1][pair_mask]), minlength=len(order)
        )

    doc_keys = batch.select(list(DOC_KEY_EXPRS)).take(row_idx)
    interior_idx = np.flatnonzero(count_neighbours(same_key) == 2)
    key_hashes[interior_idx] = hash_pairs(
        mix64(interior_idx + 1),
        doc_keys["text_hash"].to_numpy().view(np.uint64)[interior_idx],
    )
    has_duplicate = count_neighbours(same_key & same_detail) > 0
    has_variant = count_neighbours(same_key & ~same_detail) > 0
    signature_columns = [
        first << _LOW_BITS | last - first,
        key_hashes.view(np.int64),
        detail_hashes.view(np.int64),
        has_duplicate,
        has_variant,
    ]
    return pa.record_batch(
        [*doc_keys.columns, *signature_columns],
        [column.split()[0] for column in _SIGNATURE_SCHEMA.split(", ")],
    )


def _flatten_window_ranges(window_ranges: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, first window and last window of each packed range in a list column."""
    first, n_following = np.divmod(window_ranges.flatten().to_numpy(), 2**_LOW_BITS)
    return (
        np.repeat(
            np.arange(len(window_ranges)), window_ranges.value_lengths().to_numpy()
        ),
        first,
        first + n_following,
    )


def _cut(texts: pa.Array, window_ranges: pa.Array, window: int) -> pa.Array:
    rows, first_windows, last_windows = _flatten_window_ranges(window_ranges)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
    deduped_texts = []
    n_words = []
    n_removed = []
    spans = []
    for row_idx, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        row_slice = slice(bounds[row_idx], bounds[row_idx + 1])
        word_starts = _find_word_offsets(text or b"")
        intervals = (
            _merge_intervals(first_windows[row_slice], last_windows[row_slice] + window)
            if row_slice.stop > row_slice.start
            else np.empty((0, 2), np.int32)
        )
        split_offsets = [0, *word_starts[intervals.ravel()].tolist(), None]
        deduped_texts.append(
            text
            and b"".join(
                text[start:end]
                for start, end in zip(split_offsets[::2], split_offsets[1::2])
            )
        )
        n_words.append(len(word_starts) - 1)
        n_removed.append(int(np.diff(intervals).sum()))
        spans.append([tuple(interval) for interval in intervals.tolist()])
    counts = (pa.array(values, pa.int64()) for values in (n_words, n_removed))
    fields = [
        pa.array(deduped_texts, pa.binary()).view(pa.string()),
        *counts,
        pa.array(spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed"]
    )


def _find_word_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each word, followed by the length of the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.column_stack([starts[np.append(True, gaps)], ends[np.append(gaps, True)]])
