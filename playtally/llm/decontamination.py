"""Benchmark contamination detection for training documents, using winnowing. No Python runs on executors.

Winnowing keeps only the minimum k-gram hash in each sliding window of words (Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Identical windows select the same hash, so
a join on fingerprints finds every shared window. Each match is expanded to the windows that selected it,
and those are compared word for word, so the result is exact. The texts are scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate, to_aliased_columns, with_columns
from playtally.llm.columns import (
    DOC_KEY_EXPRS,
    TEXT_OR_EMPTY,
    PassthroughColumns,
    lower_ascii,
)
from playtally.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    build_key_set,
    union_by_name,
    anti_join,
)
from playtally.runtime import reliable_checkpoint

_WORDS_EXPR = rf"regexp_extract_all({lower_ascii(TEXT_OR_EMPTY)}, r'[a-z0-9\x{{80}}-\x{{10FFFF}}]+', 0)"
_DOC_KEY_COLUMNS = list(DOC_KEY_EXPRS)
_PHRASE_EXPR = "array_join(words, ' ') AS phrase"
_ITEM_IDS_AGG = {"item_ids": "sort_array(collect_set(item_id))"}

# Split texts into overlapping chunks so that exploded per-word rows never carry an entire long text.
_CHUNK_WORDS = 256


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing settings. Every shared sequence of ``window`` words is found; the other two only affect performance.

    A larger ``gram`` produces more fingerprints and fewer false-positive candidates. A benchmark larger than
    ``max_broadcast_bytes`` uses a shuffle join.
    """

    window: int = 10
    gram: int = 6
    max_broadcast_bytes: int = 256 * 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "A gram must have at least one word and fit into the window."
            )


class ContaminationDetector:
    """Finds overlap between ``documents`` and the items of a ``benchmark`` (``item_id``, ``text``).

    A-Z is lowercased, and text is split on non-alphanumeric ASCII characters. A document word matches if it is
    part of an occurrence of any window of an item. An item shorter than the window size counts as one window.

    - Null and empty texts have no words, in both inputs. Texts are never truncated.
    - Rows with a null or duplicate ``doc_id`` are each evaluated on their own text, and duplicate rows are preserved.
    - A duplicate ``item_id`` counts as one item. An item with a null id matches words but is omitted from ``item_ids``.
    - Empty ``documents`` produce no rows, and an empty benchmark produces no matches. Other columns are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        config: WinnowingConfig = WinnowingConfig(),
    ) -> None:
        self._documents = documents
        self._winnowing = config
        self._windows = reliable_checkpoint(
            _build_benchmark_windows(benchmark, config.window)
        )
        window_size_rows = self._windows.select("reach").distinct().collect()
        self._reaches = sorted(row.reach for row in window_size_rows) or [config.window]
        self._scan = reliable_checkpoint(self._scan_documents())

    def spans(self) -> DataFrame:
        """Return maximal spans of matched words, with zero-based ``first_word``, length ``n_hit`` and ``item_ids``."""
        window_spec = f"PARTITION BY {', '.join(_DOC_KEY_COLUMNS)} ORDER BY first_word RANGE BETWEEN UNBOUNDED PRECEDING AND"
        span_start_expr = f"IF(max(first_word + length) OVER ({window_spec} 1 PRECEDING) >= first_word, NULL, first_word)"
        # Deduplicate first so that a window partition never holds more than one text's matches.
        span_starts_df = with_columns(
            self._occurrences().distinct(), {"opening": span_start_expr}
        )
        labeled_df = with_columns(
            span_starts_df, {"span": f"max(opening) OVER ({window_spec} CURRENT ROW)"}
        )
        matches_df = union_by_name(
            [labeled_df, self._items(labeled_df, [*_DOC_KEY_COLUMNS, "span"])]
        )
        spans_df = aggregate(
            matches_df,
            [*_DOC_KEY_COLUMNS, "span"],
            {"end": "max(first_word + length)", **_ITEM_IDS_AGG},
        )
        return spans_df.selectExpr(
            "doc_id", "span AS first_word", "bigint(`end` - span) AS n_hit", "item_ids"
        )

    def report(self) -> DataFrame:
        """Return one row per document with ``n_words``, ``n_hit`` and the matched ``item_ids`` as sorted strings."""
        occurrences_df = self._occurrences()
        matches_df = union_by_name(
            [
                _build_hit_masks(occurrences_df),
                self._items(occurrences_df, _DOC_KEY_COLUMNS),
            ]
        )
        matches_df = aggregate(
            matches_df,
            _DOC_KEY_COLUMNS,
            {"n_hit": "sum(bit_count(mask))", **_ITEM_IDS_AGG},
        )
        report_df = null_safe_join(
            self._scan.filter("is_first").select(*_DOC_KEY_COLUMNS, "n_words"),
            matches_df,
            _DOC_KEY_COLUMNS,
            "left",
        )
        return report_df.selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that have no matched words, unchanged."""
        passthrough = PassthroughColumns(self._documents)
        return passthrough.restore(
            anti_join(
                passthrough.beside(**DOC_KEY_EXPRS),
                build_key_set(self._occurrences(), _DOC_KEY_COLUMNS),
                _DOC_KEY_COLUMNS,
            )
        )

    def _scan_documents(self) -> DataFrame:
        """Return fingerprint matches with the words that follow them, always keeping each document's first row."""
        window = self._winnowing.window
        ngram_size = self._winnowing.gram
        tokenized_df = self._documents.select(
            *to_aliased_columns({**DOC_KEY_EXPRS, "words": _WORDS_EXPR})
        )
        starts_expr = f"sequence(0, greatest(size(words) - 1, 0), {_CHUNK_WORDS})"
        chunk_expr = (
            f"struct(start, slice(words, start + 1, {_CHUNK_WORDS + window - 1}))"
        )
        chunks_df = tokenized_df.selectExpr(
            *_DOC_KEY_COLUMNS,
            "bigint(size(words)) AS n_words",
            f"inline(transform({starts_expr}, start -> {chunk_expr})) AS (start, words)",
        )
        positions_expr = (
            f"explode(sequence(0, greatest(least(size(words), {_CHUNK_WORDS}) - 1, 0)))"
        )
        fingerprints_df = with_columns(
            self._fingerprints(chunks_df, positions_expr),
            {
                "is_first": "start + at + tier = 0",
                "position": "start + at",
                "stretch": f"slice(words, at + 1, {2 * window - ngram_size})",
            },
        )
        fingerprints_df = fingerprints_df.filter("fingerprint IS NOT NULL OR is_first")
        joined_df = null_safe_join(
            fingerprints_df, self._benchmark_fingerprints(), ["fingerprint"], "left"
        )
        matches_df = joined_df.filter("lengths IS NOT NULL OR is_first")
        context_expr = "IF(lengths IS NULL, NULL, stretch) AS stretch"
        return matches_df.selectExpr(
            *_DOC_KEY_COLUMNS,
            "n_words",
            "is_first",
            "position",
            context_expr,
            "lengths",
        )

    def _benchmark_fingerprints(self) -> DataFrame:
        """Return each distinct benchmark fingerprint with the ``lengths`` of the windows that selected it."""
        tier_filter = f"reach = array({', '.join(map(str, self._reaches))})[tier]"
        fingerprints_df = self._fingerprints(self._windows, "0").filter(tier_filter)
        fingerprints_df = aggregate(
            fingerprints_df, ["fingerprint"], {"lengths": "collect_set(size(words))"}
        )
        return broadcast_if_small(fingerprints_df, self._winnowing.max_broadcast_bytes)

    def _fingerprints(self, df: DataFrame, positions_expr: str) -> DataFrame:
        """Compute the window's minimum k-gram hash for each position ``at`` in ``words`` and window size ``tier``.

        The fingerprint is null if the window runs past the end or selects the same k-gram as the previous window.
        Hashes are plain columns because Spark generates code for those but interprets higher-order function lambdas.
        """
        df = df.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        df = df.selectExpr("*", f"{positions_expr} AS at")
        df = with_columns(
            df,
            {
                f"word{i}": f"get(hashes, at + {i} - 1)"
                for i in range(self._reaches[-1] + 1)
            },
        )
        ngram_exprs = {}
        min_exprs = {}
        fingerprint_exprs = []
        for window_size in self._reaches:
            ngram_size = min(self._winnowing.gram, window_size)
            tier_ngram_exprs = {
                f"gram{window_size}_{start}": " ^ ".join(
                    f"shiftleft(word{start + i}, {i})" for i in range(ngram_size)
                )
                for start in range(window_size - ngram_size + 2)
            }
            evicted_ngram, *window_ngrams = tier_ngram_exprs
            ngram_exprs |= tier_ngram_exprs
            min_exprs[f"least{window_size}"] = (
                f"least({', '.join(window_ngrams)})"
                if len(window_ngrams) > 1
                else window_ngrams[0]
            )
            is_new = f"at = 0 OR {evicted_ngram} <= least{window_size} OR {window_ngrams[-1]} = least{window_size}"
            fingerprint_exprs.append(
                f"IF(word{window_size} IS NOT NULL AND ({is_new}), least{window_size}, NULL)"
            )
        df = with_columns(with_columns(df, ngram_exprs), min_exprs)
        return df.selectExpr(
            "*",
            f"posexplode(array({', '.join(fingerprint_exprs)})) AS (tier, fingerprint)",
        )

    def _occurrences(self) -> DataFrame:
        """Expand each fingerprint match to its candidate windows and keep those that occur in a benchmark item."""
        matches_df = self._scan.selectExpr(
            *_DOC_KEY_COLUMNS, "position", "stretch", "explode(lengths) AS length"
        )
        shifts_expr = f"explode(sequence(0, {self._winnowing.window - self._winnowing.gram})) AS shift"
        candidates_df = matches_df.selectExpr("*", shifts_expr).selectExpr(
            *_DOC_KEY_COLUMNS,
            "position + shift AS first_word",
            "array_join(slice(stretch, shift + 1, length), ' ') AS phrase",
        )
        phrases_df = self._windows.selectExpr(
            _PHRASE_EXPR, "size(words) AS length"
        ).distinct()
        return null_safe_join(
            candidates_df,
            broadcast_if_small(phrases_df, self._winnowing.max_broadcast_bytes),
            ["phrase"],
        )

    def _items(self, occurrences_df: DataFrame, keys: list[str]) -> DataFrame:
        """Return one row per ``item_id`` of each matched phrase.

        A template phrase can appear in thousands of items, so phrases are deduplicated per key before the join.
        """
        phrase_items_df = self._windows.selectExpr(_PHRASE_EXPR, "item_id").distinct()
        phrase_items_df = broadcast_if_small(
            phrase_items_df, self._winnowing.max_broadcast_bytes
        )
        return null_safe_join(
            occurrences_df.select(*keys, "phrase").distinct(),
            phrase_items_df,
            ["phrase"],
        ).drop("phrase")


def _build_hit_masks(occurrences_df: DataFrame) -> DataFrame:
    """Build a bitmask of matched words per 64-word block. Overlapping occurrences are merged before the shuffle."""
    blocks_expr = (
        "explode(sequence(first_word DIV 64, (first_word + length - 1) DIV 64)) AS cell"
    )
    start_mask = "shiftleft(-1L, int(greatest(first_word - 64 * cell, 0)))"
    end_mask = "shiftrightunsigned(-1L, int(greatest(64 * (cell + 1) - first_word - length, 0)))"
    mask_agg = {"mask": f"bit_or({start_mask} & {end_mask})"}
    return aggregate(
        occurrences_df.selectExpr("*", blocks_expr),
        [*_DOC_KEY_COLUMNS, "cell"],
        mask_agg,
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the ``words`` of every sliding window and its ``reach``, the window size used to fingerprint it.

    Documents are winnowed once per size, so short items are bucketed into a few: half a window, a quarter, and so on.
    """
    items_df = benchmark.selectExpr(
        "CAST(item_id AS string) AS item_id", f"{_WORDS_EXPR} AS words"
    ).filter("size(words) > 0")
    windows_expr = f"transform(sequence(1, greatest(size(words) - {window - 1}, 1)), first -> slice(words, first, {window}))"
    window_sizes = [window >> shift for shift in range(window.bit_length())]
    when_clauses = " ".join(
        f"WHEN size(words) >= {window_size} THEN {window_size}"
        for window_size in window_sizes
    )
    return items_df.selectExpr(
        "item_id", f"explode({windows_expr}) AS words"
    ).selectExpr("*", f"CASE {when_clauses} END AS reach")
