"""Weighted mixing of data sources with exact word budgets.

Each source's documents are ordered by a seeded hash, and a cumulative word count is computed in that order. A
source is repeated for as many full epochs as its budget allows, followed by a partial epoch for the remainder.
Only hashes and counts are sorted, which avoids shuffling the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
)

from playtally.functions.sql import aggregate, with_columns
from playtally.llm.columns import TEXT_OR_EMPTY, PassthroughColumns
from playtally.llm.prefix_sums import PrefixSums
from playtally.operators.joins import broadcast_if_small, null_safe_join
from playtally.runtime import reliable_checkpoint

_SORT_KEY = "struct(draw, size)"
_WEIGHT_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mixture.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is instead assigned cyclically
    to the sources in code point order, nulls last. The total budget is ``share`` times the corpus word count.
    Each source is capped at ``max_epochs`` epochs, and its excess budget is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


class DataMixture:
    """Applies a ``MixConfig`` to documents with a ``source`` column. Words are delimited by ASCII whitespace.

    - Null and empty texts have no words and are never sampled. Long texts are truncated like any other.
    - Null is a valid value for both ``source`` and ``doc_id``.
    - Duplicate rows count as separate documents. Results are deterministic regardless of input partitioning.
    - Empty input produces empty output. Other columns never affect the mixture.
    """

    def __init__(self, documents: DataFrame, config: MixConfig) -> None:
        self._counts_characters = "n_chars" in documents.columns
        self._carried = PassthroughColumns(documents)
        self._rows = self._carried.beside(
            doc_id="doc_id",
            source="CAST(source AS string)",
            size=rf"bigint(regexp_count({TEXT_OR_EMPTY}, r'\S+'))",
            draw=f"xxhash64({config.seed}L, doc_id, text)",
        )
        keys = _add_row_ids(self._rows.select("doc_id", "source", "draw", "size"))
        targets = compute_source_targets(
            aggregate(keys, ["source"], {"source_size": "sum(size)"}), config
        )
        budget = "bigint(bround(target))"
        epoch_size = "greatest(source_size, 1)"
        epoch_exprs = {
            "full_epochs": f"{budget} DIV {epoch_size}",
            "rest": f"{budget} % {epoch_size}",
        }
        self._targets = broadcast_if_small(with_columns(targets, epoch_exprs))
        cumulative_df = PrefixSums(
            keys, ["draw", "size", "row"], within=["source"], weight="size"
        ).attach(keys)
        self._cut = _add_last_epoch_words(
            null_safe_join(cumulative_df, self._targets, ["source"]),
            "rest - weight_before",
        )

    def quotas(self) -> DataFrame:
        """Return one row per document, with its ``size`` and the number of words ``taken`` across all epochs.

        For each source, ``taken`` sums to ``target`` rounded to the nearest integer.
        """
        taken_expr = "full_epochs * size + last_epoch_words AS taken"
        return self._cut.selectExpr(
            "doc_id", "size", "source_size", "target", taken_expr, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, repeating each document once per epoch that includes it.

        At most one copy per source is truncated to fit the budget; its ``n_chars`` is updated to match.
        """
        text_col = self._carried.neutral_name("text")
        num_copies = "int(IF(size > 0, full_epochs + int(last_epoch_words > 0), 0))"
        copies = self._cut_rows().selectExpr(
            "*", f"posexplode(array_repeat(TRUE, {num_copies})) AS (epoch, is_copy)"
        )
        is_truncated = "epoch = full_epochs AND last_epoch_words < size"
        prefix = rf"array_join(slice(split({text_col}, r'(?<=\S)(?=\s)'), 1, int(last_epoch_words)), '')"
        overrides = {"text": f"IF({is_truncated}, {prefix}, {text_col})"}
        if self._counts_characters:
            overrides["n_chars"] = (
                f"IF({is_truncated}, char_length({prefix}), {self._carried.neutral_name('n_chars')})"
            )
        return self._carried.restore(copies, **overrides)

    def _cut_rows(self) -> DataFrame:
        """Add ``last_epoch_words`` to the full rows using each source's cutoff key, which avoids sorting the text.

        An extra prefix sum is needed only for duplicate rows that share the cutoff key.
        """
        key_aggs = {"words": "sum(last_epoch_words)", "repeats": "count(*) > 1"}
        last_epoch_keys = aggregate(
            self._cut, ["source", "draw", "size"], key_aggs
        ).filter("words > 0")
        max_keys = aggregate(
            last_epoch_keys,
            ["source"],
            {"last": f"max(struct({_SORT_KEY} AS key, words, repeats))"},
        )
        cutoffs = broadcast_if_small(
            null_safe_join(
                self._targets.select("source", "full_epochs"),
                max_keys,
                ["source"],
                "left",
            )
        )
        df = null_safe_join(self._rows, cutoffs, ["source"])
        remaining_words = f"CASE WHEN {_SORT_KEY} < last.key THEN size WHEN {_SORT_KEY} = last.key THEN last.words ELSE 0 END"
        if cutoffs.filter("last.repeats").isEmpty():
            return _add_last_epoch_words(df, remaining_words)
        is_cutoff_duplicate = expr(f"(last.repeats AND {_SORT_KEY} = last.key) IS TRUE")
        duplicates_df = _add_row_ids(df.filter(is_cutoff_duplicate))
        cumulative_df = PrefixSums(
            duplicates_df, ["row"], within=["source"], weight="size"
        ).attach(duplicates_df)
        other_df = _add_last_epoch_words(
            df.filter(~is_cutoff_duplicate), remaining_words
        )
        return other_df.union(
            _add_last_epoch_words(cumulative_df, "last.words - weight_before").select(
                other_df.columns
            )
        )


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and checkpoint, so that any number of duplicates can be spread across tasks."""
    return reliable_checkpoint(df.withColumn("row", monotonically_increasing_id()))


def _add_last_epoch_words(df: DataFrame, remaining_words: str) -> DataFrame:
    return with_columns(
        df, {"last_epoch_words": f"greatest(0, least(size, {remaining_words}))"}
    )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row per ``source`` and its ``source_size``.

    All sources get the same number of words per unit of weight, up to their epoch cap. Sources are never
    collected into a single task, so this scales to high cardinalities such as one source per website.
    """
    weighted_df = reliable_checkpoint(_add_source_weights(source_sizes, config.weights))
    cap = col("source_size") * float(config.max_epochs)
    return weighted_df.withColumn(
        "target",
        least(cap, col("weight") * _solve_words_per_weight(weighted_df, config)),
    ).drop("weight")


def _solve_words_per_weight(weighted_df: DataFrame, config: MixConfig) -> float:
    """Find the words per unit of weight by water-filling, until uncapped sources absorb the capped sources' excess.

    Each iteration at least halves either the excess or the uncapped weight, so it converges quickly.
    """
    rate = 0.0
    while True:
        is_capped = f"weight * {rate}D >= source_size * {float(config.max_epochs)}D"
        # Sum as decimals for determinism; floating-point addition is order-dependent.
        total_words, capped_words, uncapped_weight = weighted_df.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, source_size, 0))",
            f"double(sum(CAST(IF({is_capped}, 0, weight) AS decimal(38, 18))))",
        ).first()
        next_rate = (
            (config.share * total_words - config.max_epochs * capped_words)
            / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _add_source_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = pa.table(
            [list(weights), list(weights.values())], schema=_WEIGHT_SCHEMA
        )
        return null_safe_join(
            source_sizes,
            source_sizes.sparkSession.createDataFrame(lookup),
            ["source"],
            "left",
        ).fillna(0, ["weight"])
    sources = reliable_checkpoint(source_sizes.withColumn("unnamed", isnull("source")))
    ranked_df = PrefixSums(sources, ["unnamed", "source"]).attach(sources)
    weight = lit([float(weight) for weight in weights])[
        col("rows_before") % len(weights)
    ]
    return ranked_df.select("source", "source_size", weight.alias("weight"))
