"""Question-level metrics, per session and as character-by-question matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.numbers import safe_ratio, to_fixed_point
from playtally.functions.sql import (
    aggregate,
    count_equal,
    filter_without_pushdown,
    with_columns,
)
from playtally.operators.grids import densify_along_axis, build_axis, pivot_wide
from playtally.runtime import reliable_checkpoint
from playtally.schema import PLAYER_ID, SESSION_ID
from playtally.summaries import measures

# Question key field -> source column in the enriched events.
QUESTION_COLUMNS = {
    "character_name": "event_params__character_name",
    "tier": "event_params__current_tier",
    "question_index": "event_params__current_question_index",
}
# Ratio column -> numerator column. The denominator is always the number of question starts.
RATIO_NUMERATORS = {
    "wrong_answer_ratio": "answered_wrong",
    "ads_watch_ratio": "ads_watched",
    "alicin_use_ratio": "alicin_used",
    "coffee_use_ratio": "coffee_used",
    "cauldron_use_ratio": "cauldron_used",
    "scroll_use_ratio": "scroll_opened",
}
ITEM_USE_RATIOS = tuple(
    name for name in RATIO_NUMERATORS if name.endswith("_use_ratio")
)


def question_key_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    return [
        "question_address",
        *QUESTION_COLUMNS.values(),
        SESSION_ID,
        *[PLAYER_ID] * rules.separate_shared_session_ids,
    ]


def count_question_events(
    enriched: DataFrame, rules: Rules = DEFAULT_RULES, **extra_aggregates: str
) -> DataFrame:
    """Count starts, answers, purchases, item use and ads per question and session id, plus any ``extra_aggregates``."""
    vocabulary = rules.vocabulary
    energy_exprs = measures.energy_item_count_exprs(vocabulary)
    count_exprs = {
        **measures.event_count_exprs(question_started="Question Started"),
        "potions_bought": count_equal("shop_consumable_item", vocabulary.potion_name),
        "incense_bought": count_equal("shop_consumable_item", vocabulary.incense_name),
        "amulet_bought": count_equal("shop_consumable_item", vocabulary.amulet_name),
        **{
            name: energy_exprs[name]
            for name in ("alicin_used", "coffee_used", "cauldron_used")
        },
        **measures.scroll_count_exprs(vocabulary),
        **measures.event_count_exprs(answered_correct="Question Completed"),
        "answered_wrong": "coalesce(sum(event_params__answered_wrong), 0L)",
        **measures.event_count_exprs(ads_watched="Ad Rewarded"),
    }
    question_events = filter_without_pushdown(
        enriched, f"question_address IS NOT NULL AND {SESSION_ID} IS NOT NULL"
    )
    return aggregate(
        question_events, question_key_columns(rules), count_exprs | extra_aggregates
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    return with_columns(
        counts,
        {
            name: safe_ratio(count, "question_started", 3)
            for name, count in RATIO_NUMERATORS.items()
        },
    )


def question_table(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return question counts and per-start ratios. Ratios are 0 when there are no starts."""
    return with_ratios(count_question_events(enriched, rules))


def ratio_totals(questions: DataFrame) -> DataFrame:
    """Aggregate the question table by question into a row count (``rows``) and each ratio's sum in thousandths."""
    keys = [f"{column} AS {name}" for name, column in QUESTION_COLUMNS.items()]
    return aggregate(
        questions,
        keys,
        {
            "rows": "count(*)",
            **{name: f"sum({to_fixed_point(name, 3)})" for name in RATIO_NUMERATORS},
        },
    )


def _compute_mean_ratios(totals: DataFrame) -> DataFrame:
    """Compute each question's mean ratios, weighting all session ids equally."""
    return with_columns(
        totals, {name: f"{name} / (rows * 1000D)" for name in RATIO_NUMERATORS}
    ).drop("rows")


def build_heatmap_cells(questions: DataFrame) -> DataFrame:
    """Build all six matrices in long format, with a cell for every combination of observed character and question."""
    return heatmaps_from(ratio_totals(questions))


def heatmaps_from(totals: DataFrame) -> DataFrame:
    """Build the dense, long-format matrices from the output of ``ratio_totals``."""
    cells = reliable_checkpoint(
        with_columns(
            _compute_mean_ratios(totals), {"sort_name": "lower(character_name)"}
        )
    )
    character_axis = build_axis(cells, ["sort_name", "character_name"], "row_position")
    grid = densify_along_axis(
        character_axis,
        build_axis(cells, ["tier", "question_index"], "column_position"),
        "column_position",
    )
    id_columns = [*QUESTION_COLUMNS, "row_position", "column_position"]
    return (
        grid.join(cells, list(QUESTION_COLUMNS), "left")
        .unpivot(id_columns, list(RATIO_NUMERATORS), "metric", "mean_ratio")
        .selectExpr(
            "metric",
            *QUESTION_COLUMNS,
            "coalesce(mean_ratio, 0D) AS mean_ratio",
            "row_position",
            "column_position",
        )
    )


def pivot_heatmaps(questions: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot mean ratios for plotting: a row per metric and character, and a column such as ``T1-Q3`` per question."""
    cells = _compute_mean_ratios(ratio_totals(questions)).unpivot(
        list(QUESTION_COLUMNS), list(metrics), "metric", "mean_ratio"
    )
    pivot_exprs = {
        "title": "concat('T', tier, '-Q', question_index)",
        "place": "struct(tier, question_index)",
    }
    cells = reliable_checkpoint(with_columns(cells, pivot_exprs))
    wide = pivot_wide(
        cells, ["metric", "character_name"], "title", "mean_ratio", order="place"
    )
    return wide.orderBy("metric", lower("character_name"), "character_name")
