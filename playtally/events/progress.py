"""Derive each event's question index and address from its progress columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.sessions import PROGRESS_COLUMNS
from playtally.functions.sql import literal, with_columns

QUESTION_ADDRESS = (
    "concat(event_params__character_name, ' - T: ', event_params__current_tier,"
    " ' - Q: ', event_params__current_question_index)"
)


def question_index(rules: Rules = DEFAULT_RULES) -> str:
    """Return the question's index within its tier: tier size + 1 - ``current_qi``, because the client counts down."""
    tier_size = _case_by_tier(rules.tier_sizes, rules.special_tier_sizes, rules)
    return f"IF(event_params__character_name IS NULL, NULL, try_subtract({tier_size} + 1, event_params__current_qi))"


def cumulative_index(index: str, rules: Rules = DEFAULT_RULES) -> str:
    """Return the question's index across all of the character's tiers. Unknown tiers use an offset of 0."""
    offsets, special_offsets = (
        list(accumulate(sizes[:-1], initial=0))
        for sizes in (rules.tier_sizes, rules.special_tier_sizes)
    )
    return f"try_add({index}, coalesce({_case_by_tier(offsets, special_offsets, rules)}, 0L))"


def is_unknown_tier(rules: Rules = DEFAULT_RULES) -> str:
    return f"event_params__current_tier NOT BETWEEN 1 AND {len(rules.tier_sizes)}"


def add_question_index(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add per-tier and cumulative question indexes. Must run before labelling, as it reads raw character names."""
    index = question_index(rules)
    return with_columns(
        events,
        {
            "event_params__current_question_index": index,
            "cumulative_question_index": cumulative_index(index, rules),
        },
    )


def add_question_address(events: DataFrame) -> DataFrame:
    """Add the question address shown in reports, or null if any component is null. Must run after labelling."""
    return with_columns(events, {"question_address": QUESTION_ADDRESS})


def unknown_tier_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return events whose progress columns are all non-null but whose tier is out of range."""
    return events.dropna(subset=PROGRESS_COLUMNS).filter(is_unknown_tier(rules))


def _case_by_tier(
    default_values: Sequence[int], special_values: Sequence[int], rules: Rules
) -> str:
    is_special = f"event_params__character_name = {literal(rules.vocabulary.special_character_for_offsets)}"
    cases = " ".join(
        f"WHEN {tier}L THEN IF({is_special}, {special_value}L, {default_value}L)"
        for tier, (default_value, special_value) in enumerate(
            zip(default_values, special_values), start=1
        )
    )
    return f"CASE event_params__current_tier {cases} END"
