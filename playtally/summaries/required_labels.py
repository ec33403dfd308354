"""Validate the labels that summaries depend on. A label missing from the dictionary silently zeroes its metric."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.labels import Labels
from playtally.functions.sql import aggregate, count_equal, literal
from playtally.summaries.incidents import AD_EVENTS
from playtally.summaries.sessions import session_passive_events

# Event parameters required by the label check.
CHECKED_PARAMS = (
    "currency_name",
    "menu_name",
    "mini_game_ri",
    "spent_to",
    "where_its_spent",
)

_COUNTED_EVENTS = (
    "Session Started",
    "First Open",
    "Question Started",
    "Question Completed",
    "Game Ended",
    "Menu Opened",
    "App Exception",
    "Spent Virtual Currency",
)


def required_labels(rules: Rules = DEFAULT_RULES) -> list[tuple[str, str]]:
    """Return the distinct (field, label) pairs that the summaries require."""
    vocabulary = rules.vocabulary
    labels_by_field = {
        "event_name": (
            *AD_EVENTS,
            *session_passive_events(rules),
            *_COUNTED_EVENTS,
            rules.starting_gold_event,
        ),
        "currency_name": ("Gold", "Energy"),
        "menu_name": (vocabulary.scroll_menu_name,),
        "mini_game_ri": (vocabulary.wheel_impression_ri,),
        "spent_to": (
            vocabulary.alicin_name,
            vocabulary.cauldron_name,
            vocabulary.coffee_name,
        ),
        "shop_consumable_item": (
            vocabulary.potion_name,
            vocabulary.incense_name,
            vocabulary.amulet_name,
        ),
    }
    return list(
        dict.fromkeys(
            (field, label)
            for field, labels in labels_by_field.items()
            for label in labels
        )
    )


def label_count_exprs(rules: Rules = DEFAULT_RULES) -> dict[tuple[str, str], str]:
    """Map each required (field, label) pair to an aggregate expression that counts matching enriched events."""
    return {
        (field, label): count_equal(
            f"event_params__{field}" if field in CHECKED_PARAMS else field, label
        )
        for field, label in required_labels(rules)
    }


def unpivot_label_counts(
    df: DataFrame, count_exprs: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Evaluate ``count_exprs`` and unpivot to one row per field and label, with the result in ``event_count``."""
    stack_args = ", ".join(
        f"{literal(field)}, {literal(label)}, _{index}"
        for index, (field, label) in enumerate(count_exprs)
    )
    totals = aggregate(
        df, [], {f"_{index}": expr for index, expr in enumerate(count_exprs.values())}
    )
    return totals.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (field_name, label, event_count)"
    )


def label_check(
    enriched: DataFrame, labels: Labels, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each required label with its raw values, event count and status (``missing``, ``unseen`` or ``ok``)."""
    return with_label_status(
        unpivot_label_counts(enriched, label_count_exprs(rules)), labels
    )


def with_label_status(label_counts: DataFrame, labels: Labels) -> DataFrame:
    """Add each label's raw values and status to the output of ``unpivot_label_counts``."""
    raw_values = aggregate(
        labels.table,
        ["field_name", "label"],
        {"raw": "sort_array(collect_set(raw_value))"},
    )
    return label_counts.join(raw_values, ["field_name", "label"], "left").selectExpr(
        "field_name",
        "label",
        "coalesce(raw, array()) AS raw_values",
        "event_count",
        "CASE WHEN raw IS NULL THEN 'missing' WHEN event_count = 0 THEN 'unseen' ELSE 'ok' END AS status",
    )
