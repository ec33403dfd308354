"""Groups of aggregate expressions shared by several tables.

Each group maps column names to aggregate expressions. A table combines the groups it needs
in a single ``groupBy``, which avoids joins.
"""

from __future__ import annotations

from playtally.config import Rules, Vocabulary
from playtally.events.mini_games import RESULT_COLUMN
from playtally.events.spending import CONSUMABLE, TARGET_COLUMN
from playtally.functions.sql import Expressions, count_equal, to_int_flag, literal

GOLD_PARAMS = ("currency_name", "gold", "earned_amount", "spent_amount")


def event_count_exprs(**event_names: str) -> Expressions:
    """Map each output column to an expression that counts rows with the given labelled event name."""
    return {
        column: count_equal("event_name", name) for column, name in event_names.items()
    }


def wheel_count_exprs(vocabulary: Vocabulary) -> Expressions:
    """Return count expressions for prize wheel impressions, skips and spins.

    The game does not log spins, so they are derived as impressions minus skips and may be negative.
    """
    impressions = count_equal(RESULT_COLUMN, vocabulary.wheel_impression_ri)
    skips = count_equal(RESULT_COLUMN, vocabulary.wheel_skip_ri)
    return {
        "wheel_impression": impressions,
        "wheel_skips": skips,
        "wheel_spins": f"{impressions} - {skips}",
    }


def consumable_count_exprs(vocabulary: Vocabulary) -> Expressions:
    items = {
        "potions_bought": vocabulary.potion_name,
        "incenses_bought": vocabulary.incense_name,
        "amulets_bought": vocabulary.amulet_name,
    }
    is_consumable = f"{TARGET_COLUMN} = {literal(CONSUMABLE)}"
    return {
        column: count_equal("shop_consumable_item", item, is_consumable)
        for column, item in items.items()
    }


def energy_item_count_exprs(vocabulary: Vocabulary) -> Expressions:
    items = {
        "alicin_used": vocabulary.alicin_name,
        "cauldron_used": vocabulary.cauldron_name,
        "coffee_used": vocabulary.coffee_name,
    }
    return {column: count_equal(TARGET_COLUMN, item) for column, item in items.items()}


def scroll_count_exprs(vocabulary: Vocabulary) -> Expressions:
    is_menu_opened = "event_name = 'Menu Opened'"
    return {
        "scroll_opened": count_equal(
            "event_params__menu_name", vocabulary.scroll_menu_name, is_menu_opened
        )
    }


def gold(rules: Rules) -> Expressions:
    """Return aggregate expressions for a session's gold balance.

    Dolls can be bought on credit, which appears as spending more than the starting and earned gold combined.
    """

    def sum_if(amount: str, condition: str) -> str:
        return f"coalesce(sum(IF({condition}, {amount}, NULL)), 0D)"

    is_gold = "event_params__currency_name = 'Gold'"
    starting = sum_if(
        "event_params__gold", f"event_name = {literal(rules.starting_gold_event)}"
    )
    gained = sum_if(
        "event_params__earned_amount",
        f"event_name = 'Earned Virtual Currency' AND {is_gold}",
    )
    spent = sum_if(
        "event_params__spent_amount",
        f"event_name = 'Spent Virtual Currency' AND {is_gold}",
    )
    return {
        "gold_starting": starting,
        "gold_gained": gained,
        "gold_spent": spent,
        "gold_delta": f"{gained} - {spent}",
        "is_depted_for_doll": debt_flag_expr(starting, gained, spent, rules),
    }


def debt_flag_expr(starting: str, gained: str, spent: str, rules: Rules) -> str:
    return to_int_flag(
        f"{spent} >= {rules.doll_price} AND {spent} > {starting} + {gained}"
    )
