"""Classify purchases into spend categories."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.sql import literal, is_in, with_columns
from playtally.functions.text import any_word_pattern, first_match, strip_whitespace

SPEND_PARAMS = ("spent_to", "where_its_spent")
TARGET_COLUMN = "event_params__spent_to"
PLACE_COLUMN = "event_params__where_its_spent"

DOLL = "Doll"
PERMANENT = "Permanent Item"
CONSUMABLE = "Consumable Item"
BOARD = "Board Item"
KEY = "Key"
# Targets that are never classified as board items, even when purchased on the board.
_NON_BOARD_CATEGORIES = (DOLL, "Crystal Ball", PERMANENT, CONSUMABLE)
# Item name column for each category with multiple items.
ITEM_COLUMNS = {
    DOLL: "doll_name",
    PERMANENT: "shop_permanent_item",
    CONSUMABLE: "shop_consumable_item",
    BOARD: "board_item",
}


class _Category(NamedTuple):
    name: str
    fits: str
    item: str | None = None


def _build_categories(rules: Rules) -> list[_Category]:
    def build_keyword_category(name: str, keywords: tuple[str, ...]) -> _Category:
        pattern = any_word_pattern(keywords)
        return _Category(
            name,
            f"{TARGET_COLUMN} RLIKE {literal(pattern)}",
            first_match(TARGET_COLUMN, pattern),
        )

    is_board_item = f"{is_in(PLACE_COLUMN, rules.board_places)} AND ({is_in(TARGET_COLUMN, _NON_BOARD_CATEGORIES)}) IS NOT TRUE"
    return [
        _Category(
            DOLL,
            f"contains({TARGET_COLUMN}, 'doll')",
            strip_whitespace(f"substring_index({TARGET_COLUMN}, 'doll', 1)"),
        ),
        build_keyword_category(PERMANENT, rules.permanent_items),
        build_keyword_category(CONSUMABLE, rules.consumable_items),
        _Category(BOARD, is_board_item, TARGET_COLUMN),
        _Category(KEY, f"{TARGET_COLUMN} = 'key'"),
    ]


def add_spend_categories(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace each purchase's raw target with the first matching category and populate that category's item column."""
    categories = _build_categories(rules)
    category_cases = " ".join(
        f"WHEN {category.fits} THEN {literal(category.name)}" for category in categories
    )
    columns = {TARGET_COLUMN: f"CASE {category_cases} ELSE {TARGET_COLUMN} END"}
    for index, category in enumerate(categories):
        if category.item:
            exclusion_cases = " ".join(
                f"WHEN {earlier.fits} THEN NULL" for earlier in categories[:index]
            )
            columns[ITEM_COLUMNS[category.name]] = (
                f"CASE {exclusion_cases} WHEN {category.fits} THEN {category.item} END"
            )
    return with_columns(events, columns)
