"""Extract features from underscore-delimited mini-game result strings."""

from __future__ import annotations

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.sql import Expressions, literal
from playtally.functions.text import WORD_PATTERN, first_match

RESULT_COLUMN = "event_params__mini_game_ri"

_MAZE_HAND_PATTERN = f"(Woman|Man)Hand({WORD_PATTERN})"


def maze_features() -> Expressions:
    """Parse gender, hand and level from results such as ``maze_hand_ManHandOne_maze_level_2``."""
    features = {
        "maze_gender": first_match(_result_token(2), _MAZE_HAND_PATTERN, 1),
        "maze_hand": first_match(_result_token(2), _MAZE_HAND_PATTERN, 2),
        "maze_level": _result_token(5),
    }
    return _when_result_starts_with("maze_hand", features)


def buff_features(rules: Rules = DEFAULT_RULES) -> Expressions:
    """Parse the buff type and the gift and gold flags from results such as ``buff_FreeHint_gift_True_gold_False``."""
    features = {
        "buff_type": first_match(_result_token(rules.buff_type_token), WORD_PATTERN),
        "buff_gift": f"lower({_result_token(3)}) <=> 'true'",
        "buff_gold": f"lower({_result_token(5)}) <=> 'true'",
    }
    return _when_result_starts_with("buff", features)


def earned_buff_features() -> Expressions:
    """Parse the earned buff type from results such as ``earned_buff_DoubleGold``."""
    return _when_result_starts_with(
        "earned_buff", {"earned_buff_type": first_match(_result_token(2), WORD_PATTERN)}
    )


def mini_game_features(rules: Rules = DEFAULT_RULES) -> Expressions:
    return maze_features() | buff_features(rules) | earned_buff_features()


def _result_token(index: int) -> str:
    return f"get(split({RESULT_COLUMN}, '_'), {index})"


def _when_result_starts_with(prefix: str, features: Expressions) -> Expressions:
    return {
        name: f"IF(startswith({RESULT_COLUMN}, {literal(prefix)}), {expr}, NULL)"
        for name, expr in features.items()
    }
