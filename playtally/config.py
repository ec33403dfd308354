"""Game rules and vocabulary, as configuration that every job accepts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any


@dataclass(frozen=True)
class Vocabulary:
    """Edition-specific names for the game entities counted in the output tables.

    Renaming a term changes which values are matched, never the names of output columns.
    """

    special_character_for_offsets: str = "t"
    alicin_name: str = "AliCin"
    coffee_name: str = "Coffee"
    cauldron_name: str = "Cauldron"
    scroll_menu_name: str = "Scroll Menu"
    potion_name: str = "Potion"
    incense_name: str = "Incense"
    amulet_name: str = "Amulet"
    wheel_impression_ri: str = "Daily Spin"
    wheel_skip_ri: str = "spin_skipped"

    @classmethod
    def slots(cls) -> list[str]:
        return [field.name for field in fields(cls)]


@dataclass(frozen=True)
class Rules:
    """Configurable business rules for the game and its reports."""

    vocabulary: Vocabulary = Vocabulary()

    # Number of questions per tier, for regular characters and for the vocabulary's special character.
    tier_sizes: tuple[int, ...] = (16, 12, 12, 10)
    special_tier_sizes: tuple[int, ...] = (12, 12, 12, 10)

    # Keywords that identify shop items in a raw purchase value, and the spend locations that count as the board.
    permanent_items: tuple[str, ...] = (
        "dreamcatcher",
        "catcollar",
        "library1",
        "library2",
        "bugspray",
        "schedule",
        "crystal",
        "horseshoe",
    )
    consumable_items: tuple[str, ...] = ("potion", "ıncense", "amulet", "incense")
    board_places: tuple[str, ...] = ("board", "board_item")
    doll_price: int = 2000

    # Raw system events that carry a session ID but are sent long after play has stopped.
    background_events: tuple[str, ...] = ("app_remove", "app_update", "app_clear_data")
    # Raw events that mark a player as departed, unless the player has later events.
    departure_events: tuple[str, ...] = ("app_remove", "app_clear_data")
    # Labelled events that don't describe player activity.
    passive_events: tuple[str, ...] = (
        "App Removed",
        "App Data Cleared",
        "App Updated",
        "User Engagement",
        "Screen Viewed",
        "Firebase Campaign",
        "Starting Currencies",
    )
    starting_gold_event: str = "Starting Currencies"

    # Dayparts as (start hour, label): in device local time, and in UTC for events with no local time.
    local_dayparts: tuple[tuple[int, str], ...] = (
        (6, "Sabah"),
        (11, "Öğle"),
        (14, "Öğleden Sonra"),
        (17, "Akşam"),
        (23, "Gece"),
    )
    utc_dayparts: tuple[tuple[int, str], ...] = (
        (0, "Gece"),
        (6, "Sabah"),
        (12, "Öğle"),
        (18, "Akşam"),
    )

    # A session must exceed these durations to be included in the session table and the play-time ranking, respectively.
    min_session_seconds: int = 15
    min_ranked_session_seconds: int = 10
    # A player is inactive after more than `inactive_days` without activity, and churned after `churn_days` or more.
    inactive_days: int = 7
    churn_days: int = 14

    # Treat an empty string or zero in a parameter as a real value rather than as unset.
    keep_zeros: bool = False
    # Zero-based index of the token that holds the buff type in a buff's result string.
    buff_type_token: int = 1
    # Units per second of the export's server timestamp offset.
    server_offset_per_second: int = 1000
    # Add a session's duration to play time once per event rather than once per session.
    playtime_per_event: bool = False
    # Distinguish players who share a session ID in the daily, question and KPI tables.
    separate_shared_session_ids: bool = False
    # Count players rather than events in the daily table's Android and iOS columns.
    count_players_per_system: bool = False
    # Credit the tutorial only to players who watched it exactly once.
    tutorial_exactly_once: bool = False

    def __post_init__(self) -> None:
        if not self.tier_sizes or len(self.tier_sizes) != len(self.special_tier_sizes):
            raise ValueError(
                "tier_sizes and special_tier_sizes must list the same tiers, at least one"
            )

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object of overrides. Omitted settings keep their defaults."""
        overrides: Mapping[str, Any] = json.loads(text)
        unknown_keys = sorted(set(overrides) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        values = {name: _lists_to_tuples(value) for name, value in overrides.items()}
        return cls(
            **{**values, "vocabulary": Vocabulary(**overrides.get("vocabulary", {}))}
        )


def _lists_to_tuples(value: Any) -> Any:
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULT_RULES = Rules()
