"""Player summary tables, with one row per player.

Events are aggregated in two stages, by session and then by player, using mergeable aggregates.
A player's events are never buffered in a window or array, so a skewed player id (such as a
test farm) costs no more than the same events spread across many players.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.prelabelled import SPAN_MICROS
from playtally.events.sessions import play_duration_millis
from playtally.functions.numbers import round_half_even
from playtally.functions.ordering import stamped
from playtally.functions.rollups import (
    Rollup,
    Rollups,
    aggregate_in_two_stages,
    sum_rollups,
)
from playtally.functions.sql import count_equal, to_int_flag, is_in, with_columns
from playtally.functions.times import MINUTE
from playtally.schema import HAS_PLAYER, PLAYER_ID, SESSION_ID
from playtally.summaries import measures

ENGAGED_MINUTES = 10
# Event parameters required by the player table.
PLAYER_PARAMS = ("ga_session_id", "character_name", "mini_game_ri", "tutorial_video")
CHARACTERS_OPENED = "total_characters_opened"

# Profile column -> source event column. The first non-null value is used.
PROFILE_SOURCES = {
    "country": "geo__country",
    "install_source": "app_info__install_source",
    "operating_system": "device__operating_system",
    "operating_system_version": "device__operating_system_version",
    "is_limited_ad_tracking": "device__is_limited_ad_tracking",
    "device_language": "device__language",
}
TUTORIAL_VIEWS = count_equal("event_params__tutorial_video", "tutorial_video")


def first_non_null(column: str) -> Rollup:
    return Rollup(f"min({stamped(column)})", "min({}).value")


def sum_over_sessions(duration_expr: str, result_template: str = "{}") -> Rollup:
    """Sum a duration over a player's sessions (0 if there are none), substituting it for ``{}`` in ``result_template``."""
    return Rollup(
        f"IF({SESSION_ID} IS NULL, NULL, {duration_expr})",
        result_template.format("coalesce(sum({}), 0L)"),
    )


ENGAGEMENT_ROLLUPS = {
    "first_event_date": Rollup("min(event_date)", "min({})"),
    "total_sessions": sum_over_sessions("1L"),
    CHARACTERS_OPENED: Rollup(None, "count(met)"),
}
PROFILE_ROLLUPS = {
    name: first_non_null(column) for name, column in PROFILE_SOURCES.items()
}
START_VERSION_ROLLUPS = {"start_version": first_non_null("app_info__version")}
LATEST_VERSION_ROLLUPS = {
    "version": Rollup(f"max({stamped('app_info__version')})", "max({}).value")
}
ACTIVITY_ROLLUPS = {
    **sum_rollups(
        measures.event_count_exprs(
            total_ads_watched="Ad Rewarded",
            total_questions_answered="Question Completed",
            game_ended="Game Ended",
        )
    ),
    "tutorial_completed": Rollup(TUTORIAL_VIEWS, "sum({})"),
    "second_session": Rollup(
        count_equal("event_name", "Session Started"), to_int_flag("sum({}) > 1")
    ),
}
KEY_EVENT_ROLLUPS = sum_rollups(
    measures.event_count_exprs(
        ad_rewarded="Ad Rewarded",
        question_completed="Question Completed",
        game_ended="Game Ended",
        app_removed="App Removed",
        session_started="Session Started",
    )
)


def playtime_rollups(rules: Rules = DEFAULT_RULES) -> Rollups:
    millis = play_duration_millis(rules) + (
        " * count(*)" if rules.playtime_per_event else ""
    )
    minutes = round_half_even("{} / 60000D", 2)
    return {
        "total_playtime_minutes": sum_over_sessions(millis, minutes),
        "passed_10_min": sum_over_sessions(
            millis, to_int_flag(f"{minutes} >= {ENGAGED_MINUTES}")
        ),
    }


def last_event_rollups(rules: Rules = DEFAULT_RULES) -> Rollups:
    """Return rollups for a player's latest non-passive event. Both are null if all their events are passive."""
    is_action = f"NOT {is_in('event_name', rules.passive_events)}"
    latest_action = f"max({stamped('event_name', is_action)})"
    return {
        "last_event_date": Rollup(f"max(IF({is_action}, event_date, NULL))", "max({})"),
        "last_event_name": Rollup(latest_action, "max({}).value"),
    }


def aggregate_by_player(events: DataFrame, rollups: Mapping[str, Rollup]) -> DataFrame:
    """Compute the rollups for each player. Events with a null session id are aggregated like one extra session.

    To count distinct characters in the same scan, an event with a character is exploded into a second row,
    grouped by the character name in ``met``. These groups have a null session id and null partial aggregates.
    """
    events = events.filter(HAS_PLAYER)
    if CHARACTERS_OPENED not in rollups:
        return aggregate_in_two_stages(events, [PLAYER_ID], [SESSION_ID], rollups)
    character_col = "event_params__character_name"
    events = events.selectExpr(
        "*",
        f"explode(IF({character_col} IS NULL, array(NULL), array(NULL, {character_col}))) AS met",
    )
    session_rollups = {
        name: rollup._replace(
            per_part=rollup.per_part and f"IF(met IS NULL, {rollup.per_part}, NULL)"
        )
        for name, rollup in rollups.items()
    }
    events = with_columns(events, {SESSION_ID: f"IF(met IS NULL, {SESSION_ID}, NULL)"})
    return aggregate_in_two_stages(
        events, [PLAYER_ID], [SESSION_ID, "met"], session_rollups
    )


def last_actions(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each player's last action. Sessions are not needed, so no event parameters are read."""
    without_sessions = with_columns(events, {SESSION_ID: "CAST(NULL AS BIGINT)"})
    return aggregate_by_player(without_sessions, last_event_rollups(rules))


def player_rollups(rules: Rules = DEFAULT_RULES) -> Rollups:
    """Return the rollups that define the player table's columns."""
    playtime = playtime_rollups(rules)
    return {
        **ENGAGEMENT_ROLLUPS,
        "total_playtime_minutes": playtime["total_playtime_minutes"],
        **PROFILE_ROLLUPS,
        **LATEST_VERSION_ROLLUPS,
        **ACTIVITY_ROLLUPS,
        **last_event_rollups(rules),
        **sum_rollups(measures.wheel_count_exprs(rules.vocabulary)),
        "passed_10_min": playtime["passed_10_min"],
    }


def player_table(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate labelled events into each player's profile, play time, activity counts and last action."""
    return aggregate_by_player(events, player_rollups(rules))


def extended_player_table(
    prelabelled: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the player table for a renamed edition: profile, first and latest version, play time and key events."""
    rollups = {
        **ENGAGEMENT_ROLLUPS,
        **PROFILE_ROLLUPS,
        **START_VERSION_ROLLUPS,
        **LATEST_VERSION_ROLLUPS,
        "total_playtime_minutes": sum_over_sessions(
            SPAN_MICROS, round_half_even(f"{{}} / {MINUTE}D", 2)
        ),
        **KEY_EVENT_ROLLUPS,
        **last_event_rollups(rules),
    }
    return aggregate_by_player(prelabelled, rollups)
