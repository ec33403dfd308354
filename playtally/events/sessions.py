"""Enrich events with session context: timing, lag/lead values and forward-filled progress."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.numbers import round_half_even, to_fixed_point
from playtally.functions.sql import Expressions, is_in, with_columns
from playtally.functions.times import micros_to_seconds
from playtally.operators.timeline import (
    ROW_NUMBER,
    ForwardFill,
    Lead,
    GroupAggregate,
    Lag,
    Timeline,
)
from playtally.schema import IN_SESSION, SESSION_KEY

# Only question events report progress; subsequent events belong to the same question.
PROGRESS_COLUMNS = (
    "event_params__character_name",
    "event_params__current_tier",
    "event_params__current_qi",
)
# Event parameters required by ``add_session_context``.
SESSION_CONTEXT_PARAMS = (
    "ga_session_id",
    "character_name",
    "current_tier",
    "current_qi",
    "menu_name",
)

_FORWARD_FILL_SPECS = {f"_{name}": ForwardFill(name) for name in PROGRESS_COLUMNS}
_START_TIME = "IF(raw_event_name = 'session_start', event_timestamp, NULL)"

# Session columns shared by nested and prelabelled exports. They are null outside a session.
SESSION_CONTEXT_SPECS = {
    "session_start_time": GroupAggregate("timestamp_micros(event_timestamp)", "min"),
    "session_end_time": GroupAggregate("timestamp_micros(event_timestamp)", "max"),
    "session_event_no": ROW_NUMBER,
    "prev_event_name": Lag("raw_event_name"),
    "prev_event_menu": Lag("event_params__menu_name"),
}


def is_play_event(rules: Rules = DEFAULT_RULES) -> str:
    """Return a predicate matching foreground events, which indicate that the game was open."""
    return f"NOT {is_in('raw_event_name', rules.background_events)}"


def if_in_session(value: str, otherwise: str = "NULL") -> str:
    return f"IF({IN_SESSION}, {value}, {otherwise})"


def play_duration_millis(rules: Rules = DEFAULT_RULES) -> str:
    """Return a session-level aggregate of the milliseconds from the first start event to the last play event.

    The result is null without a start event. Use it to derive ``session_duration_seconds`` without a window.
    """
    return _millis_between(*play_time_bounds(rules).values())


def play_time_bounds(rules: Rules = DEFAULT_RULES) -> Expressions:
    """Return partial aggregates for the start and last play times. Merge them by min and max for ``seconds_between``."""
    return {
        "started": f"min({_START_TIME})",
        "played": f"max({_play_event_timestamp(rules)})",
    }


def seconds_between(start: str, end: str) -> str:
    return f"{_millis_between(start, end)} / 1000D"


def add_session_context(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the session's duration, start and end, the previous event and the time until the next event.

    Character, tier and countdown are forward-filled independently; ``tier_inherited`` flags filled tiers.
    Events outside a session keep their own progress. Requires a single shuffle and sort.
    """
    window_specs = {
        **SESSION_CONTEXT_SPECS,
        **_FORWARD_FILL_SPECS,
        "_started": GroupAggregate(_START_TIME, "min"),
        "_played": GroupAggregate(_play_event_timestamp(rules), "max"),
        "_next": Lead("event_timestamp"),
    }
    windowed_df = Timeline.of(events, SESSION_KEY).scan(events, window_specs)
    session_millis = if_in_session(_millis_between("_started", "_played"))
    seconds_to_next = round_half_even(
        micros_to_seconds("coalesce(_next - event_timestamp, 0L)"), 3
    )
    columns = {
        "session_duration_seconds": f"{session_millis} / 1000D",
        "session_duration_minutes": round_half_even(
            f"{session_millis} / 1000D / 60D", 2
        ),
        "session_duration_hours": round_half_even(
            f"{session_millis} / 1000D / 3600D", 3
        ),
        "event_duration_seconds": if_in_session(seconds_to_next, "0D"),
        "tier_inherited": if_in_session(
            "event_params__current_tier IS NULL AND _event_params__current_tier IS NOT NULL",
            "FALSE",
        ),
        **{name: if_in_session(name) for name in SESSION_CONTEXT_SPECS},
        **_filled_progress_columns(),
    }
    return with_columns(windowed_df, columns).drop(
        *(name for name in window_specs if name not in columns)
    )


def forward_fill_session_progress(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Add row numbers and forward-fill character, tier and countdown, without the other session columns.

    The input may omit events that have none of the three.
    """
    windowed_df = timeline.scan(
        events, {**_FORWARD_FILL_SPECS, "session_event_no": ROW_NUMBER}
    )
    return with_columns(windowed_df, _filled_progress_columns()).drop(
        *_FORWARD_FILL_SPECS
    )


def _filled_progress_columns() -> dict[str, str]:
    return {name: if_in_session(f"_{name}", name) for name in PROGRESS_COLUMNS}


def _play_event_timestamp(rules: Rules) -> str:
    return f"IF({is_play_event(rules)}, event_timestamp, NULL)"


def _millis_between(start: str, end: str) -> str:
    return to_fixed_point(micros_to_seconds(f"{end} - {start}"), 3)
