"""Small datasets for the report's charts, derived from the session and player tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.sql import aggregate, literal
from playtally.operators.grids import with_share_of_total
from playtally.schema import PLAYER_ID

SESSION_CHART_DIMENSIONS = ("session_duration_seconds", "last_event_name")
NEWEST_PLAYERS_LIMIT = 100


def session_kinds(sessions: DataFrame) -> DataFrame:
    """Count sessions by last event and duration in whole minutes, the only dimensions the session charts need."""
    group_keys = [
        "floor(session_duration_seconds / 60D) * 60 AS session_duration_seconds",
        "last_event_name",
    ]
    return aggregate(sessions, group_keys, {"sessions": "count(*)"})


def duration_histogram(
    sessions: DataFrame, bin_minutes: int = 1, weight: str = "1"
) -> DataFrame:
    """Count sessions per duration bin, weighted by ``weight``. Lower edges are inclusive; empty bins are omitted."""
    lower_edge = (
        f"floor(session_duration_seconds / {60 * bin_minutes}D) * {bin_minutes}"
    )
    bin_edges = [
        f"{lower_edge} AS minute_from",
        f"{lower_edge} + {bin_minutes} AS minute_to",
    ]
    counts = aggregate(sessions, bin_edges, {"session_count": f"sum({weight})"})
    return with_share_of_total(counts, "session_count", "share")


def count_sessions_by_last_event(sessions: DataFrame, weight: str = "1") -> DataFrame:
    """Count sessions by last event, most frequent first."""
    counts = aggregate(
        sessions, ["last_event_name"], {"session_count": f"sum({weight})"}
    )
    return counts.orderBy(desc("session_count"), "last_event_name")


def count_inactive_players_by_last_event(
    players: DataFrame, today: date, rules: Rules = DEFAULT_RULES, weight: str = "1"
) -> DataFrame:
    """Count inactive players by last event, most frequent first. Rows are weighted by ``weight``."""
    inactive_players = players.filter(
        f"datediff({literal(today)}, last_event_date) > {rules.inactive_days}"
    )
    counts = aggregate(
        inactive_players, ["last_event_name"], {"user_count": f"sum({weight})"}
    )
    return counts.orderBy(desc("user_count"), "last_event_name")


def newest_players(players: DataFrame, count: int = NEWEST_PLAYERS_LIMIT) -> DataFrame:
    """Return the players with the latest first event dates, ranked from 1. Ties are broken by ascending player id."""
    recent_players = players.orderBy(desc("first_event_date"), PLAYER_ID).limit(count)
    return recent_players.selectExpr(
        f"row_number() OVER (ORDER BY first_event_date DESC, {PLAYER_ID}) AS list_position",
        "*",
    )
