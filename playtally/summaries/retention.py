"""Player retention and lifecycle metrics.

Retention is computed from events deduplicated by player and date. A player has at most one row
per calendar day, so per-player window partitions stay small regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.numbers import safe_ratio
from playtally.functions.sql import aggregate, to_aliased_columns, with_columns
from playtally.functions.times import DAY, epoch_micros, utc_date
from playtally.operators.joins import null_safe_join
from playtally.schema import HAS_PLAYER, PLAYER_ID, SESSION_ID

HORIZONS = (1, 7, 30)

# Player status labels used by the dashboards.
CHURNED = "Bırakmış"
NEW = "Yeni"
ACTIVE = "Aktif"
DORMANT = "dormant"


def player_days(events: DataFrame) -> DataFrame:
    """Return each player's active dates, with their ``first_date`` and the ``day_offset`` from it."""
    active_dates = events.filter(HAS_PLAYER).select(PLAYER_ID, "event_date").distinct()
    first_date = f"min(event_date) OVER (PARTITION BY {PLAYER_ID} ORDER BY event_date)"
    return with_columns(
        active_dates,
        {"first_date": first_date, "day_offset": f"datediff(event_date, {first_date})"},
    )


def with_day_offset(events: DataFrame) -> DataFrame:
    """Add ``first_date`` and ``day_offset`` to every event; both are null for events without a player id."""
    first_dates = aggregate(
        events.filter(HAS_PLAYER), [PLAYER_ID], {"first_date": "min(event_date)"}
    )
    with_first_date = null_safe_join(events, first_dates, [PLAYER_ID], "left")
    return with_columns(
        with_first_date, {"day_offset": "datediff(event_date, first_date)"}
    )


def count_retained_users(
    events: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row with ``total_users`` and ``retained_<n>``, the players active exactly n days after their first day."""
    retained_exprs = {
        f"retained_{days}": f"count_if(day_offset = {days})" for days in horizons
    }
    return aggregate(
        player_days(events),
        [],
        {"total_users": "count_if(day_offset = 0)", **retained_exprs},
    )


def retention_pct(retained_col: str) -> str:
    """Return SQL for retained players as a percentage of all players, including those too new to reach the horizon."""
    return safe_ratio(f"100 * {retained_col}", "total_users", 2)


def retention_by_horizon(
    events: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    stack_args = ", ".join(f"{days}, retained_{days}" for days in horizons)
    retained_counts = count_retained_users(events, horizons).selectExpr(
        f"stack({len(horizons)}, {stack_args}) AS (horizon_days, retained_users)",
        "total_users",
    )
    return with_columns(
        retained_counts, {"retention_pct": retention_pct("retained_users")}
    )


def build_player_lifecycle(
    events: DataFrame,
    as_of: date | datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each player's lifetime, recency, churn and retention flags, and status. ``as_of`` defaults to now."""
    as_of_micros = epoch_micros(as_of or datetime.now(UTC))
    as_of_date = utc_date(f"{as_of_micros}L")
    total_exprs = {
        "first_micros": "min(event_timestamp)",
        "last_micros": "max(event_timestamp)",
        "total_sessions": f"count(DISTINCT {SESSION_ID})",
        "total_events": "count(*)",
        "active_days": "count(DISTINCT event_date)",
    }
    first_date = utc_date("first_micros")
    last_date = utc_date("last_micros")
    lifetime_days = f"datediff({last_date}, {first_date})"
    days_inactive = f"datediff({as_of_date}, {last_date})"
    columns = {
        "first_seen": "timestamp_micros(first_micros)",
        "last_seen": "timestamp_micros(last_micros)",
        "total_sessions": "total_sessions",
        "total_events": "total_events",
        "lifetime_days": lifetime_days,
        "days_since_last_seen": days_inactive,
        "is_churned": f"{days_inactive} >= {rules.churn_days}",
        "is_retained_1d": f"{lifetime_days} >= 0",
        "is_retained_7d": f"{lifetime_days} >= 7",
        "is_retained_30d": f"{lifetime_days} >= 30",
        "active_days": "active_days",
        "is_active_1d": "active_days >= 2",
        "is_active_7d": "active_days >= 7",
        "is_active_30d": "active_days >= 30",
        "is_active_yesterday": f"last_micros >= {as_of_micros - DAY}",
        "user_status": f"""CASE
            WHEN {days_inactive} >= {rules.churn_days} THEN '{CHURNED}'
            WHEN datediff({as_of_date}, {first_date}) < {rules.inactive_days} THEN '{NEW}'
            WHEN {days_inactive} < {rules.inactive_days} THEN '{ACTIVE}'
            ELSE '{DORMANT}' END""",
    }
    return aggregate(events.filter(HAS_PLAYER), [PLAYER_ID], total_exprs).select(
        PLAYER_ID, *to_aliased_columns(columns)
    )
