"""The twenty headline KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.sessions import if_in_session, play_duration_millis
from playtally.functions.numbers import safe_ratio, to_fixed_point
from playtally.functions.sql import (
    Expressions,
    aggregate,
    to_aliased_columns,
    with_columns,
)
from playtally.functions.times import utc_date
from playtally.schema import HAS_PLAYER, SESSION_KEY, SESSION_ID
from playtally.summaries import measures
from playtally.summaries.days import count_distinct_sessions
from playtally.summaries.players import TUTORIAL_VIEWS
from playtally.summaries.retention import HORIZONS, retention_pct

# The event parameters required to compute the KPIs.
KPI_PARAMS = ("ga_session_id", "tutorial_video")
EVENT_COUNTS = measures.event_count_exprs(
    ads="Ad Rewarded", exceptions="App Exception", ad_failures="Ad Load Failed"
)


def kpi_row(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the user, session, ad, retention, error and tutorial completion KPIs from labelled events."""
    return compute_kpis_from_totals(_totals(events, rules))


def compute_kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the KPIs from a single row containing the date range and total counts."""

    def ratio_expr(numerator: str, denominator: str) -> str:
        return safe_ratio(numerator, denominator, 2)

    kpi_exprs = {
        "date_from": "date_format(first_date, 'dd.MM.yyyy')",
        "date_to": "date_format(last_date, 'dd.MM.yyyy')",
        "total_days": "datediff(last_date, first_date)",
        "total_users": "total_users",
        "users_per_day": ratio_expr("total_users", "dates"),
        "total_sessions": "sessions",
        "sessions_per_day": ratio_expr("sessions", "session_dates"),
        "sessions_per_user": ratio_expr("sessions", "total_users"),
        "average_session_duration": ratio_expr("centiseconds", "timed_sessions * 6000"),
        "total_ads_viewed": "ads",
        "ads_per_user": ratio_expr("ads", "total_users"),
        "ads_per_user_per_day": ratio_expr("ads", "total_users * dates"),
        "ads_per_session": ratio_expr("ads", "sessions"),
        **{
            f"retention_{days}_day_pct": retention_pct(f"retained_{days}")
            for days in HORIZONS
        },
        "app_exceptions": "exceptions",
        "app_exceptions_per_session": ratio_expr("exceptions", "sessions"),
        "ad_load_failures_per_session": ratio_expr("ad_failures", "sessions"),
        "tutorial_completion_pct": f"{ratio_expr('tutored', 'total_users')} * 100",
    }
    return totals.select(to_aliased_columns(kpi_exprs))


def session_timing_exprs(rules: Rules) -> Expressions:
    """Return aggregate expressions for a session's duration and start date. Both are null outside a session."""
    return {
        "seconds": if_in_session(f"{play_duration_millis(rules)} / 1000D"),
        "start_date": if_in_session(utc_date("min(event_timestamp)")),
    }


def session_total_exprs(rules: Rules = DEFAULT_RULES) -> Expressions:
    """Return aggregate expressions for session counts and total duration over ``session_timing_exprs`` results."""
    exceeds_min_duration = f"seconds > {rules.min_session_seconds}"
    return {
        "sessions": count_distinct_sessions(rules, exceeds_min_duration),
        "timed_sessions": f"count_if({exceeds_min_duration})",
        "centiseconds": f"sum(IF({exceeds_min_duration}, {to_fixed_point('seconds', 2)}, NULL))",
    }


def has_completed_tutorial(view_count: str, rules: Rules) -> str:
    return f"{view_count} {'=' if rules.tutorial_exactly_once else '>='} 1"


def _totals(events: DataFrame, rules: Rules) -> DataFrame:
    """Compute all KPI inputs in a single scan, aggregating each event both by session and by player and day."""
    count_exprs = {**EVENT_COUNTS, "tutorial_views": TUTORIAL_VIEWS}
    stacked_events = events.selectExpr(
        f"* EXCEPT ({SESSION_ID})",
        f"stack(2, {SESSION_ID}, NULL, NULL, event_date) AS ({SESSION_ID}, day)",
    )
    # Player-day rows have a null session id, so a window partition holds at most one row per date, or a single session.
    window = f"OVER (PARTITION BY {', '.join(SESSION_KEY)})"
    window_exprs = {
        "day_offset": f"datediff(day, min(day) {window})",
        "all_views": f"sum(tutorial_views) {window}",
    }
    partials = with_columns(
        aggregate(
            stacked_events,
            [*SESSION_KEY, "day"],
            count_exprs | session_timing_exprs(rules),
        ),
        window_exprs,
    )

    is_player_first_day = f"{HAS_PLAYER} AND day_offset = 0"
    total_exprs = {
        "first_date": "min(day)",
        "last_date": "max(day)",
        "dates": "count(DISTINCT day)",
        **{
            name: f"coalesce(sum(IF(day IS NULL, 0L, {name})), 0L)"
            for name in count_exprs
        },
        **session_total_exprs(rules),
        "session_dates": "count(DISTINCT start_date)",
        "total_users": f"count_if({is_player_first_day})",
        **{
            f"retained_{days}": f"count_if({HAS_PLAYER} AND day_offset = {days})"
            for days in HORIZONS
        },
        "tutored": f"count_if({is_player_first_day} AND {has_completed_tutorial('all_views', rules)})",
    }
    return aggregate(partials, [], total_exprs)
