"""Ad delivery and release stability metrics. All functions expect flattened events with raw event names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.functions.ordering import first_value, last_value, stamped
from playtally.functions.sql import (
    aggregate,
    count_equal,
    filter_without_pushdown,
    to_int_flag,
    literal,
    is_in,
    with_columns,
)
from playtally.operators.repeats import deduplicate_events
from playtally.operators.timeline import ROW_NUMBER, Lead, RunningSum, Timeline
from playtally.schema import HAS_PLAYER, IN_SESSION, PLAYER_ID, SESSION_KEY, SESSION_ID
from playtally.summaries.incidents import UNKNOWN_LABEL
from playtally.summaries.sessions import aggregate_by_session

# Maps each ad funnel stage to its raw event name.
AD_STAGES = {
    "failed": "ad_load_failed",
    "loaded": "ad_loaded",
    "displayed": "ad_displayed",
    "clicked": "ad_clicked",
    "rewarded": "ad_rewarded",
}
ERROR_EVENT_NAMES = ("app_exception", "ad_load_failed")


def ad_request_funnel(events: DataFrame) -> DataFrame:
    """Compute the ad request funnel from load to reward, per ad network and ad unit."""
    is_ad_event = is_in("event_name", [*AD_STAGES.values(), "ad_closed"])
    ad_events = filter_without_pushdown(
        events.filter(f"{is_ad_event} AND {HAS_PLAYER}"),
        "event_params__ad_id IS NOT NULL",
    )
    placement_exprs = {
        key: f"coalesce({first_value(f'event_params__{key}')}, {literal(UNKNOWN_LABEL)})"
        for key in ("ad_network", "ad_unit_id")
    }
    stage_flags = {
        stage: f"bool_or(event_name = '{name}')" for stage, name in AD_STAGES.items()
    }
    metrics = {
        "request_count": "count(*)",
        **{f"{stage}_count": f"count_if({stage})" for stage in AD_STAGES},
        "fill_rate": "count_if(loaded) / count(*)",
        "completion_rate": "try_divide(count_if(displayed AND rewarded), count_if(displayed))",
    }
    return aggregate(
        aggregate(
            ad_events, [PLAYER_ID, "event_params__ad_id"], placement_exprs | stage_flags
        ),
        list(placement_exprs),
        metrics,
    )


def failure_streaks(events: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive ad load failures per session, and flag those followed by a successful load."""
    session_timeline = Timeline.of(events, SESSION_KEY)
    is_loaded = "event_name = 'ad_loaded'"
    attempts = deduplicate_events(
        events.filter(f"{is_loaded} OR event_name = 'ad_load_failed'")
    ).filter(IN_SESSION)
    attempts = session_timeline.scan(
        attempts,
        {
            "loads_so_far": RunningSum(to_int_flag(is_loaded)),
            "load_follows": Lead(is_loaded),
        },
    )
    metrics = {
        "start_time": "timestamp_micros(min(event_timestamp))",
        "end_time": "timestamp_micros(max(event_timestamp))",
        "failure_count": "count(*)",
        "network_count": "count(DISTINCT event_params__ad_network)",
        "last_error_code": last_value("event_params__ad_error_code", "TRUE"),
        "recovered": "count_if(load_follows) > 0",
    }
    failures = attempts.filter(f"NOT {is_loaded}")
    all_streaks = aggregate(
        failures,
        [*SESSION_KEY, "loads_so_far"],
        {"first": f"min({stamped('TRUE')})", **metrics},
    )
    streaks = all_streaks.filter(f"failure_count >= {min_failures}").select(
        *SESSION_KEY, "first.*", *metrics
    )
    return session_timeline.scan(streaks, {"streak_no": ROW_NUMBER}).selectExpr(
        PLAYER_ID,
        f"{SESSION_ID} AS session_id",
        "CAST(streak_no AS INT) AS streak_no",
        *metrics,
    )


def crash_rates(events: DataFrame) -> DataFrame:
    """Compute crashed session and player counts and crash-free rates per app version and device model."""
    is_crash = "event_name = 'app_exception'"
    session_exprs = {
        "app_version": first_value("app_info__version"),
        "device_model": first_value("device__mobile_model_name"),
        "crashes": f"count_if({is_crash})",
        "fatal": f"count_if({is_crash} AND lower(event_params__fatal) IN ('true', '1'))",
    }
    metrics = {
        "session_count": "count(*)",
        "player_count": f"count(DISTINCT {PLAYER_ID})",
        "exception_count": "sum(crashes)",
        "fatal_count": "sum(fatal)",
        "crashed_sessions": "count_if(crashes > 0)",
        "crashed_players": f"count(DISTINCT IF(crashes > 0, {PLAYER_ID}, NULL))",
    }
    version_window = "OVER (PARTITION BY app_version)"
    rates = {
        "crash_free_rate": "(session_count - crashed_sessions) / session_count",
        "version_crash_free_rate": f"sum(session_count - crashed_sessions) {version_window} / sum(session_count) {version_window}",
    }
    sessions = aggregate_by_session(
        deduplicate_events(events, only=is_crash), session_exprs
    )
    return with_columns(
        aggregate(sessions, ["app_version", "device_model"], metrics), rates
    )


def detect_error_spikes(
    events: DataFrame,
    baseline_days: int = 7,
    spike_factor: int = 2,
    min_errors: int = 5,
) -> DataFrame:
    """Compare each platform's daily error rates with a trailing baseline and flag spikes."""
    count_exprs = {
        "event_count": "count(*)",
        **{name: count_equal("event_name", name) for name in ERROR_EVENT_NAMES},
    }
    daily_counts = aggregate(
        deduplicate_events(events), ["platform", "event_date"], count_exprs
    )
    errors = daily_counts.unpivot(
        ["platform", "event_date", "event_count"],
        list(ERROR_EVENT_NAMES),
        "error_name",
        "error_count",
    )
    baseline_window = (
        "OVER (PARTITION BY platform, error_name ORDER BY unix_date(event_date)"
        f" RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    # Cast to DECIMAL because the products can overflow a 64-bit integer.
    exceeds_threshold = (
        "CAST(error_count AS DECIMAL(18)) * baseline_events"
        f" > {spike_factor} * CAST(baseline_errors AS DECIMAL(18)) * event_count"
    )
    return errors.selectExpr(
        "platform",
        "event_date",
        "error_name",
        "event_count",
        "error_count",
        f"coalesce(sum(event_count) {baseline_window}, 0L) AS baseline_events",
        f"coalesce(sum(error_count) {baseline_window}, 0L) AS baseline_errors",
    ).selectExpr(
        "*",
        "try_divide(error_count / event_count, try_divide(baseline_errors, baseline_events)) AS rate_ratio",
        f"error_count >= {min_errors} AND {exceeds_threshold} AS is_spike",
    )
