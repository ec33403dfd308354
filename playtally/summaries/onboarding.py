"""Onboarding progress per player, and funnel drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.prelabelled import SPAN_MICROS
from playtally.functions.rollups import Rollup
from playtally.functions.sql import (
    aggregate,
    count_equal,
    to_int_flag,
    literal,
    to_aliased_columns,
    is_in,
)
from playtally.functions.times import MINUTE
from playtally.schema import ONBOARDING_PARAMS, PLAYER_ID, param_columns
from playtally.summaries import players

# The lowercased values that clients send for boolean true.
TRUTHY = ("true", "1", "yes", "y")

SCREEN_COLUMNS = param_columns(*ONBOARDING_PARAMS)
SCREEN_ROLLUPS = {
    name: Rollup(f"max({to_int_flag(is_in(f'lower({name})', TRUTHY))})", "max({})")
    for name in SCREEN_COLUMNS
}
VIDEO_ROLLUPS = {
    "tutorial_completed": Rollup(
        count_equal(
            "event_params__tutorial_video",
            "tutorial_video",
            "event_name = 'Video Watched'",
        ),
        "sum({})",
    ),
    "wecolme_video_played": Rollup(
        count_equal("event_params__wecolme_video", "wecolme_video"),
        to_int_flag("sum({}) > 0"),
    ),
}
MILESTONE_FLAGS = {
    "answered_first_question": to_int_flag("question_completed >= 1"),
    "answered_second_question": to_int_flag("question_completed >= 2"),
    "answered_third_question": to_int_flag("question_completed >= 3"),
    "saw_mi": to_int_flag("total_characters_opened >= 2"),
    "passed_10_min": to_int_flag(
        f"played_micros >= {players.ENGAGED_MINUTES * MINUTE}"
    ),
    "answered_ten_questions": to_int_flag("question_completed >= 10"),
    "second_session_started": to_int_flag("total_sessions >= 2"),
    "second_day_active": to_int_flag("last_event_date > first_event_date"),
}
FUNNEL_STEPS = (
    *SCREEN_COLUMNS,
    "answered_first_question",
    "second_session_started",
    "second_day_active",
)


def onboarding_table(prelabelled: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per player, with 0/1 flags for the screens completed and milestones reached."""
    rollups = {
        **SCREEN_ROLLUPS,
        **VIDEO_ROLLUPS,
        **players.ENGAGEMENT_ROLLUPS,
        **players.START_VERSION_ROLLUPS,
        **players.KEY_EVENT_ROLLUPS,
        **players.last_event_rollups(rules),
        "played_micros": players.sum_over_sessions(SPAN_MICROS),
    }
    player_totals = players.aggregate_by_player(prelabelled, rollups)
    return player_totals.select(
        PLAYER_ID,
        *SCREEN_ROLLUPS,
        *to_aliased_columns(MILESTONE_FLAGS),
        *VIDEO_ROLLUPS,
        "start_version",
    )


def build_funnel(onboarding: DataFrame) -> DataFrame:
    """Build the onboarding funnel, with conversion rates per starting version and step.

    ``met_count`` counts players who completed the step; ``funnel_count`` also requires all earlier steps.
    """
    count_exprs = {"reached_0": "count(*)"}
    stack_rows = []
    for step_no, step in enumerate(FUNNEL_STEPS, start=1):
        count_exprs[f"met_{step_no}"] = f"sum({step})"
        count_exprs[f"reached_{step_no}"] = f"sum({' * '.join(FUNNEL_STEPS[:step_no])})"
        step_name = literal(step.removeprefix("event_params__"))
        stack_rows.append(
            f"{step_no}, {step_name}, met_{step_no}, reached_{step_no}, reached_{step_no - 1}"
        )
    return (
        aggregate(onboarding, ["start_version"], count_exprs)
        .selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (step_no, step_name, met, reached, before)",
        )
        .selectExpr(
            "start_version",
            "step_no",
            "step_name",
            "reached_0 AS player_count",
            "met AS met_count",
            "reached AS funnel_count",
            "try_divide(reached, before) AS step_rate",
            "reached / reached_0 AS overall_rate",
        )
    )
