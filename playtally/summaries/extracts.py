"""Named queries that each compute one group of measures per session, player or question.

They return the same values as the full tables, but decode only the event parameters that they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES
from playtally.dataset import Dataset
from playtally.events.enrich import QUESTION_PARAMS, locate
from playtally.events.spending import SPEND_PARAMS, add_spend_categories
from playtally.functions.rollups import sum_rollups
from playtally.schema import PLAYER_ID
from playtally.summaries import (
    measures,
    onboarding,
    players,
    queries,
    questions,
    sessions,
)
from playtally.summaries.players import aggregate_by_player
from playtally.summaries.sessions import aggregate_valid_sessions

_VOCABULARY = DEFAULT_RULES.vocabulary


def session_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's start time, duration, and whether it reached ten minutes."""
    events = Dataset(spark, folder).flat("ga_session_id")
    return sessions.with_long_session_flag(
        aggregate_valid_sessions(events, sessions.START_TIME_EXPRS)
    )


def session_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the characters served in each session, in order, with the mean tier and mean wrong answers."""
    dataset = Dataset(spark, folder)
    return sessions.aggregate_sessions_in_slices(
        locate(dataset.flat(*QUESTION_PARAMS), dataset.labels), sessions.questions()
    )


def session_wheel(spark: SparkSession, folder: str) -> DataFrame:
    """Count prize wheel impressions, skips and spins per session."""
    events = Dataset(spark, folder).labelled("ga_session_id", "mini_game_ri")
    return aggregate_valid_sessions(events, measures.wheel_count_exprs(_VOCABULARY))


def session_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Count rewarded ads per session."""
    return aggregate_valid_sessions(
        Dataset(spark, folder).labelled("ga_session_id"), sessions.AD_COUNT_EXPRS
    )


def session_consumables(spark: SparkSession, folder: str) -> DataFrame:
    """Count potions, incense and amulets bought per session."""
    return aggregate_valid_sessions(
        _load_events_with_spend_categories(Dataset(spark, folder)),
        measures.consumable_count_exprs(_VOCABULARY),
    )


def session_energy_items(spark: SparkSession, folder: str) -> DataFrame:
    """Count energy items used per session."""
    return aggregate_valid_sessions(
        _load_events_with_spend_categories(Dataset(spark, folder)),
        measures.energy_item_count_exprs(_VOCABULARY),
    )


def session_last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and time of each session's last action."""
    return aggregate_valid_sessions(
        Dataset(spark, folder).labelled("ga_session_id"), sessions.last_event_exprs()
    )


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's location, device, and first and latest app versions."""
    events = Dataset(spark, folder).labelled("ga_session_id", "character_name")
    return aggregate_by_player(
        events,
        players.ENGAGEMENT_ROLLUPS
        | players.PROFILE_ROLLUPS
        | players.START_VERSION_ROLLUPS
        | players.LATEST_VERSION_ROLLUPS,
    )


def user_playtime(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's playtime in minutes, and whether it reached ten minutes."""
    return aggregate_by_player(
        Dataset(spark, folder).flat("ga_session_id"), players.playtime_rollups()
    )


def user_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count ads, answers, finished games and tutorial views per player, and flag those who started a second session."""
    return aggregate_by_player(
        Dataset(spark, folder).labelled("ga_session_id", "tutorial_video"),
        players.ACTIVITY_ROLLUPS,
    )


def user_wheel(spark: SparkSession, folder: str) -> DataFrame:
    """Count prize wheel impressions, skips and spins per player."""
    events = Dataset(spark, folder).labelled("ga_session_id", "mini_game_ri")
    return aggregate_by_player(
        events, sum_rollups(measures.wheel_count_exprs(_VOCABULARY))
    )


def user_last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date and name of each player's last action."""
    return players.last_actions(Dataset(spark, folder).labelled())


def user_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count five key events for each player in the prelabelled dataset."""
    return aggregate_by_player(
        Dataset(spark, folder).prelabelled(), players.KEY_EVENT_ROLLUPS
    )


def user_conversion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the onboarding screens completed by each player in the prelabelled dataset."""
    return aggregate_by_player(
        Dataset(spark, folder).prelabelled(), onboarding.SCREEN_ROLLUPS
    )


def user_video_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tutorial view count and welcome video flag for each player in the prelabelled dataset."""
    return aggregate_by_player(
        Dataset(spark, folder).prelabelled(), onboarding.VIDEO_ROLLUPS
    )


def user_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the onboarding milestones reached by each player in the prelabelled dataset."""
    return onboarding.onboarding_table(Dataset(spark, folder).prelabelled()).select(
        PLAYER_ID, *onboarding.MILESTONE_FLAGS
    )


def question_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count starts, answers, purchases, item uses and ads per question and session id."""
    return queries.by_questions(spark, folder).drop(*questions.RATIO_NUMERATORS)


def _load_events_with_spend_categories(dataset: Dataset) -> DataFrame:
    return dataset.labels.apply(
        add_spend_categories(dataset.flat("ga_session_id", *SPEND_PARAMS))
    )
