"""Enrichment stages exposed as named queries over a folder of tables. Each row starts with the raw event key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.dataset import Dataset
from playtally.events import mini_games, progress, spending
from playtally.events.enrich import expand_sparse_columns
from playtally.events.flatten import (
    SPARSE_PARAMS_COLUMN,
    ParamKeys,
    discover_keys,
    flatten,
    flatten_with_sparse_params,
)
from playtally.events.prelabelled import FEATURE_COLUMNS, enrich_prelabelled
from playtally.events.sessions import (
    PROGRESS_COLUMNS,
    SESSION_CONTEXT_PARAMS,
    add_session_context,
)
from playtally.events.time_features import time_features
from playtally.functions.sql import (
    filter_without_pushdown,
    to_aliased_columns,
    with_columns,
)
from playtally.schema import FILE_ROW, EVENT_KEY, SESSION_KEY, SESSION_ID

_TIME_KEYS = ParamKeys(
    {
        "event_params": ["engagement_time_msec", "time_spent"],
        "user_properties": ["first_open_time"],
    }
)


def flatten_events(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one wide row per event, with a column for each struct field and each discovered parameter key."""
    export = Dataset(spark, folder, rules).table("game_events")
    keys = discover_keys(export)
    return expand_sparse_columns(
        flatten_with_sparse_params(export, keys, rules), keys
    ).drop("raw_event_name", FILE_ROW, SPARSE_PARAMS_COLUMN)


def event_time_features(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each event's UTC timestamps, dates and times, unit conversions, weekday, local hour and daypart."""
    events = flatten(Dataset(spark, folder).export, _TIME_KEYS, rules)
    return events.select(*EVENT_KEY, *to_aliased_columns(time_features(rules)))


def session_timing(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each event with its session's duration, start and end, and the time until the session's next event."""
    return _load_events_with_session_context(Dataset(spark, folder, rules)).selectExpr(
        *EVENT_KEY,
        SESSION_ID,
        "session_duration_seconds",
        "session_duration_minutes",
        "session_duration_hours",
        "session_start_time",
        "session_end_time",
        "event_duration_seconds",
    )


def question_progress(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each event with its forward-filled raw progress, question indexes and question address."""
    dataset = Dataset(spark, folder, rules)
    character_col = "event_params__character_name"
    events = with_columns(
        progress.add_question_index(_load_events_with_session_context(dataset), rules),
        {"raw_character": character_col},
    )
    return progress.add_question_address(
        dataset.labels.apply(events, [character_col])
    ).selectExpr(
        *EVENT_KEY,
        SESSION_ID,
        f"raw_character AS {character_col}",
        "event_params__current_tier",
        "event_params__current_qi",
        "event_params__current_question_index",
        "cumulative_question_index",
        "question_address",
    )


def invalid_tier_rows(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return events with an out-of-range tier, flagging those where the tier was forward-filled."""
    invalid_df = progress.unknown_tier_events(
        _load_events_with_session_context(Dataset(spark, folder, rules)), rules
    )
    return invalid_df.selectExpr(
        *EVENT_KEY, SESSION_ID, *PROGRESS_COLUMNS, "tier_inherited AS inherited"
    )


def mini_game_features(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the maze, buff and earned-buff features of each mini-game result."""
    results = filter_without_pushdown(
        Dataset(spark, folder, rules).flat("mini_game_ri"),
        f"{mini_games.RESULT_COLUMN} IS NOT NULL",
    )
    return results.select(
        *EVENT_KEY,
        mini_games.RESULT_COLUMN,
        *to_aliased_columns(mini_games.mini_game_features(rules)),
    )


def spend_categories(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each purchase with its category (doll, permanent, consumable, board item or key) and item."""
    events = Dataset(spark, folder, rules).flat(*spending.SPEND_PARAMS)
    is_purchase = (
        f"coalesce({spending.PLACE_COLUMN}, {spending.TARGET_COLUMN}) IS NOT NULL"
    )
    purchases = spending.add_spend_categories(
        filter_without_pushdown(events, is_purchase), rules
    )
    return purchases.selectExpr(
        *EVENT_KEY,
        spending.PLACE_COLUMN,
        spending.TARGET_COLUMN,
        *spending.ITEM_COLUMNS.values(),
    )


def flat_event_features(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return time features, session timing and question labels for the renamed edition's events."""
    dataset = Dataset(spark, folder, rules)
    events = enrich_prelabelled(dataset.prelabelled(), dataset.edition_rules)
    return events.selectExpr(
        *SESSION_KEY, "event_name", "event_datetime", *FEATURE_COLUMNS
    )


def _load_events_with_session_context(dataset: Dataset) -> DataFrame:
    return add_session_context(dataset.flat(*SESSION_CONTEXT_PARAMS), dataset.rules)
