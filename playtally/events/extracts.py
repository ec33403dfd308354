"""Named queries that each expose a single enrichment step, for validation or for downstream tools.

Spark prunes unselected columns, so each query computes only its own step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.dataset import START_DATE, Dataset
from playtally.events import enrich, mini_games, queries, spending, time_features
from playtally.events.flatten import explode_params, filter_since
from playtally.events.sessions import PROGRESS_COLUMNS
from playtally.functions.sql import filter_without_pushdown, literal
from playtally.schema import EVENT_KEY, SESSION_KEY, SESSION_ID, param_columns


def filter_start_date(
    spark: SparkSession, folder: str, start_date: date = START_DATE
) -> DataFrame:
    """Return events on or after the start date, each with its source shard."""
    return filter_since(Dataset(spark, folder).table("game_events"), start_date).select(
        "table_id", *EVENT_KEY
    )


def decode_params(spark: SparkSession, folder: str) -> DataFrame:
    """Explode parameters to long format: one row per event, parameter array and key, with the value as a string."""
    return explode_params(Dataset(spark, folder).table("game_events"), *EVENT_KEY)


def flatten_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the device, geo, app and other structs into one column per field."""
    events = Dataset(spark, folder).flat()
    return events.selectExpr(
        *EVENT_KEY, *(name for name in events.columns if "__" in name)
    )


def map_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each event's name, character, menu, mini-game and currency to display names."""
    param_keys = (
        "character_name",
        "menu_name",
        "mini_game_name",
        "mini_game_ri",
        "currency_name",
    )
    return (
        Dataset(spark, folder)
        .labelled(*param_keys)
        .selectExpr(*EVENT_KEY, *param_columns(*param_keys))
    )


def default_wrong_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's wrong-answer count, filling nulls with 0 for completed questions."""
    events = enrich.default_wrong_answers(
        Dataset(spark, folder).labelled("answered_wrong")
    )
    return events.selectExpr(*EVENT_KEY, "event_params__answered_wrong")


def epoch_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the export's four epoch columns to timestamps."""
    return queries.event_time_features(spark, folder).selectExpr(
        *EVENT_KEY, *time_features.timestamp_columns()
    )


def previous_event_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seconds elapsed since the client-reported previous event."""
    return queries.event_time_features(spark, folder).selectExpr(
        *EVENT_KEY, *time_features.time_since_previous()
    )


def date_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Split the export's four timestamps into UTC date and time of day."""
    return queries.event_time_features(spark, folder).selectExpr(
        *EVENT_KEY, *time_features.date_and_time_parts()
    )


def unit_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the device time zone offset to hours, and engagement, server delay and activity time to seconds."""
    return queries.event_time_features(spark, folder).selectExpr(
        *EVENT_KEY, *time_features.converted_units()
    )


def weekday_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's UTC day of week and weekend indicator."""
    return queries.event_time_features(spark, folder).selectExpr(
        *EVENT_KEY, *time_features.day_of_week()
    )


def local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's time and hour in the device's time zone."""
    return queries.event_time_features(spark, folder).selectExpr(
        *EVENT_KEY, *time_features.local_clock()
    )


def daypart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's daypart in the player's local time."""
    return queries.event_time_features(spark, folder).selectExpr(
        *EVENT_KEY, *time_features.local_daypart()
    )


def session_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with its session's play time in seconds, minutes and hours."""
    duration_cols = [
        f"session_duration_{unit}" for unit in ("seconds", "minutes", "hours")
    ]
    return queries.session_timing(spark, folder).selectExpr(
        *EVENT_KEY, SESSION_ID, *duration_cols
    )


def session_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with the timestamps of its session's first and last events."""
    timing = queries.session_timing(spark, folder)
    return timing.selectExpr(
        *EVENT_KEY, SESSION_ID, "session_start_time", "session_end_time"
    )


def event_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's dwell time: the seconds until the next event in its session."""
    return queries.session_timing(spark, folder).selectExpr(
        *EVENT_KEY, SESSION_ID, "event_duration_seconds"
    )


def session_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the renamed edition's events with session duration measured from first to last event."""
    duration_cols = ("session_duration_seconds", "session_duration_minutes")
    return queries.flat_event_features(spark, folder).selectExpr(
        *SESSION_KEY, "event_name", "event_datetime", *duration_cols
    )


def forward_fill_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill the character, tier and question countdown within each session."""
    return queries.question_progress(spark, folder).selectExpr(
        *EVENT_KEY, SESSION_ID, *PROGRESS_COLUMNS
    )


def question_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's question index within its tier."""
    return queries.question_progress(spark, folder).selectExpr(
        *EVENT_KEY, "event_params__current_question_index"
    )


def cumulative_question_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's cumulative question index across all of the character's tiers."""
    return queries.question_progress(spark, folder).selectExpr(
        *EVENT_KEY, "cumulative_question_index"
    )


def question_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's question name as displayed in reports."""
    return queries.question_progress(spark, folder).selectExpr(
        *EVENT_KEY, "question_address"
    )


def parse_maze(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the hand and level from each maze result."""
    return _extract_mini_game_results(
        spark, folder, "maze_hand", *mini_games.maze_features()
    )


def parse_buff(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the buff type and the gift and gold flags from each buff result."""
    return _extract_mini_game_results(
        spark, folder, "buff", *mini_games.buff_features()
    )


def parse_earned_buff(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the type of each earned buff."""
    return _extract_mini_game_results(
        spark, folder, "earned_buff", *mini_games.earned_buff_features()
    )


def spend_doll(spark: SparkSession, folder: str) -> DataFrame:
    """Return doll purchases."""
    return _extract_purchases(spark, folder, spending.DOLL)


def spend_permanent(spark: SparkSession, folder: str) -> DataFrame:
    """Return permanent item purchases."""
    return _extract_purchases(spark, folder, spending.PERMANENT)


def spend_consumable(spark: SparkSession, folder: str) -> DataFrame:
    """Return consumable purchases."""
    return _extract_purchases(spark, folder, spending.CONSUMABLE)


def spend_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return board item purchases."""
    return _extract_purchases(spark, folder, spending.BOARD)


def spend_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchases of keys made outside the board."""
    return _extract_purchases(spark, folder, spending.KEY)


def _extract_mini_game_results(
    spark: SparkSession, folder: str, prefix: str, *feature_cols: str
) -> DataFrame:
    has_prefix = f"startswith({mini_games.RESULT_COLUMN}, {literal(prefix)})"
    results = filter_without_pushdown(
        queries.mini_game_features(spark, folder), has_prefix
    )
    return results.selectExpr(*EVENT_KEY, mini_games.RESULT_COLUMN, *feature_cols)


def _extract_purchases(spark: SparkSession, folder: str, category: str) -> DataFrame:
    purchases = filter_without_pushdown(
        queries.spend_categories(spark, folder),
        f"{spending.TARGET_COLUMN} = {literal(category)}",
    )
    return purchases.drop(
        spending.TARGET_COLUMN,
        *(
            name
            for item_category, name in spending.ITEM_COLUMNS.items()
            if item_category != category
        ),
    )
