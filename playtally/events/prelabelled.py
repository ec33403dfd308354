"""Standardize and enrich the flat, prelabelled events sent by renamed editions of the game.

These events include a question index but no device-local time. Session duration is measured
from the first event to the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.progress import QUESTION_ADDRESS, cumulative_index
from playtally.events.sessions import SESSION_CONTEXT_SPECS, if_in_session
from playtally.functions import times
from playtally.functions.sql import with_columns
from playtally.operators.columns import (
    flatten_name,
    normalize_names,
    require_columns,
    with_missing_columns,
)
from playtally.operators.timeline import Timeline
from playtally.schema import (
    DECLARED_PARAMS,
    EVENT_SCHEMA,
    FILE_ROW,
    NUMERIC_PARAMS,
    PLAYER_ID,
    SESSION_KEY,
)

FEATURE_COLUMNS = (
    "event_timestamp",
    "event_date",
    "event_time",
    "ts_hour",
    "ts_weekday",
    "ts_is_weekend",
    "ts_daytime_named",
    "session_start_time",
    "session_end_time",
    "session_duration_seconds",
    "session_duration_minutes",
    "question_address",
    "cumulative_question_index",
)

# Session-level aggregate: microseconds between the first and last event.
SPAN_MICROS = "(max(event_timestamp) - min(event_timestamp))"

_OPTIONAL_COLUMNS = {
    PLAYER_ID: "string",
    "event_bundle_sequence_id": "bigint",
    "batch_event_index": "bigint",
    FILE_ROW: "bigint",
    "event_params__current_question_index": "bigint",
    "shop_consumable_item": "string",
    "event_server_delay_seconds": "double",
    **{
        flatten_name("event_params", key): NUMERIC_PARAMS.get(key, "string")
        for key in DECLARED_PARAMS["event_params"]
    },
    **{
        flatten_name(struct_name, field.name): field.dataType.simpleString()
        for struct_name in ("device", "geo", "app_info")
        for field in EVENT_SCHEMA[struct_name].dataType
    },
}


def standardize(events: DataFrame) -> DataFrame:
    """Add the sort keys and other columns that summaries require. Timestamps without a time zone are treated as UTC."""
    require_columns(
        events, ["event_datetime", "event_name"], "The table of flat events"
    )
    micros = "unix_micros(event_datetime)"
    if isinstance(events.schema["event_datetime"].dataType, TimestampNTZType):
        micros = (
            f"timestampdiff(MICROSECOND, {times.to_timestamp_ntz('0')}, event_datetime)"
        )
    ordering_columns = {
        "event_timestamp": micros,
        "event_datetime": f"timestamp_micros({micros})",
        "event_date": times.utc_date(micros),
        "raw_event_name": "event_name",
    }
    return with_columns(
        with_missing_columns(normalize_names(events), _OPTIONAL_COLUMNS),
        ordering_columns,
    )


def enrich_prelabelled(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add time features, session timing, the previous event and question labels to standardized events."""
    windowed_df = Timeline.of(events, SESSION_KEY).scan(events, SESSION_CONTEXT_SPECS)
    seconds = if_in_session(
        times.micros_to_seconds(
            "unix_micros(session_end_time) - unix_micros(session_start_time)"
        ),
        "0D",
    )
    hour = times.hour_of_day("event_timestamp")
    features = {
        "event_time": times.format_time_of_day("event_timestamp"),
        "ts_hour": hour,
        "ts_weekday": times.weekday_name("event_date", times.TURKISH_WEEKDAYS),
        "ts_is_weekend": times.weekend_label("event_date"),
        "ts_daytime_named": times.daypart(hour, rules.utc_dayparts),
        **{name: if_in_session(name) for name in SESSION_CONTEXT_SPECS},
        "session_duration_seconds": seconds,
        "session_duration_minutes": f"{seconds} / 60D",
        "question_address": QUESTION_ADDRESS,
        "cumulative_question_index": cumulative_index(
            "event_params__current_question_index", rules
        ),
    }
    return with_columns(windowed_df, features)
