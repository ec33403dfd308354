"""Event time features: UTC timestamps, device-local time and unit conversions."""

from __future__ import annotations

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions import times
from playtally.functions.sql import Expressions

# The export's timestamps in epoch microseconds, keyed by output column prefix.
_EPOCH_COLUMNS = {
    "event": "event_timestamp",
    "event_previous": "event_previous_timestamp",
    "event_first_touch": "user_first_touch_timestamp",
    "user__first_open": "try_multiply(user__first_open_time, 1000L)",
}
_DEVICE_OFFSET = (
    f"try_multiply(coalesce(device__time_zone_offset_seconds, 0L), {times.SECOND}L)"
)
_LOCAL_MICROS = f"try_add(event_timestamp, {_DEVICE_OFFSET})"


def timestamp_columns() -> Expressions:
    return {
        f"{prefix}_datetime": f"timestamp_micros({micros})"
        for prefix, micros in _EPOCH_COLUMNS.items()
    }


def date_and_time_parts() -> Expressions:
    """Return each timestamp's UTC date and time of day. This overwrites the epoch value in ``user__first_open_time``."""
    parts = {}
    for prefix, micros in _EPOCH_COLUMNS.items():
        parts |= {
            f"{prefix}_date": times.utc_date(micros),
            f"{prefix}_time": times.format_time_of_day(micros),
        }
    return parts


def time_since_previous() -> Expressions:
    """Return the seconds elapsed since the client-reported previous event timestamp."""
    return {
        "time_delta": times.micros_to_seconds(
            "try_subtract(event_timestamp, event_previous_timestamp)"
        )
    }


def server_delay(rules: Rules = DEFAULT_RULES) -> Expressions:
    return {
        "event_server_delay_seconds": f"event_server_timestamp_offset / {rules.server_offset_per_second}D"
    }


def converted_units(rules: Rules = DEFAULT_RULES) -> Expressions:
    return {
        "device__time_zone_offset_hours": "device__time_zone_offset_seconds / 3600D",
        "event_params__engagement_time_seconds": "event_params__engagement_time_msec / 1000D",
        **server_delay(rules),
        "event_params__time_spent_seconds": "event_params__time_spent",
    }


def day_of_week() -> Expressions:
    """Return the weekday and weekend labels in UTC, for consistency with ``event_date``."""
    return {
        "ts_weekday": times.weekday_name("event_date"),
        "ts_is_weekend": times.weekend_label("event_date"),
    }


def local_clock() -> Expressions:
    """Return the device-local time and hour, defaulting to UTC when the time zone offset is missing."""
    return {
        "ts_local_time": times.to_timestamp_ntz(_LOCAL_MICROS),
        "ts_hour": times.hour_of_day(_LOCAL_MICROS),
    }


def local_daypart(rules: Rules = DEFAULT_RULES) -> Expressions:
    return {
        "ts_daytime_named": times.daypart(
            times.hour_of_day(_LOCAL_MICROS), rules.local_dayparts
        )
    }


def time_features(rules: Rules = DEFAULT_RULES) -> Expressions:
    """Return all time features, keeping each timestamp's datetime, date and time columns adjacent."""
    parts = timestamp_columns() | date_and_time_parts()
    timestamps = {
        f"{prefix}_{part}": parts[f"{prefix}_{part}"]
        for prefix in _EPOCH_COLUMNS
        for part in ("datetime", "date", "time")
    }
    durations = time_since_previous() | converted_units(rules)
    return timestamps | durations | day_of_week() | local_clock() | local_daypart(rules)
