"""Date and time helpers for epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from playtally.functions.sql import literal

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ENGLISH_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Report labels for the days of the week, and for weekends and working days.
TURKISH_WEEKDAYS = (
    "Pazartesi",
    "Salı",
    "Çarşamba",
    "Perşembe",
    "Cuma",
    "Cumartesi",
    "Pazar",
)
WEEKEND, WORKING_DAY = "Hafta Sonu", "Hafta İçi"


def midnight_micros(day: date) -> int:
    """Return midnight UTC on ``day`` in epoch microseconds."""
    return (day - date(1970, 1, 1)).days * DAY


def epoch_micros(dt: date | datetime) -> int:
    """Convert to epoch microseconds, treating dates as midnight UTC and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        return midnight_micros(dt)
    return (
        dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    ) // timedelta(microseconds=1)


def period_index(micros: str, period_micros: int) -> str:
    """Return the index of the fixed-length period containing ``micros``, counted from the epoch."""
    return f"((({micros}) - pmod({micros}, {period_micros}L)) DIV {period_micros}L)"


def utc_date(micros: str) -> str:
    return f"date_from_unix_date(CAST({period_index(micros, DAY)} AS INT))"


def hour_of_day(micros: str) -> str:
    return f"CAST(pmod({micros}, {DAY}L) DIV {HOUR}L AS INT)"


def format_time_of_day(micros: str) -> str:
    """Format the time of day as ``HH:mm:ss.SSSSSS``."""

    def format_field(modulus: int, unit: int, width: int) -> str:
        return f"lpad(CAST(pmod({micros}, {modulus}L) DIV {unit}L AS STRING), {width}, '0')"

    hours = format_field(DAY, HOUR, 2)
    minutes = format_field(HOUR, MINUTE, 2)
    seconds = format_field(MINUTE, SECOND, 2)
    return f"concat({hours}, ':', {minutes}, ':', {seconds}, '.', {format_field(SECOND, 1, 6)})"


def to_timestamp_ntz(micros: str) -> str:
    """Convert epoch microseconds to a timestamp without a time zone."""
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def micros_to_seconds(micros: str) -> str:
    return f"(({micros}) / {SECOND}D)"


def weekday_name(day: str, names: Sequence[str] = ENGLISH_WEEKDAYS) -> str:
    return f"get(array({', '.join(map(literal, names))}), weekday({day}))"


def weekend_label(day: str) -> str:
    return weekday_name(day, [WORKING_DAY] * 5 + [WEEKEND] * 2)


def daypart(hour: str, parts: Sequence[tuple[int, str]]) -> str:
    """Map an hour to its daypart, given ``(start_hour, name)`` pairs. The last daypart wraps past midnight."""
    sorted_parts = sorted(parts)
    names = [
        max((part for part in sorted_parts if part[0] <= h), default=sorted_parts[-1])[
            1
        ]
        for h in range(24)
    ]
    return f"get(array({', '.join(map(literal, names))}), {hour})"
