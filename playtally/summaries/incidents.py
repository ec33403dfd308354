"""Event-level tables of ad activity and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from playtally.functions.sql import is_in
from playtally.schema import EVENT_ORDER, PLAYER_ID, SESSION_ID, param_columns

AD_EVENTS = (
    "Ad Loaded",
    "Ad Closed",
    "Ad Displayed",
    "Ad Rewarded",
    "Ad Load Failed",
    "Ad Clicked",
)
ERROR_EVENTS = ("App Exception", "Ad Load Failed")
LATEST_ERRORS_LIMIT = 100
UNKNOWN_LABEL = "Unknown/Missing"
AD_PARAMS = (
    "ad_id",
    "ad_unit_id",
    "ad_network",
    "ad_placement",
    "ad_reward_type",
    "ad_instance",
    "ad_error_code",
)

# Reports group ads by these columns, so nulls are filled with a placeholder label.
_AD_DIMENSIONS = param_columns(
    "ad_network", "ad_placement", "ad_reward_type", "ad_instance"
)

# The columns of the ad and error tables, in output order.
AD_COLUMNS = (
    "event_datetime",
    SESSION_ID,
    "event_name",
    "event_params__ad_id",
    "event_params__ad_unit_id",
    "event_params__ad_network",
    "event_params__ad_placement",
    "event_params__ad_reward_type",
    "event_params__ad_instance",
    "event_params__ad_error_code",
    "event_params__character_name",
    "event_params__current_tier",
    "event_params__current_question_index",
    "question_address",
    "ts_weekday",
    "ts_daytime_named",
    "app_info__version",
    "geo__country",
    "device__operating_system",
    "event_server_delay_seconds",
)
ERROR_COLUMNS = (
    "event_datetime",
    "event_name",
    PLAYER_ID,
    SESSION_ID,
    "app_info__version",
    "device__mobile_marketing_name",
    "device__operating_system_version",
    "prev_event_name",
    "prev_event_menu",
    "event_params__ad_network",
    "event_params__ad_instance",
    "event_params__ad_id",
    "event_params__ad_error_code",
    "event_server_delay_seconds",
)


def ad_table(enriched: DataFrame) -> DataFrame:
    """Return every ad event with its network, placement, current question and time of day."""
    ad_events = enriched.filter(is_in("event_name", AD_EVENTS))
    return ad_events.selectExpr(*AD_COLUMNS).fillna(UNKNOWN_LABEL, _AD_DIMENSIONS)


def build_error_table(enriched: DataFrame) -> DataFrame:
    """Return every crash and ad load failure, with the preceding event and menu."""
    return _filter_errors(enriched).selectExpr(*ERROR_COLUMNS)


def ordered_errors(enriched: DataFrame) -> DataFrame:
    """Return the error table with the event sort keys, so that it can also be passed to ``get_latest_errors``."""
    return _filter_errors(enriched).selectExpr(
        *ERROR_COLUMNS, *EVENT_ORDER, "session_event_no"
    )


def get_latest_errors(
    enriched: DataFrame, count: int = LATEST_ERRORS_LIMIT
) -> DataFrame:
    """Return the most recent errors. Ties are broken by ascending player id, then by descending event order."""
    timestamp_desc, *tie_breakers = (
        desc(column) for column in (*EVENT_ORDER, "session_event_no")
    )
    latest_errors = (
        _filter_errors(enriched)
        .orderBy(timestamp_desc, asc_nulls_last(PLAYER_ID), *tie_breakers)
        .limit(count)
    )
    return latest_errors.selectExpr(*ERROR_COLUMNS)


def _filter_errors(enriched: DataFrame) -> DataFrame:
    return enriched.filter(is_in("event_name", ERROR_EVENTS))
