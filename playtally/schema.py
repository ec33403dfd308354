"""Schema of the nested analytics export, with the key and sort columns of its events."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PLAYER_ID = "user_pseudo_id"
SESSION_ID = "event_params__ga_session_id"
SESSION_KEY = (PLAYER_ID, SESSION_ID)

HAS_PLAYER = f"{PLAYER_ID} IS NOT NULL"
IN_SESSION = f"{PLAYER_ID} IS NOT NULL AND {SESSION_ID} IS NOT NULL"

# Deduplication key: rows that match on these columns (null-safe) are deliveries of the same event.
EVENT_KEY = (
    PLAYER_ID,
    "event_timestamp",
    "event_name",
    "event_bundle_sequence_id",
    "batch_event_index",
)

# Row index within the source file. It breaks ties between duplicates, so even a heavily skewed key can be split.
FILE_ROW = "file_row"
# Sort order of flattened events: ascending, nulls first. The raw event name keeps it independent of labels.
EVENT_ORDER = (
    "event_timestamp",
    "event_bundle_sequence_id",
    "batch_event_index",
    "raw_event_name",
    FILE_ROW,
)

_TEXT = StringType()
_INTEGER = LongType()
_REAL = DoubleType()


def _struct_type(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


PARAM_LIST_TYPE = ArrayType(
    _struct_type(
        key=_TEXT,
        value=_struct_type(
            string_value=_TEXT,
            int_value=_INTEGER,
            float_value=_REAL,
            double_value=_REAL,
        ),
    )
)

EVENT_SCHEMA = _struct_type(
    event_date=_TEXT,
    event_timestamp=_INTEGER,
    event_name=_TEXT,
    event_previous_timestamp=_INTEGER,
    event_value_in_usd=_REAL,
    event_bundle_sequence_id=_INTEGER,
    event_server_timestamp_offset=_INTEGER,
    user_id=_TEXT,
    user_pseudo_id=_TEXT,
    user_first_touch_timestamp=_INTEGER,
    stream_id=_TEXT,
    platform=_TEXT,
    is_active_user=BooleanType(),
    batch_event_index=_INTEGER,
    batch_page_id=_INTEGER,
    batch_ordering_id=_INTEGER,
    device=_struct_type(
        category=_TEXT,
        operating_system=_TEXT,
        operating_system_version=_TEXT,
        language=_TEXT,
        is_limited_ad_tracking=_TEXT,
        mobile_brand_name=_TEXT,
        mobile_model_name=_TEXT,
        mobile_marketing_name=_TEXT,
        time_zone_offset_seconds=_INTEGER,
    ),
    geo=_struct_type(country=_TEXT, continent=_TEXT, city=_TEXT, region=_TEXT),
    app_info=_struct_type(version=_TEXT, install_source=_TEXT, id=_TEXT),
    traffic_source=_struct_type(name=_TEXT, medium=_TEXT, source=_TEXT),
    privacy_info=_struct_type(
        ads_storage=_TEXT, analytics_storage=_TEXT, uses_transient_token=_TEXT
    ),
    user_ltv=_struct_type(revenue=_REAL, currency=_TEXT),
    event_params=PARAM_LIST_TYPE,
    user_properties=PARAM_LIST_TYPE,
    items=ArrayType(
        _struct_type(item_id=_TEXT, item_name=_TEXT, quantity=_INTEGER, price=_REAL)
    ),
    item_params=PARAM_LIST_TYPE,
    event_dimensions=_struct_type(hostname=_TEXT),
    ecommerce=_struct_type(transaction_id=_TEXT, purchase_revenue=_REAL),
    collected_traffic_source=_struct_type(
        manual_campaign_name=_TEXT, manual_medium=_TEXT, manual_source=_TEXT
    ),
)

# The event schema plus the name of the source shard.
SHARD_SCHEMA = StructType([StructField("table_id", _TEXT), *EVENT_SCHEMA.fields])

# Maps each key/value array in the export to the prefix of its flattened columns.
PARAM_PREFIXES = {
    "event_params": "event_params",
    "user_properties": "user",
    "item_params": "item_params",
}

# SQL types of the numeric parameters, in whichever array they occur. All other parameters are strings.
NUMERIC_PARAMS = {
    "ga_session_id": "bigint",
    "ga_session_number": "bigint",
    "current_tier": "bigint",
    "current_qi": "bigint",
    "answered_wrong": "bigint",
    "engagement_time_msec": "bigint",
    "first_open_time": "bigint",
    "pack_size": "bigint",
    "gold": "double",
    "earned_amount": "double",
    "spent_amount": "double",
    "time_spent": "double",
}

# Parameters reported by the onboarding screens, in funnel order.
ONBOARDING_PARAMS = (
    "pp_accepted",
    "video_start",
    "video_finished",
    "entered",
    "shown",
    "opened",
    "return",
    "closed",
    "drag",
)

# Parameter keys that jobs read. They become columns even if no event contains them.
DECLARED_PARAMS = {
    "event_params": (
        *("ga_session_id", "ga_session_number", "engagement_time_msec", "menu_name"),
        *("character_name", "current_tier", "current_qi", "answered_wrong"),
        *("mini_game_name", "mini_game_ri", "time_spent"),
        *(
            "currency_name",
            "gold",
            "earned_amount",
            "where_its_earned",
            "how_its_earned",
        ),
        *("spent_amount", "spent_to", "where_its_spent"),
        *("ad_id", "ad_unit_id", "ad_network", "ad_instance", "ad_placement"),
        *("ad_reward_type", "ad_shown_where", "ad_error_code"),
        *("fatal", "firebase_error"),
        *("tutorial_video", "wecolme_video", *ONBOARDING_PARAMS),
    ),
    "user_properties": ("first_open_time", "ga_session_id", "ga_session_number"),
    "item_params": ("pack_size",),
}


def param_columns(*keys: str) -> tuple[str, ...]:
    """Return the flattened column names for the given event parameter keys."""
    return tuple(f"event_params__{key}" for key in keys)
