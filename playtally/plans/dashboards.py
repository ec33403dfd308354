"""Dashboard exports of enriched events with display names, as a single table or as topic views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.spending import ITEM_COLUMNS
from playtally.functions.sql import aggregate, identifier, literal
from playtally.operators.columns import deduplicate_names, with_missing_columns
from playtally.operators.joins import null_safe_join, union_by_name
from playtally.schema import FILE_ROW, HAS_PLAYER, PLAYER_ID, SESSION_ID, param_columns
from playtally.sources import files
from playtally.sources.versions import VersionHistory
from playtally.summaries.retention import build_player_lifecycle


class TopicView(NamedTuple):
    """A view's filter condition and the columns it selects in addition to the common ones."""

    condition: str
    columns: tuple[str, ...]


# Enrichment doesn't derive this column, but a view filters on it when the input provides it.
_OPTIONAL_COLUMN_TYPES = {"spent_in_crystal": "string"}
_COMMON_COLUMNS = (PLAYER_ID, "event_name", "event_date", "app_info__version")
_TIME_COLUMNS = ("event_datetime", SESSION_ID)
_PROGRESS_COLUMNS = (
    *param_columns("character_name", "current_tier"),
    "cumulative_question_index",
)
_QUESTION_COLUMNS = (
    "question_address",
    *_PROGRESS_COLUMNS,
    *param_columns("current_question_index"),
)
_CURRENCY_COLUMNS = (
    *param_columns(
        "currency_name", "earned_amount", "where_its_earned", "how_its_earned"
    ),
    *param_columns("spent_amount", "where_its_spent"),
)
_ACTIVITY_COLUMNS = (
    "question_address",
    *param_columns("mini_game_name", "ad_unit_id", "menu_name"),
)
_SESSION_TIME_COLUMNS = (
    *(f"session_duration_{unit}" for unit in ("seconds", "minutes", "hours")),
    *("session_start_time", "session_end_time", "ts_daytime_named", "ts_weekday"),
)
_DEVICE_COLUMNS = tuple(
    f"device__{name}"
    for name in ("category", "operating_system", "operating_system_version", "language")
)

TOPICS = {
    "sessions": TopicView(
        f"{SESSION_ID} IS NOT NULL",
        (*_TIME_COLUMNS, *_SESSION_TIME_COLUMNS, *_ACTIVITY_COLUMNS, "geo__country"),
    ),
    "players": TopicView(HAS_PLAYER, (SESSION_ID, "geo__country")),
    "character": TopicView(
        "event_params__character_name IS NOT NULL", _PROGRESS_COLUMNS
    ),
    "questions": TopicView(
        "event_params__current_question_index IS NOT NULL",
        (*_QUESTION_COLUMNS, "event_params__answered_wrong"),
    ),
    "mini_games": TopicView(
        "event_params__mini_game_name IS NOT NULL",
        ("event_datetime", *param_columns("mini_game_name", "time_spent_seconds")),
    ),
    "crystal_and_energy": TopicView(
        "event_params__currency_name = 'Energy' OR spent_in_crystal IS NOT NULL",
        (SESSION_ID, *_CURRENCY_COLUMNS, *_QUESTION_COLUMNS),
    ),
    "shop_and_gold": TopicView(
        "event_params__currency_name = 'Gold'",
        (
            SESSION_ID,
            *_CURRENCY_COLUMNS,
            *param_columns("spent_to"),
            *ITEM_COLUMNS.values(),
            *_QUESTION_COLUMNS,
        ),
    ),
    "ads": TopicView(
        "event_params__ad_unit_id IS NOT NULL",
        (
            *_TIME_COLUMNS,
            *param_columns("ad_unit_id", "ad_network"),
            "question_address",
            "cumulative_question_index",
        ),
    ),
    "technical": TopicView(
        "TRUE",
        (
            *_TIME_COLUMNS,
            "event_server_delay_seconds",
            "platform",
            *_DEVICE_COLUMNS,
            *param_columns("fatal"),
        ),
    ),
}

_UNUSED_STRUCTS = (
    "traffic_source",
    "collected_traffic_source",
    "user_ltv",
    "event_dimensions",
    "ecommerce",
)
_RAW_COLUMNS = (
    # Raw timestamps, offsets and durations superseded by the derived time features.
    "event_timestamp",
    "event_previous_timestamp",
    "user_first_touch_timestamp",
    "event_server_timestamp_offset",
    "event_previous_datetime",
    "event_first_touch_datetime",
    "user__first_open_datetime",
    "device__time_zone_offset_seconds",
    "event_params__engagement_time_msec",
    "event_params__time_spent",
    # Export fields that no dashboard uses.
    "event_value_in_usd",
    "user_id",
    "batch_page_id",
    "batch_ordering_id",
    "privacy_info__uses_transient_token",
    "device__mobile_marketing_name",
    "device__vendor_id",
    "device__browser",
    "device__browser_version",
    "device__web_info",
    "event_params__update_with_analytics",
    "event_params__system_app",
    "event_params__system_app_update",
    # Sort keys used during enrichment.
    "raw_event_name",
    FILE_ROW,
)


def read_display_names(df: DataFrame) -> dict[str, str]:
    """Map enriched columns to display names, ordered by ``ordinal`` and then ``title``."""
    rows = df.select("ordinal", "title", "source_column").collect()
    return {
        source_column: display_name for _, display_name, source_column in sorted(rows)
    }


def without_raw_columns(enriched: DataFrame) -> DataFrame:
    """Prepare events for ad hoc analysis by dropping unused fields and raw columns that have a derived equivalent."""
    return enriched.drop(
        *_RAW_COLUMNS,
        *(name for name in enriched.columns if name.split("__")[0] in _UNUSED_STRUCTS),
    )


def select_display_columns(
    enriched: DataFrame, display_names: Mapping[str, str]
) -> DataFrame:
    """Select the columns that have a display name, in mapping order."""
    available_columns = set(enriched.columns)
    selected_columns = [name for name in display_names if name in available_columns]
    if not selected_columns:
        raise ValueError("None of the titled columns exists in the enriched events.")
    return enriched.selectExpr(*map(identifier, selected_columns))


def apply_display_names(df: DataFrame, display_names: Mapping[str, str]) -> DataFrame:
    """Rename the columns that have a display name."""
    return df.toDF(
        *deduplicate_names(display_names.get(name, name) for name in df.columns)
    )


def export_presentation(
    enriched: DataFrame, display_names: Mapping[str, str], folder: str
) -> DataFrame:
    """Write the mapped columns under their display names, then read them back and return row and non-null counts."""
    events = select_display_columns(enriched, display_names)
    exported = files.store(
        apply_display_names(events, display_names), f"{folder}/events"
    )
    counts = {
        f"_{index}": f"count({identifier(name)})"
        for index, name in enumerate(exported.columns, start=1)
    }
    stack_rows = [
        f"{literal(display_names[name])}, {index}, row_count, _{index}"
        for index, name in enumerate(events.columns, start=1)
    ]
    return aggregate(exported, [], {"row_count": "count(*)", **counts}).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (title, column_position, row_count, filled_rows)"
    )


def players_view(
    labelled: DataFrame,
    as_of: date | datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join each player's events to their lifecycle at ``as_of``, which defaults to the current time."""
    columns = ["event_name", PLAYER_ID, "event_date", f"{SESSION_ID} AS session_id"]
    events = labelled.filter(HAS_PLAYER).selectExpr(
        *columns, "geo__country AS country", "app_info__version AS app_version"
    )
    return null_safe_join(
        events, build_player_lifecycle(labelled, as_of, rules), [PLAYER_ID]
    )


def build_topic_view(enriched: DataFrame, name: str) -> DataFrame:
    events = with_missing_columns(enriched, _OPTIONAL_COLUMN_TYPES)
    return events.filter(TOPICS[name].condition).selectExpr(
        *_COMMON_COLUMNS, *TOPICS[name].columns
    )


def export_topic_views(
    enriched: DataFrame,
    display_names: Mapping[str, str],
    folder: str,
    view_names: Iterable[str] = TOPICS,
) -> DataFrame:
    """Publish the named views atomically, then read them back and return daily row and player counts per view.

    A failed export leaves the previously published views unchanged.
    """
    required_columns = dict.fromkeys(
        [
            *_COMMON_COLUMNS,
            *(column for topic in TOPICS.values() for column in topic.columns),
        ]
    )
    history = VersionHistory(enriched.sparkSession, folder)
    with files.stored_meanwhile(
        with_missing_columns(enriched, _OPTIONAL_COLUMN_TYPES).selectExpr(
            *required_columns, *_OPTIONAL_COLUMN_TYPES
        )
    ) as events:
        version = history.publish_whole(
            view_names,
            lambda name: apply_display_names(
                build_topic_view(events, name), display_names
            ),
        )

    def read_published_view(name: str) -> DataFrame:
        view = version[name].read().toDF(*_COMMON_COLUMNS, *TOPICS[name].columns)
        return view.selectExpr(f"{literal(name)} AS view_name", "event_date", PLAYER_ID)

    counts = {"row_count": "count(*)", "player_count": f"count(DISTINCT {PLAYER_ID})"}
    return aggregate(
        union_by_name(map(read_published_view, version.stored)),
        ["view_name", "event_date"],
        counts,
    )


def read_topic_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the views published by the latest export to ``folder``."""
    version = VersionHistory(spark, folder).latest()
    return {name: version[name].read() for name in version.stored}
