"""The event enrichment pipeline. Steps that match raw values run before labelling.

``enrich`` runs every step. ``locate`` and ``locate_selected_events`` are cheaper alternatives for
jobs that only need to know which question an event belongs to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.flatten import (
    SPARSE_PARAMS_COLUMN,
    ParamKeys,
    discover_keys,
    flatten_with_sparse_params,
    filter_since,
)
from playtally.events.labels import Labels
from playtally.events.mini_games import mini_game_features
from playtally.events.progress import add_question_address, add_question_index
from playtally.events.sessions import (
    PROGRESS_COLUMNS,
    SESSION_CONTEXT_PARAMS,
    add_session_context,
    forward_fill_session_progress,
)
from playtally.events.spending import (
    ITEM_COLUMNS,
    SPEND_PARAMS,
    TARGET_COLUMN,
    add_spend_categories,
)
from playtally.events.time_features import time_features
from playtally.functions.sql import (
    filter_without_pushdown,
    identifier,
    is_in,
    with_columns,
)
from playtally.operators.repeats import deduplicate_events
from playtally.operators.timeline import Timeline
from playtally.schema import (
    EVENT_ORDER,
    EVENT_KEY,
    SESSION_KEY,
    SESSION_ID,
    param_columns,
)

# The event parameters that ``locate`` and ``locate_selected_events`` read.
QUESTION_PARAMS = (
    "ga_session_id",
    "character_name",
    "current_tier",
    "current_qi",
    "answered_wrong",
)

# The enriched columns that analysts use most.
MAIN_COLUMNS = (
    *EVENT_KEY,
    SESSION_ID,
    *("event_datetime", "event_date", "event_time", "time_delta"),
    *("ts_weekday", "ts_hour", "ts_daytime_named", "ts_is_weekend"),
    *("app_info__version", "geo__country", "device__operating_system"),
    *(
        "session_duration_seconds",
        "session_duration_minutes",
        "session_start_time",
        "session_end_time",
    ),
    "event_duration_seconds",
    *param_columns("character_name", "current_tier", "current_question_index"),
    *("cumulative_question_index", "question_address"),
    *param_columns("answered_wrong", "menu_name", "mini_game_name", "mini_game_ri"),
    *mini_game_features(),
    *param_columns(
        "currency_name", "gold", "earned_amount", "where_its_earned", "how_its_earned"
    ),
    *param_columns("spent_amount", "where_its_spent", "spent_to"),
    *ITEM_COLUMNS.values(),
    *param_columns("ad_network", "ad_shown_where"),
    "event_server_delay_seconds",
)

# The flattened columns that ``enrich`` reads or overwrites. All other columns are only labelled.
_FEATURE_INPUTS = {
    *EVENT_KEY,
    *EVENT_ORDER,
    *(
        "event_datetime",
        "event_date",
        "event_previous_timestamp",
        "event_server_timestamp_offset",
    ),
    *(
        "user_first_touch_timestamp",
        "user__first_open_time",
        "device__time_zone_offset_seconds",
    ),
    *param_columns(*SESSION_CONTEXT_PARAMS, *QUESTION_PARAMS, *SPEND_PARAMS),
    *param_columns("engagement_time_msec", "time_spent", "mini_game_ri"),
}


def enrich(
    flat_events: DataFrame,
    labels: Labels,
    rules: Rules = DEFAULT_RULES,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add session, time, mini-game, purchase and question features, and labels. Sessions must be complete.

    Writers can pass ``repartition_fn``, which runs as soon as a session's rows no longer need to be
    co-located and before the feature columns widen the rows.
    """
    events = with_columns(
        repartition_fn(add_session_context(flat_events, rules)),
        time_features(rules) | mini_game_features(rules),
    )
    return _finish(events, labels, rules)


def enrich_with_packed_columns(
    flat_events: DataFrame, labels: Labels, enrich_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Enrich events with the passthrough columns packed into one struct, then unpack and label those columns.

    Each step copies a struct in one operation, but top-level columns one by one. Use this for jobs that keep
    every column, since Spark can't prune unused fields from the struct.
    """
    passthrough_cols = [
        name
        for name in flat_events.columns
        if name not in _FEATURE_INPUTS and name != SPARSE_PARAMS_COLUMN
    ]
    events = enrich_fn(
        flat_events.selectExpr(
            "*", f"struct({', '.join(map(identifier, passthrough_cols))}) AS _rest"
        ).drop(*passthrough_cols)
    )
    output_cols = [
        name
        for name in dict.fromkeys([*flat_events.columns, *events.columns])
        if name != "_rest"
    ]
    unpacked = events.selectExpr(
        *(
            f"{'_rest.' if name in passthrough_cols else ''}{identifier(name)}"
            for name in output_cols
        )
    )
    return labels.apply(unpacked, passthrough_cols) if passthrough_cols else unpacked


def enrich_export(
    export: DataFrame,
    labels: Labels,
    start_date: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the full enriched table, with a column for every parameter key in the export.

    Events before the start date are filtered out first, so a session that spans the cutoff may lose its duration.
    """
    export = filter_since(export, start_date)
    keys = discover_keys(export)
    return expand_sparse_columns(
        enrich(flatten_with_sparse_params(export, keys, rules), labels, rules),
        keys,
        labels,
    ).drop(SPARSE_PARAMS_COLUMN)


def expand_sparse_columns(
    events: DataFrame, keys: ParamKeys, labels: Labels | None = None
) -> DataFrame:
    """Add a column for each sparse key, unless its name collides with a derived column. Call after all shuffles."""
    existing_cols = set(events.columns)
    sparse_exprs = {
        name: expr
        for name, expr in keys.sparse_columns().items()
        if name not in existing_cols
    }
    if not sparse_exprs:
        return events
    expanded = events.selectExpr(
        "*",
        *(
            f"{expr} AS _sparse_{index}"
            for index, expr in enumerate(sparse_exprs.values())
        ),
    )
    expanded = expanded.toDF(*events.columns, *sparse_exprs)
    return labels.apply(expanded, sparse_exprs) if labels else expanded


def locate(
    flat_events: DataFrame, labels: Labels, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label events and assign each to its question, adding spend categories if the spend parameters are present."""
    return _finish(
        forward_fill_session_progress(
            flat_events, Timeline.of(flat_events, SESSION_KEY)
        ),
        labels,
        rules,
    )


def locate_selected_events(
    flat_events: DataFrame,
    event_labels: Sequence[str],
    labels: Labels,
    rules: Rules = DEFAULT_RULES,
    once: bool = False,
    sessions: Timeline | None = None,
) -> DataFrame:
    """Like ``locate``, but return only events matching ``event_labels``, deduplicated if ``once`` is set.

    Other events are needed only if they report progress, so most rows are dropped before any shuffle.
    """
    is_selected = is_in("event_name", event_labels)
    has_progress = " OR ".join(f"{name} IS NOT NULL" for name in PROGRESS_COLUMNS)
    events = filter_without_pushdown(
        labels.apply(flat_events, ["event_name"]), f"{is_selected} OR {has_progress}"
    )
    events = forward_fill_session_progress(
        deduplicate_events(events) if once else events,
        sessions or Timeline.of(flat_events, SESSION_KEY),
    )
    return _finish(
        with_columns(events, {"event_name": "raw_event_name"}), labels, rules
    ).filter(is_selected)


def default_wrong_answers(events: DataFrame) -> DataFrame:
    """Fill null wrong-answer counts with 0 on completed questions, since the export turns a first-try zero into null."""
    wrong_answers_col = "event_params__answered_wrong"
    return with_columns(
        events,
        {
            wrong_answers_col: f"coalesce({wrong_answers_col}, IF(event_name = 'Question Completed', 0L, NULL))"
        },
    )


def _finish(events: DataFrame, labels: Labels, rules: Rules) -> DataFrame:
    if TARGET_COLUMN in events.columns:
        events = add_spend_categories(events, rules)
    return add_question_address(
        default_wrong_answers(labels.apply(add_question_index(events, rules)))
    )
