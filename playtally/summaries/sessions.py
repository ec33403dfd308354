"""Session summary tables, with one row per session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.enrich import QUESTION_PARAMS, locate
from playtally.events.labels import Labels
from playtally.events.prelabelled import SPAN_MICROS
from playtally.events.sessions import (
    play_time_bounds,
    play_duration_millis,
    seconds_between,
)
from playtally.events.spending import SPEND_PARAMS
from playtally.functions.numbers import round_half_even, to_fixed_point
from playtally.functions.ordering import stamped
from playtally.functions.rollups import (
    Rollup,
    Rollups,
    aggregate_in_two_stages,
    sum_rollups,
)
from playtally.functions.sql import (
    Expressions,
    aggregate,
    filter_without_pushdown,
    is_in,
    with_columns,
)
from playtally.functions.times import micros_to_seconds
from playtally.schema import EVENT_ORDER, IN_SESSION, PLAYER_ID, SESSION_KEY, SESSION_ID
from playtally.summaries import measures

MOST_ACTIVE_LIMIT = 100
DURATION = "session_duration_seconds"
LONG_SESSION_SECONDS = 600
CHARACTERS_PER_PURCHASE = 3
EVENTS_PER_SLICE = 2000

# Event parameters required by the session table.
SESSION_PARAMS = (
    *QUESTION_PARAMS,
    *SPEND_PARAMS,
    *measures.GOLD_PARAMS,
    "mini_game_ri",
)

START_TIME_EXPRS = {"session_start_time": "timestamp_micros(min(event_timestamp))"}
AD_COUNT_EXPRS = measures.event_count_exprs(ads_watched_count="Ad Rewarded")


def questions() -> Rollups:
    """Return rollups for a session's characters, average tier and average number of wrong answers.

    The character list and count are null if no question was started. Question starts are sorted
    within each slice, so the final stage only merges lists of names.
    """
    is_start = "event_name = 'Question Started'"
    character_col = "event_params__character_name"
    ordered_names = f"sort_array(collect_list({stamped(character_col, f'{is_start} AND {character_col} IS NOT NULL')})).value"
    distinct_names = f"collect_set(IF({is_start}, {character_col}, NULL))"

    def rollup_if_started(partial_expr: str, final_expr: str) -> Rollup:
        return Rollup(
            f"IF(bool_or({is_start}), {partial_expr}, NULL)",
            f"IF(count({{0}}) > 0, {final_expr}, NULL)",
        )

    def mean_rollup(value_expr: str) -> Rollup:
        partial_expr = (
            f"struct(sum(double({value_expr})) AS total, count({value_expr}) AS known)"
        )
        return Rollup(
            partial_expr, "coalesce(try_divide(sum({0}.total), sum({0}.known)), 0D)"
        )

    return {
        "customer_character_count": rollup_if_started(
            distinct_names, "bigint(size(array_distinct(flatten(collect_list({0})))))"
        ),
        "character_list": rollup_if_started(
            ordered_names,
            "flatten(array_compact(sort_array(collect_list(struct(slice, {0} AS names))).names))",
        ),
        "average_tier": mean_rollup(
            f"IF({is_start}, event_params__current_tier, NULL)"
        ),
        "average_wrong_answers": mean_rollup(
            "IF(event_name = 'Question Completed', event_params__answered_wrong, NULL)"
        ),
    }


def last_event_exprs(rules: Rules = DEFAULT_RULES) -> Expressions:
    """Return expressions for the latest non-passive event, falling back to the latest event if all are passive."""
    latest = _latest_event_expr(rules)
    return {
        "last_event_name": f"{latest}.event_name",
        "last_event_time": f"timestamp_micros({latest}.event_timestamp)",
    }


def _latest_event_expr(rules: Rules) -> str:
    is_action = f"NOT {is_in('event_name', session_passive_events(rules))}"
    return (
        f"max(struct({is_action} AS is_action, {', '.join(EVENT_ORDER)}, event_name))"
    )


def session_passive_events(rules: Rules = DEFAULT_RULES) -> tuple[str, ...]:
    """Return the events treated as passive within a session, including earnings since they result from another action."""
    return (*rules.passive_events, "Earned Virtual Currency")


def aggregate_by_session(events: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Compute the aggregates for every session, regardless of duration."""
    return aggregate(
        filter_without_pushdown(events, IN_SESSION), SESSION_KEY, aggregates
    )


def aggregate_valid_sessions(
    events: DataFrame,
    aggregates: Mapping[str, str],
    rules: Rules = DEFAULT_RULES,
    duration: str | None = None,
) -> DataFrame:
    """Compute the rounded duration and the aggregates for sessions that exceed the minimum duration.

    ``duration`` is an aggregate expression in seconds. It defaults to the play time derived from the events.
    """
    return _filter_valid_sessions(
        aggregate_by_session(
            events,
            {
                DURATION: duration or f"{play_duration_millis(rules)} / 1000D",
                **aggregates,
            },
        ),
        rules,
    )


def aggregate_sessions_in_slices(
    events: DataFrame, rollups: Mapping[str, Rollup], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate like ``aggregate_valid_sessions``, but pre-aggregate each ``slice`` of consecutive numbered events.

    Reuse the session duration column if present; otherwise compute the duration from the events.
    """
    if DURATION in events.columns:
        duration = Rollup(f"max({DURATION})", "max({})")
    else:
        bounds = ", ".join(
            f"{bound} AS {name}" for name, bound in play_time_bounds(rules).items()
        )
        duration = Rollup(
            f"struct({bounds})", seconds_between("min({0}.started)", "max({0}.played)")
        )
    sliced = with_columns(
        filter_without_pushdown(events, IN_SESSION),
        {"slice": f"session_event_no DIV {EVENTS_PER_SLICE}"},
    )
    return _filter_valid_sessions(
        aggregate_in_two_stages(
            sliced, SESSION_KEY, ["slice"], {DURATION: duration, **rollups}
        ),
        rules,
    )


def _filter_valid_sessions(sessions: DataFrame, rules: Rules) -> DataFrame:
    return with_columns(
        sessions.filter(f"{DURATION} > {rules.min_session_seconds}"),
        {DURATION: round_half_even(DURATION, 2)},
    )


def with_long_session_flag(sessions: DataFrame) -> DataFrame:
    other_columns = [
        name for name in sessions.columns if name not in (*SESSION_KEY, DURATION)
    ]
    return sessions.selectExpr(
        SESSION_ID,
        PLAYER_ID,
        DURATION,
        f"{DURATION} >= {LONG_SESSION_SECONDS} AS passed_10_min",
        *other_columns,
    )


def session_table(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarise duration, questions, wheel, ads, gold, items and last event for each session over the minimum duration."""
    vocabulary = rules.vocabulary
    rollups = {
        "session_start_time": Rollup(START_TIME_EXPRS["session_start_time"], "min({})"),
        **questions(),
        **sum_rollups(
            measures.wheel_count_exprs(vocabulary)
            | AD_COUNT_EXPRS
            | measures.gold(rules)
        ),
        "is_depted_for_doll": Rollup(
            None,
            measures.debt_flag_expr(
                "sum(gold_starting)", "sum(gold_gained)", "sum(gold_spent)", rules
            ),
        ),
        **sum_rollups(
            measures.consumable_count_exprs(vocabulary)
            | measures.energy_item_count_exprs(vocabulary)
        ),
        "last_event_name": Rollup(_latest_event_expr(rules), "max({}).event_name"),
        "last_event_time": Rollup(
            None, "timestamp_micros(max(last_event_name).event_timestamp)"
        ),
    }
    sessions = with_long_session_flag(
        aggregate_sessions_in_slices(enriched, rollups, rules)
    )
    purchase_count_expr = (
        f"coalesce(customer_character_count, 0L) DIV {CHARACTERS_PER_PURCHASE}"
    )
    return with_columns(sessions, {"bought_new_customer": purchase_count_expr})


def session_table_from_flat(
    flat_events: DataFrame, labels: Labels, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the session table from flattened events with ``SESSION_PARAMS``, applying only the required enrichment."""
    return session_table(locate(flat_events, labels, rules), rules)


def count_item_usage(prelabelled: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count item, menu and wheel use per session of a renamed edition, using the standard column names."""
    vocabulary = rules.vocabulary
    energy_exprs = measures.energy_item_count_exprs(vocabulary)
    count_exprs = {
        **{
            name: energy_exprs[name]
            for name in ("alicin_used", "coffee_used", "cauldron_used")
        },
        **measures.consumable_count_exprs(vocabulary),
        **measures.scroll_count_exprs(vocabulary),
        **measures.wheel_count_exprs(vocabulary),
    }
    return aggregate_valid_sessions(
        prelabelled, count_exprs, rules, duration=micros_to_seconds(SPAN_MICROS)
    ).drop(DURATION)


def most_active_players(
    events: DataFrame, rules: Rules = DEFAULT_RULES, count: int = MOST_ACTIVE_LIMIT
) -> DataFrame:
    """Return the top players by total time in sessions over the ranking threshold, breaking ties by ascending player id."""
    sessions = aggregate_by_session(
        events, {DURATION: f"{play_duration_millis(rules)} / 1000D"}
    )
    eligible_sessions = sessions.filter(
        f"{DURATION} > {rules.min_ranked_session_seconds}"
    )
    return top_players_by_playtime(
        aggregate(
            eligible_sessions,
            [PLAYER_ID],
            {DURATION: f"sum({to_fixed_point(DURATION, 2)}) / 100D"},
        ),
        count,
    )


def top_players_by_playtime(
    totals: DataFrame, count: int = MOST_ACTIVE_LIMIT
) -> DataFrame:
    return totals.orderBy(desc(DURATION), PLAYER_ID).limit(count)
