"""Incremental state for the player table, supporting both event inserts and deletes.

Events are aggregated once per session into *partial aggregates*. Alongside its output columns, a player's row stores
the sums, earliest values and latest values that they were derived from, and a bitmap of the player's active days.

When a session is reaggregated, its old partial aggregate is subtracted from the sums and the new one is added.
Earliest values and active days can't be retracted, but that is unnecessary while events are append-only. Only players
with a deleted event are recomputed, from their sessions' stored partial aggregates rather than from the events. The
``homes`` column lists the partitions containing those aggregates, so that all other partitions can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from playtally.config import Rules
from playtally.events.sessions import if_in_session, play_duration_millis
from playtally.functions import day_sets
from playtally.functions.numbers import to_fixed_point
from playtally.functions.rollups import Rollup, Rollups
from playtally.functions.sql import aggregate, literal, to_aliased_columns
from playtally.operators.changes import WEIGHT
from playtally.operators.joins import union_by_name
from playtally.schema import HAS_PLAYER, PLAYER_ID
from playtally.summaries import days, kpis, players, sessions

CHARACTER_KEY = (PLAYER_ID, "met")


def player_segment_conditions(rules: Rules) -> dict[str, str]:
    """Map each player count column of the daily table to its filter condition on ``visit``."""
    os_conditions = {
        column: f"visit.system = {literal(os_name)}"
        for column, os_name in days.OS_BY_COLUMN.items()
    }
    return {
        "unique_users": "TRUE",
        **(os_conditions if rules.count_players_per_system else {}),
    }


def session_parts(
    enriched: DataFrame, group_keys: Sequence[str], rules: Rules
) -> DataFrame:
    """Compute one partial aggregate per group. A group must be a complete session, or events outside any session."""
    os_expr = "device__operating_system" if rules.count_players_per_system else "''"
    partial_exprs = {
        name: rollup.per_part
        for name, rollup in _state_rollups(rules).items()
        if rollup.per_part
    }
    visit_exprs = {"visits": f"collect_set(struct(event_date, {os_expr} AS system))"}
    return aggregate(
        enriched,
        group_keys,
        partial_exprs | visit_exprs | kpis.session_timing_exprs(rules),
    )


def character_counts(enriched: DataFrame) -> DataFrame:
    """Count events per player and character (``met``). This reference count detects when the last one is deleted."""
    group_keys = [PLAYER_ID, "event_params__character_name AS met"]
    return aggregate(enriched, group_keys, {"events": "count(*)"}).dropna()


def contributions_from_session_parts(
    weighted_partials: DataFrame, rules: Rules
) -> DataFrame:
    """Explode weighted partial aggregates into player contributions, one row per visit.

    Only the first visit's row includes the sums, to avoid double counting.
    """
    visits = weighted_partials.filter(HAS_PLAYER).selectExpr(
        "*", "posexplode(visits) AS (visit_no, visit)"
    )
    contribution_exprs = {
        name: (
            f"IF(visit_no = 0, {WEIGHT} * {name}, NULL)"
            if rollup.merge == "sum"
            else name
        )
        for name, rollup in _state_rollups(rules).items()
        if rollup.per_part
    }
    return visits.select(
        PLAYER_ID, "visit", "home", *to_aliased_columns(contribution_exprs)
    )


def contributions_from_stored_rows(stored_rows: DataFrame) -> DataFrame:
    """Extract the aggregation state from stored player rows, as input to the next update."""
    return stored_rows.select(PLAYER_ID, "results.*", "days", "homes")


def player_rows(
    contributions: Iterable[DataFrame], characters: DataFrame, rules: Rules
) -> DataFrame:
    """Merge all contributions into one row per player. A player without events has ``total_events`` 0."""
    rollups = _state_rollups(rules)
    combined = union_by_name([*contributions, characters.select(*CHARACTER_KEY)])
    result_fields = ", ".join(
        f"{rollup.merge}({name}) AS {name}"
        for name, rollup in rollups.items()
        if rollup.per_part
    )
    previous_days_template = (
        "any_value(days, TRUE).{}" if "days" in combined.columns else "NULL"
    )
    bitmap_fields = ", ".join(
        f"{day_sets.from_dates(f'collect_set(IF({condition}, visit.event_date, NULL))', previous_days_template.format(name))} AS {name}"
        for name, condition in player_segment_conditions(rules).items()
    )
    previous_partitions = (
        "any_value(homes, TRUE)" if "homes" in combined.columns else "NULL"
    )
    state_exprs = {
        "results": f"struct({result_fields})",
        "days": f"struct({bitmap_fields})",
        "homes": f"array_union(collect_set(home), coalesce({previous_partitions}, array()))",
    }
    return aggregate(
        combined,
        [PLAYER_ID],
        {name: rollup.overall.format(name) for name, rollup in rollups.items()}
        | state_exprs,
    )


def published(rows: DataFrame) -> DataFrame:
    """Select the player table's output columns, dropping the internal state."""
    return rows.select(PLAYER_ID, *players.player_rollups())


def ranked_time(rows: DataFrame) -> DataFrame:
    """Return the playtime in seconds used to rank the most active players, omitting those with no eligible session."""
    return rows.filter("ranked_sessions > 0").selectExpr(
        PLAYER_ID, f"ranked_time / 100D AS {sessions.DURATION}"
    )


def _state_rollups(rules: Rules) -> Rollups:
    duration_seconds = if_in_session(f"{play_duration_millis(rules)} / 1000D")
    is_ranked = f"{duration_seconds} > {rules.min_ranked_session_seconds}"
    return {
        **players.player_rollups(rules),
        "ranked_sessions": Rollup(f"IF({is_ranked}, 1L, 0L)", "sum({})"),
        "ranked_time": Rollup(
            f"IF({is_ranked}, {to_fixed_point(duration_seconds, 2)}, 0L)", "sum({})"
        ),
        "total_events": Rollup("count(*)", "coalesce(sum({}), 0L)"),
    }
