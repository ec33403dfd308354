"""Approximate metrics from fixed-size sketches, for cases where exact results would require shuffling every player."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.sessions import add_session_context, play_duration_millis
from playtally.functions.ordering import first_value
from playtally.functions.sql import aggregate, filter_without_pushdown, is_in
from playtally.operators.grids import build_axis
from playtally.operators.joins import union_by_name
from playtally.runtime import reliable_checkpoint
from playtally.schema import HAS_PLAYER, IN_SESSION, PLAYER_ID
from playtally.summaries.sessions import aggregate_by_session

# Sketches have 2^14 buckets, which gives a standard error under 1%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 2_000
ACTIVE_WINDOW_DAYS = (1, 7, 30)


def daily_player_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of players per country and date. Stored sketches can be merged over any date range."""
    agg_exprs = {
        "event_count": "count(*)",
        "players": f"hll_sketch_agg(xxhash64({PLAYER_ID}), {HLL_LG_CONFIG_K})",
    }
    return aggregate(
        events.filter(HAS_PLAYER), ["geo__country AS country", "event_date"], agg_exprs
    )


def estimate_active_players(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate active players per country over trailing windows ending on each date, using only the daily sketches."""

    def active_players_expr(days: int) -> str:
        window_spec = f"PARTITION BY country ORDER BY unix_date(event_date) RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(players) OVER ({window_spec})) AS active_{days}d"

    return sketches.selectExpr(
        "country", "event_date", "event_count", *map(active_players_expr, window_days)
    )


def duration_quantiles(
    events: DataFrame,
    rules: Rules = DEFAULT_RULES,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of session duration and time between events, per platform."""
    session_durations = aggregate_by_session(
        events,
        {
            "platform": first_value("platform"),
            "seconds": f"{play_duration_millis(rules)} / 1000D",
        },
    )
    event_durations = filter_without_pushdown(
        add_session_context(events, rules), IN_SESSION
    )
    durations = union_by_name(
        [
            session_durations.selectExpr(
                "'session_duration_seconds' AS measure", "platform", "seconds"
            ),
            event_durations.selectExpr(
                "'event_duration_seconds' AS measure",
                "platform",
                "event_duration_seconds AS seconds",
            ),
        ]
    ).filter("seconds IS NOT NULL")
    fractions = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    agg_exprs = {
        "value_count": "count(*)",
        "found": f"percentile_approx(seconds, {fractions}, {QUANTILE_ACCURACY})",
    }
    stack_args = ", ".join(
        f"{percentile}, value_count, found[{index}]"
        for index, percentile in enumerate(percentiles)
    )
    return aggregate(durations, ["measure", "platform"], agg_exprs).selectExpr(
        "measure",
        "platform",
        f"stack({len(percentiles)}, {stack_args}) AS (percentile, value_count, seconds)",
    )


def find_heavy_hitters(events: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find players who account for more than ``1 / share_denominator`` of all player events.

    A Misra-Gries summary with ``2 * share_denominator`` counters has no false negatives. It can return
    false positives, so a second pass computes exact counts for just the candidates.
    """
    players = events.filter(HAS_PLAYER).select(PLAYER_ID)
    (candidates,) = players.stat.freqItems(
        [PLAYER_ID], support=1 / (2 * share_denominator)
    ).first()
    candidate_key = (
        f"IF({is_in(PLAYER_ID, candidates)}, {PLAYER_ID}, NULL) AS {PLAYER_ID}"
    )
    counts = aggregate(players, [candidate_key], {"estimated_events": "count(*)"})
    return counts.selectExpr(
        "*", "sum(estimated_events) OVER () AS total_events"
    ).filter(f"{HAS_PLAYER} AND estimated_events * {share_denominator} > total_events")


def audience_overlap(labelled_events: DataFrame) -> DataFrame:
    """Estimate the player overlap for each pair of characters, using one theta sketch per character."""
    character_col = "event_params__character_name"
    question_starts = labelled_events.filter(
        f"raw_event_name = 'question_started' AND {HAS_PLAYER}"
    )
    question_starts = filter_without_pushdown(
        question_starts, f"{character_col} IS NOT NULL"
    )
    agg_exprs = {
        "players": f"theta_sketch_agg(xxhash64({PLAYER_ID}), {HLL_LG_CONFIG_K})"
    }
    audiences = reliable_checkpoint(
        aggregate(question_starts, [f"{character_col} AS character"], agg_exprs)
    )

    indexed_characters = build_axis(audiences, ["character"], "place")
    preceding_indices = indexed_characters.filter("place > 1").selectExpr(
        "character", "explode(sequence(1, place - 1))"
    )
    return (
        preceding_indices.toDF("character_b", "place")
        .join(indexed_characters.toDF("character_a", "place"), "place")
        .join(audiences.toDF("character_a", "a"), "character_a")
        .join(audiences.toDF("character_b", "b"), "character_b")
        .selectExpr(
            "character_a",
            "character_b",
            "theta_sketch_estimate(a) AS players_a",
            "theta_sketch_estimate(b) AS players_b",
            f"theta_sketch_estimate(theta_union(a, b, {HLL_LG_CONFIG_K})) AS players_either",
            "theta_sketch_estimate(theta_intersection(a, b)) AS players_both",
        )
    )
