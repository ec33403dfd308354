"""Detect abnormal installations (bots, cheaters and test farms) so that reports can exclude them."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from playtally.analytics.economy import reconcile_gold
from playtally.config import DEFAULT_RULES, Rules
from playtally.events.sessions import is_play_event
from playtally.functions.sql import aggregate, with_columns
from playtally.functions.times import MINUTE, period_index
from playtally.operators.joins import build_key_set, anti_join
from playtally.operators.repeats import deduplicate_events
from playtally.schema import HAS_PLAYER, PLAYER_ID


@dataclass(frozen=True)
class AnomalyThresholds:
    """Maximum value of each signal that is plausible for legitimate play on a single device."""

    peak_events_per_minute: float = 40
    peak_answers_per_minute: float = 8
    largest_unexplained_gold: float = 10_000
    peak_sessions_per_day: float = 15
    peak_hours_per_day: float = 12


# Spellings of the gold currency name in raw client events.
RAW_GOLD_NAMES = ("gold", "Gold")

# Each anomaly reason applies when any of its signals exceeds its threshold.
SIGNALS_BY_REASON = {
    "bot_pace": ("peak_events_per_minute", "peak_answers_per_minute"),
    "impossible_gold": ("largest_unexplained_gold",),
    "test_farm": ("peak_sessions_per_day", "peak_hours_per_day"),
}


def score_players(
    events: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each player's anomaly signals, ``reasons`` and ``score`` from raw flattened events.

    The score is the highest signal-to-threshold ratio. Thresholds are fixed rather than learned, so heavy
    bot traffic can't shift the baseline. Events are deduplicated so that client retries don't inflate rates.
    """
    reconciliation = reconcile_gold(events, RAW_GOLD_NAMES)
    gold_signal = aggregate(
        reconciliation,
        [PLAYER_ID],
        {"largest_unexplained_gold": "max(unexplained_gold)"},
    )
    signals = _aggregate_player_activity(events, rules).join(
        gold_signal, PLAYER_ID, "left"
    )
    signals = with_columns(
        signals, {"largest_unexplained_gold": "greatest(largest_unexplained_gold, 0D)"}
    )

    ratios = {
        signal: f"{signal} / {threshold}D"
        for signal, threshold in asdict(thresholds).items()
    }
    reasons = ", ".join(
        f"IF({' OR '.join(f'{ratios[signal]} > 1' for signal in signal_names)}, '{reason}', NULL)"
        for reason, signal_names in SIGNALS_BY_REASON.items()
    )
    score = f"greatest({', '.join(ratios.values())})"
    score_exprs = {
        "score": score,
        "reasons": f"concat_ws(',', {reasons})",
        "is_abnormal": f"{score} > 1",
    }
    return with_columns(signals, score_exprs)


def exclude_abnormal_players(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop events from players flagged as abnormal. Events with no player ID are kept."""
    return anti_join(
        events, build_key_set(scores.filter("is_abnormal"), [PLAYER_ID]), [PLAYER_ID]
    )


def _aggregate_player_activity(events: DataFrame, rules: Rules) -> DataFrame:
    minute_aggs = {
        "events": "count(*)",
        "answers": "count_if(raw_event_name = 'question_completed')",
        "sessions": "count_if(raw_event_name = 'session_start')",
        "is_played": f"bool_or({is_play_event(rules)})",
    }
    group_keys = [
        PLAYER_ID,
        "event_date",
        f"{period_index('event_timestamp', MINUTE)} AS minute",
    ]
    minute_activity = aggregate(
        deduplicate_events(events.filter(HAS_PLAYER)), group_keys, minute_aggs
    )
    daily_aggs = {
        "events": "sum(events)",
        "peak_events": "max(events)",
        "peak_answers": "max(answers)",
        "sessions": "sum(sessions)",
        "hours": "bit_count(bit_or(IF(is_played, shiftleft(1L, CAST(pmod(minute DIV 60, 24) AS INT)), 0L)))",
    }
    player_aggs = {
        "event_count": "sum(events)",
        "peak_events_per_minute": "max(peak_events)",
        "peak_answers_per_minute": "max(peak_answers)",
        "peak_sessions_per_day": "max(sessions)",
        "peak_hours_per_day": "max(hours)",
    }
    return aggregate(
        aggregate(minute_activity, [PLAYER_ID, "event_date"], daily_aggs),
        [PLAYER_ID],
        player_aggs,
    )
