"""Streaming job that tracks when each player reached the onboarding milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from playtally.events.flatten import ParamKeys, flatten
from playtally.functions.sql import aggregate
from playtally.operators.repeats import top_n_per_group
from playtally.schema import HAS_PLAYER, EVENT_KEY, PLAYER_ID, SESSION_ID
from playtally.sources.partial_table import PartialAggregateTable
from playtally.streaming.job import StreamJob

# Each milestone is defined as (kind, n): a player's nth occurrence of that kind.
MILESTONES = {
    "first_seen": ("seen", 1),
    "first_answer_at": ("answer", 1),
    "second_answer_at": ("answer", 2),
    "third_answer_at": ("answer", 3),
    "tenth_answer_at": ("answer", 10),
    "tutorial_at": ("tutorial", 1),
    "second_session_at": ("session", 2),
}

# The deduplication key expression for each kind of occurrence; null for events that are not of that kind.
_OCCURRENCE_KEYS = {
    "seen": "''",
    "answer": "IF(event_name = 'question_completed',"
    " to_json(array(event_timestamp, event_bundle_sequence_id, batch_event_index)), NULL)",
    "tutorial": "IF(event_params__tutorial_video = 'tutorial_video', '', NULL)",
    "session": f"CAST({SESSION_ID} AS STRING)",
}


class PlayerMilestones(StreamJob):
    """Maintain one row of milestone timestamps per player, updated when late events arrive.

    A late event can only move a milestone earlier, so the state needs only the first few occurrences of
    each kind. Each micro-batch writes state and final rows only for the players in that batch.
    """

    reads = (*EVENT_KEY, "event_params")

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self._players = PartialAggregateTable(
            spark,
            self.table_folder,
            [PLAYER_ID],
            _get_earliest_occurrences,
            _aggregate_milestones,
        )

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        events = flatten(
            raw_events, ParamKeys.of("ga_session_id", "tutorial_video")
        ).filter(HAS_PLAYER)
        stack_args = ", ".join(
            f"'{kind}', {key_expr}" for kind, key_expr in _OCCURRENCE_KEYS.items()
        )
        stack_expr = f"stack({len(_OCCURRENCE_KEYS)}, {stack_args}) AS (kind, occasion)"
        occurrences = events.selectExpr(
            PLAYER_ID, stack_expr, "event_timestamp AS micros", "1 AS number"
        )
        return occurrences.filter("occasion IS NOT NULL").writeStream.foreachBatch(
            self.merge
        )

    def merge(self, occasions: DataFrame, batch_id: int) -> None:
        self._players.append(occasions, str(batch_id))

    def read(self) -> DataFrame:
        return self._players.read()


def _aggregate_milestones(occasions: DataFrame) -> DataFrame:
    timestamp_exprs = {
        name: f"timestamp_micros(min(IF(kind = '{kind}' AND number = {rank}, micros, NULL)))"
        for name, (kind, rank) in MILESTONES.items()
    }
    return aggregate(occasions, [PLAYER_ID], timestamp_exprs)


def _get_earliest_occurrences(sightings: DataFrame) -> DataFrame:
    """Deduplicate occurrences and return the first few per player and kind, with their rank in ``number``."""
    occurrences = aggregate(
        sightings, [PLAYER_ID, "kind", "occasion"], {"micros": "min(micros)"}
    )
    max_rank = max(rank for _, rank in MILESTONES.values())
    return top_n_per_group(
        occurrences, [PLAYER_ID, "kind"], ["micros", "occasion"], max_rank, "number"
    )
