"""Tables that are updated incrementally with each batch instead of being rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.flatten import ParamKeys, flatten
from playtally.events.labels import Labels
from playtally.functions.ordering import stamped
from playtally.functions.partitions import EVENT_DAY_PARTITION, session_day_partition
from playtally.functions.sql import (
    aggregate,
    identifier,
    to_aliased_columns,
    with_columns,
)
from playtally.operators.columns import with_missing_columns
from playtally.operators.joins import build_key_set, union_by_name, semi_join, anti_join
from playtally.operators.repeats import top_n_per_group
from playtally.runtime import reliable_checkpoint
from playtally.schema import (
    EVENT_ORDER,
    FILE_ROW,
    HAS_PLAYER,
    EVENT_KEY,
    IN_SESSION,
    PLAYER_ID,
    SESSION_KEY,
    SESSION_ID,
    param_columns,
)
from playtally.sources.merge_table import MergeTable
from playtally.sources.partial_table import PartialAggregateTable
from playtally.summaries.sessions import SESSION_PARAMS, session_table_from_flat

# Deduplication precedence: latest delivery first, then shard and country in ascending order.
# The hash breaks any remaining ties, so the result never depends on merge order.
_PRECEDENCE = (
    "struct(delivered_at IS NULL, -unix_micros(delivered_at), table_id,"
    " geo.country IS NULL, geo.country, xxhash64({columns}))"
)


class DeduplicatedEventTable:
    """The nested export, deduplicated by event key, with late and corrected events merged in.

    Merges are idempotent and order-independent, so batches may be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, EVENT_DAY_PARTITION)

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch of events. Rows without ``delivered_at`` come from the regular export and rank as oldest."""
        batch_df = with_missing_columns(batch_df, {"delivered_at": "timestamp"})
        self._table.merge(
            with_columns(batch_df, {"in_export": "delivered_at IS NULL"}), self._resolve
        )

    def read(self) -> DataFrame:
        """Return the events with a ``merge_action`` column of kept, updated or inserted."""
        action_expr = "CASE WHEN delivered_at IS NULL THEN 'kept' WHEN in_export THEN 'updated' ELSE 'inserted' END"
        return with_columns(self._table.read(), {"merge_action": action_expr}).drop(
            "in_export"
        )

    @staticmethod
    def _resolve(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Deduplicate by event key. Only rows with duplicate keys are compared; the rest pass through unchanged."""
        combined_df = union_by_name([existing_df, batch_df])
        duplicate_keys = build_key_set(
            aggregate(combined_df, EVENT_KEY, {"copies": "count(*)"}).filter(
                "copies > 1"
            ),
            EVENT_KEY,
        )
        payload = ", ".join(
            identifier(name)
            for name in combined_df.columns
            if name not in (*EVENT_KEY, "in_export")
        )
        preferred_row_expr = (
            f"min_by(struct({payload}), {_PRECEDENCE.format(columns=payload)})"
        )
        agg_exprs = {"standing": preferred_row_expr, "in_export": "bool_or(in_export)"}
        deduplicated_df = aggregate(
            semi_join(combined_df, duplicate_keys, EVENT_KEY), EVENT_KEY, agg_exprs
        )
        deduplicated_df = deduplicated_df.selectExpr(
            "* EXCEPT (standing)", "standing.*"
        )
        return anti_join(combined_df, duplicate_keys, EVENT_KEY).unionByName(
            deduplicated_df
        )


class IncrementalSessionTable:
    """A session table that recomputes only the sessions affected by late events."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: Labels,
        rules: Rules = DEFAULT_RULES,
    ):
        self._sessions = MergeTable(
            spark, f"{path}/sessions", session_day_partition(SESSION_ID)
        )
        self._late_events = MergeTable(
            spark, f"{path}/late_events", EVENT_DAY_PARTITION
        )
        self._labels, self._rules = labels, rules

    def build(self, export_df: DataFrame) -> None:
        """Compute and upsert the sessions of the regular export."""
        sessions_df = self._summarise(self._flatten(export_df))
        self._sessions.upsert(
            with_columns(sessions_df, {"refresh_action": "'unchanged'"}), SESSION_KEY
        )

    def refresh(self, export_df: DataFrame, batch_df: DataFrame) -> None:
        """Merge late events that are missing from the export and recompute their sessions.

        Replaying all or part of a batch is safe. At typical batch sizes the export is scanned but never shuffled.
        """
        existing_keys = semi_join(
            export_df.selectExpr(*EVENT_KEY),
            build_key_set(batch_df, EVENT_KEY),
            EVENT_KEY,
        ).distinct()
        new_df = reliable_checkpoint(
            self._flatten(
                anti_join(batch_df, existing_keys, EVENT_KEY),
                "delivered_at",
                "table_id",
            )
        )
        self._late_events.merge(new_df, self._first_delivery)

        events_df = union_by_name([self._flatten(export_df), self._late_events.read()])
        affected_df = reliable_checkpoint(
            semi_join(
                events_df,
                build_key_set(new_df.filter(IN_SESSION), SESSION_KEY),
                SESSION_KEY,
            )
        )
        self._sessions.merge(self._summarise(affected_df), self._replace)

    def read(self) -> DataFrame:
        """Return the sessions, with ``refresh_action`` showing how late events affected each one."""
        return self._sessions.read()

    def _flatten(self, export_df: DataFrame, *extra_columns: str) -> DataFrame:
        flat_df = flatten(
            export_df, ParamKeys.of(*SESSION_PARAMS), self._rules, extra_columns
        )
        return flat_df.selectExpr(
            PLAYER_ID,
            "event_name",
            *EVENT_ORDER,
            *param_columns(*SESSION_PARAMS),
            *extra_columns,
        )

    def _summarise(self, flat_df: DataFrame) -> DataFrame:
        return session_table_from_flat(flat_df, self._labels, self._rules)

    @staticmethod
    def _first_delivery(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            union_by_name([existing_df, new_df]),
            EVENT_KEY,
            ["delivered_at", "table_id"],
            1,
            "_rank",
        ).drop("_rank")

    @staticmethod
    def _replace(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
        previous_status_df = existing_df.selectExpr(
            *SESSION_KEY, "refresh_action <> 'inserted' AS was_built"
        )
        changed_df = recomputed_df.join(previous_status_df, list(SESSION_KEY), "left")
        changed_df = with_columns(
            changed_df, {"refresh_action": "IF(was_built, 'updated', 'inserted')"}
        )
        return anti_join(existing_df, recomputed_df, SESSION_KEY).unionByName(
            changed_df.drop("was_built")
        )


class IncrementalPlayerTable:
    """A player table that merges events in batches, writing rows only for the players in each batch.

    It is backed by partial aggregates per player, session and date. These are mergeable and keep distinct
    counts exact without storing an array per player.
    """

    _PART = (PLAYER_ID, SESSION_ID, "event_date")
    # Maps each metric to its per-event expression and aggregate function.
    _TOTALS = {
        "first_seen": ("event_datetime", "min"),
        "last_seen": ("event_datetime", "max"),
        "events": ("1L", "sum"),
        "ads": ("bigint(event_name = 'ad_rewarded')", "sum"),
        "answers": ("bigint(event_name = 'question_completed')", "sum"),
        "country": (stamped("geo__country"), "min"),
        "version": (stamped("app_info__version"), "max"),
    }

    def __init__(self, spark: SparkSession, path: str):
        self._players = PartialAggregateTable(
            spark, f"{path}/players", [PLAYER_ID], self._combine, self._finish
        )

    def merge(self, batch_id: str, export_df: DataFrame) -> None:
        """Merge a batch of nested events, skipping it if ``batch_id`` has already been merged."""
        events_df = flatten(
            export_df.drop(FILE_ROW), ParamKeys.of("ga_session_id")
        ).filter(HAS_PLAYER)
        metric_exprs = {name: expr for name, (expr, _) in self._TOTALS.items()}
        self._players.append(
            events_df.select(*self._PART, *to_aliased_columns(metric_exprs)), batch_id
        )

    def read(self) -> DataFrame:
        return self._players.read()

    @staticmethod
    def _finish(parts: DataFrame) -> DataFrame:
        agg_exprs = {
            "first_seen": "min(first_seen)",
            "last_seen": "max(last_seen)",
            "total_events": "sum(events)",
            "total_sessions": f"count(DISTINCT {SESSION_ID})",
            "active_days": "count(DISTINCT event_date)",
            "total_ads_watched": "sum(ads)",
            "total_questions_answered": "sum(answers)",
            "country": "min(country).value",
            "version": "max(version).value",
        }
        return aggregate(parts, [PLAYER_ID], agg_exprs)

    def _combine(self, parts: DataFrame) -> DataFrame:
        return aggregate(
            parts,
            self._PART,
            {
                name: f"{agg_func}({name})"
                for name, (_, agg_func) in self._TOTALS.items()
            },
        )
