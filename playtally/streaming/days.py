"""Streaming job that maintains the daily activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.events.flatten import ParamKeys, flatten
from playtally.events.labels import Labels
from playtally.events.time_features import day_of_week
from playtally.functions.sql import aggregate, with_columns
from playtally.runtime import reliable_checkpoint
from playtally.schema import EVENT_KEY, PLAYER_ID, SESSION_ID
from playtally.streaming.first_rows import FirstSeenStore, collect_distinct_days
from playtally.streaming.job import MergingJob
from playtally.summaries.days import daily_count_exprs

_DATE_COLUMNS = ("event_date", "ts_weekday")
_DISTINCT_COUNTS = {
    "unique_users": "count_if(kind = 'player')",
    "unique_sessions": "count_if(kind = 'session')",
}
_ADDITIVE_COUNTS = {
    name: count
    for name, count in daily_count_exprs().items()
    if name not in _DISTINCT_COUNTS
}


class DailyActivity(MergingJob):
    """Maintain daily activity metrics with exact distinct counts, updating them as late events arrive.

    Each micro-batch is reduced to per-date facts: distinct player IDs, distinct session IDs and the batch's
    event counts. New facts are stored, and the affected dates are re-aggregated from all their facts and upserted.
    """

    reads = (*EVENT_KEY, "event_params", "device")
    partition = "year(event_date)"

    def __init__(self, spark: SparkSession, folder: str, labels: Labels):
        super().__init__(spark, folder)
        self.labels = labels
        self._facts = FirstSeenStore(
            spark, f"{folder}/facts", ["event_date", "kind", "value"]
        )

    def changes(self, export_df: DataFrame) -> DataFrame:
        events_df = self.labels.apply(
            with_columns(
                flatten(export_df, ParamKeys.of("ga_session_id")), day_of_week()
            )
        )
        return events_df.select(
            *_DATE_COLUMNS,
            PLAYER_ID,
            SESSION_ID,
            "event_name",
            "device__operating_system",
        )

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        unpivoted_df = changes_df.selectExpr(
            *_DATE_COLUMNS,
            f"""stack(3,
                'player', {PLAYER_ID}, NULL, NULL,
                'session', CAST({SESSION_ID} AS STRING), NULL, NULL,
                'batch', '{batch_id}', event_name, device__operating_system
            ) AS (kind, value, event_name, device__operating_system)""",
        ).filter("value IS NOT NULL")
        facts_df = reliable_checkpoint(
            aggregate(
                unpivoted_df,
                [*_DATE_COLUMNS, "kind", "value", "unix_date(event_date) AS day"],
                _ADDITIVE_COUNTS,
            )
        )
        affected_days = collect_distinct_days(facts_df)
        self._facts.add(facts_df, affected_days, batch_id)

        agg_exprs = {
            name: _DISTINCT_COUNTS.get(name, f"sum({name})")
            for name in daily_count_exprs()
        }
        stored_facts_df = self._facts.read(facts_df.drop("day").schema, affected_days)
        self.table.upsert(
            aggregate(
                stored_facts_df, ["event_date", "ts_weekday AS weekday"], agg_exprs
            ),
            ["event_date"],
        )
