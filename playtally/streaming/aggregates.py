"""Streaming aggregations that include all late events without using Spark's state store.

Each micro-batch is reduced to partial aggregates, which are merged into the stored table's affected partitions.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.flatten import ParamKeys, flatten
from playtally.events.sessions import play_time_bounds, seconds_between
from playtally.functions.ordering import stamped
from playtally.functions.partitions import session_day_partition
from playtally.functions.sql import aggregate
from playtally.functions.times import DAY, period_index
from playtally.schema import EVENT_ORDER, EVENT_KEY, PLAYER_ID, SESSION_KEY, SESSION_ID
from playtally.streaming.job import MergingJob
from playtally.summaries.measures import event_count_exprs
from playtally.summaries.sessions import aggregate_by_session


class _AdditiveMergeJob(MergingJob):
    """Merge partial aggregates. The batch ID is committed with the data, so a batch is never applied twice."""

    keys: Sequence[str]
    # Maps each partial aggregate column to the SQL function that merges its values.
    combined_by: Mapping[str, str]

    @abstractmethod
    def partial_results(self, events_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch to one row per key."""

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.merge(self.partial_results(changes_df), self._add, str(batch_id))

    def _add(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        agg_exprs = {
            column: f"{agg_func}({column})"
            for column, agg_func in self.combined_by.items()
        }
        return aggregate(existing_df.unionByName(incoming_df), self.keys, agg_exprs)


class SessionSummary(_AdditiveMergeJob):
    """Maintain an incrementally updated summary of each session."""

    _COUNTS = {
        "event_count": "count(*)",
        **event_count_exprs(
            questions_completed="question_completed", ads_watched="ad_rewarded"
        ),
    }
    reads = (*EVENT_KEY, "event_params")
    partition = session_day_partition(SESSION_ID)
    keys = SESSION_KEY
    combined_by = {
        **dict.fromkeys(["session_start_time", "started"], "min"),
        **dict.fromkeys(["session_end_time", "played", "last_character"], "max"),
        **dict.fromkeys(_COUNTS, "sum"),
    }

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self.rules = rules

    def changes(self, export_df: DataFrame) -> DataFrame:
        return flatten(
            export_df, ParamKeys.of("ga_session_id", "character_name"), self.rules
        ).select(
            *SESSION_KEY, *EVENT_ORDER, "event_name", "event_params__character_name"
        )

    def partial_results(self, events_df: DataFrame) -> DataFrame:
        agg_exprs = {
            "session_start_time": "timestamp_micros(min(event_timestamp))",
            "session_end_time": "timestamp_micros(max(event_timestamp))",
            "last_character": f"max({stamped('event_params__character_name')})",
        }
        return aggregate_by_session(
            events_df, agg_exprs | play_time_bounds(self.rules) | self._COUNTS
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            PLAYER_ID,
            f"{SESSION_ID} AS session_id",
            "session_start_time",
            "session_end_time",
            f"{seconds_between('started', 'played')} AS session_duration_seconds",
            *self._COUNTS,
            "last_character.value AS last_character",
        )


class ErrorAlerts(_AdditiveMergeJob):
    """Flag one-hour sliding windows in which an app version reaches the error count and error rate thresholds.

    An alert is retracted if later events bring the rate below the threshold. Counts are stored for all
    windows, since late events may still trigger an alert.
    """

    _COUNTS = {
        "event_count": "count(*)",
        **event_count_exprs(
            exception_count="app_exception", ad_failure_count="ad_load_failed"
        ),
    }
    reads = ("event_timestamp", "event_name", "app_info")
    partition = period_index("unix_micros(window_start)", 7 * DAY)
    keys = ("window_start", "window_end", "app_version")
    combined_by = dict.fromkeys(_COUNTS, "sum")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_errors: int = 3,
        events_per_error: int = 50,
    ):
        super().__init__(spark, folder)
        self.min_errors = min_errors
        self.events_per_error = events_per_error

    def changes(self, export_df: DataFrame) -> DataFrame:
        return export_df.selectExpr(
            "event_timestamp", "event_name", "app_info.version AS app_version"
        )

    def partial_results(self, events_df: DataFrame) -> DataFrame:
        window_expr = (
            "window(timestamp_micros(event_timestamp), '1 hour', '15 minutes') AS hour"
        )
        return aggregate(
            events_df, [window_expr, "app_version"], self._COUNTS
        ).selectExpr(
            "hour.start AS window_start",
            "hour.end AS window_end",
            "app_version",
            *self._COUNTS,
        )

    def read(self) -> DataFrame:
        error_count = "(exception_count + ad_failure_count)"
        is_alert = f"{error_count} >= {self.min_errors} AND {error_count} * {self.events_per_error} >= event_count"
        return (
            self.table.read()
            .filter(is_alert)
            .selectExpr("*", f"{error_count} / event_count AS error_share")
        )
