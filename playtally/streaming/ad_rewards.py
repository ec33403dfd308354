"""Streaming job that matches each ad display to its reward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.events.flatten import ParamKeys, flatten
from playtally.functions.partitions import EVENT_DAY_PARTITION
from playtally.functions.sql import aggregate, filter_without_pushdown
from playtally.functions.times import DAY, SECOND, micros_to_seconds, period_index
from playtally.operators.timeline import ForwardFill, Timeline
from playtally.runtime import reliable_checkpoint
from playtally.schema import HAS_PLAYER, EVENT_KEY, PLAYER_ID
from playtally.streaming.job import MergingJob

_AD_KEY = (PLAYER_ID, "ad_id")
_AD_EVENT_COLUMNS = (*_AD_KEY, "event_timestamp", "is_display")


class AdRewardMatch(MergingJob):
    """Match each ad display to the first reward that follows within ``max_wait_seconds``, if any.

    A stream-stream join would need a watermark to emit unmatched displays, and would then drop
    late rewards. Instead, the table stores both displays and rewards, so either may arrive first,
    and each micro-batch recomputes matches for only the affected days.
    """

    reads = (*EVENT_KEY, "event_params")
    partition = EVENT_DAY_PARTITION

    def __init__(self, spark: SparkSession, folder: str, max_wait_seconds: int = 120):
        if max_wait_seconds * SECOND > DAY:
            raise ValueError("A reward must follow its display within a day.")
        super().__init__(spark, folder)
        self.max_wait = max_wait_seconds * SECOND

    def changes(self, export_df: DataFrame) -> DataFrame:
        ad_events_df = flatten(
            export_df.filter("event_name IN ('ad_displayed', 'ad_rewarded')"),
            ParamKeys.of("ad_id"),
        )
        return filter_without_pushdown(
            ad_events_df, f"{HAS_PLAYER} AND event_params__ad_id IS NOT NULL"
        ).selectExpr(
            PLAYER_ID,
            "event_params__ad_id AS ad_id",
            "event_timestamp",
            "event_name = 'ad_displayed' AS is_display",
            "CAST(NULL AS BIGINT) AS reward_micros",
        )

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        boundary_day_expr = period_index(
            f"event_timestamp + IF(is_display, {self.max_wait}L, -{self.max_wait}L)",
            DAY,
        )
        self.table.merge(changes_df, self._match, reach=[boundary_day_expr])

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter("is_display")
            .selectExpr(
                *_AD_KEY,
                "timestamp_micros(event_timestamp) AS displayed_at",
                "timestamp_micros(reward_micros) AS rewarded_at",
                f"{micros_to_seconds('reward_micros - event_timestamp')} AS wait_seconds",
            )
        )

    def _match(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Find each display's next reward by forward-filling in reverse time order, avoiding a pairwise join."""
        agg_exprs = {
            "reward_micros": "min(reward_micros)",
            "_backwards": "-min(event_timestamp)",
        }
        ad_events_df = reliable_checkpoint(
            aggregate(
                existing_df.unionByName(incoming_df), _AD_EVENT_COLUMNS, agg_exprs
            )
        )
        timeline = Timeline.of(ad_events_df, _AD_KEY, ["_backwards", "is_display"])
        filled_df = timeline.scan(
            ad_events_df,
            {"_nearest": ForwardFill("IF(is_display, NULL, event_timestamp)")},
        )
        matched_reward_expr = f"IF(is_display AND _nearest - event_timestamp <= {self.max_wait}, _nearest, NULL)"
        return filled_df.selectExpr(
            *_AD_EVENT_COLUMNS,
            f"least(reward_micros, {matched_reward_expr}) AS reward_micros",
        )
