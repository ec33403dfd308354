"""The streaming jobs as named queries. Each replays the stored export, with restarts, and returns the job's table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.dataset import START_DATE, Dataset
from playtally.runtime import make_scratch_path
from playtally.schema import EVENT_KEY
from playtally.sources import shards
from playtally.streaming.ad_rewards import AdRewardMatch
from playtally.streaming.aggregates import ErrorAlerts, SessionSummary
from playtally.streaming.days import DailyActivity
from playtally.streaming.ingest import EventDedup, ShardIngest
from playtally.streaming.job import StreamJob
from playtally.streaming.milestones import PlayerMilestones


def stream_shard_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: date = START_DATE,
) -> DataFrame:
    """Ingest incoming daily shards exactly once, and return a summary of each shard."""
    return shards.summarize_shards(
        _replay(ShardIngest, spark, folder, output, start_date)
    )


def stream_event_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events, regardless of how often or how late they are redelivered."""
    events = _replay(EventDedup, spark, folder, output)
    return events.selectExpr(
        *EVENT_KEY, "timestamp_micros(event_timestamp) AS event_datetime"
    )


def stream_daily_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the daily table, updating earlier dates as late events arrive."""
    return _replay(DailyActivity, spark, folder, output, Dataset(spark, folder).labels)


def stream_session_summary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the start, end, duration, counts and last character of each session."""
    return _replay(SessionSummary, spark, folder, output, rules)


def stream_error_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one-hour sliding windows where an app version has at least 3 errors and an error rate of 2% or more."""
    return _replay(ErrorAlerts, spark, folder, output)


def stream_player_milestones(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the timestamps of each player's first event, early answers, tutorial view and second session."""
    return _replay(PlayerMilestones, spark, folder, output)


def stream_ad_reward_match(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match each ad impression to the reward that followed within two minutes, if any."""
    return _replay(AdRewardMatch, spark, folder, output)


def _replay(
    job_class: type[StreamJob],
    spark: SparkSession,
    folder: str,
    output: str | None,
    *job_args: object,
) -> DataFrame:
    job = job_class(spark, output or make_scratch_path(spark, "stream"), *job_args)
    return job.replay(Dataset(spark, folder).table("game_events"))
