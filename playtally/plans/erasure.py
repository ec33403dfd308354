"""Permanent erasure of player data from the shard store and all derived datasets."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.sql import aggregate, literal, is_in
from playtally.functions.times import utc_date
from playtally.plans.report import Report
from playtally.plans.summary_tables import SummaryTables
from playtally.schema import HAS_PLAYER, PLAYER_ID
from playtally.sources import files
from playtally.sources.expiry import ExpiryResult, expire

RETENTION_DAYS = 30

_MAX_DATETIME = datetime.max.replace(tzinfo=UTC)


def find_expired_players(
    raw_events: DataFrame,
    today: date,
    retention_days: int = RETENTION_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the players whose last event is a departure event more than ``retention_days`` before ``today``."""
    last_event = "max(struct(event_timestamp, event_bundle_sequence_id, batch_event_index, event_name))"
    is_expired = f"datediff({literal(today)}, {utc_date('last.event_timestamp')}) > {retention_days}"
    latest = aggregate(raw_events.filter(HAS_PLAYER), [PLAYER_ID], {"last": last_event})
    return latest.filter(
        f"{is_in('last.event_name', rules.departure_events)} AND {is_expired}"
    ).select(PLAYER_ID)


def erase(
    players: DataFrame,
    summaries: SummaryTables,
    today: date,
    report: Report | None = None,
) -> ExpiryResult:
    """Delete all rows for the given players from the store, the enriched events, the summaries and any report.

    Only shards and partitions containing their rows are rewritten. The store retains just their ids, as tombstones
    to reject late-arriving rows. Older versions still contain the rows, so they expire without a grace period,
    and change feed consumers must do a full reload.

    Each step is atomic and idempotent, so an interrupted erasure can be completed by rerunning it.
    It is complete only when the result's ``left`` is empty; each run returns those folders until their owner
    removes them.
    """
    store = summaries.enriched.store
    enriched = summaries.enriched
    store.erase(players)
    result = ExpiryResult([], [])
    completion_marker = f"{store.folder}/erasures/{store.erasure_count}.complete"
    if not store.erasure_count or files.exists(store.spark, completion_marker):
        return result

    summaries.purge()
    folders = [store.folder, enriched.history.folder, summaries.history.folder]
    if report:
        report.publish(summaries.edition(), today, enriched.rules)
        folders.append(report.folder)
    for folder in folders:
        removed, remaining = expire(store.spark, folder, _MAX_DATETIME, timedelta(0))
        result = ExpiryResult([*result.removed, *removed], [*result.left, *remaining])
    if not result.left:
        files.create_text(store.spark, completion_marker, "")
    return result
