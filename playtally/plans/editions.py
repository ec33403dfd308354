"""Read access to versioned snapshots of the summary tables and their change feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.changes import ChangeSet
from playtally.runtime import get_case_sensitive_session
from playtally.schema import PLAYER_ID
from playtally.sources.partial_table import WRITTEN_IN, CompactionPolicy
from playtally.sources.versions import VersionHistory, Snapshot, Version
from playtally.summaries import days, incidents, player_state

TABLES = (
    "by_sessions",
    "by_users",
    "by_questions",
    "by_ads",
    "by_date",
    "technical_events",
    "most_active_users",
    "kpi_summary",
)
LABEL_CHECK = "label_check"
PLAYER_PIECES = CompactionPolicy.latest_per([PLAYER_ID], keep="total_events > 0")

# These tables are stored with extra internal columns needed for incremental maintenance.
_PUBLISH_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "by_users": player_state.published,
    "by_questions": lambda df: df.drop("events"),
    "technical_events": lambda df: df.select(*incidents.ERROR_COLUMNS),
}


@dataclass(frozen=True)
class SummarySnapshot:
    """An immutable snapshot of the summaries, isolated from concurrent or failed runs until it expires."""

    version: Version

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> SummarySnapshot:
        return cls(VersionHistory(spark, folder).latest())

    @classmethod
    def after(
        cls, spark: SparkSession, folder: str, version_number: int = 0
    ) -> Iterator[SummarySnapshot]:
        """Iterate over the snapshots after ``version_number``, for change feed consumers. Fails if one has expired."""
        history = VersionHistory(spark, folder)
        return (
            cls(history.version(number + 1))
            for number in range(version_number, history.latest().number)
        )

    @property
    def number(self) -> int:
        return self.version.number

    def table(self, name: str) -> DataFrame:
        """Read one of ``TABLES`` or the label check. ``by_date`` uses a case-sensitive session for its ad columns."""
        snapshot = self.version[name]
        if name == "by_date":
            return replace(
                snapshot, spark=get_case_sensitive_session(snapshot.spark)
            ).read()
        return select_static_columns(snapshot)

    def changes(self, name: str) -> ChangeSet:
        """Return this snapshot's deletes and inserts for one of ``TABLES``. An update is a delete plus an insert.

        The columns match ``select_static_columns``. The first snapshot, a one-off build and a completed erasure reset
        the feed: ``before`` is None, the whole table counts as inserted, and consumers must discard their state.
        """
        feed = self.version[feed_name(name)]
        return (
            ChangeSet.of_weighted(feed.read())
            if feed.exists
            else ChangeSet(None, select_static_columns(self.version[name]))
        )


def feed_name(table: str) -> str:
    return f"changes/{table}"


def select_static_columns(snapshot: Snapshot) -> DataFrame:
    """Read a stored summary's published columns, excluding dynamic columns named after data values."""
    if snapshot.name == "by_date" and snapshot.exists:
        snapshot = replace(snapshot, schema=days.drop_ad_fields(snapshot.schema))
    is_merge_on_read = snapshot.exists and WRITTEN_IN in snapshot.schema.names
    df = PLAYER_PIECES.read(snapshot) if is_merge_on_read else snapshot.read()
    return (
        _PUBLISH_TRANSFORMS[snapshot.name](df)
        if snapshot.name in _PUBLISH_TRANSFORMS
        else df
    )
