"""Merge-on-read tables of partial aggregates, for keys such as player IDs where every batch spans the key space.

Partitioning can't isolate such a batch, so merging it would rewrite the whole table. Instead, each batch is
appended as a segment, and segments are combined on read. Once enough segments accumulate in one generation, they
are compacted into one segment of the next, so a row is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.sql import with_columns
from playtally.operators.joins import build_key_set, semi_join
from playtally.sources.versions import VersionHistory, Snapshot

# Column holding the version number that wrote a row, used to resolve last-write-wins across segments.
WRITTEN_IN = "written_in"


@dataclass(frozen=True)
class CompactionPolicy:
    """Rules for merging and compacting a snapshot's partitions as segments.

    ``combine`` reduces rows while preserving the schema, and must give the same result when applied incrementally.
    Combined rows that fail ``keep`` are tombstones. They are hidden from reads and dropped once no older segment remains.
    """

    combine: Callable[[DataFrame], DataFrame]
    keep: str = "TRUE"
    per_generation: int = 8

    @classmethod
    def latest_per(
        cls, keys: Sequence[str], keep: str = "TRUE", per_generation: int = 8
    ) -> CompactionPolicy:
        """Return an upsert policy that keeps each key's latest row by ``written_in``. Keys must be unique per segment."""
        is_latest = (
            f"{WRITTEN_IN} = max({WRITTEN_IN}) OVER (PARTITION BY {', '.join(keys)})"
        )

        def get_latest_rows(df: DataFrame) -> DataFrame:
            return (
                with_columns(df, {"_is_latest": is_latest})
                .filter("_is_latest")
                .drop("_is_latest")
            )

        return cls(get_latest_rows, keep, per_generation)

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the combined rows, optionally filtered to ``keys_df``. The filter is applied before any shuffle."""
        df = (
            snapshot.read()
            if keys_df is None
            else semi_join(snapshot.read(), keys_df, keys_df.columns)
        )
        return (self.combine(df) if len(snapshot.folders) > 1 else df).filter(self.keep)

    def appended(self, snapshot: Snapshot, df: DataFrame) -> Snapshot:
        """Return the snapshot with ``df`` as a new segment, compacting full generations. ``df`` must already be combined."""
        segment_id, span = self._last(snapshot) + 1, 1
        while segment_id % (span * self.per_generation) == 0:
            span *= self.per_generation
        retained = snapshot.only(
            segment for segment in snapshot.folders if int(segment) <= segment_id - span
        )
        if (to_compact := snapshot.without(retained.folders)).folders:
            df = self.combine(df.unionByName(to_compact.read()))
        return retained.with_partition(
            df if retained.folders else df.filter(self.keep), segment_id
        )

    def compacted(self, snapshot: Snapshot) -> Snapshot:
        """Return the snapshot compacted into one segment, without superseded rows or tombstones."""
        return (
            snapshot.only([]).with_partition(self.read(snapshot), self._last(snapshot))
            if len(snapshot.folders) > 1
            else snapshot
        )

    @staticmethod
    def _last(snapshot: Snapshot) -> int:
        return max(map(int, snapshot.folders), default=0)


@dataclass(frozen=True)
class PartialAggregateTable:
    """Partial aggregates merged by ``combine``, stored with the final row per key that ``finish`` derives from them.

    Each batch writes its partial aggregates and the final rows for its keys. The data and the batch ID are
    committed atomically.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    pieces_per_generation: int = 8

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch. Replaying an already committed ``batch_id`` is a no-op."""
        version = VersionHistory(self.spark, self.folder).latest()
        if batch_id in (batch_ids := version.notes.get("batches", [])):
            return
        policy = CompactionPolicy(
            self.combine, per_generation=self.pieces_per_generation
        )
        partial_snapshot = policy.appended(version["partial"], self.combine(df))
        updated_df = self.finish(
            policy.read(
                partial_snapshot, build_key_set(df, self.keys) if batch_ids else None
            )
        )
        final_snapshot = self._rows.appended(
            version["rows"],
            with_columns(updated_df, {WRITTEN_IN: f"{version.number + 1}"}),
        )
        version.publish_next(
            [partial_snapshot, final_snapshot], batches=[*batch_ids, batch_id]
        )

    def read(self) -> DataFrame:
        """Read the stored final row for each key."""
        return self._rows.read(
            VersionHistory(self.spark, self.folder).latest()["rows"]
        ).drop(WRITTEN_IN)

    @property
    def _rows(self) -> CompactionPolicy:
        return CompactionPolicy.latest_per(
            self.keys, per_generation=self.pieces_per_generation
        )
