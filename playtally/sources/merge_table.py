"""Atomic, crash-safe upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.joins import anti_join
from playtally.runtime import reliable_checkpoint
from playtally.sources.versions import VersionHistory, Version, collect_partition_values


@dataclass(frozen=True)
class MergeTable:
    """A table in which each merge rewrites only the affected partitions and publishes a new version.

    ``partition`` is a SQL expression over the table's key that evaluates to a non-null integer.
    """

    spark: SparkSession
    folder: str
    partition: str

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions. Later merges don't affect the result."""
        snapshot = self._latest()["data"]
        return (snapshot if partitions is None else snapshot.only(partitions)).read()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str | None = None,
        reach: Sequence[str] = (),
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, changes_df)``.

        For a new table, ``existing_df`` is empty and has the schema of ``changes_df``. ``reach`` lists expressions for
        additional partitions that a change can affect. Replaying an already merged ``batch_id`` is a no-op.
        """
        version = self._latest()
        snapshot = version["data"]
        batch_ids = version.notes.get("batches", [])
        if batch_id in batch_ids:
            return
        if snapshot.exists:
            changes_df = reliable_checkpoint(changes_df)
            affected_partitions = collect_partition_values(
                changes_df, self.partition, *reach
            )
            existing_df = snapshot.only(affected_partitions).read()
        else:
            affected_partitions = set()
            existing_df = changes_df.limit(0)
        merged = snapshot.without(affected_partitions).with_partitions(
            merge_fn(existing_df, changes_df), self.partition
        )
        version.publish_next(
            [merged], batches=batch_ids if batch_id is None else [*batch_ids, batch_id]
        )

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: str = "TRUE"
    ) -> None:
        """Upsert rows using null-safe key matching. Changed rows that fail the ``keep`` predicate are deleted."""
        self.merge(
            changes_df,
            lambda existing_df, new_df: anti_join(
                existing_df, new_df, keys
            ).unionByName(new_df.filter(keep)),
        )

    def _latest(self) -> Version:
        return VersionHistory(self.spark, self.folder).latest()
