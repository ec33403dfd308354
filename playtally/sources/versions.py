"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a directory in place exposes partial results to readers and can lose data if the job fails. Data is
therefore always written to new directories, and a small commit file then lists the directories of each table. Until
that file exists, readers and retried tasks see the previous version. A directory supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from playtally.runtime import collect_at_most, map_concurrently
from playtally.sources import files

MAX_PARTITIONS = 100_000

# The partition name that Spark uses for null or empty string values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table, mapping each partition to an immutable directory under ``root``."""

    spark: SparkSession
    root: str
    name: str
    schema: StructType | None = None
    folders: Mapping[str, str] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def read(self) -> DataFrame:
        """Read the snapshot. Columns missing from older files are null."""
        if self.schema is None:
            raise FileNotFoundError(
                f"Nothing has been written to {self.root}/{self.name}."
            )
        paths = [f"{self.root}/{folder}" for folder in self.folders.values()]
        if not paths:
            return files.empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def only(self, partitions: Iterable[object]) -> Snapshot:
        selected = set(map(str, partitions))
        return replace(
            self,
            folders={
                partition: folder
                for partition, folder in self.folders.items()
                if partition in selected
            },
        )

    def without(self, partitions: Iterable[object]) -> Snapshot:
        return self.only(self.folders.keys() - set(map(str, partitions)))

    def changed_since(self, previous_folders: Mapping[str, str]) -> set[str]:
        """Return the partitions that were added, rewritten or dropped."""
        return {
            partition
            for partition, _ in self.folders.items() ^ previous_folders.items()
        }

    def with_partition(self, df: DataFrame, name: object = "all") -> Snapshot:
        """Write ``df`` as a single partition, replacing any existing partition with that name."""
        written_folders = files.write_to_new_folder(df, f"{self.root}/{self.name}")
        return self._with(df, {str(name): folder for folder in written_folders})

    def with_partitions(self, df: DataFrame, partition_expr: str) -> Snapshot:
        """Write ``df`` partitioned by a SQL expression, replacing only the affected partitions.

        A rebalance shuffle coalesces small partitions and splits large ones to produce evenly sized files.
        """
        rebalanced_df = df.withColumn("part", expr(partition_expr)).hint(
            "rebalance", "part"
        )
        return self.with_parted(rebalanced_df, may_sort=True)

    def with_parted(
        self, df: DataFrame, may_sort: bool = False, skip_by: Sequence[str] = ()
    ) -> Snapshot:
        """Write ``df`` partitioned by its ``part`` column, without a shuffle."""
        written_folders = files.write_to_new_folder(
            df, f"{self.root}/{self.name}", "part", may_sort, skip_by
        )
        partitions = (
            unquote(folder.partition("=")[2]).replace(_NULL_PARTITION, "")
            for folder in written_folders
        )
        return self._with(df.drop("part"), dict(zip(partitions, written_folders)))

    def _with(self, df: DataFrame, written_folders: Mapping[str, str]) -> Snapshot:
        new_folders = {
            partition: f"{self.name}/{folder}"
            for partition, folder in written_folders.items()
        }
        return replace(self, schema=df.schema, folders={**self.folders, **new_folders})


@dataclass(frozen=True)
class Version:
    """Tables committed together, with commit metadata in ``notes``. Version 0 is the state before the first commit."""

    history: VersionHistory
    number: int = 0
    published_at: datetime | None = None
    stored: Mapping[str, Any] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Snapshot:
        """Return a table's snapshot. An unknown name gives a writable snapshot whose ``exists`` is false."""
        empty_snapshot = Snapshot(self.history.spark, self.history.folder, name)
        if (table := self.stored.get(name)) is None:
            return empty_snapshot
        return replace(
            empty_snapshot,
            schema=StructType.fromJson(table["schema"]),
            folders=table["folders"],
        )

    @property
    def stamp(self) -> str:
        """A version identifier that stays unique even if the directory is recreated and numbering restarts."""
        return f"{self.number} of {self.published_at}"

    @property
    def folders(self) -> set[str]:
        return {
            folder
            for table in self.stored.values()
            for folder in table["folders"].values()
        }

    def publish_next(
        self, tables: Iterable[Snapshot], at: datetime | None = None, **notes: Any
    ) -> Version:
        """Commit exactly these tables as the next version. Fails if a concurrent writer committed first."""
        existing_tables = (table for table in tables if table.exists)
        manifest = {
            table.name: {"schema": table.schema.jsonValue(), "folders": table.folders}
            for table in existing_tables
        }
        at = (at or datetime.now(UTC)).astimezone(UTC)
        self.history.journal.append(
            self.number + 1, {"at": at.isoformat(), "tables": manifest, "notes": notes}
        )
        return Version(self.history, self.number + 1, at, manifest, notes)


@dataclass(frozen=True)
class VersionHistory:
    """The versions committed to a directory, numbered from 1. The oldest ones may have expired."""

    spark: SparkSession
    folder: str

    @property
    def journal(self) -> files.CommitLog:
        return files.CommitLog(self.spark, f"{self.folder}/versions")

    @property
    def first_readable(self) -> int:
        expiry_count = len(self._expiries)
        return self._expiries.entry(expiry_count) if expiry_count else 1

    def latest(self) -> Version:
        """Return the current version. Its snapshots are isolated from later commits."""
        number = len(self.journal)
        return self._recorded(number) if number else Version(self)

    def version(self, number: int) -> Version:
        if not self.first_readable <= number <= len(self.journal):
            raise LookupError(
                f"Version {number} of {self.folder} has expired, or doesn't exist."
            )
        return self._recorded(number)

    def stamped(self, stamp: str | None) -> Version | None:
        """Return the readable version identified by ``stamp``, or ``None`` if there is none."""
        number = int(stamp.split()[0]) if stamp else 0
        version = (
            self._recorded(number)
            if self.first_readable <= number <= len(self.journal)
            else None
        )
        return version if version and version.stamp == stamp else None

    def records(self, start_version: int = 1) -> list[Version]:
        """Return the metadata of all versions from ``start_version`` on, including expired ones."""
        return [
            self._recorded(number)
            for number in range(start_version, len(self.journal) + 1)
        ]

    def recent_records(self) -> list[Version]:
        """Return the readable versions and the most recently expired ones, whose files may not all be deleted yet."""
        expiry_count = len(self._expiries)
        return self.records(
            self._expiries.entry(expiry_count - 1) if expiry_count > 1 else 1
        )

    def publish_whole(
        self, table_names: Iterable[str], build_table: Callable[[str], DataFrame]
    ) -> Version:
        """Write full tables concurrently, then commit them atomically, replacing all previous tables."""
        previous = self.latest()
        tables = map_concurrently(
            self.spark,
            lambda name: Version(self)[name].with_partition(build_table(name)),
            table_names,
        )
        return previous.publish_next(tables)

    def expire_before(self, number: int) -> None:
        """Mark versions before ``number`` as unreadable. This does not delete their files."""
        if number > self.first_readable:
            self._expiries.append(len(self._expiries) + 1, number)

    @property
    def _expiries(self) -> files.CommitLog:
        return files.CommitLog(self.spark, f"{self.folder}/expiries")

    def _recorded(self, number: int) -> Version:
        entry = self.journal.entry(number)
        return Version(
            self,
            number,
            datetime.fromisoformat(entry["at"]),
            entry["tables"],
            entry["notes"],
        )


def collect_partition_values(df: DataFrame, *partition_exprs: str) -> set[str]:
    """Collect the distinct non-null values of the given SQL expressions, as strings."""
    values_df = (
        df.selectExpr(f"explode(array({', '.join(partition_exprs)}))")
        .dropna()
        .distinct()
    )
    return {
        str(value)
        for (value,) in collect_at_most(values_df, MAX_PARTITIONS, "partitions")
    }
