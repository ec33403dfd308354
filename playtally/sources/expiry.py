"""Expire superseded versions after a grace period that lets in-flight reads finish."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from playtally.sources import files
from playtally.sources.versions import VersionHistory, Version

GRACE_PERIOD = timedelta(hours=48)

# Maximum depth to search for versioned folders below the given folder.
_SEARCH_DEPTH = 3


class ExpiryResult(NamedTuple):
    """Folders that no readable version references, split into those ``removed`` and those ``left`` for manual cleanup."""

    removed: list[str]
    left: list[str]


def expire(
    spark: SparkSession, folder: str, now: datetime, grace_period: timedelta
) -> ExpiryResult:
    """Expire every version in or below ``folder`` that was superseded before ``now - grace_period``.

    This covers shard stores, enriched events, summaries, reports and streaming tables. The latest version
    never expires. Versions are marked as expired before their files are deleted, so an interrupted run is safe for
    readers and the next run completes it. Orphan folders from runs that failed before publishing are subject to the
    same cutoff, so the grace period must exceed the duration of any concurrent job.

    Only folders written by this process are deleted. Any other path is derived from an argument and from file
    contents, so it is returned instead, to be verified and deleted with the storage system's own tools.
    """
    if grace_period < timedelta(0):
        raise ValueError("A grace period can't be negative.")
    cutoff = now.astimezone(UTC) - grace_period
    result = ExpiryResult([], [])
    for history in _find_histories(spark, folder.rstrip("/"), _SEARCH_DEPTH):
        versions = history.recent_records()
        successors = list(
            takewhile(lambda version: version.published_at < cutoff, versions[1:])
        )
        history.expire_before(versions[len(successors)].number)
        for path in _find_unreferenced_folders(history, versions, cutoff):
            (
                result.removed if files.remove_if_own(spark, path) else result.left
            ).append(path)
    return result


def _find_histories(
    spark: SparkSession, folder: str, depth: int
) -> Iterator[VersionHistory]:
    if len((history := VersionHistory(spark, folder)).journal):
        yield history
    elif depth:
        for name in files.list_folders(spark, folder):
            yield from _find_histories(spark, f"{folder}/{name}", depth - 1)


def _find_unreferenced_folders(
    history: VersionHistory, versions: list[Version], cutoff: datetime
) -> Iterator[str]:
    """Yield fully unreferenced write folders, and the superseded partitions of partly referenced ones."""
    readable_versions = versions[history.first_readable - versions[0].number :]
    referenced = {folder for version in readable_versions for folder in version.folders}
    published = {
        _get_write_root(folder) for version in versions for folder in version.folders
    }
    partly_referenced = {_get_write_root(folder) for folder in referenced} - referenced

    for table in sorted({name for version in versions for name in version.stored}):
        for name, modified_at in files.list_folders(
            history.spark, f"{history.folder}/{table}"
        ).items():
            write_root = f"{table}/{name}"
            path = f"{history.folder}/{write_root}"
            if write_root in partly_referenced:
                partitions = files.list_folders(history.spark, path)
                yield from (
                    f"{path}/{part}"
                    for part in partitions
                    if f"{write_root}/{part}" not in referenced
                )
            elif (
                write_root not in referenced
                and files.is_generated_name(name)
                and (write_root in published or modified_at < cutoff)
            ):
                yield path


def _get_write_root(folder: str) -> str:
    return folder.partition("/part=")[0]
