"""Audit of a shard store: each shard's version history and how much of each version is still readable."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate
from playtally.schema import PLAYER_ID
from playtally.sources.shards import EVENTS_TABLE, SHARD_COLUMN, ShardStore

_VERSION_RECORD_SCHEMA = pa.schema(
    {
        SHARD_COLUMN: pa.string(),
        "version_no": pa.int32(),
        "superseded_at": pa.timestamp("us", "UTC"),
        "rows_stored": pa.int64(),
        "status": pa.string(),
        "write": pa.string(),
    }
)


def describe_shard_versions(store: ShardStore) -> DataFrame:
    """Return each shard version's status (``current``, ``kept`` or ``expired``) and readable row and player counts."""
    history = store.history
    records = []
    current_records = {}
    version_counts = Counter()
    previous_folders = {}
    readable_folders = set()
    first_readable = history.first_readable
    for version in history.records():
        snapshot = version[EVENTS_TABLE]
        for shard in sorted(snapshot.changed_since(previous_folders)):
            if shard in current_records:
                status = "expired" if version.number <= first_readable else "kept"
                current_records.pop(shard).update(
                    superseded_at=version.published_at, status=status
                )
            if shard in snapshot.folders:
                version_counts[shard] += 1
                write_id = snapshot.folders[shard].split("/")[1]
                row_count = version.notes["rows_written"][shard]
                current_records[shard] = dict(
                    zip(
                        _VERSION_RECORD_SCHEMA.names,
                        [
                            shard,
                            version_counts[shard],
                            None,
                            row_count,
                            "current",
                            write_id,
                        ],
                    )
                )
                records.append(current_records[shard])
        if version.number >= first_readable:
            readable_folders.update(snapshot.folders.values())
        previous_folders = snapshot.folders

    readable_df = replace(
        history.latest()[EVENTS_TABLE],
        folders={folder: folder for folder in sorted(readable_folders)},
    ).read()
    write_id = (
        "substring_index(substring_index(input_file_name(), '/', -3), '/', 1) AS write"
    )
    count_exprs = {
        "rows_readable": "count(*)",
        "players_readable": f"count(DISTINCT {PLAYER_ID})",
    }
    counts_df = aggregate(
        readable_df.selectExpr(f"table_id AS {SHARD_COLUMN}", PLAYER_ID, write_id),
        [SHARD_COLUMN, "write"],
        count_exprs,
    )
    versions_df = store.spark.createDataFrame(
        pa.Table.from_pylist(records, _VERSION_RECORD_SCHEMA)
    )
    return versions_df.join(counts_df, [SHARD_COLUMN, "write"], "left").drop("write")
