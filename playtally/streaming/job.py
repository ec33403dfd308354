"""Base classes for streaming jobs: landing folder ingestion, checkpointing, and backfill from stored events."""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.functions.sql import is_in
from playtally.schema import SHARD_SCHEMA
from playtally.sources import files, shards
from playtally.sources.merge_table import MergeTable

_BACKFILL_CHUNK_PREFIX = "backfill-"
_SHARD_MANIFEST_FILE = "_shards.json"


class StreamJob(ABC):
    """A job that reads Parquet export files as they arrive. Its table and checkpoint are stored under ``base_path``."""

    # The export columns that the job requires. A replay copies only these.
    reads: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.table_folder = f"{base_path}/table"
        self.progress_folder = f"{base_path}/progress"
        self._own_landing = f"{base_path}/landing"

    @abstractmethod
    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        """Build the writer that loads a stream of nested events into the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        With an ``interval`` such as ``"5 minutes"``, use a processing-time trigger. Otherwise, process
        the available files and stop.
        """
        reader = self.spark.readStream.schema(SHARD_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.writer(reader.parquet(landing_path)).option(
            "checkpointLocation", self.progress_folder
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, landing_path: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()

    def replay(
        self, raw_events: DataFrame, runs: int = 3, landing_path: str | None = None
    ) -> DataFrame:
        """Backfill the table from a stored export, and return it.

        Shards are copied to the landing folder in order, in up to ``runs`` chunks. The job stops after
        each chunk, so that no micro-batch has to hold the full history. Each chunk is published atomically
        with a manifest of its shards, so a restarted backfill copies only the remaining shards.
        """
        landing_path = landing_path or self._own_landing
        existing_chunks = [
            name
            for name in files.list_names(self.spark, landing_path)
            if name.startswith(_BACKFILL_CHUNK_PREFIX)
        ]
        manifests = [
            json.loads(
                files.read_text(
                    self.spark, f"{landing_path}/{name}/{_SHARD_MANIFEST_FILE}"
                )
            )
            for name in existing_chunks
        ]
        pending_shards = sorted(
            set(shards.collect_shard_names(raw_events)).difference(*manifests)
        )
        chunks = (
            batched(pending_shards, math.ceil(len(pending_shards) / runs))
            if pending_shards
            else [()]
        )
        for chunk_no, shard_names in enumerate(chunks, len(existing_chunks) + 1):
            with files.drafted(
                self.spark, f"{landing_path}/{_BACKFILL_CHUNK_PREFIX}{chunk_no:06d}"
            ) as staging_path:
                raw_events.filter(is_in("table_id", shard_names)).select(
                    *self.reads
                ).write.parquet(staging_path)
                files.create_text(
                    self.spark,
                    f"{staging_path}/{_SHARD_MANIFEST_FILE}",
                    json.dumps(shard_names),
                )
            self.catch_up(landing_path)
        return self.read()


class MergingJob(StreamJob):
    """A job that merges each micro-batch into a :class:`MergeTable` partitioned by ``partition``.

    Spark may reprocess the last micro-batch after a restart, so the merge must be idempotent.
    """

    partition: str

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.table = MergeTable(spark, self.table_folder, self.partition)

    @abstractmethod
    def changes(self, raw_events: DataFrame) -> DataFrame:
        """Return the stream of rows to merge."""

    @abstractmethod
    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of changes into the table."""

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        return (
            self.changes(raw_events)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )

    def read(self) -> DataFrame:
        return self.table.read()
