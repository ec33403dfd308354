"""Streaming ingest jobs that append raw events with exactly-once semantics across restarts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from playtally.functions.partitions import EVENT_DAY_PARTITION
from playtally.operators.repeats import deduplicate_by_key
from playtally.schema import EVENT_KEY, SHARD_SCHEMA
from playtally.sources import files
from playtally.sources.shards import SHARD_COLUMN, is_daily_shard
from playtally.streaming.first_rows import FirstSeenStore, collect_distinct_days
from playtally.streaming.job import StreamJob


class ShardIngest(StreamJob):
    """Append the rows of daily shards to a Parquet table partitioned by shard.

    The file sink's metadata log determines which files are read, so a batch job can't reload these shards.
    The stream runs in a child session, so access it through the query that ``start`` returns.
    """

    def __init__(self, spark: SparkSession, folder: str, start_date: date):
        super().__init__(spark, folder)
        self.start_date = start_date

    def writer(self, export_df: DataFrame) -> DataStreamWriter:
        daily_df = export_df.filter(
            is_daily_shard("table_id", self.start_date)
        ).selectExpr("*", f"table_id AS {SHARD_COLUMN}")
        writer = files.with_concurrent_writers(daily_df).writeStream.options(
            **files.SMALL_BUFFER_OPTIONS
        )
        return (
            writer.format("parquet")
            .option("path", self.table_folder)
            .partitionBy(SHARD_COLUMN)
        )

    def read(self) -> DataFrame:
        schema = StructType(list(SHARD_SCHEMA)).add(SHARD_COLUMN, "string")
        return self.spark.read.schema(schema).parquet(self.table_folder)


class EventDedup(StreamJob):
    """Deduplicate events by event key, regardless of how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = FirstSeenStore(spark, self.table_folder, EVENT_KEY)

    def writer(self, export_df: DataFrame) -> DataStreamWriter:
        return export_df.selectExpr(
            "*", f"{EVENT_DAY_PARTITION} AS day"
        ).writeStream.foreachBatch(self.append)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.add(
            deduplicate_by_key(batch_df, EVENT_KEY, ["table_id"]),
            collect_distinct_days(batch_df),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._events.read(SHARD_SCHEMA).drop("day", "batch")
