"""Streaming deduplication backed by a Parquet table instead of Spark's state store.

Stateful deduplication without a watermark retains every key indefinitely and shuffles all duplicates
of a key to one task. Here, each micro-batch is compared with the stored keys of only the affected days.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.operators.joins import broadcast_if_small, semi_join, anti_join
from playtally.runtime import collect_at_most
from playtally.sources import files

MAX_DAYS = 100_000


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Collect the distinct values of the ``day`` column."""
    return [
        day for (day,) in collect_at_most(df.select("day").distinct(), MAX_DAYS, "days")
    ]


@dataclass(frozen=True)
class FirstSeenStore:
    """A table of the first row seen for each key, partitioned by ``day`` and the ID of the batch that wrote it."""

    spark: SparkSession
    folder: str
    keys: Sequence[str]

    def add(self, df: DataFrame, days: Collection[int], batch_id: int) -> None:
        """Insert rows whose keys are in no earlier batch. ``df`` must have unique keys and fall within ``days``.

        Retries are idempotent: a batch overwrites only its own partitions and reads only those of earlier batches.
        Only the key columns are compared, to avoid sorting full rows.
        """
        existing_df = self.read(df.drop("day").schema, days).filter(
            f"batch < {batch_id}"
        )
        duplicate_keys_df = broadcast_if_small(
            semi_join(existing_df.select(*self.keys), df, self.keys)
        )
        new_df = anti_join(df, duplicate_keys_df, self.keys).selectExpr(
            "*", f"{batch_id}L AS batch"
        )
        writer = new_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy=["day", "batch"])

    def read(
        self, schema: StructType, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows for ``days`` (all by default), including the ``day`` and ``batch`` partition columns."""
        schema = StructType(list(schema)).add("day", "long").add("batch", "long")
        partitions = set(files.list_names(self.spark, self.folder))
        if days is not None:
            partitions &= {f"day={day}" for day in days}
        if not partitions:
            return files.empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(
            *(f"{self.folder}/{partition}" for partition in sorted(partitions))
        )
