"""Lookups against a table that is too large to broadcast and is split into partitions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm.arrays import groups
from playtally.operators.joins import union_by_name


def partitioned_lookup(
    entries: DataFrame,
    queries: DataFrame,
    lookup_fn: Callable[[pa.Table, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``lookup_fn`` with all entries of one ``part`` and each batch of that partition's queries.

    A partition may have no entries. Unlike a cogroup, this streams the queries, so they need not fit in memory.
    """
    entry_columns = entries.columns
    query_columns = queries.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, partition_batches in groups(batches, "part"):
            entry_batches: list[pa.RecordBatch] = []
            for is_query, group_batches in groups(partition_batches, "is_question"):
                for batch in group_batches:
                    if is_query:
                        table = pa.Table.from_batches(
                            entry_batches, batch.schema
                        ).select(entry_columns)
                        yield lookup_fn(table, batch.select(query_columns))
                    else:
                        entry_batches.append(batch)

    combined = union_by_name(
        [
            entries.selectExpr("*", "0 AS is_question"),
            queries.selectExpr("*", "1 AS is_question"),
        ]
    )
    return (
        combined.repartition("part")
        .sortWithinPartitions("part", "is_question")
        .mapInArrow(process_batches, schema)
    )
