"""Contiguous, size-balanced sharding using global prefix sums of byte sizes. No Python runs on the executors."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from playtally.functions.sql import aggregate, identifier
from playtally.llm.columns import TEXT_OR_EMPTY, PassthroughColumns
from playtally.llm.prefix_sums import PrefixSums
from playtally.llm.task_files import require_empty_folder
from playtally.runtime import reliable_checkpoint
from playtally.sources.files import create_text, read_text

_SORT_COLUMNS = ("key", "text_hash", "size", "place")
_SCHEMA_FILE = "schema.json"


def shard_by_bytes(
    documents: DataFrame,
    num_shards: int,
    order_by: Column | str = "doc_id",
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and consecutive ``slot`` within that shard.

    The sorted corpus is split into equal byte ranges, and each document is assigned to the shard containing its
    midpoint. A shard therefore deviates from its target by at most the size of one document. ``size`` is the
    text's UTF-8 byte length plus one byte for a separator. The result is in shard order, ready to be written.

    With ``shuffle_seed``, documents are ordered pseudorandomly for training instead. Duplicate rows get independent
    sort keys, so they don't cluster together. Results are deterministic regardless of input partitioning.

    - A null or empty text has size 1. A text larger than a whole shard may leave adjacent shards empty.
    - Null keys sort first. Ties are broken by text hash, and each duplicate row gets its own slot.
    - Empty input produces empty output. Input columns pass through, unless named ``size``, ``shard`` or ``slot``.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough = PassthroughColumns(documents)
    rows = passthrough.numbered(
        key=order_by,
        text_hash="xxhash64(text)",
        size=f"octet_length({TEXT_OR_EMPTY}) + 1L",
    )
    keys = reliable_checkpoint(rows.select(*_SORT_COLUMNS))
    if shuffle_seed is not None:
        duplicate_ranks = PrefixSums(keys, ["place"], within=["text_hash", "key"])
        shuffle_key = expr(f"xxhash64({shuffle_seed}L, key, text_hash, rows_before)")
        rows, keys = (
            duplicate_ranks.attach(df).withColumn("key", shuffle_key).select(df.columns)
            for df in (rows, keys)
        )
        keys = reliable_checkpoint(keys)
    prefix_sums = PrefixSums(keys, _SORT_COLUMNS, weight="size")
    shard = expr(
        f"int(CAST(2 * weight_before + size AS decimal(20)) * {num_shards} DIV {max(2 * prefix_sums.total, 1)})"
    )
    shard_offsets = (
        prefix_sums.attach(keys)
        .groupBy(shard.alias("shard"))
        .agg(F.min("rows_before").alias("first_row"))
    )
    sharded = (
        prefix_sums.attach(rows)
        .withColumn("shard", shard)
        .join(broadcast(shard_offsets), "shard")
    )
    return passthrough.restore(
        sharded, size="size", shard="shard", slot="rows_before - first_row"
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the output of ``shard_by_bytes`` to an empty folder, as Parquet under ``documents/shard=<number>``.

    Reading a shard's files in filename order yields its rows in slot order. The ``manifest`` is computed from the
    written data, saved last, and returned. It lists the ``documents`` and ``bytes`` of each non-empty shard.
    """
    spark = sharded.sparkSession
    require_empty_folder(spark, folder)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        f"{folder}/documents", partitionBy="shard"
    )
    create_text(spark, f"{folder}/{_SCHEMA_FILE}", sharded.schema.json())
    written_df = read_shards(spark, folder)
    aggregate(
        written_df, ["shard"], {"documents": "count(*)", "bytes": "sum(size)"}
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_shards``, preserving the schema and column order even if there are no rows."""
    schema = StructType.fromJson(
        json.loads(read_text(spark, f"{folder}/{_SCHEMA_FILE}"))
    )
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/documents")
        .select(*map(identifier, schema.names))
    )
