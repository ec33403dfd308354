"""Exact deduplication of a new batch against immutable snapshots of earlier batches.

Each snapshot stores binary fuse filters over its digests. The filters pre-screen the batch's digests, and only
the candidates are joined to their snapshot bucket, where the texts are compared byte for byte. Duplicates within
the batch are grouped separately, by SHA-256. Texts are equal if they are identical after lower-casing A-Z.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id, xxhash64

from playtally.functions.sql import aggregate
from playtally.llm.arrays import texts_to_buffers
from playtally.llm.columns import TEXT_OR_EMPTY, lower_ascii
from playtally.llm.fuse_filter import FuseFilter
from playtally.llm.lookups import partitioned_lookup
from playtally.llm.surplus import drop_surplus
from playtally.llm.task_files import require_empty_folder
from playtally.operators.joins import (
    null_safe_join,
    build_key_set,
    union_by_name,
    semi_join,
)
from playtally.runtime import reliable_checkpoint, get_shuffle_partitions
from playtally.sources.files import create_text, read_text

KEYS_PER_FILTER = 1_000_000
_FILTER_SCHEMA = "part long, seed long, segment_length long, cells binary"


class Snapshot:
    """An immutable folder of documents: ``texts`` with their digests, ``filters``, and a manifest written last."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._parts = json.loads(read_text(spark, f"{folder}/manifest.json"))["parts"]
        self.texts = spark.read.parquet(f"{folder}/texts")
        self._filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{folder}/filters")

    @classmethod
    def freeze(
        cls, documents: DataFrame, folder: str, keys_per_filter: int = KEYS_PER_FILTER
    ) -> Snapshot:
        """Write a snapshot to an empty folder without shuffling the texts."""
        spark = documents.sparkSession
        require_empty_folder(spark, folder)
        _add_digests(documents).withColumn(
            "row", monotonically_increasing_id()
        ).write.parquet(f"{folder}/texts")
        texts = spark.read.parquet(f"{folder}/texts")
        num_partitions = max(
            get_shuffle_partitions(spark), -(-texts.count() // keys_per_filter)
        )
        keys = texts.selectExpr(
            "bucket", f"pmod(bucket, {num_partitions}) AS part"
        ).distinct()
        keys.groupBy("part").applyInArrow(_build_filter, _FILTER_SCHEMA).write.parquet(
            f"{folder}/filters"
        )
        create_text(
            spark, f"{folder}/manifest.json", json.dumps({"parts": num_partitions})
        )
        return cls(spark, folder)

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``bucket`` may be in the snapshot. The false positive rate is about 1/256."""
        queries = digests.selectExpr("*", f"pmod(bucket, {self._parts}) AS part")
        return partitioned_lookup(
            self._filters, queries, _probe_filters, queries.schema.toNullable().toDDL()
        ).drop("part")

    def confirm(self, batch: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the digests of candidates whose text, looked up in the batch by ``doc_id``, is in the snapshot."""

        def select_join_keys(df: DataFrame) -> DataFrame:
            return df.select(
                "bucket", "digest", expr(lower_ascii("text")).alias("text")
            ).distinct()

        incoming = select_join_keys(
            _add_digests(
                semi_join(batch, build_key_set(candidates, ["doc_id"]), ["doc_id"])
            )
        )
        stored = select_join_keys(
            semi_join(self.texts, build_key_set(candidates, ["bucket"]), ["bucket"])
        )
        return null_safe_join(incoming, stored, ["bucket", "digest", "text"]).select(
            "digest"
        )


def deduplicate(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), whole_snapshots: bool = False
) -> DataFrame:
    """Group duplicate texts and mark the document with the largest ``doc_id`` in each group as kept.

    Returns one row per batch document and per snapshot document that the batch duplicates (all snapshot
    documents with ``whole_snapshots``). Each row has ``keep_id``, ``group_size``, ``kept``, the ``text_sha256``
    of the lower-cased text, and ``in_batch``.

    - A null text equals an empty one. Long texts are compared in full.
    - Exactly one row per group is kept, even with duplicate ids or rows. Null sorts below any id.
    - The batch and any snapshot may be empty. Other columns are ignored.
    """
    batch = batch.select("doc_id", "text")
    incoming = (
        _add_digests(batch)
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    incoming = reliable_checkpoint(incoming)
    probe_keys = aggregate(
        incoming, ["bucket", "digest"], {"doc_id": "max(doc_id)"}
    ).drop("digest")
    confirmed = [
        snapshot.confirm(batch, reliable_checkpoint(snapshot.screen(probe_keys)))
        for snapshot in snapshots
    ]
    known_digests = build_key_set(
        union_by_name([incoming.select("digest").limit(0), *confirmed]), ["digest"]
    )

    flagged = null_safe_join(
        incoming,
        known_digests.selectExpr("digest", "TRUE AS is_known"),
        ["digest"],
        "left",
    )
    source_dfs = [flagged.selectExpr("*", "0 AS origin")]
    for origin, snapshot in enumerate(snapshots, 1):
        snapshot_df = (
            snapshot.texts
            if whole_snapshots
            else semi_join(snapshot.texts, known_digests, ["digest"])
        )
        source_dfs.append(
            snapshot_df.drop("text").selectExpr(
                "*", "TRUE AS is_known", f"{origin} AS origin"
            )
        )
    members = union_by_name(source_dfs).selectExpr(
        "digest", "is_known", "struct(doc_id, origin, row) AS member"
    )
    groups = aggregate(
        members,
        ["digest", "is_known"],
        {"keeper": "max(member)", "group_size": "count(*)"},
    )
    return null_safe_join(
        members, groups.filter("group_size > 1"), ["digest", "is_known"], "left"
    ).selectExpr(
        "member.doc_id AS doc_id",
        "coalesce(keeper, member).doc_id AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "keeper IS NULL OR keeper = member AS kept",
        "lower(hex(digest)) AS text_sha256",
        "member.origin = 0 AS in_batch",
    )


def drop_duplicate_documents(
    batch: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return the batch rows that ``deduplicate`` keeps, with all columns, ready to write as the next snapshot."""
    duplicates = deduplicate(batch, snapshots).filter("in_batch AND group_size > 1")
    members = duplicates.selectExpr(
        "doc_id", "unhex(text_sha256) AS digest", "kept AS stays"
    )
    return drop_surplus(
        batch, {"doc_id": "doc_id", "digest": _digest_column()}, members
    )


def _add_digests(documents: DataFrame) -> DataFrame:
    texts = documents.selectExpr("doc_id", f"{TEXT_OR_EMPTY} AS text")
    return texts.withColumn("digest", _digest_column()).withColumn(
        "bucket", xxhash64("digest")
    )


def _digest_column() -> Column:
    return arrow_udf(_sha256, "binary")(expr(TEXT_OR_EMPTY))


def _sha256(texts: pa.Array) -> pa.Array:
    """Hash each text after lower-casing A-Z, which Arrow does many times faster than Spark's ``translate``."""
    data, offsets = texts_to_buffers(pc.ascii_lower(texts))
    return pa.array(
        [
            hashlib.sha256(data[start:end]).digest()
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    seed, segment_length, cells = FuseFilter.build(keys["bucket"].to_numpy())
    return pa.table(
        {
            "part": keys["part"][:1],
            "seed": [seed],
            "segment_length": [segment_length],
            "cells": [cells.tobytes()],
        }
    )


def _probe_filters(filters: pa.Table, digests: pa.RecordBatch) -> pa.RecordBatch:
    is_candidate = np.zeros(len(digests), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["cells"], np.uint8)
        )
        is_candidate |= fuse_filter.may_contain(digests["bucket"].to_numpy())
    return digests.filter(is_candidate)
