"""Store documents as raw token ids in sorted shard files, with a minimal perfect hash index for key lookups."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.sql import aggregate, with_columns
from playtally.llm.columns import TEXT_OR_EMPTY, PassthroughColumns
from playtally.llm.prefix_sums import PrefixSums
from playtally.llm.task_files import resolve_folder_uri, require_empty_folder
from playtally.llm.token_files import (
    KEY_HASH_COLUMNS,
    MANIFEST_FILE,
    TokenFiles,
    write_index_part,
    write_shards,
)
from playtally.llm.tokenizing import HuggingFaceEncoder
from playtally.runtime import reliable_checkpoint, get_shuffle_partitions
from playtally.sources.files import create_text

SHARD_TEXT_BYTES = 256 * 2**20
KEYS_PER_INDEX_PART = 500_000
_SORT_COLUMNS = ("doc_id", "text_hash", "place")
_LOCATION_SCHEMA = "doc_id long, occurrence long, shard int, offset long, n_tokens long"


class TokenStore:
    """Spark interface to a token store folder. Use ``files.get`` to read single documents without Spark.

    Documents are keyed by ``doc_id`` and ``occurrence``, which is 0 unless the id is duplicated.

    - Null or empty text is stored as just the end id. Long texts are never truncated or split across shards.
    - Null ids sort first. All rows that share an id, including exact duplicates, are stored in a stable order.
    - Empty input produces an empty store. Other columns are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.files = TokenFiles.open(resolve_folder_uri(spark, folder))

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_file: str | Path,
        end_id: int,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> TokenStore:
        """Write the documents to an empty folder in ascending ``doc_id`` order, each followed by ``end_id``.

        A shard's text size can exceed ``shard_text_bytes`` by at most the size of its last document.
        The manifest is written last, so a partially written store cannot be opened.
        """
        spark = documents.sparkSession
        require_empty_folder(spark, folder)
        uri = resolve_folder_uri(spark, folder)
        tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
        id_type = (
            "<u2"
            if max(HuggingFaceEncoder(tokenizer).largest_id, end_id) < 2**16
            else "<u4"
        )
        write_partition = partial(
            write_shards, uri=uri, tokenizer=tokenizer, end_id=end_id, id_type=id_type
        )
        sharded = _partition_into_shards(documents, shard_text_bytes)
        sharded.mapInArrow(
            write_partition, f"{_LOCATION_SCHEMA}, file string"
        ).write.parquet(f"{folder}/documents")
        locations = spark.read.parquet(f"{folder}/documents")
        manifest = {
            "id_type": id_type,
            "shards": _list_shards(locations),
            "parts": _write_index(locations, uri),
        }
        create_text(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))
        return cls(spark, folder)

    def keys(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/documents").select(
            "doc_id", "occurrence"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct key in the index and read its document. Unmatched keys are dropped.

        ``ids`` holds the ``n_tokens`` ids as little-endian 32-bit integers; ``start`` is their global token offset.
        """
        occurrence = "bigint(occurrence)" if "occurrence" in keys.columns else "0L"
        lookup_keys = keys.selectExpr(
            "bigint(doc_id) AS doc_id", f"{occurrence} AS occurrence"
        ).distinct()
        by_part = _with_key_hashes(lookup_keys, len(self.files.parts)).repartitionById(
            len(self.files.parts), "part"
        )
        locations = by_part.mapInArrow(self.files.locate, _LOCATION_SCHEMA)
        by_shard = locations.repartitionById(
            max(len(self.files.shards), 1), "shard"
        ).sortWithinPartitions("offset")
        schema = "doc_id long, occurrence long, start long, n_tokens long, ids binary"
        return by_shard.mapInArrow(self.files.read, schema)


def _partition_into_shards(documents: DataFrame, shard_text_bytes: int) -> DataFrame:
    """Range-partition and sort the documents, with one partition per shard.

    A new shard starts whenever the cumulative byte count crosses a multiple of the target shard size.
    """
    texts = PassthroughColumns(documents.selectExpr("bigint(doc_id) AS doc_id", "text"))
    df = texts.numbered(text_hash="xxhash64(text)").toDF(
        "doc_id", "text", "text_hash", "place"
    )
    df = with_columns(df, {"text": f"make_valid_utf8({TEXT_OR_EMPTY})"})
    keys = reliable_checkpoint(
        df.selectExpr(*_SORT_COLUMNS, "octet_length(text) + 1L AS size")
    )

    size_sums = PrefixSums(keys, _SORT_COLUMNS, weight="size")
    target_bytes = min(
        shard_text_bytes,
        size_sums.total // get_shuffle_partitions(documents.sparkSession) + 1,
    )
    min_key_agg = {"first": f"min(struct({', '.join(_SORT_COLUMNS)}))"}
    starts = aggregate(
        size_sums.attach(keys),
        [f"weight_before DIV {target_bytes} AS multiple"],
        min_key_agg,
    ).filter("multiple > 0")
    sharded = PrefixSums(
        keys,
        _SORT_COLUMNS[1:],
        within=_SORT_COLUMNS[:1],
        starts=starts.select("first.*"),
    ).attach(df)
    sharded = sharded.sortWithinPartitions("range", *_SORT_COLUMNS)
    return sharded.selectExpr(
        "doc_id", "rows_before AS occurrence", "range AS shard", "text"
    )


def _with_key_hashes(keys: DataFrame, parts: int) -> DataFrame:
    hashes = {
        name: f"xxhash64(concat_ws('/', '{name}', doc_id, occurrence))"
        for name in KEY_HASH_COLUMNS
    }
    return with_columns(keys, hashes).selectExpr(
        "*", f"int(pmod(key_hash, {parts})) AS part"
    )


def _list_shards(locations: DataFrame) -> list[dict | None]:
    shards, start = {}, 0
    for shard_id, file, num_tokens in sorted(
        aggregate(locations, ["shard", "file"], {"tokens": "sum(n_tokens)"}).collect()
    ):
        shards[shard_id], start = {"file": file, "start": start}, start + num_tokens
    return [shards.get(shard_id) for shard_id in range(max(shards, default=-1) + 1)]


def _write_index(locations: DataFrame, uri: str) -> list[dict | None]:
    num_parts = max(
        locations.sparkSession.sparkContext.defaultParallelism,
        -(-locations.count() // KEYS_PER_INDEX_PART),
    )
    by_part = (
        _with_key_hashes(locations.drop("file"), num_parts)
        .repartitionById(num_parts, "part")
        .groupBy("part")
    )
    index_files = by_part.applyInArrow(
        lambda keys: write_index_part(keys, uri), "part int, file string, keys long"
    )
    parts = {
        part_id: {"file": file, "keys": num_keys}
        for part_id, file, num_keys in index_files.collect()
    }
    return [parts.get(part_id) for part_id in range(num_parts)]
