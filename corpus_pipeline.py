"""Build a sharded training corpus from raw documents.

Each stage consumes the full output of the previous stage. Its result is written as Parquet to shared storage and
read back, so losing an executor only reruns a few tasks of one stage. All stages except the last preserve their
input columns. See each stage's underlying operator for how it handles nulls, duplicates and empty tables.

    spark-submit --conf spark.checkpoint.dir=/shared/scratch corpus_pipeline.py /data/corpus /data/out
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from playtally.llm.decontamination import ContaminationDetector
from playtally.llm.language_id import LanguageIdentifier, TrainingConfig
from playtally.llm.mixing import DataMixture
from playtally.llm.queries import (
    MIX_CONFIG,
    SHARDS,
    SHUFFLE_SEED,
    SIMHASH,
    WINNOWING_CONFIG,
    table,
)
from playtally.llm.sharding import read_shards, shard_by_bytes, write_shards
from playtally.llm.simhash import NearDuplicates
from playtally.llm.task_files import require_empty_folder
from playtally.runtime import build_session, make_scratch_path
from playtally.sources.files import create_text, drafted, exists, read_text


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labelled training data."""
    return LanguageIdentifier.fit(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates form a cluster, as do all texts with no words."""
    return NearDuplicates(docs, SIMHASH).one_of_each()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Null and empty texts never match."""
    return ContaminationDetector(
        docs, table(spark, sf_dir, "benchmark"), WINNOWING_CONFIG
    ).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its word budget. Texts with no words are dropped."""
    return DataMixture(docs, MIX_CONFIG).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, including duplicates, using a seeded random order."""
    return shard_by_bytes(docs, SHARDS, shuffle_seed=SHUFFLE_SEED)


STAGES = [
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on the ``documents`` table, write each to ``<output>/<stage>``, and return the final result.

    The final stage writes one directory per shard and a manifest. A stage's directory appears only once complete.
    The output directory must be empty or absent, unless ``resume`` is set to continue an interrupted run and skip
    its completed stages. Resuming raises an error if the input files or settings have changed since that run.
    """
    output = output or make_scratch_path(spark, "corpus")
    manifest = _build_input_manifest(spark, sf_dir)
    manifest_path = f"{output}/made_from.json"
    if not (resume and exists(spark, manifest_path)):
        require_empty_folder(spark, output)
        create_text(spark, manifest_path, json.dumps(manifest))
    elif changed_keys := [
        key
        for key, saved in json.loads(read_text(spark, manifest_path)).items()
        if manifest[key] != saved
    ]:
        raise ValueError(
            f"Can't resume {output}, since these have changed: {', '.join(changed_keys)}."
        )

    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        write, read = (
            (write_shards, read_shards)
            if name == "sharding"
            else (_write_table, _read_table)
        )
        if not exists(spark, folder := f"{output}/{name}"):
            with drafted(spark, folder) as staging_path:
                write(stage(spark, docs, sf_dir), staging_path)
        docs = read(spark, folder)
    return docs


def _build_input_manifest(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    """Return the pipeline settings and a checksum of each input's file names, sizes and modification times."""
    file_hash_expr = "xxhash64(_metadata.file_name, _metadata.file_size, _metadata.file_modification_time)"
    checksum_expr = f"string(sum(CAST({file_hash_expr} AS decimal(19, 0))))"
    # Use a placeholder schema so that a data column cannot shadow the _metadata column.
    reader = spark.read.schema("no_such_column int")
    inputs = {
        name: reader.parquet(f"{sf_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    settings = (
        [name for name, _ in STAGES],
        TrainingConfig(),
        SIMHASH,
        WINNOWING_CONFIG,
        MIX_CONFIG,
        SHARDS,
        SHUFFLE_SEED,
    )
    return {
        "settings": repr(settings),
        **{
            name: df.selectExpr(checksum_expr).first()[0] for name, df in inputs.items()
        },
    }


def _write_table(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def _read_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a sharded training corpus."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="the folder to write each stage's result into")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished",
    )
    arguments = parser.parse_args()
    sharded = run(build_session(), arguments.data, arguments.out, arguments.resume)
    sharded.groupBy("shard").sum("size").orderBy("shard").show(SHARDS)
