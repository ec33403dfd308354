"""Queries that run each corpus operator on a full table with the production settings."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, regexp_replace, sha2, trim

from playtally.llm.alignment import Alignment
from playtally.llm.capture_index import build_capture_index
from playtally.llm.columns import TEXT_OR_EMPTY, in_fold
from playtally.llm.decontamination import ContaminationDetector, WinnowingConfig
from playtally.llm.exact_dedup import Snapshot, deduplicate
from playtally.llm.hard_negatives import Mining, mine_hard_negatives
from playtally.llm.language_id import LanguageIdentifier
from playtally.llm.language_model import TokenizedCorpus, LanguageModel
from playtally.llm.mixing import DataMixture, MixConfig
from playtally.llm.sharding import shard_by_bytes
from playtally.llm.simhash import NearDuplicates, SimHash
from playtally.llm.substring_dedup import remove_repeated_substrings
from playtally.llm.token_store import TokenStore
from playtally.llm.url_filter import ALLOW, BLOCK, UrlClassifier, UrlRule
from playtally.llm.url_labels import generate_seed_labels
from playtally.llm.warc import write_archives
from playtally.runtime import make_scratch_path
from playtally.sources.files import exists

MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.5, max_epochs=2)
SIMHASH = SimHash(shingle=3, radius=2)
WINNOWING_CONFIG = WinnowingConfig(window=10)
SHARDS = 16
SHUFFLE_SEED = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 0
REPEAT_WINDOW = 35
MINING_CONFIG = Mining(
    scale=256, positives=5, negatives=5, lowest_percent=80, highest_percent=100
)
CRAWL_TIME = datetime(2026, 1, 16, tzinfo=UTC)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document across all epochs of the mixture."""
    return DataMixture(table(spark, folder, "documents"), MIX_CONFIG).quotas()


def archived_captures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives as a single crawl, then build the merged capture index from the archives."""
    archives = write_archives(
        table(spark, folder, "pages"),
        output or make_scratch_path(spark, "warc"),
        CRAWL_TIME,
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return build_capture_index(archives).select(
        *record_cols, "url_key", "capture_number"
    )


def exact_duplicates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. The older half by id is the snapshot; the rest is the batch."""
    documents = table(spark, folder, "documents")
    (median_id,) = documents.selectExpr("percentile_approx(doc_id, 0.5)").first()
    historical_df = documents.filter(col("doc_id") <= lit(median_id))
    batch_df = documents.filter((col("doc_id") > lit(median_id)) | isnull("doc_id"))
    snapshot = Snapshot.freeze(
        historical_df, output or make_scratch_path(spark, "snapshot")
    )
    return deduplicate(batch_df, [snapshot], whole_snapshots=True).drop("in_batch")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained on six of seven folds."""
    corpus = TokenizedCorpus.encode(
        table(spark, folder, "documents"), held_out=in_fold(2, 7)
    )
    return LanguageModel.fit(corpus).score(corpus)


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, and read each one back by its key."""
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    documents = table(spark, folder, "documents")
    store = TokenStore.write(
        documents,
        output or make_scratch_path(spark, "tokens"),
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    return store.fetch(store.keys()).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = NearDuplicates(table(spark, folder, "documents"), SIMHASH).groups()
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    documents = table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    prediction = LanguageIdentifier.fit(documents.filter(~held_out)).prediction()
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one moves every boundary."""
    documents = table(spark, folder, "documents").selectExpr(
        "doc_id", "text", f"crc32({TEXT_OR_EMPTY}) AS text_crc32"
    )
    return shard_by_bytes(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    detector = ContaminationDetector(
        table(spark, folder, "documents"),
        table(spark, folder, "benchmark"),
        WINNOWING_CONFIG,
    )
    return detector.report().selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to a classifier.

    The classifier is trained on the folder's ``url_labels`` table (``url``, ``verdict``) if it exists, and on the
    seed labels otherwise.
    """
    has_labels = exists(spark, f"{folder}/url_labels.parquet")
    classifier = UrlClassifier.fit(
        table(spark, folder, "url_labels")
        if has_labels
        else generate_seed_labels(spark)
    )
    return classifier.judge(
        table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication, and a digest of the remaining words."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(
            expr(TEXT_OR_EMPTY), r"[\x09-\x0D][\x09-\x0D ]*| [\x09-\x0D ]+", " "
        )
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return remove_repeated_substrings(documents, REPEAT_WINDOW).select(
        "doc_id", "n_words", "n_removed", digest
    )


def mined_negatives(
    spark: SparkSession, folder: str, embeddings: DataFrame | None = None
) -> DataFrame:
    """Mine training triplets for every hundredth id. ``embeddings`` defaults to the folder's embeddings table."""
    embeddings = (
        table(spark, folder, "embeddings") if embeddings is None else embeddings
    )
    return mine_hard_negatives(embeddings, expr("vec_id % 100 = 0"), MINING_CONFIG)


def tokenizer_alignment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document, returning agreement and link frequency metrics and a group digest."""
    tokenizer_dir = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"])
    documents = table(spark, folder, "documents")
    output = output or make_scratch_path(spark, "alignment")
    alignment = Alignment.write(
        documents,
        output,
        tokenizer_dir / TOKENIZER_FILE,
        tokenizer_dir / SECOND_TOKENIZER_FILE,
    )
    digests = alignment.notation().selectExpr(
        "row_id", "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
    return alignment.agreement().join(digests.hint("merge"), "row_id").drop("row_id")
