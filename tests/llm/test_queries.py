"""End-to-end tests for the corpus queries and pipeline."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from playtally.llm import queries
from tests.llm.samples import (
    TYPICAL_DOCS,
    Document,
    collect_multiset,
    generate_text,
    words,
)
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    simulate_executor_loss,
    create_df,
)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.mined_negatives,
    ],
)
def test_query_matches_reference_sql(spark, medium, query):
    assert_tables_equal(query(spark, medium), run_reference_sql(query.__name__, medium))


def test_balanced_shards_match_reference_sql(spark, medium):
    actual = queries.balanced_shards(spark, medium).toArrow()
    assert_tables_equal(
        actual.select(["doc_id", "size", "shard", "slot"]),
        run_reference_sql("shard_slots", medium),
    )
    texts = dict(
        queries.table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    assert all(
        row["text_crc32"] == zlib.crc32(texts[row["doc_id"]].encode())
        for row in actual.to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.source_mix, "documents", "doc_id"),
        (queries.language_model_scores, "documents", "doc_id"),
        (queries.stored_tokens, "documents", "doc_id"),
        (queries.near_duplicate_groups, "documents", "doc_id"),
        (queries.repeated_passages, "documents", "doc_id"),
        (queries.tokenizer_alignment, "documents", "doc_id"),
        (queries.archived_captures, "pages", "page_id"),
        (queries.url_verdicts, "pages", "page_id"),
    ],
)
def test_query_preserves_input_keys_and_survives_executor_loss(
    spark, small, query, table, key
):
    result_df = query(spark, small)
    before_loss = result_df.toArrow()
    assert_tables_equal(
        before_loss.select([key]), queries.table(spark, small, table).select(key)
    )
    simulate_executor_loss(spark)
    assert_tables_equal(result_df, before_loss)


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, large):
    labels_df = queries.table(spark, large, "documents").select("doc_id", "lang")
    rows = (
        queries.language_predictions(spark, large).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = sum(row.lang == row.lang_pred for row in held_out) / len(held_out)
    assert accuracy > 0.99
    assert sum(row.score for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.01
    )
    assert sum(row.rejected for row in rows) < 0.002 * len(rows)


def test_pipeline_applies_every_stage(spark, awkward, tmp_path):
    awkward.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(
        spark, "item_id long, text string", [(1, generate_text(904, 10))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    sharded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == awkward.dtypes for df in stage_dfs)
    identified, deduplicated, decontaminated, mixed = (
        collect_multiset(df, *Document._fields) for df in stage_dfs
    )

    assert not {1, 2, 3, 4} & {row[0] for row in identified}
    duplicate_counts = Counter(row[0] for row in (identified - deduplicated).elements())
    assert duplicate_counts >= Counter(
        [None, 12, 12, 2**62, *range(1001, 1050)]
    ) and set(deduplicated.values()) == {1}
    assert list(deduplicated - decontaminated) == [Document(11, generate_text(904))]
    assert decontaminated >= Counter(TYPICAL_DOCS)
    words_before, words_after = (
        sum(len(words(row[1])) for row in rows.elements())
        for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=3)
    assert collect_multiset(sharded_df, *Document._fields) == mixed and set(
        collect_multiset(sharded_df, "shard", "slot").values()
    ) == {1}
    texts = [row.text for row in sharded_df.orderBy("shard", "slot").collect()]
    assert (
        len(texts) - len(set(texts)) > 30
        and sum(left == right for left, right in pairwise(texts)) < 5
    )
    assert spark.read.parquet(f"{tmp_path}/out/sharding/manifest").groupBy().sum(
        "documents"
    ).first()[0] == len(texts)


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, small, medium, tmp_path, monkeypatch
):
    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    failing_stage = make_filter_stage("raise_error('stopped') IS NULL")
    output_dir = str(tmp_path)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id > 4")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, small, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id < 7"))],
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, small, output_dir)
    assert collect_multiset(
        corpus_pipeline.run(spark, small, output_dir, resume=True), "doc_id"
    ) == Counter([(5,), (6,)])
    with pytest.raises(ValueError, match="documents"):
        corpus_pipeline.run(spark, medium, output_dir, resume=True)
    monkeypatch.setattr(corpus_pipeline, "SHARDS", 3)
    with pytest.raises(ValueError, match="settings"):
        corpus_pipeline.run(spark, small, output_dir, resume=True)


def test_pipeline_handles_empty_tables(spark, empty, tmp_path):
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == [*empty.columns, "size", "shard", "slot"]
        and result_df.isEmpty()
    )
