from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as parquet
import pytest
from pyspark.sql.functions import spark_partition_id

from playtally.llm.mixing import DataMixture, MixConfig, compute_source_targets
from playtally.llm.prefix_sums import PrefixSums
from playtally.llm.queries import MIX_CONFIG
from playtally.llm.sharding import shard_by_bytes, write_shards
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    TYPICAL_DOCS,
    Document,
    collect_multiset,
    documents,
    words,
)
from tests.support import final_plan, create_df


def water_filling_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        level = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * source_sizes[source]
            for source, weight in weights.items()
            if level * weight > 2 * source_sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped_targets, {
            source: weights[source] for source in weights.keys() - capped_targets
        }


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "join"),
    [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_prefix_sums_are_exact_and_split_skewed_group(spark, max_broadcast_bytes, join):
    keys_df = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 7) AS source", "id", "id % 5 AS size"
    )
    prefix_sums_df = PrefixSums(
        keys_df, ["id"], ["source"], "size", max_broadcast_bytes=max_broadcast_bytes
    ).attach(keys_df)
    assert join in final_plan(prefix_sums_df)
    rows = prefix_sums_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 6000 / 5
    assert rows == sorted(
        rows, key=lambda row: (row.source is not None, row.source, row.id)
    )
    for source in (None, 3):
        source_rows = [row for row in rows if row.source == source]
        assert [row.rows_before for row in source_rows] == list(range(len(source_rows)))
        assert [row.weight_before + row.size for row in source_rows] == list(
            accumulate(row.size for row in source_rows)
        )


def test_mixture_meets_exact_word_budget_per_source(spark, awkward):
    source_sizes = Counter()
    allocated_words = Counter()
    output_words = Counter()
    for doc in EDGE_CASE_DOCS:
        source_sizes[doc.source] += len(words(doc.text))
    targets = water_filling_targets(source_sizes)
    mixture = DataMixture(awkward, MIX_CONFIG)

    quotas = mixture.quotas().collect()
    assert Counter((row.doc_id, row.size) for row in quotas) == Counter(
        (doc.doc_id, len(words(doc.text))) for doc in EDGE_CASE_DOCS
    )
    for row in quotas:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        allocated_words[row.source, row.doc_id] += row.taken
    for source, target in targets.items():
        assert sum(
            count
            for (doc_source, _), count in allocated_words.items()
            if doc_source == source
        ) == round(target)

    mixed_df = mixture.documents()
    assert mixed_df.dtypes == awkward.dtypes
    for row in mixed_df.collect():
        assert (row.n_chars, row["size"]) == (len(row.text), "theirs")
        assert any(
            doc.text.startswith(row.text)
            for doc in EDGE_CASE_DOCS
            if doc.doc_id == row.doc_id
        )
        output_words[row.source, row.doc_id] += len(words(row.text))
    assert output_words == allocated_words
    assert collect_multiset(
        DataMixture(documents(spark, EDGE_CASE_DOCS[::-1]), MIX_CONFIG).quotas()
    ) == Counter(map(tuple, quotas))


def test_budget_cutoff_is_exact_among_duplicate_rows(spark):
    mixture = DataMixture(
        documents(spark, [Document(1, "a b c")] * 1001), MixConfig([1], share=1.5)
    )
    assert collect_multiset(mixture.quotas(), "taken") == Counter(
        {(6,): 500, (4,): 1, (3,): 500}
    )
    assert collect_multiset(mixture.documents(), "text") == Counter(
        {("a b c",): 1501, ("a",): 1}
    )
    rows_per_partition = Counter(
        row.task
        for row in mixture.quotas().withColumn("task", spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < 300


def test_mixing_does_not_shuffle_text(spark):
    mixed_df = DataMixture(documents(spark, TYPICAL_DOCS), MIX_CONFIG).documents()
    assert "ShuffleQueryStage" not in final_plan(mixed_df)


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    words_by_source = {"a": 100, "b": 900, "c": 500, None: 500, "d": 0}
    sizes_df = create_df(
        spark, "source string, source_size long", words_by_source.items()
    )
    weights = {"a": 6, "b": 3, None: 1, "d": 5}
    for share, expected in [
        (0.5, {"a": 300, "b": 525, None: 175}),
        (9, {"a": 300, "b": 2700, None: 1500}),
    ]:
        actual = (
            compute_source_targets(sizes_df, MixConfig(weights, share, max_epochs=3))
            .select("source", "target")
            .collect()
        )
        assert dict(actual) == pytest.approx(expected | {"c": 0, "d": 0})


def test_targets_are_exact_for_high_source_cardinality(spark):
    sizes_df = spark.range(200_000).selectExpr(
        "nullif(hex(id * 79), '0') AS source", "id % 97 * (id % 11) AS source_size"
    )
    actual = compute_source_targets(sizes_df, MIX_CONFIG).toArrow().to_pydict()
    expected = water_filling_targets(dict(zip(actual["source"], actual["source_size"])))
    assert len(expected) == 200_000
    assert (
        max(
            abs(target - expected[source])
            for source, target in zip(actual["source"], actual["target"])
        )
        < 1e-6
    )


def test_shards_are_contiguous_gapless_and_balanced(awkward):
    sharded_df = shard_by_bytes(awkward.filter("NOT doc_id <=> 9"), 5)
    shards = defaultdict(list)
    for row in sharded_df.collect():
        assert (row.size, row["range"]) == (
            len((row.text or "").encode()) + 1,
            "theirs",
        )
        shards[row.shard].append(row)
    rows = [row for shard in range(5) for row in shards[shard]]
    expected = sorted(
        (doc.doc_id for doc in EDGE_CASE_DOCS if doc.doc_id != 9),
        key=lambda doc_id: (doc_id is not None, doc_id or 0),
    )
    assert [row.doc_id for row in rows] == expected
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(
            sum(row.size for row in shard_rows) - sum(row.size for row in rows) / 5
        ) <= max(row.size for row in rows)
    assert sharded_df.columns == awkward.columns
    plan = final_plan(sharded_df)
    assert (
        "Python" not in plan
        and "hashpartitioning(range" not in plan.split("BroadcastExchange")[0]
    )


def test_shards_are_written_in_slot_order(awkward, empty, tmp_path):
    manifest = write_shards(shard_by_bytes(awkward, 3), f"{tmp_path}/full").collect()
    assert sum(row.documents for row in manifest) == len(EDGE_CASE_DOCS)
    for shard, num_docs, num_bytes in manifest:
        shard_table = parquet.read_table(
            sorted((tmp_path / f"full/documents/shard={shard}").glob("*.parquet"))
        )
        assert shard_table["slot"].to_pylist() == list(range(num_docs))
        assert (
            sum(
                len((text or "").encode()) + 1
                for text in shard_table["text"].to_pylist()
            )
            == num_bytes
        )
    assert write_shards(shard_by_bytes(empty, 3), f"{tmp_path}/empty").collect() == []


def test_oversized_document_leaves_adjacent_shards_empty(spark):
    docs_df = documents(
        spark, [Document(1, "a"), Document(2, "b" * 100_000), Document(3, None)]
    )
    assert collect_multiset(
        shard_by_bytes(docs_df, 5), "doc_id", "shard", "slot"
    ) == Counter([(1, 0, 0), (2, 2, 0), (3, 4, 0)])


def test_empty_input_returns_no_rows(empty):
    mixture = DataMixture(empty, MIX_CONFIG)
    assert (
        mixture.quotas().collect()
        == mixture.documents().collect()
        == shard_by_bytes(empty, 4).collect()
        == []
    )


def test_quotas_match_sequential_allocation_in_hash_order(awkward):
    hashed_rows = awkward.selectExpr(
        "source",
        f"xxhash64({MIX_CONFIG.seed}L, doc_id, text) AS draw",
        "doc_id",
        "text",
    ).collect()
    docs_by_source = defaultdict(list)
    expected = Counter()
    for source, _, doc_id, text in sorted(hashed_rows, key=lambda row: row.draw):
        docs_by_source[source].append((doc_id, len(words(text))))
    for source, target in water_filling_targets(
        {key: sum(size for _, size in docs) for key, docs in docs_by_source.items()}
    ).items():
        remaining = round(target)
        for doc_id, size in docs_by_source[source] * 2:
            expected[source, doc_id], remaining = expected[source, doc_id] + min(
                size, remaining
            ), max(remaining - size, 0)
    allocations = (
        DataMixture(awkward, MIX_CONFIG)
        .quotas()
        .groupBy("source", "doc_id")
        .sum("taken")
        .collect()
    )
    assert (
        Counter({(source, doc_id): total for source, doc_id, total in allocations})
        == expected
    )


def test_shuffle_separates_duplicates_and_ignores_input_order_and_partitioning(spark):
    def get_shuffled_ids(
        docs: list[Document], num_partitions: int, seed: int
    ) -> list[int]:
        sharded_df = shard_by_bytes(
            documents(spark, docs).repartition(num_partitions), 4, shuffle_seed=seed
        )
        return [
            row.doc_id
            for row in sorted(
                sharded_df.collect(), key=lambda row: (row.shard, row.slot)
            )
        ]

    docs = sorted(TYPICAL_DOCS * 2)
    ids = get_shuffled_ids(docs, 1, 0)
    assert (
        sorted(ids) == [doc.doc_id for doc in docs]
        and sum(left == right for left, right in pairwise(ids)) < 5
    )
    assert get_shuffled_ids(docs[::-1], 5, 0) == ids != get_shuffled_ids(docs, 1, 1)


def test_duplicate_rows_from_in_memory_source_are_spread_across_partitions(spark):
    sharded_df = shard_by_bytes(documents(spark, [Document(1, "same")] * 4000), 4)
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert {(row.shard, row.slot) for row in rows} == {
        divmod(i, 1000) for i in range(4000)
    }
    assert max(Counter(row.task for row in rows).values()) < 1000
