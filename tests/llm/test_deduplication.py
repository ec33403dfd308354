from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from playtally.llm.exact_dedup import Snapshot, deduplicate, drop_duplicate_documents
from playtally.llm.hamming_links import find_hamming_edges
from playtally.llm.simhash import NearDuplicates
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Document,
    collect_multiset,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import final_plan, create_df


def simhash(text: str | None) -> int:
    tokens = words(text)
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def near_pairs(fingerprints: set[int], radius: int = 2) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def test_exact_duplicates_are_grouped_across_snapshots_and_batch(awkward, tmp_path):
    split_id = expr("pmod(coalesce(doc_id, 0), 3)")
    snapshots = [
        Snapshot.freeze(
            awkward.filter(split_id == n), str(tmp_path / f"{n}"), keys_per_filter=4
        )
        for n in (1, 2)
    ]
    ids_by_digest = defaultdict(list)
    for doc in EDGE_CASE_DOCS:
        ids_by_digest[hashlib.sha256(lower(doc.text).encode()).hexdigest()].append(
            doc.doc_id
        )
    expected = Counter()
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            expected[
                doc_id, ids[0], len(ids), rank == 0, digest, (doc_id or 0) % 3 == 0
            ] += 1
    assert (
        collect_multiset(
            deduplicate(awkward.filter(split_id == 0), snapshots, whole_snapshots=True)
        )
        == expected
    )


def test_batch_matches_only_snapshot_rows_with_identical_normalized_text(
    spark, tmp_path
):
    snapshot_dir = str(tmp_path / "snapshot")
    Snapshot.freeze(
        documents(
            spark, [Document(1, "same"), Document(2, "twin"), Document(3, "other")]
        ),
        snapshot_dir,
    )
    snapshot = Snapshot(spark, snapshot_dir)
    # Simulate a hash collision by changing the stored text but not its digest.
    snapshot.texts = snapshot.texts.replace("twin", "not a twin")
    batch_df = documents(
        spark,
        [
            Document(4, "SAME"),
            Document(5, "twin"),
            Document(6, "new"),
            Document(7, "New"),
        ],
    )
    actual = collect_multiset(deduplicate(batch_df, [snapshot]), "doc_id", "keep_id")
    assert actual == Counter([(1, 4), (4, 4), (5, 5), (6, 7), (7, 7)])
    assert (
        snapshot.screen(
            spark.range(20_000).selectExpr("xxhash64(id) AS bucket")
        ).count()
        < 20_000 / 200
    )
    with pytest.raises(FileExistsError):
        Snapshot.freeze(batch_df, snapshot_dir)


def test_drop_duplicate_documents_preserves_schema(spark, awkward, tmp_path):
    superseding_doc = Document(2**62 + 1, generate_text(904).upper())
    deduplicated_df = drop_duplicate_documents(
        awkward, [Snapshot.freeze(documents(spark, [superseding_doc]), str(tmp_path))]
    )
    sorted_docs = sorted(
        EDGE_CASE_DOCS, key=lambda doc: (doc.doc_id is not None, doc.doc_id or 0)
    )
    expected_id_by_text = {lower(doc.text): doc.doc_id for doc in sorted_docs}
    del expected_id_by_text[lower(superseding_doc.text)]
    assert deduplicated_df.dtypes == awkward.dtypes
    assert Counter(
        (lower(row.text), row.doc_id) for row in deduplicated_df.collect()
    ) == Counter(expected_id_by_text.items())


def test_near_duplicates_match_brute_force(spark):
    edited_docs = [
        Document(2000 + n, f"{generate_text(1, 600)} {generate_text(n, n % 7)}")
        for n in range(30)
    ]
    docs = [*EDGE_CASE_DOCS, *edited_docs]
    fingerprints = [simhash(doc.text) for doc in docs]
    components = connected_components(set(fingerprints), near_pairs(set(fingerprints)))
    assert max(map(len, components.values())) > 5
    representatives = {}
    for doc, fingerprint in sorted(
        zip(docs, fingerprints),
        key=lambda pair: (pair[0].doc_id is None, pair[0].doc_id or 0),
    ):
        representatives.setdefault(components[fingerprint], doc)

    docs_df = with_conflicting_columns(documents(spark, docs))
    near_duplicates = NearDuplicates(docs_df)
    actual_unsigned = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in near_duplicates.groups().collect()
    )
    assert actual_unsigned == Counter(
        (doc.doc_id, fingerprint, representatives[components[fingerprint]].doc_id)
        for doc, fingerprint in zip(docs, fingerprints)
    )
    deduplicated_df = near_duplicates.one_of_each()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, *Document._fields) == Counter(
        representatives.values()
    )


def test_splitting_oversized_trees_preserves_connected_components(spark):
    rng = random.Random(0)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(3, 5)))
        for _ in range(700)
    }
    fingerprints_df = create_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges_df = find_hamming_edges(
        fingerprints_df, 2, tree_size=32, max_broadcast_bytes=0
    )
    assert "SortMergeJoin [shard" in final_plan(edges_df)
    assert connected_components(
        fingerprints, edges_df.collect()
    ) == connected_components(fingerprints, near_pairs(fingerprints))


def test_empty_input_returns_no_rows(empty, tmp_path):
    assert (
        deduplicate(
            empty, [Snapshot.freeze(empty, str(tmp_path))], whole_snapshots=True
        ).collect()
        == []
    )
    assert (
        NearDuplicates(empty).groups().collect()
        == drop_duplicate_documents(empty).collect()
        == []
    )
