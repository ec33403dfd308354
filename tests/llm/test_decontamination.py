from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from playtally.llm.decontamination import ContaminationDetector, WinnowingConfig
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Document,
    collect_multiset,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

ITEM_SCHEMA = "item_id long, text string"


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_search(
    docs: list[Document], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(tokens[start : start + window], set()).add(
                item_id
            )
    results = []
    for doc in docs:
        tokens = words(doc.text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[
                        tokens[start : start + length]
                    ] - {None}
        results.append(
            (
                doc.doc_id,
                len(tokens),
                len(matched_positions),
                tuple(sorted(map(str, matched_item_ids))),
            )
        )
    return results


def collect_report(detector: ContaminationDetector) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in detector.report().collect()
    )


def test_detector_matches_brute_force_on_edge_cases(spark, awkward):
    long_doc_words = generate_text(900, 30_000).split()
    items = [
        (1, ", ".join(long_doc_words[250:262]).upper()),
        (10, " ".join(long_doc_words[-10:])),
        (2, " ".join(long_doc_words[1000:1009]) + " different"),
        (3, generate_text(904)),
        (3, generate_text(906, 12)),
        (None, generate_text(902, 11)),
        (4, "one"),
        (5, "345"),
        (6, "😀 İ k"),
        (7, None),
        (8, "?!"),
    ]
    detector = ContaminationDetector(
        awkward, with_conflicting_columns(create_df(spark, ITEM_SCHEMA, items))
    )
    expected = brute_force_search(EDGE_CASE_DOCS, items, 10)
    assert collect_report(detector) == Counter(expected)
    spans = detector.spans().filter("doc_id = 9").orderBy("first_word").collect()
    assert list(map(tuple, spans)) == [(9, 250, 12, ["1"]), (9, 29_990, 10, ["10"])]
    clean_df = detector.clean_documents()
    assert clean_df.dtypes == awkward.dtypes
    assert collect_multiset(clean_df, *Document._fields) == Counter(
        doc for doc, result in zip(EDGE_CASE_DOCS, expected) if not result[2]
    )


@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(window=9, gram=2, max_broadcast_bytes=0)],
)
def test_winnowing_finds_all_shared_windows_despite_hash_ties(spark, winnowing):
    rng = random.Random(0)

    def generate_repetitive_text(num_words: int) -> str:
        return " ".join(rng.choices("abc", [6, 3, 1], k=num_words))

    docs = [
        Document(n, generate_repetitive_text(rng.choice([3, 9, 10, 30, 600])))
        for n in range(80)
    ] + [Document(80, "a " * 700)]
    items = [(n, generate_repetitive_text(rng.randint(7, 16))) for n in range(25)] + [
        (25, "a " * 12)
    ]
    detector = ContaminationDetector(
        documents(spark, docs), create_df(spark, ITEM_SCHEMA, items), winnowing
    )
    assert collect_report(detector) == Counter(
        brute_force_search(docs, items, winnowing.window)
    )


def test_handles_empty_documents_or_items(spark, empty):
    assert (
        collect_report(
            ContaminationDetector(empty, create_df(spark, ITEM_SCHEMA, [(1, "a b")]))
        )
        == Counter()
    )
    detector_without_items = ContaminationDetector(
        documents(spark, [Document(1, "a b")]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_report(detector_without_items) == Counter([(1, 2, 0, ())])


def test_handles_template_shared_by_many_items(spark):
    template = generate_text(1, 11)
    items = [(item_id, f"{template} q{item_id}") for item_id in range(10_000)]
    docs = [
        Document(1, f"{template} " * 2000),
        Document(2, f"{template} q7"),
        Document(3, generate_text(2)),
    ]
    detector = ContaminationDetector(
        documents(spark, docs), create_df(spark, ITEM_SCHEMA, items)
    )
    assert collect_report(detector) == Counter(brute_force_search(docs, items, 10))
