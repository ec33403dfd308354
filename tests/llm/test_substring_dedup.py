"""Tests for recompression and substring deduplication. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.arrays import mix64
from playtally.llm.queries import table
from playtally.llm.recompression import (
    find_window_cores,
    iter_recompression_rounds,
    hash_words,
)
from playtally.llm.substring_dedup import (
    _compute_core_signatures,
    remove_repeated_substrings,
)
from tests import support
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    CONFLICTING_COLUMNS,
    Document,
    collect_multiset,
    documents,
    generate_text,
)


def brute_force(docs: list[Document], window: int) -> Counter:
    token_lists = [(doc.text or "").encode().split() for doc in docs]
    ngram_lists = [
        [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        for tokens in token_lists
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    expected = Counter()
    for doc, tokens, ngrams in zip(docs, token_lists, ngram_lists):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        expected[
            doc.doc_id,
            len(tokens),
            len(removed_positions),
            tuple(
                token for i, token in enumerate(tokens) if i not in removed_positions
            ),
        ] += 1
    return expected


def collect_result(result_df) -> Counter:
    rows = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return Counter((*row[:3], tuple((row.text or "").encode().split())) for row in rows)


def generate_overlapping_docs(seed: int, vocab_size: int) -> list[Document]:
    """Generate documents that mix random words, single-word runs, periodic patterns and spans of earlier documents."""
    rng, token_lists = random.Random(seed), [["w0"]]
    for _ in range(120):
        tokens: list[str] = []
        for _ in range(rng.randint(0, 5)):
            new_span = [
                f"w{rng.randrange(vocab_size)}" for _ in range(rng.randint(1, 50))
            ]
            source_tokens = rng.choice(token_lists)
            copied_span = source_tokens[rng.randint(0, len(source_tokens)) :][
                : rng.randint(1, 80)
            ]
            tokens += rng.choice(
                [
                    new_span,
                    new_span,
                    copied_span,
                    copied_span,
                    new_span[: rng.randint(1, 4)] * rng.randint(1, 37),
                ]
            )
        token_lists.append(tokens)
    return [
        Document(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_lists)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_each_window_has_one_core_shared_by_identical_windows(token_lists, window):
    token_lists = [*token_lists, token_lists[0][1:] + token_lists[-1]]
    flat_tokens = [token for tokens in token_lists for token in tokens]
    cores = find_window_cores(
        mix64(np.array(flat_tokens, np.int64)),
        np.array([len(tokens) for tokens in token_lists]),
        window,
    )
    starts = [
        (start, core_id)
        for core_id, first, last in zip(*cores)
        for start in range(first, last + 1)
    ]
    window_cores = [
        (tuple(flat_tokens[start : start + window]), core_id)
        for start, core_id in starts
    ]
    assert [ngram for ngram, _ in window_cores] == [
        tuple(tokens[start : start + window])
        for tokens in token_lists
        for start in range(len(tokens) - window + 1)
    ]
    assert len(set(window_cores)) == len(dict(window_cores))


def test_inner_symbols_are_independent_of_surrounding_text():
    def get_inner_symbols(prefix_len: int, suffix_len: int) -> set:
        word_hashes, _ = hash_words(
            pa.array(
                [
                    f"{generate_text(prefix_len, prefix_len)} {generate_text(0, 200)} {generate_text(suffix_len, suffix_len)}"
                ]
            )
        )
        levels = (zip(*level) for level in iter_recompression_rounds(word_hashes, 200))
        return {
            (symbol, start - prefix_len, end - prefix_len)
            for level in levels
            for symbol, start, end, context_start, context_end in level
            if prefix_len <= context_start and context_end <= prefix_len + 200
        }

    symbols = get_inner_symbols(7, 90)
    assert symbols == get_inner_symbols(100, 3) == get_inner_symbols(0, 0)
    assert max(end - start for _, start, end in symbols) > 30


@pytest.mark.parametrize(
    ("alphabet", "window"), [(2, 12), (3, 35), (40, 1), (40, 4), (5000, 35)]
)
def test_dedup_matches_brute_force_within_and_across_batches(spark, alphabet, window):
    docs = generate_overlapping_docs(alphabet + window, alphabet)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_result(
            remove_repeated_substrings(documents(spark, docs).repartition(3), window)
        ) == brute_force(docs, window)


def test_dedup_preserves_whitespace_and_matches_shorter_than_window(spark):
    docs = [
        Document(1, " A\tb c  d\ne f. "),
        Document(2, "x b\r\nc d"),
        Document(3, "b c D  e\n"),
        Document(4, "p q r p q r s p q r"),
        Document(5, None),
    ]
    actual = (
        remove_repeated_substrings(documents(spark, docs), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        " A\te f. ",
        "x ",
        "b c D  e\n",
        "p q r s ",
        None,
    ]
    assert [row.removed for row in actual] == [
        [(1, 4)],
        [(1, 4)],
        [],
        [(0, 3), (6, 9)],
        [],
    ]


def test_dedup_handles_edge_cases_and_conflicting_columns(awkward, empty):
    result_df = remove_repeated_substrings(awkward)
    assert result_df.columns == [*awkward.columns, "n_words", "n_removed", "removed"]
    assert collect_result(result_df) == brute_force(EDGE_CASE_DOCS, 35)
    assert set(collect_multiset(result_df, *CONFLICTING_COLUMNS)) == {
        ("theirs",) * len(CONFLICTING_COLUMNS)
    }
    assert remove_repeated_substrings(empty).isEmpty()


def test_hot_key_emits_at_most_two_signatures_per_batch():
    texts = [
        f"{generate_text(i, 9)} {generate_text(0, 30)} {generate_text(-i, 9)}"
        for i in range(1, 500)
    ] + [generate_text(1)] * 500
    hashes = [hash(text) for text in texts]
    (signatures,) = _compute_core_signatures(
        [
            pa.record_batch(
                {"doc_id": range(len(texts)), "text_hash": hashes, "text": texts}
            )
        ],
        35,
    )
    assert max(Counter(signatures["name"].to_pylist()).values()) == 2


def test_both_joins_reuse_the_same_text_shuffle(spark, small):
    plan = support.final_plan(
        remove_repeated_substrings(
            table(spark, small, "documents").select("doc_id", "text")
        )
    )
    assert "ReusedExchange" in plan and "Broadcast" not in plan
