"""Tests for the merge path algorithm and the alignment of two tokenizers, using synthetic text."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate, groupby, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playtally.llm import queries, token_groups
from playtally.llm.alignment import Alignment
from playtally.llm.merge_path import find_token_overlaps
from playtally.llm.token_groups import (
    ID_BITS,
    AlignedTokens,
    TokenAligner,
    AlignmentFormatter,
    TokenBatch,
)
from playtally.llm.tokenizing import HuggingFaceEncoder, SentencePieceEncoder
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Document,
    collect_multiset,
    documents,
    with_conflicting_columns,
)
from tests.support import to_tuples

TOKENIZER_FILES = [
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in (queries.TOKENIZER_FILE, queries.SECOND_TOKENIZER_FILE)
]
A = Tokenizer.from_file(str(TOKENIZER_FILES[0]))
B = SentencePieceProcessor(model_file=str(TOKENIZER_FILES[1]))
A.encode_special_tokens = True
ENCODERS = HuggingFaceEncoder(
    TOKENIZER_FILES[0].read_text("utf-8"), plain_specials=True
), SentencePieceEncoder(TOKENIZER_FILES[1].read_bytes())
GROUPER = TokenAligner(*ENCODERS)
NOTATION = AlignmentFormatter()

FRAGMENTS = [
    *"ab.,; \n\r\t\x00é語😀 ▁'1",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
    "...",
]
EDGE_CASE_TEXTS = [
    " ",
    "a▁b",
    "<|endoftext|> <s></s> <0x41>",
    "-" * 5000,
    "ab" * 3000,
    " " * 999,
    "語😀" * 50,
    "x.\n\ny,",
]
ROWS = [
    *EDGE_CASE_DOCS,
    *(Document(5000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
]
COUNT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def reference_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Compute the expected alignment groups by calling the tokenizer libraries directly on the full text."""
    if not text or "▁" in text:
        return []
    a_encoding = A.encode(f" {text}", add_special_tokens=False)
    b_ids = B.encode(text)
    a_ends = list(accumulate(map(len, a_encoding.tokens)))
    b_ends = list(
        accumulate(
            (
                1
                if B.is_byte(token_id)
                else len(B.id_to_piece(token_id).replace("▁", " ").encode())
            )
            for token_id in b_ids
        )
    )
    assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
    shared_boundaries = sorted({*a_ends} & {*b_ends})

    def group_tokens(ids: list[int], ends: list[int]) -> list[list[int]]:
        groups = groupby(
            zip(np.searchsorted(shared_boundaries, ends), ids), lambda pair: pair[0]
        )
        return [[token_id for _, token_id in tokens] for _, tokens in groups]

    return list(zip(group_tokens(a_encoding.ids, a_ends), group_tokens(b_ids, b_ends)))


def serialize_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force(rows: list) -> list[tuple]:
    groups_per_doc = [reference_alignment_groups(row.text) for row in rows]
    links_per_doc = [
        [link for group in groups for link in product(*group)]
        for groups in groups_per_doc
    ]
    doc_freq = Counter(link for links in links_per_doc for link in set(links))
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            row.doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(doc_freq[link] == max_doc_freq[link[0]] for link in links),
            sum(doc_freq[link] for link in links),
            sha256(serialize_groups(groups).encode()).hexdigest() if groups else "",
        )
        for row, groups, links in zip(rows, groups_per_doc, links_per_doc)
    ]


@pytest.fixture(scope="module")
def alignment(spark, tmp_path_factory) -> Alignment:
    docs_df = (
        with_conflicting_columns(documents(spark, ROWS))
        .withColumnRenamed("row", "row_id")
        .repartition(3)
    )
    return Alignment.write(
        docs_df, str(tmp_path_factory.mktemp("alignment") / "tokens"), *TOKENIZER_FILES
    )


@settings(deadline=None)
@given(st.sets(st.integers(1, 40)), st.sets(st.integers(1, 40)), st.integers(1, 9))
def test_merge_path_finds_exact_overlaps_for_any_segment_length(
    a_boundaries, b_boundaries, segment_length
):
    a_ends = sorted({*a_boundaries, 41})
    b_ends = sorted({*b_boundaries, 41})
    expected = [
        (a, b, a_end == b_end)
        for a, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for b, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if a_start < b_end and b_start < a_end
    ]
    assert (
        list(
            zip(
                *find_token_overlaps(np.array(a_ends), np.array(b_ends), segment_length)
            )
        )
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_full_text_encoding(texts):
    reference_ids = [
        A.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ], B.encode(texts, num_threads=1)
    for encoder, expected in zip(ENCODERS, reference_ids):
        ids, offsets = encoder.encode(pa.array([f" {text}" for text in texts]))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_alignment_in_small_chunks_matches_full_text_alignment(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_groups, "_BYTES_AT_ONCE", 16)
        patch.setattr(token_groups, "_GROUPS_AT_ONCE", 3)
        actual = NOTATION.write(GROUPER.group(pa.array(texts, pa.string())))
    assert actual.to_pylist() == [
        serialize_groups(reference_alignment_groups(text)) for text in texts
    ]


def test_multi_chunk_document_is_aligned_or_rejected_as_a_whole(spark, tmp_path):
    text = "the unaligned cat sat, twice. " * 75_000
    rows = [
        Document(1, "the cat sat"),
        Document(2, text),
        Document(3, f"{text}▁"),
        Document(4, "twice."),
    ]
    agreement_df = Alignment.write(
        documents(spark, rows), f"{tmp_path}/long", *TOKENIZER_FILES
    ).agreement(broadcast_pairs=4)
    assert collect_multiset(agreement_df, *COUNT_COLUMNS) == Counter(
        row[:-1] for row in brute_force(rows)
    )


def test_large_group_links_are_computed_from_distinct_ids():
    def make_single_group_batch(*ids: int) -> TokenBatch:
        codes = np.tile(np.array(ids, np.uint32) * 2, 100_000)
        codes[-1] += 1
        return TokenBatch(codes, np.array([0, len(codes)]))

    links = AlignedTokens(
        make_single_group_batch(1, 2), make_single_group_batch(7)
    ).links()
    assert (links.pairs.tolist(), links.copies.tolist()) == (
        [1 << ID_BITS | 7, 2 << ID_BITS | 7],
        [10**10] * 2,
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 300, 10**6])
def test_agreement_matches_brute_force_for_any_broadcast_limit(
    alignment, broadcast_pairs
):
    assert collect_multiset(
        alignment.agreement(broadcast_pairs), *COUNT_COLUMNS
    ) == Counter(row[:-1] for row in brute_force(ROWS))


def test_groups_and_notation_match_brute_force(alignment):
    expected = [(row.doc_id, reference_alignment_groups(row.text)) for row in ROWS]
    assert collect_multiset(alignment.notation(), "doc_id", "groups") == Counter(
        (doc_id, serialize_groups(groups)) for doc_id, groups in expected
    )
    actual = Counter(
        (doc_id, index, serialize_groups([group]))
        for _, doc_id, index, *group in to_tuples(alignment.groups().toArrow())
    )
    assert actual == Counter(
        (doc_id, index, serialize_groups([group]))
        for doc_id, groups in expected
        for index, group in enumerate(groups)
    )


def test_alignment_query_matches_brute_force(spark, small):
    expected = brute_force(queries.table(spark, small, "documents").collect())
    assert collect_multiset(queries.tokenizer_alignment(spark, small)) == Counter(
        expected
    )


def test_empty_null_and_invalid_utf8_inputs_produce_no_tokens(spark, empty, tmp_path):
    assert (
        Alignment.write(empty, f"{tmp_path}/empty", *TOKENIZER_FILES)
        .agreement()
        .isEmpty()
    )
    # The second row's text is deliberately invalid UTF-8.
    invalid_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, CAST(X'FF' AS string)) AS (doc_id, text)"
    )
    result = Alignment.write(invalid_df, f"{tmp_path}/blank", *TOKENIZER_FILES)
    assert collect_multiset(result.agreement(), *COUNT_COLUMNS) == Counter(
        (doc_id, 0, 0, 0, 0, 0, 0) for doc_id in (1, 2)
    )
    assert (
        collect_multiset(result.notation(), "groups") == {("",): 2}
        and result.groups().isEmpty()
    )
