"""Tests for Strassen multiplication, top-k heaps and hard negative mining, using synthetic vectors."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from playtally.llm import hard_negatives as mining_module
from playtally.llm.hard_negatives import Mining, mine_hard_negatives
from playtally.llm.score_heaps import TopKHeaps
from playtally.llm.strassen import multiply
from tests.llm.samples import collect_multiset
from tests.support import final_plan, create_df, to_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"
EDGE_CASE_ROWS = [
    (None, [1.0, 1.0], 0),
    (5000, None, 0),
    (5100, [1.0, 1.0], None),
    (5200, [1.0, None], 0),
    (5300, [math.nan, 1.0], 0),
    (5301, [1.0, -math.inf], 1),
    (5400, [], 1),
    (5500, [0.5], 7),
    (-100, [0.25] * 70, 0),
    (2**62, [0.3] * 3, 1),
    *[(5600, [0.5, -0.5, 0.25], 2)] * 3,
    (5700, [0.5] * 40, 0),
    (5700, [0.4] * 40, 1),
]


def brute_force(rows: list[tuple], config: Mining) -> Counter:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    quantized = sorted(
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in valid_rows
    )
    by_id = {vec_id: rest for vec_id, *rest in quantized}
    expected = Counter()
    for anchor_id, (anchor_label, anchor_vector) in (
        (vec_id, row) for vec_id, row in by_id.items() if vec_id % 100 == 0
    ):
        candidates = [
            (vec_id, label, sum(x * y for x, y in zip(anchor_vector, vector)))
            for vec_id, (label, vector) in by_id.items()
        ]
        ranked = sorted(
            (row for row in candidates if row[0] != anchor_id),
            key=lambda row: (-row[2], row[0]),
        )
        for positive_id, _, positive_score in [
            row for row in ranked if row[1] == anchor_label
        ][: config.positives]:
            low, high = (
                config.lowest_percent * positive_score,
                config.highest_percent * positive_score,
            )
            negatives = [
                row
                for row in ranked
                if row[1] != anchor_label and low <= 100 * row[2] <= high
            ]
            for rank, (negative_id, _, negative_score) in enumerate(
                negatives[: config.negatives], start=1
            ):
                expected[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return expected


def run_mining(spark, rows, config=Mining()):
    conflicting_columns = dict.fromkeys(
        "vector row is_anchor windows rank score anchor_block".split(), lit("theirs")
    )
    return mine_hard_negatives(
        create_df(spark, SCHEMA, rows).withColumns(conflicting_columns),
        expr("vec_id % 100 = 0"),
        config,
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 20),
    st.integers(0, 140),
    st.integers(0, 20),
    st.sampled_from([2**8, 2**62]),
)
def test_strassen_matches_matmul_even_with_integer_overflow(
    num_rows, inner_dim, num_cols, max_abs
):
    rng = np.random.default_rng(inner_dim)
    left = rng.integers(-max_abs, max_abs, (num_rows, inner_dim))
    right = rng.integers(-max_abs, max_abs, (inner_dim, num_cols))
    assert np.array_equal(multiply(left, right), left @ right)


@given(st.lists(st.integers(-3, 3), min_size=1, max_size=30), st.randoms())
def test_heap_entries_are_independent_of_insertion_order(scores, rng):
    heaps = TopKHeaps(np.array([-2]), np.array([2]), 3)
    ids = rng.sample(range(len(scores)), len(scores))
    for batch_ids in np.array_split(np.array(ids), 4):
        heaps.offer(
            np.array([0]),
            np.array(scores)[None, batch_ids],
            batch_ids[None] != 5,
            batch_ids,
        )
    expected = sorted(
        (-score, vec_id)
        for vec_id, score in enumerate(scores)
        if abs(score) <= 2 and vec_id != 5
    )[:3]
    assert sorted((-score, vec_id) for _, vec_id, score in heaps.entries()) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1),
        min_size=1,
        max_size=4,
    )
)
def test_heaps_support_overlapping_disjoint_and_empty_score_windows(windows_per_anchor):
    windows = [
        (anchor, *bounds)
        for anchor, anchor_windows in enumerate(windows_per_anchor)
        for bounds in anchor_windows
    ]
    _, low, high = np.array(windows).T
    heaps = TopKHeaps(
        low,
        high,
        2,
        np.array([len(anchor_windows) for anchor_windows in windows_per_anchor]),
    )
    scores = np.random.default_rng(len(windows)).integers(
        -4, 5, (len(windows_per_anchor), 20)
    )
    for ids in np.split(np.arange(20)[::-1], 4):
        heaps.offer(
            np.arange(len(windows_per_anchor)), scores[:, ids], ids[None] != 5, ids
        )
    expected = []
    for window, (anchor, min_score, max_score) in enumerate(windows):
        in_range = [
            (-score, vec_id)
            for vec_id, score in enumerate(scores[anchor])
            if min_score <= score <= max_score and vec_id != 5
        ]
        expected += [
            (window, vec_id, -negated_score)
            for negated_score, vec_id in sorted(in_range)[:2]
        ]
    assert sorted(heaps.entries()) == sorted(expected)


def test_positive_search_multiplies_only_tiles_that_share_a_label(monkeypatch):
    def multiply_spy(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product_sizes.append(len(left) * right.shape[1])
        return multiply(left, right)

    product_sizes, ids = [], np.arange(4096)
    monkeypatch.setattr(mining_module, "multiply", multiply_spy)
    candidates = pa.table(
        {"vec_id": ids, "label": ids % 4, "vector": [[vec_id + 1] for vec_id in ids]}
    )
    anchors = candidates[:1024].append_column(
        "windows", pa.array([[{"low": 0, "high": 2**40}]] * 1024)
    )
    actual = mining_module._search_blocks(
        anchors, candidates, 1, same_label=True
    ).select(["anchor_id", "found_id"])
    assert sorted(to_tuples(actual)) == [
        (anchor_id, 4092 + anchor_id % 4) for anchor_id in range(1024)
    ]
    assert sum(product_sizes) == len(anchors) * len(candidates) // 4


@pytest.mark.parametrize(
    "mining", [Mining(), Mining(4, 2, 3, 50, 90, block_components=2500)]
)
def test_mining_matches_brute_force_with_ties_duplicates_and_edge_cases(spark, mining):
    rng = random.Random(0)
    repeated_vector = [0.3] * 40
    num_rows = 3000 if mining == Mining() else 150
    vec_ids = range(num_rows) if mining == Mining() else range(0, 20 * num_rows, 20)
    rows = [
        (
            vec_id,
            rng.choice(
                [
                    repeated_vector,
                    *([rng.gauss(0.1, 0.4) for _ in repeated_vector] for _ in "ab"),
                ]
            ),
            vec_id % 3,
        )
        for vec_id in vec_ids
    ]
    expected = brute_force([*rows, *EDGE_CASE_ROWS], mining)
    assert (
        len(expected) > 100
        and collect_multiset(run_mining(spark, [*rows, *EDGE_CASE_ROWS], mining))
        == expected
    )


def test_score_bounds_are_inclusive_and_large_scores_are_exact(spark):
    anchor_value = 2**30 + 1
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [
        (0, [float(anchor_value)], 0),
        *(
            (vec_id, [float(score * 2**23)], int(vec_id > 1))
            for vec_id, score in scores.items()
        ),
    ]
    result_df = run_mining(spark, rows, Mining(scale=1))
    score_unit = anchor_value * 2**23
    assert collect_multiset(result_df) == Counter(
        [
            (0, 1, 1, 3, 100 * score_unit, 100 * score_unit),
            (0, 1, 2, 4, 100 * score_unit, 80 * score_unit),
        ]
    )
    assert (
        "Cartesian" not in (plan := final_plan(result_df)) and "NestedLoop" not in plan
    )


def test_mining_returns_no_rows_without_anchors_and_raises_on_overflow(spark):
    assert (
        run_mining(spark, []).isEmpty()
        and run_mining(spark, [(1, [1.0], 0), (2, [1.0], 1)]).isEmpty()
    )
    with pytest.raises(OverflowError):
        run_mining(spark, [(0, [1e9], 0), (1, [1e9], 0)])
