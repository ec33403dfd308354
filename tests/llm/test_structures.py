"""The data structures that tasks use, against plain Python."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.arrays import split_by_size, split_words
from playtally.llm.bk_tree import BKForest
from playtally.llm.fuse_filter import FuseFilter
from playtally.llm.hmm import HiddenMarkovModel, sequence_indices, batch_sizes_per_step
from playtally.llm.loser_tree import merge_runs
from playtally.llm.perfect_hash import bucket_index, find_pilots, slot_index
from tests.llm.samples import words

property_test_settings = settings(deadline=None, max_examples=60)


def random_keys(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


@property_test_settings
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0aZÉ😀")))
def test_words_are_split_at_ascii_white_space_only(texts):
    found, counts = split_words(pa.array(["left out", *texts], pa.string())[1:])
    assert found.to_pylist() == [word for text in texts for word in words(text)]
    assert counts.tolist() == [len(words(text)) for text in texts]


@property_test_settings
@given(st.lists(st.integers(0, 50)), st.integers(1, 40))
def test_slices_cover_all_rows_within_the_limit(sizes, limit):
    portions = [sizes[rows] for rows in split_by_size(np.array(sizes, int), limit)]
    assert [size for portion in portions for size in portion] == sizes
    assert all(portion and sum(portion[:-1]) <= limit for portion in portions)


@property_test_settings
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 1000, 200_000])
def test_fuse_filter_has_all_members_and_few_others(count):
    keys = random_keys(count)
    built = FuseFilter.build(np.concatenate([keys, keys[:5]]))
    assert built.may_contain(keys).all()
    assert built.may_contain(random_keys(100_000, seed=1)).mean() < 1.25 / 256
    assert 8 * len(built.cells) <= 9.6 * count + 4096


@pytest.mark.parametrize("count", [1, 2, 3, 10, 1000, 100_000])
def test_perfect_hash_fills_every_slot_once(count):
    hashes = random_keys(count)
    fingerprints = random_keys(count, seed=1)
    pilots = find_pilots(hashes, fingerprints)
    assert sorted(
        slot_index(fingerprints, pilots[bucket_index(hashes, count)], count)
    ) == list(range(count))


def test_perfect_hash_refuses_a_repeated_key():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([1, 2, 1]), np.array([7, 8, 7]))


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_bk_trees_find_exactly_the_values_within_the_radius(radius):
    values = np.unique(random_keys(900) & (-(2**63) + 0x10101010F0F))
    trees = np.arange(len(values)) % 3
    found = [
        pair
        for batch in BKForest.grow(trees, values).search(trees, values, radius)
        for pair in zip(*batch)
    ]
    pairs = product(zip(trees.tolist(), values.tolist()), repeat=2)
    near = [
        (a, b)
        for (i, a), (j, b) in pairs
        if i == j and ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert sorted(found) == sorted(near)


def test_forward_and_backward_equal_a_sum_over_all_paths():
    draw = np.random.default_rng(0)
    chain = HiddenMarkovModel(
        draw.dirichlet([1] * 3),
        draw.dirichlet([1] * 3, 3),
        draw.dirichlet([1] * 4, 3).T,
    )
    sequences = [[0, 3, 3, 1, 2], [2, 1, 0], [1, 1, 3], [3]]
    likelihoods = []
    expected = np.zeros((4 + 3 + 1, 3))
    for sequence in sequences:
        counts, total = np.zeros_like(expected), 0
        for path in map(list, product(range(3), repeat=len(sequence))):
            chance = chain.start[path[0]] * chain.transition[path[:-1], path[1:]].prod()
            chance *= chain.emission[sequence, path].prod()
            np.add.at(
                counts,
                ([*sequence, 7, *(4 + state for state in path[:-1])], path + path),
                chance,
            )
            total += chance
        likelihoods.append(total)
        expected += counts / total

    widths = batch_sizes_per_step(np.array([len(sequence) for sequence in sequences]))
    symbols = np.array(
        [
            sequence[step]
            for step in range(5)
            for sequence in sequences
            if step < len(sequence)
        ]
    )
    found = np.bincount(
        sequence_indices(widths), np.log(chain.step_probabilities(symbols, widths))
    )
    assert np.exp(found) == pytest.approx(likelihoods)
    counts, log_likelihood = chain.expected_counts(symbols, widths)
    assert counts == pytest.approx(expected) and log_likelihood == pytest.approx(
        np.log10(likelihoods).sum()
    )
