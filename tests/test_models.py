"""Validate the models against brute-force solutions or held-out outcomes."""

from __future__ import annotations

import tracemalloc
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import prod
from operator import itemgetter

import numpy as np
import pytest

from playtally.events.flatten import ParamKeys, flatten
from playtally.models import answers, baskets, churn, difficulty, queries, segments
from tests.support import (
    DAY,
    assert_tables_equal,
    run_reference_sql,
    event,
    export,
    settings,
)

ANSWER_SCHEMA = (
    "user_pseudo_id string, event_timestamp long, event_bundle_sequence_id long, batch_event_index long,"
    " event_date date, question_address string, tier long, missed boolean"
)


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def area_under_curve(labels, scores) -> float:
    positive_ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (
        (positive_ranks.sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def load_purchases_by_player(data_dir: str) -> dict[str, list[str]]:
    purchases = defaultdict(list)
    for row in sorted(
        run_reference_sql("shop_purchases", data_dir).to_pylist(),
        key=itemgetter("first_bought", "item"),
    ):
        purchases[row["user_pseudo_id"]].append(row["item"])
    return purchases


def exact_difficulties(players, questions, missed) -> dict[str, float]:
    """Return question difficulties fitted jointly with player skills using Newton's method."""
    (question_ids, question_idx), (_, player_idx) = (
        np.unique(ids, return_inverse=True) for ids in (questions, players)
    )
    design = np.hstack(
        [
            np.eye(len(question_ids))[question_idx],
            -np.eye(player_idx.max() + 1)[player_idx],
        ]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        miss_prob = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (miss_prob * (1 - miss_prob))[:, None]) + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (miss_prob - np.asarray(missed)) + weights
        )
    return dict(zip(question_ids, weights))


def test_difficulties_match_exact_solution(spark, medium):
    answers_df = run_reference_sql("question_answers", medium).to_pandas()
    exact = exact_difficulties(
        answers_df.user_pseudo_id, answers_df.question_address, answers_df.missed
    )
    expected = {
        question: [
            *(len(rows), rows.missed.sum(), rows.user_pseudo_id.nunique()),
            *(
                pytest.approx(value, abs=0.003)
                for value in (exact[question], 1 / (1 + np.exp(-exact[question])))
            ),
        ]
        for question, rows in answers_df.groupby("question_address")
    }
    assert {
        question: metrics
        for question, *metrics in queries.question_difficulty(spark, medium).collect()
    } == expected


def test_difficulties_converge_with_skewed_answer_counts(spark):
    rows = (
        [("farm", "a", True)] * 3000
        + [("farm", "b", False)] * 900
        + [("farm", "b", True)] * 100
    )
    rows += (
        [("bot", "c", False)] * 1500
        + [("bot", "c", True)] * 500
        + [("x", "a", False), ("y", "d", True)]
    )
    answers_df = spark.createDataFrame(
        rows, "user_pseudo_id string, question_address string, missed boolean"
    )
    actual = dict(
        difficulty.estimate_question_difficulty(answers_df)
        .select("question_address", "difficulty")
        .collect()
    )
    assert actual == pytest.approx(exact_difficulties(*zip(*rows)), abs=0.003)


def test_frequent_itemsets_match_brute_force(spark, medium):
    transactions = [set(items) for items in load_purchases_by_player(medium).values()]
    item_counts = Counter(item for basket in transactions for item in basket)
    expected, frequent_itemsets = {}, [()]
    while frequent_itemsets:
        candidates = [
            (*items, item)
            for items in frequent_itemsets
            for item in item_counts
            if not items or item > items[-1]
        ]
        counts = {
            items: sum(basket.issuperset(items) for basket in transactions)
            for items in candidates
        }
        frequent_itemsets = [
            items
            for items, count in counts.items()
            if count >= max(3, len(transactions) / 50)
        ]
        for items in frequent_itemsets:
            support = counts[items] / len(transactions)
            baseline = prod(item_counts[item] / len(transactions) for item in items)
            expected[items] = pytest.approx(
                [len(items), counts[items], support, support / baseline]
            )
    assert {
        tuple(items): metrics
        for items, *metrics in queries.purchase_itemsets(spark, medium).collect()
    } == expected


def test_recommendations_beat_popularity_baseline_on_held_out_items(spark, large):
    purchases = load_purchases_by_player(large)
    held_out = {
        player: items.pop() for player, items in purchases.items() if len(items) >= 3
    }
    popular_items = [
        item
        for item, _ in Counter(
            item for items in purchases.values() for item in items
        ).most_common()
    ]
    recommendations = defaultdict(list)
    for row in (
        queries.item_recommendations(spark, large).orderBy("list_position").collect()
    ):
        recommendations[row.user_pseudo_id].append(row)

    assert set(recommendations) == set(purchases)
    for player, rows in recommendations.items():
        assert [row.list_position for row in rows] == [1, 2, 3]
        assert rows[0].score >= rows[1].score >= rows[2].score
        assert (
            len(
                {row.item for row in rows} & set(popular_items) - set(purchases[player])
            )
            == 3
        )
        assert [row.is_held_out for row in rows] == [
            row.item == held_out.get(player) for row in rows
        ]
    baseline_top_k = [
        [item for item in popular_items if item not in purchases[player]][:3]
        for player in held_out
    ]
    baseline_hits = sum(
        item in top_k for item, top_k in zip(held_out.values(), baseline_top_k)
    )
    assert (
        sum(row.is_held_out for rows in recommendations.values() for row in rows)
        > 2 * baseline_hits
    )


def test_held_out_item_absent_from_training_data_is_not_recommended(spark):
    purchases = [("a", "x", 1), ("a", "y", 2), ("a", "z", 2), ("b", "x", 1)]
    purchases_df = spark.createDataFrame(
        purchases, "user_pseudo_id string, item string, first_bought long"
    )
    assert baskets.recommend_items(purchases_df).drop("score").collect() == [
        ("b", 1, "y", False)
    ]


def test_churn_predictions_beat_baselines_on_test_split(spark, large):
    actual = queries.churn_prediction(spark, large).toArrow().to_pandas()
    player_days = run_reference_sql("player_days", large).to_pandas()
    observed = player_days[player_days.first_date <= date(2026, 1, 8)]
    assert set(actual.user_pseudo_id) == set(observed.user_pseudo_id)
    assert set(actual[~actual.churned].user_pseudo_id) == set(
        observed[observed.day_offset.between(1, 7)].user_pseudo_id
    )
    assert (
        (actual.first_date < date(2025, 12, 25)) == (actual.data_split == "train")
    ).all()

    train, test = (actual[actual.data_split == split] for split in ("train", "test"))
    assert log_loss(test.churned, test.churn_probability) < log_loss(
        test.churned, train.churned.mean()
    )
    baseline_auc = area_under_curve(test.churned, -test.first_day_events)
    assert area_under_curve(test.churned, test.churn_probability) >= baseline_auc - 0.02


def test_churn_falls_back_to_smoothed_rate_with_single_class_training_data(spark):
    events = [
        event("e"),
        event("e"),
        event("e", 8 * DAY),
        event("e", 20 * DAY, "b"),
        event("e", 27 * DAY, "b"),
    ]
    actual = churn.predict_churn(
        flatten(export(spark, *events), ParamKeys.of()),
        date(2026, 1, 16),
        date(2025, 12, 25),
    )
    expected = [
        ("a", 2, "train", True, pytest.approx(2 / 3)),
        ("b", 1, "test", False, pytest.approx(2 / 3)),
    ]
    assert sorted(actual.drop("first_date").collect()) == expected


def test_miss_predictions_beat_training_base_rate_on_test_split(spark, large):
    actual = queries.wrong_answer_prediction(spark, large).toArrow()
    reference = run_reference_sql("question_answers", large)
    is_test = np.array(reference["event_date"].to_pylist()) >= date(2026, 1, 1)
    assert_tables_equal(
        actual.drop_columns("miss_probability"),
        reference.filter(is_test).drop_columns("event_date"),
    )

    labels = actual["missed"].to_numpy()
    base_rate = reference["missed"].to_numpy()[~is_test].mean()
    assert log_loss(labels, actual["miss_probability"].to_numpy()) < 0.97 * log_loss(
        labels, base_rate
    )


def test_miss_predictions_do_not_leak_current_or_future_labels(spark):
    rng = np.random.default_rng(2)
    rows = [
        (
            f"p{player}",
            timestamp,
            0,
            index,
            date(2025, 12, 20) + timedelta(timestamp // 2),
            f"q{rng.integers(4)}",
            1,
        )
        for timestamp in range(40)
        for player in range(3)
        for index in range(2)
    ]
    labels = (rng.random(len(rows)) < 0.4).tolist()

    def predictions(flip_from: int):
        history = [
            (*row, missed != (row[1] >= flip_from)) for row, missed in zip(rows, labels)
        ]
        scored_df = answers.predict_wrong_answers(
            spark.createDataFrame(history, ANSWER_SCHEMA), date(2026, 1, 1)
        )
        return sorted(scored_df.where("event_timestamp <= 30").drop("missed").collect())

    assert predictions(flip_from=30) == predictions(flip_from=99)


def test_segments_are_compact_deterministic_and_ordered_by_size(spark, medium):
    result = queries.player_segments(spark, medium).toArrow()
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_tables_equal(queries.player_segments(spark, medium), result)
    actual = result.to_pandas().set_index("user_pseudo_id").sort_index()
    totals = (
        run_reference_sql("users_incremental_merge", medium)
        .to_pandas()
        .set_index("user_pseudo_id")
        .sort_index()
    )
    expected = totals[
        ["total_sessions", "total_questions_answered", "total_ads_watched"]
    ]
    assert (
        actual[["session_count", "questions", "ads"]].to_numpy() == expected.to_numpy()
    ).all()

    features = np.log1p(actual[list(segments.FEATURES)].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(assignments):
        centroids = [
            features[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
        return ((features[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        assignments = np.random.default_rng(seed).integers(5, size=len(features))
        for _ in range(40):
            assignments = compute_squared_distances(assignments).argmin(axis=1)
        return compute_squared_distances(assignments).min(axis=1).sum()

    labels = actual.segment.to_numpy() - 1
    sizes = np.bincount(labels).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    assert compute_squared_distances(labels)[
        np.arange(len(labels)), labels
    ].sum() <= 1.25 * min(map(compute_kmeans_inertia, range(30)))


@pytest.mark.parametrize(
    ("ads", "expected"),
    [
        ([1, 1], [1, 1]),
        ([1, 1, 9], [1, 1, 2]),
        ([1, 2, 3, 4, 399, 400], [1, 1, 2, 3, 4, 5]),
    ],
)
def test_small_inputs_produce_as_many_segments_as_possible(spark, ads, expected):
    events = [
        event("ad_rewarded", player=f"p{player}")
        for player, count in enumerate(ads)
        for _ in range(count)
    ]
    actual = segments.segment_players(
        flatten(export(spark, *events), ParamKeys.of("ga_session_id"))
    )
    assert sorted(row.segment for row in actual.collect()) == expected
