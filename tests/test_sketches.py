"""Compare sketch estimates with exact results on the test datasets and on inputs large enough to force approximation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from playtally.analytics import queries, sketches
from tests.support import run_reference_sql, to_tuples


def near(exact: int, scale: int | None = None):
    return pytest.approx(exact, abs=max(2, 0.05 * (scale or exact)))


def test_active_players_are_close_to_exact_counts(spark, medium):
    exact = to_tuples(run_reference_sql("exact_active_users", medium))
    expected = {
        (country, day): (events, *map(near, active))
        for country, day, events, *active in exact
    }
    assert {
        row[:2]: row[2:] for row in queries.approx_active_users(spark, medium).collect()
    } == expected


def test_player_sketches_stay_small_and_merge_at_high_cardinality(spark):
    events = spark.range(400_000).selectExpr(
        "CAST(id % 300000 AS STRING) AS user_pseudo_id",
        "CAST(NULL AS STRING) AS geo__country",
        "date_add(DATE'2025-12-01', CAST(id DIV 100000 * 6 AS INT)) AS event_date",
    )
    daily_sketches = sketches.daily_player_sketches(events)
    assert daily_sketches.selectExpr("max(length(players))").first()[0] < 20_000
    latest_row = (
        sketches.estimate_active_players(daily_sketches)
        .orderBy("event_date")
        .collect()[-1]
    )
    assert latest_row[2:] == (100_000, near(100_000), near(200_000), near(300_000))


def test_quantiles_are_within_rank_error_tolerance(spark, medium):
    groups = defaultdict(list)
    for measure, platform, seconds in to_tuples(
        run_reference_sql("ordered_durations", medium)
    ):
        groups[measure, platform].append(seconds)

    actual = queries.approx_duration_quantiles(spark, medium).collect()
    assert {row[:3] for row in actual} == {
        (*group, percentile) for group in groups for percentile in (50, 90, 99)
    }
    for measure, platform, percentile, count, seconds in actual:
        ordered = groups[measure, platform]
        target_rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert count == len(ordered) and seconds in ordered
        assert (
            bisect_left(ordered, seconds) + 1 - tolerance
            <= target_rank
            <= bisect_right(ordered, seconds) + tolerance
        )


def test_heavy_hitters_match_players_above_one_percent_of_events(spark, medium):
    expected = sorted(to_tuples(run_reference_sql("exact_heavy_players", medium)))
    assert sorted(queries.approx_heavy_players(spark, medium).collect()) == expected


@pytest.mark.parametrize("place", ["id % 99 = 0", "id < 304", "id >= 30000 - 304"])
def test_heavy_hitter_near_threshold_is_detected_regardless_of_row_distribution(
    spark, place
):
    events = spark.range(0, 30_000, 1, 16).selectExpr(
        f"IF({place}, 'farm', CAST(id AS STRING)) AS user_pseudo_id"
    )
    assert sketches.find_heavy_hitters(events).collect() == [("farm", 304, 30_000)]


def test_overlaps_are_close_to_exact_counts(spark, medium):
    audiences = {
        name: set(players)
        for name, players in to_tuples(run_reference_sql("character_audiences", medium))
    }
    expected = [
        (
            first,
            second,
            near(len(a)),
            near(len(b)),
            near(len(a | b)),
            near(len(a & b), len(a | b)),
        )
        for (first, a), (second, b) in combinations(sorted(audiences.items()), 2)
    ]
    assert sorted(queries.approx_audience_overlap(spark, medium).collect()) == expected


def test_overlap_of_large_audiences(spark):
    events = spark.range(200_000).selectExpr(
        "CAST(id % 160000 AS STRING) AS user_pseudo_id",
        "IF(id < 100000, 'A', 'B') AS event_params__character_name",
        "'question_started' AS raw_event_name",
    )
    expected = (
        "A",
        "B",
        near(100_000),
        near(100_000),
        near(160_000),
        near(40_000, 160_000),
    )
    assert sketches.audience_overlap(events).collect() == [expected]
