from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from playtally.config import Rules
from playtally.dataset import Dataset
from playtally.events.enrich import enrich
from playtally.events.flatten import ParamKeys, flatten
from playtally.events.prelabelled import standardize
from playtally.plans.warehouse import SUMMARY_INPUTS
from playtally.runtime import reliable_checkpoint
from playtally.summaries import (
    charts,
    days,
    incidents,
    kpis,
    players,
    questions,
    retention,
    sessions,
)
from tests.support import (
    DAY,
    TWO_EVENING_EVENTS,
    assert_tables_equal,
    event,
    export,
    micros,
    values,
)

BY_PLAYER = ["user_pseudo_id"]


def prepare_summary_inputs(spark, labels, *events: dict):
    return reliable_checkpoint(
        enrich(flatten(export(spark, *events)), labels).selectExpr(*SUMMARY_INPUTS)
    )


def subset(row, expected: dict) -> dict:
    return {name: row[name] for name in expected}


@pytest.fixture(scope="module")
def evenings(spark, labels):
    return prepare_summary_inputs(spark, labels, *TWO_EVENING_EVENTS)


@pytest.fixture(scope="module")
def shared_id(spark, labels):
    """Events for two players who share a session ID. One watches the tutorial once, the other twice."""
    progress = {
        "character_name": "pip",
        "current_tier": 1,
        "current_qi": 16,
        "device": {"operating_system": "IOS"},
    }
    starts = [event("session_start", 0, player, **progress) for player in "ab"]
    views = [
        event("video_watched", 20, player, tutorial_video="tutorial_video", **progress)
        for player in "abb"
    ]
    return prepare_summary_inputs(spark, labels, *starts, *views)


def test_session_table(evenings):
    (session,) = sessions.session_table(evenings).collect()
    expected = {
        **{
            "session_duration_seconds": 600,
            "passed_10_min": True,
            "character_list": ["T"],
            "average_tier": 2,
        },
        **{
            "average_wrong_answers": 2,
            "ads_watched_count": 1,
            "gold_starting": 2500,
            "gold_delta": -2000,
        },
        **{"is_depted_for_doll": 0, "last_event_name": "Spent Virtual Currency"},
    }
    assert subset(session, expected) == expected


def test_skewed_session_preserves_character_order(
    spark, labels, cutting_small_groups, monkeypatch
):
    monkeypatch.setattr(sessions, "EVENTS_PER_SLICE", 50)
    names = [f"c{i * i % 23}" for i in range(900)]
    events = [
        event("question_started", i, character_name=name, current_tier=1)
        for i, name in enumerate(names)
    ]
    events += [
        event("session_start", -1),
        *(event("ad_rewarded", 400.5) for _ in range(120)),
    ]
    events += [event("e", 0, f"p{i}") for i in range(2000)]
    flat_df = flatten(
        export(spark, *events[::-1]), ParamKeys.of(*sessions.SESSION_PARAMS)
    )
    (session,) = sessions.session_table_from_flat(
        reliable_checkpoint(flat_df), labels
    ).collect()
    assert session.character_list == names
    assert (
        session.customer_character_count,
        session.average_tier,
        session.ads_watched_count,
    ) == (12, 1, 120)


def test_standardize_treats_timestamp_ntz_as_utc(spark):
    events = spark.sql(
        "SELECT TIMESTAMP_NTZ'2025-12-06 20:00:01' AS event_datetime, 'First Open' AS event_name"
    )
    assert values(standardize(events), "event_timestamp", "geo__country") == [
        (micros(1), None)
    ]


def test_playtime_counts_each_session_once_by_default(evenings):
    def get_playtime_minutes(rules: Rules) -> list:
        return values(
            players.player_table(evenings, rules),
            "total_playtime_minutes",
            order=BY_PLAYER,
        )

    assert get_playtime_minutes(Rules()) == [10.25, 0]
    assert get_playtime_minutes(Rules(playtime_per_event=True)) == [80.5, 0]
    assert sessions.most_active_players(evenings).collect() == [("a", 615)]


def test_question_daily_and_error_tables(evenings):
    (question,) = questions.question_table(evenings).collect()
    expected = {
        "question_started": 1,
        "answered_correct": 1,
        "wrong_answer_ratio": 2,
        "ads_watch_ratio": 1,
    }
    assert subset(question, expected) == expected
    count_cols = ("unique_users", "new_users", "unique_sessions", "uninstall_count")
    assert values(
        days.build_daily_table(evenings), *count_cols, order=["event_date"]
    ) == [(2, 1, 2, 1), (1, 0, 1, 0)]
    errors = values(
        incidents.build_error_table(evenings),
        "prev_event_name",
        "prev_event_menu",
        order=BY_PLAYER,
    )
    assert errors == [("Session Started", None), ("Menu Opened", "Shop Menu")]


def test_kpis(evenings):
    expected = {
        **{
            "date_from": "06.12.2025",
            "total_days": 1,
            "total_users": 2,
            "total_sessions": 1,
            "sessions_per_day": 0.5,
        },
        **{
            "average_session_duration": 10,
            "ads_per_user_per_day": 0.25,
            "retention_1_day_pct": 50,
        },
    }
    assert subset(kpis.kpi_row(evenings).first(), expected) == expected


def test_sessions_with_shared_id_are_merged_by_default(shared_id):
    def compute_metrics(rules: Rules) -> tuple:
        day = days.build_daily_table(shared_id, rules).first()
        kpi_row = kpis.kpi_row(shared_id, rules).first()
        row_count = (
            questions.question_table(shared_id, rules)
            .filter("wrong_answer_ratio = 0")
            .count()
        )
        return (
            row_count,
            day.unique_sessions,
            kpi_row.total_sessions,
            day.ios_users,
            kpi_row.tutorial_completion_pct,
        )

    assert compute_metrics(Rules()) == (1, 1, 1, 5, 100)
    strict_rules = Rules(
        separate_shared_session_ids=True,
        count_players_per_system=True,
        tutorial_exactly_once=True,
    )
    assert compute_metrics(strict_rules) == (2, 2, 2, 2, 50)


def test_session_duration_threshold_boundaries(spark, labels):
    durations = {"a": 10, "b": 10.001, "c": 15, "d": 15.001, "e": 599.99, "f": 599.996}
    starts = [event("session_start", 0, player) for player in durations]
    ends = [
        event("screen_view", seconds, player) for player, seconds in durations.items()
    ]
    events = prepare_summary_inputs(spark, labels, *starts, *ends)
    sessions_df = sessions.session_table(events)

    actual = values(
        sessions_df,
        "session_duration_seconds",
        "passed_10_min",
        "character_list",
        order=BY_PLAYER,
    )
    assert actual == [(15, False, None), (599.99, False, None), (600, True, None)]
    assert values(
        charts.duration_histogram(sessions_df), "minute_from", order=["minute_from"]
    ) == [0, 9, 10]
    assert [player for player, _ in sessions.most_active_players(events).collect()] == [
        "f",
        "e",
        "c",
        "d",
        "b",
    ]


def test_debt_flag_requires_spending_doll_price_and_wheel_spins_can_be_negative(
    spark, labels
):
    events = []
    for player, spent in {"a": 1999, "b": 2000}.items():
        events += [
            event("session_start", 0, player, mini_game_ri="spin_skipped"),
            event("question_started", 5, player),
            event(
                "spend_virtual_currency",
                20,
                player,
                currency_name="gold",
                spent_amount=spent,
            ),
        ]
    sessions_df = sessions.session_table(prepare_summary_inputs(spark, labels, *events))
    actual = values(
        sessions_df,
        "is_depted_for_doll",
        "wheel_spins",
        "character_list",
        order=BY_PLAYER,
    )
    assert actual == [(0, -1, []), (1, -1, [])]


def test_retention_and_status_use_calendar_days(spark):
    active_days = {
        "gone": [0, 1, 26],
        "dormant": [0, 7, 33],
        "active": [4, 34],
        "new": [34],
        None: [0],
    }
    events = [
        event("e", day * DAY, player)
        for player, player_days in active_days.items()
        for day in player_days
    ]
    flat_df = flatten(export(spark, *events), ParamKeys.of("ga_session_id"))

    assert sorted(retention.retention_by_horizon(flat_df).collect()) == [
        (1, 1, 4, 25),
        (7, 1, 4, 25),
        (30, 1, 4, 25),
    ]
    statuses = dict(
        retention.build_player_lifecycle(flat_df, date(2026, 1, 15))
        .select("user_pseudo_id", "user_status")
        .collect()
    )
    assert statuses == {
        "gone": "Bırakmış",
        "dormant": "dormant",
        "active": "Aktif",
        "new": "Yeni",
    }


def test_latest_errors_returns_second_of_two_duplicates(spark, labels):
    events = prepare_summary_inputs(
        spark,
        labels,
        event("menu_opened", 0),
        event("app_exception", 1),
        event("app_exception", 1),
    )
    assert (
        incidents.get_latest_errors(events, count=1).first().prev_event_name
        == "App Exception"
    )


def test_renaming_item_in_events_and_vocabulary_preserves_usage_counts(spark, medium):
    dataset = Dataset(spark, medium)
    events = dataset.prelabelled()
    rules = dataset.edition_rules
    renamed_events = events.replace(
        rules.vocabulary.coffee_name, "Chef's Tea", "event_params__spent_to"
    )
    renamed_rules = replace(
        rules, vocabulary=replace(rules.vocabulary, coffee_name="Chef's Tea")
    )

    usage_df = sessions.count_item_usage(events, rules)
    assert usage_df.filter("coffee_used > 0").count() > 0
    assert_tables_equal(
        sessions.count_item_usage(renamed_events, renamed_rules), usage_df
    )
