"""Tests for analytics edge cases that rarely occur in the input tables."""

from __future__ import annotations

from datetime import date

import pytest

from playtally.analytics import audience, quality, stability
from playtally.analytics.queries import abnormal_players
from playtally.events.flatten import ParamKeys, flatten
from tests.support import DAY, assert_tables_equal, entry, event, export, values


def flat(spark, events: list[dict], *param_keys: str):
    return flatten(export(spark, *events), ParamKeys.of("ga_session_id", *param_keys))


def test_rolling_actives_include_days_without_events(spark):
    daily_df = audience.rolling_actives(
        flat(spark, [event("e", day * DAY) for day in (0, 7, 40)])
    )
    actual = daily_df.orderBy("event_date").toArrow().to_pydict()
    assert actual["active_7d"] == [1] * 14 + [0] * 26 + [1]
    assert actual["active_30d"] == [1] * 37 + [0] * 3 + [1]
    assert actual["comeback_users"] == [0] * 40 + [1]
    assert actual["stickiness"][36:] == [0, None, None, None, 1]


def test_account_groups_distinguish_player_and_account_ids_and_ignore_empty_accounts(
    spark,
):
    accounts = [
        ("c", "x"),
        ("b", "x"),
        ("b", "a"),
        ("d", "a"),
        ("a", ""),
        ("e", ""),
        (None, "x"),
    ]
    groups_df = audience.account_groups(
        flat(
            spark,
            [
                event("e", 0, player, user_id=account_id)
                for player, account_id in accounts
            ],
        )
    )
    actual = values(
        groups_df,
        "group_id",
        "group_players",
        "group_accounts",
        order=["user_pseudo_id"],
    )
    assert actual == [("a", 1, 0), *[("b", 3, 2)] * 3, ("e", 1, 0)]


def test_failure_streaks_ignore_duplicates_and_end_only_on_successful_load(spark):
    event_names = {"F": "ad_load_failed", "L": "ad_loaded", "m": "menu_opened"}
    events = [
        event(event_names[code], offset) for offset, code in enumerate("FFLFmFFLFFFF")
    ]
    streaks_df = stability.failure_streaks(
        flat(spark, events + events[:2], "ad_network", "ad_error_code")
    )
    assert values(streaks_df, "failure_count", "recovered", order=["streak_no"]) == [
        (3, True),
        (4, False),
    ]


def test_validation_keeps_all_rows_and_records_failed_rules(spark, tmp_path):
    duplicate_params = [
        entry("current_tier", 1),
        entry("current_tier", 5),
        entry(None, 1),
        entry(None, 1),
    ]
    incomplete_event = event("e", -DAY, None, event_params=[])
    events_df = export(
        spark,
        incomplete_event,
        event("e", 1, device={}),
        event("e", 2, event_params=duplicate_params),
    )
    quality.validate(events_df, str(tmp_path), date(2025, 12, 6))
    validated_df = spark.read.parquet(f"{tmp_path}/events")

    assert_tables_equal(validated_df.select(events_df.columns), events_df)
    assert values(validated_df, "verdict", "failed_rules") == [
        (
            "quarantined",
            ["no_player", "no_params", "no_session", "no_device", "before_start"],
        ),
        ("clean", []),
        ("quarantined", ["no_session", "repeated_key", "no_device", "bad_tier"]),
    ]
    with pytest.raises(ValueError, match="required columns: device"):
        quality.validate(events_df.drop("device"), str(tmp_path), date(2025, 12, 6))


def test_arrival_delay_stats_skip_invalid_dates(spark):
    shards = ["events_20251208", "events_20251209", "events_20251301", "events_scratch"]
    events = [event("e", table_id=name) for name in shards] + [
        event("other", event_date="2025126")
    ]
    assert quality.arrival_delay_stats(export(spark, *events)).collect() == [
        (date(2025, 12, 6), 2, 1, 1, 1.0)
    ]


def test_abnormal_players_flags_bots_cheats_and_farms_but_not_client_retries(
    spark, tmp_path
):
    events = [event("question_completed", offset, "bot") for offset in range(9)]
    events += [
        event("start_currencies", offset, "cheat", gold=gold)
        for offset, gold in [(0, 500), (DAY, 90_000)]
    ]
    events += [
        event("start_currencies", offset, "saver", gold=gold)
        for offset, gold in [(0, 500), (DAY, 90_000)]
    ]
    events += [
        event(
            "earn_virtual_currency",
            9,
            "saver",
            currency_name="gold",
            earned_amount=89_500,
        )
    ]
    events += [event("session_start", 60 * i, "farm", i + 1) for i in range(16)]
    events += [event("question_completed", 0, "resender")] * 100
    export(spark, *events).write.parquet(f"{tmp_path}/game_events.parquet")
    scores_df = abnormal_players(spark, str(tmp_path))
    assert dict(
        scores_df.filter("is_abnormal").select("user_pseudo_id", "reasons").collect()
    ) == {
        "bot": "bot_pace",
        "cheat": "impossible_gold",
        "farm": "test_farm",
    }
