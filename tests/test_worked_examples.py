"""Test named queries on small inputs against hand-calculated results."""

from __future__ import annotations

import shutil
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as parquet
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from playtally.catalog import discover_queries
from playtally.schema import SHARD_SCHEMA
from tests.support import DAY, EPOCH, HOUR, TWO_EVENING_EVENTS, entry, event

QUERIES = discover_queries()
FIRST, SECOND = (
    {"character_name": "zed", "current_tier": 1, "current_qi": countdown}
    for countdown in (16, 15)
)


def played(
    name: str,
    offset: float,
    player: str | None = "a",
    session: int | None = 1,
    **params: object,
) -> dict:
    """Build a flat event for the renamed edition, `offset` seconds after EPOCH."""
    return {
        "event_datetime": EPOCH + timedelta(seconds=offset),
        "event_name": name,
        "user_pseudo_id": player,
        "app_info__version": params.pop("version", None),
        **{
            f"event_params__{key}": value
            for key, value in {"ga_session_id": session, **params}.items()
        },
    }


RENAMED_EDITION_EVENTS = (
    played("First Open", 0, session=None, pp_accepted="YES", video_start=" true"),
    played(
        "Question Completed",
        1,
        version="1",
        character_name="Zed",
        current_tier=3,
        current_question_index=2,
    ),
    played(
        "Video Watched",
        301,
        version="2",
        character_name="zed",
        tutorial_video="tutorial_video",
        entered="1",
    ),
    played("Question Completed", 400, session=2, tutorial_video="tutorial_video"),
    played("Game Ended", 700, session=2),
    played("App Removed", DAY, session=None),
    played("Screen Viewed", 0, "b", version="1"),
    played("Game Ended", 0, None),
)


@pytest.fixture
def answer(spark, small, tmp_path):
    """Provide a function that runs a query on the given events and returns the selected columns as sorted tuples."""
    for table in ("value_labels", "vocabulary", "column_titles"):
        shutil.copy(f"{small}/{table}.parquet", tmp_path)
    flat_schema = parquet.read_schema(f"{small}/play_events.parquet")
    parquet.write_table(
        pa.Table.from_pylist(list(RENAMED_EDITION_EVENTS), flat_schema),
        tmp_path / "play_events.parquet",
    )

    def run_query(
        query: str, events=(), columns: str = "*", where: str = "TRUE"
    ) -> list[tuple]:
        nested_events = pa.Table.from_pylist(
            list(events), to_arrow_schema(SHARD_SCHEMA)
        )
        parquet.write_table(nested_events, tmp_path / "game_events.parquet")
        rows = (
            QUERIES[query](spark, str(tmp_path))
            .where(where)
            .selectExpr(*columns.split())
            .collect()
        )
        return sorted(
            map(tuple, rows),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_query


def test_ads_forward_fill_question_and_exclude_impressions(answer):
    events = [
        event("question_started", 0, **FIRST),
        event("ad_impression", 1),
        event("ad_loaded", 2, ad_network="n"),
    ]
    events += [event("ad_load_failed", 3, None, ad_error_code=7)]
    columns = "event_name question_address event_params__ad_network event_params__ad_error_code ts_weekday"
    assert answer("by_ads", events, columns) == [
        ("Ad Load Failed", None, "Unknown/Missing", "7", "Cumartesi"),
        ("Ad Loaded", "zed - T: 1 - Q: 1", "n", None, "Cumartesi"),
    ]


def test_onboarding_flags_are_not_trimmed_and_uninstall_is_not_second_day_activity(
    answer,
):
    assert answer("users_meta") == [
        ("a", *(1, 0, 0, 1, 0, 0, 0, 0, 0), *(1, 1, 0, 1, 1, 0, 1, 0), 1, 0, "1"),
        ("b", *[0] * 19, "1"),
    ]


def test_extended_profiles_skip_passive_last_events(answer):
    columns = "total_sessions total_characters_opened start_version version total_playtime_minutes last_event_name"
    assert answer("user_profiles_extended", columns=columns) == [
        (1, 0, "1", "1", 0, None),
        (2, 2, "1", "2", 10, "Game Ended"),
    ]


def test_onboarding_funnel_requires_all_previous_steps(answer):
    assert answer("onboarding_funnel", where="step_no IN (1, 2, 4)") == [
        ("1", 1, "pp_accepted", 2, 1, 1, 0.5, 0.5),
        ("1", 2, "video_start", 2, 0, 0, 0, 0),
        ("1", 4, "entered", 2, 1, 0, None, 0),
    ]


def test_flat_events_are_not_forward_filled_and_have_zero_duration_without_session(
    answer,
):
    columns = "event_time ts_daytime_named session_duration_seconds question_address cumulative_question_index"
    assert answer(
        "flat_event_features",
        columns=columns,
        where="user_pseudo_id = 'a' AND event_time < '20:06'",
    ) == [
        *[("20:00:00.000000", "Akşam", 0, None, None)] * 2,
        ("20:00:01.000000", "Akşam", 300, "Zed - T: 3 - Q: 2", 30),
        ("20:05:01.000000", "Akşam", 300, None, None),
    ]


def test_heatmaps_weight_sessions_equally_and_fill_gaps(answer):
    events = [event("question_started", offset, **FIRST) for offset in (0, 1, 2)]
    events += [
        event("question_completed", 3, answered_wrong=1),
        event("e", 0, session=2, **FIRST),
    ]
    events += [
        event("question_started", 0, session=3, **SECOND | {"character_name": "Zoe"})
    ]
    columns = "row_position column_position character_name mean_ratio"
    assert answer(
        "question_heatmaps", events, columns, "metric = 'wrong_answer_ratio'"
    ) == [
        (1, 1, "zed", 0.1665),
        (1, 2, "zed", 0),
        (2, 1, "Zoe", 0),
        (2, 2, "Zoe", 0),
    ]


def test_newest_users_breaks_ties_by_id_not_time_of_day(answer):
    events = [
        event("e", 0, "a"),
        event("e", HOUR, "b"),
        event("e", DAY, "c"),
        event("e", 9 * DAY, "b"),
    ]
    assert answer("newest_users", events, "list_position user_pseudo_id") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_churn_requires_over_a_week_of_inactivity_and_ignores_passive_events(answer):
    events = [
        event("game_ended", 33 * DAY),
        event("screen_view", 40 * DAY),
        event("game_ended", 34 * DAY, "b"),
    ]
    events += [event("app_remove", 0, "c"), event("game_ended", 0, None)]
    assert answer("churned_user_last_events", events) == [("Game Ended", 1)]


def test_event_can_appear_in_multiple_topic_views(answer):
    events = [
        event("e", 0, **FIRST),
        event("e", 1, currency_name="gold"),
        event("e", 2, None, None, ad_unit_id="u"),
    ]
    assert answer("topic_views", events, "view_name row_count player_count") == [
        ("ads", 1, 0),
        *((name, 2, 1) for name in ("character", "players", "questions", "sessions")),
        ("shop_and_gold", 1, 1),
        ("technical", 3, 1),
    ]


def test_players_view_adds_lifecycle_columns_to_every_event(answer):
    events = [event("first_open", 0), event("e", 40 * DAY), event("e", 0, None)]
    columns = "event_name total_events lifetime_days is_active_yesterday user_status"
    assert answer("players_view_export", events, columns) == [
        ("First Open", 2, 40, True, "Aktif"),
        ("e", 2, 40, True, "Aktif"),
    ]


def test_cohort_retention_includes_inactive_days_up_to_horizon(answer):
    events = [
        event("e", 0),
        event("e", 2 * DAY),
        event("e", 0, "b"),
        event("e", DAY, "c"),
        event("e", 9 * DAY, None),
    ]
    assert answer(
        "cohort_retention", events, "day(cohort_date) day_offset active_users retention"
    ) == [
        *[(6, 0, 2, 1), (6, 1, 0, 0), (6, 2, 1, 0.5)],
        *[(7, 0, 1, 1), (7, 1, 0, 0)],
    ]


def test_survival_treats_active_players_as_censored(answer):
    active_days = {"a": [0], "b": [40], "c": [0, 5], "d": [30, 40]}
    events = [
        event("e", day * DAY, player)
        for player, player_days in active_days.items()
        for day in player_days
    ]
    assert answer("player_survival", events) == [
        (None, 0, 4, 1, 1, 0.75),
        (None, 5, 2, 1, 0, 0.375),
        (None, 10, 1, 0, 1, 0.375),
    ]


def test_acquisition_channels_use_first_non_null_source_and_deduplicate_revenue(answer):
    events = [
        event("e", 0, traffic_source={"medium": "m"}),
        event("e", 1, traffic_source={"source": "s"}),
    ]
    events += [
        event(
            "in_app_purchase",
            DAY,
            event_value_in_usd=2.0,
            traffic_source={"source": "later"},
        )
    ] * 2
    events += [event("e", 7 * DAY, event_value_in_usd=1.0), event("e", 0, "b")]
    assert answer("acquisition_channels", events) == [
        (None, None, None, 1, 0, 0, 0, 0, 0, 0),
        ("s", None, None, 1, 1, 1, 1, 3, 2, 3),
    ]


def test_daily_revenue_includes_anonymous_events_and_excludes_duplicates(answer):
    events = [
        event("in_app_purchase", day * DAY, event_value_in_usd=2.0) for day in (0, 0, 1)
    ]
    events += [
        event("in_app_purchase", DAY, "b"),
        event("ad_impression", 2 * DAY, None, event_value_in_usd=-0.5),
    ]
    assert answer("daily_revenue", events) == [
        (date(2025, 12, 6), 1, 1, 0, 2, 0, 1, 1, 2, 2),
        (date(2025, 12, 7), 2, 2, 0, 2, 0, 2, 1, 1, 4),
        (date(2025, 12, 8), 0, 0, 1, 0, -0.5, 0, 0, None, 3.5),
    ]


def test_cube_distinguishes_null_country_from_total_and_counts_distinct_players(answer):
    events = [
        event("ad_rewarded", 0, geo={"country": "TR"}),
        event("e", 1),
        event("ad_rewarded", 2, None),
    ]
    columns = (
        "grouping_level country event_count player_count session_count ads_per_player"
    )
    assert answer("segment_kpi_cube", events, columns, "grouping_level IN (3, 7)") == [
        (3, None, 2, 1, 1, 1),
        (3, "TR", 1, 1, 1, 1),
        (7, None, 3, 1, 1, 2),
    ]


def test_version_rollback_starts_new_validity_period(answer):
    events = [
        event("e", i, app_info={"version": version})
        for i, version in enumerate(["1", None, "1", "2", "1"])
    ]
    columns = "period_no app_version previous_version second(valid_from) second(valid_to) is_current event_count"
    assert answer("player_version_history", events, columns) == [
        (1, "1", None, 0, 3, False, 2),
        (2, "2", "1", 3, 4, False, 1),
        (3, "1", "2", 4, None, True, 1),
    ]


def test_dropoff_counts_only_inactive_players_at_their_last_question(answer):
    events = [event("question_started", 0, player, **FIRST) for player in "ab"]
    events += [
        event("question_completed", 1),
        event("question_started", 2, **SECOND),
        event("e", 34 * DAY, "b"),
    ]
    events += [event("question_completed", 0, "c", **FIRST)]
    columns = "question_index players_started players_completed players_quit quit_rate"
    assert answer("question_dropoff", events, columns) == [
        (1, 2, 1, 0, 0),
        (2, 1, 0, 1, 1),
    ]


def test_attempt_is_solved_only_by_immediately_following_completion(answer):
    events = [event("question_started", offset, **FIRST) for offset in (0, 5, 5, 20)]
    events += [event("question_started", 50, **SECOND)]
    events += [event("question_completed", offset, **FIRST) for offset in (15, 40, 60)]
    assert answer("question_solve_times", events) == [
        ("zed - T: 1 - Q: 1", 3, 2, 15, 15, 19),
        ("zed - T: 1 - Q: 2", 1, 0, None, None, None),
    ]


def test_restarted_mini_game_counts_as_abandoned(answer):
    steps = [
        "completed",
        "started",
        "started",
        "completed",
        "started",
        "failed",
        "started",
    ]
    events = [
        event(f"mini_game_{step}", i, mini_game_name="g", time_spent=i + 1)
        for i, step in enumerate(steps)
    ]
    assert answer("mini_game_outcomes", events) == [("g", None, 4, 1, 1, 1, 2, 0.25, 5)]


def test_gold_is_reconciled_across_sessions_and_other_currencies_are_ignored(answer):
    events = [
        *TWO_EVENING_EVENTS,
        event("start_currencies", 400),
        event("start_currencies", DAY, session=9, gold=600),
    ]
    events += [
        event("earn_virtual_currency", 5, currency_name="gold", earned_amount=30)
    ] * 2
    events += [
        event("earn_virtual_currency", 6, currency_name="energy", earned_amount=70)
    ]
    columns = (
        "report_no previous_gold gold_gained gold_spent unexplained_gold is_consistent"
    )
    assert answer("gold_reconciliation", events, columns) == [
        (2, 2500, 30, 2000, 70, False)
    ]


def test_economy_flow_shares_use_weeks_starting_on_monday(answer):
    spends = [(0, "key", 10), (DAY, "pipdoll", 30), (2 * DAY, "key", None)]
    events = [
        event("spend_virtual_currency", offset, spent_to=item, spent_amount=amount)
        for offset, item, amount in spends
    ]
    assert answer(
        "economy_flows",
        events,
        "day(week_start) channel total_amount week_share amount_to_date",
    ) == [
        (1, "Doll", 30, 0.75, 30),
        (1, "Key", 10, 0.25, 10),
        (8, "Key", 0, None, 10),
    ]


def test_ad_funnel_completion_requires_display(answer):
    requests = {
        "1": ["load_failed", "loaded", "displayed", "displayed"],
        "2": ["rewarded"],
        None: ["loaded"],
    }
    events = [
        event(f"ad_{step}", i, ad_id=ad_id)
        for ad_id, steps in requests.items()
        for i, step in enumerate(steps)
    ]
    assert answer("ad_funnel", events) == [
        ("Unknown/Missing", "Unknown/Missing", 2, 1, 1, 1, 0, 1, 0.5, 0)
    ]


def test_session_is_attributed_to_first_version_and_device(answer):
    events = [
        event(
            "e",
            session=n,
            app_info={"version": "1"},
            device={"mobile_model_name": f"m{n}"},
        )
        for n in (1, 2)
    ]
    events += [event("app_exception", 1, app_info={"version": "2"}, fatal="TRUE")] * 2
    events += [
        event("app_exception", 2, fatal="no"),
        event("app_exception", 3, session=None),
    ]
    assert answer("release_stability", events) == [
        ("1", "m1", 1, 1, 2, 1, 1, 1, 0, 0.5),
        ("1", "m2", 1, 1, 0, 0, 0, 0, 1, 0.5),
    ]


def test_error_spike_requires_five_errors_and_prior_week_baseline(answer):
    events = [event("e", offset) for offset in range(3)] + [event("app_exception", 3)]
    events += [
        event("app_exception", day * DAY + offset)
        for day in (7, 15)
        for offset in range(5)
    ]
    columns = "day(event_date) error_count baseline_events baseline_errors rate_ratio is_spike"
    assert answer("error_spikes", events, columns, "error_name = 'app_exception'") == [
        (6, 1, 0, 0, None, False),
        (13, 5, 4, 1, 4, True),
        (21, 5, 0, 0, None, False),
    ]


def test_param_key_census_counts_entries_value_types_and_case_collisions(answer):
    entries = [
        entry("a.b", 0),
        entry("a.b", None),
        entry("A.b", {"string_value": "", "double_value": 1.0}),
    ]
    assert [
        row[1:10] + row[12:]
        for row in answer("param_key_census", [event("e", event_params=entries)])
    ] == [
        ("A.b", "event_params__A__b", 1, 1, 1, 0, 0, 1, 0, True),
        ("a.b", "event_params__a__b", 2, 1, 0, 1, 0, 0, 1, True),
    ]


def test_label_coverage_is_case_sensitive(answer):
    events = [
        event("e", 0, currency_name="gold"),
        event("e", 1, None, currency_name="GOLD"),
    ]
    assert answer("label_coverage", events, where="field_name = 'currency_name'") == [
        ("currency_name", "GOLD", None, 1, 0, "unmapped"),
        ("currency_name", "energy", "Energy", 0, 0, "unused"),
        ("currency_name", "gold", "Gold", 1, 1, "mapped"),
    ]


def test_required_labels_are_all_listed_even_if_unseen(answer):
    actual = answer(
        "required_labels_check",
        [event("e", 0, None, spent_to="big_potion", currency_name="Gold")],
    )
    assert len(actual) == 32
    assert [row for row in actual if row[-1] != "unseen"] == [
        ("currency_name", "Gold", ["gold"], 1, "ok"),
        ("shop_consumable_item", "Potion", ["potion"], 1, "ok"),
    ]
