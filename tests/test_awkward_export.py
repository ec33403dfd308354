"""Tests comparing named queries with their reference SQL on a synthetic export full of edge cases.

The export has few players and sessions, with events clustered around thresholds and day boundaries, so ties,
duplicates, nulls and malformed values occur in combinations that are rare in real tables.
"""

from __future__ import annotations

import random
import shutil
from dataclasses import replace

import pyarrow.parquet as parquet
import pytest

from playtally.catalog import discover_queries
from playtally.plans import summary_tables
from playtally.plans.editions import TABLES, select_static_columns
from playtally.plans.nightly import open_summary_tables
from playtally.schema import EVENT_KEY
from playtally.sources.shards import ShardStore
from tests.support import (
    DAY,
    HOUR,
    assert_tables_equal,
    run_reference_sql,
    entry,
    event,
    export,
)

EVENT_NAMES = [
    *(
        "session_start",
        "start_currencies",
        "first_open",
        "menu_opened",
        "screen_view",
        "in_app_purchase",
    ),
    *("question_started", "question_completed", "ad_load_failed") * 4,
    *(
        "mini_game_started",
        "mini_game_started",
        "mini_game_completed",
        "mini_game_failed",
    ),
    *(
        "earn_virtual_currency",
        "spend_virtual_currency",
        "ad_loaded",
        "ad_displayed",
        "ad_rewarded",
    ),
    *(
        "app_exception",
        "app_remove",
        "app_update",
        "Question Completed",
        "Ad Rewarded",
        "App Removed",
    ),
]
PARAMS = {
    "character_name": ["t", "T", "quill", "oldquill", "", "😀", "￿"],
    "current_tier": [1, "2.0", 2.5, 5, 0, "bonus"],
    "current_qi": [1, 2, 0, -3],
    "answered_wrong": [0, 1, 2, -1],
    "menu_name": ["scroll_menu", "Scroll Menu"],
    "mini_game_name": ["maze_mini_game", "Hand Maze", "other"],
    "mini_game_ri": [
        "daily_spin",
        "spin_skipped",
        "maze_hand_ManHandOne_maze_level_",
        "buff__",
        "earned_buff",
    ],
    "time_spent": [0.0, "1.5"],
    "currency_name": ["gold", "Gold", "GOLD"],
    "gold": [0.0, 100, "n/a"],
    "earned_amount": [0.25, 50, -50],
    "spent_amount": [0.5, 2000],
    "spent_to": [
        "doll",
        "big_potion",
        "coffee_item",
        "key",
        "Consumable Item",
        "Board Item",
    ],
    "where_its_spent": ["shop", "board"],
    "ad_id": ["1", 1, "2"],
    "ad_network": ["net", "Net", "Unknown/Missing"],
    "ad_error_code": [3, 0],
    "fatal": ["TRUE", 1, "no"],
    "tutorial_video": ["tutorial_video"],
}


def random_edge_case_event(rng: random.Random) -> dict:
    choice = rng.choice
    day = choice([-17, 0, 1, 7, 8, 30, 32, 33])
    offset = (
        day * DAY
        + 4 * HOUR
        + choice([-1800, -15, -0.000001, 0, 0.0005, 10, 15, 120, 600, 1800.000001])
    )
    session_id = choice([day + 100, day + 100, day + 200, -5, None])
    params = [
        entry(key, choice(options))
        for key, options in [*PARAMS.items()] * 2
        if rng.random() < 0.3
    ]
    return event(
        choice(EVENT_NAMES),
        offset,
        choice(["farm", "farm", "", None, f"{day}", f"p{rng.randrange(40)}"]),
        event_params=choice(
            [[entry("ga_session_id", session_id), *params]] * 20 + [[], None]
        ),
        event_bundle_sequence_id=choice([None, 1, 2]),
        batch_event_index=choice([None, 0, 1]),
        event_value_in_usd=choice([None, None, 0.99]),
        user_id=choice([None] * 20 + ["", "farm", f"account{rng.randrange(30)}"]),
        platform=choice([None, "IOS", "ANDROID"]),
        device=choice(
            [None, {}, {"operating_system": "IOS", "time_zone_offset_seconds": -34_200}]
        ),
        geo=choice([None, {"country": "TR"}, {"country": ""}]),
        app_info=choice([None, {"version": "1"}, {"version": "2"}]),
        traffic_source=choice([None, {"medium": "cpc"}, {"source": "store"}]),
    )


@pytest.fixture(scope="module")
def awkward(spark, small, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    rng = random.Random(11)
    generated_events = (random_edge_case_event(rng) for _ in range(2500))
    events = list(
        {
            tuple(record[name] for name in EVENT_KEY): record
            for record in generated_events
        }.values()
    )
    events += rng.choices(events, k=500)
    parquet.write_table(
        export(spark, *events).toArrow(), data_dir / "game_events.parquet"
    )
    shutil.copy(f"{small}/value_labels.parquet", data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        *(
            "enrich_events",
            "invalid_tier_rows",
            "by_sessions",
            "by_users",
            "by_questions",
            "by_ads",
            "kpi_summary",
        ),
        *(
            "latest_technical_events",
            "most_active_users",
            "question_heatmaps",
            "daily_series",
            "player_lifecycle",
        ),
        *(
            "churned_user_last_events",
            "cohort_retention",
            "rolling_active_users",
            "player_survival",
        ),
        *(
            "acquisition_channels",
            "segment_kpi_cube",
            "player_version_history",
            "identity_groups",
        ),
        *(
            "economy_flows",
            "ad_funnel",
            "ad_failure_streaks",
            "release_stability",
            "error_spikes",
        ),
        *("export_validation", "param_key_census", "label_coverage"),
        *("stream_player_milestones", "stream_ad_reward_match"),
    ],
)
def test_query_matches_reference_sql(spark, awkward, query):
    expected = run_reference_sql(query, awkward)
    assert expected.num_rows > 0
    assert_tables_equal(discover_queries()[query](spark, awkward), expected)


def test_summaries_match_reference_sql_after_random_shard_changes(
    spark, awkward, labels, tmp_path, monkeypatch
):
    for name in ("PLAYER_PIECES", "_CHARACTER_PIECES"):
        monkeypatch.setattr(
            summary_tables,
            name,
            replace(getattr(summary_tables, name), per_generation=2),
        )
    rng = random.Random(5)
    events = parquet.read_table(f"{awkward}/game_events.parquet").to_pylist()
    store = ShardStore(spark, f"{tmp_path}/store")
    summaries = open_summary_tables(store, f"{tmp_path}/tables", labels)
    for upserted_shards, deleted_shards, num_rows in [
        ("abc", "", 300),
        ("d", "", 150),
        ("be", "c", 100),
        ("a", "e", 40),
    ]:
        sampled_events = [
            {**record, "table_id": rng.choice(upserted_shards)}
            for record in rng.choices(events, k=num_rows)
        ]
        store.write(export(spark, *sampled_events), replacing=deleted_shards)
        summaries.refresh()

    parquet.write_table(
        store.shards().read().toArrow(), tmp_path / "game_events.parquet"
    )
    shutil.copy(f"{awkward}/value_labels.parquet", tmp_path)
    for name in TABLES:
        assert_tables_equal(
            select_static_columns(summaries.edition().version[name]),
            run_reference_sql(name, str(tmp_path)),
        )
