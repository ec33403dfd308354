"""Check incrementally refreshed summaries against the reference SQL run over all events stored at each refresh."""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as parquet
import pytest

from playtally.config import Rules
from playtally.plans import report as report_module
from playtally.plans import warehouse
from playtally.plans.editions import (
    LABEL_CHECK,
    TABLES,
    SummarySnapshot,
    select_static_columns,
)
from playtally.plans.nightly import open_summary_tables
from playtally.plans.report import PAGE_BY_DATASET, Report
from playtally.plans.summary_tables import SESSION_PARTS, SummaryTables
from playtally.runtime import map_concurrently
from playtally.sources.expiry import expire
from playtally.sources.shards import ShardStore
from playtally.sources.versions import Snapshot
from playtally.summaries import kpis, required_labels, tallies
from tests.support import (
    DAY,
    SimulatedInterruption,
    assert_tables_equal,
    run_reference_sql,
    event,
    export,
    interrupt,
    micros,
    to_tuples,
)

TODAY = date(2026, 1, 16)
QUESTION_PARAMS = {"character_name": "pip", "current_tier": 1, "current_qi": 9}
PARTITIONED_TABLES = (
    "by_sessions",
    "by_questions",
    "by_ads",
    "technical_events",
    SESSION_PARTS,
)


def visit(player: str | None, day: int, country: str = "TR", **columns) -> list[dict]:
    """Build a 40-second session. Its ID is its start time in epoch seconds, so same-day sessions share an ID."""
    steps = [
        ("session_start", {}),
        ("question_started", QUESTION_PARAMS),
        ("ad_rewarded", {"ad_network": "TapHarbor"}),
        ("ad_load_failed", {"ad_network": "tapHarbor"}),
        (
            "question_completed",
            {"answered_wrong": 2, "tutorial_video": "tutorial_video"},
        ),
    ]
    columns |= {"geo": {"country": country}, "device": {"operating_system": "IOS"}}
    session_id = micros(day * DAY) // 10**6
    return [
        event(name, day * DAY + 10 * i, player, session_id, **params, **columns)
        for i, (name, params) in enumerate(steps)
    ]


# Day 0 is December 6. Day -20 holds historical data that later refreshes must not read.
HISTORICAL_EVENTS = [*visit("old", -20), *visit("ann", -20, "DE")]
# No player affected by a deletion has events on this day.
UNAFFECTED_DAY = -30
FIRST_EVENT = event(
    "first_open",
    -21 * DAY,
    "ann",
    None,
    geo={"country": "FR"},
    character_name="t",
    table_id="extra",
)
INITIAL_EVENTS = [
    *HISTORICAL_EVENTS,
    *visit("old", UNAFFECTED_DAY),
    FIRST_EVENT,
    *visit("ann", 0),
    *visit("bob", 0),
    *visit(None, 0),
    *visit("cem", 0)[1:],
    *visit("cem", 0, table_id="extra")[:1],
    *visit("dot", 2, table_id="extra"),
]
NEW_SHARD_EVENTS = [
    *visit("ann", 0, table_id="new")[2:3] * 2,
    *visit("bob", -7, "NL", table_id="new"),
    *visit("eve", 1, table_id="new"),
    event("ad_loaded", DAY, "eve", None, ad_network="Kite Media", table_id="new"),
]


def folders(table: Snapshot, partitions: Iterable[object]) -> list[Path]:
    return [
        Path(table.root, folder) for folder in table.only(partitions).folders.values()
    ]


def epoch_day(day: int) -> int:
    return micros(day * DAY) // (DAY * 10**6)


def historical_partition_dirs(
    summaries: SummaryTables, table_names: Iterable[str]
) -> list[Path]:
    """Return the day -20 partition directories of the shard store, enriched events, indexes and given tables."""
    day = epoch_day(-20)
    shard = HISTORICAL_EVENTS[0]["table_id"]
    enriched_version = summaries.enriched.history.latest()
    summary_version = summaries.history.latest()
    snapshots = [
        summaries.enriched.store.shards(),
        *(summary_version[name] for name in table_names),
    ]
    snapshots += [
        enriched_version[name]
        for name in ("events", "index_by_shard", "index_by_session")
    ]
    partition_dirs = [
        folder
        for table in snapshots
        for folder in folders(table, [day, day % 1024, shard])
    ]
    assert len(partition_dirs) == len(snapshots)
    return partition_dirs


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in these directories so that any job reading them fails."""
    contents = {
        file: file.read_bytes() for folder in paths for file in folder.glob("*.parquet")
    }
    for file, content in contents.items():
        file.write_bytes(b"x" * len(content))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


@pytest.fixture(scope="module")
def nights(
    spark, labels, small, tmp_path_factory
) -> tuple[SummaryTables, Report, dict[int, str]]:
    """Build three summary versions and save the input events of each to a directory.

    The second refresh adds a shard and is interrupted once. The third removes a shard, deleting a player's first
    event, an entire player, a day and a session start. Publishing a report must never read the player table.
    """
    root = tmp_path_factory.mktemp("nights")
    store = ShardStore(spark, f"{root}/store")
    report = Report(spark, f"{root}/report")
    input_dirs = {}
    summaries = open_summary_tables(store, f"{root}/tables", labels)

    def refresh_and_publish(version: int, unreadable_dirs: list[Path]) -> None:
        with unreadable(unreadable_dirs):
            assert summaries.refresh() == version
        players = summaries.history.latest()["by_users"]
        with unreadable(folders(players, players.folders)):
            assert report.publish(summaries.edition(), TODAY)
        input_dirs[version] = str(input_dir := tmp_path_factory.mktemp("held"))
        parquet.write_table(
            store.shards().read().toArrow(), input_dir / "game_events.parquet"
        )
        shutil.copy(f"{small}/value_labels.parquet", input_dir)

    store.write(export(spark, *INITIAL_EVENTS))
    refresh_and_publish(1, [])

    store.write(export(spark, *NEW_SHARD_EVENTS))
    with unreadable(
        historical_dirs := historical_partition_dirs(summaries, PARTITIONED_TABLES)
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(tallies, "kpi_row", interrupt)
        with pytest.raises(SimulatedInterruption):
            summaries.refresh()
    assert summaries.edition().number == 1
    refresh_and_publish(2, historical_dirs)

    store.reload(export(spark, *visit("dot", 2, table_id="extra")), ["extra"])
    with unreadable(
        historical_dirs := historical_partition_dirs(summaries, PARTITIONED_TABLES[:-1])
    ):
        summaries.enriched.refresh()
    store.withdraw(["extra"])
    (unaffected_dir,) = folders(
        summaries.history.latest()[SESSION_PARTS], [epoch_day(UNAFFECTED_DAY) % 1024]
    )
    refresh_and_publish(3, [*historical_dirs, unaffected_dir])
    return summaries, report, input_dirs


@pytest.mark.parametrize("number", [1, 2, 3])
def test_each_version_matches_full_rebuild(spark, nights, number):
    summaries, _, input_dirs = nights
    version = summaries.history.version(number)
    for name, actual in zip(
        TABLES,
        map_concurrently(
            spark, lambda name: select_static_columns(version[name]).toArrow(), TABLES
        ),
    ):
        assert_tables_equal(actual, run_reference_sql(name, input_dirs[number]))


def test_replaying_change_feeds_reproduces_tables(spark, nights):
    def assert_replay_matches_table(name: str) -> None:
        replayed_df = None
        for snapshot in SummarySnapshot.after(spark, nights[0].history.folder):
            replayed_df = snapshot.changes(name).applied_to(replayed_df)
        assert_tables_equal(replayed_df, select_static_columns(snapshot.version[name]))

    map_concurrently(spark, assert_replay_matches_table, TABLES)


def test_change_feed_contains_only_changed_rows(nights):
    def get_changes(version: int, name: str, *columns: str) -> list[list[tuple]]:
        changes = SummarySnapshot(nights[0].history.version(version)).changes(name)
        return [sorted(to_tuples(df.select(*columns).toArrow())) for df in changes]

    assert get_changes(2, "by_sessions", "user_pseudo_id", "ads_watched_count") == [
        [("ann", 1)],
        [("ann", 3), ("bob", 1), ("eve", 1)],
    ]
    assert get_changes(2, "by_questions", "question_started", "ads_watched") == [
        [(4, 3)],
        [(1, 1), (1, 1), (4, 5)],
    ]
    assert get_changes(2, "kpi_summary", "retention_7_day_pct") == [
        [(0.0,)],
        [(16.67,)],
    ]
    assert get_changes(3, "by_sessions", "user_pseudo_id") == [[("cem",), ("dot",)], []]
    assert get_changes(
        3, "by_users", "user_pseudo_id", "country", "total_characters_opened"
    ) == [
        [("ann", "FR", 2), ("cem", "TR", 1), ("dot", "TR", 1)],
        [("ann", "DE", 1), ("cem", "TR", 1)],
    ]


def test_unchanged_partitions_and_players_are_not_rewritten(nights):
    summaries, report, _ = nights
    first = summaries.history.version(1)
    last = summaries.history.latest()
    assert all(
        len(first[name].folders.items() & last[name].folders.items()) == 2
        for name in PARTITIONED_TABLES
    )
    assert [
        parquet.read_table(folder).num_rows
        for folder in folders(last["by_users"], [1, 2, 3])
    ] == [5, 3, 3]
    assert (
        len({path.split("/")[-3] for path in report.read()["by_ads"].inputFiles()}) == 3
    )
    assert summaries.refresh() is None and not report.publish(
        summaries.edition(), TODAY
    )


def test_ad_columns_are_stored_under_their_exact_names(spark, nights):
    snapshot = nights[0].edition()
    ad_cols = ["nwk_Kite Media", "nwk_TapHarbor", "nwk_tapHarbor"]
    stored = parquet.read_table(*folders(snapshot.version["by_date"], ["all"]))
    assert {
        name: sum(stored[name].to_pylist()) for name in stored.column_names[-3:]
    } == dict(zip(ad_cols, [1, 11, 9]))
    assert_tables_equal(snapshot.table("by_date"), stored)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_label_check_matches_full_rebuild(nights, labels):
    summaries = nights[0]
    assert_tables_equal(
        summaries.edition().table(LABEL_CHECK),
        required_labels.label_check(summaries.enriched.read(), labels),
    )


def test_failed_publish_leaves_previous_report_intact(nights, monkeypatch):
    summaries, report, input_dirs = nights
    monkeypatch.setattr(report_module.questions, "heatmaps_from", interrupt)
    with pytest.raises(SimulatedInterruption):
        report.publish(SummarySnapshot(summaries.history.version(1)), TODAY)
    datasets = report.read()
    for name in PAGE_BY_DATASET:
        assert_tables_equal(datasets[name], run_reference_sql(name, input_dirs[3]))


def test_refresh_with_custom_rules_split_groups_and_expired_events(
    spark, labels, tmp_path, cutting_small_groups
):
    def assert_equals_rebuild() -> None:
        builders = {**warehouse.SUMMARY_TABLES, "kpi_summary": kpis.kpi_row}
        events = summaries.enriched.read()
        snapshot = summaries.edition()
        map_concurrently(
            spark,
            lambda name: assert_tables_equal(
                snapshot.table(name), builders[name](events, rules)
            ),
            TABLES,
        )

    flags = [
        "playtime_per_event",
        "separate_shared_session_ids",
        "count_players_per_system",
        "tutorial_exactly_once",
    ]
    rules = Rules(**dict.fromkeys(flags, True))
    store = ShardStore(spark, f"{tmp_path}/store")
    summaries = open_summary_tables(store, f"{tmp_path}/tables", labels, rules=rules)
    for events in (INITIAL_EVENTS, NEW_SHARD_EVENTS * 3):
        store.write(export(spark, *events))
        summaries.refresh()
    assert_equals_rebuild()

    store.withdraw(["extra"])
    summaries.enriched.refresh()
    assert not expire(spark, str(tmp_path), datetime.now(UTC), timedelta(0)).left
    summaries.refresh()
    assert_equals_rebuild()
    assert [df.count() for df in summaries.edition().changes("by_users")] == [3, 2]
