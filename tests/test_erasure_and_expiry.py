from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as parquet
import pytest

from playtally.plans import erasure
from playtally.plans.nightly import NightlyRun
from playtally.sources import files
from playtally.sources.expiry import expire
from playtally.sources.merge_table import MergeTable
from playtally.sources.shard_versions import describe_shard_versions
from playtally.sources.shards import ShardStore
from playtally.sources.versions import VersionHistory
from tests.support import (
    DAY,
    TWO_EVENING_EVENTS,
    SimulatedInterruption,
    event,
    export,
    initial_plan,
    interrupt,
    values,
)

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)
HOUR = timedelta(hours=1)


def parquet_size_bytes(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


def find_tables_containing(text: str, folder: Path) -> set[str]:
    matches = (
        path
        for path in folder.rglob("*.parquet")
        if text in str(parquet.ParquetFile(path).read().to_pylist())
    )
    return {"/".join(path.relative_to(folder).parts[:2]) for path in matches}


def test_players_expire_only_when_last_event_is_removal_past_retention(spark):
    events = [
        event("app_remove", 0, "gone"),
        *(
            event(name, 0, "tied", batch_event_index=index)
            for name, index in [("app_clear_data", 1), ("zoom", None)]
        ),
        *(
            event(name, offset, "back")
            for name, offset in [("app_remove", -1), ("session_start", 0)]
        ),
        event("app_remove", DAY, "exactly thirty days"),
        event("app_remove", 0, None),
    ]
    expired_players = erasure.find_expired_players(
        export(spark, *events), date(2026, 1, 6)
    )
    assert sorted(expired_players.collect()) == [("gone",), ("tied",)]


def test_erasure_resumes_after_interruption_purges_data_and_rejects_late_rows(
    spark, labels, tmp_path, monkeypatch
):
    names = ["session_start", "app_exception", "ad_rewarded", "app_remove"]
    events_to_erase = [
        event(name, 20 * i, "leaver", geo={"country": "Leaveland"})
        for i, name in enumerate(names)
    ]
    events = export(
        spark,
        *TWO_EVENING_EVENTS,
        *events_to_erase,
        event("first_open", -3 * DAY, "leaver"),
        event("e", 5, None),
    )
    run = NightlyRun.under(spark, str(tmp_path), date(2025, 12, 1), date(2026, 1, 16))
    assert (
        run.run(events, events.select("table_id").distinct(), labels)
        .first()
        .total_users
        == 3
    )
    folders_before = run.store.shards().folders

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "remove_if_own", interrupt)
        run.erase_departed(labels)
    assert not run.erase_departed(labels).left
    assert find_tables_containing("leaver", tmp_path) == {
        "store/erased_players"
    } and not find_tables_containing("Leaveland", tmp_path)
    assert run.store.shards().changed_since(folders_before) == {
        "events_20251203",
        "events_20251206",
    }
    assert run.report.read()["kpi_summary"].first().total_users == 2
    assert run.summaries(labels).edition().changes("by_users").before is None

    paths_before = set(tmp_path.rglob("*"))
    assert (
        run.erase_departed(labels) == ([], [])
        and set(tmp_path.rglob("*")) == paths_before
    )
    run.store.append(
        export(spark, event("late", 9, "leaver"), event("late", 9, None)), "late"
    )
    run.store.reload(events, ["events_20251203"])
    assert run.store.read().count() == len(TWO_EVENING_EVENTS) + 2


def test_expiry_reclaims_old_versions_without_breaking_current_reader(spark, tmp_path):
    table = MergeTable(spark, f"{tmp_path}/live/table", "id % 3")
    table.upsert(spark.range(3000).selectExpr("id", "sha1(string(id)) AS text"), ["id"])
    initial_size = parquet_size_bytes(tmp_path)
    for i in range(30):
        table.upsert(
            spark.range(i % 2, i % 2 + 1).selectExpr("id", f"'{i}' AS text"), ["id"]
        )
    current_df = table.read()
    assert (
        expire(spark, str(tmp_path), datetime.now(UTC), HOUR) == ([], [])
        and parquet_size_bytes(tmp_path) > 8 * initial_size
    )
    assert (
        len(expire(spark, str(tmp_path), datetime.now(UTC) + 2 * HOUR, HOUR).removed)
        == 30
    )
    assert (
        parquet_size_bytes(tmp_path) == pytest.approx(initial_size, rel=0.05)
        and current_df.count() == 3000
    )


def test_interrupted_expiry_preserves_retained_versions_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    store = ShardStore(spark, str(tmp_path))
    store.write(export(spark, event("e"), event("e", DAY)), at=NOON)
    for batch_id in (1, 2, 2, 3):
        store.append(
            export(spark, event("late", player=f"p{batch_id}")),
            f"{batch_id}",
            NOON + batch_id * HOUR,
        )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "remove_if_own", interrupt)
        expire(spark, str(tmp_path), NOON + 4 * HOUR, HOUR)
    assert store.history.version(3)["events"].read().count() == 4
    with pytest.raises(LookupError):
        store.history.version(2)

    assert [
        len(expire(spark, str(tmp_path), NOON + 4 * HOUR, HOUR).removed)
        for _ in range(2)
    ] == [2, 0]
    columns = ("status", "rows_stored", "rows_readable")
    assert values(
        describe_shard_versions(store), *columns, order=["source_table", "version_no"]
    ) == [
        ("expired", 1, None),
        ("expired", 2, None),
        ("kept", 3, 3),
        ("current", 4, 4),
        ("current", 1, 1),
    ]


def test_shard_audit_distinguishes_versions_without_per_row_path_regex(spark, tmp_path):
    store = ShardStore(spark, f"{tmp_path}/a store")
    store.write(export(spark, event("e", table_id="a/b")), at=NOON)
    store.append(
        export(spark, event("late", player="b", table_id="a/b")), "late", NOON + HOUR
    )
    assert "regexp" not in initial_plan(describe_shard_versions(store))
    assert values(
        describe_shard_versions(store),
        "rows_readable",
        "players_readable",
        order=["version_no"],
    ) == [(1, 1), (2, 2)]


def test_folders_owned_by_other_processes_are_listed_but_not_removed(
    spark, tmp_path, monkeypatch
):
    history = VersionHistory(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(files, "_own_folders", set())
        old_version = history.latest().publish_next(
            [history.latest()["rows"].with_partition(spark.range(1))]
        )
    old_version.publish_next([old_version["rows"].with_partition(spark.range(2))])
    (unpublished,) = old_version["rows"].with_partition(spark.range(3)).folders.values()
    (tmp_path / "rows" / "notes").mkdir()

    assert expire(spark, str(tmp_path), datetime.now(UTC), HOUR) == ([], [])
    result = expire(spark, str(tmp_path), datetime.now(UTC) + 2 * HOUR, HOUR)
    assert result == (
        [f"{tmp_path}/{unpublished}"],
        [f"{tmp_path}/{folder}" for folder in old_version.folders],
    )
    assert (
        old_version["rows"].read().count() == 1
        and (tmp_path / "rows" / "notes").exists()
    )
    assert not files.remove_if_own(spark, str(tmp_path))


def test_empty_store_has_no_versions_and_nothing_to_expire(spark, tmp_path):
    store = ShardStore(spark, str(tmp_path))
    store.write(export(spark))
    assert (
        expire(spark, str(tmp_path), NOON, HOUR) == ([], [])
        and describe_shard_versions(store).isEmpty()
    )
