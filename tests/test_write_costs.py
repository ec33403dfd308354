"""Tests for the disk and memory overhead of writing events."""

from __future__ import annotations

from datetime import date

import pytest

from playtally.analytics import quality
from playtally.runtime import TUNING_SETTINGS
from playtally.sources import files
from playtally.sources.shards import ShardStore
from playtally.streaming.ingest import ShardIngest
from tests.support import (
    DAY,
    assert_tables_equal,
    event,
    export,
    recorded_tasks,
    settings,
    values,
)

START_DATE = date(2025, 12, 6)
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def mixed(spark, tmp_path):
    """A single file with interleaved rows from three shards."""
    rows = (
        event("e", i % 3 * DAY + i, device={} if i % 2 else None) for i in range(60)
    )
    return files.store(export(spark, *rows).coalesce(1), f"{tmp_path}/landing")


def assert_no_sort_on_write(tasks: list[dict]) -> None:
    """Assert that the write tasks used no execution memory, which they would only need for a sort."""
    assert {
        task["Peak Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"] > 5
    } == {0}


def test_ingest_does_not_sort_or_modify_session_config(spark, mixed, tmp_path):
    store = ShardStore(spark, f"{tmp_path}/store")
    original_conf = spark.conf.getAll
    with recorded_tasks(spark, tmp_path) as tasks:
        store.ingest(mixed, mixed.select("table_id"), START_DATE)
    assert_no_sort_on_write(tasks)
    assert_tables_equal(store.read().select(mixed.columns), mixed)
    assert len(store.read().inputFiles()) == 3 and spark.conf.getAll == original_conf


def test_write_handles_more_shards_than_concurrent_writers(spark, mixed, tmp_path):
    store = ShardStore(spark, f"{tmp_path}/store")
    with settings(spark, {MAX_WRITERS_CONF: "2"}):
        assert (
            files.with_concurrent_writers(mixed).sparkSession.conf.get(MAX_WRITERS_CONF)
            == "2"
        )
        store.write(mixed)
    assert_tables_equal(store.read().select(mixed.columns), mixed)


def test_validation_does_not_sort_by_verdict(spark, mixed, tmp_path):
    with recorded_tasks(spark, tmp_path) as tasks:
        quality.validate(mixed, str(tmp_path), START_DATE)
    assert_no_sort_on_write(tasks)
    verdict_counts = spark.read.parquet(f"{tmp_path}/events").groupBy("verdict").count()
    assert dict(verdict_counts.collect()) == {"clean": 30, "quarantined": 30}


def test_streaming_ingest_does_not_sort_by_shard(spark, mixed, tmp_path):
    job = ShardIngest(spark, f"{tmp_path}/job", START_DATE)
    with recorded_tasks(spark, tmp_path) as tasks:
        job.catch_up(f"{tmp_path}/landing")
    assert_no_sort_on_write(tasks)
    assert_tables_equal(job.read().select(mixed.columns), mixed)


def test_reload_does_not_sort(spark, mixed, tmp_path):
    store = ShardStore(spark, f"{tmp_path}/store")
    store.write(mixed)
    with recorded_tasks(spark, tmp_path) as tasks:
        store.reload(mixed.union(mixed), ["events_20251206", "events_20251208"])
    assert_no_sort_on_write(tasks)
    assert values(
        store.read().groupBy("table_id").count(), "count", order=["table_id"]
    ) == [40, 20, 40]


def test_write_with_schema_drift_does_not_sort(spark, mixed, tmp_path):
    store = ShardStore(spark, f"{tmp_path}/store")
    store.write(mixed.drop("is_active_user"))
    with recorded_tasks(spark, tmp_path) as tasks:
        store.write(
            mixed.filter("table_id > 'events_20251206'").selectExpr(
                *reversed(mixed.columns), "'new' AS note"
            )
        )
    assert_no_sort_on_write(tasks)
    assert dict(store.read().groupBy("note").count().collect()) == {None: 20, "new": 40}


def test_shard_writes_use_tuning_settings_in_any_session(spark, mixed, tmp_path):
    untuned_spark = spark.newSession()
    first, second = (
        files.with_concurrent_writers(untuned_spark.read.parquet(f"{tmp_path}/landing"))
        for _ in range(2)
    )
    assert TUNING_SETTINGS.items() <= first.sparkSession.conf.getAll.items()
    assert (
        second.sparkSession is first.sparkSession
        and TUNING_SETTINGS.keys().isdisjoint(untuned_spark.conf.getAll)
    )
