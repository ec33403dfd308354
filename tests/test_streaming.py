"""Streaming job tests with out-of-order input and a restart after every batch."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from playtally.streaming.ad_rewards import AdRewardMatch
from playtally.streaming.aggregates import ErrorAlerts, SessionSummary
from playtally.streaming.days import DailyActivity
from playtally.streaming.ingest import EventDedup, ShardIngest
from playtally.streaming.milestones import MILESTONES, PlayerMilestones
from tests.support import (
    DAY,
    HOUR,
    SimulatedInterruption,
    assert_tables_equal,
    event,
    export,
    interrupt,
    micros,
    recorded_tasks,
    settings,
    shuffled_bytes,
    values,
)

MIDNIGHT = 4 * HOUR


@pytest.fixture
def deliver(spark, tmp_path):
    def land_and_run(job, *events: dict) -> None:
        if events:
            export(spark, *events).coalesce(1).write.parquet(
                f"{tmp_path}/landing", mode="append"
            )
        job.catch_up(f"{tmp_path}/landing")

    return land_and_run


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Crash the job after a batch is written but before Spark commits it, then restart to replay the batch."""

    def crash_and_restart(job, method_name: str, *events: dict) -> None:
        write_batch = getattr(job, method_name)

        def write_then_fail(*args) -> None:
            write_batch(*args)
            raise SimulatedInterruption

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(job, method_name, write_then_fail)
            deliver(job, *events)
        deliver(job)

    return crash_and_restart


def test_ingest_appends_to_shard_across_runs(spark, tmp_path, deliver):
    job = ShardIngest(spark, f"{tmp_path}/job", date(2025, 12, 6))
    deliver(
        job,
        event("e"),
        event("early", -DAY),
        event("e", table_id="events_intraday_20251206"),
    )
    deliver(job, event("e"))
    deliver(job)
    assert values(job.read(), "source_table") == ["events_20251206"] * 2


def test_dedup_drops_late_duplicates_and_keeps_late_unique_events(
    spark, tmp_path, deliver, deliver_with_crash
):
    job = EventDedup(spark, f"{tmp_path}/job")
    anonymous = event("anonymous", player=None)
    deliver(job, anonymous, anonymous, event("recent", 400 * DAY))
    deliver_with_crash(job, "append", anonymous, event("late", 1))
    assert values(job.read(), "event_name") == ["anonymous", "late", "recent"]


def test_dedup_shuffles_unique_events_only_on_write(spark, tmp_path, deliver):
    job = EventDedup(spark, f"{tmp_path}/job")
    payload_bytes = 10_000
    events = [
        event("e", offset, note=Random(offset).randbytes(payload_bytes // 2).hex())
        for offset in range(200)
    ]
    deliver(job, events[0])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_tasks(spark, tmp_path) as tasks:
        deliver(job, *events, events[1])
    assert shuffled_bytes(tasks) < 1.5 * payload_bytes * len(events)
    assert_tables_equal(job.read(), export(spark, *events))


def test_dedup_handles_hash_collisions_and_prefers_first_shard(
    spark, tmp_path, deliver
):
    job = EventDedup(spark, f"{tmp_path}/job")
    # Hashing skips nulls, so these two distinct events collide.
    events = [event("e", event_bundle_sequence_id=1), event("e", batch_event_index=1)]
    deliver(job, {**events[0], "table_id": "events_intraday_20251206"}, *events)
    assert_tables_equal(job.read(), export(spark, *events))


def test_late_event_updates_daily_activity_for_its_event_date(
    spark, labels, tmp_path, deliver, deliver_with_crash
):
    job = DailyActivity(spark, f"{tmp_path}/job", labels)
    deliver(
        job,
        event("ad_rewarded"),
        event("first_open", 40 * DAY, player=None, session=None),
    )
    deliver_with_crash(job, "merge", event("ad_rewarded"), event("e", player="b"))
    actual = values(
        job.read(),
        "unique_users",
        "unique_sessions",
        "ads_watched",
        "new_users",
        order=["event_date"],
    )
    assert actual == [(2, 1, 2, 0), (0, 0, 0, 1)]


def test_session_summary_uses_event_time_not_arrival_order(
    spark, tmp_path, deliver, deliver_with_crash
):
    job = SessionSummary(spark, f"{tmp_path}/job")
    deliver(
        job,
        event("question_completed", 30, character_name="last"),
        event("app_remove", DAY),
    )
    assert job.read().first().session_duration_seconds is None
    deliver_with_crash(job, "merge", event("session_start", 0, character_name="first"))
    assert job.read().select(
        "session_duration_seconds", "event_count", "last_character"
    ).collect() == [(30, 3, "last")]
    assert not (tmp_path / "job" / "progress" / "state").exists()


def test_restarted_backfill_is_idempotent(spark, tmp_path, monkeypatch):
    events = export(spark, *(event("e", day * DAY) for day in range(3)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(SessionSummary, "catch_up", interrupt)
        SessionSummary(spark, str(tmp_path)).replay(events)
    for _ in range(2):
        assert (
            SessionSummary(spark, str(tmp_path))
            .replay(events, runs=1)
            .first()
            .event_count
            == 3
        )


def test_alert_is_retracted_when_later_events_lower_error_rate(
    spark, tmp_path, deliver
):
    job = ErrorAlerts(spark, f"{tmp_path}/job")
    deliver(job, *[event("app_exception")] * 3, *[event("e")] * 147)
    assert job.read().count() == 4
    deliver(job, event("e", HOUR / 4))
    assert values(job.read(), "unix_micros(window_end)", order=["window_end"]) == [
        micros(HOUR / 4)
    ]


def test_late_events_move_milestones_earlier(
    spark, tmp_path, deliver, deliver_with_crash
):
    job = PlayerMilestones(spark, f"{tmp_path}/job")
    answers = [
        event("question_completed", offset, session=offset)
        for offset in range(100, 112)
    ]
    deliver(job, *answers, event("e", 7, player="b"))
    late_events = [
        answers[0],
        event("question_completed", 50, session=111),
        event("e", 60, session=111),
    ]
    deliver_with_crash(job, "merge", *late_events)
    offset_exprs = [
        f"(unix_micros({name}) - {micros(0)}) DIV 1000000" for name in MILESTONES
    ]
    actual = values(job.read(), *offset_exprs, order=["user_pseudo_id"])
    assert actual == [
        (50, 50, 100, 101, 108, None, 100),
        (7, None, None, None, None, None, None),
    ]
    stored_df = spark.read.parquet(*job.read().inputFiles())
    assert values(
        stored_df,
        "written_in",
        "user_pseudo_id",
        offset_exprs[0],
        order=["written_in", "user_pseudo_id"],
    ) == [
        (1, "a", 100),
        (1, "b", 7),
        (2, "a", 50),
    ]


def test_ad_rewards_match_displays_across_batches_and_midnight(
    spark, tmp_path, deliver, deliver_with_crash
):
    def make_ad_events(name: str, **offsets: float) -> list[dict]:
        return [
            event(name, MIDNIGHT + offset, ad_id=ad_id)
            for ad_id, offset in offsets.items()
        ]

    job = AdRewardMatch(spark, f"{tmp_path}/job")
    deliver(
        job,
        *make_ad_events(
            "ad_rewarded", edge=110, slow=110.000001, improved=50, noon=12 * HOUR
        ),
    )
    deliver(
        job,
        *make_ad_events(
            "ad_displayed", edge=-10, slow=-10, improved=-10, instant=-10, early=-10
        ),
    )
    deliver(job, *make_ad_events("ad_rewarded", improved=5))
    deliver_with_crash(
        job, "merge", *make_ad_events("ad_rewarded", instant=-10, early=-11)
    )
    wait_seconds_by_ad = dict(job.read().select("ad_id", "wait_seconds").collect())
    assert wait_seconds_by_ad == {
        "edge": 120,
        "slow": None,
        "improved": 15,
        "instant": 0,
        "early": None,
    }
