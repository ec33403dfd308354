from __future__ import annotations

import pytest

from playtally import cli
from playtally.sources import files
from playtally.sources.shards import ShardStore
from tests.support import assert_tables_equal, run_reference_sql, event, export


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*arguments: object) -> str:
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_cli


def test_list_shows_query_descriptions(run):
    assert (
        "The share of all players who are active"
        in run("list").split("retention_rates")[1].splitlines()[0]
    )


def test_query_writes_output_to_named_subdirectory(run, spark, small, tmp_path):
    (tmp_path / "neighbour.txt").write_text("kept")
    assert "horizon_days" in run(
        "query", "retention_rates", "--data", small, "--out", tmp_path
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/retention_rates"),
        run_reference_sql("retention_rates", small),
    )
    assert (tmp_path / "neighbour.txt").read_text() == "kept"


def test_rules_file_overrides_defaults(run, spark, tmp_path):
    export(spark, event("e", current_tier=5, device={})).write.parquet(
        f"{tmp_path}/game_events.parquet"
    )
    (tmp_path / "rules.json").write_text(
        '{"tier_sizes": [1, 1, 1, 1, 1], "special_tier_sizes": [1, 1, 1, 1, 1]}'
    )
    run(
        "validate",
        "--data",
        tmp_path,
        "--out",
        tmp_path / "out",
        "--rules",
        tmp_path / "rules.json",
    )
    assert spark.read.parquet(f"{tmp_path}/out/events").first().verdict == "clean"


def test_load_lines_reports_malformed_records(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.jsonl").write_text(
        '{"event_timestamp": 1, "event_name": "e"}\n[]\n'
    )
    assert "|day.jsonl|malformed|1" in run(
        "load-lines", "--data", tmp_path / "in", "--out", tmp_path / "out"
    )


def test_query_accepts_today_start_date_and_rules_options(run, spark, tmp_path):
    def run_query(name: str, *options: object):
        run("query", name, "--data", tmp_path, "--out", tmp_path, *options)
        return spark.read.parquet(f"{tmp_path}/{name}")

    export(spark, event("e")).write.parquet(f"{tmp_path}/game_events.parquet")
    (tmp_path / "rules.json").write_text('{"churn_days": 3}')
    player = run_query(
        "player_lifecycle", "--today", "2025-12-09", "--rules", tmp_path / "rules.json"
    ).first()
    assert (player.days_since_last_seen, player.is_churned) == (3, True)
    assert run_query("filter_start_date", "--start-date", "2025-12-07").isEmpty()
    with pytest.raises(SystemExit, match="--today"):
        run_query("retention_rates", "--today", "2025-12-09")


def test_withdrawn_shard_is_listed_for_removal_after_grace_period(
    run, spark, tmp_path, monkeypatch
):
    store = ShardStore(spark, f"{tmp_path}/store")
    store.write(
        export(spark, event("e", table_id="kept"), event("e", table_id="wrong"))
    )
    monkeypatch.setattr(files, "_own_folders", set())
    run("withdraw", "--out", tmp_path, "wrong")
    assert (
        list(store.shards().folders) == ["kept"]
        and run("expire", "--out", tmp_path) == ""
    )
    (listed_path,) = run("expire", "--out", tmp_path, "--grace-hours", "0").splitlines()
    assert listed_path.endswith("/part=wrong") and files.exists(spark, listed_path)
