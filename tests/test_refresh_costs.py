"""Check that refreshing enriched events stays within cost limits and that optimizations preserve results."""

from __future__ import annotations

import pyarrow.parquet as parquet
import pytest

from playtally.events import flatten
from playtally.events.enrich import enrich, enrich_export, enrich_with_packed_columns
from playtally.events.labels import Labels
from playtally.plans import enriched_table
from playtally.plans.enriched_table import EnrichedTable
from playtally.runtime import TUNING_SETTINGS, tuned
from playtally.sources import files
from playtally.sources.shards import ShardStore
from tests.support import (
    DAY,
    assert_tables_equal,
    entry,
    event,
    export,
    recorded_tasks,
    settings,
    values,
)

LONG_SESSION = [event("e", second, "regular", mood="ok") for second in range(300)]


@pytest.fixture
def table(spark, labels, tmp_path) -> EnrichedTable:
    """Return an enriched table with one long and one short session on the same date."""
    store = ShardStore(spark, f"{tmp_path}/store")
    store.write(export(spark, *LONG_SESSION, event("e", 0, "guest", a__b="bar")))
    table = EnrichedTable(store, f"{tmp_path}/enriched", labels, None)
    table.refresh()
    return table


def test_erasure_copies_remaining_partition_rows_without_shuffle(
    spark, table, tmp_path
):
    retained_df = table.read().filter("user_pseudo_id = 'regular'")
    table.store.erase(spark.sql("SELECT 'guest' AS user_pseudo_id"))
    with recorded_tasks(spark, tmp_path) as tasks:
        table.refresh()
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) < len(LONG_SESSION)
    assert_tables_equal(table.read(), retained_df)


def test_refresh_remaps_param_columns_of_copied_rows_with_shuffle_join(
    spark, labels, table, monkeypatch
):
    monkeypatch.setattr(enriched_table, "MAX_BROADCAST_BYTES", 0)
    table.store.write(
        export(spark, event("e", 1, "newcomer", table_id="extra", **{"a.b": "dot"}))
    )
    table.refresh()
    rebuilt_df = enrich_export(table.store.read(), labels).drop("file_row")
    assert_tables_equal(table.read().select(rebuilt_df.columns), rebuilt_df)


def test_tuned_job_returns_result_in_caller_session_without_changing_its_config(spark):
    @tuned
    def job(session, count):
        assert TUNING_SETTINGS.items() <= session.conf.getAll.items()
        return session.range(count)

    caller_session = spark.newSession()
    result = job(caller_session, count=3)
    assert (
        result.sparkSession is caller_session
        and result.count() == 3
        and TUNING_SETTINGS.keys().isdisjoint(caller_session.conf.getAll)
    )


def test_append_unseen_compares_batch_once_and_only_within_its_time_range(
    spark, tmp_path
):
    history = [event("e", -DAY - second) for second in range(1000)]
    existing_df = files.store(
        export(spark, *history, *LONG_SESSION), f"{tmp_path}/seen"
    )
    batch_df = export(
        spark, LONG_SESSION[0], LONG_SESSION[-1], *[event("late", 5, None)] * 2
    )
    store = ShardStore(spark, f"{tmp_path}/store")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_tasks(spark, tmp_path) as tasks:
        store.append_unseen(batch_df, existing_df, "late")
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) < 2 * len(LONG_SESSION)
    store.append_unseen(batch_df, existing_df, "late")
    store.append_unseen(export(spark), existing_df, "nothing")
    assert values(store.read(), "event_name") == ["late", "late"]


def test_reload_numbers_only_rows_with_new_occurrences(spark, table, tmp_path):
    table.store.append(
        export(spark, LONG_SESSION[7], *[event("late", 9, "regular")] * 2), "late"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        table.refresh()
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) < 2.5 * len(
        LONG_SESSION
    )
    assert values(table.read().filter("refresh_no = 2 AND was_new"), "event_name") == [
        "e",
        "late",
        "late",
    ]
    assert table.read().filter("refresh_no = 2 AND NOT was_new").count() == len(
        LONG_SESSION
    )


def test_tuned_job_uses_smaller_input_splits(spark, tmp_path):
    spark.range(0, 3_000_000, 1, 2).selectExpr("xxhash64(id) AS noise").write.parquet(
        path := f"{tmp_path}/rows"
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        tuned_partitions = tuned(lambda session: session.read.parquet(path))(
            spark
        ).rdd.getNumPartitions()
        assert (spark.read.parquet(path).rdd.getNumPartitions(), tuned_partitions) == (
            1,
            2,
        )


def test_few_undeclared_keys_avoid_lambdas_and_match_map_lookup(
    spark, labels, tmp_path, monkeypatch
):
    params = [
        entry("mood", "sad"),
        entry(None, "x"),
        None,
        entry("mood", "ok"),
        entry("gone", 1),
        entry("gone", None),
    ]
    params += [
        entry("a.b", 1.5),
        entry("a__b", 0),
        entry("Mood", ""),
        entry("current_question_index", "junk"),
    ]
    rows = [
        event("e", event_params=params, user_properties=[entry("mood", 7)]),
        event("e", 1, event_params=None),
    ]
    events = files.store(export(spark, *rows), f"{tmp_path}/events")
    listed_keys_df = enrich_export(events, labels)
    monkeypatch.setattr(flatten, "MAX_LISTED_KEYS", 0)
    map_lookup_df = enrich_export(events, labels)
    assert (
        "lambdafunction"
        in map_lookup_df._jdf.queryExecution().optimizedPlan().toJSON().lower()
    )
    assert (
        "lambdafunction"
        not in listed_keys_df._jdf.queryExecution().optimizedPlan().toJSON().lower()
    )
    assert_tables_equal(listed_keys_df, map_lookup_df)


@pytest.mark.parametrize("inline_limit", [0, 10])
def test_column_packing_preserves_order_and_applies_labels_once(spark, inline_limit):
    mappings = "('geo__country', 'TR', 'DE'), ('geo__country', 'DE', 'FR'), ('event_name', 'e', 'Event')"
    labels = Labels(
        spark.sql(f"VALUES {mappings} AS labels(field_name, raw_value, label)"),
        inline_limit,
    )
    flat_df = flatten.flatten(
        export(
            spark,
            event("e", geo={"country": "TR"}, spent_to="key"),
            event("f", 1, gold=2),
        )
    )
    actual = enrich_with_packed_columns(flat_df, labels, lambda df: enrich(df, labels))
    expected = enrich(flat_df, labels)
    assert actual.columns == expected.columns
    assert_tables_equal(actual, expected)


def test_parquet_statistics_are_written_only_for_data_skipping_columns(table):
    for df in (table.store.read(), table.read()):
        row_group = parquet.read_metadata(
            df.inputFiles()[0].removeprefix("file://")
        ).row_group(0)
        stats_columns = {
            column["path_in_schema"]
            for column in row_group.to_dict()["columns"]
            if column["is_stats_set"]
        }
        assert {
            "table_id",
            "event_date",
            "event_timestamp",
            "user_pseudo_id",
        } <= stats_columns and len(stats_columns) < 10
        assert df.filter("platform IS NULL").count() == len(LONG_SESSION) + 1
    assert table.read().filter("event_params__mood = 'ok'").count() == len(LONG_SESSION)
