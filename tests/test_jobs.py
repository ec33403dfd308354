from __future__ import annotations

import csv
from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as parquet
import pytest
from pyspark.sql.functions import expr, lit

from playtally.events.enrich import enrich_export
from playtally.events.labels import Labels
from playtally.plans import csv_export, dashboards, enriched_table, queries, warehouse
from playtally.plans.editions import SummarySnapshot
from playtally.plans.incremental import (
    IncrementalPlayerTable,
    IncrementalSessionTable,
    DeduplicatedEventTable,
)
from playtally.plans.nightly import NightlyRun
from playtally.sources import csv_files, files
from playtally.sources.shards import ShardStore
from playtally.summaries import charts, sessions
from tests.support import (
    DAY,
    TWO_EVENING_EVENTS,
    SimulatedInterruption,
    assert_tables_equal,
    run_reference_sql,
    event,
    export,
    interrupt,
    run_sql,
    to_tuples,
    values,
)


def make_delivery(spark, day: int, *events: dict):
    return export(spark, *events).withColumn(
        "delivered_at", lit(datetime(2026, 1, day, tzinfo=UTC))
    )


def test_nightly_run_resumes_after_interruption_and_recomputes_only_changes(
    spark, labels, tmp_path, monkeypatch
):
    events = export(
        spark,
        *TWO_EVENING_EVENTS,
        event("ad_rewarded", 0, "c", table_id="events_intraday_20251206"),
    )
    catalog = events.select("table_id").distinct()
    run = NightlyRun.under(spark, str(tmp_path), date(2025, 12, 1), date(2025, 12, 8))

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(sessions, "session_table", interrupt)
        run.run(events, catalog, labels)
    monkeypatch.setattr(enriched_table, "enrich", interrupt)
    (kpis,) = run.run(events, catalog, labels).collect()
    assert (kpis.total_users, kpis.total_sessions, kpis.total_ads_viewed) == (2, 1, 1)
    assert (
        SummarySnapshot.latest(spark, f"{tmp_path}/tables/summaries")
        .table("by_date")
        .columns[-1]
        == "nwk_n1"
    )

    monkeypatch.setattr(sessions, "session_table", interrupt)
    assert run.report.read()["churned_user_last_events"].count() == 0
    later_run = replace(run, today=date(2026, 1, 1))
    assert later_run.run(events, catalog, labels).collect() == [kpis]
    assert run.report.read()["churned_user_last_events"].count() == 2

    monkeypatch.setattr(charts, "newest_players", interrupt)
    assert later_run.run(events, catalog, labels).collect() == [kpis]
    updated_events = events.unionByName(
        export(spark, event("first_open", 5 * DAY, "d"))
    )
    with pytest.raises(SimulatedInterruption):
        later_run.run(
            updated_events, updated_events.select("table_id").distinct(), labels
        )


def test_nightly_run_handles_high_cardinality_ad_instances(spark, labels, tmp_path):
    ads = [event("ad_loaded", ad_instance=f"{i}") for i in range(10_001)]
    export(spark, *ads).write.parquet(f"{tmp_path}/in")
    events = spark.read.parquet(f"{tmp_path}/in")
    run = NightlyRun.under(spark, str(tmp_path), date(2025, 12, 1), date(2025, 12, 8))
    assert (
        run.run(events, events.select("table_id").distinct(), labels)
        .first()
        .total_users
        == 1
    )
    (daily_row,) = parquet.read_table(
        *tmp_path.glob("tables/summaries/by_date/*")
    ).to_pylist()
    assert [daily_row[f"ins_{i}"] for i in range(10_001)] == [1] * 10_001


def test_refresh_recomputes_only_affected_sessions_and_matches_full_rebuild(
    spark, labels, tmp_path, monkeypatch
):
    def get_files_by_partition() -> dict[str, str]:
        return {path.split("/")[-2]: path for path in table.read().inputFiles()}

    def refresh_and_verify(events: list[dict], *shard_names: str) -> list[tuple]:
        store.reload(export(spark, *events), shard_names)
        refresh_no = table.refresh()
        rebuilt = enrich_export(export(spark, *events), labels).drop("file_row")
        assert_tables_equal(
            enriched_table.read_enriched(spark, f"{tmp_path}/enriched").select(
                rebuilt.columns
            ),
            rebuilt,
        )
        totals = enriched_table.compute_daily_totals(table.read(), refresh_no)
        return values(
            totals, "event_count", "new_events", "revised_events", order=["event_date"]
        )

    store = ShardStore(spark, f"{tmp_path}/store")
    table = enriched_table.EnrichedTable(store, f"{tmp_path}/enriched", labels, None)
    old = event("e", -5 * DAY, "old")
    sessionless = event("e", 1, "b", None)
    withdrawn = event("e", -2 * DAY, "c")
    withdrawn["table_id"] = "events_20251206"
    events = [
        old,
        event("session_start", 0, character_name="pip"),
        sessionless,
        event("e", 2, "d"),
    ]
    assert refresh_and_verify(
        [*events, withdrawn], "events_20251201", "events_20251206"
    ) == [(1, 1, 0), (1, 1, 0), (3, 3, 0)]
    files_before = get_files_by_partition()

    events += [event("e", DAY, brand_new_key="x"), sessionless]
    store.reload(export(spark, *events), ["events_20251207"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(enriched_table, "enrich", interrupt)
        table.refresh()
    assert refresh_and_verify(events, "events_20251206") == [
        (1, 0, 0),
        (4, 1, 1),
        (1, 1, 0),
    ]
    assert len(files_before.items() & get_files_by_partition().items()) == 1
    assert table.refresh() is None

    files_before = get_files_by_partition()
    store.reload(export(spark), ["events_20251231"])
    assert table.refresh() is None
    store.reload(export(spark, *events[::-1]), ["events_20251206"])
    assert table.refresh() == 3 and get_files_by_partition() == files_before


def test_incremental_refresh_totals_match_full_aggregation(
    spark, small, cutting_small_groups
):
    report = queries.enriched_incremental_refresh(spark, small).toArrow().to_pandas()
    final_totals = report[report.run_no == 3].drop(
        columns=["run_no", "new_events", "revised_events"]
    )
    assert_tables_equal(
        pa.Table.from_pandas(final_totals, preserve_index=False),
        run_reference_sql("refreshed_day_totals", small),
    )
    assert (
        report.new_events.sum() == final_totals.event_count.sum()
        and report.revised_events.sum() > 0
    )


def test_nightly_run_without_events_publishes_empty_report_and_logs_missing_labels(
    spark, labels, tmp_path, caplog
):
    labels = Labels(labels.table.where("raw_value <> 'ad_rewarded'"))
    run = NightlyRun.under(spark, str(tmp_path), date(2025, 12, 1), date(2025, 12, 8))
    (kpis,) = run.run(export(spark), export(spark).select("table_id"), labels).collect()
    assert list(kpis) == [None] * 3 + [0] * 17
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [("event_name", "Ad Rewarded")]
    assert values(run.report.contents(), "row_count", order=["row_count"]) == [
        0
    ] * 8 + [1]


def test_failed_build_preserves_previous_tables_and_rerun_replaces_them(
    spark, labels, tmp_path, monkeypatch
):
    def get_row_counts(snapshot: SummarySnapshot) -> list[int]:
        return [
            snapshot.table(name).count()
            for name in ("by_users", "by_sessions", "by_ads")
        ]

    events = files.store(
        enrich_export(export(spark, *TWO_EVENING_EVENTS), labels), f"{tmp_path}/events"
    )
    folder = f"{tmp_path}/tables"
    first_snapshot = warehouse.write_summary_tables(events, folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setitem(warehouse.SUMMARY_TABLES, "by_questions", interrupt)
        warehouse.write_summary_tables(events.limit(0), folder)
    assert (
        get_row_counts(SummarySnapshot.latest(spark, folder)) == [2, 1, 2]
        and first_snapshot.table("by_date").columns[-1] == "nwk_n1"
    )

    warehouse.write_summary_tables(events.limit(0), folder)
    assert get_row_counts(SummarySnapshot.latest(spark, folder)) == [
        0,
        0,
        0,
    ] and get_row_counts(first_snapshot) == [2, 1, 2]


def test_topic_views_are_published_atomically(spark, labels, tmp_path, monkeypatch):
    def get_row_counts() -> dict[str, int]:
        views = dashboards.read_topic_views(spark, str(tmp_path))
        return {name: df.select("Event Name").count() for name, df in views.items()}

    def export_views(events: list[dict], *names: str) -> None:
        enriched = enrich_export(export(spark, *events), labels)
        dashboards.export_topic_views(
            enriched, {"event_name": "Event Name"}, str(tmp_path), names
        )

    export_views([event("e"), event("e", player=None)], "players", "technical")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "create_text", interrupt)
        export_views([], "players", "technical")
    assert get_row_counts() == {"players": 1, "technical": 2}
    export_views([event("e")], "technical")
    assert get_row_counts() == {"technical": 1}


def test_csv_export_writes_tables_with_mirrored_headers(spark, medium, tmp_path):
    report = {
        row.file_name: row
        for row in queries.derived_csv_export(spark, medium, str(tmp_path)).collect()
    }
    existing_headers = dict(
        to_tuples(run_sql("SELECT * FROM csv_headers WHERE header_line <> ''", medium))
    )
    expected_counts = dict(to_tuples(run_reference_sql("csv_row_counts", medium)))
    assert set(report) == set(expected_counts)

    tables = {}
    for name, expected_count in expected_counts.items():
        records = []
        for part_file in (tmp_path / name).glob("*.csv"):
            with part_file.open(newline="", encoding="utf-8") as csv_file:
                header, *rows = csv.reader(csv_file)
            records += rows
        tables[name] = [dict(zip(header, record)) for record in records]
        assert len(records) == expected_count
        if name in existing_headers:
            assert header == next(csv.reader([existing_headers[name]]))
            non_empty_count = sum(cell != "" for record in records for cell in record)
            assert report[name] == (
                name,
                len(records),
                True,
                len(header),
                non_empty_count,
            )
        else:
            assert report[name] == (name, len(records), False, None, None)

    expected_coffee_used = sum(
        run_reference_sql("vocabulary_item_usage", medium)["coffee_used"].to_pylist()
    )
    assert (
        sum(int(session["coffee_used"]) for session in tables["by_sessions_data.csv"])
        == expected_coffee_used
        > 0
    )
    expected_menus = run_sql(
        "SELECT coalesce(event_params__menu_name, '') FROM play_events", medium
    )[0].to_pylist()
    assert sorted(
        row["event_params__menu_name"] for row in tables["processed_data.csv"]
    ) == sorted(expected_menus)


def test_csv_headers_allow_duplicate_and_blank_names(spark, tmp_path):
    events = spark.sql(
        "SELECT timestamp_micros(0) AS event_datetime, 'e' AS event_name, 'a' AS user_pseudo_id"
    )
    header = ["", "saw_mi", "SAW_MI", "saw_mi", " two\nlines "]
    headers = {
        "users_meta_data.csv": header,
        "processed_data.csv": ["unknown"],
        "by_ads_data.csv": ["event_name"],
    }
    report = (
        csv_export.export_csv(events, str(tmp_path), headers=headers)
        .where("mirrored")
        .drop("mirrored")
    )
    assert sorted(report.collect()) == [
        ("by_ads_data.csv", 0, 1, 0),
        ("processed_data.csv", 1, 1, 0),
        ("users_meta_data.csv", 1, 5, 2),
    ]
    assert csv_files.read_headers_from_folder(spark, str(tmp_path), headers) == headers


def test_energy_view_includes_crystal_spends_when_column_exists(spark, labels):
    enriched = enrich_export(
        export(
            spark, event("a", 0, currency_name="energy"), event("b", 1), event("c", 2)
        ),
        labels,
    )
    with_crystals = enriched.withColumn(
        "spent_in_crystal", expr("IF(event_name = 'b', 'coffee', NULL)")
    )
    assert [
        dashboards.build_topic_view(df, "crystal_and_energy").count()
        for df in (enriched, with_crystals)
    ] == [1, 2]


def test_column_titles_allow_special_characters(spark, tmp_path):
    titles = {"b": "Gold (net), 1.0", "absent": "skipped", "a": "it's `a`"}
    report = dashboards.export_presentation(
        spark.sql("SELECT 1 AS a, '' AS b, 2 AS c"), titles, str(tmp_path)
    )
    assert report.collect() == [("Gold (net), 1.0", 1, 1, 1), ("it's `a`", 2, 1, 1)]


def test_presentation_export_renames_columns_and_preserves_enriched_values(
    spark, small, tmp_path
):
    report = (
        queries.presentation_export(spark, small, str(tmp_path))
        .orderBy("column_position")
        .collect()
    )
    exported = spark.read.parquet(f"{tmp_path}/events").toArrow()
    missing_columns = "'inferred_session_id', 'device__advertising_id', 'geo__metro', 'spent_in_crystal'"
    titles = run_sql(
        f"SELECT * FROM column_titles WHERE source_column NOT IN ({missing_columns}) ORDER BY ordinal",
        small,
    )

    assert exported.column_names == titles["title"].to_pylist()
    row_count = exported.num_rows
    assert report == [
        (title, position, row_count, row_count - exported[title].null_count)
        for position, title in enumerate(exported.column_names, 1)
    ]
    renamed = exported.rename_columns(titles["source_column"].to_pylist())
    enriched = run_reference_sql("enriched_events", small)
    common_columns = [
        name for name in renamed.column_names if name in enriched.column_names
    ]
    assert_tables_equal(renamed.select(common_columns), enriched.select(common_columns))
    assert_tables_equal(queries.presentation_columns(spark, small), exported)


def test_raw_columns_are_dropped_and_derived_columns_kept(spark, small):
    events = queries.drop_raw_columns(spark, small)
    assert not {
        "event_timestamp",
        "event_params__time_spent",
        "user_ltv__revenue",
        "file_row",
    } & set(events.columns)
    retained_columns = [
        "event_datetime",
        "event_name",
        "event_server_delay_seconds",
        "question_address",
        "geo__country",
    ]
    assert_tables_equal(
        events.select(retained_columns),
        run_reference_sql("enriched_events", small).select(retained_columns),
    )


def test_event_deduplication_is_independent_of_delivery_order(spark, tmp_path):
    def make_event(name: str, country: str | None, **columns) -> dict:
        return event(name, player=None, geo={"country": country}, **columns)

    duplicates = [
        make_event("kept", None),
        make_event("kept", "B"),
        make_event("kept", "A", table_id="z"),
    ]
    base_events = export(spark, *duplicates, make_event("updated", "A"))
    older = make_delivery(
        spark, 16, make_event("updated", "B"), make_event("inserted", "A")
    )
    newer = make_delivery(spark, 17, make_event("updated", None))
    for i, batches in enumerate(
        [(base_events, older, newer), (newer, older, base_events, older)]
    ):
        table = DeduplicatedEventTable(spark, f"{tmp_path}/{i}")
        for batch in batches:
            table.merge(batch)
        actual = values(
            table.read(), "merge_action", "geo.country", order=["event_name"]
        )
        assert actual == [("inserted", "A"), ("kept", "B"), ("updated", None)]


def test_late_events_refresh_sessions_without_double_counting(spark, labels, tmp_path):
    base_events = [
        event(name, offset, player)
        for player in "ab"
        for name, offset in [("session_start", 0), ("ad_rewarded", 20)]
    ]
    base_events = export(spark, *base_events, event("ad_rewarded", 30, "c"))
    first_batch = make_delivery(
        spark, 16, event("ad_rewarded", 20, "a"), *[event("ad_rewarded", 25, "b")] * 2
    )
    second_batch = make_delivery(
        spark, 17, event("ad_rewarded", 40, "b"), event("session_start", 0, "c")
    )

    table = IncrementalSessionTable(spark, str(tmp_path), labels)
    table.build(base_events)
    for late_batch in (first_batch, second_batch, first_batch):
        table.refresh(base_events, late_batch)
    columns = ("session_duration_seconds", "ads_watched_count", "refresh_action")
    actual = values(table.read(), *columns, order=["user_pseudo_id"])
    assert actual == [(20, 1, "unchanged"), (40, 3, "updated"), (30, 1, "inserted")]


def test_player_merge_is_idempotent_across_replays_and_interruptions(
    spark, tmp_path, monkeypatch
):
    later = export(
        spark,
        event("ad_rewarded", DAY, geo={"country": "B"}, app_info={"version": "2"}),
        event("e", 5),
    )
    earlier = export(
        spark,
        event("e", 0, geo={"country": "A"}, app_info={"version": "1"}),
        event("e", 1, session=2),
    )
    table = IncrementalPlayerTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "create_text", interrupt)
        table.merge("earlier", earlier)
    for name, batch in [("later", later), ("earlier", earlier), ("later", later)]:
        IncrementalPlayerTable(spark, str(tmp_path)).merge(name, batch)
    assert table.read().drop("first_seen", "last_seen").collect() == [
        ("a", 4, 2, 2, 1, 0, "A", "2")
    ]


def test_small_batch_does_not_rewrite_player_table(spark, tmp_path):
    table = IncrementalPlayerTable(spark, str(tmp_path))
    table.merge("all", export(spark, *(event("e", 0, f"p{i}") for i in range(500))))
    files_before = set(tmp_path.rglob("*.parquet"))
    table.merge("few", export(spark, *(event("e", 1, f"p{i}") for i in range(5))))
    partial_aggregates, final_aggregates = map(
        parquet.read_table, sorted(set(tmp_path.rglob("*.parquet")) - files_before)
    )
    assert (
        partial_aggregates.num_rows == 5
        and final_aggregates["total_events"].to_pylist() == [2] * 5
    )
    assert values(
        table.read().groupBy("total_events").count(), "count", order=["total_events"]
    ) == [495, 5]
