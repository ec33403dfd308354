from __future__ import annotations

import csv
import gzip
import json
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.schema import EVENT_SCHEMA, EVENT_KEY
from playtally.sources import archive, csv_files, files, json_input, queries, shards
from playtally.sources.expiry import expire
from playtally.sources.merge_table import MergeTable
from playtally.sources.partial_table import PartialAggregateTable, CompactionPolicy
from playtally.sources.shards import ShardStore
from playtally.sources.versions import VersionHistory
from tests.support import (
    DAY,
    SimulatedInterruption,
    assert_tables_equal,
    entry,
    event,
    export,
    interrupt,
    run_sql,
    settings,
    values,
)

START_DATE = date(2025, 12, 6)


def catalog(spark, *names: str):
    return spark.createDataFrame([(name,) for name in names], "table_id string")


def count_rows_by_shard(store: ShardStore) -> dict:
    return dict(store.read().groupBy("source_table").count().collect())


def parse_strict_json(text: str | None, expected_type: type):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text.strip(), parse_constant=reject_constant)
    except (ValueError, AttributeError):
        return None
    return value if isinstance(value, expected_type) else None


def get_param_value(entries: list | None, key: str):
    value_struct = {
        param.get("key"): param.get("value") for param in entries or []
    }.get(key) or {}
    populated = [
        value_struct[name]
        for name in ("string_value", "int_value", "float_value")
        if value_struct.get(name)
    ]
    return populated[0] if populated else value_struct.get("double_value")


def test_only_unrecorded_daily_shards_are_pending(spark):
    table_ids = [
        "events_20251205",
        "events_20251206",
        "events_20251207",
        "events_20251208",
        "events_20251209\n",
    ]
    table_ids += [
        "events_intraday_20251208",
        "Events_20251208",
        "events_2025120",
        "events_٢٠٢٥١٢٠٨",
    ]
    ingest_log = spark.createDataFrame(
        [("\tevents_20251207\r",), ("EVENTS_20251208",), ("",)], "line string"
    )
    pending = shards.find_pending_shards(
        catalog(spark, *table_ids), ingest_log, START_DATE
    )
    assert shards.collect_shard_names(pending, "source_table") == [
        "events_20251206",
        "events_20251208",
    ]


def test_ingest_is_idempotent_when_interrupted_before_recording_shard(
    spark, tmp_path, monkeypatch
):
    events = export(spark, event("e"), event("e"), event("e", DAY))
    store = ShardStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(ShardStore, "record", interrupt)
        store.ingest(events, catalog(spark, "events_20251206"), START_DATE)

    assert store.ingest(events, catalog(spark, "events_20251206"), START_DATE) == [
        "events_20251206"
    ]
    full_catalog = catalog(
        spark, "events_20251206", "events_20251207", "events_20251231"
    )
    assert store.ingest(events, full_catalog, START_DATE) == [
        "events_20251207",
        "events_20251231",
    ]
    assert store.ingest(events, full_catalog, START_DATE) == []
    assert_tables_equal(store.read().select(events.columns), events)


def test_reload_overwrites_only_specified_shards(spark, tmp_path):
    store = ShardStore(spark, str(tmp_path))
    store.write(export(spark, event("e"), event("e", DAY)))
    unchanged_files = [path for path in store.read().inputFiles() if "20251206" in path]
    updated_df = export(
        spark, event("e"), event("late"), event("e", DAY), event("late", DAY)
    )
    for _ in range(2):
        store.reload(updated_df, ["events_20251207"])
    assert count_rows_by_shard(store) == {"events_20251206": 1, "events_20251207": 2}
    assert set(unchanged_files) < set(store.read().inputFiles())


def test_path_unsafe_shard_names_round_trip(spark, tmp_path):
    names = ["", "007", "a/b=c%20 d"]
    store = ShardStore(spark, str(tmp_path))
    store.write(export(spark, *(event("e", table_id=name) for name in names)))
    assert (
        values(
            shards.summarize_shards(store.read()),
            "source_table",
            order=["source_table"],
        )
        == names
    )


def test_read_handles_empty_store_and_merges_shard_schemas_by_name(spark, tmp_path):
    store = ShardStore(spark, str(tmp_path))
    assert count_rows_by_shard(store) == {}
    (tmp_path / "events").mkdir()
    assert count_rows_by_shard(store) == {}

    older_df, newer_df = (
        export(spark, event("e", offset, geo={"city": "Bursa", "country": "TR"}))
        for offset in (0, DAY)
    )
    store.write(older_df.withColumn("geo", col("geo").dropFields("country")))
    store.write(newer_df.selectExpr(*reversed(newer_df.columns), "'new' AS note"))
    fields = {
        "cities": "geo.city",
        "countries": "geo.country",
        "notes": "note",
        "metros": "geo.metro",
    }
    counts_df = shards.count_populated_fields(store.read(), fields)
    assert values(counts_df, *fields, order=["table_id"]) == [
        (1, 0, 0, 0),
        (1, 1, 1, 0),
    ]


def test_archives_round_trip(spark, small, tmp_path):
    entries = [entry("k", 2**63 - 1), entry("k", 'a "b"\r\n\u2028😀'), None]
    edge_case_event = event("e", event_params=entries, user_ltv={}, items=[])
    events = spark.read.parquet(f"{small}/game_events.parquet").unionByName(
        export(spark, edge_case_event)
    )
    archive.write_archive(events, str(tmp_path))

    assert_tables_equal(
        archive.read_archive(spark, str(tmp_path), "jsonl"), events.drop("table_id")
    )
    parquet_df = archive.read_archive(spark, str(tmp_path), "parquet")
    optional_structs = [
        "user_ltv",
        "event_dimensions",
        "ecommerce",
        "collected_traffic_source",
    ]
    assert_tables_equal(
        parquet_df.drop(*optional_structs), events.drop("table_id", *optional_structs)
    )
    assert_tables_equal(
        *(
            df.selectExpr(*(f"{struct}.*" for struct in optional_structs))
            for df in (parquet_df, events)
        )
    )
    assert values(parquet_df.filter("event_name = 'e'"), "user_ltv") == [None]
    assert (
        list(json.loads(spark.read.text(f"{tmp_path}/jsonl").first().value))
        == EVENT_SCHEMA.names
    )


def test_json_archive_is_compressed_and_limits_lines_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "LINES_PER_FILE", 200)
    archive.write_json_lines(
        export(spark, *(event("e", offset) for offset in range(500))).coalesce(1),
        f"{tmp_path}/jsonl",
    )
    compressed = [path.read_bytes() for path in (tmp_path / "jsonl").glob("part-*")]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert sorted(len(text.splitlines()) for text in decompressed) == [100, 200, 200]
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 10


def test_each_line_is_accepted_or_quarantined_with_a_reason(spark, tmp_path):
    # The invalid lines are synthetic test data.
    valid = '{"event_timestamp": 1, "event_name": "\\u015f"}'
    cases = {
        "accepted": [
            valid,
            f" \t{valid}\r",
            '{"geo": 5, "extra": [{}], "event_name": "ş", "event_timestamp": 1}',
        ],
        "blank": [None, "", " \t"],
        "malformed": [
            *(
                valid[:-1],
                valid + valid,
                f"{valid},{valid}",
                f"{valid}, 0] x",
                f"{valid} x",
                f"[{valid}]",
            ),
            *(
                "null",
                "7",
                valid.replace('"', "'"),
                '{"event_timestamp": NaN}',
                '{"event_timestamp": 1,}',
            ),
        ],
        "incomplete": [
            *(
                "{}",
                valid.replace("1,", '"1",'),
                valid.replace("1,", "1.0,"),
                valid.replace("1,", "null,"),
            ),
            *(
                f'{{"event_timestamp": 1, "event_name": {name}}}'
                for name in ('""', "5", "null", "true", '["a"]')
            ),
        ],
    }
    lines = [
        (status, line) for status, case_lines in cases.items() for line in case_lines
    ]
    lines_df = spark.createDataFrame(lines, "file_name string, line string")
    events, quarantine = json_input.load_lines(lines_df, str(tmp_path))

    assert values(events, "file_name", "event_name") == [("accepted", "ş")] * 3
    assert sorted(map(tuple, quarantine.collect()), key=repr) == sorted(
        [(status, line, status) for status, line in lines if status != "accepted"],
        key=repr,
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    mistyped = [
        5,
        1.5,
        "x",
        True,
        [1],
        [[{"key": 1}]],
        {"a": [{}]},
        [{"country": "Z"}],
        10**30,
    ]
    fields = [
        "device",
        "items",
        "user_properties",
        "is_active_user",
        "batch_event_index",
        "event_value_in_usd",
    ]
    session_param = {"key": "ga_session_id", "value": {"int_value": 7}}
    lines = []
    for value in mistyped:
        entries = [
            {"key": "odd", "value": value},
            {"key": "odd", "value": {"int_value": value}},
            session_param,
        ]
        base_event = {"geo": {"city": value, "country": "TR"}, "event_params": entries}
        base_event |= {"event_timestamp": 1, "event_name": "e"}
        lines += [(json.dumps({field: value, **base_event}),) for field in fields]
    parsed_df = json_input.parse_lines(spark.createDataFrame(lines, "line string"))
    actual = parsed_df.selectExpr(
        "status", "event.geo.country", "get(event.event_params, 2).value.int_value"
    ).distinct()
    assert actual.collect() == [("accepted", "TR", 7)]


def test_line_report_matches_python_json_parser(spark, medium):
    def build_expected_row(line: str | None) -> tuple:
        value = parse_strict_json(line, dict)
        if value is None:
            return ("malformed" if line and line.strip() else "blank",) + (None,) * 6
        timestamp, name, entries = (
            value.get(field)
            for field in ("event_timestamp", "event_name", "event_params")
        )
        if type(timestamp) is not int or type(name) is not str or not name:
            return ("incomplete",) + (None,) * 6
        country = (value.get("geo") or {}).get("country")
        param_count = None if entries is None else len(entries)
        return (
            "accepted",
            timestamp,
            name,
            value.get("user_pseudo_id"),
            get_param_value(entries, "ga_session_id"),
            country,
            param_count,
        )

    lines = run_sql("SELECT * FROM event_lines ORDER BY line_id", medium).to_pylist()
    actual = queries.jsonl_ingest_quarantine(spark, medium).orderBy("line_id").collect()
    assert actual == [
        (row["line_id"], *build_expected_row(row["line"])) for row in lines
    ]


def test_parsed_text_columns_match_python_json_parser(spark, medium):
    array_columns = ("event_params", "items", "item_params", "user_properties")
    column_types = dict.fromkeys(array_columns, list)
    column_types |= dict.fromkeys(
        ("device", "geo", "app_info", "traffic_source", "user_ltv"), dict
    )
    summary = queries.parse_text_columns(spark, medium)
    records = queries.parse_json_records(spark, medium)

    def extract_fields(parsed: dict, names: list[str]) -> list:
        return [
            (parsed[struct] or {}).get(field)
            for struct, field in (name.split("__") for name in names)
        ]

    expected = {"summary": [], "records": [], "keys": []}
    for row in run_sql("SELECT * FROM text_events", medium).to_pylist():
        event_key = [row[name] for name in EVENT_KEY]
        parsed = {
            name: parse_strict_json(row[name], expected_type)
            for name, expected_type in column_types.items()
        }
        error_count = sum(
            row[name] is not None and parsed[name] is None for name in column_types
        )
        sizes = [
            None if parsed[name] is None else len(parsed[name])
            for name in array_columns[:3]
        ]
        params = [
            get_param_value(parsed["event_params"], key)
            for key in ("ga_session_id", "character_name")
        ]
        params.append(get_param_value(parsed["user_properties"], "first_open_time"))
        expected["summary"].append(
            (
                *event_key,
                error_count,
                *sizes,
                *params,
                *extract_fields(parsed, summary.columns[-7:]),
            )
        )
        expected["records"].append(
            (*event_key, *extract_fields(parsed, records.columns[len(EVENT_KEY) :]))
        )
        for name in array_columns:
            keys = {param.get("key") for param in parsed[name] or []} - {None}
            expected["keys"] += [
                (*event_key, name, key, get_param_value(parsed[name], key) is None)
                for key in keys
            ]

    keys = queries.parse_json_lists(spark, medium).selectExpr(
        "* EXCEPT (param_value)", "param_value IS NULL"
    )
    for name, actual in {"summary": summary, "records": records, "keys": keys}.items():
        assert sorted(map(tuple, actual.collect()), key=repr) == sorted(
            expected[name], key=repr
        )


def test_parsing_skips_missing_and_already_nested_columns(spark):
    events = (
        export(spark, event("e", geo={"city": "Bursa"}))
        .drop("device")
        .withColumn("items", lit("{}"))
    )
    parsed_df = json_input.parse_nested_columns(events)
    assert values(parsed_df, "geo.city", "items", "unreadable_columns") == [
        ("Bursa", None, 1)
    ]


def test_csv_special_characters_round_trip_with_spark_and_python_readers(
    spark, tmp_path
):
    texts = [
        "a,b",
        'say "hi"',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        " padded ",
        "back\\slash\\",
        "#çğ😀",
        "null",
    ]
    timestamp = datetime(2025, 12, 6, 1, 2, 3, 4, tzinfo=UTC)
    schema = "`a,b` string, time timestamp, list array<string>"
    df = spark.createDataFrame(
        [(text, timestamp, ["x", "y"]) for text in texts], schema
    )
    csv_files.write_csv(df, f"{tmp_path}/out.csv")

    expected = sorted(
        [text, "2025-12-06 01:02:03.000004+00:00", '["x","y"]'] for text in texts
    )
    assert (
        sorted(map(list, csv_files.read_csv(spark, f"{tmp_path}/out.csv").collect()))
        == expected
    )
    records = []
    for part_file in (tmp_path / "out.csv").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as lines:
            records += list(csv.reader(lines))[1:]
    assert sorted(records) == expected
    assert csv_files.read_headers_from_folder(
        spark, str(tmp_path), ["out.csv", "absent.csv"]
    ) == {"out.csv": df.columns}


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    csv_files.write_csv(
        spark.createDataFrame([(None,), ("x",)], "only string"), str(tmp_path / "out")
    )
    assert csv_files.read_csv(spark, str(tmp_path / "out"), ["only"]).count() == 2


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id long, text string")

    table = MergeTable(spark, str(tmp_path), "id DIV 10")
    table.upsert(make_df((1, "a"), (2, "b"), (11, "c"), (21, "d")), ["id"])
    original_df = table.read()
    changes_df = make_df((2, "B"), (3, "new"), (21, "gone"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(files, "create_text", interrupt)
        table.upsert(changes_df, ["id"])
    assert_tables_equal(table.read(), original_df)

    table.upsert(changes_df, ["id"], keep="text <> 'gone'")
    assert sorted(table.read().collect()) == [(1, "a"), (2, "B"), (3, "new"), (11, "c")]
    assert original_df.count() == 4
    assert [
        path for path in table.read().inputFiles() if path in original_df.inputFiles()
    ] == table.read([1]).inputFiles()
    expire(spark, str(tmp_path), datetime.now(UTC), timedelta(0))
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("data/*/part=*")
    ) == ["part=0", "part=1"]


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "IF(id < 10, 1, 0)")
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "sha1(CAST(id AS STRING)) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.upsert(df, ["id"])
    assert len(table.read([0]).inputFiles()) > 3


def test_with_file_row_is_noop_for_non_file_sources(spark):
    assert files.with_file_row(spark.range(1)).columns == ["id"]


def test_compacting_partial_aggregates_preserves_totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("id").alias("id"))

    table = PartialAggregateTable(
        spark, str(tmp_path), ["key"], sum_by_key, sum_by_key, pieces_per_generation=2
    )
    for batch_id in (1, 2, 3, 3, 4, 5, 6):
        table.append(
            spark.range(batch_id, batch_id + 1).selectExpr("id % 3 AS key", "id"),
            f"{batch_id}",
        )
    assert sorted(table.read().collect()) == [(0, 9), (1, 5), (2, 7)]
    superseded = expire(spark, str(tmp_path), datetime.now(UTC), timedelta(0)).removed
    assert (len(table.read().inputFiles()), len(superseded)) == (2, 2 * 4)


def test_tombstoned_row_stays_deleted_after_partial_and_full_compaction(
    spark, tmp_path
):
    policy = CompactionPolicy.latest_per(["key"], "is_alive", per_generation=2)
    table = VersionHistory(spark, str(tmp_path)).latest()["rows"]
    for version, (key, is_alive) in enumerate(
        [("a", True), *[("b", True)] * 3, ("a", False), ("c", True)], start=1
    ):
        row_df = spark.sql(
            f"SELECT '{key}' AS key, {is_alive} AS is_alive, {version} AS written_in"
        )
        table = policy.appended(table, row_df)
    assert sorted(table.folders) == ["4", "6"] and values(
        policy.read(table), "key", order=["key"]
    ) == ["b", "c"]
    assert values(policy.compacted(table).read(), "key", order=["key"]) == ["b", "c"]
