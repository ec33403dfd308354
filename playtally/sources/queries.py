"""Ingest and archive jobs as named queries. Each writes to ``output``, or to a new scratch directory."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally.dataset import START_DATE, Dataset
from playtally.events.flatten import (
    ParamKeys,
    flatten,
    explode_params,
    struct_field_columns,
)
from playtally.functions.sql import aggregate, to_aliased_columns, is_in, with_columns
from playtally.operators.joins import union_by_name
from playtally.runtime import reliable_checkpoint, make_scratch_path
from playtally.schema import EVENT_KEY, PLAYER_ID, SESSION_ID
from playtally.sources import archive, json_input, shards
from playtally.sources.expiry import GRACE_PERIOD, expire
from playtally.sources.shard_versions import describe_shard_versions
from playtally.sources.shards import SHARD_COLUMN, ShardStore
from playtally.sources.versions import collect_partition_values

# Default run time of the expiry query: the morning after the last late delivery.
EXPIRY_TIME = datetime(2026, 1, 19, 6, tzinfo=UTC)

_LIST_SIZES = {
    "param_count": "array_size(event_params)",
    "item_count": "array_size(items)",
    "item_param_count": "array_size(item_params)",
}


def pending_shards(
    spark: SparkSession, folder: str, start_date: date = START_DATE
) -> DataFrame:
    """Return the daily shards that are not yet in the ingest ledger, with their event counts."""
    dataset = Dataset(spark, folder)
    pending_df = shards.find_pending_shards(
        dataset.table("export_shards"), dataset.table("ingest_ledger"), start_date
    )
    event_counts_df = aggregate(
        dataset.table("game_events"),
        [f"table_id AS {SHARD_COLUMN}"],
        {"event_count": "count(*)"},
    )
    return pending_df.join(event_counts_df, SHARD_COLUMN, "left").fillna(
        0, "event_count"
    )


def incremental_shard_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: date = START_DATE,
) -> DataFrame:
    """Ingest each pending shard once, record it in the ledger, and return a summary per ingested shard."""
    dataset = Dataset(spark, folder)
    store = ShardStore(spark, output or make_scratch_path(spark, "ingest"))
    store.record(dataset.table("ingest_ledger"))
    ingested_shards = store.ingest(
        dataset.table("game_events"), dataset.table("export_shards"), start_date
    )
    summary_df = shards.summarize_shards(store.read()).drop("player_count")
    return (
        shards.create_shard_names_df(spark, ingested_shards)
        .join(summary_df, SHARD_COLUMN, "left")
        .fillna(0, "event_count")
    )


def shard_reload(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all shards, reload those with late-arriving rows, and compare row counts before and after."""
    dataset = Dataset(spark, folder)
    export_df = dataset.table("game_events")
    late_df = dataset.table("late_events")
    store = ShardStore(spark, output or make_scratch_path(spark, "reload"))
    store.write(export_df)
    before_df = reliable_checkpoint(
        shards.summarize_shards(store.read()).selectExpr(
            SHARD_COLUMN, "event_count AS rows_before"
        )
    )
    affected_shards = shards.collect_shard_names(late_df)
    store.reload(
        union_by_name([export_df, late_df.drop("delivered_at")]), affected_shards
    )
    return (
        shards.summarize_shards(store.read())
        .join(before_df, SHARD_COLUMN, "left")
        .selectExpr(
            SHARD_COLUMN,
            f"{is_in(SHARD_COLUMN, affected_shards)} AS reloaded",
            "coalesce(rows_before, 0L) AS rows_before",
            "event_count AS rows_after",
            "player_count AS players_after",
            "last_timestamp",
        )
    )


def store_version_expiry(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    now: datetime = EXPIRY_TIME,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Write the shards, append each late delivery as a version, expire old versions, and return the version audit."""
    dataset = Dataset(spark, folder)
    store = ShardStore(spark, output or make_scratch_path(spark, "versions"))
    late_df = dataset.table("late_events")
    delivery_micros = sorted(
        map(int, collect_partition_values(late_df, "unix_micros(delivered_at)"))
    )
    delivery_times = [
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
        for micros in delivery_micros
    ]
    store.write(dataset.table("game_events"), at=min([*delivery_times, now]))
    for micros, time in zip(delivery_micros, delivery_times):
        store.append(
            late_df.filter(f"unix_micros(delivered_at) = {micros}").drop(
                "delivered_at"
            ),
            time.isoformat(),
            time,
        )
    expire(spark, store.folder, now, grace)
    return describe_shard_versions(store)


def raw_archive_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the nested events as JSON Lines and Parquet, and return control totals read back from each format."""
    output = output or make_scratch_path(spark, "archive")
    archive.write_archive(Dataset(spark, folder).table("game_events"), output)
    return archive.compute_control_totals(spark, output)


def jsonl_ingest_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a JSON Lines export, quarantine invalid lines, and return the status of every line."""
    lines_df = Dataset(spark, folder).table("event_lines")
    events_df, quarantine_df = json_input.load_lines(
        lines_df, output or make_scratch_path(spark, "lines")
    )
    events_df = with_columns(events_df, _LIST_SIZES)
    accepted_df = flatten(
        events_df, ParamKeys.of("ga_session_id"), keep=["line_id", "param_count"]
    ).selectExpr(
        "line_id",
        f"'{json_input.ACCEPTED}' AS status",
        "event_timestamp",
        "event_name",
        PLAYER_ID,
        f"{SESSION_ID} AS session_id",
        "geo__country AS country",
        "param_count",
    )
    return union_by_name([accepted_df, quarantine_df.select("line_id", "status")])


def parse_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse nested columns stored as JSON strings, flatten the events, and count the columns that failed to parse."""
    parsed_df = json_input.parse_nested_columns(
        Dataset(spark, folder).table("text_events")
    )
    param_keys = ParamKeys(
        {
            "event_params": ["ga_session_id", "character_name"],
            "user_properties": ["first_open_time"],
        }
    )
    count_columns = ["unreadable_columns", *_LIST_SIZES]
    return flatten(
        with_columns(parsed_df, _LIST_SIZES), param_keys, keep=count_columns
    ).selectExpr(
        *EVENT_KEY,
        *count_columns,
        SESSION_ID,
        "event_params__character_name",
        "user__first_open_time",
        "device__mobile_marketing_name",
        "device__time_zone_offset_seconds",
        "geo__country",
        "geo__city",
        "app_info__version",
        "traffic_source__source",
        "user_ltv__revenue",
    )


def parse_json_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse parameter arrays stored as JSON strings and explode them into long format."""
    parsed_df = json_input.parse_nested_columns(
        Dataset(spark, folder).table("text_events")
    )
    return explode_params(parsed_df, *EVENT_KEY)


def parse_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse structs stored as JSON strings and flatten each field into a column."""
    parsed_df = json_input.parse_nested_columns(
        Dataset(spark, folder).table("text_events")
    )
    fields = {}
    for struct_name in ("device", "geo", "app_info", "traffic_source", "user_ltv"):
        fields |= struct_field_columns(
            struct_name, parsed_df.schema[struct_name].dataType
        )
    return parsed_df.select(*EVENT_KEY, *to_aliased_columns(fields))
