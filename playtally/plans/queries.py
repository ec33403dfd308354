"""Jobs exposed as named queries. Each writes under ``output``, or a new scratch path, and reads its result back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.dataset import START_DATE, TODAY, Dataset
from playtally.events.enrich import MAIN_COLUMNS, enrich_export
from playtally.functions.sql import aggregate, literal
from playtally.operators.joins import union_by_name
from playtally.plans import csv_export, dashboards, editions, erasure, warehouse
from playtally.plans.enriched_table import EnrichedTable, compute_daily_totals
from playtally.plans.incremental import (
    IncrementalPlayerTable,
    IncrementalSessionTable,
    DeduplicatedEventTable,
)
from playtally.plans.nightly import NightlyRun, open_summary_tables
from playtally.plans.report import Report
from playtally.plans.summary_tables import SummaryTables
from playtally.runtime import reliable_checkpoint, make_scratch_path, tuned
from playtally.schema import EVENT_KEY
from playtally.sources import csv_files, files, shards

# The last shard of each batch except the final one.
BATCH_ENDS = ("events_20251215", "events_20260105")
# The last shard in the enriched table's initial load.
HISTORY_END = "events_20260114"
# The shard that arrives the night after the initial summary build.
NEWEST_SHARD = "events_20260115"


@tuned
def nightly_report_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: date = START_DATE,
    today: date = TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest new shards, enrich, build the summary tables and publish the report. Return the published KPIs."""
    dataset = Dataset(spark, folder, rules)
    pipeline = NightlyRun.under(
        spark, output or make_scratch_path(spark, "nightly"), start_date, today, rules
    )
    return pipeline.run(
        dataset.table("game_events"), dataset.table("export_shards"), dataset.labels
    )


def enrich_events(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: date | None = START_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write flattened, enriched and labelled events from ``start_date`` onwards. Return their main columns."""
    dataset = Dataset(spark, folder, rules)
    target_path = f"{output or make_scratch_path(spark, 'enrich')}/enriched_events"
    return files.store(
        enrich_export(dataset.export, dataset.labels, start_date, rules), target_path
    ).selectExpr(*MAIN_COLUMNS)


@tuned
def enriched_incremental_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: date = START_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich historical, new and reloaded shards in successive runs. Return the daily totals after each run."""
    dataset = Dataset(spark, folder, rules)
    output = output or make_scratch_path(spark, "refresh")
    is_daily = shards.is_daily_shard("table_id", start_date)
    export_df = dataset.table("game_events").filter(is_daily)
    late_df = dataset.table("late_events").filter(is_daily)
    loads = [
        (export_df, shards.collect_shard_names(export_df.filter(batch_filter)))
        for batch_filter in shards.ranges([HISTORY_END])
    ]
    loads.append(
        (
            union_by_name([export_df, late_df.drop("delivered_at")]),
            shards.collect_shard_names(late_df),
        )
    )

    store = shards.ShardStore(spark, f"{output}/store")
    table = EnrichedTable(
        store, f"{output}/enriched_events", dataset.labels, start_date, rules
    )
    run_totals = []
    for run_no, (source_df, shard_names) in enumerate(loads, start=1):
        store.reload(source_df, shard_names)
        refresh_no = table.refresh()
        run_totals.append(
            compute_daily_totals(table.read(), refresh_no).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return union_by_name(run_totals)


def summary_tables_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the seven summary tables from one set of enriched events. Return their control totals."""
    with files.stored_meanwhile(
        _load_summary_inputs(Dataset(spark, folder, rules))
    ) as enriched_df:
        snapshot = warehouse.write_summary_tables(
            enriched_df, output or make_scratch_path(spark, "tables"), rules
        )
    return warehouse.compute_control_totals(_read_summary_tables(snapshot))


def report_datasets_publish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the datasets for the report's six pages. Return each dataset's page and row count."""
    report = Report(spark, output or make_scratch_path(spark, "report"))
    with files.stored_meanwhile(
        _load_summary_inputs(Dataset(spark, folder, rules))
    ) as enriched_df:
        report.publish_from_events(enriched_df, today, rules)
    return report.contents()


@tuned
def summary_change_feed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: date = START_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the summaries as shards are added, appended to and removed. Return each run's totals and changes."""
    dataset = Dataset(spark, folder, rules)
    output = output or make_scratch_path(spark, "editions")
    export_df = dataset.table("game_events")
    store = shards.ShardStore(spark, f"{output}/store")
    late_df = dataset.table("late_events").drop("delivered_at")
    is_out_of_scope = f"NOT ({shards.is_daily_shard('table_id', start_date)})"
    store_updates = [
        lambda: store.write(export_df.filter(f"table_id <> {literal(NEWEST_SHARD)}")),
        lambda: store.reload(export_df, [NEWEST_SHARD]),
        lambda: store.append_unseen(late_df, export_df, "unseen late events"),
        lambda: store.withdraw(
            shards.collect_shard_names(store.read().filter(is_out_of_scope))
        ),
    ]
    summaries = open_summary_tables(
        store, f"{output}/tables", dataset.labels, rules=rules
    )
    run_totals = []
    for run_no, update_store in enumerate(store_updates, start=1):
        update_store()
        refreshed_tables, snapshot = (
            editions.TABLES if summaries.refresh() else ()
        ), summaries.edition()
        tables = {
            name: editions.select_static_columns(snapshot.version[name])
            for name in editions.TABLES
        }
        totals_df = warehouse.compute_control_totals(
            tables, {name: snapshot.changes(name) for name in refreshed_tables}
        )
        run_totals.append(totals_df.selectExpr(f"{run_no} AS run_no", "*"))
    return union_by_name(run_totals)


@tuned
def player_erasure(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = TODAY,
    days: int = erasure.RETENTION_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Erase players past retention from a store and its tables, and reject their late events. Return row counts."""
    dataset = Dataset(spark, folder, rules)
    output = output or make_scratch_path(spark, "erasure")
    store = shards.ShardStore(spark, f"{output}/store")
    late_df = dataset.table("late_events").drop("delivered_at")
    summaries = open_summary_tables(
        store, f"{output}/tables", dataset.labels, rules=rules
    )
    store.write(dataset.table("game_events"))
    summaries.refresh()
    initial_counts_df = reliable_checkpoint(
        _count_rows(store.read(), "before", summaries)
    )

    erasure.erase(
        erasure.find_expired_players(store.read(), today, days, rules), summaries, today
    )
    retained_counts_df = _count_rows(store.read(), "kept")
    store.append(late_df, "late events")
    summaries.refresh()

    counts_df = union_by_name(
        [
            initial_counts_df,
            retained_counts_df,
            _count_rows(late_df, "sent"),
            _count_rows(store.read(), "after", summaries),
        ]
    )
    agg_exprs = {
        "rows_before": "sum(before)",
        "rows_after": "sum(after)",
        "rows_erased": "IF(table_name = 'store', sum(before - kept), NULL)",
        "rows_refused": "IF(table_name = 'store', sum(kept + sent - after), NULL)",
    }
    return aggregate(
        counts_df.fillna(0), ["table_name", shards.SHARD_COLUMN], agg_exprs
    )


def derived_csv_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export ``play_events`` and its derived tables as CSV, matching earlier headers. Return a summary of each file."""
    dataset = Dataset(spark, folder, rules)
    headers = csv_files.read_headers_from_table(
        dataset.table("csv_headers"), csv_export.FILE_NAMES
    )
    events_df = files.with_file_row(dataset.table("play_events"))
    return csv_export.export_csv(
        events_df,
        output or make_scratch_path(spark, "csv"),
        dataset.edition_rules,
        headers,
    )


def drop_raw_columns(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return enriched events without raw epoch timestamps, superseded units and unused fields."""
    dataset = Dataset(spark, folder, rules)
    return dashboards.without_raw_columns(
        enrich_export(dataset.export, dataset.labels, rules=rules)
    )


def presentation_columns(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the dashboard columns of the enriched events, ordered and renamed to their display names."""
    dataset = Dataset(spark, folder, rules)
    display_names = dashboards.read_display_names(dataset.table("column_titles"))
    enriched_df = enrich_export(dataset.export, dataset.labels, rules=rules)
    return dashboards.apply_display_names(
        dashboards.select_display_columns(enriched_df, display_names), display_names
    )


def presentation_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write enriched events with their dashboard display names. Return each column's completeness."""
    dataset = Dataset(spark, folder, rules)
    display_names = dashboards.read_display_names(dataset.table("column_titles"))
    enriched_df = enrich_export(dataset.export, dataset.labels, rules=rules)
    return dashboards.export_presentation(
        enriched_df, display_names, output or make_scratch_path(spark, "presentation")
    )


def topic_views(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write nine topic views of the enriched events. Return each view's daily row and player counts."""
    dataset = Dataset(spark, folder, rules)
    display_names = dashboards.read_display_names(dataset.table("column_titles"))
    return dashboards.export_topic_views(
        dataset.enriched(), display_names, output or make_scratch_path(spark, "views")
    )


def players_view_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date | datetime | None = TODAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return every event with its player's lifetime, churn, retention and status."""
    view_df = dashboards.players_view(
        Dataset(spark, folder, rules).labelled("ga_session_id"), today, rules
    )
    return files.store(
        view_df, f"{output or make_scratch_path(spark, 'views')}/players_view"
    )


def late_events_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated export and upsert late events. Return every event with its merge action."""
    dataset = Dataset(spark, folder)
    event_table = DeduplicatedEventTable(
        spark, output or make_scratch_path(spark, "unique-events")
    )
    event_table.merge(dataset.table("game_events"))
    event_table.merge(dataset.table("late_events"))
    return event_table.read().selectExpr(
        *EVENT_KEY, "table_id", "geo.country AS country", "delivered_at", "merge_action"
    )


def sessions_incremental_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the session table, then recompute the sessions affected by late events. Return the full table."""
    dataset = Dataset(spark, folder, rules)
    session_table = IncrementalSessionTable(
        spark, output or make_scratch_path(spark, "sessions"), dataset.labels, rules
    )
    session_table.build(dataset.export)
    session_table.refresh(dataset.export, dataset.table("late_events"))
    return session_table.read()


def users_incremental_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_ends: Sequence[str] = BATCH_ENDS,
) -> DataFrame:
    """Build a player table from successive batches of shards, reading each once. Return the final table."""
    export_df = Dataset(spark, folder).table("game_events")
    player_table = IncrementalPlayerTable(
        spark, output or make_scratch_path(spark, "players")
    )
    for batch_filter in shards.ranges(batch_ends):
        player_table.merge(batch_filter, export_df.filter(batch_filter))
    return player_table.read()


def _load_summary_inputs(dataset: Dataset) -> DataFrame:
    return dataset.enriched().selectExpr(*warehouse.SUMMARY_INPUTS)


def _read_summary_tables(snapshot: editions.SummarySnapshot) -> dict[str, DataFrame]:
    return {
        name: editions.select_static_columns(snapshot.version[name])
        for name in warehouse.SUMMARY_TABLES
    }


def _count_rows(
    events_df: DataFrame, count_column: str, summaries: SummaryTables | None = None
) -> DataFrame:
    """Count the rows in each shard and, if ``summaries`` is given, in the enriched and summary tables."""
    shard_counts_df = aggregate(
        events_df,
        ["'store' AS table_name", f"table_id AS {shards.SHARD_COLUMN}"],
        {count_column: "count(*)"},
    )
    if summaries is None:
        return shard_counts_df
    tables = {
        "enriched_events": summaries.enriched.read(),
        **_read_summary_tables(summaries.edition()),
    }
    totals_df = warehouse.compute_control_totals(tables)
    return union_by_name(
        [
            shard_counts_df,
            totals_df.selectExpr("table_name", f"row_count AS {count_column}"),
        ]
    )
