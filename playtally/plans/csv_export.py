"""CSV export of summary tables built from prelabelled events, optionally matching an earlier export's headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.prelabelled import (
    FEATURE_COLUMNS,
    enrich_prelabelled,
    standardize,
)
from playtally.functions.sql import aggregate, identifier, literal
from playtally.operators.columns import conform_to_header, normalize_names
from playtally.operators.joins import union_by_name
from playtally.plans.warehouse import SUMMARY_TABLES
from playtally.runtime import map_concurrently
from playtally.schema import FILE_ROW
from playtally.sources import csv_files, files
from playtally.summaries import onboarding, players

EVENTS_FILE = "processed_data.csv"
_TABLE_FILES = {
    "by_users_data.csv": players.extended_player_table,
    "users_meta_data.csv": onboarding.onboarding_table,
    **{
        f"{name}_data.csv": SUMMARY_TABLES[name]
        for name in (
            "by_sessions",
            "by_questions",
            "by_ads",
            "by_date",
            "technical_events",
        )
    },
}
FILE_NAMES = (EVENTS_FILE, *_TABLE_FILES)


def export_csv(
    events: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    headers: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Export processed events and seven summary tables from flat, labelled events, and return stats for each output.

    Each output is a folder of CSV part files, read back to compute its stats. An output listed in ``headers``
    gets exactly those columns, so it stays compatible with consumers of the earlier export.
    """
    spark, headers = events.sparkSession, headers or {}
    exported_columns = dict.fromkeys(
        [*normalize_names(events.drop(FILE_ROW)).columns, *FEATURE_COLUMNS]
    )

    def export_file(name: str) -> DataFrame:
        if name == EVENTS_FILE:
            df = enriched.selectExpr(*map(identifier, exported_columns))
        else:
            df = _TABLE_FILES[name](enriched, rules)
        if name in headers:
            df = conform_to_header(df, headers[name])
        csv_files.write_csv(df, f"{folder}/{name}")
        return _summarize_file(
            name,
            csv_files.read_csv(spark, f"{folder}/{name}", df.columns),
            name in headers,
        )

    with files.stored_meanwhile(
        enrich_prelabelled(standardize(events), rules)
    ) as enriched:
        return union_by_name(map_concurrently(spark, export_file, FILE_NAMES))


def _summarize_file(name: str, df: DataFrame, has_target_header: bool) -> DataFrame:
    columns = [f"_{index}" for index in range(len(df.columns))]
    non_empty_count_sql = f"coalesce(sum(size(filter(array({', '.join(columns)}), cell -> cell <> ''))), 0L)"
    metrics = {
        "file_name": literal(name),
        "row_count": "count(*)",
        "mirrored": literal(has_target_header),
        "column_count": (
            literal(len(columns)) if has_target_header else "CAST(NULL AS INT)"
        ),
        "filled_cells": (
            non_empty_count_sql if has_target_header else "CAST(NULL AS BIGINT)"
        ),
    }
    return aggregate(df.toDF(*columns), [], metrics)
