"""Datasets for the report's six pages, published atomically as one version."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.partitions import EVENT_DATETIME_PARTITION
from playtally.functions.sql import aggregate, literal, with_columns
from playtally.operators.joins import union_by_name
from playtally.plans.editions import SummarySnapshot, select_static_columns
from playtally.plans.summary_tables import NEWEST, RATIO_TOTALS, SESSION_KINDS, TALLIES
from playtally.runtime import reliable_checkpoint, map_concurrently
from playtally.sources.versions import VersionHistory, Snapshot, Version
from playtally.summaries import (
    charts,
    days,
    incidents,
    kpis,
    player_state,
    players,
    questions,
    sessions,
    tallies,
)

# The page on which each dataset appears.
PAGE_BY_DATASET = {
    "kpi_summary": "main",
    "daily_series": "users",
    "churned_user_last_events": "users",
    "newest_users": "users",
    "session_duration_histogram": "sessions",
    "session_last_event_counts": "sessions",
    "question_heatmaps": "questions",
    "by_ads": "ads",
    "latest_technical_events": "technical",
}


class _ReportSources(NamedTuple):
    """Inputs for every report dataset except the ad table."""

    kpis: DataFrame
    days: DataFrame
    last_actions: DataFrame
    newest: DataFrame
    session_kinds: DataFrame
    ratio_totals: DataFrame
    errors: DataFrame


@dataclass(frozen=True)
class Report:
    """A versioned directory with each dataset under ``<page>/<dataset>``.

    Publishing writes alongside the previous version, then commits all datasets atomically with a single file.
    Readers never see a missing dataset or a mix of versions, even if a run fails partway through.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict[str, DataFrame]:
        """Return the datasets of the latest version, keyed by name."""
        version = self._latest()
        return {
            name: version[f"{page}/{name}"].read()
            for name, page in PAGE_BY_DATASET.items()
        }

    def contents(self) -> DataFrame:
        """Read back each published dataset and return its name, page and row count."""
        return union_by_name(
            aggregate(
                df,
                [],
                {
                    "dataset": literal(name),
                    "page": literal(PAGE_BY_DATASET[name]),
                    "row_count": "count(*)",
                },
            )
            for name, df in self.read().items()
        )

    def publish(
        self, snapshot: SummarySnapshot, today: date, rules: Rules = DEFAULT_RULES
    ) -> bool:
        """Publish from stored summaries and return True, or False if already published for this snapshot and date.

        Neither events nor the player table are read, and only the ad table's changed date partitions are copied.
        """
        previous = self._latest()
        summary_version = snapshot.version
        lineage = f"{summary_version.stamp} on {today}"
        if previous.notes.get("made_from") == lineage:
            return False
        sources = _ReportSources(
            select_static_columns(summary_version["kpi_summary"]),
            select_static_columns(summary_version["by_date"]),
            tallies.last_actions(summary_version[TALLIES].read()),
            *(
                summary_version[name].read()
                for name in (NEWEST, SESSION_KINDS, RATIO_TOTALS)
            ),
            _read_recent_errors(summary_version),
        )

        def sync_ad_partitions(published: Snapshot) -> Snapshot:
            ad_table = summary_version["by_ads"]
            unchanged = ad_table.without(
                ad_table.changed_since(previous.notes.get("ads", {}))
            ).folders
            return published.only(unchanged).with_parted(
                with_columns(
                    ad_table.without(unchanged).read(),
                    {"part": EVENT_DATETIME_PARTITION},
                )
            )

        self._publish(
            previous,
            sources,
            sync_ad_partitions,
            today,
            rules,
            made_from=lineage,
            ads=summary_version["by_ads"].folders,
        )
        return True

    def publish_from_events(
        self, enriched_df: DataFrame, today: date, rules: Rules = DEFAULT_RULES
    ) -> None:
        """Publish directly from enriched events. They are scanned several times, so materialise them first."""
        players_df = reliable_checkpoint(players.player_table(enriched_df, rules))
        sources = _ReportSources(
            kpis.kpi_row(enriched_df, rules),
            days.build_daily_table(enriched_df, rules),
            with_columns(players_df, {"players": "1"}),
            players_df,
            reliable_checkpoint(
                charts.session_kinds(sessions.session_table(enriched_df, rules))
            ),
            questions.ratio_totals(questions.question_table(enriched_df, rules)),
            enriched_df,
        )
        ads_df = incidents.ad_table(enriched_df)
        self._publish(
            self._latest(),
            sources,
            lambda published: published.only([]).with_partition(ads_df),
            today,
            rules,
        )

    def _publish(
        self,
        previous: Version,
        sources: _ReportSources,
        write_ads: Callable[[Snapshot], Snapshot],
        today: date,
        rules: Rules,
        **metadata: Any,
    ) -> None:
        builders = {
            "kpi_summary": lambda: sources.kpis,
            "daily_series": lambda: days.unpivot_daily_metrics(sources.days),
            "churned_user_last_events": lambda: charts.count_inactive_players_by_last_event(
                sources.last_actions, today, rules, weight="players"
            ),
            "newest_users": lambda: charts.newest_players(
                player_state.published(sources.newest)
            ),
            "session_duration_histogram": lambda: charts.duration_histogram(
                sources.session_kinds, weight="sessions"
            ),
            "session_last_event_counts": lambda: charts.count_sessions_by_last_event(
                sources.session_kinds, weight="sessions"
            ),
            "question_heatmaps": lambda: questions.heatmaps_from(sources.ratio_totals),
            "latest_technical_events": lambda: incidents.get_latest_errors(
                sources.errors
            ),
        }

        def write_dataset(name: str) -> Snapshot:
            published = previous[f"{PAGE_BY_DATASET[name]}/{name}"]
            return (
                published.with_partition(builders[name]())
                if name in builders
                else write_ads(published)
            )

        previous.publish_next(
            map_concurrently(self.spark, write_dataset, PAGE_BY_DATASET), **metadata
        )

    def _latest(self) -> Version:
        return VersionHistory(self.spark, self.folder).latest()


def _read_recent_errors(summary_version: Version) -> DataFrame:
    """Read only as many of the error table's most recent date partitions as are needed to cover the latest errors."""
    daily_counts_df = tallies.count_errors_per_day(
        summary_version[TALLIES].read()
    ).selectExpr("unix_date(event_date) AS day", "errors")
    recent_days = daily_counts_df.orderBy("day", ascending=False).take(
        incidents.LATEST_ERRORS_LIMIT
    )
    running_totals = accumulate((row.errors for row in recent_days), initial=0)
    partitions = [
        row.day
        for row, running_total in zip(recent_days, running_totals)
        if running_total < incidents.LATEST_ERRORS_LIMIT
    ]
    return summary_version["technical_events"].only(partitions).read()
