"""The nightly pipeline: ingest, enrich, summarise and publish."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.labels import Labels
from playtally.plans import erasure
from playtally.plans.editions import LABEL_CHECK
from playtally.plans.enriched_table import EnrichedTable
from playtally.plans.report import Report
from playtally.plans.summary_tables import SummaryTables
from playtally.sources.expiry import ExpiryResult
from playtally.sources.shards import ShardStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRun:
    """A pipeline run that can be safely interrupted and restarted at any point.

    Each stage publishes a version that records its inputs, and reprocesses only what has changed in them since.
    Stages that are already up to date are no-ops.
    """

    spark: SparkSession
    store_folder: str
    tables_folder: str
    report_folder: str
    start_date: date
    today: date
    rules: Rules = DEFAULT_RULES

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        base_path: str,
        start_date: date,
        today: date,
        rules: Rules = DEFAULT_RULES,
    ) -> NightlyRun:
        return cls(
            spark,
            f"{base_path}/store",
            f"{base_path}/tables",
            f"{base_path}/report",
            start_date,
            today,
            rules,
        )

    @property
    def store(self) -> ShardStore:
        return ShardStore(self.spark, self.store_folder)

    @property
    def report(self) -> Report:
        return Report(self.spark, self.report_folder)

    def summaries(self, labels: Labels) -> SummaryTables:
        return open_summary_tables(
            self.store, self.tables_folder, labels, self.start_date, self.rules
        )

    def run(
        self, export_df: DataFrame, catalog_df: DataFrame, labels: Labels
    ) -> DataFrame:
        """Refresh all outputs from the export and return the published KPIs."""
        summaries = self.summaries(labels)
        _run_stage(
            "shard store",
            lambda: self.store.ingest(export_df, catalog_df, self.start_date),
        )
        _run_stage("enriched events", summaries.enriched.refresh)
        _run_stage("summary tables", summaries.refresh)
        snapshot = summaries.edition()
        for row in snapshot.table(LABEL_CHECK).filter("status = 'missing'").collect():
            log.warning(
                "No %s has the label %r, so the figures that count it are too low.",
                row.field_name,
                row.label,
            )
        _run_stage(
            "report", lambda: self.report.publish(snapshot, self.today, self.rules)
        )
        return self.report.read()["kpi_summary"]

    def erase_departed(
        self, labels: Labels, retention_days: int = erasure.RETENTION_DAYS
    ) -> ExpiryResult:
        """Erase from all outputs the players who left more than ``retention_days`` days before ``today``."""
        expired_players = erasure.find_expired_players(
            self.store.read(), self.today, retention_days, self.rules
        )
        return erasure.erase(
            expired_players, self.summaries(labels), self.today, self.report
        )


def open_summary_tables(
    store: ShardStore,
    base_path: str,
    labels: Labels,
    start_date: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> SummaryTables:
    """Open a store's summary tables and the enriched table they derive from, both under ``base_path``."""
    enriched_table = EnrichedTable(
        store, f"{base_path}/enriched_events", labels, start_date, rules
    )
    return SummaryTables(enriched_table, f"{base_path}/summaries")


def _run_stage(name: str, refresh: Callable[[], object]) -> None:
    start_time = time.monotonic()
    if refresh():
        log.info("Updated the %s in %.1f s.", name, time.monotonic() - start_time)
    else:
        log.info("Nothing to do for the %s.", name)
