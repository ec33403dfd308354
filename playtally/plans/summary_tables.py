"""Incrementally maintain the summary tables and KPIs, matching a full rebuild at a cost that scales with the changes.

Refreshing the enriched table yields before and after images of each affected session. No other events are read.

- Session, question and event-level tables rewrite the partitions that contain those sessions.
- The player table appends a delta with the updated rows of the affected players (see ``player_state``).
- The most active and newest players are selected from those rows and the previous top K (see ``leaders``).
- The daily table, KPIs and label check derive from small additive aggregates, updated by delta (see ``tallies``).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from playtally.functions.partitions import (
    EVENT_DATETIME_PARTITION,
    session_day_partition,
)
from playtally.functions.sql import aggregate, with_columns
from playtally.operators.changes import WEIGHT, ChangeSet
from playtally.operators.joins import build_key_set, union_by_name, semi_join, anti_join
from playtally.operators.leaders import TopK
from playtally.plans.editions import (
    LABEL_CHECK,
    PLAYER_PIECES,
    TABLES,
    SummarySnapshot,
    feed_name,
    select_static_columns,
)
from playtally.plans.enriched_table import UNIT_KEY, EnrichedTable, RefreshChanges
from playtally.plans.warehouse import SUMMARY_INPUTS
from playtally.runtime import reliable_checkpoint, run_concurrently
from playtally.schema import FILE_ROW, HAS_PLAYER, PLAYER_ID, SESSION_KEY, SESSION_ID
from playtally.sources import files
from playtally.sources.partial_table import WRITTEN_IN, CompactionPolicy
from playtally.sources.shards import DIGEST_COLUMN
from playtally.sources.versions import (
    VersionHistory,
    Snapshot,
    Version,
    collect_partition_values,
)
from playtally.summaries import (
    charts,
    incidents,
    player_state,
    questions,
    required_labels,
    sessions,
    tallies,
)

# Internal state tables stored in each version alongside the published tables.
SESSION_PARTS = "state/session_parts"
CHARACTERS = "state/characters"
TALLIES = "state/tallies"
SESSION_KINDS = "state/session_kinds"
RATIO_TOTALS = "state/ratio_totals"
MOST_ACTIVE = "state/most_active"
NEWEST = "state/newest"

_SESSION_DAY_PARTITION = session_day_partition(SESSION_ID)
# Partition of an event's partial aggregate: the session start date, or the event date if there is no session id.
_EVENT_PARTITION = session_day_partition(
    f"coalesce({SESSION_ID}, unix_seconds(event_datetime))"
)
_CHARACTER_PIECES = CompactionPolicy(
    lambda rows: aggregate(rows, player_state.CHARACTER_KEY, {"events": "sum(events)"}),
    keep="events > 0",
)
_TOP_K_SPECS = {
    MOST_ACTIVE: TopK(sessions.DURATION, PLAYER_ID, sessions.MOST_ACTIVE_LIMIT),
    NEWEST: TopK("first_event_date", PLAYER_ID, charts.NEWEST_PLAYERS_LIMIT),
}


class SummaryTables:
    """Versioned summary tables derived from an enriched table. Read them with :class:`SummarySnapshot`."""

    def __init__(self, enriched: EnrichedTable, path: str):
        self.enriched = enriched
        self.history = VersionHistory(enriched.store.spark, path)

    def edition(self) -> SummarySnapshot:
        return SummarySnapshot(self.history.latest())

    def refresh(self) -> int | None:
        """Refresh from the shard store and return the new version number, or None if already up to date.

        All tables and their change feeds are committed atomically. A full rebuild happens only if the
        settings changed, or if the enriched events behind the previous version have since expired.
        """
        self.enriched.refresh()
        source = self.enriched.history.latest()
        previous = self.history.latest()
        if (source_stamp := previous.notes.get("made_from")) == source.stamp:
            return None
        previous_source = self.enriched.history.stamped(source_stamp)
        if changes := previous_source and self.enriched.reworked(
            previous_source, source
        ):
            with _ChangeScope.by(changes, previous["by_users"]) as scope:
                tables = _SnapshotWriter(
                    self.enriched, previous, scope.events, scope
                ).run()
        else:
            tables = _SnapshotWriter(
                self.enriched,
                previous,
                ChangeSet(None, _select_inputs(source["events"].read())),
            ).run()
        return previous.publish_next(tables, made_from=source.stamp).number

    def purge(self) -> None:
        """Refresh, then republish with change feeds dropped and deltas compacted so that no deleted rows remain."""
        self.refresh()
        source_stamp = self.enriched.purge().stamp
        version = self.history.latest()
        policies = {"by_users": PLAYER_PIECES, CHARACTERS: _CHARACTER_PIECES}
        retained_names = version.stored.keys() - set(map(feed_name, TABLES))
        tables = [
            (
                policies[name].compacted(version[name])
                if name in policies
                else version[name]
            )
            for name in sorted(retained_names)
        ]
        version.publish_next(tables, made_from=source_stamp)


def _select_inputs(enriched: DataFrame) -> DataFrame:
    """Select the summary inputs. Duplicates are interchangeable, so the content hash orders rows stably across reloads."""
    inputs_df = enriched.selectExpr(*SUMMARY_INPUTS, "lone_event", DIGEST_COLUMN)
    return with_columns(inputs_df, {FILE_ROW: DIGEST_COLUMN, "home": _EVENT_PARTITION})


class _ChangeScope(NamedTuple):
    """The unit keys, partitions and players affected by changed events, plus those players' existing rows.

    ``losers`` holds the players who had an event removed, or None if there are none.
    """

    events: ChangeSet
    units: DataFrame
    homes: Collection[str]
    days: Collection[str]
    players: DataFrame
    losers: DataFrame | None
    player_rows: DataFrame

    @classmethod
    @contextmanager
    def by(
        cls, changes: RefreshChanges, player_table: Snapshot
    ) -> Iterator[_ChangeScope]:
        """Yield the scope of ``changes``. Removed rows may belong to erased players, so they are only stored until exit."""
        with files.stored_meanwhile(
            changes.events.through(_select_inputs).weighted()
        ) as events_df:
            player_events_df = events_df.filter(HAS_PLAYER)
            removed_df = aggregate(
                player_events_df,
                [PLAYER_ID, DIGEST_COLUMN],
                {"copies": f"sum({WEIGHT})"},
            ).filter("copies < 0")
            session_partitions, date_partitions, player_ids, recompute_ids = (
                run_concurrently(
                    player_table.spark,
                    lambda: collect_partition_values(events_df, "home"),
                    lambda: collect_partition_values(
                        events_df, EVENT_DATETIME_PARTITION
                    ),
                    lambda: build_key_set(player_events_df, [PLAYER_ID]),
                    lambda: (
                        None
                        if removed_df.isEmpty()
                        else build_key_set(removed_df, [PLAYER_ID])
                    ),
                )
            )
            with files.stored_meanwhile(
                PLAYER_PIECES.read(player_table, player_ids)
            ) as players_df:
                yield cls(
                    ChangeSet.of_weighted(events_df),
                    changes.units,
                    session_partitions,
                    date_partitions,
                    player_ids,
                    recompute_ids,
                    players_df,
                )

    def sources(
        self, changed_parts: DataFrame, all_parts: Snapshot
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the weighted partial aggregates and prior state needed to compute the updated player rows.

        Players with a removed event keep only their id and are recomputed from all of their partial aggregates.
        """
        partials_df, prior_state_df = semi_join(
            changed_parts, self.players, [PLAYER_ID]
        ), player_state.contributions_from_stored_rows(self.player_rows)
        if self.losers is None:
            return partials_df, [prior_state_df]
        partials_df, prior_state_df = (
            anti_join(df, self.losers, [PLAYER_ID])
            for df in (partials_df, prior_state_df)
        )
        partitions_df = semi_join(
            self.player_rows, self.losers, [PLAYER_ID]
        ).selectExpr("explode(homes) AS home")
        pruned_table = all_parts.only(
            {*collect_partition_values(partitions_df, "home"), *self.homes}
        )
        recompute_df = ChangeSet(
            None, semi_join(pruned_table.read(), self.losers, [PLAYER_ID])
        ).weighted()
        return partials_df.unionByName(recompute_df), [prior_state_df, self.losers]


class _SnapshotWriter:
    """Writes the tables of one version. Without a ``scope``, it does a full rebuild from all events."""

    def __init__(
        self,
        enriched: EnrichedTable,
        previous: Version,
        events: ChangeSet,
        scope: _ChangeScope | None = None,
    ):
        self._spark = enriched.store.spark
        self._labels = enriched.labels
        self._rules = enriched.rules
        self._previous = previous
        self._events = events
        self._touched = scope
        self._base = previous if scope else Version(previous.history)
        self._homes, self._days = (scope.homes, scope.days) if scope else ((), ())
        self._written: list[Snapshot] = []

    def run(self) -> list[Snapshot]:
        run_concurrently(
            self._spark,
            self._players_and_totals,
            self._sessions,
            self._questions,
            lambda: self._listed_events("by_ads", incidents.ad_table),
            lambda: self._listed_events("technical_events", incidents.ordered_errors),
        )
        return sorted(self._written, key=lambda table: table.name)

    def _listed_events(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        changes = self._events.through(transform)
        self._feed(
            self._rewrite(
                name,
                EVENT_DATETIME_PARTITION,
                self._days,
                changes.applied_to(self._stored(name, self._days)),
            )
        )

    def _sessions(self) -> None:
        sessions_df = sessions.session_table(self._events.after, self._rules)
        table = self._replace_units(
            "by_sessions", _SESSION_DAY_PARTITION, sessions_df, SESSION_KEY
        )
        self._feed_and_count(
            table, SESSION_KINDS, charts.session_kinds, charts.SESSION_CHART_DIMENSIONS
        )

    def _questions(self) -> None:
        """Update question counts additively. Players may share a session id, so a row can include unaffected sessions."""
        changes = self._events.through(
            lambda events: questions.count_question_events(
                events, self._rules, events="count(*)"
            )
        )
        counts_df = changes.added_to(
            self._stored("by_questions", self._homes),
            questions.question_key_columns(self._rules),
        )
        table = self._rewrite(
            "by_questions",
            _SESSION_DAY_PARTITION,
            self._homes,
            questions.with_ratios(counts_df),
        )
        self._feed_and_count(
            table,
            RATIO_TOTALS,
            questions.ratio_totals,
            list(questions.QUESTION_COLUMNS),
        )

    def _players_and_totals(self) -> None:
        partials_df = player_state.session_parts(
            self._events.after, [*UNIT_KEY, "home"], self._rules
        )
        character_counts_df = self._events.through(
            player_state.character_counts
        ).added_to(None, player_state.CHARACTER_KEY)
        parts, character_table, event_metrics_df = run_concurrently(
            self._spark,
            lambda: self._replace_units(SESSION_PARTS, "home", partials_df, UNIT_KEY),
            lambda: self._keep(
                _CHARACTER_PIECES.appended(self._base[CHARACTERS], character_counts_df)
            ),
            lambda: reliable_checkpoint(
                tallies.compute_event_metrics(self._events.weighted(), self._rules)
            ),
        )
        (player_table, player_changes), session_metrics_df = run_concurrently(
            self._spark,
            lambda: self._players(parts, character_table),
            lambda: reliable_checkpoint(
                tallies.compute_session_metrics(
                    self._change(parts).weighted(), self._rules
                )
            ),
        )
        player_metrics_df = tallies.compute_player_metrics(
            player_changes.weighted(), self._rules
        )
        run_concurrently(
            self._spark,
            lambda: self._totals(
                union_by_name([event_metrics_df, session_metrics_df, player_metrics_df])
            ),
            lambda: self._feed(
                player_table,
                (
                    player_changes.through(player_state.published)
                    if self._touched
                    else None
                ),
            ),
            lambda: self._most_active(
                self._leaders(
                    MOST_ACTIVE,
                    player_state.ranked_time,
                    player_table,
                    player_changes.after,
                )
            ),
            lambda: self._leaders(
                NEWEST, player_state.published, player_table, player_changes.after
            ),
        )

    def _players(
        self, parts: Snapshot, character_table: Snapshot
    ) -> tuple[Snapshot, ChangeSet]:
        """Append a delta for the affected players, and return the player table with the changes to their rows."""
        weighted_partials_df = self._change(parts).weighted()
        prior_state = []
        player_ids = None
        before_df = None
        if self._touched:
            weighted_partials_df, prior_state = self._touched.sources(
                weighted_partials_df, parts
            )
            player_ids = self._touched.players
            before_df = self._touched.player_rows
        contributions = [
            player_state.contributions_from_session_parts(
                weighted_partials_df, self._rules
            ),
            *prior_state,
        ]
        players_df = player_state.player_rows(
            contributions,
            _CHARACTER_PIECES.read(character_table, player_ids),
            self._rules,
        )

        version_no = self._previous.number + 1
        base_table = self._base["by_users"]
        table = self._keep(
            PLAYER_PIECES.appended(
                base_table, with_columns(players_df, {WRITTEN_IN: f"{version_no}"})
            )
        )
        after_df = PLAYER_PIECES.read(table.without(base_table.folders)).filter(
            f"{WRITTEN_IN} = {version_no}"
        )
        return table, ChangeSet(before_df, after_df)

    def _leaders(
        self,
        name: str,
        to_candidates: Callable[[DataFrame], DataFrame],
        player_table: Snapshot,
        new: DataFrame,
    ) -> Snapshot:
        """Update the top K players. The full table is scanned only if ``new`` and the previous top K are insufficient."""
        top_k = _TOP_K_SPECS[name]
        existing_df = self._stored(name)

        def read_all_candidates() -> DataFrame:
            return to_candidates(PLAYER_PIECES.read(player_table))

        if existing_df is None:
            return self._replace(name, top_k.of(read_all_candidates()))
        return self._replace(
            name,
            top_k.updated(
                existing_df,
                self._touched.players,
                to_candidates(new),
                read_all_candidates,
            ),
        )

    def _most_active(self, top_k_table: Snapshot) -> None:
        most_active_df = sessions.top_players_by_playtime(
            top_k_table.read().select(PLAYER_ID, sessions.DURATION)
        )
        self._feed(self._replace("most_active_users", most_active_df))

    def _totals(self, deltas_df: DataFrame) -> None:
        totals_df = self._replace(
            TALLIES,
            ChangeSet(None, deltas_df).added_to(self._stored(TALLIES), tallies.KEY),
        ).read()
        run_concurrently(
            self._spark,
            lambda: self._feed(
                self._replace("by_date", tallies.build_daily_table_with_ads(totals_df))
            ),
            lambda: self._feed(
                self._replace("kpi_summary", tallies.kpi_row(totals_df))
            ),
            lambda: self._replace(
                LABEL_CHECK,
                required_labels.with_label_status(
                    tallies.get_label_counts(totals_df, self._rules), self._labels
                ),
            ),
        )

    def _stored(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        table = (
            self._base[name]
            if partitions is None
            else self._base[name].only(partitions)
        )
        return table.read() if table.exists else None

    def _keep(self, table: Snapshot) -> Snapshot:
        self._written.append(table)
        return table

    def _replace(self, name: str, rows: DataFrame) -> Snapshot:
        return self._keep(self._base[name].with_partition(rows))

    def _rewrite(
        self,
        name: str,
        partition_expr: str,
        affected_partitions: Collection[str],
        rows: DataFrame,
    ) -> Snapshot:
        return self._keep(
            self._base[name]
            .without(affected_partitions)
            .with_partitions(rows, partition_expr)
        )

    def _replace_units(
        self, name: str, partition_expr: str, updated_df: DataFrame, key: Sequence[str]
    ) -> Snapshot:
        """Replace the affected sessions' rows, deleting those with no replacement (e.g. sessions that no longer qualify)."""
        if (existing_df := self._stored(name, self._homes)) is not None:
            updated_df = updated_df.unionByName(
                anti_join(existing_df, self._touched.units, key)
            )
        return self._rewrite(name, partition_expr, self._homes, updated_df)

    def _change(self, table: Snapshot) -> ChangeSet:
        """Return the full before and after contents of the partitions this update wrote or dropped."""
        partitions = table.changed_since(self._base[table.name].folders)
        return ChangeSet(
            self._stored(table.name, partitions), table.only(partitions).read()
        )

    def _feed(self, table: Snapshot, changes: ChangeSet | None = None) -> None:
        """Write a table's net changes since the previous version, by default by diffing its changed partitions."""
        previous_table = self._previous[table.name]
        if previous_table.exists:
            partitions = table.changed_since(previous_table.folders)
            changes = changes or ChangeSet(
                *(
                    select_static_columns(snapshot.only(partitions))
                    for snapshot in (previous_table, table)
                )
            )
            self._replace(feed_name(table.name), changes.net())

    def _feed_and_count(
        self,
        table: Snapshot,
        name: str,
        count: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
    ) -> None:
        """Write the change feed and update the aggregates used by the report's charts."""
        counts_df = self._change(table).through(count).added_to(self._stored(name), key)
        run_concurrently(
            self._spark,
            lambda: self._feed(table),
            lambda: self._replace(name, counts_df),
        )
