"""Incremental maintenance of the enriched events table, matching a full rebuild by reprocessing only affected rows."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.enrich import (
    enrich,
    enrich_with_packed_columns,
    expand_sparse_columns,
)
from playtally.events.flatten import (
    EXPORT_TYPES,
    SPARSE_PARAMS_COLUMN,
    ParamKeys,
    discover_keys,
    flatten_with_sparse_params,
    filter_since,
)
from playtally.events.labels import Labels
from playtally.functions.numbers import to_fixed_point
from playtally.functions.params import last_entry, param_value
from playtally.functions.partitions import EVENT_DAY_PARTITION, session_day_partition
from playtally.functions.sql import aggregate, is_in, with_columns
from playtally.operators.changes import WEIGHT, ChangeSet
from playtally.operators.columns import with_missing_columns
from playtally.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    null_safe_join,
    plan_broadcast,
    union_by_name,
    semi_join,
    anti_join,
)
from playtally.operators.timeline import ROW_NUMBER, Timeline
from playtally.runtime import reliable_checkpoint, run_concurrently
from playtally.schema import FILE_ROW, IN_SESSION, SESSION_KEY, SESSION_ID
from playtally.sources import files
from playtally.sources.shards import (
    DIGEST_COLUMN,
    DATA_SKIPPING_COLUMNS,
    ShardStore,
    read_shards,
)
from playtally.sources.versions import (
    VersionHistory,
    Snapshot,
    Version,
    collect_partition_values,
)

# A unit is a set of rows enriched together: a session, or one shard's duplicates of a sessionless event.
UNIT_KEY = (*SESSION_KEY, "lone_event")

_SESSION_DAY_PARTITION = session_day_partition(SESSION_ID)
# Low bits of a row's file position kept in the sort tiebreaker; the high bits come from its digest.
_POSITION_MASK = 2**24 - 1


class RefreshChanges(NamedTuple):
    """The ``units`` affected by a range of refreshes, and all their enriched ``events`` before and after."""

    units: DataFrame
    events: ChangeSet


class EnrichedTable:
    """The enriched events of a shard store, partitioned by date. Refreshes are atomic.

    Each row also has its ``table_id``, the ``refresh_no`` that last enriched it, and whether it ``was_new`` then.
    Ties in event order are broken by row content, so ordering is deterministic across refreshes.

    An index holds one entry per shard, session and date, with a checksum of its rows. It is stored by shard, to
    detect what a fetch changed, and by session id, to locate the remaining rows of those sessions. This lets a
    refresh read only the shards and date partitions it needs.
    """

    def __init__(
        self,
        store: ShardStore,
        folder: str,
        labels: Labels,
        start_date: date | None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.store = store
        self.labels = labels
        self.rules = rules
        self._start_date = start_date
        self.history = VersionHistory(store.spark, folder)
        self._settings = hashlib.sha256(
            repr((labels.digest(), start_date, rules)).encode()
        ).hexdigest()

    def read(self) -> DataFrame:
        return self.history.latest()["events"].read()

    def refresh(self) -> int | None:
        """Apply changes from the shard store and return the refresh number, or None if already up to date.

        Only a change to the labels, rules or start date triggers a full rebuild.
        """
        version = self.history.latest()
        shards = self.store.shards()
        if version.notes.get("settings") != self._settings:
            tables, keys = self._build(Version(self.history, version.number), shards)
        elif changed := shards.changed_since(version.notes["shards"]):
            tables, keys = self._rework(version, shards, changed)
        else:
            return None
        return version.publish_next(
            tables, settings=self._settings, shards=shards.folders, keys=keys.by_list
        ).number

    def reworked(
        self, from_version: Version, to_version: Version
    ) -> RefreshChanges | None:
        """Return the changes between two versions, or None if the whole table must be treated as changed."""
        change_logs = [
            self.history.version(number + 1)["touched"]
            for number in range(from_version.number, to_version.number)
        ]
        if not all(change_log.exists for change_log in change_logs):
            return None
        units = broadcast_if_small(
            union_by_name(change_log.read() for change_log in change_logs)
        )
        old = from_version["events"]
        new = to_version["events"]
        days = new.changed_since(old.folders)
        before = semi_join(old.only(days).read(), units, UNIT_KEY)
        return RefreshChanges(
            units,
            ChangeSet(
                before,
                new.only(days).read().filter(f"refresh_no > {from_version.number}"),
            ),
        )

    def purge(self) -> Version:
        """Republish the table without the list of units affected by its last refresh."""
        version = self.history.latest()
        tables = [version[name] for name in version.stored if name != "touched"]
        return version.publish_next(
            [*tables, version["touched"].only([])], **version.notes
        )

    def _build(
        self, blank: Version, shards: Snapshot
    ) -> tuple[list[Snapshot], ParamKeys]:
        nested = self._nested(shards).withColumn("was_new", lit(True))
        keys = discover_keys(nested)
        events = _write_day_partitions(
            blank["events"], self._enrich(nested, keys, blank.number + 1)
        )
        index_entries = _build_index_entries(events.read())
        indexes = run_concurrently(
            self.store.spark,
            lambda: blank["index_by_shard"].with_partitions(index_entries, "table_id"),
            lambda: blank["index_by_session"].with_partitions(
                index_entries.filter(IN_SESSION), _SESSION_DAY_PARTITION
            ),
        )
        return [events, *indexes], keys

    def _rework(
        self, version: Version, shards: Snapshot, changed: Collection[str]
    ) -> tuple[list[Snapshot], ParamKeys]:
        """Re-enrich the units with added or removed rows, reading only the shards that contain them."""
        shard_index = version["index_by_shard"]
        session_index = version["index_by_session"]
        index_entries = reliable_checkpoint(
            _build_index_entries(self._nested(shards.only(changed)))
        )
        index_delta = reliable_checkpoint(
            ChangeSet(shard_index.only(changed).read(), index_entries).net()
        )
        affected_units, is_broadcast = plan_broadcast(
            index_delta.select(*UNIT_KEY).distinct(), MAX_BROADCAST_BYTES
        )
        index_partitions = session_index.only(
            collect_partition_values(
                index_delta.filter(IN_SESSION), _SESSION_DAY_PARTITION
            )
        )

        def rewrite_events() -> tuple[Snapshot, ParamKeys]:
            affected_entries = union_by_name(
                [
                    index_delta,
                    semi_join(index_partitions.read(), affected_units, UNIT_KEY),
                ]
            )
            shard_ids, days = affected_entries.selectExpr(
                "collect_set(table_id)", "collect_set(day)"
            ).first()
            stored = version["events"].only(days).read()
            reloaded = shard_index.only(changed).folders
            # Stage to files: a checkpoint would retain the constraint deriving the digest from every other column.
            # Spark then propagates it for each combination of their later aliases, which takes longer than any job.
            with (
                files.stored_meanwhile(
                    semi_join(
                        self._nested(shards.only(shard_ids)), affected_units, UNIT_KEY
                    )
                ) as rows,
                _flag_new_rows(
                    rows, semi_join(stored, affected_units, UNIT_KEY), changed, reloaded
                ) as flagged,
            ):
                known_keys = ParamKeys(version.notes["keys"])
                keys = discover_keys(rows).united(known_keys)
                # The other rows for these dates are already partitioned by date, unless the join shuffles them.
                unchanged = anti_join(
                    _align_param_column_names(stored, known_keys, keys),
                    affected_units,
                    UNIT_KEY,
                )
                enriched = (
                    []
                    if rows.isEmpty()
                    else [self._enrich(flagged, keys, version.number + 1)]
                )
                merged = union_by_name(
                    [
                        *enriched,
                        unchanged if is_broadcast else _rebalance_by_day(unchanged),
                    ]
                )
                return (
                    _write_day_partitions(version["events"].without(days), merged),
                    keys,
                )

        def rewrite_session_index() -> Snapshot:
            updated_entries = ChangeSet.of_weighted(
                index_delta.filter(IN_SESSION)
            ).applied_to(index_partitions.read())
            return session_index.without(index_partitions.folders).with_partitions(
                updated_entries, _SESSION_DAY_PARTITION
            )

        (events, keys), *metadata_tables = run_concurrently(
            self.store.spark,
            rewrite_events,
            rewrite_session_index,
            lambda: shard_index.without(changed).with_partitions(
                index_entries, "table_id"
            ),
            lambda: version["touched"].with_partition(affected_units),
        )
        return [events, *metadata_tables], keys

    def _nested(self, shards: Snapshot) -> DataFrame:
        """Read the shards' nested rows and add the unit key columns."""
        rows = with_missing_columns(
            filter_since(read_shards(shards), self._start_date), EXPORT_TYPES
        )
        rows = with_columns(
            rows, {"_entry": last_entry("event_params", "ga_session_id")}
        )
        tiebreaker = (
            f"{DIGEST_COLUMN} & ~{_POSITION_MASK}L | {FILE_ROW} & {_POSITION_MASK}L"
        )
        rows = with_columns(
            rows,
            {
                SESSION_ID: param_value("_entry", "bigint", self.rules.keep_zeros),
                FILE_ROW: tiebreaker,
            },
        )
        sessionless_key = f"IF({IN_SESSION}, NULL, xxhash64(table_id, {DIGEST_COLUMN}))"
        return with_columns(rows.drop("_entry"), {"lone_event": sessionless_key})

    def _enrich(self, nested: DataFrame, keys: ParamKeys, number: int) -> DataFrame:
        flat = flatten_with_sparse_params(
            nested,
            keys,
            self.rules,
            keep=["table_id", DIGEST_COLUMN, "lone_event", "was_new"],
        )
        events = enrich_with_packed_columns(
            flat,
            self.labels,
            lambda rows: enrich(rows, self.labels, self.rules, _rebalance_by_day),
        )
        return expand_sparse_columns(
            events.withColumn("refresh_no", lit(number)), keys, self.labels
        ).drop(SPARSE_PARAMS_COLUMN)


def _rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by date, coalescing small partitions and splitting large ones to produce evenly sized files."""
    return (
        with_columns(rows, {"_day": EVENT_DAY_PARTITION})
        .hint("rebalance", "_day")
        .drop("_day")
    )


def _write_day_partitions(table: Snapshot, rows: DataFrame) -> Snapshot:
    data_skipping_columns = [
        *DATA_SKIPPING_COLUMNS,
        "event_datetime",
        SESSION_ID,
        "refresh_no",
    ]
    return table.with_parted(
        with_columns(rows, {"part": EVENT_DAY_PARTITION}), skip_by=data_skipping_columns
    )


def _align_param_column_names(
    stored: DataFrame, known: ParamKeys, keys: ParamKeys
) -> DataFrame:
    """Rename stored columns to match ``keys``. A new key, such as ``a.b``, can take an existing key's column name."""
    column_names = keys.sparse_names()
    renames = {name: column_names[key] for key, name in known.sparse_names().items()}
    return stored.toDF(*(renames.get(name, name) for name in stored.columns)).drop(
        SPARSE_PARAMS_COLUMN
    )


def _build_index_entries(rows: DataFrame) -> DataFrame:
    aggregations = {
        "events": "count(*)",
        "checksum": f"sum(CAST({DIGEST_COLUMN} AS decimal(19, 0)))",
    }
    return aggregate(
        rows, ["table_id", *UNIT_KEY, f"{EVENT_DAY_PARTITION} AS day"], aggregations
    )


@contextmanager
def _flag_new_rows(
    rows: DataFrame,
    stored: DataFrame,
    changed: Collection[str],
    reloaded: Collection[str],
) -> Iterator[DataFrame]:
    """Set ``was_new`` for all rows of new shards and, in reloaded shards, for copies of a row beyond its stored count.

    Copies are counted using digests alone. Full rows are numbered only where that count has increased.
    """
    rows = with_columns(rows, {"was_new": is_in("table_id", sorted(changed))})
    if not reloaded:
        yield rows
        return
    digest_key = [DIGEST_COLUMN, "table_id"]
    is_reloaded = is_in("table_id", reloaded)
    digests = (
        ChangeSet(stored, rows)
        .through(lambda df: df.filter(is_reloaded).select(*digest_key))
        .weighted()
    )
    counts = aggregate(
        digests,
        digest_key,
        {"held": f"count_if({WEIGHT} < 0)", "gain": f"sum({WEIGHT})"},
    )
    increased_counts = broadcast_if_small(counts.filter("gain > 0").drop("gain"))
    candidates = null_safe_join(rows, increased_counts, digest_key)
    numbered = Timeline.of(candidates, digest_key, [FILE_ROW]).scan(
        candidates, {"copy_no": ROW_NUMBER}
    )
    remaining = with_columns(
        anti_join(rows, increased_counts, digest_key),
        {"was_new": f"was_new AND NOT {is_reloaded}"},
    )
    with files.stored_meanwhile(
        with_columns(numbered, {"was_new": "copy_no > held"}).drop("copy_no", "held")
    ) as flagged:
        yield remaining.unionByName(flagged)


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of the enriched table in ``folder``, for read-only consumers."""
    return VersionHistory(spark, folder).latest()["events"].read()


def compute_daily_totals(enriched: DataFrame, refresh_no: int | None) -> DataFrame:
    """Compute control totals per date, including counts of the rows added and revised by the given refresh."""
    in_refresh = "FALSE" if refresh_no is None else f"refresh_no = {refresh_no}"
    totals = {
        "event_count": "count(*)",
        "new_events": f"count_if({in_refresh} AND was_new)",
        "revised_events": f"count_if({in_refresh} AND NOT was_new AND {IN_SESSION})",
        "addressed_events": "count(question_address)",
        "session_seconds": f"coalesce(sum(double({to_fixed_point('session_duration_seconds', 3)})), 0) / 1000",
        "dwell_seconds": f"coalesce(sum(double({to_fixed_point('event_duration_seconds', 3)})), 0) / 1000",
    }
    return aggregate(enriched, ["event_date"], totals)
