"""Storage for daily export shards, with a ledger of the shards already ingested."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, StructType

from playtally.functions.sql import aggregate, identifier, literal, is_in, with_columns
from playtally.functions.text import strip_whitespace
from playtally.operators.joins import build_key_set, union_by_name, semi_join, anti_join
from playtally.runtime import collect_at_most
from playtally.schema import FILE_ROW, EVENT_KEY, PLAYER_ID, SHARD_SCHEMA
from playtally.sources import files
from playtally.sources.versions import VersionHistory, Snapshot, Version

SHARD_COLUMN = "source_table"
# Row content hash, used to detect changes between a reloaded shard and the data derived from it.
DIGEST_COLUMN = "row_digest"
# At one shard per day, this limit covers centuries.
MAX_SHARDS = 100_000
EVENTS_TABLE = "events"
# Columns whose min/max statistics let readers skip event files and pages.
DATA_SKIPPING_COLUMNS = (
    "table_id",
    "event_date",
    "event_timestamp",
    "event_name",
    PLAYER_ID,
)

_ERASED_PLAYERS_DIR = "erased_players"
_DAILY_SHARD_PATTERN = r"\Aevents_[0-9]{8}\z"


def is_daily_shard(column: str, start_date: date) -> str:
    """Build a SQL predicate for daily shards from ``start_date`` on. Excludes intraday shards, which duplicate a day."""
    return f"{column} RLIKE {literal(_DAILY_SHARD_PATTERN)} AND {column} >= 'events_{start_date:%Y%m%d}'"


def find_pending_shards(
    catalog_df: DataFrame, ledger_df: DataFrame, start_date: date
) -> DataFrame:
    """Return the daily shards in the catalog (``table_id``) that are missing from the ledger (``line``)."""
    daily_shards_df = catalog_df.filter(
        is_daily_shard("table_id", start_date)
    ).selectExpr(f"table_id AS {SHARD_COLUMN}")
    return daily_shards_df.subtract(ledger_df.selectExpr(strip_whitespace("line")))


def collect_shard_names(df: DataFrame, column: str = "table_id") -> list[str]:
    return sorted(
        name
        for (name,) in collect_at_most(
            df.select(column).distinct(), MAX_SHARDS, "shards"
        )
    )


def ranges(upper_bounds: Sequence[str]) -> list[str]:
    """Build ``table_id`` range predicates that batch all shards: one per inclusive upper bound, and one for the rest."""
    lower_predicates = [
        "TRUE",
        *(f"table_id > {literal(bound)}" for bound in upper_bounds),
    ]
    upper_predicates = [
        *(f"table_id <= {literal(bound)}" for bound in upper_bounds),
        "TRUE",
    ]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates, upper_predicates)
    ]


def summarize_shards(events_df: DataFrame) -> DataFrame:
    """Return the event count, player count and timestamp range of each shard."""
    agg_exprs = {
        "event_count": "count(*)",
        "player_count": f"count(DISTINCT {PLAYER_ID})",
        "first_timestamp": "min(event_timestamp)",
        "last_timestamp": "max(event_timestamp)",
    }
    return aggregate(events_df, [f"table_id AS {SHARD_COLUMN}"], agg_exprs)


def count_populated_fields(
    events_df: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Count events, players and non-null values per shard. ``fields`` maps output aliases to field paths.

    This reveals schema drift: when a field was added to or removed from the export.
    """
    count_exprs = {
        "event_count": "count(*)",
        "player_count": f"count(DISTINCT {PLAYER_ID})",
    }
    for alias, field_path in fields.items():
        count_exprs[alias] = (
            f"count({field_path if _has_field(events_df.schema, field_path) else 'NULL'})"
        )
    return aggregate(events_df, ["table_id"], count_exprs)


def _has_field(data_type: DataType, path: str) -> bool:
    name, _, subpath = path.partition(".")
    if not isinstance(data_type, StructType) or name not in data_type.names:
        return False
    return not subpath or _has_field(data_type[name].dataType, subpath)


@dataclass(frozen=True)
class ShardStore:
    """A versioned Parquet table partitioned by shard, with a text ledger of ingested shard names.

    A write atomically overwrites only the affected partitions, and the ledger is updated afterwards.
    If a run fails between the two steps, the retry ingests the shard again without creating duplicates.
    The store also tracks the IDs of erased players and filters their rows out of all later writes.
    """

    spark: SparkSession
    folder: str

    @property
    def history(self) -> VersionHistory:
        return VersionHistory(self.spark, self.folder)

    @property
    def _ledger(self) -> str:
        return f"{self.folder}/ledger"

    def shards(self) -> Snapshot:
        """Return the latest snapshot of the events table."""
        return self.history.latest()[EVENTS_TABLE]

    def read(self) -> DataFrame:
        return read_shards(self.shards())

    @property
    def erasure_count(self) -> int:
        """The number of erasures that added new player IDs."""
        return len(self.history.latest()[_ERASED_PLAYERS_DIR].folders)

    def erased_players(self) -> DataFrame:
        snapshot = self.history.latest()[_ERASED_PLAYERS_DIR]
        return (
            snapshot.read()
            if snapshot.exists
            else files.empty_dataframe(self.spark, SHARD_SCHEMA).select(PLAYER_ID)
        )

    def ledger(self) -> DataFrame:
        if not files.exists(self.spark, self._ledger):
            return self.spark.range(0).selectExpr("'' AS line")
        return self.spark.read.text(self._ledger).toDF("line")

    def record(self, shard_names_df: DataFrame) -> None:
        """Append a single-column DataFrame of shard names to the ledger."""
        shard_names_df.write.mode("append").text(self._ledger)

    def write(
        self,
        export_df: DataFrame,
        replacing: Collection[str] = (),
        at: datetime | None = None,
    ) -> None:
        """Overwrite the shards in ``export_df`` with its raw rows, and drop any others listed in ``replacing``."""
        version = self.history.latest()
        self._publish(version, export_df, replacing, version[_ERASED_PLAYERS_DIR], at)

    def reload(self, export_df: DataFrame, shard_names: Sequence[str]) -> None:
        """Fully reload the given shards, overwriting their stored partitions."""
        if shard_names:
            self.write(export_df.filter(is_in("table_id", shard_names)), shard_names)

    def append(
        self, delivery_df: DataFrame, delivery_id: str, at: datetime | None = None
    ) -> None:
        """Append late-arriving rows to their shards, unless ``delivery_id`` has already been applied."""
        version = self.history.latest()
        if delivery_id not in version.notes.get("deliveries", []):
            combined_df = union_by_name(
                [
                    _read_stored_rows(
                        version[EVENTS_TABLE].only(collect_shard_names(delivery_df))
                    ),
                    delivery_df,
                ]
            )
            self._publish(
                version,
                combined_df,
                [],
                version[_ERASED_PLAYERS_DIR],
                at,
                [delivery_id],
            )

    def append_unseen(
        self, delivery_df: DataFrame, existing_df: DataFrame, delivery_id: str
    ) -> None:
        """Like ``append``, but skip rows whose event key is already in ``existing_df``.

        The key includes the timestamp, so only the delivery's time range is scanned, and only once.
        """
        min_ts, max_ts = delivery_df.selectExpr(
            "min(event_timestamp)", "max(event_timestamp)"
        ).first()
        event_ts = col("event_timestamp")
        new_df = anti_join(
            delivery_df,
            existing_df.filter(event_ts.between(min_ts, max_ts) | event_ts.isNull()),
            EVENT_KEY,
        )
        with files.stored_meanwhile(new_df) as materialized_df:
            self.append(materialized_df, delivery_id)

    def withdraw(self, shard_names: Collection[str]) -> None:
        """Drop shards from the store. They stay in the ledger, so they are not ingested again."""
        version = self.history.latest()
        if version[EVENTS_TABLE].only(shard_names).folders:
            version.publish_next(
                [
                    version[EVENTS_TABLE].without(shard_names),
                    version[_ERASED_PLAYERS_DIR],
                ],
                **version.notes,
            )

    def erase(self, players_df: DataFrame) -> None:
        """Record the players as erased and rewrite the affected shards without their rows."""
        version = self.history.latest()
        new_ids_df = build_key_set(
            players_df.select(PLAYER_ID).dropna().subtract(self.erased_players()),
            [PLAYER_ID],
        )
        if not new_ids_df.isEmpty():
            erased_snapshot = version[_ERASED_PLAYERS_DIR].with_partition(
                new_ids_df, version.number + 1
            )
            affected_shards = collect_shard_names(
                semi_join(read_shards(version[EVENTS_TABLE]), new_ids_df, [PLAYER_ID])
            )
            self._publish(
                version,
                _read_stored_rows(version[EVENTS_TABLE].only(affected_shards)),
                affected_shards,
                erased_snapshot,
            )

    def ingest(
        self, export_df: DataFrame, catalog_df: DataFrame, start_date: date
    ) -> list[str]:
        """Load the pending shards, including empty ones, record them in the ledger, and return their names."""
        shard_names = collect_shard_names(
            find_pending_shards(catalog_df, self.ledger(), start_date), SHARD_COLUMN
        )
        if shard_names:
            self.reload(export_df, shard_names)
            self.record(create_shard_names_df(self.spark, shard_names))
        return shard_names

    @staticmethod
    def _publish(
        version: Version,
        export_df: DataFrame,
        replacing: Collection[str],
        erased_snapshot: Snapshot,
        at: datetime | None = None,
        delivery_ids: Sequence[str] = (),
    ) -> None:
        """Write and commit the next version. Rows are not shuffled by shard, so a large shard causes no skew."""
        if erased_snapshot.exists:
            export_df = anti_join(
                export_df,
                build_key_set(erased_snapshot.read(), [PLAYER_ID]),
                [PLAYER_ID],
            )
        old_snapshot = version[EVENTS_TABLE]
        content_schema = export_df.drop(
            "table_id", SHARD_COLUMN, FILE_ROW, DIGEST_COLUMN
        ).schema
        metadata_exprs = {
            DIGEST_COLUMN: f"xxhash64({', '.join(_digest_input_exprs(content_schema))})",
            "part": "table_id",
        }
        new_snapshot = old_snapshot.without(replacing).with_parted(
            with_columns(export_df, metadata_exprs), skip_by=DATA_SKIPPING_COLUMNS
        )
        if old_snapshot.exists:
            new_snapshot = replace(
                new_snapshot,
                schema=union_by_name(
                    snapshot.only([]).read()
                    for snapshot in (old_snapshot, new_snapshot)
                ).schema,
            )
        written_df = new_snapshot.only(
            new_snapshot.changed_since(old_snapshot.folders)
        ).read()
        row_counts = dict(
            collect_at_most(
                written_df.groupBy("table_id").count(), MAX_SHARDS, "shards"
            )
        )
        applied_delivery_ids = [*version.notes.get("deliveries", []), *delivery_ids]
        version.publish_next(
            [new_snapshot, erased_snapshot],
            at,
            rows_written=row_counts,
            deliveries=applied_delivery_ids,
        )


def read_shards(snapshot: Snapshot) -> DataFrame:
    """Read the shards as one DataFrame, with each row's ``source_table``, digest and position in its file.

    The export's schema drifts, so columns and nested fields are matched by name and are null where a file lacks them.
    """
    return with_columns(
        files.with_file_row(_read_stored_rows(snapshot)), {SHARD_COLUMN: "table_id"}
    )


def _read_stored_rows(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot.read()
        if snapshot.exists
        else with_columns(
            files.empty_dataframe(snapshot.spark, SHARD_SCHEMA), {DIGEST_COLUMN: "0L"}
        )
    )


def _digest_input_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield each leaf field's path checksum and value. Nulls don't affect the hash, so it is stable as fields are added."""
    for field in sorted(schema, key=lambda field: field.name):
        field_path = f"{prefix}{identifier(field.name)}"
        if isinstance(field.dataType, StructType):
            yield from _digest_input_exprs(field.dataType, f"{field_path}.")
        else:
            yield f"IF({field_path} IS NULL, NULL, {zlib.crc32(field_path.encode())}L), {field_path}"


def create_shard_names_df(spark: SparkSession, shard_names: Sequence[str]) -> DataFrame:
    names_array = expr(
        f"CAST(array({', '.join(map(literal, shard_names))}) AS ARRAY<STRING>)"
    )
    return spark.tvf.explode(names_array).toDF(SHARD_COLUMN)
