"""Access to a folder of ``<name>.parquet`` input tables and the derived event DataFrames that jobs read."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules, Vocabulary
from playtally.events.enrich import enrich
from playtally.events.flatten import ParamKeys, flatten
from playtally.events.labels import Labels
from playtally.events.prelabelled import standardize
from playtally.functions.sql import is_in
from playtally.runtime import collect_at_most
from playtally.sources.files import with_file_row

# Default reporting period for named queries.
START_DATE = date(2025, 11, 20)
TODAY = date(2026, 1, 16)

# Tables with a fixed schema. Event table schemas are inferred from the files, which may have extra columns.
_SCHEMAS = {
    "value_labels": "field_name string, raw_value string, label string",
    "vocabulary": "slot string, term string",
    "column_titles": "source_column string, title string, ordinal bigint",
    "csv_headers": "file_name string, header_line string",
    "export_shards": "table_id string",
    "ingest_ledger": "line string",
    "event_lines": "line_id bigint, file_name string, line string",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables in ``folder``."""

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    @cached_property
    def labels(self) -> Labels:
        return Labels(self.table("value_labels"))

    @cached_property
    def export(self) -> DataFrame:
        """The nested events, each with its row index in the source file."""
        return with_file_row(self.table("game_events"))

    def flat(self, *event_params: str) -> DataFrame:
        """Return flattened events with raw values, extracting only the given parameters."""
        return flatten(self.export, ParamKeys.of(*event_params), self.rules)

    def labelled(self, *event_params: str) -> DataFrame:
        """Return flattened events with display names, extracting only the given parameters."""
        return self.labels.apply(self.flat(*event_params))

    def enriched(self) -> DataFrame:
        """Return events enriched with all features."""
        return enrich(flatten(self.export, rules=self.rules), self.labels, self.rules)

    def prelabelled(self) -> DataFrame:
        """Read and standardize the renamed edition's events, which are already flattened."""
        return standardize(with_file_row(self.table("play_events")))

    @cached_property
    def edition_rules(self) -> Rules:
        """The rules with the renamed edition's vocabulary overrides applied. Missing terms keep their defaults."""
        slots = Vocabulary.slots()
        terms = collect_at_most(
            self.table("vocabulary").filter(is_in("slot", slots)),
            len(slots),
            "vocabulary terms",
        )
        return replace(
            self.rules, vocabulary=replace(self.rules.vocabulary, **dict(terms))
        )
