"""Map raw values to display labels."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playtally.functions.sql import aggregate, identifier, literal, with_columns
from playtally.operators.columns import column
from playtally.operators.joins import null_safe_join

MAX_INLINE_LABELS = 2_000

# Lagged columns use the labels of their source field.
_LABEL_FIELD_ALIASES = {
    "prev_event_name": "event_name",
    "prev_event_menu": "event_params__menu_name",
}


class Labels:
    """A display label lookup, built from a table of ``field_name``, ``raw_value`` and ``label``.

    ``field_name`` is a column name with or without its ``event_params__`` prefix. Up to ``inline_limit``
    entries are inlined in the query plan to avoid a join; larger lookups are joined once per column.
    """

    def __init__(self, table: DataFrame, inline_limit: int = MAX_INLINE_LABELS):
        field = "regexp_replace(field_name, '^event_params__', '') AS field_name"
        self.table = table.selectExpr(field, "raw_value", "label").dropna()
        entries = self.table.take(inline_limit + 1)
        self._inline: dict[str, dict[str, str]] | None = None
        if len(entries) <= inline_limit:
            self._inline = defaultdict(dict)
            for field, raw_value, label in sorted(entries):
                self._inline[field].setdefault(raw_value, label)

    def apply(
        self,
        events: DataFrame,
        columns: Iterable[str] | None = None,
        keep_unmapped: bool = True,
    ) -> DataFrame:
        """Replace raw values with labels in ``columns``, or by default in every column the lookup covers.

        Unmapped values are preserved, or set to null if ``keep_unmapped`` is false.
        """
        fields = {
            name: _strip_param_prefix(_LABEL_FIELD_ALIASES.get(name, name))
            for name in columns or events.columns
        }
        if self._inline is None:
            return self._join(events, fields, keep_unmapped)
        label_exprs = {}
        for name, field in fields.items():
            if field in self._inline:
                label_map = f"from_json({literal(json.dumps(self._inline[field]))}, 'map<string, string>')"
                label = (
                    f"try_element_at({label_map}, CAST({identifier(name)} AS STRING))"
                )
                label_exprs[name] = (
                    f"coalesce({label}, CAST({identifier(name)} AS STRING))"
                    if keep_unmapped
                    else label
                )
        return with_columns(events, label_exprs)

    def digest(self) -> str:
        """Return a fingerprint of the lookup for change detection."""
        if self._inline is not None:
            return json.dumps(self._inline)
        return str(
            self.table.selectExpr("sum(CAST(xxhash64(*) AS DECIMAL(38, 0)))").first()[0]
        )

    def _join(
        self, events: DataFrame, fields: dict[str, str], keep_unmapped: bool
    ) -> DataFrame:
        table = self.table
        mapped_fields = (
            table.filter(col("field_name").isin(*fields.values()))
            .select("field_name")
            .distinct()
            .collect()
        )
        for name, field in fields.items():
            if (field,) in mapped_fields:
                lookup_df = table.filter(col("field_name") == field)
                lookup_df = aggregate(
                    lookup_df, ["raw_value AS _raw"], {"_label": "min(label)"}
                )
                events = null_safe_join(
                    events.withColumn("_raw", column(name).cast("string")),
                    lookup_df,
                    ["_raw"],
                    "left",
                )
                label = "coalesce(_label, _raw)" if keep_unmapped else "_label"
                events = with_columns(events, {name: label}).drop("_raw", "_label")
        return events


def _strip_param_prefix(field: str) -> str:
    return field.removeprefix("event_params__")
