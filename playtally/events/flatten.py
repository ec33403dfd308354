"""Flatten nested events into one wide row per event."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.params import reversed_keys, last_entry, param_value
from playtally.functions.sql import (
    Expressions,
    identifier,
    literal,
    is_in,
    with_columns,
)
from playtally.functions.times import midnight_micros, utc_date
from playtally.operators.columns import (
    deduplicate_names,
    flatten_name,
    require_columns,
    to_safe_column_name,
    with_missing_columns,
)
from playtally.schema import (
    DECLARED_PARAMS,
    EVENT_SCHEMA,
    FILE_ROW,
    NUMERIC_PARAMS,
    PARAM_PREFIXES,
)

EXPORT_TYPES = {field.name: field.dataType.simpleString() for field in EVENT_SCHEMA} | {
    FILE_ROW: "bigint"
}
# Holds the values of undeclared keys: an array in key order for up to MAX_LISTED_KEYS keys,
# otherwise a map keyed by ``<source>.<key>``.
SPARSE_PARAMS_COLUMN = "sparse_params"
MAX_LISTED_KEYS = 64


@dataclass(frozen=True)
class ParamKeys:
    """The parameter keys to extract as columns from each key/value array."""

    by_list: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, *event_params: str) -> ParamKeys:
        return cls({"event_params": event_params})

    def united(self, other: ParamKeys) -> ParamKeys:
        """Return the declared keys, followed by the sorted union of both sets' undeclared keys."""
        all_keys = {
            source: {*self.by_list.get(source, ()), *other.by_list.get(source, ())}
            for source in PARAM_PREFIXES
        }
        return ParamKeys(
            {
                source: (*declared, *sorted(all_keys[source] - set(declared)))
                for source, declared in DECLARED_PARAMS.items()
            }
        )

    def dense(self) -> ParamKeys:
        """Return the declared or numeric keys. Their cardinality is bounded regardless of what clients send."""
        return ParamKeys(
            {
                source: [key for key in keys if key in _dense_keys(source)]
                for source, keys in self.by_list.items()
            }
        )

    def sparse_names(self) -> dict[tuple[str, str], str]:
        """Map each sparse ``(source, key)`` pair to a unique column name."""
        params = [
            (source, key) for source, keys in self.by_list.items() for key in keys
        ]
        params.sort(key=lambda param: param[1] not in _dense_keys(param[0]))
        names = deduplicate_names(_column_name(source, key) for source, key in params)
        return {
            (source, key): name
            for name, (source, key) in zip(names, params)
            if key not in _dense_keys(source)
        }

    def sparse_columns(self) -> Expressions:
        """Map each sparse key's column name to the expression that extracts it from the sparse column."""
        names = self.sparse_names()
        if len(names) <= MAX_LISTED_KEYS:
            return {
                name: f"{SPARSE_PARAMS_COLUMN}[{index}]"
                for index, name in enumerate(names.values())
            }
        return {
            name: f"{SPARSE_PARAMS_COLUMN}[{literal(f'{source}.{key}')}]"
            for (source, key), name in names.items()
        }


DECLARED_KEYS = ParamKeys(DECLARED_PARAMS)


def filter_since(events: DataFrame, start_date: date | None) -> DataFrame:
    """Keep events on or after ``start_date`` (UTC). Filtering on the stored integer allows predicate pushdown."""
    return (
        events.filter(f"event_timestamp >= {midnight_micros(start_date)}")
        if start_date
        else events
    )


def flatten(
    export: DataFrame,
    keys: ParamKeys = DECLARED_KEYS,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten to one column per scalar, struct field (``geo__city``) and parameter (``event_params__gold``).

    Undeclared struct fields are preserved, and missing columns and fields are filled with null.
    ``event_date`` becomes the UTC date of ``event_datetime``. ``raw_event_name`` and ``file_row``
    are added so that events can still be ordered once they are labelled. Columns outside the
    export schema are dropped unless listed in ``keep``.
    """
    return _flatten(export, keys, rules, keep)


def _flatten(
    export: DataFrame,
    keys: ParamKeys,
    rules: Rules,
    keep: Sequence[str],
    sparse: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    require_columns(export, ["event_timestamp", "event_name"], "The export")
    export = with_missing_columns(export, EXPORT_TYPES)
    base_columns = _non_param_columns(export.schema)
    base_columns += [(name, identifier(name)) for name in keep]
    params = [
        (source, key)
        for source, source_keys in keys.by_list.items()
        for key in source_keys
    ]

    # Select struct fields directly above the scan so that nested schema pruning avoids reading whole structs.
    projected_df = export.selectExpr(
        *(f"{expr} AS _plain_{i}" for i, (_, expr) in enumerate(base_columns)),
        *(
            f"{last_entry(source, key)} AS _entry_{i}"
            for i, (source, key) in enumerate([*params, *sparse])
        ),
    )
    types = [NUMERIC_PARAMS.get(key, "string") for _, key in [*params, *sparse]]
    values = [
        param_value(f"_entry_{i}", sql_type, rules.keep_zeros)
        for i, sql_type in enumerate(types)
    ]
    names = [name for name, _ in base_columns]
    names += [_column_name(source, key) for source, key in params]
    if sparse:
        names, values = [*names, SPARSE_PARAMS_COLUMN], [
            *values[: len(params)],
            f"array({', '.join(values[len(params) :])})",
        ]
    typed_df = projected_df.selectExpr(
        *(f"_plain_{i}" for i in range(len(base_columns))),
        *(f"{value} AS _value_{i}" for i, value in enumerate(values)),
    )
    return typed_df.toDF(*deduplicate_names(names))


def flatten_with_sparse_params(
    export: DataFrame,
    keys: ParamKeys,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten dense keys as ``flatten`` does and pack all other parameter values into one column.

    A single client can send thousands of distinct keys. As columns, each would add a lookup and shuffle overhead to
    every row; in a map they only affect the rows that contain them. However, the lambdas that build the map don't
    support codegen, so individual lookups are faster for a few keys. ``ParamKeys.sparse_columns`` unpacks either
    representation for the final output.
    """
    if len(sparse := list(keys.sparse_names())) <= MAX_LISTED_KEYS:
        return _flatten(export, keys.dense(), rules, keep, sparse)
    export = with_missing_columns(
        export, {source: EXPORT_TYPES[source] for source in PARAM_PREFIXES}
    )
    entry_arrays = ", ".join(
        f"coalesce({_sparse_entries(source, rules)}, array())"
        for source in PARAM_PREFIXES
    )
    export = with_columns(
        export, {SPARSE_PARAMS_COLUMN: f"map_from_entries(concat({entry_arrays}))"}
    )
    return flatten(export, keys.dense(), rules, [*keep, SPARSE_PARAMS_COLUMN])


@cache
def _dense_keys(source: str) -> frozenset[str]:
    return frozenset({*DECLARED_PARAMS[source], *NUMERIC_PARAMS})


def _column_name(source: str, key: str) -> str:
    return to_safe_column_name(flatten_name(PARAM_PREFIXES[source], key))


def _sparse_entries(source: str, rules: Rules) -> str:
    """Return the last entry for each sparse key. The candidates are wrapped in an array to evaluate them only once."""
    reversed_entries = f"reverse(filter({source}, entry -> NOT {is_in('entry.key', sorted(_dense_keys(source)))}))"
    deduplicated = "filter(entries, (entry, place) -> array_position(entries.key, entry.key) = place + 1)"
    value = param_value("entry.value", keep_zeros=rules.keep_zeros)
    decoded = f"transform({deduplicated}, entry -> struct(concat('{source}.', entry.key) AS key, {value} AS value))"
    return f"transform(array({reversed_entries}), entries -> {decoded})[0]"


def _non_param_columns(schema: StructType) -> list[tuple[str, str]]:
    columns = {
        "event_datetime": "timestamp_micros(event_timestamp)",
        "event_date": utc_date("event_timestamp"),
    }
    for field in EVENT_SCHEMA:
        if isinstance(field.dataType, StructType):
            columns |= struct_field_columns(field.name, schema[field.name].dataType)
        elif not isinstance(field.dataType, ArrayType):
            columns.setdefault(field.name, field.name)
    return [*columns.items(), ("raw_event_name", "event_name"), (FILE_ROW, FILE_ROW)]


def struct_field_columns(struct_name: str, actual_type: StructType) -> dict[str, str]:
    """Map flattened names to expressions for a struct's fields, using typed nulls for missing declared fields."""
    if not isinstance(actual_type, StructType):
        raise ValueError(
            f"{struct_name} must be a record, not {actual_type.simpleString()}; parse JSON text first."
        )
    defaults = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
        for field in EVENT_SCHEMA[struct_name].dataType
    }
    existing = {name: f"{struct_name}.{identifier(name)}" for name in actual_type.names}
    return {
        flatten_name(struct_name, name): expr
        for name, expr in (defaults | existing).items()
    }


def param_entries(export: DataFrame, *keep: str) -> DataFrame:
    """Explode all parameter arrays into ``list_name``, ``param_key`` and the ``value`` struct, dropping null keys.

    ``is_last`` flags the last entry for each key, which takes precedence when an event has duplicate keys.
    """
    export = with_missing_columns(
        export, {source: EXPORT_TYPES[source] for source in PARAM_PREFIXES}
    )
    stack_args = ", ".join(f"{literal(source)}, {source}" for source in PARAM_PREFIXES)
    return (
        export.selectExpr(
            *keep, f"stack({len(PARAM_PREFIXES)}, {stack_args}) AS (list_name, entries)"
        )
        .selectExpr("*", f"{reversed_keys('entries')} AS _keys")
        .selectExpr("*", "posexplode(entries) AS (_place, _entry)")
        .filter("_entry.key IS NOT NULL")
        .selectExpr(
            "* EXCEPT (entries, _keys, _place, _entry)",
            "_entry.key AS param_key",
            "_entry.value AS value",
            "_place + array_position(_keys, _entry.key) = size(_keys) AS is_last",
        )
    )


def explode_params(export: DataFrame, *keep: str) -> DataFrame:
    """Return one row per event, source array and key, with ``param_value`` as a string. Scales to any number of keys."""
    entries_df = param_entries(export, *keep).filter("is_last")
    return entries_df.selectExpr(
        "* EXCEPT (value, is_last)", f"{param_value('value')} AS param_value"
    )


def discover_keys(export: DataFrame) -> ParamKeys:
    """Return the declared keys plus any others found in the export. Only keys are scanned, not values."""
    sources = [source for source in PARAM_PREFIXES if source in export.columns]
    if not sources:
        return DECLARED_KEYS
    stack_args = ", ".join(f"{literal(source)}, {source}" for source in sources)
    key_rows = (
        export.selectExpr(*[f"{source}.key AS {source}" for source in sources])
        .selectExpr(f"stack({len(sources)}, {stack_args}) AS (list_name, keys)")
        .selectExpr("list_name", "explode(keys) AS param_key")
        .dropna()
        .distinct()
        .collect()
    )
    keys_by_source = {
        source: [key for list_name, key in key_rows if list_name == source]
        for source in sources
    }
    return DECLARED_KEYS.united(ParamKeys(keys_by_source))
