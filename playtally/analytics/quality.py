"""Data quality checks on the raw export: validation, parameter key profiling, label coverage and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.flatten import param_entries
from playtally.events.progress import is_unknown_tier
from playtally.functions.params import last_entry, param_value
from playtally.functions.sql import aggregate, literal, is_in, with_columns
from playtally.functions.times import midnight_micros, utc_date
from playtally.operators.columns import require_columns
from playtally.schema import EVENT_KEY, PARAM_PREFIXES, PLAYER_ID, SESSION_ID
from playtally.sources import files

# Parameters whose values reach reports with no transformation other than label mapping.
LABELLED_PARAMS = (
    *("character_name", "menu_name", "mini_game_ri", "mini_game_name", "currency_name"),
    *("where_its_earned", "how_its_earned", "where_its_spent", "ad_shown_where"),
)

_REQUIRED_COLUMNS = (
    "table_id",
    "event_timestamp",
    "event_name",
    PLAYER_ID,
    "event_params",
    "device",
)


def validation_rules(start_date: date, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Map each rule name to a SQL predicate that matches rows violating a downstream assumption."""
    param_keys = "array_compact(event_params.key)"
    return {
        "no_player": f"{PLAYER_ID} IS NULL",
        "no_params": "coalesce(array_size(event_params), 0) = 0",
        "no_session": f"{SESSION_ID} IS NULL",
        "repeated_key": f"array_size(array_distinct({param_keys})) < array_size({param_keys})",
        "no_device": "device IS NULL",
        "bad_tier": is_unknown_tier(rules),
        "before_start": f"event_timestamp < {midnight_micros(start_date)}",
    }


def validate(
    raw_events: DataFrame, folder: str, start_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Partition events into ``verdict=clean`` and ``verdict=quarantined`` in one pass, and count results per shard.

    Rows are written unchanged, with the names of the rules they fail in ``failed_rules``.
    """
    require_columns(raw_events, _REQUIRED_COLUMNS, "The export")
    checks = validation_rules(start_date, rules)
    param_columns = {
        f"event_params__{key}": key for key in ("ga_session_id", "current_tier")
    }
    validated = with_columns(
        raw_events,
        {name: last_entry("event_params", key) for name, key in param_columns.items()},
    )
    validated = with_columns(
        validated,
        {name: param_value(name, "bigint", rules.keep_zeros) for name in param_columns},
    )
    failure_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    validated = with_columns(
        validated, {"failed_rules": f"array_compact(array({failure_exprs}))"}
    ).drop(*param_columns)
    validated = with_columns(
        validated, {"verdict": "IF(size(failed_rules) = 0, 'clean', 'quarantined')"}
    )
    stored_events = files.store(validated, f"{folder}/events", "verdict")

    finding_aggs = {
        name: f"count_if(array_contains(failed_rules, '{name}'))" for name in checks
    }
    finding_aggs |= {
        status: f"count_if(verdict = '{status}')" for status in ("clean", "quarantined")
    }
    return (
        aggregate(
            stored_events, ["table_id"], {"shard_rows": "count(*)", **finding_aggs}
        )
        .unpivot(["table_id", "shard_rows"], list(finding_aggs), "finding", "row_count")
        .selectExpr(
            "table_id", "finding", "row_count", "row_count / shard_rows AS share"
        )
    )


def profile_param_keys(raw_events: DataFrame) -> DataFrame:
    """Profile each parameter key in the export: frequency, date range, value types and flattened column name."""
    value_types = ("string", "int", "float", "double")
    is_empty = " AND ".join(
        f"value.{value_type}_value IS NULL" for value_type in value_types
    )
    key_aggs = {
        "entry_count": "count(*)",
        "event_count": "count_if(is_last)",
        **{
            f"{value_type}_entries": f"count(value.{value_type}_value)"
            for value_type in value_types
        },
        "empty_entries": f"count_if({is_empty})",
        "first_date": utc_date("min(event_timestamp)"),
        "last_date": utc_date("max(event_timestamp)"),
    }
    prefix_cases = " ".join(
        f"WHEN '{source}' THEN '{prefix}__'"
        for source, prefix in PARAM_PREFIXES.items()
    )
    return aggregate(
        param_entries(raw_events, "event_timestamp"),
        ["list_name", "param_key"],
        key_aggs,
    ).selectExpr(
        "list_name",
        "param_key",
        f"concat(CASE list_name {prefix_cases} END, replace(param_key, '.', '__')) AS column_name",
        *key_aggs,
        "count(*) OVER (PARTITION BY list_name, lower(param_key)) > 1 AS case_clash",
    )


def label_usage(
    flat_events: DataFrame,
    label_table: DataFrame,
    params: Sequence[str] = LABELLED_PARAMS,
) -> DataFrame:
    """Report label coverage: mapped raw values, unmapped raw values and unused labels."""
    fields = {
        "event_name": "event_name",
        **{key: f"event_params__{key}" for key in params},
    }
    stack_args = ", ".join(
        f"{literal(field)}, {column}" for field, column in fields.items()
    )
    raw_values = flat_events.selectExpr(
        PLAYER_ID, f"stack({len(fields)}, {stack_args}) AS (field_name, raw_value)"
    )
    raw_values = raw_values.filter("raw_value IS NOT NULL")
    join_keys = ["field_name", "raw_value"]
    value_counts = aggregate(
        raw_values,
        join_keys,
        {"events": "count(*)", "players": f"count(DISTINCT {PLAYER_ID})"},
    )
    label_lookup = aggregate(
        label_table.filter(is_in("field_name", fields)),
        join_keys,
        {"label": "min(label)"},
    )
    return value_counts.join(label_lookup, join_keys, "full").selectExpr(
        *join_keys,
        "label",
        "coalesce(events, 0L) AS event_count",
        "coalesce(players, 0L) AS player_count",
        "CASE WHEN events IS NULL THEN 'unused' WHEN label IS NULL THEN 'unmapped' ELSE 'mapped' END AS status",
    )


def arrival_delay_stats(raw_events: DataFrame) -> DataFrame:
    """Count events and duplicate deliveries by event date and arrival delay in days."""
    date_exprs = {
        "own_day": _parse_compact_date("event_date"),
        "arrival_day": _parse_compact_date("right(table_id, 8)"),
    }
    dated_events = with_columns(raw_events, date_exprs).dropna(subset=list(date_exprs))
    event_aggs = {
        "export_date": "min(own_day)",
        "days_late": "datediff(min(arrival_day), min(own_day))",
        "copies": "count(*)",
    }
    delay_aggs = {"event_count": "count(*)", "extra_copies": "sum(copies - 1)"}
    delay_counts = aggregate(
        aggregate(dated_events, EVENT_KEY, event_aggs),
        ["export_date", "days_late"],
        delay_aggs,
    )
    cumulative_count = (
        "sum(event_count) OVER (PARTITION BY export_date ORDER BY days_late)"
    )
    return with_columns(
        delay_counts,
        {
            "complete_share": f"{cumulative_count} / sum(event_count) OVER (PARTITION BY export_date)"
        },
    )


def _parse_compact_date(expr: str) -> str:
    """Return a SQL expression that parses an eight-digit yyyyMMdd string as a date, or null if it is invalid."""
    iso_date = f"concat_ws('-', substr({expr}, 1, 4), substr({expr}, 5, 2), substr({expr}, 7, 2))"
    return f"IF(length({expr}) = 8 AND btrim({expr}, '0123456789') = '', try_cast({iso_date} AS DATE), NULL)"
