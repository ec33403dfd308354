"""Parse JSON exports: whole events as JSON Lines, or individual nested columns as JSON strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from playtally.functions.json_text import is_valid_json, parse_json
from playtally.functions.sql import to_int_flag, with_columns
from playtally.functions.text import strip_whitespace
from playtally.schema import EVENT_SCHEMA
from playtally.sources import files

ACCEPTED = "accepted"
BLANK = "blank"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"

# A string field would accept a number or an object as the event name. A variant preserves the original JSON type.
_LINE_SCHEMA = StructType(
    [
        StructField(field.name, VariantType()) if field.name == "event_name" else field
        for field in EVENT_SCHEMA
    ]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as raw text into ``file_name`` and ``line`` columns."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_name AS file_name", "value AS line"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, for accepted lines, the nested ``event``. Invalid lines never fail the job."""
    json_expr = f"IF({is_valid_json('_text', _LINE_SCHEMA)}, {parse_json('_text', _LINE_SCHEMA)}, NULL)"
    parsed_df = with_columns(
        with_columns(lines_df, {"_text": strip_whitespace("line")}),
        {"_json": json_expr},
    )
    name_expr = "IF(schema_of_variant(_json.event_name) = 'STRING', CAST(_json.event_name AS STRING), NULL)"
    status_expr = f"""CASE
        WHEN coalesce(_text, '') = '' THEN '{BLANK}'
        WHEN _json IS NULL THEN '{MALFORMED}'
        WHEN _json.event_timestamp IS NOT NULL AND {name_expr} <> '' THEN '{ACCEPTED}'
        ELSE '{INCOMPLETE}' END"""
    field_exprs = {field: f"_json.{field}" for field in EVENT_SCHEMA.names} | {
        "event_name": name_expr
    }
    event_expr = f"struct({', '.join(f'{sql} AS {field}' for field, sql in field_exprs.items())})"
    classified_df = with_columns(parsed_df, {"status": status_expr})
    return with_columns(
        classified_df, {"event": f"IF(status = '{ACCEPTED}', {event_expr}, NULL)"}
    ).drop("_text", "_json")


def load_lines(lines_df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted events as a nested table, quarantine all other lines, and read both back.

    A single pass parses each line and routes it to one of the two outputs, so none is lost or duplicated.
    """
    metadata_columns = [name for name in lines_df.columns if name != "line"]
    routed_df = parse_lines(lines_df).selectExpr(
        *metadata_columns,
        "status",
        f"IF(status = '{ACCEPTED}', NULL, line) AS line",
        "event.*",
        f"IF(status = '{ACCEPTED}', 'events', 'quarantine') AS output",
    )
    stored_df = files.store(routed_df, f"{folder}/lines", "output")
    return (
        stored_df.filter("output = 'events'").selectExpr(
            *metadata_columns, *EVENT_SCHEMA.names
        ),
        stored_df.filter("output = 'quarantine'").selectExpr(
            *metadata_columns, "line", "status"
        ),
    )


def parse_nested_columns(export_df: DataFrame) -> DataFrame:
    """Parse array and struct columns stored as JSON strings, skipping missing or already nested columns.

    Values that aren't strict JSON of the expected type become null and are counted in ``unreadable_columns``.
    """
    string_columns = {
        field.name
        for field in export_df.schema
        if isinstance(field.dataType, StringType)
    }
    schemas = {
        field.name: field.dataType
        for field in EVENT_SCHEMA
        if field.name in string_columns
        and isinstance(field.dataType, (ArrayType, StructType))
    }
    trimmed_df = with_columns(
        export_df, {name: strip_whitespace(name) for name in schemas}
    )
    validated_df = with_columns(
        trimmed_df,
        {
            f"_is_{name}": is_valid_json(name, schema)
            for name, schema in schemas.items()
        },
    )
    parse_exprs = {
        name: f"IF(_is_{name}, {parse_json(name, schema)}, NULL)"
        for name, schema in schemas.items()
    }
    invalid_count_expr = " + ".join(
        [
            "0",
            *(
                to_int_flag(f"{name} IS NOT NULL AND NOT _is_{name}")
                for name in schemas
            ),
        ]
    )
    parsed_df = with_columns(
        validated_df, {**parse_exprs, "unreadable_columns": invalid_count_expr}
    )
    return parsed_df.drop(*(f"_is_{name}" for name in schemas))
