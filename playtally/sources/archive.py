"""Archive the nested export as JSON Lines and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.sql import aggregate, identifier, with_columns
from playtally.operators.joins import union_by_name
from playtally.runtime import map_concurrently
from playtally.schema import EVENT_SCHEMA

FORMATS = ("jsonl", "parquet")

# Structs that the export sends empty instead of omitting.
_OPTIONAL_STRUCTS = (
    "user_ltv",
    "event_dimensions",
    "ecommerce",
    "collected_traffic_source",
)
# Gzip files are not splittable, so keep them small.
LINES_PER_FILE = 100_000


def write_json_lines(events: DataFrame, folder: str) -> None:
    """Write events as gzipped JSON Lines. Null fields are included, so every line has the same schema.

    Uncompressed, the repeated field names and nulls would take about 40 times the space of the Parquet archive.
    """
    writer = events.write.option("maxRecordsPerFile", LINES_PER_FILE)
    writer.json(folder, mode="overwrite", compression="gzip", ignoreNullFields=False)


def write_parquet(events: DataFrame, folder: str) -> None:
    """Write events as Parquet, replacing an optional struct with null when all its fields are null."""
    struct_exprs = {}
    for column in _OPTIONAL_STRUCTS:
        if column in events.columns:
            field_names = events.schema[column].dataType.names
            has_value = " OR ".join(
                f"{column}.{identifier(name)} IS NOT NULL" for name in field_names
            )
            struct_exprs[column] = f"IF({has_value}, {column}, NULL)"
    with_columns(events, struct_exprs).write.parquet(folder, mode="overwrite")


def write_archive(export_df: DataFrame, folder: str) -> None:
    """Write the events, without their shard name, in both formats under ``folder``."""
    events = export_df.drop("table_id")
    writers = {"jsonl": write_json_lines, "parquet": write_parquet}
    map_concurrently(
        export_df.sparkSession,
        lambda fmt: writers[fmt](events, f"{folder}/{fmt}"),
        FORMATS,
    )


def read_archive(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    spark_format = {"jsonl": "json", "parquet": "parquet"}[file_format]
    return spark.read.load(
        f"{folder}/{file_format}", spark_format, EVENT_SCHEMA, mode="FAILFAST"
    )


def compute_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per format and export date to detect lost rows, array elements or text."""
    text_chars = "aggregate(event_params.value.string_value, 0L, (total, text) -> total + coalesce(length(text), 0))"
    agg_exprs = {
        "event_count": "count(*)",
        "null_param_lists": "count_if(event_params IS NULL)",
        "param_entries": "coalesce(sum(array_size(event_params)), 0L)",
        "text_chars": f"coalesce(sum({text_chars}), 0L)",
        "ltv_records": "count(user_ltv)",
        "ecommerce_records": "count(ecommerce)",
        "last_timestamp": "max(event_timestamp)",
    }
    return union_by_name(
        aggregate(
            read_archive(spark, folder, fmt),
            [f"'{fmt}' AS file_format", "event_date"],
            agg_exprs,
        )
        for fmt in FORMATS
    )
