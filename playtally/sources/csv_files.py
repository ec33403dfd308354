"""Read and write spreadsheet-compatible CSV that round-trips unchanged."""

from __future__ import annotations

import csv
import io
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from playtally.functions.sql import is_in
from playtally.operators.columns import deduplicate_names
from playtally.runtime import collect_at_most
from playtally.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a folder of CSV files, each with a header row. Timestamps are UTC and nested values are JSON."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    serialized_df = positional_df.select(
        [_to_csv_column(field) for field in positional_df.schema]
    )
    # Quote single-column output: an empty value would otherwise produce a blank line, which readers skip.
    writer = serialized_df.toDF(*df.columns).write.options(
        **_CSV_OPTIONS, quoteAll=len(df.columns) == 1
    )
    writer.csv(folder, mode="overwrite")


def read_csv(
    spark: SparkSession, folder: str, header: Collection[str] | None = None
) -> DataFrame:
    """Read CSV columns as strings, with nulls for empty values. Pass ``header`` to skip inferring it from the files."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true")
    if header is None:
        return reader.csv(folder)
    schema = StructType(
        [StructField(name, StringType()) for name in deduplicate_names(header)]
    )
    return reader.csv(folder, schema).toDF(*header)


def read_headers_from_table(
    headers_df: DataFrame, file_names: Collection[str]
) -> dict[str, list[str]]:
    """Return the column names for each of the given files that has a non-empty ``header_line`` in the table."""
    matched_df = headers_df.filter(
        f"{is_in('file_name', file_names)} AND header_line <> ''"
    ).select("file_name", "header_line")
    headers = {
        name: _parse_record(line)
        for name, line in collect_at_most(matched_df, len(file_names), "headers")
    }
    return {name: header for name, header in headers.items() if header}


def read_headers_from_folder(
    spark: SparkSession, folder: str, file_names: Collection[str]
) -> dict[str, list[str]]:
    """Return the column names of the given files from a previous export, skipping missing or empty files."""
    headers = {}
    for name in file_names:
        if files.exists(spark, f"{folder}/{name}"):
            header_row = spark.read.csv(
                f"{folder}/{name}", escape='"', multiLine=True
            ).first()
            if header_row:
                headers[name] = [column_name or "" for column_name in header_row]
    return headers


def _parse_record(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line, newline="")), [])


def _to_csv_column(field: StructField) -> Column:
    is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
    return to_json(field.name, {"timeZone": "UTC"}) if is_nested else expr(field.name)
