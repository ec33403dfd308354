"""Sanitize column names derived from data and conform DataFrames to an expected set of columns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.functions.sql import identifier, with_columns


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots."""
    return col(identifier(name))


def flatten_name(*path: str) -> str:
    """Return the flattened column name for a nested field path, replacing dots with ``__``."""
    return ".".join(path).replace(".", "__")


def to_safe_column_name(name: str) -> str:
    """Convert a data value to a safe column name that depends only on that value.

    By default, Spark cannot select or write columns whose names differ only in case. Names with uppercase
    letters, or letters such as ``ı`` that case-fold to other letters, therefore get a hash suffix.
    """
    return (
        name
        if name == name.upper().lower()
        else f"{name}__{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique by appending ``__2``, ``__3``, etc. to case-insensitive duplicates."""
    names = list(names)
    reserved = {name.lower() for name in names}
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in unique_names or (
            suffix > 1 and candidate.lower() in reserved
        ):
            suffix += 1
            candidate = f"{name}__{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename dotted columns such as ``geo.city`` to ``geo__city``, keeping all names distinct."""
    names = deduplicate_names(flatten_name(name) for name in df.columns)
    return df if names == df.columns else df.toDF(*names)


def with_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns in ``types`` as nulls of the given SQL type."""
    existing = set(df.columns)
    return with_columns(
        df,
        {
            name: f"CAST(NULL AS {dtype})"
            for name, dtype in types.items()
            if name not in existing
        },
    )


def conform_to_header(df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Select the ``header`` columns in order, matching case-sensitively and filling missing columns with nulls."""
    aliases = {name: f"_{i}" for i, name in enumerate(df.columns)}
    exprs = [aliases.get(name, "CAST(NULL AS STRING)") for name in header]
    projected = df.toDF(*aliases.values()).selectExpr(
        *(f"{expr} AS _cell_{i}" for i, expr in enumerate(exprs))
    )
    return projected.toDF(*header)


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{description} lacks the required columns: {', '.join(missing)}"
        )
