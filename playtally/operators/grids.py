"""Reshape aggregates for charts: indexed axes, dense grids, pivot tables and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from playtally.functions.sql import aggregate, identifier, literal, with_columns
from playtally.operators.timeline import ROW_NUMBER, Timeline
from playtally.runtime import reliable_checkpoint, with_case_sensitive_session


def build_axis(df: DataFrame, order: Sequence[str], position_col: str) -> DataFrame:
    """Return the distinct values of the ``order`` columns, with a 1-based index in ``position_col``."""
    indexed = Timeline.of(df, (), order).scan(
        df.select(*order).distinct(), {position_col: ROW_NUMBER}
    )
    return with_columns(indexed, {position_col: f"CAST({position_col} AS INT)"})


def densify_along_axis(
    rows: DataFrame, axis: DataFrame, position_col: str
) -> DataFrame:
    """Repeat each row for every position on ``axis``, so that charts can show gaps as zeros."""
    length = axis.agg(F.max(position_col)).scalar()
    exploded = rows.withColumn("_length", length).selectExpr(
        "*", f"explode(sequence(1, _length)) AS {position_col}"
    )
    return exploded.drop("_length").join(axis, position_col)


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    order: str | None = None,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Pivot to one row per key, with a zero-filled column for each non-null value of ``pivot_col``.

    Columns are sorted by ``order``, which defaults to ``pivot_col``. ``df`` must be unique per key and pivot value.
    It is read twice, so it should be materialized or checkpointed. To add the columns to another DataFrame, pass
    it as ``rows`` instead of joining afterwards: Spark takes minutes to plan a join of very wide tables.

    Pivot values are used verbatim as column names and may differ only in case. The result is therefore bound to a
    session from ``get_case_sensitive_session``, which is also needed to read all columns back after writing.
    """
    distinct_df = (
        df.filter(f"{pivot_col} IS NOT NULL")
        .select(col(order or pivot_col).alias("_order"), pivot_col)
        .distinct()
    )
    pivot_values = [name for _, name in sorted(distinct_df.collect())]
    entries = (
        f"collect_list(IF({pivot_col} IS NULL, NULL, struct({pivot_col}, {value_col})))"
    )
    grouped = aggregate(df, keys, {"_cells": f"map_from_entries({entries})"})
    if rows is not None:
        grouped = rows.join(grouped, list(keys), "left")
    base_cols = grouped.columns[:-1]
    pivot_exprs = [
        f"coalesce(_cells[{literal(name)}], 0) AS _{i}"
        for i, name in enumerate(pivot_values)
    ]
    return (
        with_case_sensitive_session(grouped)
        .selectExpr(*map(identifier, base_cols), *pivot_exprs)
        .toDF(*base_cols, *pivot_values)
    )


def with_share_of_total(counts: DataFrame, value_col: str, share_col: str) -> DataFrame:
    """Add each row's share of the ``value_col`` total, without shuffling all rows to a single partition."""
    counts = reliable_checkpoint(counts)
    return counts.withColumn(
        share_col, try_divide(value_col, counts.agg(F.sum(value_col)).scalar())
    )
