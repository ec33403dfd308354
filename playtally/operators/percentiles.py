"""Exact percentiles for groups of any size. Spark's ``percentile`` buffers all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate
from playtally.operators.timeline import GroupAggregate, RunningSum, Timeline
from playtally.runtime import reliable_checkpoint


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Return the ``frequency`` of each distinct ``value`` per key, including null.

    ``up_to`` is the inclusive cumulative count of the key's non-null values, and ``known`` is their total count.
    """
    counts = reliable_checkpoint(
        aggregate(df, [*keys, f"{value_expr} AS value"], {"frequency": "count(*)"})
    )
    non_null_count = "IF(value IS NULL, 0L, frequency)"
    window_aggs = {
        "up_to": RunningSum(non_null_count),
        "known": GroupAggregate(non_null_count, "sum"),
    }
    return Timeline.of(counts, keys, ["value"]).scan(counts, window_aggs)


def percentile_sql(fraction: float) -> str:
    """Build a SQL aggregate for the linearly interpolated percentile at ``fraction`` of a key's distribution."""
    rank = f"({fraction}D * (known - 1))"
    lower, upper = (
        f"min(IF(up_to > {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * max({rank} - floor({rank})))"
