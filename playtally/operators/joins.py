"""Joins that handle null or skewed keys, plus broadcast and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from playtally.functions.sql import identifier
from playtally.runtime import reliable_checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join that tolerates key skew on the left.

    AQE only splits skewed partitions when both sides come directly from a shuffle, which is not the case
    for a side just aggregated by the join key. Null-safe keys force a new shuffle on both sides.
    """
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have a null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def broadcast_if_small(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it fits the size limit, or a sort-merge join otherwise."""
    return plan_broadcast(df, max_broadcast_bytes)[0]


def plan_broadcast(df: DataFrame, max_broadcast_bytes: int) -> tuple[DataFrame, bool]:
    """Like ``broadcast_if_small``, but also return whether ``df`` is broadcast, so the other side isn't shuffled."""
    checkpointed = reliable_checkpoint(df)
    (size,) = checkpointed.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return (
        (broadcast(checkpointed), True)
        if size <= max_broadcast_bytes
        else (checkpointed.hint("merge"), False)
    )


def build_key_set(
    df: DataFrame, keys: Sequence[str], max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the distinct keys for filtering a much larger table, broadcast if small enough to avoid a shuffle."""
    return broadcast_if_small(df.select(*keys).distinct(), max_broadcast_bytes)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
