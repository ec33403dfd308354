"""Deduplication and top-N-per-group operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate, with_columns
from playtally.operators.joins import build_key_set, semi_join, anti_join
from playtally.schema import EVENT_ORDER, FILE_ROW, PLAYER_ID


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark also applies the group limit before the shuffle, so each task shuffles at most ``n``
    rows per group, regardless of group size.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_columns(df, {rank_column: row_number_sql}).filter(
        f"{rank_column} <= {n}"
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key. Intended for wide rows that are cheap to rescan.

    Key hashes identify candidate duplicates, and only those are shuffled and compared. Candidates are rebalanced
    across tasks before sorting, since a small file split can contain a large number of them.
    """
    hashed = with_columns(df, {"_hash": f"xxhash64({', '.join(keys)})"})
    duplicate_hashes = build_key_set(
        aggregate(hashed, ["_hash"], {"copies": "count(*)"}).filter("copies > 1"),
        ["_hash"],
    )
    candidates = semi_join(hashed, duplicate_hashes, ["_hash"]).hint(
        "rebalance", "_hash"
    )
    deduplicated = top_n_per_group(candidates, keys, order_by, 1, "_copy").drop("_copy")
    return (
        anti_join(hashed, duplicate_hashes, ["_hash"])
        .unionByName(deduplicated)
        .drop("_hash")
    )


def deduplicate_events(events: DataFrame, only: str | None = None) -> DataFrame:
    """Deduplicate flattened events, keeping the copy that comes first in its file.

    If duplicates matter only for rare events, pass a SQL predicate for them as ``only``; all others skip the shuffle.
    """
    if only is not None:
        return events.filter(f"({only}) IS NOT TRUE").unionByName(
            deduplicate_events(events.filter(only))
        )
    dedup_keys = [PLAYER_ID, *(column for column in EVENT_ORDER if column != FILE_ROW)]
    return top_n_per_group(events, dedup_keys, [FILE_ROW], 1, "_copy").drop("_copy")
