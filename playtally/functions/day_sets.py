"""Exact date sets encoded as bitmaps: a map from the index of each 64-day block since the epoch to its bitmask.

A year of activity takes about six entries, and an outlier date centuries away adds only one.
Null represents the empty set.
"""

from __future__ import annotations

_EMPTY_DAY_SET = "CAST(map() AS map<int, bigint>)"


def from_dates(dates: str, initial_set: str = "NULL") -> str:
    """Return the union of ``initial_set`` and an array of dates."""
    singleton = (
        "map(shiftright(unix_date(own), 6), shiftleft(1L, pmod(unix_date(own), 64)))"
    )
    merged = f"map_zip_with(so_far, {singleton}, (block, old, new) -> coalesce(old, 0L) | coalesce(new, 0L))"
    return f"aggregate({dates}, coalesce({initial_set}, {_EMPTY_DAY_SET}), (so_far, own) -> {merged})"


def dates(day_set: str) -> str:
    """Decode the bitmap into an array of dates."""
    offsets = "filter(sequence(0, 63), bit -> getbit(block.value, bit) = 1)"
    block_dates = (
        f"transform({offsets}, bit -> date_from_unix_date(block.key * 64 + bit))"
    )
    return f"flatten(transform(map_entries({day_set}), block -> {block_dates}))"


def first_day(day_set: str) -> str:
    """Return the earliest date as days since the epoch, or null if the set is empty."""
    first_block = f"array_min(map_keys({day_set}))"
    return f"({first_block} * 64 + locate('1', reverse(bin({day_set}[{first_block}]))) - 1)"


def contains_day(day_set: str, epoch_day: str) -> str:
    return (
        f"(getbit({day_set}[shiftright({epoch_day}, 6)], pmod({epoch_day}, 64)) <=> 1)"
    )
