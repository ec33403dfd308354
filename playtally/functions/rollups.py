"""Two-stage aggregation: partial aggregates per subgroup, followed by a final aggregate per group."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate


class Rollup(NamedTuple):
    """A partial aggregate (``per_part``) and a final aggregate (``overall``), where ``{}`` is the partial result.

    The final aggregate may instead reference other rollups' results, in which case ``per_part`` can be None.
    """

    per_part: str | None
    overall: str

    @property
    def merge(self) -> str:
        """The name of the SQL function that merges partial results, so they can be persisted and merged again later."""
        (function,) = set(re.findall(r"\b(min|max|sum)\(\{}\)", self.overall))
        return function


Rollups = dict[str, Rollup]


def sum_rollups(counts: Mapping[str, str]) -> Rollups:
    return {name: Rollup(count, "sum({})") for name, count in counts.items()}


def aggregate_in_two_stages(
    df: DataFrame,
    keys: Sequence[str],
    parts: Sequence[str],
    rollups: Mapping[str, Rollup],
) -> DataFrame:
    """Aggregate by ``keys`` and ``parts``, then merge the partial results into one row per key."""
    partial_aggs = {
        name: rollup.per_part for name, rollup in rollups.items() if rollup.per_part
    }
    final_aggs = {name: rollup.overall.format(name) for name, rollup in rollups.items()}
    return aggregate(aggregate(df, [*keys, *parts], partial_aggs), keys, final_aggs)
