"""Incremental top-k maintenance that supports score decreases and deletes (Yi et al., 2003).

A buffer of extra rows is retained beyond the top k. All other rows rank below the last retained row (the cutoff),
so rows above the cutoff after a change are still the exact top. A full rescan is only needed when too few remain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from playtally.functions.sql import with_columns
from playtally.operators.joins import union_by_name, anti_join

# True for the last retained row, unless the entire table is retained.
IS_CUTOFF = "is_cutoff"


@dataclass(frozen=True)
class TopK:
    """Maintains the top ``needed`` rows by ``score``, plus a buffer of up to ``reserve`` extra rows.

    ``key`` must be unique and breaks ties in ascending order. Null scores rank last.
    """

    score: str
    key: str
    needed: int
    reserve: int = 900

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the top rows of a full table, keeping all columns and adding ``is_cutoff``."""
        return self._certain(_as_candidates(df))

    def updated(
        self,
        top_rows: DataFrame,
        changed_keys: DataFrame,
        upserts: DataFrame,
        load_full_table: Callable[[], DataFrame],
    ) -> DataFrame:
        """Return the top rows after applying ``upserts``. Any ``changed_keys`` without an upsert are deleted."""
        unchanged = anti_join(top_rows, changed_keys, [self.key])
        candidates = union_by_name(
            [
                _as_candidates(unchanged),
                _as_candidates(upserts),
                top_rows.filter(IS_CUTOFF),
            ]
        )
        if self._first(candidates, self.needed).filter(IS_CUTOFF).isEmpty():
            return self._certain(candidates)
        return self.of(load_full_table())

    def _first(self, candidates: DataFrame, limit: int) -> DataFrame:
        return candidates.orderBy(desc(self.score), self.key, IS_CUTOFF).limit(limit)

    def _certain(self, candidates: DataFrame) -> DataFrame:
        """Keep up to ``needed + reserve`` candidates ranked above the previous cutoff's sentinel row."""
        capacity = self.needed + self.reserve
        rank_expr = (
            f"row_number() OVER (ORDER BY {self.score} DESC, {self.key}, {IS_CUTOFF})"
        )
        ranked = with_columns(
            self._first(candidates, capacity + 1), {"_place": rank_expr}
        )
        bounded = with_columns(
            ranked,
            {
                "_end": f"min(IF({IS_CUTOFF} OR _place > {capacity}, _place, NULL)) OVER ()"
            },
        )
        retained = bounded.filter("_end IS NULL OR _place < _end")
        return with_columns(retained, {IS_CUTOFF: "_place + 1 <=> _end"}).drop(
            "_place", "_end"
        )


def _as_candidates(df: DataFrame) -> DataFrame:
    return df.withColumn(IS_CUTOFF, lit(False))
