"""Change sets for incremental processing: transform, consolidate and apply table deltas."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType

from playtally.functions.sql import aggregate, identifier
from playtally.operators.joins import union_by_name

# Signed row multiplicity: positive for inserts, negative for deletes.
WEIGHT = "weight"

_MAX_COPIES_PER_ARRAY = 10_000


class ChangeSet(NamedTuple):
    """Before and after images of a subset of a table's rows. Rows present in both are unchanged.

    ``before`` is None for a new table.
    """

    before: DataFrame | None
    after: DataFrame

    @classmethod
    def of_weighted(cls, df: DataFrame) -> ChangeSet:
        return cls(
            df.filter(f"{WEIGHT} < 0").drop(WEIGHT),
            df.filter(f"{WEIGHT} > 0").drop(WEIGHT),
        )

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> ChangeSet:
        """Apply ``transform`` to both sides to get the change to its output.

        The transform must not combine these rows with rows outside the change set, except by additive aggregation.
        """
        return ChangeSet(
            None if self.before is None else transform(self.before),
            transform(self.after),
        )

    def weighted(self) -> DataFrame:
        """Union both sides, with ``weight`` -1 for ``before`` rows and 1 for ``after`` rows."""
        sides = [(self.after, 1), (self.before, -1)]
        return union_by_name(
            df.withColumn(WEIGHT, lit(weight)) for df, weight in sides if df is not None
        )

    def net(self) -> DataFrame:
        """Return the net changes as weighted rows, using a null-safe, full-row comparison that counts duplicates.

        Floating-point sums are order-dependent, so doubles are compared to 12 significant digits or
        6 decimal places, whichever is coarser.
        """
        df = self.weighted()
        fields = [field for field in df.schema if field.name != WEIGHT]
        double_cols = [
            field.name for field in fields if isinstance(field.dataType, DoubleType)
        ]
        keys = [
            identifier(field.name) for field in fields if field.name not in double_cols
        ]
        keys += [
            f"{_round_float_sql(identifier(name))} AS _rough_{i}"
            for i, name in enumerate(double_cols)
        ]
        double_aggs = {name: f"min({identifier(name)})" for name in double_cols}
        net_changes = aggregate(
            df, keys, {WEIGHT: f"sum({WEIGHT})", **double_aggs}
        ).filter(f"{WEIGHT} <> 0")
        return _explode_by_weight(net_changes).selectExpr(
            *(identifier(field.name) for field in fields),
            f"int(sign({WEIGHT})) AS {WEIGHT}",
        )

    def applied_to(self, df: DataFrame | None) -> DataFrame:
        """Delete one copy of each ``before`` row and insert the ``after`` rows. For a new table, return ``after``."""
        if self.before is None:
            return self.after
        return (
            ChangeSet(self.before, union_by_name([df, self.after]))
            .net()
            .filter(f"{WEIGHT} > 0")
            .drop(WEIGHT)
        )

    def added_to(self, totals: DataFrame | None, keys: Sequence[str]) -> DataFrame:
        """Merge this change set of per-key totals into ``totals``, dropping keys whose totals are all zero."""
        merged = (
            self
            if totals is None
            else ChangeSet(
                self.before, self.after.union(totals.select(self.after.columns))
            )
        )
        sums = {
            name: f"sum({WEIGHT} * {name})"
            for name in self.after.columns
            if name not in keys
        }
        return aggregate(merged.weighted(), keys, sums).filter(
            " OR ".join(f"{name} <> 0" for name in sums)
        )


def _round_float_sql(expr: str) -> str:
    unit = f"pow(10, greatest(floor(log10(abs({expr}))) - 11, -6))"
    return f"rint({expr} / {unit}) * {unit}"


def _explode_by_weight(df: DataFrame) -> DataFrame:
    """Repeat each row ``abs(weight)`` times, exploding in two stages to bound the array size."""
    chunks = df.selectExpr(
        "*",
        f"explode(sequence(0L, abs({WEIGHT}) - 1, {_MAX_COPIES_PER_ARRAY})) AS _done",
    )
    return chunks.selectExpr(
        "*",
        f"explode(sequence(1L, least(abs({WEIGHT}) - _done, {_MAX_COPIES_PER_ARRAY}))) AS _copy",
    )
