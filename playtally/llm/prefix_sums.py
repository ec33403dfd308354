"""Distributed prefix sums that avoid moving a whole table or group into a single task.

Rows are range-partitioned on sampled keys. Each range is aggregated, and its running totals are offset by the
totals of the preceding ranges. A row's range depends only on its key, so a retried task sees the same rows.
Totals computed on a narrow projection of the keys also apply to the full rows, which are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtally.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    null_safe_join,
)
from playtally.runtime import get_shuffle_partitions

ROWS_PER_RANGE = 250_000
_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 1_000_000


class PrefixSums:
    """Exclusive prefix sums of row counts and weights, ordered by ``order`` and grouped by ``within``.

    ``keys`` is scanned several times, so it should be narrow and materialized. Nulls sort first and form a group
    like any other value. Rows that tie on every key column share a range, and their relative order is undefined.
    Range offsets are broadcast up to ``max_broadcast_bytes``; beyond that, a shuffle join is used.
    Ranges have roughly equal row counts, unless ``starts`` gives the lower bound of each range after the first.
    """

    def __init__(
        self,
        keys: DataFrame,
        order: Sequence[str],
        within: Sequence[str] = (),
        weight: str = "1",
        starts: DataFrame | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        self._order = list(order)
        self._within = list(within)
        self._weight = expr(weight)
        num_rows, self.total = keys.agg(
            count("*"), coalesce(F.sum(self._weight), lit(0))
        ).first()
        self._key = struct(*self._within, *self._order)
        self.ranges, self._range = self._ranges(
            self._spaced(keys, num_rows) if starts is None else self._sorted(starts)
        )

        totals = keys.groupBy(*within, self._range.alias("range"))
        totals = totals.agg(
            count("*").alias("rows"), F.sum(self._weight).alias("weight")
        )
        window = (
            Window.partitionBy(*within)
            .orderBy("range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_cols = [
            F.sum(name).over(window).alias(f"{name}_before")
            for name in ("rows", "weight")
        ]
        # At most one group spans each boundary, so there are fewer offset rows than ranges.
        offsets = totals.select(*within, "range", *offset_cols).filter(
            "rows_before > 0"
        )
        self._carries = broadcast_if_small(offsets, max_broadcast_bytes)

    def by_range(self, df: DataFrame) -> DataFrame:
        """Repartition so that partition i holds ``range`` i, without sorting within partitions.

        ``rows_before`` and ``weight_before`` are the totals of the row's group over all preceding ranges.
        """
        joined_df = null_safe_join(
            df.withColumn("range", self._range),
            self._carries,
            [*self._within, "range"],
            "left",
        )
        return joined_df.fillna(0, ["rows_before", "weight_before"]).repartitionById(
            self.ranges, "range"
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Return the rows in order, with the per-group prefix sums ``rows_before`` and ``weight_before``."""
        window = Window.partitionBy("range", *self._within).orderBy(*self._order)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return self.by_range(df).withColumns(
            {
                "rows_before": col("rows_before") + count("*").over(window),
                "weight_before": col("weight_before")
                + coalesce(F.sum(self._weight).over(window), lit(0)),
            }
        )

    def _sorted(self, keys: DataFrame) -> DataFrame:
        return keys.agg(sort_array(collect_set(self._key)).alias("cuts"))

    def _spaced(self, keys: DataFrame, num_rows: int) -> DataFrame:
        """Choose evenly spaced range boundaries from a sample of the keys."""
        num_ranges = max(
            1,
            min(
                max(
                    get_shuffle_partitions(keys.sparkSession),
                    -(-num_rows // ROWS_PER_RANGE),
                ),
                num_rows,
            ),
        )
        sample_modulus = max(
            1, num_rows // min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
        )
        sample = self._sorted(keys.filter(xxhash64(self._key) % sample_modulus == 0))
        bounds_expr = f"transform(sequence(1L, {num_ranges}), i -> get(cuts, int(i * size(cuts) DIV {num_ranges})))"
        return sample.selectExpr(f"array_compact({bounds_expr}) AS cuts")

    def _ranges(self, bounds_df: DataFrame) -> tuple[int, Column]:
        """Return the number of ranges and an expression that finds a row's range by binary search."""
        num_ranges, bounds_json = bounds_df.selectExpr(
            "size(cuts) + 1", "to_json(cuts)"
        ).first()
        bounds = from_json(lit(bounds_json), bounds_df.schema["cuts"].dataType)
        key = self._key
        strides = lit([2**power for power in reversed(range(num_ranges.bit_length()))])
        return num_ranges, aggregate(
            strides,
            lit(0),
            lambda acc, stride: when(
                get(bounds, acc + stride - 1) <= key, acc + stride
            ).otherwise(acc),
        )
