"""Skew-tolerant ordered window functions.

A standard window sends each group to one task, and a single test farm, stuck session or resent event
can account for a third of all rows. A :class:`Timeline` samples the input to detect skewed values of the
leading key, such as the player, and range-partitions their rows into evenly sized slices. Windows then run
per group and slice. The context a slice needs from its neighbours (the previous row, a running total, a value
to forward-fill) comes from an aggregate with one row per slice of each split group.

Sampling only determines the slice boundaries; results are exact wherever they fall. Without skewed keys
the plan is a standard window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    get,
    lit,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from playtally.functions.sql import aggregate, to_aliased_columns, with_columns
from playtally.operators.joins import broadcast_if_small
from playtally.schema import EVENT_ORDER

# Groups with up to this many rows are never split.
SMALL_GROUP_SETTING = "spark.playtally.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 20_000

# These cap the number of boundaries and the size of the sorted sample, regardless of input size.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20
# A group is split once it fills this many slices, which add up to half of an average task's rows.
MIN_SLICES_PER_GROUP = 4

_ADAPTIVE_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class WindowFunction(ABC):
    """A window function over ``value`` that can be computed per slice and then merged."""

    value: str

    @abstractmethod
    def over(self, window: str) -> str:
        """Return the SQL for the result within a single slice or an unsplit group."""

    @abstractmethod
    def summary(self, sort_key: str) -> str:
        """Return the SQL for the partial aggregate that other slices need from this one."""

    @abstractmethod
    def context(self, summary_column: str, slice_window: str) -> str:
        """Return the window SQL over a group's partial aggregates that gives this slice its context."""

    @abstractmethod
    def stitched(self, window: str, context_column: str) -> str:
        """Return the SQL that merges a slice's result with its context, which is null for unsplit groups."""


class Lag(WindowFunction):
    """The previous row's value, or null for the first row."""

    def over(self, window: str) -> str:
        return f"lag({self.value}) OVER ({window})"

    def summary(self, sort_key: str) -> str:
        return f"max_by({self.value}, {sort_key})"

    def context(self, summary_column: str, slice_window: str) -> str:
        return f"lag({summary_column}) OVER ({slice_window})"

    def stitched(self, window: str, context_column: str) -> str:
        return f"IF(lag(TRUE) OVER ({window}), {self.over(window)}, {context_column})"


class Lead(WindowFunction):
    """The next row's value, or null for the last row."""

    def over(self, window: str) -> str:
        return f"lead({self.value}) OVER ({window})"

    def summary(self, sort_key: str) -> str:
        return f"min_by({self.value}, {sort_key})"

    def context(self, summary_column: str, slice_window: str) -> str:
        return f"lead({summary_column}) OVER ({slice_window})"

    def stitched(self, window: str, context_column: str) -> str:
        return f"IF(lead(TRUE) OVER ({window}), {self.over(window)}, {context_column})"


class ForwardFill(WindowFunction):
    """The latest non-null value up to and including the current row."""

    def over(self, window: str) -> str:
        return f"last({self.value}, TRUE) OVER ({window} {_RUNNING_FRAME})"

    def summary(self, sort_key: str) -> str:
        return f"max_by({self.value}, IF(({self.value}) IS NULL, NULL, {sort_key}))"

    def context(self, summary_column: str, slice_window: str) -> str:
        return f"last({summary_column}, TRUE) OVER ({slice_window} {_PRECEDING_FRAME})"

    def stitched(self, window: str, context_column: str) -> str:
        return f"coalesce({self.over(window)}, {context_column})"


class RunningSum(WindowFunction):
    """The cumulative sum up to and including the current row, treating nulls as 0."""

    def over(self, window: str) -> str:
        return f"coalesce(sum({self.value}) OVER ({window} {_RUNNING_FRAME}), 0)"

    def summary(self, sort_key: str) -> str:
        return f"sum({self.value})"

    def context(self, summary_column: str, slice_window: str) -> str:
        return f"sum({summary_column}) OVER ({slice_window} {_PRECEDING_FRAME})"

    def stitched(self, window: str, context_column: str) -> str:
        return f"{self.over(window)} + coalesce({context_column}, 0)"


@dataclass(frozen=True)
class GroupAggregate(WindowFunction):
    """The ``min``, ``max`` or ``sum`` of the whole group."""

    function: str

    def over(self, window: str) -> str:
        return f"{self.function}({self.value}) OVER ({window} {_UNBOUNDED_FRAME})"

    def summary(self, sort_key: str) -> str:
        return f"{self.function}({self.value})"

    def context(self, summary_column: str, slice_window: str) -> str:
        return f"{self.function}({summary_column}) OVER ({slice_window} {_UNBOUNDED_FRAME})"

    def stitched(self, window: str, context_column: str) -> str:
        return f"coalesce({context_column}, {self.over(window)})"


ROW_NUMBER = RunningSum("1")


@dataclass(frozen=True, eq=False)
class Timeline:
    """A window specification: partition keys, an ascending order and slice boundaries for skewed groups.

    Null keys are grouped like any other value. Without keys, all rows form one group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    _oversized: tuple[object, ...] = ()
    _cuts: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = EVENT_ORDER
    ) -> Timeline:
        """Build a timeline by detecting skewed groups and choosing their slice boundaries.

        This takes one pass over just the leading key and the ordering columns. The timeline also applies to any
        DataFrame filtered or aggregated from ``df``, so pass whichever is cheapest to read.
        """
        timeline = cls(tuple(keys), tuple(order_by))
        conf = df.sparkSession.conf
        small_group_rows = int(
            conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP_ROWS))
        )
        num_partitions = int(
            conf.get(_ADAPTIVE_TASKS_SETTING, None)
            or conf.get("spark.sql.shuffle.partitions")
        )
        num_slices = min(2 * MIN_SLICES_PER_GROUP * num_partitions, MAX_SLICES)

        min_slice_rows = max(small_group_rows // MIN_SLICES_PER_GROUP, 1)
        min_samples = min(SAMPLES_PER_SLICE, min_slice_rows)
        sample = df.sample(fraction=min_samples / min_slice_rows, seed=0)
        sample = sample.selectExpr(
            f"{timeline._leader} AS leader", f"{timeline._position} AS position"
        ).persist()
        try:
            buckets = aggregate(
                sample, [f"pmod(position._group, {num_slices})"], {"size": "count(*)"}
            )
            bucket_sizes = [row.size for row in buckets.collect()]
            samples_per_slice = max(min_samples, sum(bucket_sizes) // num_slices + 1)
            has_skew = (
                max(bucket_sizes, default=0) > samples_per_slice * MIN_SLICES_PER_GROUP
            )
            return timeline._cut(sample, samples_per_slice) if has_skew else timeline
        finally:
            sample.unpersist()

    def scan(self, df: DataFrame, functions: Mapping[str, WindowFunction]) -> DataFrame:
        """Add or replace one column per window function. All functions share one shuffle and one sort."""
        if not self._cuts:
            window = _window_spec_sql(self.keys, self.order)
            return with_columns(
                df, {name: func.over(window) for name, func in functions.items()}
            )

        slice_keys = (*self.keys, "_slice")
        sliced = df.withColumn("_slice", self.slice_number(df))
        contexts = self._contexts(sliced.filter(self._is_oversized), functions)
        join_condition = " AND ".join(
            f"{column} <=> _of_{column}" for column in slice_keys
        )
        window = _window_spec_sql(slice_keys, self.order)
        # Repartition explicitly: input partitioned by the keys alone would satisfy the window and remain skewed.
        joined = sliced.repartition(*slice_keys).join(
            broadcast_if_small(contexts), expr(join_condition), "left"
        )
        result_exprs = {
            name: func.stitched(window, f"_context_{name}")
            for name, func in functions.items()
        }
        return with_columns(joined, result_exprs).drop("_slice", *contexts.columns)

    def slice_number(self, df: DataFrame) -> Column:
        """Count the boundaries at or before each row using binary search; null outside skewed groups."""
        sort_key = expr(self._position)
        key_type = df.select(sort_key).schema[0].dataType
        boundaries = from_json(
            lit(f"[{','.join(self._cuts)}]"),
            ArrayType(key_type),
            _LOSSLESS_JSON_OPTIONS,
        )
        strides = lit(
            [2**power for power in reversed(range(len(self._cuts).bit_length()))]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(boundaries, index + stride - 1) <= target, index + stride
                ).otherwise(index)

            return F.aggregate(strides, lit(0), advance)

        # Wrap the sort key in an array so it is evaluated once rather than at every search step.
        return when(
            self._is_oversized,
            transform(array(sort_key.cast(key_type.toNullable())), binary_search)[0],
        )

    @property
    def _leader(self) -> str:
        return self.keys[0] if self.keys else "0L"

    @property
    def _position(self) -> str:
        return f"struct(xxhash64({self._leader}) AS _group, {', '.join(self.order)})"

    @property
    def _is_oversized(self) -> Column:
        """Predicate matching skewed groups. It uses raw key values to allow predicate pushdown."""
        leading_key = expr(self._leader)
        is_skewed = leading_key.isin(
            [value for value in self._oversized if value is not None]
        )
        return (
            is_skewed | leading_key.isNull() if None in self._oversized else is_skewed
        )

    def _cut(self, sample: DataFrame, samples_per_slice: int) -> Timeline:
        step = min(SAMPLES_PER_SLICE, samples_per_slice)
        window = _window_spec_sql(["leader"], ["position"])
        rank_exprs = {
            "rank": ROW_NUMBER.over(window),
            "size": GroupAggregate("1", "sum").over(window),
        }
        boundaries = (
            with_columns(
                sample.sample(fraction=step / samples_per_slice, seed=1), rank_exprs
            )
            .filter(f"size >= {step * MIN_SLICES_PER_GROUP} AND rank % {step} = 0")
            .orderBy("position")
            .limit(MAX_SLICES)
            .select(
                "leader", to_json("position", _LOSSLESS_JSON_OPTIONS).alias("position")
            )
            .collect()
        )
        skewed_keys = dict.fromkeys(row.leader for row in boundaries)
        return replace(
            self,
            _oversized=tuple(skewed_keys),
            _cuts=tuple(row.position for row in boundaries),
        )

    def _contexts(
        self, skewed_df: DataFrame, functions: Mapping[str, WindowFunction]
    ) -> DataFrame:
        """Return one context row per slice for groups that span multiple slices."""
        slice_keys = (*self.keys, "_slice")
        sort_key = f"struct({', '.join(self.order)})"
        summaries = aggregate(
            skewed_df,
            slice_keys,
            {name: func.summary(sort_key) for name, func in functions.items()},
        )
        window = _window_spec_sql(self.keys, ["_slice"])
        contexts = summaries.select(
            *to_aliased_columns({f"_of_{column}": column for column in slice_keys}),
            *to_aliased_columns(
                {
                    f"_context_{name}": func.context(name, window)
                    for name, func in functions.items()
                }
            ),
            *to_aliased_columns({"_slices": GroupAggregate("1", "sum").over(window)}),
        )
        return contexts.filter("_slices > 1").drop("_slices")


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order_by)}"
