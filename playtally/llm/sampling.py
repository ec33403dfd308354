"""Size-limited stratified sampling of labelled rows for training classifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, desc, lit, pmod, xxhash64

from playtally.functions.sql import aggregate

_SAMPLING_RESOLUTION = 2**62


def balanced_sample(
    df: DataFrame,
    limit: int,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sample at most ``limit`` distinct rows, roughly balanced across non-null ``label`` values with enough rows.

    Duplicates count once. Every label gets at least one row, unless there are more than ``limit`` labels, in which
    case the rarest are dropped. Callers must first filter out rows that are unusable for training. Sampling uses a
    hash of the row values, so it is deterministic. ``preprocess`` may shrink the sampled rows before they are moved
    to a single partition; it must preserve the ``draw`` column.
    """
    labelled_df = df.filter("label IS NOT NULL")
    labelled_df = labelled_df.withColumn(
        "draw", pmod(xxhash64(*labelled_df.columns), lit(_SAMPLING_RESOLUTION))
    )
    stats_df = aggregate(
        labelled_df, ["label"], {"rows": "count(DISTINCT draw)", "lowest": "min(draw)"}
    )
    label_stats = stats_df.orderBy(desc("rows"), "label").limit(limit).collect()

    def lookup_by_label(values: list[float]) -> Column:
        entries = [
            lit(item)
            for stats, value in zip(label_stats, values)
            for item in (stats.label, value)
        ]
        return create_map(*entries)[col("label")] if label_stats else lit(1)

    # Subtract each label's minimum draw so that one of its rows gets 0 and is always sampled.
    thresholds = [
        _SAMPLING_RESOLUTION * limit / len(label_stats) / stats.rows
        for stats in label_stats
    ]
    scaled_draw = (
        col("draw") - lookup_by_label([stats.lowest for stats in label_stats])
    ) / lookup_by_label(thresholds)
    sampled_df = (
        labelled_df.withColumn("draw", scaled_draw).filter("draw < 1").distinct()
    )
    return (
        (preprocess(sampled_df) if preprocess else sampled_df)
        .orderBy("draw", "label")
        .limit(limit)
        .drop("draw")
    )
