from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from playtally.operators.timeline import (
    ROW_NUMBER,
    ForwardFill,
    Lead,
    GroupAggregate,
    Lag,
    RunningSum,
    Timeline,
)
from playtally.sources.files import with_file_row
from tests.support import final_plan, settings

MEASURES = {
    "previous": Lag("value"),
    "following": Lead("value"),
    "carried": ForwardFill("value"),
    "running": RunningSum("value"),
    "number": ROW_NUMBER,
    "least": GroupAggregate("value", "min"),
    "total": GroupAggregate("value", "sum"),
}


def brute_force(rows: list[tuple]) -> set[tuple]:
    expected = set()
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[0]), row[1] is not None, row[1], row[2])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group)
        values = [row[3] for row in group_rows]
        non_null_values = [value for value in values if value is not None]
        windowed_rows = zip(
            group_rows,
            [None, *values],
            [*values[1:], None],
            accumulate(values, lambda last, value: last if value is None else value),
            accumulate(value or 0 for value in values),
            range(1, len(group_rows) + 1),
        )
        aggregates = (
            (min(non_null_values), sum(non_null_values))
            if non_null_values
            else (None, None)
        )
        expected |= {(*row, *results, *aggregates) for row, *results in windowed_rows}
    return expected


@pytest.mark.parametrize("share_known", [0.003, 0.6])
def test_split_groups_match_unsplit_results(spark, cutting_small_groups, share_known):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(80)}"]),
            rng.choice([None, "it's", "ş", "\\", *"abcdefg"]),
            row_id,
            rng.randrange(100) if rng.random() < share_known else None,
        )
        for row_id in range(3000)
    ]
    df = spark.createDataFrame(rows, "key string, tag string, id long, value long")
    timeline = Timeline.of(df, ["key"], ["tag", "id"])

    assert df.select(timeline.slice_number(df)).distinct().count() > 20
    assert set(map(tuple, timeline.scan(df, MEASURES).collect())) == brute_force(rows)
    sparse_df = timeline.scan(df.filter("id % 97 = 0"), MEASURES)
    assert set(map(tuple, sparse_df.collect())) == brute_force(rows[::97])


def test_duplicate_rows_are_distributed_across_slices(
    spark, cutting_small_groups, tmp_path
):
    spark.range(0, 9000, 1, 2).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "0 AS time"
    ).write.parquet(f"{tmp_path}/rows")
    df = with_file_row(spark.read.parquet(f"{tmp_path}/rows"))
    timeline = Timeline.of(df, ["key"], ["time", "file_row"])

    slice_sizes = df.groupBy("key", timeline.slice_number(df)).count()
    assert slice_sizes.selectExpr("max(count)").first()[0] < 9000 / 8 / 2
    row_numbers = (
        timeline.scan(df, {"number": ROW_NUMBER}).filter("key = 0").select("number")
    )
    assert sorted(number for (number,) in row_numbers.collect()) == list(range(1, 3001))


def test_split_group_spans_multiple_tasks_when_input_is_partitioned_by_key(
    spark, cutting_small_groups
):
    df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "timestamp_micros(id) AS time"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = Timeline.of(df, ["key"], ["time"]).scan(
            df.repartition("key"), {"number": ROW_NUMBER}
        )
        rows = result_df.selectExpr(
            "key", "number", "spark_partition_id() AS task"
        ).collect()
    assert len({row.task for row in rows if row.key == 0}) > 4
    assert sorted(row.number for row in rows if row.key == 0) == list(range(1, 1501))


def test_plan_uses_single_window_without_skew(spark, cutting_small_groups):
    df = spark.range(5000).selectExpr("id % 1000 AS key", "id", "id AS value")
    plan = final_plan(Timeline.of(df, ["key"], ["id"]).scan(df, MEASURES))
    assert (
        plan.count("Exchange"),
        plan.count("Sort ["),
        plan.count("Window ["),
        plan.count("Join"),
    ) == (1, 1, 1, 0)
