from __future__ import annotations

import random

import numpy as np
import pytest

from playtally.functions.sql import aggregate
from playtally.operators.columns import (
    conform_to_header,
    deduplicate_names,
    normalize_names,
)
from playtally.operators.components import find_connected_components
from playtally.operators.grids import pivot_wide
from playtally.operators.joins import (
    null_safe_join,
    build_key_set,
    semi_join,
    anti_join,
)
from playtally.operators.percentiles import compute_distribution, percentile_sql
from playtally.operators.repeats import top_n_per_group
from tests.support import final_plan, settings, values, create_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = random.Random(3).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(10, 90)),
        (1, 2),
        (2, 3),
        (3, 1),
        (1, 2),
        (7, 7),
    ]
    expected = {
        **{node: 1000 for node in range(1001, 1200)},
        **{node: 10 for node in [500, *range(11, 90)]},
        **{2: 1, 3: 1},
    }
    assert sorted(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    ) == sorted(expected.items())


def test_percentiles_are_exact_when_skewed_group_is_split(spark, cutting_small_groups):
    rng = random.Random(5)
    groups = {
        "hot": [float(rng.randrange(300)) for _ in range(1000)],
        "pair": [1.0, 4.0],
        "one": [7.0],
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ] + [("none", None)]
    distribution_df = compute_distribution(
        spark.createDataFrame(rows, "key string, seconds double"), ["key"], "seconds"
    )
    actual = aggregate(
        distribution_df,
        ["key"],
        {
            "low": percentile_sql(0.0),
            "median": percentile_sql(0.5),
            "high": percentile_sql(0.9),
        },
    )
    assert {key: rest for key, *rest in actual.collect()} == {
        **{
            key: pytest.approx(list(np.quantile(samples, [0, 0.5, 0.9])))
            for key, samples in groups.items()
        },
        "none": [None, None, None],
    }


def test_join_with_own_aggregate_uses_skew_join(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "sha1(CAST(id AS STRING)) AS text"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        assert "skew=true" in final_plan(
            null_safe_join(df, df.groupBy("key").count(), ["key"])
        )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "key string, id long")
    null_keys_df = df.filter("key IS NULL")
    assert values(semi_join(df, null_keys_df, ["key"]), "id", order=["id"]) == [1]
    assert values(anti_join(df, null_keys_df, ["key"]), "id", order=["id"]) == [2, 3]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (10, False)])
def test_keys_are_broadcast_only_below_size_limit(spark, limit, is_broadcast):
    with settings(spark, NO_BROADCAST):
        matched_df = semi_join(
            spark.range(100), build_key_set(spark.range(20), ["id"], limit), ["id"]
        )
        assert ("Broadcast" in final_plan(matched_df)) == is_broadcast
        assert matched_df.count() == 20


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id DESC"],
        2,
        "place",
    )
    assert values(top_df, "id", "place", order=["id"]) == [
        (96, 2),
        (97, 2),
        (98, 1),
        (99, 1),
    ]
    assert "WindowGroupLimit" in final_plan(top_df).split("Exchange")[1]


def test_pivot_handles_special_characters_case_variants_and_nulls(spark):
    rows = [(1, "a.b", 1), (1, "Net", 2), (1, "net", 3), (2, "x y`", 4), (3, None, 9)]
    df = spark.createDataFrame(rows, "day int, title string, amount long")
    pivoted_df = pivot_wide(df, ["day"], "title", "amount")
    assert pivoted_df.columns == ["day", "Net", "a.b", "net", "x y`"]
    assert sorted(pivoted_df.collect()) == [
        (1, 2, 1, 3, 0),
        (2, 0, 0, 0, 4),
        (3, 0, 0, 0, 0),
    ]


def test_pivot_column_names_are_unaffected_by_case_variants(spark):
    for case_variants in ([], [(1, "TapHarbor", 38), (1, "incense", 2)]):
        rows = [(1, "tapHarbor", 150), (1, "ıncense", 7), *case_variants]
        pivoted_df = pivot_wide(
            create_df(spark, "day int, title string, amount long", rows),
            ["day"],
            "title",
            "amount",
        )
        assert pivoted_df.select("tapHarbor", "ıncense").collect() == [(150, 7)]


def test_deduplication_suffixes_do_not_collide_with_later_names():
    assert deduplicate_names(["a", "A", "a__2", "a"]) == ["a", "A__3", "a__2", "a__4"]


def test_dotted_names_are_normalized(spark):
    assert normalize_names(
        spark.range(1).selectExpr("id AS `geo.city`", "id")
    ).columns == ["geo__city", "id"]


def test_conform_to_header_adds_drops_and_reorders_columns_by_exact_name(spark):
    conformed_df = conform_to_header(
        spark.createDataFrame([(1, 2, 3)], "a int, b int, c int"),
        ["b", "A", "x.y", "a"],
    )
    assert (conformed_df.columns, tuple(conformed_df.first())) == (
        ["b", "A", "x.y", "a"],
        (2, None, None, 1),
    )
