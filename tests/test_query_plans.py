"""Check the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from playtally.catalog import discover_queries
from playtally.dataset import Dataset
from tests.support import initial_plan, settings

QUERIES = discover_queries()

# Maximum shuffle count per main table. Every shuffle except the session window's follows a partial aggregate.
EXPECTED_SHUFFLES = {
    "by_sessions": 1,
    "by_ads": 1,
    "technical_events": 1,
    "by_questions": 2,
    "by_date": 2,
    "by_users": 2,
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        yield


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_main_tables_run_in_jvm_within_shuffle_limit(spark, small, query):
    plan = initial_plan(QUERIES[query](spark, small))
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLES[query]
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query",
    ["by_users", "by_date", "most_active_users", "users_meta", "player_lifecycle"],
)
def test_player_and_daily_tables_avoid_window_and_collect_functions(
    spark, small, query
):
    assert not re.search("Window|collect_", initial_plan(QUERIES[query](spark, small)))


@pytest.mark.parametrize("query", ["by_users", "users_meta", "kpi_summary"])
def test_player_tables_and_kpis_scan_events_once(spark, small, query):
    assert initial_plan(QUERIES[query](spark, small)).count("FileScan") == 1


def test_chained_windows_over_split_groups_scan_events_once(
    spark, small, cutting_small_groups
):
    plan = initial_plan(QUERIES["ad_failure_streaks"](spark, small))
    assert "_slice" in plan and plan.count("FileScan") == 1


def test_enrichment_uses_one_shuffle_and_one_sort(spark, small):
    plan = initial_plan(Dataset(spark, small).enriched())
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_start_date_filter_is_pushed_down(spark, small):
    plan = initial_plan(QUERIES["filter_start_date"](spark, small))
    assert "GreaterThanOrEqual(event_timestamp,1763596800000000)" in plan


def test_unused_columns_and_nested_fields_are_pruned(spark, small):
    def get_read_schema(query: str) -> str:
        return re.search(
            "ReadSchema: (.*)", initial_plan(QUERIES[query](spark, small))
        ).group(1)

    assert not re.search(
        "event_params|event_name|device", get_read_schema("retention_rates")
    )
    assert "device:struct<operating_system:string>" in get_read_schema("by_date")
    assert "user_properties" not in get_read_schema("by_sessions")


@pytest.mark.parametrize(
    "query", ["most_active_users", "newest_users", "latest_technical_events"]
)
def test_top_n_queries_avoid_global_sort(spark, small, query):
    assert "TakeOrderedAndProject" in initial_plan(QUERIES[query](spark, small))
