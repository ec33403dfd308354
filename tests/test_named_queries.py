"""Validate named queries against their reference SQL on full tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from playtally.catalog import discover_queries
from playtally.definitions import has_sql_definition
from playtally.operators.columns import to_safe_column_name
from tests.support import run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark, medium) -> Iterator[dict[str, Future[pa.Table]]]:
    """Yield a future for each selected query. Queries on small tables are mostly idle, so they run concurrently."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in getattr(item, "fixturenames", ())
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda name: QUERIES[name](spark, medium).toArrow(), name)
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


def test_flatten_creates_column_per_key_without_dropping_values(spark, small):
    flat = QUERIES["flatten_events"](spark, small).toArrow()
    non_null_counts = {
        name: flat.num_rows - flat[name].null_count for name in flat.column_names
    }
    for key_stats in run_reference_sql("filled_params", small).to_pylist():
        name = to_safe_column_name(key_stats["name"])
        assert non_null_counts[name] == key_stats[str(flat[name].type)], name


@pytest.mark.parametrize(
    ("query", "metric"),
    [
        ("wrong_answer_matrix", "wrong_answer_ratio"),
        ("ad_watch_matrix", "ads_watch_ratio"),
        ("item_use_matrix", None),
    ],
)
def test_matrix_matches_pivoted_heatmap(spark, small, query, metric):
    cells = [
        cell
        for cell in run_reference_sql("question_heatmaps", small).to_pylist()
        if cell["metric"] == metric
        or (metric is None and cell["metric"].endswith("_use_ratio"))
    ]
    expected: dict[tuple, dict] = {}
    for cell in sorted(
        cells,
        key=lambda cell: (
            cell["metric"],
            cell["row_position"],
            cell["column_position"],
        ),
    ):
        row_key = {
            name: cell[name]
            for name in (["character_name"] if metric else ["metric", "character_name"])
        }
        row = expected.setdefault(tuple(row_key.values()), row_key)
        row[f"T{cell['tier']}-Q{cell['question_index']}"] = pytest.approx(
            cell["mean_ratio"]
        )
    actual = QUERIES[query](spark, small).toArrow().to_pylist()
    assert [list(row.items()) for row in actual] == [
        list(row.items()) for row in expected.values()
    ]


@pytest.mark.parametrize("query", ["daily_ad_pivots", "daily_activity"])
def test_ad_columns_match_pivoted_breakdown(spark, medium, query):
    rows_by_date = {
        row["event_date"]: row
        for row in QUERIES[query](spark, medium).toArrow().to_pylist()
    }
    cells = run_reference_sql("daily_ad_breakdown", medium).to_pylist()
    assert set(rows_by_date) == {cell["event_date"] for cell in cells}
    for cell in cells:
        daily_row = rows_by_date[cell["event_date"]]
        name = cell["column_name"]
        assert daily_row[name] == cell["event_count"]


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
