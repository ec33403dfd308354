"""Helpers for building small test inputs and comparing actual and expected results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.definitions import build_sql_definition
from playtally.schema import SHARD_SCHEMA

# Base timestamp (a Saturday). Times passed to ``event`` are offsets from it in seconds.
EPOCH = datetime(2025, 12, 6, 20, tzinfo=UTC)
HOUR, DAY = 3600, 86_400

_VALUE_FIELD_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}


def micros(seconds: float) -> int:
    return int(EPOCH.timestamp()) * 1_000_000 + round(seconds * 1_000_000)


def entry(key: str | None, value: Any) -> dict:
    """Build a key-value entry with the value in the field for its type. A dict is used directly as the value struct."""
    return {
        "key": key,
        "value": (
            value
            if value is None or isinstance(value, dict)
            else {_VALUE_FIELD_BY_TYPE[type(value)]: value}
        ),
    }


def event(
    name: str,
    at: float = 0,
    player: str | None = "a",
    session: int | None = 1,
    **values: Any,
) -> dict:
    """Build a nested event. Keyword arguments matching an export column set that column; the rest become event parameters."""
    columns = {key: values.pop(key) for key in SHARD_SCHEMA.names if key in values}
    params = [
        entry(key, value)
        for key, value in {"ga_session_id": session, **values}.items()
        if value is not None
    ]
    event_date = f"{datetime.fromtimestamp(micros(at) / 1e6, UTC):%Y%m%d}"
    return {
        "table_id": f"events_{event_date}",
        "event_date": event_date,
        "event_timestamp": micros(at),
        "event_name": name,
        "user_pseudo_id": player,
        "event_params": params,
        **columns,
    }


def _evening_event(
    name: str, at: float, player: str = "a", session: int | None = 1, **params: Any
) -> dict:
    return event(
        name,
        at,
        player,
        session,
        device={"time_zone_offset_seconds": 3 * HOUR},
        **params,
    )


# A small scenario whose expected metrics were all calculated by hand.
TWO_EVENING_EVENTS = (
    _evening_event("session_start", 0),
    _evening_event("start_currencies", 1, gold=2500),
    _evening_event(
        "question_started", 10, character_name="t", current_tier=2, current_qi=10
    ),
    _evening_event("ad_rewarded", 20, ad_network="n1"),
    _evening_event("question_completed", 30, answered_wrong=2),
    _evening_event(
        "spend_virtual_currency",
        300,
        currency_name="gold",
        spent_amount=2000,
        spent_to="pipdoll",
    ),
    _evening_event("user_engagement", 600),
    _evening_event("app_remove", 1800),
    _evening_event("session_start", 13 * HOUR, session=2),
    _evening_event("ad_load_failed", 13 * HOUR + 15, session=2),
    _evening_event("first_open", -10 * HOUR, "b", None),
    _evening_event("menu_opened", -10 * HOUR + 5, "b", 3, menu_name="shop_menu"),
    _evening_event("app_exception", -10 * HOUR + 9, "b", 3),
)


class SimulatedInterruption(Exception):
    """Raised to simulate an interrupted job."""


def interrupt(*_: Any) -> None:
    raise SimulatedInterruption


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing the only executor."""
    context = spark.sparkContext._jsc
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Record tasks run in the block to an event log in ``folder``. The yielded list is filled with their metrics on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    task_metrics = []
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield task_metrics
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    log_records = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    task_metrics.extend(
        record["Task Metrics"] for record in log_records if "Task Metrics" in record
    )


def shuffled_bytes(task_metrics: Iterable[dict]) -> int:
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return initial_plan(df).split("== Initial Plan ==")[0]


def export(spark: SparkSession, *events: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(events), to_arrow_schema(SHARD_SCHEMA))
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark can read it without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def values(
    df: DataFrame, *columns: str, order: Sequence[str] = ("event_timestamp",)
) -> list:
    """Collect the given columns sorted by ``order``, as scalars for one column or tuples for several."""
    rows = [tuple(row) for row in df.orderBy(*order).selectExpr(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql).arrow())


def run_reference_sql(name: str, folder: str) -> pa.Table:
    """Run the named reference SQL query against the Parquet tables in ``folder``."""
    return run_sql(build_sql_definition(name), folder)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    left = _normalize_table(actual)
    right = _normalize_table(expected)
    assert left.column_names == right.column_names
    assert _column_types(left) == _column_types(right)
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        differences = {
            name: (a, b)
            for name, a, b in zip(left.column_names, actual_row, expected_row)
            if not _is_close(a, b)
        }
        assert not differences, f"in the row {actual_row}"


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    naive_timestamp = pa.timestamp("us")
    columns = [
        column.cast(naive_timestamp) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).replace("large_", "").split("<")[0]
        for field in table.schema
    }


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.5f}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(to_tuples(table), key=sort_key)


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
