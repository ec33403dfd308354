"""Spark session management, shared scratch storage and helpers that trigger eager execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance settings that never affect results. They can be applied to a running session.
TUNING_SETTINGS = {
    # The JVM won't JIT-compile larger methods, and codegen for wide event rows easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Nested events are dense, so opening a file is relatively cheap. Overestimating the cost skews task sizes.
    "spark.sql.files.openCostInBytes": "256k",
    # Plans over wide rows are long, and adaptive execution regenerates the explain output after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Listing a few months of daily folders on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}
# Events are dense and a nightly run fetches only a few shards, so larger splits would limit parallelism.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 10

_CASE_SETTING = "spark.sql.caseSensitive"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results are the same in any other session."""
    builder = SparkSession.builder.appName("playtally").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_SETTINGS`` without overriding values already set on the session."""
    for name, value in TUNING_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session with the caller's config plus the given overrides. The caller's session is not modified."""
    current = spark.conf.getAll
    return (
        spark
        if settings.items() <= current.items()
        else _get_child_session(spark, frozenset({**current, **settings}.items()))
    )


@lru_cache(maxsize=16)
def _get_child_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a child session with these settings, cached because executors recompile generated code per session."""
    child = spark.newSession()
    for name, value in settings - child.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            child.conf.set(name, value)
    return child


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session. Only the logical plan is transferred."""
    if spark is df.sparkSession:
        return df
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def tuned(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a child session that defaults to ``TUNING_SETTINGS`` and ``SMALL_SPLIT_SETTINGS``.

    The result is rebound to the caller's session.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        session = get_session_with_settings(
            spark, TUNING_SETTINGS | SMALL_SPLIT_SETTINGS | spark.conf.getAll
        )
        return rebind_to_session(spark, job(session, *args, **kwargs))

    return wrapper


def get_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return an equivalent session with case-sensitive column names. The caller's session is not modified."""
    return (
        spark
        if spark.conf.get(_CASE_SETTING).lower() == "true"
        else get_session_with_settings(spark, {_CASE_SETTING: "true"})
    )


def with_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a case-sensitive session. Only the logical plan is transferred."""
    return rebind_to_session(get_case_sensitive_session(df.sparkSession), df)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="playtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as settings. Raise ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
