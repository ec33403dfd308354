"""Read and write Parquet tables and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from playtally.runtime import (
    TUNING_SETTINGS,
    rebind_to_session,
    make_scratch_path,
    get_session_with_settings,
)
from playtally.schema import FILE_ROW

# Per-task limits on open output files and on the total number of columns across them.
MAX_OPEN_FILES = 128
MAX_OPEN_COLUMNS = 10_000
# Each open file buffers a row group in memory, plus a page and a dictionary per column.
SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size": 128 * 2**10,
    "parquet.page.row.count.limit": 5_000,
    "parquet.dictionary.page.size": 256 * 2**10,
}

_STATISTICS_OPTION = "parquet.column.statistics.enabled"
# URIs of the folders that this process created with generated names. ``remove_if_own`` deletes nothing outside them.
_own_folders: set[str] = set()


def with_file_row(rows: DataFrame) -> DataFrame:
    """Add each row's index within its Parquet file, which is stable across reads and retries.

    DataFrames from any other source are returned unchanged.
    """
    try:
        return rows.selectExpr("*", f"_metadata.row_index AS {FILE_ROW}")
    except AnalysisException:
        return rows


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a tuned session in which each task keeps one file open per output partition.

    By default a task first sorts all its rows by partition, and events take 30 times more space in that sort
    than on disk. With concurrent writers, it sorts only the rows remaining after it reaches the open file limit.
    """
    spark = rows.sparkSession
    max_writers = min(
        MAX_OPEN_FILES, MAX_OPEN_COLUMNS // _count_leaf_columns(rows.schema)
    )
    defaults = {
        **TUNING_SETTINGS,
        "spark.sql.maxConcurrentOutputFileWriters": str(max_writers),
    }
    return rebind_to_session(
        get_session_with_settings(spark, defaults | spark.conf.getAll), rows
    )


def partitioned_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a Parquet writer that partitions by the given columns, if any, without sorting the rows first."""
    if not partition_by:
        return rows.write
    return (
        with_concurrent_writers(rows)
        .write.options(**SMALL_BUFFER_OPTIONS)
        .partitionBy(*partition_by)
    )


def store(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    partitioned_writer(rows, *partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_iteration(rows: DataFrame) -> DataFrame:
    """Write the result of one loop iteration to a new scratch folder and read it back.

    A checkpoint would retain Spark's size estimate. Joins multiply these estimates, so after a dozen
    iterations the planner spends minutes on numbers with millions of digits.
    """
    return store(rows, make_scratch_path(rows.sparkSession, "pass"))


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a new scratch folder for reuse across jobs, and delete the folder on exit."""
    folder = make_scratch_path(rows.sparkSession, "meanwhile")
    rows.write.parquet(folder)
    try:
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)
    finally:
        fs, hadoop_path = _locate(rows.sparkSession, folder)
        fs.delete(hadoop_path, True)


def write_to_new_folder(
    rows: DataFrame,
    parent: str,
    partition_by: str | None = None,
    may_sort: bool = False,
    skip_by: Sequence[str] = (),
) -> list[str]:
    """Write Parquet to a uniquely named folder. Return its path, or each partition's path, relative to ``parent``.

    Set ``may_sort`` to let tasks sort by partition when a shuffle has bounded their input size. Column statistics cost
    two comparisons per value, so wide tables can limit them to the data-skipping columns listed in ``skip_by``.
    """
    spark, name = rows.sparkSession, uuid.uuid4().hex
    _own_folders.add(resolve_uri(spark, f"{parent}/{name}"))
    writer = (
        partitioned_writer(rows, partition_by)
        if partition_by and not may_sort
        else rows.write
    )
    if skip_by:
        stats_options = {f"{_STATISTICS_OPTION}#{column}": True for column in skip_by}
        writer = writer.options(
            **{
                _STATISTICS_OPTION: False,
                "parquet.size.statistics.enabled": False,
                **stats_options,
            }
        )
    writer.parquet(f"{parent}/{name}", partitionBy=partition_by)
    return (
        [f"{name}/{part}" for part in list_names(spark, f"{parent}/{name}")]
        if partition_by
        else [name]
    )


def is_generated_name(name: str) -> bool:
    """Return whether a name matches the format generated by ``write_to_new_folder``."""
    return re.fullmatch("[0-9a-f]{32}", name) is not None


def remove_if_own(spark: SparkSession, folder: str) -> bool:
    """Delete a folder or partition if ``write_to_new_folder`` created it in this process. Return whether it was deleted."""
    uri = resolve_uri(spark, folder)
    if _own_folders.isdisjoint([uri, uri.rpartition("/")[0]]):
        return False
    fs, hadoop_path = _locate(spark, folder)
    if is_removed := fs.delete(hadoop_path, True):
        _own_folders.discard(uri)
    return is_removed


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_folders(spark: SparkSession, folder: str) -> dict[str, datetime]:
    """Return the modification time of each subfolder, keyed and sorted by name."""
    fs, hadoop_path = _locate(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    mtimes = {
        status.getPath().getName(): status.getModificationTime()
        for status in statuses
        if status.isDirectory()
    }
    return {
        name: datetime.fromtimestamp(mtimes[name] / 1000, UTC)
        for name in sorted(mtimes)
    }


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    with drafted(spark, path) as staging_path:
        fs, hadoop_path = _locate(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a new file or folder, and rename it to ``path`` on success."""
    folder, _, name = path.rpartition("/")
    staging_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    yield staging_path
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _locate(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


class CommitLog:
    """An append-only log of small JSON files, numbered from 1. Entries are written atomically and are immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def __len__(self) -> int:
        return len(list_names(self._spark, self._folder))

    def entry(self, number: int) -> Any:
        return json.loads(read_text(self._spark, self._path(number)))

    def append(self, number: int, entry: Any) -> None:
        """Write an entry. Raise ``FileExistsError`` if another writer has already committed this number."""
        create_text(self._spark, self._path(number), json.dumps(entry))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"


def _count_leaf_columns(kind: DataType) -> int:
    """Count the leaf columns that Parquet uses to store this data type."""
    if isinstance(kind, StructType):
        return sum(_count_leaf_columns(field.dataType) for field in kind)
    if isinstance(kind, MapType):
        return _count_leaf_columns(kind.keyType) + _count_leaf_columns(kind.valueType)
    return _count_leaf_columns(kind.elementType) if isinstance(kind, ArrayType) else 1


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
