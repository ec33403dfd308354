"""Binary file I/O on shared storage for Spark tasks.

Each task attempt writes to unique file names and reports them in its result. Spark keeps one result per
task, and readers open only the files listed there, so failed or speculative attempts are harmless.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from playtally.sources.files import resolve_uri, list_names


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark folder path to an Arrow-compatible URI."""
    return re.sub("^s3a:", "s3:", resolve_uri(spark, folder)).rstrip("/")


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")


def make_attempt_file_name(stem: str, suffix: str) -> str:
    return f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)
