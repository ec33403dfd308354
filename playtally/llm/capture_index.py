"""A globally sorted index of the captures in many WARC archives, built with an external merge sort.

The task that reads an archive sorts its captures into runs, which are checkpointed. The key space is then
partitioned into ranges of bounded size, and one task per range merges its slice of every run with a loser tree.
A range boundary can split a URL's captures, so even a hot URL with a third of all captures is spread across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.arrays import ranges
from playtally.llm.loser_tree import merge_runs
from playtally.llm.prefix_sums import PrefixSums
from playtally.llm.warc import (
    CAPTURE_SCHEMA,
    iter_archive_uris,
    repartition_by_archive,
    read_captures,
)
from playtally.runtime import reliable_checkpoint

RUN_LENGTH = 50_000

_SORT_COLUMNS = ("captured_at", "archive", "offset")
_ENTRY_SCHEMA = pa.schema([("url_key", pa.string()), *CAPTURE_SCHEMA])
_RUN_SCHEMA = pa.schema([*_ENTRY_SCHEMA, ("run", pa.int64()), ("place", pa.int64())])
_INDEX_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("line", pa.int64()),
        ("capture_number", pa.int64()),
        *_ENTRY_SCHEMA,
    ]
)
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(:\d+)?(?=[/?#]|$)([^?#]*)\??([^#]*)"
)


def url_key(url: str) -> str:
    """A form that sorts a site's pages together: ``https://www.Example.org/a?y&x#b`` is ``org,example)/a?x&y``."""
    if not (url_match := _URL_PATTERN.match(url.lower())):
        return url.lower()
    host, port, path, query = url_match.groups("")
    site = ",".join(reversed(host.split("."))) + (
        "" if port in (":80", ":443") else port
    )
    return f"{site}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def build_capture_index(archives: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Return every capture in ``archives`` with its record location, sorted by ``url_key`` and capture time.

    The physical order of partitions and rows matches ``part`` and ``line``. ``capture_number`` numbers each URL's
    captures from 1. Ties, including duplicate captures, keep their archive order.
    Empty input produces empty output.
    """

    def sort_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_uri in iter_archive_uris(batches):
            yield from _build_sorted_runs(archive_uri, run_length)

    runs_df = reliable_checkpoint(
        repartition_by_archive(archives).mapInArrow(
            sort_locally, from_arrow_schema(_RUN_SCHEMA)
        )
    )
    partitioned_df = PrefixSums(runs_df, _SORT_COLUMNS, within=["url_key"]).by_range(
        runs_df
    )
    return partitioned_df.mapInArrow(_merge_range, from_arrow_schema(_INDEX_SCHEMA))


def _build_sorted_runs(archive_uri: str, run_length: int) -> Iterator[pa.RecordBatch]:
    entries = (
        capture | {"url_key": url_key(capture["url"]), "payload": None}
        for capture in read_captures(archive_uri)
    )
    for run_id, run_entries in enumerate(batched(entries, run_length)):
        run = pa.RecordBatch.from_pylist(list(run_entries), _ENTRY_SCHEMA).sort_by(
            _ascending_sort_keys("url_key", *_SORT_COLUMNS)
        )
        yield pa.record_batch(
            [*run.columns, np.full(len(run), run_id), np.arange(len(run))],
            schema=_RUN_SCHEMA,
        )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs in one key range. Shuffles don't preserve order, so each run is first re-sorted by ``place``."""
    if not (input_batches := list(batches)):
        return
    entries = pa.concat_batches(input_batches).sort_by(
        _ascending_sort_keys("archive", "run", "place")
    )
    archive_ids = entries["archive"].dictionary_encode().indices.to_numpy()
    run_ids = entries["run"].to_numpy()
    run_starts = (
        np.flatnonzero((np.diff(archive_ids) != 0) | (np.diff(run_ids) != 0)) + 1
    )
    keys = list(
        zip(
            entries["url_key"].to_pylist(),
            entries["captured_at"].cast("int64").to_pylist(),
            range(len(run_ids)),
        )
    )
    merged = list(
        merge_runs(
            [keys[start:end] for start, end in pairwise([0, *run_starts, len(keys)])]
        )
    )

    index = entries.take([row for _, _, row in merged])
    captures_per_url = np.array(
        [sum(1 for _ in group) for _, group in groupby(url for url, _, _ in merged)]
    )
    capture_numbers = index["rows_before"].to_numpy() + ranges(1, captures_per_url)
    columns = [
        index["range"],
        np.arange(len(index)),
        capture_numbers,
        *index.select(_ENTRY_SCHEMA.names).columns,
    ]
    yield pa.record_batch(columns, schema=_INDEX_SCHEMA)


def _ascending_sort_keys(*columns: str) -> list[tuple[str, str]]:
    return [(column, "ascending") for column in columns]
