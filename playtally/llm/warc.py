"""Read and write WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    timestamp_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.functions.sql import aggregate
from playtally.llm.task_files import (
    make_attempt_file_name,
    create_file,
    resolve_folder_uri,
    open_file,
    require_empty_folder,
)
from playtally.llm.warc_format import (
    decode_records,
    encode_record,
    build_http_header,
    sha1_base32,
    split_message,
)
from playtally.operators.joins import broadcast_if_small, null_safe_join

ARCHIVE_BYTES = 256 * 2**20

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVE_INFO = b"software: playtally\r\nformat: WARC File Format 1.1\r\n"
_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to an empty folder and return the manifest.

    Among duplicate payloads of at least ``min_revisit_bytes``, the one with the smallest ``page_id`` is written as
    a response and the rest as revisit records. The manifest has one row per ``archive`` and is also saved to
    ``<folder>/manifest``; only the files it lists are valid output.

    - Null HTML becomes an empty payload, a null URL ``about:blank`` and a null timestamp the epoch. Whitespace and
      non-ASCII characters in URLs are percent-encoded. Long pages are not truncated.
    - Null ids sort last. Ties are broken by earliest timestamp, then smallest URL; rows that match the response
      on all three are also written as responses.
    - Empty input produces no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    require_empty_folder(spark, folder)
    capture = struct(
        isnull("page_id").alias("unnamed"),
        col("page_id").cast("long").alias("page_id"),
        coalesce(lit(captured_at).cast("timestamp"), timestamp_seconds(lit(0))).alias(
            "time"
        ),
        coalesce("url", lit("about:blank")).alias("url"),
    )
    df = pages.select(
        capture.alias("capture"), expr("binary(coalesce(html, '')) AS payload")
    )
    df = df.withColumn("content", expr("unhex(sha2(payload, 256))"))
    eligible = df.where(f"length(payload) >= {min_revisit_bytes}")
    originals = aggregate(
        eligible, ["content"], {"original": "min(capture)", "copies": "count(*)"}
    )
    joined = null_safe_join(
        df,
        broadcast_if_small(originals.where("copies > 1").drop("copies")),
        ["content"],
        "left",
    )
    write = partial(
        _write_partition,
        uri=resolve_folder_uri(spark, folder),
        archive_bytes=archive_bytes,
        level=compression_level,
    )
    joined.mapInArrow(write, "archive string, records long, bytes long").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the response and revisit records from the listed archives, including each response's ``payload``."""
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in iter_archive_uris(batches):
            for captures in batched(read_captures(archive), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(captures), schema)

    return repartition_by_archive(archives).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def repartition_by_archive(archives: DataFrame) -> DataFrame:
    return archives.select("archive").repartitionByRange(
        max(archives.count(), 1), "archive"
    )


def iter_archive_uris(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return chain.from_iterable(batch["archive"].to_pylist() for batch in batches)


def read_captures(archive: str, offset: int = 0) -> Iterator[dict]:
    """Yield the captures in an archive, starting at ``offset``.

    A response's size and digest are computed from its payload rather than trusted from the headers.
    """
    with open_file(archive) as file:
        file.seek(offset)
        for start, length, headers, block in decode_records(file):
            if (record_type := headers.get("warc-type")) not in ("response", "revisit"):
                continue
            http_headers, payload = split_message(block)
            is_response = record_type == "response"
            header_digest = (
                headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            )
            yield {
                "page_id": _parse_int(headers.get("page-id")),
                "url": headers.get("warc-target-uri", ""),
                "captured_at": datetime.fromisoformat(headers["warc-date"]),
                "record_type": record_type,
                "payload_bytes": (
                    len(payload)
                    if is_response
                    else _parse_int(http_headers.get("content-length"))
                ),
                "payload_digest": (
                    sha1_base32(payload) if is_response else header_digest
                ),
                "refers_to": _parse_int(headers.get("refers-to-page-id")),
                "archive": archive,
                "offset": start,
                "length": length,
                "payload": payload if is_response else None,
            }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for archive_idx, first_page in enumerate(pages):
        name = make_attempt_file_name(
            f"{TaskContext.get().partitionId():06d}-{archive_idx:04d}", ".warc.gz"
        )
        with create_file(f"{uri}/{name}") as archive:
            size = archive.write(
                _encode_warcinfo_record(name, first_page["capture"], level)
            )
            for num_records, page in enumerate(chain([first_page], pages), 1):
                size += archive.write(
                    _encode_page_record(
                        page["capture"], page["original"], page["payload"], level
                    )
                )
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [f"{uri}/{name}"], "records": [num_records], "bytes": [size]}
        )


def _encode_warcinfo_record(name: str, first_capture: dict, level: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": _date(first_capture),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(headers, _ARCHIVE_INFO, level)


def _encode_page_record(
    capture: dict, original: dict | None, payload: bytes, level: int
) -> bytes:
    digest = sha1_base32(payload)
    record_id, url, date = _build_record_reference(capture, digest)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original == capture:
        return encode_record(headers, build_http_header(len(payload)) + payload, level)
    record_id, url, date = _build_record_reference(original, digest)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
        "WARC-Truncated": "length",
    }
    return encode_record(headers, build_http_header(len(payload)), level)


def _build_record_reference(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, URL and date.

    The id is deterministic, so a revisit record can reference the original without reading it.
    """
    url = quote(capture["url"], safe=punctuation)
    date = _date(capture)
    return _make_record_id(f"{capture['page_id']} {url} {date} {digest}"), url, date


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _date(capture: dict) -> str:
    return capture["time"].astimezone(UTC).isoformat().replace("+00:00", "Z")
