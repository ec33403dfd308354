"""Encode and decode WARC 1.1 records (ISO 28500), using one gzip member per record for random access by offset."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 2**10
_BLANK_LINE = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress one record. Headers set to None are omitted; values must not contain line breaks."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    raw_headers = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(raw_headers + block + _BLANK_LINE, level, _GZIP_WBITS)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its headers, keyed by lowercase name, and its body."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def decode_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset, compressed length, headers and block, starting at the current stream position."""
    offset, buffer = stream.tell(), b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        decompressed = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            decompressed.append(decompressor.decompress(chunk))
            length += len(chunk)
        headers, body = split_message(b"".join(decompressed))
        content_length = int(headers.get("content-length", 0))
        if not decompressor.eof or body[content_length:] != _BLANK_LINE:
            raise ValueError(
                f"The WARC record at offset {offset} is cut off or malformed."
            )
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), headers, body[:content_length]
        offset += length - len(buffer)
