"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**16
_CHUNKED_HEADER_RE = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE_RE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_END_OF_HEADERS_RE = re.compile(rb"\r?\n\r?\n")

RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class WarcFormatError(ValueError):
    """Raised when WARC data or an embedded HTTP message is malformed or corrupt."""


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return RESPONSE_HEADERS + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunked transfer framing, chunk extensions and trailers."""
    if not (blank_line := _END_OF_HEADERS_RE.search(block)):
        raise WarcFormatError("unfinished HTTP headers")
    offset, chunks = blank_line.end(), []
    if not _CHUNKED_HEADER_RE.search(block, 0, offset):
        return block[offset:]
    while size_match := _CHUNK_SIZE_RE.match(block, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        end = size_match.end() + size
        if block[end : end + 2] != _CRLF:
            break
        chunks.append(block[size_match.end() : end])
        offset = end + 2
    raise WarcFormatError("broken chunk framing")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    headers = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(headers)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * _CRLF
    )


def parse_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block from a plain or gzipped file.

    Only one record is held in memory at a time. Malformed data raises `WarcFormatError`. Storage I/O errors do not
    indicate corruption, so they propagate and the task is retried.
    """
    stream = io.BufferedReader(file, _BUFFER_BYTES)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), _BUFFER_BYTES)
    try:
        while version_line := stream.readline(_BUFFER_BYTES):
            if not version_line.strip():
                continue
            if not version_line.startswith(b"WARC/"):
                raise WarcFormatError("no record where one should start")
            fields = _read_fields(stream)
            length = int(fields.get("content-length", ""))
            block = b"".join(
                stream.read(min(2**24, length - offset))
                for offset in range(0, min(length, 2**31), 2**24)
            )
            if len(block) != length:
                raise WarcFormatError("a record is cut off")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, ValueError, zlib.error) as error:
        raise WarcFormatError(f"unreadable file: {error}") from error


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields
