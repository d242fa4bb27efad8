"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import gzip
import io
import re
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st

from recordflow.llm import queries
from recordflow.llm.warc import build_capture_index, read_archive, write_archive
from recordflow.llm.warc_format import (
    WarcFormatError,
    build_chunked_response,
    parse_records,
    extract_response_payload,
)
from tests.llm.corpus import generate_text
from tests.support import assert_matches_sql, assert_same_rows, make_df

CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;note=x\r\nWiki\r\nA\r\npedia\r\n in\r\n0\r\nX: y\r\n\r\n"
)
PAGE_SCHEMA = "page_id long, url string, html string, page string, digest string"


def make_pages_df(spark, rows):
    return make_df(spark, [(*row, "a", "b") for row in rows], PAGE_SCHEMA)


def make_warc_record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def make_warc_segments(
    record_id: str, block: bytes, total: int | None = None
) -> list[bytes]:
    continuation_headers = (
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: <{record_id}>",
    )
    origin_headers = (
        "WARC-Type: response",
        f"WARC-Record-ID: <{record_id}>",
        "Content-Type:",
        " application/http",
    )
    return [
        make_warc_record(block[:20], *origin_headers, "WARC-Segment-Number: 1"),
        make_warc_record(block[20:60], *continuation_headers, "WARC-Segment-Number: 2"),
        make_warc_record(
            block[60:],
            *continuation_headers,
            "WARC-Segment-Number: 3",
            f"WARC-Segment-Total-Length: {total or len(block)}",
        ),
    ]


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    block = build_chunked_response(payload, chunk_bytes)
    assert extract_response_payload(block) == payload
    with pytest.raises(WarcFormatError):
        extract_response_payload(block[:-5])


@pytest.mark.parametrize(
    "held_bytes", [0, 1_000, 2**20], ids=["streamed", "mixed", "held"]
)
def test_reassembles_and_validates_segments_across_files(spark, tmp_path, held_bytes):
    valid_segments = make_warc_segments("sound", CHUNKED_RESPONSE)
    conflicting_segments = make_warc_segments("conflict", CHUNKED_RESPONSE)
    corrupt_records = [
        *make_warc_segments("gap", CHUNKED_RESPONSE)[::2],
        *make_warc_segments("no end", CHUNKED_RESPONSE)[:2],
        *make_warc_segments("no start", CHUNKED_RESPONSE)[1:],
        *make_warc_segments("length", CHUNKED_RESPONSE, total=7),
        *make_warc_segments("framing", CHUNKED_RESPONSE.replace(b"A\r\n", b"9\r\n")),
        *conflicting_segments,
        conflicting_segments[1].replace(b"note", b"NOTE"),
        make_warc_record(
            b"text",
            "WARC-Type: resource",
            "WARC-Record-ID: <digest>",
            "WARC-Payload-Digest: sha1:AAAA",
        ),
    ]
    unsegmented_record = make_warc_record(
        b"WARC/1.0\r\n\r\n", "WARC-Type: resource", "WARC-Record-ID: <whole>"
    )
    (tmp_path / "a [1] é+%20#?.warc").write_bytes(
        b"".join([valid_segments[2], valid_segments[1], *corrupt_records])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [valid_segments[1], valid_segments[0]]))
    )
    (tmp_path / "cut.warc").write_bytes(unsegmented_record + unsegmented_record[:-9])
    assert_same_rows(
        read_archive(spark, str(tmp_path), held_bytes).select(
            "record_id", "problem", "payload"
        ),
        [
            ("<sound>", None, b"Wikipedia\r\n in"),
            ("<whole>", None, b"WARC/1.0\r\n\r\n"),
            *(
                (record_id, "missing segment", None)
                for record_id in ("<gap>", "<no end>", "<no start>")
            ),
            ("<length>", "wrong total length", None),
            ("<framing>", "broken chunk framing", None),
            ("<conflict>", "conflicting segments", None),
            ("<digest>", "wrong payload digest", None),
            (None, "unreadable file: a record is cut off", None),
        ],
    )


def test_streams_file_exceeding_row_size_limit(spark, tmp_path):
    with (tmp_path / "sparse.warc").open("wb") as file:
        file.write(b"".join(make_warc_segments("sound", CHUNKED_RESPONSE)))
        file.truncate(3 * 2**30)
    assert_same_rows(
        read_archive(spark, str(tmp_path)).select("record_id", "problem", "payload"),
        [
            ("<sound>", None, b"Wikipedia\r\n in"),
            (None, "unreadable file: no record where one should start", None),
        ],
    )


def test_propagates_storage_errors_instead_of_reporting_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            if self.tell():
                raise ConnectionResetError
            return super().readinto(buffer)

    with pytest.raises(ConnectionResetError):
        list(
            parse_records(
                FailingStream(
                    gzip.compress(make_warc_record(b"text", "WARC-Type: resource"))
                )
            )
        )


def test_edge_case_pages_round_trip_with_small_segments_and_files(
    large_scale, tmp_path
):
    duplicate_html = "é" * 500
    small_html = "x" * 999
    long_text = generate_text(1, 20_000)
    rows = [
        *(
            (page_id, f"http://example.com/{page_id}", duplicate_html)
            for page_id in range(40)
        ),
        *[(40, "http://example.com/é b\r\nInjected: 1", duplicate_html)] * 2,
        (None, None, duplicate_html),
        *((page_id, "u", small_html) for page_id in (50, 51)),
        (60, "u", None),
        (61, "u", ""),
        (-62, "u", f"\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0{long_text}"),
    ]
    location = str(tmp_path / "archive [1]")
    write_archive(
        make_pages_df(large_scale, rows),
        location,
        segment_bytes=700,
        chunk_bytes=300,
        file_bytes=20_000,
    )

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        refers_to = 40 if html == duplicate_html and page_id != 40 else None
        return (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
            None,
        )

    index_df = build_capture_index(read_archive(large_scale, location))
    assert_same_rows(
        index_df, [make_expected_row(page_id, html) for page_id, _, html in rows]
    )
    file_contents = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archive [1]").glob("*.warc.gz")
    ]
    assert len(file_contents) > 5 and all(
        re.fullmatch(rb"(WARC/1\.1\r\n.*\r\n\r\n)?", content, re.DOTALL)
        for content in file_contents
    )
    assert not any(b"\nInjected" in content for content in file_contents)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path / "archive"))
    assert (
        build_capture_index(read_archive(spark, str(tmp_path / "archive"))).collect()
        == []
    )


def test_round_trip_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample), queries.ARCHIVED_PAGES_SQL, sample
    )
