"""Write web pages to WARC files and read WARC files, reassembling segmented records."""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import materialize, temporary_table
from recordflow.llm.raw_files import (
    replace_file_extensions,
    open_raw,
    read_raw,
    write_raw,
)
from recordflow.llm.tasks import SLICE_BYTES, Columns, map_partitions
from recordflow.llm.warc_format import (
    RESPONSE_HEADERS,
    WarcFormatError,
    build_chunked_response,
    parse_records,
    serialize_record,
    extract_response_payload,
)
from recordflow.operators.skew import lookup

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_SEGMENT_SCHEMA = (
    "origin string, number long, fields map<string, string>, file string, block binary"
)
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, refers_to_id string,"
    " file string, segments int, problem string, payload binary"
)


def write_archive(
    pages_df: DataFrame,
    location: str,
    min_revisit_bytes: int = 1_000,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
    file_bytes: int = 64 * 2**20,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files. `location` must not exist yet.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response and the others as revisit records that reference it. Responses longer than `segment_bytes` are split into
    continuation records, which may roll over to the next file, so no file holds more than `file_bytes` of blocks.

    Null html is written as an empty payload, and a null url as `about:blank`. Null ids sort lowest. Rows tied for the
    largest id are all written as responses; duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
    )
    captures_df = pages_df.select(
        page.alias("page"), F.sha1(payload).alias("digest"), payload.alias("payload")
    )
    by_digest = captures_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    shared_df = (
        by_digest.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        record_groups = (
            _records(capture, written_at, segment_bytes, chunk_bytes)
            for capture in _iter_rows(batches)
        )
        return _batch_rows(
            (_to_gzip_member(record),)
            for records in record_groups
            for record in records
        )

    with temporary_table(shared_df, "shared-payloads") as originals_df:
        members_df = map_partitions(
            lookup(captures_df, originals_df, ["digest"]),
            serialize_partition,
            "content binary",
        )
        write_raw(
            members_df, location, rows_per_file=max(1, file_bytes // segment_bytes)
        )
    replace_file_extensions(pages_df.sparkSession, location, ".warc.gz")


def read_archive(
    spark: SparkSession, location: str, max_in_memory_bytes: int = 128 * 2**20
) -> DataFrame:
    """Read plain or gzipped WARC files under `location` into one row per logical record with its decoded `payload`.

    Only segments are shuffled: they are grouped by origin id, sorted by segment number, and validated against the total
    length. Chunked transfer encoding is decoded after reassembly, since a chunk may span segments.

    Spark loads files of up to `max_in_memory_bytes` in full. Larger files, typical of crawler output, are streamed
    record by record through Arrow's filesystem client, which must be usable on the executors. The result is the same.

    Corrupt records are not dropped. A record with a missing or conflicting segment, a length or digest mismatch, or
    invalid framing has a `problem` instead of a payload. A file that cannot be fully read adds one such row. Duplicate
    segments are deduplicated, except that a duplicated first segment produces two records. Revisits have no payload.
    """
    files_df = read_raw(spark, location, max_in_memory_bytes)
    unsegmented_df = map_partitions(
        files_df,
        lambda batches: _batch_rows(_read_unsegmented_records(_iter_rows(batches))),
        _RECORD_SCHEMA,
    )
    segments_df = map_partitions(
        files_df,
        lambda batches: _batch_rows(_read_segments(_iter_rows(batches))),
        _SEGMENT_SCHEMA,
    )
    sorted_df = segments_df.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return unsegmented_df.union(
        map_partitions(
            sorted_df,
            lambda batches: _batch_rows(_reassemble_segments(_iter_rows(batches))),
            _RECORD_SCHEMA,
        )
    )


def build_capture_index(records_df: DataFrame) -> DataFrame:
    """Return each page's `payload_bytes` and `payload_digest`, resolving revisits to their `refers_to` response."""
    captures_df = records_df.filter(
        F.col("record_type").isin("response", "revisit") | F.col("problem").isNotNull()
    )
    body = F.struct(
        F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    index_df = materialize(
        captures_df.withColumn("body", body).drop("payload"), "captures"
    )
    responses_df = index_df.filter(F.col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        "body",
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = lookup(
        index_df.filter(is_revisit).drop("body"), originals_df, ["refers_to_id"]
    )
    missing_response_error = F.when(
        F.col("body.digest").isNull(), "the revisited response is missing or damaged"
    )
    return revisits_df.unionByName(
        index_df.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        F.col("body.bytes").alias("payload_bytes"),
        F.col("body.digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        F.coalesce("problem", missing_response_error).alias("problem"),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Buffer rows into size-bounded columnar batches, assuming the last value dominates each row's size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 500 + len(row[-1] or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield list(zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic id from record content, so a revisit can reference its response without reading it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _records(
    capture: dict, written_at: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    page = capture["page"]
    original = capture["original"]
    digest = capture["digest"]
    record_id = _make_record_id(page["id"], page["url"], digest)
    common_fields = {
        "WARC-Date": written_at,
        "WARC-Target-URI": quote(page["url"], punctuation),
    }
    head_fields = common_fields | {
        "WARC-Record-ID": record_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    if original and original["id"] != page["id"]:
        revisit_fields = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original["id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
        }
        yield serialize_record(
            {"WARC-Type": "revisit", **head_fields, **revisit_fields}, RESPONSE_HEADERS
        )
        return

    block = build_chunked_response(capture["payload"], chunk_bytes)
    head, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    yield serialize_record(
        {
            "WARC-Type": "response",
            **head_fields,
            "WARC-Segment-Number": 1 if rest else None,
        },
        head,
    )
    for segment_number, segment in enumerate(rest, 2):
        segment_fields = {
            "WARC-Record-ID": _make_record_id(record_id, segment_number),
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(rest) else None
            ),
        }
        yield serialize_record(
            {"WARC-Type": "continuation", **common_fields, **segment_fields}, segment
        )


def _to_gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member, omitting the trailing zero byte that `write_raw` appends.

    The last byte of a member is the most significant byte of the uncompressed length. If it is nonzero, an empty
    member is appended so that the output still ends in zero.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_integer(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def _get_segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the record id of the first segment, or None if the record is not segmented."""
    if "warc-segment-number" in fields:
        return fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
    return None


def _read_file_records(file: dict) -> Iterator[tuple[dict[str, str], bytes]]:
    with open_raw(file) as stream:
        yield from parse_records(stream)


def _read_unsegmented_records(files: Iterable[dict]) -> Iterator[tuple]:
    for file in files:
        try:
            for fields, block in _read_file_records(file):
                if not _get_segment_origin_id(fields):
                    yield _build_record_row(fields, file["path"], [block])
        except WarcFormatError as error:
            yield _build_record_row({}, file["path"], [], str(error))


def _read_segments(files: Iterable[dict]) -> Iterator[tuple]:
    for file in files:
        try:
            for fields, block in _read_file_records(file):
                if origin_id := _get_segment_origin_id(fields):
                    yield origin_id, _parse_integer(
                        fields["warc-segment-number"]
                    ), fields, file["path"], block
        except WarcFormatError:
            # `_read_unsegmented_records` reports the corrupt file.
            continue


def _reassemble_segments(segments: Iterable[dict]) -> Iterator[tuple]:
    for origin_id, group in groupby(segments, itemgetter("origin")):
        blocks, first_segment_paths, problem = {}, [], None
        for segment in group:
            if (
                blocks.setdefault(segment["number"], segment["block"])
                != segment["block"]
            ):
                problem = "conflicting segments"
            if segment["number"] == 1:
                first_segment_paths.append(segment["file"])
                fields = dict(segment["fields"])
        total_length = dict(segment["fields"]).get("warc-segment-total-length")
        if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
            problem = "missing segment"
        elif _parse_integer(total_length) != sum(map(len, blocks.values())):
            problem = "wrong total length"
        if not first_segment_paths:
            fields, first_segment_paths = {"warc-record-id": origin_id}, [
                segment["file"]
            ]
        yield from (
            _build_record_row(fields, path, list(blocks.values()), problem)
            for path in first_segment_paths
        )


def _build_record_row(
    fields: dict[str, str], path: str, blocks: list[bytes], problem: str | None = None
) -> tuple:
    payload = None
    if not problem and fields.get("warc-type") != "revisit":
        try:
            payload = _extract_verified_payload(fields, b"".join(blocks))
        except WarcFormatError as error:
            problem = str(error)
    record_metadata = (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        _parse_integer(fields.get("page-id")),
    )
    capture_metadata = map(
        fields.get, ("warc-target-uri", "warc-date", "warc-refers-to")
    )
    return *record_metadata, *capture_metadata, path, len(blocks), problem, payload


def _extract_verified_payload(fields: dict[str, str], block: bytes) -> bytes:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = extract_response_payload(block) if is_http else block
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm == "SHA1":
        digest = sha1(payload).digest()
        if expected_digest.encode() not in (
            base64.b32encode(digest),
            base64.b16encode(digest),
        ):
            raise WarcFormatError("wrong payload digest")
    return payload
