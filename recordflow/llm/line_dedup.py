"""Remove boilerplate lines shared by many documents, such as menus, licences and footers.

1. Build seen-once and seen-twice Bloom filters from all lines.
2. Shuffle only the digests of candidate lines that match the seen-twice filter. Count them exactly, and choose one
   document (the keeper) to retain each confirmed duplicate.
3. Rewrite the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from hashlib import sha256
from itertools import compress, repeat
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.frames import estimate_size_bytes, materialize, temporary_table
from recordflow.llm.documents import select_texts, text_or_empty
from recordflow.llm.repeat_filter import may_repeat, build_repeat_filter
from recordflow.llm.tasks import Columns, map_texts, make_text_udf
from recordflow.llm.words import parent_indices
from recordflow.operators.skew import lookup

_INPUT_BYTES_PER_FILTER_BYTE = 100
_REWRITTEN_SCHEMA = "text string, n_lines long, n_dropped long"


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    keep_in: Literal["smallest", "largest"] = "smallest",
    max_filter_bytes: int = 128 * 2**20,
    max_broadcast_lines: int = 500_000,
) -> DataFrame:
    """Return `doc_id`, the cleaned `text`, the input's `n_lines`, `n_dropped` and the `original` row for each row.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lower-casing A-Z. A normalized line
    with at least `min_length` code points that occurs in at least `min_documents` documents is dropped everywhere
    except in the document with the smallest or largest id, depending on `keep_in`.

    A null or empty text counts as one empty line and is returned empty. Rows that share an id count as one document,
    as do all rows with a null id, which never retain a duplicate line. Other columns are preserved in `original`.

    Neither size limit affects the result. An undersized filter only yields more candidates. Up to `max_broadcast_lines`
    confirmed digests are broadcast to avoid shuffling text; beyond that, each document is joined to its own digests.
    """
    if min_documents < 2:
        raise ValueError("a line repeats only if at least 2 documents hold it")
    spark = docs.sparkSession
    keeper_agg = {"smallest": F.min, "largest": F.max}[keep_in]
    df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.struct("*").alias("original"),
    )

    def confirm_duplicates(candidates: DataFrame) -> DataFrame:
        doc_counts = (
            candidates.distinct()
            .groupBy("digest")
            .agg(F.count("*").alias("n"), keeper_agg("doc_id").alias("keeper"))
        )
        return doc_counts.filter(F.col("n") >= min_documents).drop("n")

    with (
        temporary_table(
            _find_candidate_duplicates(
                select_texts(docs), min_length, max_filter_bytes
            ),
            "suspected-lines",
        ) as candidates,
        temporary_table(confirm_duplicates(candidates), "repeated-lines") as duplicates,
    ):
        if duplicates.count() <= max_broadcast_lines:
            broadcast_keepers = spark.sparkContext.broadcast(
                {bytes(digest): doc_id for digest, doc_id in duplicates.collect()}
            )
            rewritten = make_text_udf(
                spark,
                lambda texts, ids: _rewrite_texts(
                    texts, ids, repeat(broadcast_keepers.value), min_length
                ),
                _REWRITTEN_SCHEMA,
            )("text", "doc_id")
        else:
            df = _with_keeper_map(
                df, lookup(candidates, duplicates, ["digest"], "inner")
            )
            rewritten = make_text_udf(
                spark,
                lambda texts, ids, keeper_maps: _rewrite_texts(
                    texts, ids, _maps_to_dicts(keeper_maps), min_length
                ),
                _REWRITTEN_SCHEMA,
            )("text", "doc_id", "keepers")
    return df.withColumn("rewritten", rewritten).select(
        "doc_id", "rewritten.*", "original"
    )


def _hash_line(line: bytes, min_length: int) -> bytes | None:
    """Return the SHA-256 digest of the normalized line, or None if it is too short to deduplicate."""
    normalized = line.strip().lower()
    if (
        len(normalized) >= 4 * min_length
        or len(normalized.decode(errors="replace")) >= min_length
    ):
        return sha256(normalized).digest()
    return None


def _split_lines(texts: pa.Array) -> Iterable[list[bytes]]:
    return (text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist())


def _compute_distinct_digests(
    texts: pa.Array, min_length: int
) -> tuple[list[bytes], np.ndarray]:
    """Return a flat list of each text's distinct line digests, and the source text index of each digest."""
    digests_by_text = [
        {_hash_line(line, min_length) for line in lines} - {None}
        for lines in _split_lines(texts)
    ]
    return [
        digest for digests in digests_by_text for digest in digests
    ], parent_indices(np.array(list(map(len, digests_by_text))))


def _find_candidate_duplicates(
    texts: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return the `doc_id` and `digest` of lines that may occur in more than one row."""
    filter_bytes = min(
        max_filter_bytes, estimate_size_bytes(texts) // _INPUT_BYTES_PER_FILTER_BYTE
    )
    repeat_filter = build_repeat_filter(
        texts,
        lambda batch: _compute_distinct_digests(batch["text"], min_length)[0],
        filter_bytes,
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(repeat_filter)

    def find_candidates(batch: pa.RecordBatch) -> Columns:
        digests, row_indices = _compute_distinct_digests(batch["text"], min_length)
        is_candidate = may_repeat(broadcast_filter.value, digests)
        return batch["doc_id"].take(row_indices[is_candidate]), list(
            compress(digests, is_candidate)
        )

    return map_texts(texts, find_candidates, "doc_id long, digest binary")


def _with_keeper_map(df: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add `keepers`, which maps the digest of each line to drop to the id of the document that retains it."""
    null_safe_id = F.struct("doc_id").alias("key")
    lines_to_drop = occurrences.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    keeper_map = F.map_from_entries(F.collect_set(F.struct("digest", "keeper")))
    keepers_by_doc = lines_to_drop.groupBy(null_safe_id).agg(
        keeper_map.alias("keepers")
    )
    return df.select("*", null_safe_id).join(
        materialize(keepers_by_doc, "lost-lines"), "key", "left"
    )


def _maps_to_dicts(maps: pa.Array) -> Iterable[Mapping[bytes, int]]:
    return (dict(entries or ()) for entries in maps.to_pylist())


def _rewrite_texts(
    texts: pa.Array,
    doc_ids: pa.Array,
    keeper_maps: Iterable[Mapping[bytes, int]],
    min_length: int,
) -> Columns:
    rewritten = []
    for lines, doc_id, keeper_map in zip(
        _split_lines(texts), doc_ids.to_pylist(), keeper_maps
    ):
        retained_lines = [
            line
            for line in lines
            if keeper_map.get(_hash_line(line, min_length), doc_id) == doc_id
        ]
        rewritten.append(
            (
                b"\n".join(retained_lines).decode(errors="replace"),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return list(zip(*rewritten))
