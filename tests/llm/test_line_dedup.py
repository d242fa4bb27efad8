from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from recordflow.llm import queries
from recordflow.llm.line_dedup import remove_repeated_lines
from recordflow.llm.repeat_filter import may_repeat, build_repeat_filter
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows

FOOTER = "All rights reserved by the makers of this page"


def reference_dedup(rows, min_documents, min_length, select_canonical_id):
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(doc_ids_by_line[normalize(line)]) < min_documents
            or doc_id == select_canonical_id(doc_ids_by_line[normalize(line)] - {None})
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_mixed_rows():
    rng = random.Random(1)
    line_pool = [
        FOOTER,
        f"  {FOOTER.upper()}\r",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        *(generate_text(n, 9) for n in range(150)),
    ]
    rows = [(i, "\n".join(rng.choices(line_pool, k=6))) for i in range(120)]
    return [
        *rows,
        *make_edge_case_rows(),
        (None, FOOTER),
        *[(500, generate_text(500, 12))] * 6,
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"max_broadcast_lines": 0, "max_filter_bytes": 1}]
)
@pytest.mark.parametrize("keep_in, keeper", [("smallest", min), ("largest", max)])
def test_broadcast_and_shuffle_plans_match_reference(
    large_scale, settings, keep_in, keeper
):
    deduplicated_rows = remove_repeated_lines(
        documents(large_scale, make_mixed_rows()), keep_in=keep_in, **settings
    ).collect()
    assert_same_rows(
        [row[:4] for row in deduplicated_rows],
        reference_dedup(make_mixed_rows(), 5, 40, keeper),
    )
    assert_same_rows(
        [row.original for row in deduplicated_rows],
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in make_mixed_rows()],
    )


def test_keeps_all_occurrences_in_canonical_document_and_lines_below_min_documents(
    spark,
):
    rare_line = generate_text(0, 12)
    rows = [
        *((i, f"{FOOTER}\n{rare_line}") for i in range(4)),
        (4, f"{FOOTER}\nown\n{FOOTER}"),
    ]
    deduplicated_df = remove_repeated_lines(documents(spark, rows), keep_in="largest")
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [*((i, rare_line) for i in range(4)), rows[4]],
    )


def test_repeat_filter_detects_duplicates_across_partitions_with_few_false_positives(
    spark,
):
    texts = [*map(str, range(10_000)), *map(str, range(500))]
    repeat_filter = build_repeat_filter(
        documents(spark, list(enumerate(texts)), partitions=7),
        lambda batch: [
            sha256(text.encode()).digest() for text in batch["text"].to_pylist()
        ],
        filter_bytes=40_000,
    )
    is_candidate = may_repeat(
        repeat_filter, [sha256(text.encode()).digest() for text in texts[:10_000]]
    )
    assert is_candidate[:500].all()
    assert is_candidate[500:].mean() < 0.001


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.line_dedup(spark, sample), queries.KEPT_LINES_SQL, sample
    )
