from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from recordflow.llm import queries
from recordflow.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows, make_df


def items(spark, rows):
    return make_df(
        spark,
        [(*row, "extra") for row in rows],
        "item_id long, text string, words string",
    )


def reference_contamination(rows, benchmark):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 12, bool(item_tokens))):
            item_ids_by_window[item_tokens[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_window.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        yield doc_id, len(tokens), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


@pytest.mark.parametrize("gram_words", [1, 6, 13])
def test_finds_all_matching_windows_despite_hash_ties(large_scale, gram_words):
    benchmark = [(i, generate_text(i, 13 + i, vocabulary=2)) for i in range(20)] + [
        (20, "w0 " * 15)
    ]
    rows = [(i, generate_text(100 + i, 2 * i, vocabulary=2)) for i in range(80)] + [
        (80, "w0 " * 99)
    ]
    result_df = detect_contamination(
        documents(large_scale, rows),
        items(large_scale, benchmark),
        gram_words=gram_words,
    )
    assert_same_rows(result_df.drop("spans"), reference_contamination(rows, benchmark))


def test_handles_short_items_and_edge_case_rows(spark):
    rng = random.Random(2)
    passages = [generate_text(length, length) for length in range(1, 30)]
    edge_case_items = [
        (50, None),
        (51, "?!"),
        (None, "same row"),
        (52, "ÉCOLE"),
        (53, "σίσυφος"),
    ]
    benchmark = [*enumerate(passages), *edge_case_items, (7, "ONE, id"), (7, "one id")]
    rows_with_passages = [
        (
            doc_id,
            f"{generate_text(-doc_id, rng.randrange(9))} {passage.upper()[rng.choice([0, 0, 7]) :]}; {generate_text(doc_id, 3)}",
        )
        for doc_id, passage in enumerate(passages * 3, 100)
    ]
    rows = [*rows_with_passages, *enumerate(passages, 1_000), *make_edge_case_rows()]
    result_df = detect_contamination(documents(spark, rows), items(spark, benchmark))
    assert_same_rows(result_df.drop("spans"), reference_contamination(rows, benchmark))


def test_five_percent_contamination_threshold_applies_per_row(spark):
    passage = generate_text(1, 13)
    contaminated_text = f"{passage} {generate_text(2, 247)}"
    clean_text = f"{generate_text(2, 248)} {passage}"
    docs_df = documents(
        spark,
        [
            (1, contaminated_text),
            (1, clean_text),
            (None, contaminated_text),
            (None, None),
        ],
    )
    benchmark_df = items(spark, [(1, passage)])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [
            (1, clean_text, *CONFLICTING_COLUMN_NAMES),
            (None, None, *CONFLICTING_COLUMN_NAMES),
        ],
    )
    spans_df = (
        detect_contamination(docs_df, benchmark_df).filter("doc_id = 1").select("spans")
    )
    assert_same_rows(spans_df, [([(0, 13)],), ([(248, 261)],)])


def test_empty_tables(spark):
    assert (
        detect_contamination(documents(spark, []), items(spark, [(1, "a")])).collect()
        == []
    )
    assert_same_rows(
        detect_contamination(documents(spark, [(1, "a b")]), items(spark, [])),
        [(1, 2, 0, [], [], False)],
    )


def test_report_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.benchmark_decontamination(spark, sample),
        queries.BENCHMARK_HITS_SQL,
        sample,
    )
