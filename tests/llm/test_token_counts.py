from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from recordflow.llm import queries
from recordflow.llm.chunks import ChunkCache, resolve_tokenizer_path
from recordflow.llm.token_counts import MergeCounter, count_tokens
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, database, get_physical_plan

MODEL = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
FRAGMENTS = [
    *" \n\t▁\xa0aé×.,'_🙂\U000e0001",
    "   ",
    "\r\n",
    "the",
    "ing",
    ");",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def counter():
    return MergeCounter(MODEL)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_counts_match_sentencepiece(counter, library, texts):
    assert counter.count_texts(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_equal_rank_pairs_merge_left_to_right(counter, library):
    texts = [
        unit * repeats
        for unit in (" ", "a", "-", "ab ")
        for repeats in (*range(70), 100_000)
    ]
    assert counter.count_texts(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_tokens_per_edge_case_row_without_shuffle(spark, library, sample):
    expected = [
        (id_, len((text or "").encode()), len(library.encode(text or "")))
        for id_, text in make_edge_case_rows()
    ]
    assert_same_rows(
        count_tokens(documents(spark, make_edge_case_rows()), MODEL), expected
    )
    assert count_tokens(documents(spark, []), MODEL).collect() == []
    assert "Exchange" not in get_physical_plan(queries.token_counts(spark, sample))


def test_token_counts_query_matches_sentencepiece_for_all_documents(
    spark, library, sample
):
    rows = database(sample).sql("SELECT doc_id, text FROM documents").fetchall()
    counts = [
        (id_, len(text.encode()), len(library.encode(text))) for id_, text in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, sample), [(*row, row[2] > 4096) for row in counts]
    )


def test_cache_retains_recently_used_chunks_and_evicts_others():
    cache_misses = []

    def compute_lengths(chunks):
        cache_misses.extend(chunks)
        return list(map(len, chunks))

    cache = ChunkCache(pa.int64(), size=3)
    for rare_chunk in ("a", "bb", "a", "ccc", "bb"):
        assert cache.values(
            pa.array([rare_chunk, "common"], pa.large_string()), compute_lengths
        ).to_pylist() == [len(rare_chunk), 6]
    assert cache_misses == ["a", "common", "bb", "ccc", "bb"]
