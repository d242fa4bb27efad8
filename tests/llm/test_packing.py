from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm import queries
from recordflow.llm.chunks import resolve_tokenizer_path
from recordflow.llm.packing import OpenBins, pack_best_fit, assemble_sequences
from recordflow.llm.token_ids import ID_TYPE, Encoder, tokenize_into_pieces
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, database

TOKENIZER = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
FRAGMENTS = [
    *" \n\t\xa0\u2028\u3000\x85é×ª.,'_",
    "  ",
    "\r\n",
    "the",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoder_and_library(request):
    return Encoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def reference_chunks(rows, tokenizer, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], ID_TYPE
            ).tobytes()


def get_sequence_lengths(packed_rows) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return sequence_lengths


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids, counts = encoder.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == expected


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_open_bins_match_naive_best_fit(lengths, limit):
    bins, free_spaces = OpenBins(20, limit), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=20
        )
        if best_fit_space < 20:
            free_spaces.remove(best_fit_space)
        free_spaces = sorted(filter(None, [*free_spaces, best_fit_space - length]))[
            -limit:
        ]
        assert bins.place(length)[1] == 20 - best_fit_space
        assert len(bins) == len(free_spaces)


def test_closes_fullest_bin_first():
    bins = OpenBins(10, limit=2)
    assert [bins.place(length) for length in (6, 9, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]
    with pytest.raises(ValueError, match="doesn't fit"):
        bins.place(11)


def test_splits_packs_and_assembles_edge_case_rows(spark, library):
    rows = [
        *make_edge_case_rows(),
        *((size, " a" * size) for size in (62, 63, 64, 127, 128)),
    ]
    pieces_df = tokenize_into_pieces(documents(spark, rows), TOKENIZER, max_length=64)
    conflicting_columns_df = pieces_df.withColumns(
        {name: F.lit("kept") for name in ("stream", "row", "offset")}
    )
    packed_df = pack_best_fit(
        conflicting_columns_df, streams=3, capacity=64, open_bins=2
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], reference_chunks(rows, library, 64)
    )
    assert {(row.stream, row.row) for row in packed_rows} == {("kept", "kept")}
    assert max(get_sequence_lengths(packed_rows).values()) == 64

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in packed_rows)


def test_packing_does_not_depend_on_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)]
    single_partition_df, multi_partition_df = (
        pack_best_fit(
            tokenize_into_pieces(documents(spark, rows, n), TOKENIZER, 64), 4, 64
        )
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_best_fit(
            tokenize_into_pieces(documents(spark, []), TOKENIZER), streams=1
        ).collect()
        == []
    )


def test_sequence_count_is_within_one_percent_of_lower_bound(spark, library, sample):
    rows = database(sample).sql("SELECT doc_id, text FROM documents").fetchall()
    packed_rows = queries.best_fit_packing(spark, sample).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(rows, library, 2048)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048
