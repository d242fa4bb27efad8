from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from recordflow.llm.chunks import resolve_tokenizer_path
from recordflow.llm.queries import PACKING_TOKENIZER
from recordflow.llm.token_ids import ID_TYPE
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_arrow_table, assert_same_rows

FOOTER = "Subscribe to our made-up newsletter for more of the same"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string"


def write_tables(folder, rows, labels, benchmark):
    docs = [
        (id_, text, None, f"source{len(text or '') % 3}", len(text or ""), "a", "b")
        for id_, text in rows
    ]
    pq.write_table(
        make_arrow_table(docs, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int, toxic int"),
        folder / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table(benchmark, "item_id long, text string"),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_pipeline_applies_all_stages_and_preserves_clean_text(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)}
    low_quality_texts = {
        doc_id: generate_text(doc_id, 120).upper().replace(" ", "!!! ")
        for doc_id in range(100, 130)
    }
    benchmark_text = generate_text(500, 30)
    rows = [
        *(
            (doc_id, f"{text}\n{FOOTER}" if doc_id < 8 else text)
            for doc_id, text in clean_texts.items()
        ),
        *low_quality_texts.items(),
        (200, clean_texts[20]),
        (201, f"{clean_texts[21]} and a little more"),
        (202, f"{generate_text(202, 100)} {benchmark_text}"),
        (30, clean_texts[30]),
        (300, None),
        (301, ""),
        (302, generate_text(302, 30_000)),
        (None, generate_text(303, 120)),
    ]
    labels = [
        *(
            (doc_id, int(doc_id in clean_texts), 0)
            for doc_id in [*clean_texts, *low_quality_texts][::2]
        ),
        (None, None, None),
    ]
    pieces = corpus_pipeline.run(
        spark, write_tables(tmp_path, rows, labels, [(1, benchmark_text), (2, None)])
    ).collect()

    token_ids_by_doc = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == clean_texts | {
        7: f"{clean_texts[7]}\n{FOOTER}",
        302: generate_text(302, 30_000),
        None: generate_text(303, 120),
    }


@pytest.mark.parametrize("with_length", [False, True])
def test_line_dedup_preserves_schema_and_drops_emptied_documents(spark, with_length):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, f"{FOOTER}\né") for doc_id in range(1, 5)),
        (0, f"{FOOTER}\n "),
    ]
    expected = [
        *make_edge_case_rows(),
        *((doc_id, "é") for doc_id in range(1, 4)),
        (4, f"{FOOTER}\né"),
    ]
    docs_df = documents(spark, rows)
    if with_length:
        docs_df = docs_df.selectExpr("*", "length(text) AS n_chars")
    lengths = [
        (None if text is None else len(text),) * with_length for _, text in expected
    ]
    deduplicated_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES, *length)
            for row, length in zip(expected, lengths)
        ],
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
