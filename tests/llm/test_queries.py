"""Run every report query against tables that contain only IDs and nulls."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordflow.llm import queries
from recordflow.sources.tables import table_path
from tests.support import data_dir


@pytest.fixture(scope="module")
def only_nulls(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("only-nulls"))
    for table_name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        schema = pq.ParquetDataset(table_path(data_dir("sf0.001"), table_name)).schema
        rows = [{schema.names[0]: id_} for id_ in (0, 20, 20, None)]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(folder, table_name)
        )
    return folder


@pytest.mark.parametrize(
    ("query", "every_row_has"),
    [
        (queries.best_fit_packing, "length = 1 AND sequence_id = 0"),
        (queries.personal_data, "n_email = 0 AND spans = ''"),
        (queries.warc_round_trip, "payload_bytes = 0 AND record_type = 'response'"),
        (queries.token_counts, "n_tokens = 0 AND NOT over_limit"),
        (queries.quality_classifier, "NOT keep"),
        (queries.line_dedup, "n_lines = 1 AND n_dropped = 0"),
        (queries.ngram_jaccard_join, "n_shingles = 0 AND component_id <=> doc_id"),
        (queries.language_model_scores, "n_tokens = 1 AND n_known = 1 AND score < 0"),
        (queries.benchmark_decontamination, "n_words = 0 AND NOT contaminated"),
    ],
)
def test_null_text_is_treated_as_empty(spark, only_nulls, query, every_row_has):
    assert query(spark, only_nulls).selectExpr(every_row_has).collect() == [(True,)] * 4


def test_null_vectors_have_no_neighbours(spark, only_nulls):
    assert queries.embedding_neighbours(spark, only_nulls).collect() == []
