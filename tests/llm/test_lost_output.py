"""Operators that shuffle must return the same result when Spark recomputes their upstream stages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.llm import queries
from recordflow.session import clone_session
from tests.lost_output import losing_shuffle_output
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.best_fit_packing,
        queries.personal_data,
        queries.embedding_neighbours,
        queries.warc_round_trip,
        queries.quality_classifier,
        queries.line_dedup,
        queries.ngram_jaccard_join,
        queries.language_model_scores,
        queries.benchmark_decontamination,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample, query):
    """Use more tasks than cores so that some read the shuffle output before it is lost and some after."""
    settings = {
        "spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = clone_session(spark, settings)

    def collect_rounded_rows():
        result_df = query(session, sample)
        rounded_columns = {
            name: F.round(name, 6)
            for name, dtype in result_df.dtypes
            if dtype == "double"
        }
        return result_df.withColumns(rounded_columns).collect()

    baseline_rows = collect_rounded_rows()
    with losing_shuffle_output(spark):
        assert_same_rows(collect_rounded_rows(), baseline_rows)
