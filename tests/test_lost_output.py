"""Salted joins, sliced windows and iterative queries must stay correct when Spark recomputes their upstream stages."""

from __future__ import annotations

import pytest

from recordflow.queries import discards, lines, validation
from tests.lost_output import losing_shuffle_output
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (validation.validate_references, validation.BROKEN_REFERENCES_SQL),
        (discards.track_open_discards, discards.OPEN_DISCARDS_SQL),
        (discards.trace_resend_chains, discards.RESEND_CHAINS_SQL),
        (lines.measure_file_novelty, lines.FILE_NOVELTY_SQL),
    ],
    ids=["references", "open discards", "resend chains", "file novelty"],
)
def test_query_matches_sql_after_shuffle_output_loss(
    large_scale, sample, query, statement
):
    with losing_shuffle_output(large_scale):
        assert_matches_sql(query(large_scale, sample), statement, sample)
