from __future__ import annotations

import json

import pytest

from recordflow.llm import queries
from recordflow.llm.chunks import resolve_tokenizer_path
from recordflow.llm.cli import main
from recordflow.sources.tables import table_path
from tests.support import assert_same_rows, data_dir


def table(name: str) -> str:
    return table_path(data_dir("sf0.001"), name)


@pytest.fixture
def launch(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its reported output location."""

    def run_command(command, input_path, *options):
        main([command, input_path, str(tmp_path / command), *options])
        return json.loads(capsys.readouterr().out)["location"]

    return run_command


@pytest.mark.parametrize(
    ("command", "options", "some_row_has"),
    [
        (
            "pack",
            [
                "--tokenizer",
                resolve_tokenizer_path(queries.PACKING_TOKENIZER),
                "--length",
                "512",
            ],
            "length(ids) = 2048",
        ),
        ("mask", [], "contains(text, '[email]')"),
        (
            "count-tokens",
            ["--model", resolve_tokenizer_path(queries.COUNTING_TOKENIZER)],
            "n_tokens > 0",
        ),
        ("judge", ["--labels", table("labels")], "NOT keep"),
        ("dedup-lines", ["--min-documents", "2"], "n_dropped > 0"),
        ("find-similar", ["--count-links"], "n_links > 0 AND component_id < doc_id"),
        (
            "decontaminate",
            ["--benchmark", table("benchmark")],
            "n_chars = length(text)",
        ),
    ],
)
def test_document_commands_write_expected_output(
    spark, launch, command, options, some_row_has
):
    assert (
        not spark.read.parquet(launch(command, table("documents"), *options))
        .filter(some_row_has)
        .isEmpty()
    )


def test_neighbours_returns_k_rows_per_embedding(spark, launch):
    neighbours_df = spark.read.parquet(
        launch("neighbours", table("embeddings"), "-k", "3")
    )
    assert neighbours_df.count() == 3 * spark.read.parquet(table("embeddings")).count()


def test_warc_round_trip_preserves_pages(spark, launch):
    records_df = spark.read.parquet(
        launch("read-warc", launch("write-warc", table("pages")))
    )
    pages_df = spark.read.parquet(table("pages"))
    assert_same_rows(
        records_df.selectExpr("page_id", "string(payload)"),
        pages_df.select("page_id", "html"),
    )


def test_scores_documents_with_saved_model(spark, launch):
    model_path = launch("train-model", table("documents"), "--order", "2")
    scores_df = spark.read.parquet(
        launch("score", table("documents"), "--model", model_path)
    )
    assert (
        scores_df.filter("n_known = n_tokens AND score > base_score").count()
        == scores_df.count()
        > 0
    )
