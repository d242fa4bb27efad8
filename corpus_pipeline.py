"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output and the table directory. All stages but the last preserve
the input columns. See each operator for its handling of nulls and duplicates.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.frames import materialize, temporary_table
from recordflow.llm.chunks import resolve_tokenizer_path
from recordflow.llm.decontamination import drop_contaminated
from recordflow.llm.document_classifier import train_classifier
from recordflow.llm.jaccard_join import drop_near_duplicates
from recordflow.llm.line_dedup import remove_repeated_lines
from recordflow.llm.packing import pack_best_fit, compute_stream_count
from recordflow.llm.prefix_blocks import Similarity
from recordflow.llm.quality import drop_low_quality
from recordflow.llm.queries import (
    PACKING_TOKENIZER,
    get_site_columns,
    get_defect_labels,
)
from recordflow.llm.token_ids import tokenize_into_pieces
from recordflow.sources.tables import load_table


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-quality, toxic and blank documents."""
    classifier = train_classifier(
        docs, get_defect_labels(load_table(spark, sf_dir, "labels"))
    )
    return drop_low_quality(docs, classifier, *get_site_columns())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in at least five documents, drop documents left blank and recompute `n_chars`."""
    deduped_df = remove_repeated_lines(docs, keep_in="largest")
    updated_doc = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_rows = F.when(F.col("n_dropped") == 0, F.array("original")).when(
        F.col("text").rlike(r"\S"), F.array(updated_doc)
    )
    return deduped_df.select(F.inline(output_rows))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token `ids` and pack the chunks into 2048-token sequences."""
    chunks_df = tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_best_fit(chunks_df, compute_stream_count(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_sound_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = load_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for name, stage in filter_stages:
            docs = stack.enter_context(
                temporary_table(stage(spark, docs, sf_dir), name)
            )
        return materialize(last_stage(spark, docs, sf_dir), last_name)
