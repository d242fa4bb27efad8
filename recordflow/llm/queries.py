"""Queries that run the corpus operators with production settings on a directory of tables, given `(spark, data_dir)`.

Each returns a compact report for comparing runs, with texts, spans and ids summarized as counts and digests.
The constants ending in `_SQL` are the equivalent DuckDB queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import language_model
from recordflow.llm.chunks import resolve_tokenizer_path
from recordflow.llm.decontamination import detect_contamination
from recordflow.llm.document_classifier import train_classifier
from recordflow.llm.jaccard_join import similar_groups
from recordflow.llm.line_dedup import remove_repeated_lines
from recordflow.llm.neighbours import nearest_neighbours
from recordflow.llm.packing import pack_best_fit, compute_stream_count
from recordflow.llm.pii import train_detector
from recordflow.llm.prefix_blocks import Similarity
from recordflow.llm.quality import score_quality
from recordflow.llm.token_counts import count_tokens
from recordflow.llm.token_ids import tokenize_into_pieces
from recordflow.llm.warc import build_capture_index, read_archive, write_archive
from recordflow.session import temporary_folder
from recordflow.sources.tables import load_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the placement of each document piece."""
    docs = load_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        compute_stream_count(docs),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the `certain` spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = load_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span.certain)
    detections = train_detector(docs).find(docs)
    return detections.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC and read them back, returning each page's payload size, digest and revisit target."""
    with temporary_folder(spark, "web-archive") as location:
        write_archive(load_table(spark, data_dir, "pages"), location)
        return build_capture_index(read_archive(spark, location))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                         sha1(coalesce(html, '')) AS payload_digest FROM pages),
referring AS (SELECT *, CASE WHEN payload_bytes >= 1000
                             THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
              FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       NULL::VARCHAR AS problem
FROM referring
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 4096-token context window."""
    counts = count_tokens(
        load_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def get_defect_labels(labels: DataFrame) -> DataFrame:
    """Derive each document's boolean `junk` and `toxic` flags from the `labels` table."""
    return labels.select(
        "doc_id",
        (F.col("quality") == 0).alias("junk"),
        (F.col("toxic") == 1).alias("toxic"),
    )


def get_site_columns() -> tuple[Column, Column]:
    """Return `source` and `lang` as proxies for host and path, since documents have no URL."""
    return F.col("source"), F.col("lang")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being neither junk nor toxic, given its text and source, and `keep`."""
    docs = load_table(spark, data_dir, "documents")
    classifier = train_classifier(
        docs, get_defect_labels(load_table(spark, data_dir, "labels"))
    )
    return score_quality(docs, classifier, *get_site_columns())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating long lines found in five or more documents, keeping the newest."""
    cleaned = remove_repeated_lines(
        load_table(spark, data_dir, "documents"), keep_in="largest"
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


KEPT_LINES_SQL = r"""
WITH split AS (SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
               FROM documents),
lines AS (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
repeated AS (SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
             GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.9 over three-word shingles."""
    return similar_groups(
        load_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, percent=90),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a trigram model trained on 6/7 of the corpus."""
    docs = load_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.train(docs.filter(~held_out), order=3)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the matching items, and whether the overlap is at least 5%."""
    contamination = detect_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_HITS_SQL = r"""
WITH texts AS (SELECT true AS is_item, item_id AS id, text FROM benchmark
               UNION ALL SELECT false, doc_id, text FROM documents),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
lengths AS (SELECT DISTINCT least(13, len(words)) AS n FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT row_no, is_item, id, n, unnest(range(1, len(words) - n + 2)) AS place,
           unnest(list_transform(range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')))
               AS phrase
    FROM split JOIN lengths ON NOT is_item OR n = least(13, len(words))),
covered AS (SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.n)) AS word
            FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item),
hits AS (SELECT row_no, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
                string_agg(DISTINCT item, ',' ORDER BY item) AS listed FROM covered GROUP BY row_no)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""
