"""Document quality scoring with hierarchical empirical Bayes.

A document's prior is the rate of good-quality documents under its path. The path rate is shrunk towards the host rate,
and the host rate towards the corpus rate. Shrinkage is stronger with fewer documents and with less observed variance
between paths and between hosts. The text classifier's likelihood ratio then updates the prior.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.frames import materialize, temporary_table
from recordflow.llm.document_classifier import DocumentClassifier
from recordflow.llm.documents import row_key, text_or_empty, anti_join_by_key
from recordflow.llm.tasks import map_texts
from recordflow.operators.skew import lookup

# Bounds on the prior strength: the weight of the parent's rate, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6
# Clip the prior so that even a uniform site can't outweigh overwhelming evidence from the text.
_MAX_PRIOR = 0.999


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host, lower-cased and without `www.`, and the first directory of its path."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]+)/", 1
    )


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `text_score`, `host_prior`, `path_prior`, the posterior `score` and `keep` for every row.

    Scores and priors are probabilities that the document is of good quality. Priors are leave-one-out estimates over
    all rows, so a site's only document falls back to the corpus rate. A score equal to `threshold` is kept.

    Null or blank text is rejected. Null hosts are grouped as one host, and null paths as one path per host. Every row
    is counted and scored individually, including duplicates and rows with null ids. Other columns are ignored.
    """
    return (
        _score_documents(docs, classifier, host, path, threshold)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `keep`, with all their columns."""
    rejected = _score_documents(docs, classifier, host, path, threshold).filter(
        ~F.col("keep")
    )
    return anti_join_by_key(
        docs, row_key(*_normalize_site_columns(host, path)), rejected.select("key")
    )


def _normalize_site_columns(host: Column, path: Column) -> list[Column]:
    return [F.coalesce(column.cast("string"), F.lit("")) for column in (host, path)]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _score_documents(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    site_cols = _normalize_site_columns(host, path)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)
    texts = docs.select(row_key(*site_cols), *site_cols, text_or_empty()).toDF(
        "key", "host", "path", "text"
    )
    classified = map_texts(
        texts,
        lambda batch: (
            *batch.columns[:-1],
            broadcast_model.value.log_odds(batch["text"]),
        ),
        f"{texts.drop('text').schema.toDDL()}, log_odds double",
    ).withColumn("text_score", _sigmoid(F.col("log_odds")))

    with temporary_table(classified, "text-evidence") as text_scores:
        prior = F.least(
            F.greatest("path_prior", F.lit(1 - _MAX_PRIOR)), F.lit(_MAX_PRIOR)
        )
        log_likelihood_ratio = F.col("log_odds") - math.log(
            classifier.sound_share / (1 - classifier.sound_share)
        )
        score = _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior)))
        scored_docs = with_site_priors(text_scores).select(
            "key",
            "text_score",
            "host_prior",
            "path_prior",
            score.alias("score"),
            (score >= threshold).alias("keep"),
        )
        return materialize(scored_docs, "quality-verdicts")


def with_site_priors(text_scores: DataFrame) -> DataFrame:
    """Add the posterior means `host_prior` and `path_prior` to rows of `host`, `path` and `text_score`."""
    path_stats = text_scores.groupBy("host", "path").agg(
        F.count("*").alias("path_n"), F.sum("text_score").alias("path_sum")
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"),
        F.sum("path_sum").alias("host_sum"),
        F.count("*").alias("paths"),
    )
    site_stats = materialize(lookup(path_stats, host_stats, ["host"]), "sites")
    corpus_mean, host_strength, path_strength = _estimate_hyperparameters(site_stats)

    def shrink_to_parent(level: str, parent_mean: Column, strength: float) -> Column:
        others_sum = F.col(f"{level}_sum") - F.col("text_score")
        others_count = F.col(f"{level}_n") - 1
        return (others_sum + strength * parent_mean) / (others_count + strength)

    host_prior = shrink_to_parent("host", F.lit(corpus_mean), host_strength)
    path_prior = shrink_to_parent("path", host_prior, path_strength)
    return lookup(text_scores, site_stats, ["host", "path"]).select(
        *text_scores.columns,
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
    )


def _estimate_hyperparameters(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean quality and the host and path prior strengths by the method of moments."""
    n = F.col("path_n").cast("double")
    host_mean = F.col("host_sum") / F.col("host_n")
    moments = site_stats.agg(
        F.sum(n).alias("documents"),
        F.sum("path_sum").alias("sound"),
        F.round(F.sum(1 / F.col("paths"))).alias("hosts"),
        F.count("*").alias("paths"),
        F.sum(n * host_mean**2).alias("host_squares"),
        F.sum(n * F.col("host_n")).alias("host_sizes"),
        F.sum(n * (F.col("path_sum") / n - host_mean) ** 2).alias("between_paths"),
        F.sum(n * n / F.col("host_n")).alias("path_sizes"),
    ).first()
    if not moments.paths:
        return 0.5, _MAX_STRENGTH, _MAX_STRENGTH
    num_docs = moments.documents
    mean = moments.sound / moments.documents
    ss_between_hosts = moments.host_squares - num_docs * mean**2
    return (
        mean,
        _estimate_prior_strength(
            mean,
            ss_between_hosts,
            moments.hosts - 1,
            num_docs - moments.host_sizes / num_docs,
        ),
        _estimate_prior_strength(
            mean,
            moments.between_paths,
            moments.paths - moments.hosts,
            num_docs - moments.path_sizes,
        ),
    )


def _estimate_prior_strength(
    mean: float, ss_between: float, degrees_of_freedom: float, effective_size: float
) -> float:
    """Solve the beta-binomial's expected between-group sum of squares for the strength of the shared prior."""
    variance = mean * (1 - mean)
    ss_excess = ss_between - degrees_of_freedom * variance
    if degrees_of_freedom < 1 or ss_excess <= 0:
        return _MAX_STRENGTH
    return min(
        max(
            variance * (effective_size - degrees_of_freedom) / ss_excess - 1,
            _MIN_STRENGTH,
        ),
        _MAX_STRENGTH,
    )
