from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import queries
from recordflow.llm.document_classifier import train_classifier
from recordflow.llm.quality import (
    drop_low_quality,
    score_quality,
    extract_host_and_path,
    with_site_priors,
)
from recordflow.sources.tables import load_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, data_dir, make_df


def compute_priors(spark, scores_by_site):
    rows = [
        (host, path, score)
        for (host, path), scores in scores_by_site.items()
        for score in scores
    ]
    prior_rows = with_site_priors(
        make_df(spark, rows, "host string, path string, text_score double")
    ).collect()
    return {
        (row.host, row.path, row.text_score): (row.host_prior, row.path_prior)
        for row in prior_rows
    }, rows


def test_sparse_site_priors_shrink_towards_parent_priors(large_scale):
    scores_by_site = {(f"good{n}", path): [0.9] * 30 for n in range(6) for path in "ab"}
    scores_by_site |= {(f"bad{n}", path): [0.1] * 30 for n in range(3) for path in "ab"}
    scores_by_site |= {
        ("good0", "spam"): [0.0] * 60,
        ("good1", "new"): [0.5],
        ("tiny", ""): [0.1, 0.5],
        ("lone", ""): [0.5],
    }
    priors, rows = compute_priors(large_scale, scores_by_site)
    corpus_mean = np.mean([score for *_, score in rows])

    assert priors["lone", "", 0.5] == pytest.approx((corpus_mean, corpus_mean))
    assert (
        priors["bad0", "a", 0.1][0]
        < 0.15
        < 0.3
        < priors["tiny", "", 0.5][0]
        < corpus_mean
    )
    host_prior, path_prior = priors["good1", "new", 0.5]
    assert host_prior > 0.85 and path_prior == pytest.approx(host_prior)
    assert priors["good0", "spam", 0.0][1] < 0.1 < 0.8 < priors["good0", "a", 0.9][1]


def test_sites_differing_only_by_sampling_noise_share_a_prior(spark):
    scores_by_site = {
        (f"host{n}", ""): [1.0] * (10 + n % 2) + [0.0] * (10 - n % 2) for n in range(20)
    }
    assert np.ptp(list(compute_priors(spark, scores_by_site)[0].values())) < 0.001


def test_site_prior_determines_prediction_for_ambiguous_text(spark):
    def generate_low_quality_text(seed):
        return generate_text(seed, 40).upper().replace(" ", "!!! ")

    rows = [
        (n, generate_text(n, 40), "https://WWW.Good.example/a/1") for n in range(60)
    ]
    rows += [
        (n, generate_low_quality_text(n), "http://bad.example/a/2")
        for n in range(60, 120)
    ]
    ambiguous_rows = [
        (n, f"{generate_text(n, 20)} {generate_low_quality_text(n)[:170]}")
        for n in range(120, 160)
    ]
    rows += [(*row, "not a url") for row in ambiguous_rows]
    rows += [
        (200, ambiguous_rows[0][1], "http://good.example/a/3"),
        (201, ambiguous_rows[0][1], "http://bad.example/a/4"),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, url string")
    labels_df = make_df(
        spark,
        [(n, n >= 60 if n < 120 else n % 2 == 0) for n in range(160)],
        "doc_id long, junk boolean",
    )

    scored_df = score_quality(
        docs_df,
        train_classifier(docs_df, labels_df),
        *extract_host_and_path(F.col("url")),
    )
    retained_ids = {row.doc_id for row in scored_df.collect() if row.keep}
    assert retained_ids - set(range(120, 160)) == {*range(60), 200}


@pytest.mark.parametrize(
    "labels", [[], [(9004, False), (9005, None), (None, True), (404, True)]]
)
def test_drops_only_blank_texts_when_no_labels_are_usable(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    classifier = train_classifier(
        docs_df, make_df(spark, labels, "doc_id long, junk boolean")
    )
    filtered_df = drop_low_quality(docs_df, classifier, F.lit(None), F.col("key"))
    assert_same_rows(
        filtered_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in make_edge_case_rows()
            if (row[1] or "").strip()
        ],
    )
    assert (
        score_quality(
            documents(spark, []), classifier, F.lit(None), F.lit(None)
        ).collect()
        == []
    )


def test_predictions_match_held_out_labels(spark):
    docs_df, labels_df = (
        load_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    classifier = train_classifier(
        docs_df, queries.get_defect_labels(labels_df.filter("doc_id % 2 = 0"))
    )
    scored_df = score_quality(docs_df, classifier, *queries.get_site_columns()).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates_df = scored_df.groupBy("quality", "toxic").agg(
        F.avg(F.col("keep").cast("int"))
    )
    keep_rates = {
        (quality, toxic): rate for quality, toxic, rate in keep_rates_df.collect()
    }
    assert (
        keep_rates[1, 0] > 0.99 and keep_rates[0, 0] < 0.02 and keep_rates[1, 1] < 0.05
    ), keep_rates
