from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from recordflow.models.file_profiles import (
    build_file_profiles,
    score_files,
    fit_baseline_profiles,
)
from recordflow.models.office import OfficeModel
from recordflow.queries import discards, lines
from recordflow.queries import sql_parts as sql
from recordflow.sources.tables import load_table, table_path
from tests.awkward_tables import SCHEMAS
from tests.support import (
    VALID_LINE,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    data_dir,
    database,
    make_events_df,
    make_df,
    march_datetime,
)

LABELLED_EVENTS_SQL = (
    "(SELECT DISTINCT * FROM person_events SEMI JOIN offices USING (office))"
)


def test_predicts_office_seen_in_training_for_all_test_and_repair_events(spark, tables):
    predictions_df = discards.predict_missing_office(spark, tables)
    expected_sql = f"""
        SELECT event_id, 'test' AS kind FROM {LABELLED_EVENTS_SQL} WHERE arrived_at >= '2025-03-22'
        UNION SELECT event_id, 'repair' FROM person_events WHERE office = ''"""
    assert_matches_sql(predictions_df.select("event_id", "kind"), expected_sql, tables)
    train_labels = to_multiset(
        database(tables)
        .sql(
            f"SELECT office FROM {LABELLED_EVENTS_SQL} WHERE arrived_at < '2025-03-22'"
        )
        .fetchall()
    )
    assert all(
        (row.predicted_office,) in train_labels and 0 <= row.confidence <= 1
        for row in predictions_df.collect()
    )


def test_holdout_accuracy_beats_per_sender_mode_baseline(spark, sample):
    baseline_predictions = database(sample).sql(
        f"""SELECT event_id, office, guess FROM {LABELLED_EVENTS_SQL}
            LEFT JOIN (SELECT sender, mode(office) AS guess FROM {LABELLED_EVENTS_SQL} WHERE arrived_at < '2025-03-22' GROUP BY 1)
            USING (sender) WHERE arrived_at >= '2025-03-22'"""
    )
    labels = {
        event_id: office for event_id, office, _ in baseline_predictions.fetchall()
    }
    baseline_accuracy = sum(
        office == predicted for _, office, predicted in baseline_predictions.fetchall()
    ) / len(labels)

    predictions = (
        discards.predict_missing_office(spark, sample).filter("kind = 'test'").collect()
    )
    accuracy = sum(
        labels[row.event_id] == row.predicted_office for row in predictions
    ) / len(labels)
    assert accuracy > baseline_accuracy + 0.15
    assert sum(row.confidence for row in predictions) / len(labels) == pytest.approx(
        accuracy, abs=0.1
    )


def test_holdout_labels_do_not_leak_into_predictions(
    spark, large_scale, awkward, tmp_path
):
    is_test = (F.col("arrived_at") >= "2025-03-22") & F.col("office").isin(
        "RIO", "OSLO"
    )
    relabelled_office = F.when(is_test, "SHUT").otherwise(F.col("office"))
    relabelled_df = load_table(spark, awkward, "person_events").withColumn(
        "office", relabelled_office
    )
    relabelled_df.write.parquet(table_path(str(tmp_path), "person_events"))
    load_table(spark, awkward, "offices").write.parquet(
        table_path(str(tmp_path), "offices")
    )
    expected_df = discards.predict_missing_office(spark, awkward)
    assert to_multiset(
        discards.predict_missing_office(large_scale, str(tmp_path))
    ) == to_multiset(expected_df)


def test_model_tolerates_noisy_features_and_can_be_reloaded(spark, tmp_path):
    rng = random.Random(0)
    offices = [f"O{i}" for i in range(10)]

    def make_event():
        sender = rng.choice(offices)
        office = sender if rng.random() < 0.5 else rng.choice(offices)
        noise = {
            "email": str(rng.randrange(900)),
            "address": {"city": str(rng.randrange(50)), "postcode": None},
        }
        return {
            "sender": sender,
            "office": office,
            "person_id": rng.randrange(1500),
            "contact": noise,
        }

    OfficeModel(spark, str(tmp_path)).train(
        make_events_df(spark, *(make_event() for _ in range(2000)))
    )
    holdout_df = make_events_df(spark, *(make_event() for _ in range(300)))
    predictions_df = (
        OfficeModel(spark, str(tmp_path))
        .predict(holdout_df.drop("office"))
        .join(holdout_df, "event_id")
    )
    assert predictions_df.filter("predicted_office = sender").count() >= 297


def test_unseen_features_fall_back_to_most_frequent_office(spark, tmp_path):
    model = OfficeModel(spark, str(tmp_path))
    unseen_df = make_events_df(spark, {"sender": "new", "person_id": None})
    model.train(make_events_df(spark))
    assert_same_rows(model.predict(unseen_df), [(1, None, None)])
    model.train(make_events_df(spark, {"office": "OSLO"}, {}, {}))
    assert model.predict(unseen_df).first().predicted_office == "RIO"


def test_every_accepted_file_is_scored_and_ranked(spark, tables):
    scores_df = lines.score_unusual_files(spark, tables)
    accepted_sql = f"""
        SELECT folder, file_name, messages AS records FROM ({lines.FILE_VERDICTS_SQL}) WHERE verdict = 'accepted'"""
    assert_matches_sql(
        scores_df.select("folder", "file_name", "records"), accepted_sql, tables
    )
    rows = scores_df.collect()
    for row in rows:
        assert row.sender_rank == 1 + sum(
            other.sender == row.sender and other.score > row.score for other in rows
        )


def test_new_sender_with_single_file_is_scored_against_global_baseline(spark):
    files = {("old", f"usual-{i}"): VALID_LINE for i in range(20)}
    files |= {("new", "renamed"): VALID_LINE.replace("office", "site")}
    rows = [
        (0, "hr", name, 0, sender, march_datetime(1), line)
        for (sender, name), line in files.items()
    ] * 30
    profiles_df = build_file_profiles(make_df(spark, rows, SCHEMAS["person_lines"]))
    anomalies_df = score_files(profiles_df, fit_baseline_profiles(profiles_df)).filter(
        "unusual"
    )
    assert_same_rows(
        anomalies_df.select("file_name", "measure"), [("renamed", "no_office_share")]
    )


def test_injected_anomalies_are_flagged_with_expected_metric(spark):
    rng = random.Random(0)

    def make_lines(size=None, **overrides):
        size = size or rng.randint(20, 120)
        base_records = (
            {"name": "Ada", "age": rng.randint(20, 65), "office": rng.choice("AAAB")}
            for _ in range(size)
        )
        return [json.dumps({**record, **overrides}) for record in base_records]

    anomalous_files = {
        "log_size": make_lines(5000),
        "no_name_share": make_lines(60, name=""),
        "no_office_share": make_lines(60, office=None),
        "odd_age_share": make_lines(60, age=0),
        "age_spread": make_lines(100, age=42),
        "familiar_office_share": make_lines(60, office="ELSEWHERE"),
    }
    files = {("s", name): content for name, content in anomalous_files.items()}
    files |= {("s", f"usual-{i}"): make_lines() for i in range(40)}
    files |= {
        ("never names offices", f"plain-{i}"): make_lines(office=None)
        for i in range(10)
    }
    rows = [
        (0, "hr", name, 0, sender, march_datetime(1), line)
        for (sender, name), content in files.items()
        for line in content
    ]

    profiles_df = build_file_profiles(make_df(spark, rows, SCHEMAS["person_lines"]))
    anomalies_df = score_files(profiles_df, fit_baseline_profiles(profiles_df)).filter(
        "unusual"
    )
    assert_same_rows(
        anomalies_df.select("file_name", "measure"),
        [(name, name) for name in anomalous_files],
    )


def test_flags_expected_fraction_of_partner_files_including_all_with_implausible_ages(
    spark,
):
    folder = data_dir("sf0.1")
    scores = lines.score_partner_files(spark, folder).collect()
    flagged = {row.file_name for row in scores if row.unusual}
    implausible_ages_sql = f"""
        SELECT file_name FROM {sql.parse_person_json("partner_lines", "line")}
        GROUP BY file_name HAVING median(age) NOT BETWEEN 16 AND 100"""
    expected = {
        name for (name,) in database(folder).sql(implausible_ages_sql).fetchall()
    } & {row.file_name for row in scores}
    assert expected and expected <= flagged
    assert 0.09 < len(flagged) / len(scores) < 0.18
