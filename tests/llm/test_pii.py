"""Tests for PII detection. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm import queries
from recordflow.llm.label_model import LabelModel
from recordflow.llm.pii import train_detector
from recordflow.llm.pii_labelers import find_candidates
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, database

FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    "1",
    "255",
    "256",
    "007",
    "b.c",
    "1.2",
    "4539 1488 0343 6467",
    "٣",
]


def passes_luhn(span):
    digits = [int(digit) for digit in re.findall("[0-9]", span)][::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(re.findall("[0-9]", span)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def generate_pii_sample(seed):
    """Return (text, value, kind) for a value no strict pattern matches. `kind` is None for hard negatives."""
    rng = random.Random(seed)
    phone = f"{rng.randint(200, 999)}-{rng.randint(200, 554)}-{rng.randint(1000, 9999)}"
    ssn = f"{rng.randint(100, 665)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}"
    hex_token = rng.randbytes(20).hex()
    surname = rng.choice(["Quillfeather", "Marrowby", "Tandlemere"])
    prefix, value, kind = rng.choice(
        [
            ("call ", phone, "phone"),
            ("", phone, "phone"),
            ("order ", phone, None),
            ("ssn ", ssn, "ssn"),
            ("part ", ssn, None),
            ("token = ", hex_token, "secret"),
            ("commit: ", hex_token, None),
            ("Dear ", f"Maria {surname}", "name"),
            ("near ", "Charles Street", None),
            ("mail ", f"{surname.lower()} [at] example [dot] org", "email"),
            ("lives at ", f"{rng.randint(1, 99)} {surname} Road", "address"),
        ]
    )
    return (
        f"Some {generate_text(seed, 5)} words, {prefix}{value} and more.",
        value,
        kind,
    )


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_strict_spans_match_reference_rules(text):
    assert [
        (span.kind.name, span.start, span.end)
        for span in find_candidates(text)
        if span.certain
    ] == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@a", "+1 ", "a@", "(at)", "=A"])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_candidates(unit * 100_000 + " x@example.org 1")
    assert time.process_time() - start_time < 3


def test_label_model_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    labeler_accuracy = np.array([0.95, 0.9, 0.8, 0.6, 0.55])
    y_true = np.where(rng.random((20_000, 1)) < 0.4, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < labeler_accuracy, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.reliabilities() == pytest.approx(labeler_accuracy, abs=0.05)
    decision_scores = (
        model.posterior(votes) - 0.5,
        votes.sum(axis=1),
        votes @ np.log(labeler_accuracy / (1 - labeler_accuracy)),
    )
    model_accuracy, majority_accuracy, oracle_accuracy = (
        np.mean((scores > 0) == (y_true[:, 0] > 0)) for scores in decision_scores
    )
    assert majority_accuracy < oracle_accuracy - 0.005 < model_accuracy


def test_masks_held_out_pii_and_preserves_hard_negatives(spark):
    detector = train_detector(
        documents(
            spark, [(seed, generate_pii_sample(seed)[0]) for seed in range(1_500)]
        ),
        200,
    )
    held_out = {seed: generate_pii_sample(seed) for seed in range(2_000, 2_400)}
    docs_df = documents(
        spark, [(seed, text) for seed, (text, _, _) in held_out.items()]
    )
    masked_texts = dict(
        detector.find(docs_df, with_masked_text=True).select("doc_id", "text").collect()
    )
    mismatches = [
        text
        for seed, (text, value, kind) in held_out.items()
        if masked_texts[seed] != (text.replace(value, f"[{kind}]") if kind else text)
    ]
    assert len(mismatches) <= 0.03 * len(held_out), mismatches[:5]
    assert detector.reliabilities()["phone"]["context: counter-cue"] > 0.8


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "🙂 a@example.org"),
        (1, "🙂 a@example.org"),
        (2, "+10.20.30.40"),
    ]
    expected = {1: [("email", 2, 15)], 2: [("ip", 1, 12), ("phone", 0, 12)]}
    for training_rows in (rows, []):
        detector = train_detector(documents(spark, training_rows))
        actual = [
            (id_, [span[:3] for span in spans])
            for id_, spans in detector.find(documents(spark, rows)).collect()
        ]
        assert_same_rows(
            actual, [(doc_id, expected.get(doc_id, [])) for doc_id, _ in rows]
        )
    assert detector.find(documents(spark, [])).collect() == []


def test_pii_query_includes_all_strict_spans_and_secret_tokens(spark, sample):
    texts = dict(database(sample).sql("SELECT doc_id, text FROM documents").fetchall())
    report = queries.personal_data(spark, sample).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        secret_spans = [
            "secret:%d:%d" % match.span(1)
            for match in re.finditer(r'token = "(\w{40})"', texts[row.doc_id])
        ]
        assert row[1:5] == tuple(
            sum(kind == span[0] for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert {*serialized_spans, *secret_spans} <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
