from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from recordflow.llm import queries
from recordflow.llm.hash_arrays import HashArrays, serialize_shard
from recordflow.llm.language_model import MAX_COPY_BYTES_KEY, LanguageModel, train
from recordflow.llm.tallies import Tally
from recordflow.session import clone_session
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tests.support import database

START, END = "\nstart", "\nend"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in [*words(text), END])
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.levels = []
        for _ in range(order):
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[1] * n[k]
            ]
            has_valid_estimates = n[4] and len(estimates) == 3 and min(estimates) > 0
            discounts = [0, *(estimates if has_valid_estimates else (0.5, 1, 1.5))]
            totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *words(text), END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        counts, discounts, totals, backoff_mass = self.levels[len(ngram) - 1]
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if not totals[context]:
            return lower_order_prob
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass[context] * lower_order_prob
        ) / totals[context]

    def scores(self, rows):
        smoothed_total = self.words.total() + len(self.words) + 1
        for doc_id, text in rows:
            counts = [self.words[token] for token in [*words(text), END]]
            base_score = sum(log10((count + 1) / smoothed_total) for count in counts)
            score = sum(log10(self.probability(ngram)) for ngram in self.grams(text))
            yield doc_id, len(counts), sum(map(bool, counts)), base_score, score


def assert_same_scores(actual_df, expected):
    actual = actual_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: str(row[:3])) for rows in (actual, expected)),
        strict=True,
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9, abs=1e-9
        )


@given(
    st.lists(
        st.tuples(
            *[st.sampled_from([0, 1, 255, 256, 2**33])] * 3, st.integers(0, 2**40)
        ),
        min_size=1,
    )
)
def test_tally_sums_by_key_and_round_trips_through_serialization(rows):
    *keys, values = np.array(rows, np.uint64).T
    packed = Tally(keys, [values]).summed().pack(zstandard.ZstdCompressor())
    keys, (sums,) = Tally.unpack(packed, zstandard.ZstdDecompressor())
    expected = defaultdict(int)
    for *key, value in rows:
        expected[tuple(key)] += value
    assert list(zip(zip(*keys), sums)) == sorted(expected.items())


@pytest.mark.parametrize("entries, remainder_bytes", [(1, 4), (50_000, 4), (1_000, 8)])
def test_hash_arrays_return_stored_values_and_zero_for_missing_keys(
    tmp_path, entries, remainder_bytes
):
    hashes = np.random.default_rng(0).integers(0, 2**64, 2 * entries, np.uint64)
    columns = [
        np.arange(1, entries + 1, dtype=np.uint64) % modulus + 1
        for modulus in (7, 1_000)
    ]
    indices_by_shard = {
        shard: np.flatnonzero(hashes[:entries] % 5 == shard)
        for shard in (3, 0, 4, 1, 2)
    }
    serialized_shards = [
        serialize_shard(
            shard,
            hashes[indices],
            [column[indices] for column in columns],
            remainder_bytes,
        )
        + b"\0"
        for shard, indices in indices_by_shard.items()
        if len(indices)
    ]
    for i in range(2):
        (tmp_path / str(i)).write_bytes(b"".join(serialized_shards[i::2]))
    actual = HashArrays(
        tuple(map(str, tmp_path.iterdir())), 5, 2, remainder_bytes
    ).lookup(hashes)
    assert (
        np.array_equal(actual[:, :entries], columns) and not actual[:, entries:].any()
    )


@pytest.mark.parametrize(
    "order, layout", [(1, {}), (3, {"shard_entries": 7_000, "fan_out": 3}), (4, {})]
)
def test_scores_match_reference_model(spark, order, layout):
    training_rows = [
        *((i, generate_text(i, i, vocabulary=30)) for i in range(80)),
        *make_edge_case_rows(),
    ]
    scoring_rows = [
        *training_rows,
        (100, "never seen w1 w2"),
        (101, generate_text(101, 50, vocabulary=40)),
    ]
    model = train(documents(spark, training_rows), order, **layout)
    reference_model = ReferenceKneserNeyModel(
        [text for _, text in training_rows], order
    )
    assert_same_scores(
        model.score(documents(spark, scoring_rows)),
        reference_model.scores(scoring_rows),
    )
    for context in ([START] * 3, ["w1", "w2", "w3"], ["never"] * 3):
        ngrams = [
            (*context[: order - 1], word)
            for word in [*reference_model.words, "unknown"]
        ]
        assert sum(map(reference_model.probability, ngrams)) == pytest.approx(1)


def test_model_on_unmounted_filesystem_is_distributed_to_workers(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    rows = [(i, generate_text(i, 30, vocabulary=20)) for i in range(20)]
    location = "viewfs://models/all/a model"
    model = train(documents(spark, rows), location=location, shard_entries=10)
    expected = list(ReferenceKneserNeyModel([text for _, text in rows], 3).scores(rows))
    assert_same_scores(model.score(documents(spark, rows)), expected)
    local_model = LanguageModel.load(spark, str(tmp_path / "a model"))
    assert local_model.score_texts(pa.array([rows[0][1]]))[3] == pytest.approx(
        [expected[0][4]]
    )
    with pytest.raises(ValueError, match="mount it"):
        LanguageModel.load(clone_session(spark, {MAX_COPY_BYTES_KEY: "100"}), location)


def test_empty_tables(spark):
    model = train(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]


def test_report_matches_reference_model_and_beats_unigram_baseline_on_held_out_text(
    spark, sample
):
    rows = database(sample).sql("SELECT doc_id, text FROM documents").fetchall()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceKneserNeyModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    report_df = queries.language_model_scores(spark, sample)
    assert_same_scores(report_df, reference_model.scores(rows))
    held_out_rows = report_df.filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in held_out_rows} == {
        (doc_id, reference_model.words.total()) for doc_id in held_out_ids
    }
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
