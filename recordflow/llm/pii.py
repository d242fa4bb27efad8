"""PII detection and masking with a span classifier trained by weak supervision, without manual labels.

Patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on them. Spark counts the
vote patterns across the corpus, expectation-maximisation estimates each labeler's reliability from the counts, and the
resulting probabilistic labels train the classifier, which also uses token shapes and context words as features.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.frames import temporary_table
from recordflow.llm.documents import select_texts
from recordflow.llm.label_model import LabelModel
from recordflow.llm.logistic import fit_indicators, sigmoid
from recordflow.llm.pii_labelers import LABELERS, Candidate, find_candidates
from recordflow.llm.tasks import Columns, map_texts

_NUM_FEATURE_BUCKETS = 2**18
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"


class Span(NamedTuple):
    """A PII span over code points [`start`, `end`). A `certain` span matches a strict pattern and passes validation."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


@dataclass(frozen=True)
class PersonalDataDetector:
    """A trained detector: a label model per PII kind seen in training, and the span classifier's weights."""

    label_models: Mapping[str, LabelModel]
    weights: np.ndarray

    def reliabilities(self) -> dict[str, dict[str, float]]:
        """Return the estimated probability that a vote is correct, by PII kind and labeler."""
        return {
            kind: dict(zip(LABELERS, model.reliabilities().tolist()))
            for kind, model in self.label_models.items()
        }

    def find(self, docs: DataFrame, with_masked_text: bool = False) -> DataFrame:
        """Return `doc_id` and `spans` for every row, and optionally `text` with each span replaced by `[kind]`.

        Null text is treated as empty and has no spans. Null ids and duplicate rows pass through, and other columns are
        ignored. Requires no shuffle, and runs in time linear in the text length.
        """
        broadcast_detector = docs.sparkSession.sparkContext.broadcast(self)

        def detect_batch(batch: pa.RecordBatch) -> Columns:
            texts = batch["text"].to_pylist()
            spans = list(map(broadcast_detector.value.spans, texts))
            return (
                batch["doc_id"],
                spans,
                *([list(map(masked, texts, spans))] if with_masked_text else []),
            )

        return map_texts(
            select_texts(docs),
            detect_batch,
            f"doc_id long, spans {_SPANS_SCHEMA}" + ", text string" * with_masked_text,
        )

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in `text`, ordered by kind and then by start offset.

        `certain` spans are always included. The rest are selected greedily by descending probability, with ties going
        to the earlier candidate, if their probability exceeds 0.5 and they don't overlap a selected span.
        """
        candidates = find_candidates(text)
        scored_spans = [
            Span(c.kind.name, c.start, c.end, c.certain, self._probability(c))
            for c in candidates
        ]
        covered = bytearray(len(text) if scored_spans else 0)
        selected_spans = set()
        for span in sorted(
            scored_spans, key=lambda span: (not span.certain, -span.probability)
        ):
            if (
                span.certain
                or span.probability > 0.5
                and covered.find(1, span.start, span.end) < 0
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected_spans.add(span)
        return [span for span in scored_spans if span in selected_spans]

    def _probability(self, candidate: Candidate) -> float:
        if candidate.kind.name in self.label_models:
            return float(sigmoid(self.weights[_hash_features(candidate)].sum()))
        return (
            LabelModel.expected(len(LABELERS))
            .posterior(np.array([candidate.votes()]))
            .item()
        )


def masked(text: str, spans: list[Span]) -> str:
    parts, masked_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= masked_end:
            parts += [text[masked_end : span.start], f"[{span.kind}]"]
        masked_end = max(masked_end, span.end)
    return "".join([*parts, text[masked_end:]])


def train_detector(
    docs: DataFrame, examples_per_kind: int = 10_000
) -> PersonalDataDetector:
    """Train a detector on an unlabeled corpus, estimating labeler reliabilities from the votes on all candidates.

    The classifier is fitted on a hash-based sample of up to roughly `examples_per_kind` distinct candidates per kind.
    Kinds absent from the corpus (all of them, if it is empty) are scored from their votes alone at inference time.
    """
    labeled_candidates = map_texts(
        select_texts(docs).select("text"),
        _label_candidates,
        "kind string, votes array<byte>, cells array<int>",
    )
    # Duplicate passages add no information about the labelers, so count each span once per distinct context.
    with temporary_table(labeled_candidates.distinct(), "candidate-spans") as examples:
        vote_patterns = (
            examples.groupBy("kind", "votes").count().orderBy("kind", "votes").collect()
        )
        if not vote_patterns:
            return PersonalDataDetector({}, np.zeros(_NUM_FEATURE_BUCKETS))
        models, sample_fractions = {}, []
        for kind in {pattern.kind for pattern in vote_patterns}:
            votes, counts = map(
                np.array,
                zip(
                    *(pattern[1:] for pattern in vote_patterns if pattern.kind == kind)
                ),
            )
            models[kind] = LabelModel.fit(votes, counts)
            sample_fractions.append(
                F.when(F.col("kind") == kind, examples_per_kind / int(counts.sum()))
            )
        normalized_hash = F.pmod(F.xxhash64("cells"), F.lit(2**53)) / 2**53
        sample = sorted(
            examples.filter(normalized_hash < F.coalesce(*sample_fractions)).collect()
        )

    label_by_pattern = {
        (kind, *votes): models[kind].posterior(np.array([votes])).item()
        for kind, votes, _ in vote_patterns
    }
    labels = np.array(
        [label_by_pattern[(example.kind, *example.votes)] for example in sample]
    )
    feature_indices = np.array([example.cells for example in sample])
    return PersonalDataDetector(
        models, fit_indicators(feature_indices, labels, _NUM_FEATURE_BUCKETS)
    )


def _hash_features(candidate: Candidate) -> list[int]:
    return [
        zlib.crc32(feature.encode()) % _NUM_FEATURE_BUCKETS
        for feature in candidate.features()
    ]


def _label_candidates(batch: pa.RecordBatch) -> Columns:
    candidates = [
        candidate
        for text in batch["text"].to_pylist()
        for candidate in find_candidates(text)
    ]
    return (
        [c.kind.name for c in candidates],
        [c.votes() for c in candidates],
        list(map(_hash_features, candidates)),
    )
