"""Classify documents with one logistic regression per labelled defect, using text statistics and cue word features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.frames import temporary_table
from recordflow.llm.documents import select_texts
from recordflow.llm.logistic import fit_dense
from recordflow.llm.tasks import Columns, map_texts, make_text_udf
from recordflow.llm.words import (
    Shingles,
    TokenizedTexts,
    distinct_by_text,
    parent_indices,
    element_positions,
    run_start_mask,
    sums_by_text,
)

_STEM_LENGTHS = (3, 4, 5, 7)
_NUM_TOP_CUES = 3
_MAX_CUES = 50_000
# Cue selection thresholds: the minimum log-likelihood ratio and the minimum increase in the defect's log-odds.
_MIN_SIGNIFICANCE, _MIN_CUE_WEIGHT = 12.0, 1.5
_MAX_LOG_ODDS = 20.0
# Word shapes whose frequencies are used as features: all caps, no letters, consecutive symbols, numeric, clause-ending.
_WORD_SHAPE_PATTERNS = (
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"^\PL*$",
    r"[^\pL\pN]{2}",
    r"\pN",
    r"[\pL\pN][.,;:!?]$",
)


class Lexicon(NamedTuple):
    """Cue words and stems (marked by a trailing space), with their log-odds weights for a defect."""

    cues: list[str]
    weights: np.ndarray


class DefectModel(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class DocumentClassifier:
    """Per-defect models. `sound_share` is their implicit class prior: the fraction of defect-free training examples."""

    defects: dict[str, DefectModel]
    sound_share: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each text is defect-free. Texts with no words get the minimum score."""
        words = TokenizedTexts.of(texts)
        log_p_clean = np.full(len(texts), -np.exp(-_MAX_LOG_ODDS))
        feature_matrices = _extract_features(
            words, [model.lexicon for model in self.defects.values()]
        )
        for model, features in zip(self.defects.values(), feature_matrices):
            log_p_clean -= np.logaddexp(0, features @ model.weights + model.intercept)
        log_odds = np.maximum(
            log_p_clean - np.log(-np.expm1(log_p_clean)), -_MAX_LOG_ODDS
        )
        return np.where(words.counts > 0, log_odds, -_MAX_LOG_ODDS)


def train_classifier(
    docs: DataFrame, defects: DataFrame, max_examples: int = 30_000
) -> DocumentClassifier:
    """Train on the full text of at most `max_examples` labelled documents, sampled by id hash.

    `defects` has `doc_id` and one boolean column per defect, null where unknown. Conflicting labels resolve to true.
    Near-duplicates are deduplicated so that their words aren't mistaken for cues. Defects that lack either positive
    or negative examples are skipped. With no labels, every text that contains words is classified as defect-free.
    """
    defect_names = [name for name in defects.columns if name != "doc_id"]
    flags = F.array(*(F.max(F.col(name).cast("double")) for name in defect_names))
    labels = (
        defects.groupBy("doc_id")
        .agg(flags.alias("flags"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    min_hash = make_text_udf(docs.sparkSession, _compute_min_hashes, "value long")(
        "text"
    )["value"]
    labelled = _deduplicate_by(
        select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"), F.col("doc_id")
    )

    with temporary_table(
        _deduplicate_by(labelled, min_hash).drop("doc_id"), "training-examples"
    ) as examples:
        label_counts = examples.groupBy("flags").count().collect()

        def count_examples(index: int, flag: float) -> int:
            return sum(n for flags, n in label_counts if flags[index] == flag)

        models = {}
        for index, name in enumerate(defect_names):
            if count_examples(index, 0) and count_examples(index, 1):
                training_set = examples.select(
                    "text", F.col("flags")[index].alias("flag")
                ).dropna()
                models[name] = _fit_defect_model(
                    training_set, count_examples(index, 1), count_examples(index, 0)
                )
    num_clean = sum(n for flags, n in label_counts if not any(flags))
    return DocumentClassifier(
        models, (num_clean + 1) / (sum(n for _, n in label_counts) + 2)
    )


def _deduplicate_by(df: DataFrame, key: Column) -> DataFrame:
    first_row = F.min_by(F.struct(*df.columns), F.xxhash64("doc_id", "text"))
    return (
        df.withColumn("group", key)
        .groupBy("group")
        .agg(first_row.alias("row"))
        .select("row.*")
    )


def _compute_min_hashes(texts: pa.Array) -> Columns:
    hashes, _, counts = Shingles.of(texts, 5)
    return [
        np.array(
            [
                group.min(initial=2**63 - 1)
                for group in np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
            ]
        )
    ]


def _fit_defect_model(
    examples: DataFrame, num_positive: int, num_negative: int
) -> DefectModel:
    lexicon = _learn_lexicon(examples, num_positive, num_negative)

    def featurize(batch: pa.RecordBatch) -> Columns:
        return batch["flag"], list(
            _extract_features(TokenizedTexts.of(batch["text"]), [lexicon])[0]
        )

    featurized = map_texts(examples, featurize, "flag double, features array<double>")
    labels, features = map(np.array, zip(*sorted(featurized.collect())))
    return DefectModel(lexicon, *fit_dense(features, labels))


def _learn_lexicon(
    examples: DataFrame, num_positive: int, num_negative: int
) -> Lexicon:
    def count_docs_per_cue(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        cues = pa.concat_arrays(_extract_cues(words.distinct)).dictionary_encode()
        num_forms = 1 + len(_STEM_LENGTHS)
        doc_cues = distinct_by_text(
            cues.indices.to_numpy().reshape(num_forms, -1).T[words.codes].ravel(),
            num_forms * words.counts,
        )
        labels = np.repeat(batch["flag"].to_numpy(), list(map(len, doc_cues)))
        codes = np.concatenate(doc_cues)
        return (
            cues.dictionary,
            np.bincount(codes, labels),
            np.bincount(codes, 1 - labels),
        )

    counts_by_cue = map_texts(
        examples, count_docs_per_cue, "cue string, bad double, good double"
    ).groupBy("cue")
    positives = F.sum("bad")
    negatives = F.sum("good")
    prior = num_positive / (num_positive + num_negative)
    significance = sum(
        F.when(
            observed > 0,
            observed * F.log(observed / ((positives + negatives) * expected_rate)),
        ).otherwise(0)
        for observed, expected_rate in ((positives, prior), (negatives, 1 - prior))
    )
    weight = F.log(
        (positives + prior) / (negatives + 1 - prior) * num_negative / num_positive
    )
    cues = (
        counts_by_cue.agg(weight.alias("weight"), significance.alias("significance"))
        .filter(
            (F.col("significance") >= _MIN_SIGNIFICANCE)
            & (F.col("weight") >= _MIN_CUE_WEIGHT)
        )
        .orderBy(F.desc("significance"), "cue")
        .take(_MAX_CUES)
    )
    return Lexicon([row.cue for row in cues], np.array([row.weight for row in cues]))


def _extract_cues(words: pa.Array) -> list[pa.Array]:
    """Return the words lowercased and trimmed of punctuation, followed by one array of stems per stem length."""
    normalized = pc.ascii_trim(pc.utf8_lower(words), punctuation)
    return [
        normalized,
        *(
            pc.utf8_replace_slice(normalized, length, 2**31, " ")
            for length in _STEM_LENGTHS
        ),
    ]


def _extract_features(
    words: TokenizedTexts, lexicons: Sequence[Lexicon]
) -> list[np.ndarray]:
    """Build a feature matrix per lexicon with one row per text: text statistics, top cue weights and cue density."""
    counts = words.counts
    text_indices = parent_indices(words.counts)
    distinct_codes = distinct_by_text(words.codes, counts)
    vocab_sizes = np.array(list(map(len, distinct_codes)))

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(counts)) / np.maximum(
            counts, 1
        )

    shape_masks = (
        pc.match_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False)
        for pattern in _WORD_SHAPE_PATTERNS
    )
    text_stats = [
        *(word_fraction(mask[words.codes]) for mask in shape_masks),
        word_fraction(~run_start_mask(words.codes) & ~run_start_mask(text_indices)),
        word_fraction(pc.utf8_length(words.distinct).to_numpy()[words.codes] <= 3),
        # Cap both features to avoid extrapolating on texts much longer than any training example.
        np.log1p(np.minimum(counts, 5_000)),
        np.log1p(np.minimum(vocab_sizes, 200)),
    ]

    cues = _extract_cues(words.distinct)
    codes = np.concatenate(distinct_codes)
    matrices = []
    for lexicon in lexicons:
        weights, lexicon_cues = np.append(lexicon.weights, 0), pa.array(
            lexicon.cues, words.distinct.type
        )
        word_weights = np.max(
            [
                weights[pc.index_in(cue, lexicon_cues).fill_null(-1).to_numpy()]
                for cue in cues
            ],
            axis=0,
        )
        cue_density = (
            100 * sums_by_text(word_weights[codes], vocab_sizes) / np.maximum(counts, 1)
        )
        matrices.append(
            np.column_stack(
                [
                    *text_stats,
                    _select_top_weights(word_weights[codes], vocab_sizes),
                    np.log1p(cue_density),
                ]
            )
        )
    return matrices


def _select_top_weights(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's `_NUM_TOP_CUES` largest positive weights in descending order, padded with zeros."""
    text_indices = parent_indices(counts)[weights > 0]
    weights = weights[weights > 0]
    rank = element_positions(np.bincount(text_indices, minlength=len(counts)))
    is_top = rank < _NUM_TOP_CUES
    top_weights = np.zeros((len(counts), _NUM_TOP_CUES))
    top_weights[text_indices[is_top], rank[is_top]] = weights[
        np.lexsort((-weights, text_indices))
    ][is_top]
    return top_weights
